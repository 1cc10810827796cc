"""Operators that prepare text for language-model training.

They filter, deduplicate, score, scrub, tokenize and pack a corpus. Each reads only its documented
input columns and ignores the rest. Token ids are stored in ``binary`` columns as little-endian
unsigned 32-bit integers, which can be read with ``numpy.frombuffer(ids, "<u4")``.

Nothing else in the library depends on this package.
"""
