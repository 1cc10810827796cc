"""Vectorized word splitting and hashing for batches of texts stored as one UTF-8 byte array.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
Words and word windows (n-grams) are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footreach.kernels.arrays import concatenated_ranges

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19
# Assumed per-row overhead, so that short texts do not produce batches with too many rows.
_ROW_BYTES = 128

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty ones of about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // size, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end of the last one."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype=dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


class Ragged(NamedTuple):
    """A ragged numeric array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """Read a binary or string column as packed ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype: str) -> "Ragged":
        values = np.fromiter(chain.from_iterable(rows), dtype)
        return cls(values, lengths_to_offsets(np.fromiter(map(len, rows), np.int64)))

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.arange(len(self.offsets) - 1).repeat(self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views into ``values``."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concatenated_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def each_followed_by(self, value: int) -> "Ragged":
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        is_first = run_starts(ordered.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return ordered.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("A")) < 26


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return is_ascii_upper(data & np.uint8(0xDF))


def to_ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase A-Z, leaving all other characters unchanged."""
    data = texts.values
    return Ragged(
        data + is_ascii_upper(data).view(np.uint8) * np.uint8(32), texts.offsets
    )


class Words(NamedTuple):
    """Byte ranges of a batch's words. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        is_space = np.concatenate([[True], is_whitespace(texts.values), [True]])
        is_boundary = is_space[1:] != is_space[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & ~is_space[1:])
        ends = np.flatnonzero(is_boundary & ~is_space[:-1])
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> Ragged:
        """Return the word hashes of each text, in order."""
        return Ragged(hash_ranges(self.data, self.starts, self.ends), self.offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) >> 3
    offsets = concatenated_ranges(np.ones_like(tail_counts), tail_counts) << 3
    range_ids = long_ranges.repeat(tail_counts)
    tail = chunks[starts[range_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[range_ids] - offsets, mode="clip"
    )
    tail = mix64(mix64(tail) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    np.add.at(hashes, range_ids, tail)
    return hashes


def window_hashes(words: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word window starting at each word, and a full-window mask.

    A window that would extend past the end of its text is truncated before hashing.
    """
    remaining = words.offsets[1:].repeat(words.lengths) - np.arange(len(words.values))
    hashes = mix64(words.values)
    for step in range(1, width):
        hashes[:-step] += words.values[step:] * (remaining[:-step] > step)
        hashes = mix64(hashes)
    return hashes, remaining >= width


def shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's lowercased ``width``-word shingles. A shorter text is a single shingle."""
    words = Words.of(to_ascii_lower(Ragged.from_binary(texts))).hashes()
    hashes, is_shingle = window_hashes(words, width)
    is_shingle[words.offsets[:-1][words.lengths > 0]] = True
    return Ragged(hashes, words.offsets).where(is_shingle)
