"""Document-level text statistics for quality filtering."""

from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from footreach.llm.texts import (
    GOLDEN_RATIO_64,
    Ragged,
    Words,
    hash_ranges,
    is_ascii_upper,
    run_starts,
    small_batches,
    segment_sums,
    window_hashes,
)

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that occurs twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_punctuation": "ASCII punctuation marks, symbols included",
}

_REPEAT_WINDOW = 3
_NUM_LSH_BANDS = 4
_BINS_PER_BAND = 4
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS`` counts (0 for null or empty text) and ``families``.

    ``families`` holds LSH band keys. Near-duplicates are very likely to share at least one key,
    and unrelated texts are very unlikely to.
    """

    @F.arrow_udf(
        "".join(f"{name} long, " for name in STATISTICS) + "families array<long>"
    )
    def statistics(texts: pa.Array) -> pa.Array:
        batches = small_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                compute_batch_statistics(batch["text"]).to_struct_array()
                for batch in batches
            ]
        )

    return statistics(text.cast("string"))


def compute_batch_statistics(column: pa.Array) -> pa.RecordBatch:
    """Compute the ``text_statistics`` fields for a batch of texts."""
    data, offsets = texts = Ragged.from_binary(column)
    words = Words.of(texts)
    lines = _line_hashes(texts, words)
    hashes, is_full_window = window_hashes(words.hashes(), _REPEAT_WINDOW)
    windows = Ragged(hashes, words.offsets)
    word_bytes = segment_sums(words.ends - words.starts, words.offsets)
    return pa.record_batch(
        {
            "n_words": np.diff(words.offsets),
            "word_chars": word_bytes - segment_sums(data >> 6 == 0b10, offsets),
            "n_symbols": segment_sums(_IS_SYMBOL[data], offsets),
            "n_dup_lines": lines.lengths - lines.tally()[0].lengths,
            "n_repeat_words": _repeated_words(windows, is_full_window),
            "n_lines": lines.lengths,
            "n_capitals": segment_sums(is_ascii_upper(data), offsets),
            "n_digits": segment_sums(data - np.uint8(ord("0")) < 10, offsets),
            "n_punctuation": segment_sums(_IS_PUNCTUATION[data], offsets),
            "families": _family_keys(windows.where(is_full_window)).to_lists(),
        }
    )


def _line_hashes(texts: Ragged, words: Words) -> Ragged:
    """Hash each text's non-blank lines, excluding the trailing line feed."""
    data = texts.values
    boundaries = np.union1d(np.flatnonzero(data == 10) + 1, texts.offsets)
    has_word = np.diff(np.searchsorted(words.starts, boundaries)) > 0
    starts = boundaries[:-1][has_word]
    ends = boundaries[1:][has_word]
    hashes = hash_ranges(data, starts, ends - (data[ends - 1] == 10))
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


def _family_keys(windows: Ragged) -> Ragged:
    """Compute LSH band keys from a one-permutation MinHash of each text's windows.

    Windows are binned by hash, and each key combines the minimum hashes of several bins. A few
    edits usually leave at least one key unchanged, while shared boilerplate rarely supplies the
    minimum of every bin in a band.
    """
    n_bins = _NUM_LSH_BANDS * _BINS_PER_BAND
    n_texts = len(windows.lengths)
    hashes = windows.values.view(np.int64)
    min_hashes = np.full(n_texts * n_bins, np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, windows.owners() * n_bins + hashes % n_bins, hashes)
    return Ragged(
        min_hashes.reshape(-1, _BINS_PER_BAND).sum(axis=1),
        _NUM_LSH_BANDS * np.arange(n_texts + 1),
    )


def _repeated_words(windows: Ragged, is_full_window: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated windows, given the window hash starting at each word."""
    starts = np.flatnonzero(is_full_window)
    keys = (windows.values + windows.owners().view(np.uint64) * GOLDEN_RATIO_64)[starts]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~run_starts(keys[order]))
    repeated_starts = starts[order[np.concatenate([duplicates - 1, duplicates])]]
    is_covered = np.zeros_like(is_full_window)
    for step in range(_REPEAT_WINDOW):
        is_covered[repeated_starts + step] = True
    return segment_sums(is_covered, windows.offsets)
