"""Corpus token counts and the mapping from tokens to the input symbols of a small neural network.

A text's tokens are its ASCII-lowercased words followed by an end-of-text token. Each token is
identified by a 64-bit hash key whose low byte depends only on the word's suffix. The most frequent
words each get a dedicated symbol. Every other word, seen or unseen, maps to the symbol of its
suffix bucket, whose probability mass is shared among its words in proportion to their counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.llm.gru import END_SYMBOL
from footreach.llm.tasks import Batches
from footreach.llm.texts import Ragged, Words, to_ascii_lower, mix64, small_batches
from footreach.operators.frames import aggregate
from footreach.sources.scratch import stage

SMOOTHING = 0.5

# Symbols 1 to 255 are suffix buckets. The end-of-text token has key 0, so it gets its own bucket.
ENDINGS = 256

_TOKENS_PER_FLUSH = 1 << 22


def token_keys(texts: pa.Array) -> Ragged:
    """Return the token keys of each text, in order."""
    words = Words.of(to_ascii_lower(Ragged.from_binary(texts)))
    last_pos = words.ends - 1
    second_last_pos = np.maximum(words.ends - 2, words.starts)
    suffixes = (
        words.data[second_last_pos].astype(np.uint64) << np.uint64(8)
        | words.data[last_pos]
    )
    suffix_buckets = 1 + (
        (mix64(suffixes) >> np.uint64(32)) * np.uint64(ENDINGS - 1) >> np.uint64(32)
    )
    keys = words.hashes().values & ~np.uint64(ENDINGS - 1) | suffix_buckets
    return Ragged(keys.view(np.int64), words.offsets).each_followed_by(END_SYMBOL)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return (``token``, ``count``) over the ``text`` column, pre-aggregating within each task."""

    def iter_key_chunks(batches: Batches) -> Iterator[np.ndarray]:
        buffer = []
        for batch in small_batches(batches):
            buffer.append(token_keys(batch["text"]).values)
            if sum(map(len, buffer)) >= _TOKENS_PER_FLUSH:
                yield np.concatenate(buffer)
                buffer = []
        if buffer:
            yield np.concatenate(buffer)

    def compute_partial_counts(batches: Batches) -> Batches:
        for keys in iter_key_chunks(batches):
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["token", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        compute_partial_counts, "token long, count long"
    )
    return stage(aggregate(partial_counts, ["token"], "sum(count) AS count"), "counts")


@dataclass(frozen=True)
class Vocabulary:
    """A size-bounded lookup table of the most frequent tokens, with aggregates for the rest.

    ``masses`` holds the sum of the smoothed token counts for each symbol. The mass of a suffix
    bucket includes one extra ``SMOOTHING`` pseudocount for unseen words.
    """

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(
        cls, counts: DataFrame, n_word_symbols: int, table_size: int
    ) -> "Vocabulary":
        agg_exprs = "sum(count) AS total", "count(*) AS distinct"
        masses, total, distinct = np.zeros(ENDINGS), 0, 0
        suffix_counts = counts.selectExpr("count", f"token & {ENDINGS - 1} AS ending")
        for row in aggregate(suffix_counts, ["ending"], *agg_exprs).collect():
            masses[row.ending] = row.total + SMOOTHING * row.distinct
            total = total + row.total
            distinct = distinct + row.distinct
        masses[END_SYMBOL] = max(masses[END_SYMBOL], SMOOTHING)
        masses[END_SYMBOL + 1 :] += SMOOTHING

        words = counts.where(f"token != {END_SYMBOL}").orderBy(
            "count", "token", ascending=False
        )
        top_words = words.limit(n_word_symbols).toArrow()
        frequent_tokens = counts.where(
            f"count > {_find_count_cutoff(counts, table_size)}"
        ).toArrow()
        table = pa.concat_tables([top_words, frequent_tokens])
        tokens, first_indices = np.unique(table["token"].to_numpy(), return_index=True)
        symbols = np.where(
            first_indices < len(top_words),
            ENDINGS + first_indices,
            tokens & ENDINGS - 1,
        )

        top_word_masses = top_words["count"].to_numpy() + SMOOTHING
        np.subtract.at(
            masses, top_words["token"].to_numpy() & ENDINGS - 1, top_word_masses
        )
        masses = np.concatenate([masses, top_word_masses])
        return cls(
            tokens,
            table["count"].to_numpy()[first_indices],
            symbols,
            masses,
            total,
            distinct,
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol, whether it is in the table, and its log10 smoothed count.

        The log count is 0 for tokens that are not in the table.
        """
        index, symbols, log_counts = self._table
        row_indices = index.get_indexer(keys)
        suffix_buckets = keys.astype(np.uint8)
        in_table = row_indices >= 0
        return (
            np.where(in_table, symbols[row_indices], suffix_buckets),
            in_table,
            log_counts[row_indices],
        )

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """The token index and lookup arrays, with a sentinel at index -1 for missing tokens."""
        symbols = np.append(self.symbols, 0).astype(np.uint16)
        return (
            pd.Index(self.tokens),
            symbols,
            np.append(np.log10(self.counts + SMOOTHING), 0),
        )


def _find_count_cutoff(counts: DataFrame, table_size: int) -> int:
    """Return a count that at most ``table_size`` tokens exceed.

    Uses a log-scale histogram, so only a few hundred rows are collected.
    """
    binned_counts = counts.selectExpr("count", "floor(8 * log2(count)) AS band")
    histogram = aggregate(
        binned_counts, ["band"], "count(*) AS size", "max(count) AS greatest"
    ).collect()
    for _, bin_size, max_count in sorted(histogram, reverse=True):
        table_size -= bin_size
        if table_size < 0:
            return max_count
    return 0
