"""Executor-side steps of the Jaccard similarity join: signature generation and tile comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from footreach.kernels.arrays import concatenated_ranges
from footreach.llm.signature_tree import SignatureForest
from footreach.llm.tasks import Batches, iter_groups, merged_roots, whole_groups
from footreach.llm.texts import (
    Ragged,
    lengths_to_offsets,
    run_starts,
    mix64,
    shingles,
    small_batches,
)
from footreach.llm.tiling import TILE_KEYS

_MAX_RARITY_WEIGHT = 60_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. The other fields only affect performance: ``sketch_cells`` is the number of
    counters in the shingle frequency sketch, and ``slice_sets`` and ``slice_shingles`` are
    approximate size limits for the slices that a task compares.
    """

    width: int = 5
    percent: int = 80
    sketch_cells: int = 1 << 22
    slice_sets: int = 1024
    slice_shingles: int = 1 << 19

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def sets(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield batches without ``text``, paired with each row's sorted, unique shingle hashes."""
        for batch in small_batches(batches):
            yield batch.drop_columns("text"), shingles(
                batch["text"], self.width
            ).tally()[0]

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.sketch_cells) >> np.uint64(32)
        ).view(int)


def count_shingles(similarity: SimilarityConfig, batches: Batches) -> np.ndarray:
    """Count the shingles that hash to each cell of the frequency sketch."""
    counts = np.zeros(similarity.sketch_cells, dtype=np.int32)
    for _, sets in similarity.sets(batches):
        np.add.at(counts, similarity.cells(sets.values), np.int32(1))
    return counts


def rarities(counts: np.ndarray) -> np.ndarray:
    """Weight each sketch cell by rarity, down-weighting counts above the noise level."""
    median_count = np.median(counts)
    excess = (counts - median_count).astype(np.float32) / (
        3 * np.sqrt(median_count + 1)
    )
    return np.ceil(_MAX_RARITY_WEIGHT / np.maximum(excess, 1) ** 2).astype(np.uint16)


def compute_signatures(
    similarity: SimilarityConfig, weights: np.ndarray, batches: Batches
) -> Batches:
    """Replace each text with its set's ``size``, ``digest``, ``fragments`` and ``bitmap``."""
    for batch, sets in similarity.sets(batches):
        columns = {
            "size": pa.array(sets.lengths),
            "digest": pa.array([xxhash.xxh3_128_digest(row) for row in sets.rows()]),
            "fragments": fragments(similarity, weights, sets).to_lists(),
            "bitmap": _hashed_bitmaps(sets).to_binary(),
        }
        yield pa.record_batch(
            [*batch.columns, *columns.values()], [*batch.column_names, *columns]
        )


def fragments(
    similarity: SimilarityConfig, weights: np.ndarray, sets: Ragged
) -> Ragged:
    """Compute blocking keys such that any two linked sets share at least one (Deng et al., 2015).

    Shingles are hash-partitioned into a fixed number of fragments per size class. Sets that differ
    in d shingles differ in at most d fragments, so they share one of their first d + 1 fragments
    under any fixed ordering. Fragments with many rare shingles are ordered first, since unrelated
    sets seldom share them. Each set gets keys for its own size class and for every smaller class
    that could contain a match.
    """
    sizes, percent = sets.lengths, similarity.percent
    min_classes = _size_classes(-(-sizes * percent // 100))
    classes_per_set = (_size_classes(sizes) - min_classes + 1) * (sizes > 0)
    size_classes = concatenated_ranges(min_classes, classes_per_set)
    replicated_sets = sets.take(np.arange(len(sizes)).repeat(classes_per_set))

    def max_hamming_distance(smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (100 - percent) // percent

    # Create 25% more fragments than the longest prefix, so the most common ones can be skipped.
    fragment_counts = max_hamming_distance(32 << size_classes) * 5 // 4 + 2
    prefix_lengths = (
        max_hamming_distance(np.minimum(replicated_sets.lengths, 32 << size_classes))
        + 1
    )
    offsets = lengths_to_offsets(fragment_counts)
    row_indices = replicated_sets.owners()
    high_bits = (replicated_sets.values >> np.uint64(33)).view(np.int64)
    fragment_indices = offsets[row_indices] + (
        high_bits * fragment_counts[row_indices] >> 31
    )

    keys = mix64(
        concatenated_ranges(size_classes << 40, fragment_counts).view(np.uint64)
    )
    np.add.at(keys, fragment_indices, replicated_sets.values)
    rarity = np.bincount(
        fragment_indices, weights[similarity.cells(replicated_sets.values)], len(keys)
    )
    sort_keys = -np.minimum(rarity, 2**30).astype(np.int64) << 32 | np.arange(len(keys))
    for row in Ragged(sort_keys, offsets).rows():
        row.sort()
    prefix_indices = (
        sort_keys[concatenated_ranges(offsets[:-1], prefix_lengths)] & 0xFFFFFFFF
    )
    return Ragged(
        keys[prefix_indices].view(np.int64),
        lengths_to_offsets(prefix_lengths)[lengths_to_offsets(classes_per_set)],
    )


def with_sets(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Replace the ``text`` column with a ``shingles`` column."""
    for batch, sets in similarity.sets(batches):
        yield batch.append_column("shingles", sets.to_binary())


def size_class(size_sql: str) -> str:
    """Build SQL for the size class: the smallest c such that size <= 32 * 2^c.

    A set in class c has a hashed bitmap of 2^c words.
    """
    return f"length(bin(greatest(({size_sql}) - 1, 31))) - 5"


def connect_candidates(percent: int, batches: Batches) -> Batches:
    """Yield edges (``u``, ``v``) connecting the sets of a tile that pass the bitmap filter."""
    for tiles, _ in whole_groups(batches, TILE_KEYS):
        size_classes = tiles["size_class"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(size_classes)), len(size_classes)]
        ):
            rows = tiles[start:end]
            bitmaps = _fold_bitmaps(
                Ragged.from_binary(rows["bitmap"], "<u8"), 1 << size_classes[start]
            )
            ids = rows["set_id"].to_numpy()
            roots = ids[
                merged_roots(len(ids), _traverse_tiles(rows, bitmaps, percent, False))
            ]
            yield pa.record_batch({"u": roots, "v": ids}).filter(roots != ids)


def count_links(percent: int, batches: Batches) -> Batches:
    """Yield each linked set ``v`` with its component root ``u`` and ``links`` count, per tile."""
    for tile in iter_groups(batches, TILE_KEYS):
        ids = tile["set_id"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        bitmaps = _exact_bitmaps(Ragged.from_binary(tile["shingles"], "<u8"))
        link_counts = np.zeros(len(ids), dtype=np.int64)
        pairs = _accumulate_link_counts(
            _traverse_tiles(tile, bitmaps, percent, True), copy_counts, link_counts
        )
        roots = ids[merged_roots(len(ids), pairs)]
        yield pa.record_batch({"u": roots, "v": ids, "links": link_counts}).filter(
            link_counts > 0
        )


def connect_linked(percent: int, batches: Batches) -> Batches:
    """Return the edges from ``count_links`` without the ``links`` column."""
    return (batch.drop_columns("links") for batch in count_links(percent, batches))


def _accumulate_link_counts(
    pairs: Iterator[tuple], copy_counts: np.ndarray, link_counts: np.ndarray
) -> Iterator[tuple]:
    for left, right in pairs:
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        yield left, right


def _traverse_tiles(
    tiles: pa.RecordBatch, bitmaps: np.ndarray, percent: int, is_exact: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a signature tree per slice and join it with itself or with its tile's other slice."""
    keys = {key: tiles[key].to_numpy() for key in (*TILE_KEYS, "slice")}
    is_tile_start = np.logical_or.reduce([run_starts(keys[key]) for key in TILE_KEYS])
    slice_starts = np.flatnonzero(is_tile_start | run_starts(keys["slice"]))
    self_join_slices = np.flatnonzero(
        keys["low"][slice_starts] == keys["high"][slice_starts]
    )
    right_slices = np.flatnonzero(~is_tile_start[slice_starts])
    offsets = np.append(slice_starts, len(bitmaps))
    forest = SignatureForest(bitmaps, tiles["size"].to_numpy(), offsets, is_exact)
    return forest.similar_pairs(
        np.append(self_join_slices, right_slices - 1),
        np.append(self_join_slices, right_slices),
        percent,
    )


def _size_classes(sizes: np.ndarray) -> np.ndarray:
    """Compute size classes in NumPy, matching the SQL in ``size_class``."""
    return np.frexp(np.maximum(sizes - 1, 31))[1].astype(np.int64) - 5


def _hashed_bitmaps(sets: Ragged) -> Ragged:
    """Hash each set into a bitmap with two to four bits per shingle.

    The word count is a power of two so that bitmaps can be folded.
    """
    word_counts = 1 << _size_classes(sets.lengths)
    offsets = lengths_to_offsets(word_counts)
    row_indices = sets.owners()
    bits = np.zeros(64 * offsets[-1], dtype=bool)
    bits[
        64 * offsets[row_indices]
        + (sets.values.view(np.int64) & (64 * word_counts - 1)[row_indices])
    ] = True
    return Ragged(np.packbits(bits).view(np.uint64), offsets)


def _fold_bitmaps(bitmaps: Ragged, n_words: int) -> np.ndarray:
    """OR-fold each bitmap to ``n_words`` words, as if it had been built at that width."""
    return np.bitwise_or.reduceat(
        bitmaps.values.reshape(-1, n_words), bitmaps.offsets[:-1] // n_words
    )


def _exact_bitmaps(sets: Ragged) -> np.ndarray:
    """Build collision-free bitmaps with one bit per shingle that occurs in at least two sets."""
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_indices = Ragged((is_shared.cumsum() - 1)[shingle_ids], sets.offsets).where(
        is_shared[shingle_ids]
    )
    n_words = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets.lengths) * n_words, dtype=np.int64)
    np.add.at(
        bitmaps,
        bit_indices.owners() * n_words + (bit_indices.values >> 6),
        1 << (bit_indices.values & 63),
    )
    return bitmaps.view(np.uint64).reshape(-1, n_words)
