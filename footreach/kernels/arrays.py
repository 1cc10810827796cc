"""Array helpers shared by the kernels."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def concatenated_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = (starts + counts - counts.cumsum()).repeat(counts)
    offsets += np.arange(len(offsets))
    return offsets


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate; much faster than ``np.unique`` on short search-frontier arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def concat_columns(*columns: pa.ChunkedArray) -> pa.Array:
    """Concatenate columns of the same type into a single contiguous array."""
    chunks = [chunk for column in columns for chunk in column.chunks]
    return pa.chunked_array(chunks, type=columns[0].type).combine_chunks()


def factorize_columns(*columns: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode equal-length columns; return a shared dictionary and per-column indices."""
    encoded = concat_columns(*columns).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    return encoded.dictionary, indices.reshape(len(columns), len(columns[0]))


def floats(
    column: pa.Array | pa.ChunkedArray, fill_value: float = np.inf
) -> np.ndarray:
    """Convert a numeric column to a float64 array, replacing nulls with ``fill_value``."""
    return column.cast(pa.float64(), safe=False).fill_null(fill_value).to_numpy()


def grouped_lists(group_ids: np.ndarray, values: pa.Array, num_groups: int) -> pa.Array:
    """Collect values into one list for each of ``num_groups`` groups, preserving input order."""
    order = np.argsort(group_ids, kind="stable")
    offsets = np.searchsorted(group_ids[order], np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.take(order))


def in_chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``chunk_size`` rows; only the last may be shorter."""
    buffer, remaining = [], chunk_size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = chunk_size
        if batch.num_rows:
            buffer.append(batch)
            remaining -= batch.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_pairs_within_radius(
    centres: np.ndarray,
    points: np.ndarray,
    radius: float,
    chunk: int = 100_000,
    groups: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of centre-point pairs within ``radius``. Coordinates are ``x + iy``.

    Pairs are ordered by centre, in one or more batches of about ``chunk`` candidate pairs. Points
    are bucketed into grid rows one radius high, so each centre scans only three short ranges.
    ``groups`` optionally holds the group ids of the centres followed by those of the points, and
    restricts pairs to the same group.
    """
    num_groups = 1 if groups is None else groups.max(initial=0) + 1
    rows = np.floor(np.r_[centres.imag, points.imag] / max(radius, 1.0))
    rows = rows if groups is None else rows * num_groups + groups
    keys = rows[len(centres) :] + 1j * points.real
    order = np.argsort(keys)
    keys = keys[order]
    rows = rows[: len(centres), None] + (-num_groups, 0, num_groups)
    starts = np.searchsorted(keys, rows + 1j * (centres.real[:, None] - radius), "left")
    counts = (
        np.searchsorted(keys, rows + 1j * (centres.real[:, None] + radius), "right")
        - starts
    )
    candidate_counts = counts.sum(axis=1)
    split_indices = np.flatnonzero(np.diff(candidate_counts.cumsum() // chunk)) + 1
    for batch in np.split(np.arange(len(centres)), split_indices):
        centre_idx = batch.repeat(candidate_counts[batch])
        point_idx = order[
            concatenated_ranges(starts[batch].ravel(), counts[batch].ravel())
        ]
        in_radius = np.abs(points[point_idx] - centres[centre_idx]) <= radius
        yield centre_idx[in_radius], point_idx[in_radius]


def is_k_smallest_in_group(
    values: np.ndarray, group_ids: np.ndarray, groups: int, k: int
) -> np.ndarray:
    """Return a mask of the values that are among the ``k`` smallest distinct in their group."""
    remaining = np.ones(len(values), dtype=bool)
    for _ in range(k):
        group_min = np.full(groups, np.inf)
        np.minimum.at(group_min, group_ids[remaining], values[remaining])
        remaining = values > group_min[group_ids]
    return ~remaining
