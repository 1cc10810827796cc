"""Exact cosine similarity self-join of embeddings using epsilon grid order.

Two unit vectors are linked if their distance is at most epsilon. Vectors are projected onto their
leading principal axes and sorted by cell in a grid of width epsilon (Böhm et al., 2001). The grid
origin is their mean, and cells in the same orthant are contiguous. Two intervals of the sorted
sequence are joined by recursive splitting, pruning pairs whose bounding boxes are more than epsilon
apart. The upper levels of the recursion run as Spark joins, down to blocks that fit in a task. The
lower levels run within tasks.

In high dimensions most bounding boxes touch. At the leaves, each interval is therefore sorted by
distance to the other's box, and bands that are too far away to match are also pruned. The remaining
pairs are prefiltered with an upper bound on the cosine from the leading axes, and full dot products
are computed only for vectors that pass.

Tasks emit one count and one edge per linked vector instead of all pairs. Pruning depends on the
data: if variance is spread evenly over many directions, the cost still grows much faster than the
number of vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.functions.sql import double, quoted
from footreach.llm.tasks import Batches, merged_roots, sum_vectors
from footreach.llm.texts import Ragged, run_starts
from footreach.llm.vectors import as_matrix, is_finite_vector, principal_axes
from footreach.operators.components import connected_components
from footreach.operators.frames import (
    aggregate,
    join_lookup,
    choose_task_count,
    union_all,
    with_running_offset,
)
from footreach.session import create_session_with_settings
from footreach.sources.scratch import drop_staged, stage, stage_and_count, stage_result

Interval = tuple[int, int]

_FAN_OUT = 16
_MAX_TASKS_PER_CORE = 64
_MIN_WAVE_TILES_PER_CORE = 2
_BAND_VECTORS = 256
# Orthant codes must be exactly representable as doubles.
_ORTHANT_AXES = 52
# The low bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROW_BITS = 33
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Well above the rounding error of a cosine, and well below any gap worth pruning.
_TOLERANCE = 1e-9
# Per-axis margin that exceeds the rounding error of a float32 dot product of unit vectors.
_PREFILTER_TOLERANCE = 1e-6
# Fixed-point scale for summing moments. Rounding is safe because links do not depend on the axes.
_MOMENT_SCALE = 1 << 20


@dataclass(frozen=True)
class GridOrderConfig:
    """Settings for the grid order similarity join.

    Vectors are linked if their cosine is at least ``threshold``. The other settings affect only
    performance. The grid covers ``axes`` dimensions. A block holds at most ``block_entries``
    values, and intervals of at most ``leaf_vectors`` are compared without further splitting. Block
    pairs are joined in waves, each of which shuffles about ``wave_copies`` copies of the table, or
    more if needed to keep all cores busy.
    """

    threshold: float = 0.95
    axes: int = 16
    block_entries: int = 1 << 22
    leaf_vectors: int = 4096
    wave_copies: int = 2

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError(f"a cosine lies between -1 and 1, unlike {self.threshold}")

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + _TOLERANCE)


DEFAULT_GRID_ORDER = GridOrderConfig()


@dataclass(frozen=True)
class _Grid:
    """The leading principal ``axes`` as columns, with the projected mean as ``origin``."""

    axes: np.ndarray
    origin: np.ndarray

    def coordinates(self, vectors: pa.Array) -> np.ndarray:
        return (
            np.divide(*_rescale_vectors(vectors, len(self.axes))) @ self.axes
            - self.origin
        )


def embedding_components(
    embeddings: DataFrame,
    order: GridOrderConfig = DEFAULT_GRID_ORDER,
    column: str = "embedding",
) -> DataFrame:
    """Return (``vec_id``, ``n_links``, ``component_id``, ``kept``) for every row.

    ``n_links`` is the number of other rows linked to this one, ``component_id`` is the minimum
    ``vec_id`` in its connected component, and ``kept`` flags the rows with that id. The threshold
    is inclusive. Vectors that are null, empty or zero, or contain a null or non-finite value, have
    no links. Shorter vectors are zero-padded. Duplicate rows are treated as copies of each other.
    Rows with a null ``vec_id`` take part in the join but never supply a component's id. Only
    ``vec_id`` and ``column`` are read, and empty input returns no rows.
    """
    vector_col = quoted(column)
    is_zero = f"array_max({vector_col}) = 0 AND array_min({vector_col}) = 0"
    is_valid = f"{is_finite_vector(vector_col)} AND NOT ({is_zero})"
    rows = embeddings.selectExpr(
        "bigint(vec_id) vec_id", f"if({is_valid}, {vector_col}, NULL) vector"
    )
    digest_expr = "concat_ws(':', xxhash64(0, vector), xxhash64(1, vector)) AS digest"
    spark = embeddings.sparkSession

    def compute_labels() -> DataFrame:
        # Deduplicate before the shuffle, so identical vectors share one position in the sort order.
        agg_exprs = "count(*) AS copies", "min(vec_id) AS least_id"
        distinct = aggregate(rows.where("vector IS NOT NULL"), ["vector"], *agg_exprs)
        # Every step is staged, so its shuffle files can be deleted as soon as it finishes.
        cleanup_session = create_session_with_settings(spark, _SHUFFLE_CLEANUP_CONF)
        return _label_components(
            stage(distinct.selectExpr("*", digest_expr), "vectors", cleanup_session),
            order,
        )

    labels = stage_result(spark, compute_labels, "labels")
    return (
        join_lookup(rows.selectExpr("vec_id", digest_expr), labels, ["digest"])
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(leader, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _label_components(vectors: DataFrame, order: GridOrderConfig) -> DataFrame:
    """Return (``digest``, ``n_links``, ``leader``) for deduplicated, valid vectors."""
    num_vectors, dimensions = vectors.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)"
    ).first()
    grid = _fit_grid(vectors, dimensions, order)
    # A block is replicated for every pair it is in, so use only enough to keep the cores busy.
    target_size = max(
        math.ceil(num_vectors / math.sqrt(4 * choose_task_count(vectors))),
        order.leaf_vectors,
    )
    block_size = min(target_size, max(order.block_entries // dimensions, 1))
    num_blocks = math.ceil(num_vectors / block_size)
    sorted_vectors = _sort_by_grid_order(vectors, grid, order.epsilon)
    sorted_vectors = sorted_vectors.selectExpr(
        "*", f"position DIV {block_size} AS block"
    )
    drop_staged(vectors)
    tiles = close_blocks(
        _block_boxes(sorted_vectors, grid), num_blocks, len(grid.origin), order.epsilon
    )
    edges = _join_tiles(sorted_vectors, tiles, num_blocks, grid, order)

    link_counts = aggregate(edges, ["v"], "sum(links) AS links").withColumnRenamed(
        "v", "position"
    )
    components = connected_components(edges.selectExpr("u", "v", "u AS near"))
    linked = link_counts.join(components.toDF("position", "component"), "position")
    labelled = sorted_vectors.join(linked, "position", "left").selectExpr(
        "digest",
        "least_id",
        "nvl(links, 0) + copies - 1 AS n_links",
        "nvl(component, position) AS component",
    )
    representatives = aggregate(labelled, ["component"], "min(least_id) AS leader")
    return join_lookup(labelled, representatives, ["component"]).select(
        "digest", "n_links", "leader"
    )


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled rows and their norms.

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    matrix = as_matrix(vectors, dimensions)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def orthants(coordinates: np.ndarray) -> np.ndarray:
    """Pack each row's signs into an integer, with the first axis as the most significant bit."""
    signs = coordinates[:, :_ORTHANT_AXES] >= 0
    return signs @ (1 << np.arange(signs.shape[1]))[::-1]


def _fit_grid(vectors: DataFrame, dimensions: int, order: GridOrderConfig) -> _Grid:
    """Compute the principal axes and the mean of the normalized vectors."""

    def compute_moments(batches: Batches) -> np.ndarray:
        moments = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = np.insert(
                np.divide(*_rescale_vectors(batch["vector"], dimensions)), 0, 1, axis=1
            )
            moments += rows.T @ rows
        return np.rint(moments.ravel() * _MOMENT_SCALE).astype(np.int64)

    vectors = vectors.select("vector")
    length = (dimensions + 1) ** 2
    sums = sum_vectors(vectors, compute_moments, length, len(vectors.inputFiles()))
    moments = sums.reshape(dimensions + 1, -1) / max(sums[0], 1)
    mean = moments[0, 1:]
    axes = principal_axes(moments[1:, 1:] - np.outer(mean, mean))[1][:, : order.axes]
    return _Grid(axes, mean @ axes)


def _sort_by_grid_order(vectors: DataFrame, grid: _Grid, epsilon: float) -> DataFrame:
    """Stage the vectors in grid order and add a zero-based ``position`` column."""

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            cells = np.floor(grid.coordinates(batch["vector"]) / epsilon).astype(
                np.int32
            )
            offsets = cells.shape[1] * np.arange(len(batch) + 1)
            batch = batch.append_column("orthant", pa.array(orthants(cells)))
            yield batch.append_column("cell", Ragged(cells.ravel(), offsets).to_lists())

    sort_keys = "orthant", "cell", "digest"
    with_cells = vectors.mapInArrow(
        assign_cells, f"{vectors.schema.toDDL()}, orthant long, cell array<int>"
    )
    ordered = with_cells.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered = ordered.selectExpr(
        *vectors.columns, "monotonically_increasing_id() AS id"
    )
    staged = stage(ordered, "sequence").selectExpr("*", f"id >> {_ROW_BITS} AS part")
    partition_sizes = stage(aggregate(staged, ["part"], "count(*) AS size"), "parts")
    partition_offsets = stage(
        with_running_offset(partition_sizes, [], ["part"], "size"), "starts"
    )
    position_expr = f"position + id - (part << {_ROW_BITS}) AS position"
    return staged.join(partition_offsets, "part").selectExpr(
        *vectors.columns, position_expr
    )


def _block_boxes(sorted_vectors: DataFrame, grid: _Grid) -> DataFrame:
    """Return the bounding box (``lows``, ``highs``) of each ``block`` in grid coordinates."""

    def compute_batch_bounds(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            block_ids, coordinates = batch["block"].to_numpy(), grid.coordinates(
                batch["vector"]
            )
            starts = np.flatnonzero(run_starts(block_ids))
            lows, highs = (
                ufunc.reduceat(coordinates, starts)
                for ufunc in (np.minimum, np.maximum)
            )
            yield pa.record_batch(
                {"block": block_ids[starts], "lows": [*lows], "highs": [*highs]}
            )

    schema = "block long, lows array<double>, highs array<double>"
    partial_bounds = sorted_vectors.select("block", "vector").mapInArrow(
        compute_batch_bounds, schema
    )
    return stage(_merged_boxes(partial_bounds, "block", len(grid.origin)), "boxes")


def _merged_boxes(boxes: DataFrame, key: str, axes: int) -> DataFrame:
    bound_exprs = (
        f"array({', '.join(f'{agg_func}({side}[{axis}])' for axis in range(axes))}) AS {side}"
        for agg_func, side in (("min", "lows"), ("max", "highs"))
    )
    return aggregate(boxes, [key], *bound_exprs)


def close_blocks(boxes: DataFrame, blocks: int, axes: int, epsilon: float) -> DataFrame:
    """Return the block pairs (``low`` <= ``high``) whose bounding boxes are within ``epsilon``.

    The search starts with the whole sequence paired with itself. Each level splits the intervals
    of the remaining pairs, so blocks in distant intervals are never compared.
    """
    squared_gaps = (
        f"pow(greatest(a.lows[{axis}] - b.highs[{axis}], b.lows[{axis}] - a.highs[{axis}], 0), 2)"
        for axis in range(axes)
    )
    is_close = f"{' + '.join(squared_gaps)} <= {double(epsilon**2)}"
    pairs = boxes.sparkSession.range(1).selectExpr("id AS low", "id AS high")
    spans = [
        _FAN_OUT**level
        for level in range(blocks.bit_length())
        if _FAN_OUT**level < blocks
    ]
    for span in reversed(spans):
        intervals = boxes.selectExpr(f"block DIV {span} AS number", "lows", "highs")
        intervals = _merged_boxes(intervals, "number", axes)
        for side, box_alias in (("low", "a"), ("high", "b")):
            children_expr = (
                f"explode(sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1))"
            )
            side_boxes = intervals.selectExpr(
                f"number AS {side}", f"struct(lows, highs) AS {box_alias}"
            )
            pairs = pairs.selectExpr(
                f"* EXCEPT ({side})", f"{children_expr} {side}"
            ).join(side_boxes, side)
        pairs = stage(
            pairs.where(f"low <= high AND {is_close}").select("low", "high"),
            "intervals",
        )
    return pairs


def _join_tiles(
    sorted_vectors: DataFrame,
    tiles: DataFrame,
    blocks: int,
    grid: _Grid,
    order: GridOrderConfig,
) -> DataFrame:
    """Join each tile (block pair) and return one row per tile and linked vector ``v``.

    ``links`` is the vector's link count and ``u`` its component root, both within that tile.
    """

    def join_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        positions, block_ids, copies = map(
            np.asarray, rows.select(["position", "block", "copies"])
        )
        vectors, norms = _rescale_vectors(rows["vector"], len(grid.axes))
        interval_join = IntervalJoin(vectors, norms, grid.axes, order, grid.origin)
        low_interval = 0, int(np.searchsorted(block_ids, block_ids[0], "right"))
        high_interval = int(np.searchsorted(block_ids, block_ids[-1])), len(block_ids)
        link_counts = np.zeros(len(block_ids), dtype=np.int64)

        def count_and_yield_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for left, right in interval_join.links(low_interval, high_interval):
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                yield left, right

        roots = merged_roots(len(block_ids), count_and_yield_links())
        return pa.table(
            {"u": positions[roots], "v": positions, "links": link_counts}
        ).filter(link_counts > 0)

    numbered = with_running_offset(tiles, [], ["low", "high"]).withColumnRenamed(
        "position", "number"
    )
    tiles, num_tiles = stage_and_count(numbered, "tiles")
    num_cores = choose_task_count(tiles)
    tiles_per_wave = max(
        blocks * order.wave_copies / 2, _MIN_WAVE_TILES_PER_CORE * num_cores
    )
    num_waves = max(math.ceil(num_tiles / tiles_per_wave), 1)
    num_tasks = min(
        max(math.ceil(num_tiles / num_waves), 1), _MAX_TASKS_PER_CORE * num_cores
    )

    def run_wave(wave: int) -> DataFrame:
        assignments = tiles.where(f"number % {num_waves} = {wave}").selectExpr(
            "number",
            f"int(number DIV {num_waves} % {num_tasks}) AS task",
            "explode(array_distinct(array(low, high))) AS block",
        )
        members = sorted_vectors.select("block", "position", "copies", "vector").join(
            assignments, "block"
        )
        by_tile = members.repartitionById(num_tasks, "task").groupBy("task", "number")
        return stage(
            by_tile.applyInArrow(join_tile, "u long, v long, links long"), "links"
        )

    return union_all(map(run_wave, range(num_waves)))


class IntervalJoin:
    """Recursive similarity join within a single task.

    Any input order produces the same links, but grid order is fastest.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        norms: np.ndarray,
        axes: np.ndarray,
        order: GridOrderConfig,
        origin: np.ndarray | float = 0.0,
    ):
        self._vectors = vectors
        self._norms = norms.ravel()
        self._order = order
        self._units = vectors / norms
        self._leading = self._units @ axes
        # The remaining axes add at most the product of the residual norms to a cosine.
        residual_norms = np.linalg.norm(self._units - self._leading @ axes.T, axis=1)
        self._screened = np.c_[self._leading, residual_norms].astype(np.float32)
        # Rank adjacent rows by the first axis where their signs differ (earlier is higher), or 0.
        orthant_codes = orthants(self._leading - origin)
        self._border_ranks = np.frexp(orthant_codes[:-1] ^ orthant_codes[1:])[1]
        self._box, self._cut = cache(self._measure_box), cache(self._find_cut)
        self.compared = self.multiplied = 0

    def links(
        self, left: Interval, right: Interval
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each linked pair once. The two intervals must be identical or disjoint."""
        if left[1] - left[0] < right[1] - right[0]:
            left, right = right, left
        (left_lows, left_highs), (right_lows, right_highs) = self._box(left), self._box(
            right
        )
        gaps = np.maximum(left_lows - right_highs, right_lows - left_highs).clip(0)
        if gaps @ gaps > self._order.epsilon**2:
            return
        if left[1] - left[0] <= self._order.leaf_vectors:
            for rows, columns in self._bands(left, right):
                yield self._compare(
                    *self._screen(rows, columns), is_one_interval=left == right
                )
            return
        first = (left[0], self._cut(left))
        second = (self._cut(left), left[1])
        self_join_pairs = (first, first), (first, second), (second, second)
        for pair in (
            self_join_pairs if left == right else ((first, right), (second, right))
        ):
            yield from self.links(*pair)

    def _measure_box(self, interval: Interval) -> tuple[np.ndarray, np.ndarray]:
        points = self._leading[slice(*interval)]
        return points.min(axis=0), points.max(axis=0)

    def _find_cut(self, interval: Interval) -> int:
        """Return the orthant boundary on the earliest axis that is closest to the midpoint."""
        ranks = self._border_ranks[interval[0] : interval[1] - 1]
        split_points = interval[0] + 1 + np.flatnonzero(ranks == ranks.max())
        return int(split_points[np.abs(2 * split_points - sum(interval)).argmin()])

    def _bands(
        self, left: Interval, right: Interval
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bands of positions in ``left``, each with its candidate matches in ``right``.

        Consider an axis on which the boxes are g apart, and two vectors at depths a and b inside
        them. Then (a + g + b)^2 >= (a + g)^2 + (b + g)^2 - g^2. Summing over these axes gives a
        lower bound on their distance in terms of each vector's distance to the other box.
        """
        (left_lows, left_highs), (right_lows, right_highs) = self._box(left), self._box(
            right
        )
        is_below = left_highs < right_lows
        separating_axes = np.flatnonzero(is_below | (right_highs < left_lows))
        left_face = np.where(is_below, left_highs, left_lows)[separating_axes]
        right_face = np.where(is_below, right_lows, right_highs)[separating_axes]
        max_sq_dist = self._order.epsilon**2 + np.square(left_face - right_face).sum()
        rows, row_sq_dists = self._nearest_first(left, separating_axes, right_face)
        columns, column_sq_dists = self._nearest_first(
            right, separating_axes, left_face
        )
        for band_start in range(0, len(rows), _BAND_VECTORS):
            start = band_start if left == right else 0
            if end := np.searchsorted(
                column_sq_dists, max_sq_dist - row_sq_dists[band_start], "right"
            ):
                yield rows[band_start : band_start + _BAND_VECTORS], columns[start:end]

    def _nearest_first(
        self, interval: Interval, axes: np.ndarray, corner: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return positions within epsilon of ``corner`` on ``axes`` and their squared distances."""
        sq_dists = np.square(self._leading[slice(*interval), axes] - corner).sum(axis=1)
        indices = np.flatnonzero(sq_dists <= self._order.epsilon**2)
        indices = indices[sq_dists[indices].argsort(kind="stable")]
        return interval[0] + indices, sq_dists[indices]

    def _screen(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter each side to the positions that may have a link to the other side."""
        upper_bounds = (
            self._screened.take(rows, axis=0) @ self._screened.take(columns, axis=0).T
        )
        self.compared += upper_bounds.size
        cutoff = self._order.threshold - _PREFILTER_TOLERANCE * self._screened.shape[1]
        has_candidate = upper_bounds.max(axis=1) >= cutoff
        return (
            rows[has_candidate],
            columns[(upper_bounds[has_candidate] >= cutoff).any(axis=0)],
        )

    def _compare(
        self, rows: np.ndarray, columns: np.ndarray, is_one_interval: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        threshold = self._order.threshold
        cosines = self._units[rows] @ self._units[columns].T
        self.multiplied += cosines.size
        candidates = np.flatnonzero(cosines >= threshold - _TOLERANCE)
        left = rows[candidates // len(columns)]
        right = columns[candidates % len(columns)]
        is_link = (
            left < right if is_one_interval else np.ones(len(candidates), dtype=bool)
        )
        # Rounding in a matrix product depends on its shape, so recompute borderline pairs one by one.
        borderline = np.flatnonzero(cosines.take(candidates) < threshold + _TOLERANCE)
        a, b = left[borderline], right[borderline]
        dot_products = (self._vectors[a] * self._vectors[b]).sum(axis=1)
        is_link[borderline] &= (
            dot_products / (self._norms[a] * self._norms[b]) >= threshold
        )
        return left[is_link], right[is_link]
