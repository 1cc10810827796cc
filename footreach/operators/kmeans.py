"""Distributed k-means over many groups of arbitrary size.

Each group is initialised within a single task from points aggregated onto a bounded-size grid.
Lloyd iterations over the full table then refine the centroids, skipping groups that have converged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.functions.sql import double
from footreach.operators.frames import aggregate, join_lookup, union_all
from footreach.sources.scratch import stage

_CONVERGENCE_TOLERANCE_M = 0.25


def kmeans(points: DataFrame, group_col: str, k: int, grid: int = 256) -> DataFrame:
    """Add a ``cluster`` index to distinct points with columns ``x``, ``y`` and weight ``n``.

    Each group gets ``k`` clusters, or one per point if it has fewer than ``k`` points.
    """
    points = stage(points, "kmeans-points")
    centroids = _first_centres(points, group_col, k, grid)
    converged = []
    while True:
        step = stage(_lloyd_step(points, centroids, group_col), "centres")
        converged.append(step.where("is_settled").select(group_col, "centres"))
        centroids = step.where("NOT is_settled").selectExpr(
            group_col, "k", "moved AS centres"
        )
        if centroids.isEmpty():
            return _assign_clusters(points, union_all(converged), group_col).select(
                *points.columns, "cluster"
            )


def _first_centres(points: DataFrame, group_col: str, k: int, grid: int) -> DataFrame:
    cell_size_expr = (
        f"greatest(max(x) - min(x), max(y) - min(y), 1e-6D) / {grid} AS cell"
    )
    extents = aggregate(
        points, [group_col], cell_size_expr, f"int(least(count(*), {k})) AS k"
    )
    cell_exprs = (f"floor({axis} / cell) AS cell_{axis}" for axis in "xy")
    gridded = join_lookup(points, extents, [group_col]).selectExpr("*", *cell_exprs)
    summary = aggregate(
        gridded, [group_col, "k", "cell_x", "cell_y"], *_means(), "sum(n) AS weight"
    )

    def fit_group(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("cell_x", "ascending"), ("cell_y", "ascending")])
        coords = cells["mean_x"].to_numpy() + 1j * cells["mean_y"].to_numpy()
        centroids = _local_centres(
            coords, cells["weight"].to_numpy(), cells["k"][0].as_py()
        )
        centroid_array = pa.array(
            [[{"x": centroid.real, "y": centroid.imag} for centroid in centroids]]
        )
        return (
            cells.select([group_col, "k"])
            .slice(0, 1)
            .append_column("centres", centroid_array)
        )

    key_type = points.schema[group_col].dataType.simpleString()
    schema = (
        f"{group_col} {key_type}, k int, centres array<struct<x: double, y: double>>"
    )
    return summary.groupBy(group_col).applyInArrow(fit_group, schema)


def _local_centres(coords: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Fit weighted k-means to complex coordinates ``x + iy`` using farthest-point initialisation."""
    centroids = coords[[weights.argmax()]]
    while len(centroids) < min(k, len(coords)):
        centroids = np.append(
            centroids, coords[np.abs(coords[:, None] - centroids).min(axis=1).argmax()]
        )
    while True:
        labels = np.abs(coords[:, None] - centroids).argmin(axis=1)
        cluster_masks = [labels == cluster for cluster in np.unique(labels)]
        updated = np.array(
            [np.average(coords[mask], weights=weights[mask]) for mask in cluster_masks]
        )
        if (
            len(updated) == len(centroids)
            and np.abs(updated - centroids).max() < _CONVERGENCE_TOLERANCE_M / 100
        ):
            return updated
        centroids = updated


def _assign_clusters(
    points: DataFrame, centroids: DataFrame, group_col: str
) -> DataFrame:
    distances = "transform(centres, (c, i) -> struct(hypot(c.x - x, c.y - y) AS gap, i AS cluster))"
    joined = join_lookup(points, centroids, [group_col], "inner")
    return joined.selectExpr("*", f"array_min({distances}) AS nearest").select(
        "*", "nearest.*"
    )


def _lloyd_step(points: DataFrame, centroids: DataFrame, group_col: str) -> DataFrame:
    """Update centroids to their cluster means, reseeding an empty cluster with the farthest point."""
    clusters = aggregate(
        _assign_clusters(points, centroids, group_col),
        [group_col, "k", "centres", "cluster"],
        *_means(),
        "max(struct(gap, struct(x, y) AS spot)) AS worst",
    )
    means = "sort_array(collect_list(struct(mean_x AS x, mean_y AS y)))"
    max_shift = "max(hypot(mean_x - centres[cluster].x, mean_y - centres[cluster].y))"
    has_all_clusters = "(count(*) = k OR max(worst).gap = 0)"
    return aggregate(
        clusters,
        [group_col, "k", "centres"],
        f"if({has_all_clusters}, {means}, array_append({means}, max(worst).spot)) AS moved",
        f"{has_all_clusters} AND {max_shift} <= {double(_CONVERGENCE_TOLERANCE_M)} AS is_settled",
    )


def _means() -> list[str]:
    return [f"sum(n * {axis}) / sum(n) AS mean_{axis}" for axis in "xy"]
