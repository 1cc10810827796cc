"""Build polygon outlines for maps, including dissolved buffers.

An outline has ``polygons`` (a list of parts, each a list of closed rings of projected ``[x, y]``
coordinates), the same geometry as ``wkt``, and ``n_holes``, ``area_m2`` and ``perimeter_m``.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footreach.functions import planar
from footreach.functions.sql import double
from footreach.kernels import rings
from footreach.kernels.arrays import in_chunks
from footreach.operators.frames import aggregate, join_lookup, choose_task_count
from footreach.operators.spatial import radius_join
from footreach.sources.scratch import stage

_OUTLINE_SCHEMA = "n_holes long, area_m2 double, perimeter_m double, polygons array<array<array<array<double>>>>"
_MIN_HOLE_M2 = 1.0
_EPSILON = 1e-9
_OUTLINES_PER_BATCH = 256


def dissolve_buffers(
    points: DataFrame,
    group_col: str,
    radius: float,
    n_sides: int,
    tile_m: float = 4096.0,
) -> DataFrame:
    """Return the outline of the union of the buffers around each group's projected points.

    Spatial joins find the parts of buffer edges that no other buffer covers, which are stitched
    into paths per tile. Only these paths, which form the final boundary, are collected per group.
    """
    if n_sides % 2:
        raise ValueError("buffers to dissolve need an even number of sides")
    centres = stage(points.select(group_col, "x", "y").distinct(), "buffer-centres")
    candidates = centres.selectExpr("*", f"sequence(0, {n_sides - 1}) AS open_sides")
    extreme_points = _outermost_in_crowds(centres, group_col, radius, n_sides)
    if not extreme_points.isEmpty():
        # In dense cells a few buffers cover most edges; prune those before the full neighbour join.
        uncovered = _find_uncovered_edges(
            candidates, extreme_points, group_col, radius, n_sides
        )
        uncovered = aggregate(
            uncovered, centres.columns, "collect_set(side) AS open_sides"
        )
        candidates = stage(uncovered, "buffer-sides")
    ring_expr = planar.buffer_ring("x", "y", radius, n_sides)
    endpoint_exprs = (
        f"ring[side].{axis} + {end} * (ring[(side + 1) % {n_sides}].{axis} - ring[side].{axis})"
        for end in ("start", "finish")
        for axis in "xy"
    )
    segments = (
        _find_uncovered_edges(candidates, centres, group_col, radius, n_sides)
        .selectExpr("*", f"{ring_expr} AS ring")
        .selectExpr(group_col, f"array({', '.join(endpoint_exprs)}) AS piece")
        .selectExpr(
            "*", f"{planar.point_to_cell_id('piece[0]', 'piece[1]', tile_m)} AS tile"
        )
    )

    def stitch_tile_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stitched = [
                _chain_pieces(coords.values.to_numpy(), tile_m)
                for coords in batch["numbers"]
            ]
            yield batch.set_column(
                2, "numbers", pa.array(stitched, batch["numbers"].type)
            )

    def close_rings(coords: np.ndarray) -> list[np.ndarray]:
        vertices = coords.view(complex)
        paths = np.split(vertices, np.flatnonzero(np.isnan(vertices)) + 1)[:-1]
        return rings.stitch_rings([path[:-1] for path in paths])

    tiles = aggregate(
        segments, [group_col, "tile"], "flatten(collect_list(piece)) AS numbers"
    )
    tiles = tiles.repartition(choose_task_count(tiles), group_col, "tile")
    paths = tiles.mapInArrow(stitch_tile_paths, tiles.schema)
    return draw_outlines(
        aggregate(paths, [group_col], "flatten(collect_list(numbers)) numbers"),
        close_rings,
    )


def draw_outlines(
    groups: DataFrame, to_rings: Callable[[np.ndarray], list[np.ndarray]]
) -> DataFrame:
    """Replace each row's ``numbers`` with the outline columns built from ``to_rings(numbers)``."""
    outline_schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    output_schema = StructType([*groups.drop("numbers").schema, *outline_schema])
    arrow_schema = to_arrow_schema(outline_schema)

    def build_outline_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = in_chunks(batches, _OUTLINES_PER_BATCH)
        for batch in (part for chunk in chunks for part in chunk.to_batches()):
            rows = [
                _measure_outline(to_rings(coords.values.to_numpy()))
                for coords in batch["numbers"]
            ]
            outlines = pa.RecordBatch.from_pylist(rows, arrow_schema)
            columns = [*batch.drop_columns("numbers").columns, *outlines.columns]
            yield pa.record_batch(columns, names=output_schema.names)

    def format_wkt_list(array_expr: str, var_name: str, element_expr: str) -> str:
        return f"'(' || array_join(transform({array_expr}, {var_name} -> {element_expr}), ', ') || ')'"

    ring_wkt = format_wkt_list(
        "ring", "p", "concat_ws(' ', p[0]::decimal(20, 6), p[1]::decimal(20, 6))"
    )
    wkt = f"""if(size(polygons) = 1, 'POLYGON ' || {format_wkt_list("polygons[0]", "ring", ring_wkt)},
        'MULTIPOLYGON ' || {format_wkt_list("polygons", "part", format_wkt_list("part", "ring", ring_wkt))})"""
    return groups.mapInArrow(build_outline_batches, output_schema).selectExpr(
        "*", f"{wkt} AS wkt"
    )


def _chain_pieces(segment_coords: np.ndarray, tile_m: float) -> np.ndarray:
    """Stitch segments (four floats each) into NaN-terminated paths (two floats per vertex)."""
    paths = rings.stitch_paths(*segment_coords.view(complex).reshape(-1, 2).T, tile_m)
    return np.concatenate([np.append(path, np.nan) for path in paths]).view(float)


def _outermost_in_crowds(
    centres: DataFrame, group_col: str, radius: float, n_sides: int
) -> DataFrame:
    """Return the extreme point in each direction for cells with more than ``n_sides`` points."""
    cell_key = ["cell", group_col]
    gridded = centres.selectExpr(
        "*", f"{planar.point_to_cell_id('x', 'y', radius)} AS cell"
    )
    dense_cells = gridded.groupBy(*cell_key).count().where(f"count > {n_sides}")
    extreme_exprs = ", ".join(
        f"max_by(struct(x, y), x * {double(dx)} + y * {double(dy)})"
        for dx, dy in planar.buffer_offsets(1.0, n_sides)
    )
    dense_points = join_lookup(gridded, dense_cells, cell_key, "inner")
    extreme_points = aggregate(
        dense_points, cell_key, f"array_distinct(array({extreme_exprs})) AS spots"
    )
    return stage(
        extreme_points.selectExpr(group_col, "inline(spots)"), "outermost-centres"
    )


def _find_uncovered_edges(
    candidates: DataFrame,
    neighbours: DataFrame,
    group_col: str,
    radius: float,
    n_sides: int,
) -> DataFrame:
    """Return the ``start`` to ``finish`` intervals of buffer edges outside all neighbours' buffers.

    Each neighbour is rotated into the edge's local frame: ``outward`` along its normal and
    ``along`` its direction. Each edge of the neighbour's buffer then bounds the covered interval.
    Ties between collinear edges are broken by position: the westernmost buffer covers the other.
    """
    sector_angle = 2 * math.pi / n_sides
    apothem = radius * math.cos(sector_angle / 2)
    edge_length = 2 * radius * math.sin(sector_angle / 2)
    bounds: dict[bool, list[str]] = {True: ["1D"], False: ["0D"]}
    for angle in (
        step * sector_angle for step in range(1, n_sides) if 2 * step != n_sides
    ):
        clearance = f"{double(apothem)} + (outward - {double(apothem)}) * {double(math.cos(angle))}"
        intersection = f"0.5D + (along + ({clearance}) / {double(math.sin(angle))}) / {double(edge_length)}"
        bounds[math.sin(angle) > 0].append(intersection)
    normal_angle = f"(side + 0.5D) * {double(sector_angle)}"
    tolerance = double(_EPSILON)
    edge_key = ["x", "y", "side", group_col]
    low = f"greatest({', '.join(bounds[False])})"
    high = f"least({', '.join(bounds[True])})"
    overlaps_edge_line = f"""if(dx < 0 OR (dx = 0 AND dy < 0), outward >= -{tolerance}, outward > {tolerance})
        AND outward <= {double(2 * apothem)} + {tolerance}"""
    covered = (
        radius_join(candidates, neighbours, 2 * radius, scope=[group_col])
        .selectExpr("centre.*", "point.x - centre.x AS dx", "point.y - centre.y AS dy")
        .selectExpr("*", "explode(open_sides) AS side")
        .selectExpr(
            "*",
            f"dx * cos({normal_angle}) + dy * sin({normal_angle}) AS outward",
            f"dy * cos({normal_angle}) - dx * sin({normal_angle}) AS along",
        )
        .selectExpr(
            *edge_key,
            f"inline(if({overlaps_edge_line}, array(struct({low} AS low, {high} AS high)), NULL))",
        )
        .where("low < high")
    )
    # Intervals that contain the same edge endpoint are merged map-side, before the shuffle.
    sentinels = candidates.selectExpr(
        "x", "y", group_col, "explode(open_sides) side", "1D low", "1D high"
    )
    intervals = covered.unionByName(sentinels).selectExpr(
        "*", "if(high = 1D, 1D, low) AS family"
    )
    merged = aggregate(
        intervals, [*edge_key, "family"], "min(low) AS low", "max(high) AS high"
    )
    prev_max_high = f"""coalesce(max(high) OVER (PARTITION BY {", ".join(edge_key)}
        ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D)"""
    gaps = merged.selectExpr(*edge_key, f"{prev_max_high} AS start", "low AS finish")
    return gaps.where(f"finish > start + {tolerance}")


def _measure_outline(outline_rings: list[np.ndarray]) -> dict:
    areas = [rings.signed_area(ring) for ring in outline_rings]
    return {
        "n_holes": sum(area <= -_MIN_HOLE_M2 for area in areas),
        "area_m2": sum(areas),
        "perimeter_m": sum(np.abs(np.diff(ring)).sum() for ring in outline_rings),
        "polygons": rings.as_coordinates(rings.nest_rings(outline_rings)),
    }
