"""Snap points to their nearest walkable segment, with no distance limit.

Nearly all points lie beside a street, so the search starts with a small radius and expands only for
unresolved points. A match is accepted once it is closer than any unsearched segment can be.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from footreach.functions.geodesy import quantize
from footreach.functions.sql import double
from footreach.operators.frames import aggregate, join_lookup, union_all
from footreach.operators.joins import JoinSide, salted_join
from footreach.operators.nearest import nearest_candidates
from footreach.operators.network import Network
from footreach.operators.packing import pack_positions, unpack_positions
from footreach.operators.segment_grids import (
    PROBE_METRIC_SPACE,
    SEARCH_RADII_M,
    ArcGrid,
    LineGrid,
    grid_for_plane,
    in_nearest_regions,
)
from footreach.session import run_concurrently
from footreach.sources.scratch import stage, stage_and_count, ensure_staged

SNAP_COLUMNS = ("snap_mm", "way_id", "seq", "fraction")

_QUANTIZED_COORDS = quantize("lon"), quantize("lat")


def snap_to_network(points: DataFrame, network: Network) -> DataFrame:
    """Add ``way_id``, ``seq``, ``fraction`` and ``snap_mm`` to distinct points with valid coordinates.

    Points are first rounded to 1e-5 degrees. Ties are broken by lowest ``way_id``, then ``seq``.
    All four columns are null only if the point's network has no ``startpoint`` segment.
    """
    segments = network.segments.where("startpoint").selectExpr(
        *network.scope,
        "way_id",
        "seq",
        *(f"{axis}{end}" for end in (1, 2) for axis in ("lon", "lat", "x", "y")),
    )
    segments = replace(network, segments=segments).staged().segments
    points, input_cols, snapped_dfs = (
        ensure_staged(points, "points"),
        points.columns,
        [],
    )
    grid = grid_for_plane(network.plane)
    nearby_segments = grid.near(points, segments) if network.is_clustered else segments
    subsegments = grid.stretches(points, nearby_segments)
    for radius_m in SEARCH_RADII_M:
        is_resolved = f"coalesce(snap_mm < {double(radius_m * 1000 - 1)}, false)"
        candidates = _find_candidate_segments(
            points, subsegments, radius_m, grid, network.scope
        )
        nearest = _select_nearest_segment(points, candidates, grid)
        staged_snaps, unresolved_count = stage_and_count(
            nearest, "snaps", f"NOT {is_resolved}", is_bulky=True
        )
        if not unresolved_count:
            return union_all([*snapped_dfs, staged_snaps])
        snapped_dfs.append(staged_snaps.where(is_resolved))
        points = staged_snaps.where(f"NOT {is_resolved}").select(*input_cols)
    probes = _probes(points, grid)
    if network.is_clustered:
        segments = in_nearest_regions(probes, segments, network.regions, network.scope)
    segments_with_bbox = grid.described(segments)
    candidates = nearest_candidates(
        probes, segments_with_bbox, grid.box, PROBE_METRIC_SPACE, network.scope
    )
    return union_all(
        [
            *snapped_dfs,
            stage(
                _select_nearest_segment(points, candidates, grid),
                "snaps",
                is_bulky=True,
            ),
        ]
    )


def snap_stacked(points: DataFrame, network: Network) -> DataFrame:
    """Like ``snap_to_network``, but allow duplicate positions and snap each position only once."""
    position_cols = ["lon", "lat", *network.scope]
    distinct_positions, network = run_concurrently(
        points.sparkSession,
        lambda: stage(points.select(*position_cols).distinct(), "positions"),
        network.staged,
    )
    return join_lookup(
        points, snap_to_network(distinct_positions, network), position_cols
    )


def snap_remaining(points: DataFrame, network: Network, known: DataFrame) -> DataFrame:
    """Like ``snap_stacked``, but reuse the snaps in ``known`` and search only for the rest."""
    position_cols = ["lon", "lat", *network.scope]
    known_snaps = known.where("seq IS NOT NULL").select(*position_cols, *SNAP_COLUMNS)
    packed_points = pack_positions(points)
    known_snaps = pack_positions(known_snaps)
    key_cols = known_snaps.drop(*SNAP_COLUMNS).columns
    join_key_expr = f"struct({', '.join(key_cols)}) AS _position"
    first_aggs = (f"first({name}) AS {name}" for name in SNAP_COLUMNS)
    known_snaps = aggregate(
        known_snaps.selectExpr(join_key_expr, *SNAP_COLUMNS), ["_position"], *first_aggs
    )
    joined = (
        packed_points.selectExpr("*", join_key_expr)
        .join(known_snaps, "_position", "left")
        .drop("_position")
    )
    joined, unmatched_count = stage_and_count(
        joined, "snaps", "seq IS NULL", is_bulky=True
    )
    joined = unpack_positions(joined)
    if not unmatched_count:
        return joined
    new_snaps = snap_stacked(
        joined.where("seq IS NULL").select(*points.columns), network
    )
    return joined.where("seq IS NOT NULL").unionByName(new_snaps)


def _probes(points: DataFrame, grid: LineGrid | ArcGrid) -> DataFrame:
    """Add the rounded coordinates ``_lon`` and ``_lat``, and the grid's ``probe_columns``."""
    rounded = points.selectExpr(
        "*", f"{_QUANTIZED_COORDS[0]} AS _lon", f"{_QUANTIZED_COORDS[1]} AS _lat"
    )
    return rounded.selectExpr("*", *grid.probe_columns)


def _find_candidate_segments(
    points: DataFrame,
    subsegments: DataFrame,
    reach_m: float,
    grid: LineGrid | ArcGrid,
    scope: Sequence[str],
) -> DataFrame:
    """Join each point to all segments that may pass within ``reach_m`` of it.

    If there are few enough points, they are broadcast and the segments are not shuffled.
    Otherwise, only segments in cells that contain a point are shuffled.
    """

    def explode_probe_cells(df: DataFrame) -> DataFrame:
        return pack_positions(grid.cells_in_reach(_probes(df, grid), reach_m))

    probe_side = JoinSide(points, explode_probe_cells, is_view=True, is_sparse=True)
    segment_side = JoinSide(
        subsegments, partial(grid.cells_crossed, reach_m=reach_m), is_view=True
    )
    return salted_join(segment_side, probe_side, "cell", scope, grid.in_reach(reach_m))


def _select_nearest_segment(
    points: DataFrame, candidates: DataFrame, grid: LineGrid | ArcGrid
) -> DataFrame:
    """Return each point with its nearest candidate segment, or nulls if it has no candidates."""
    point_cols = [
        "lon",
        "lat",
        *(name for name in points.columns if name not in ("lon", "lat")),
    ]
    points, candidates = pack_positions(points), grid.measurable(
        pack_positions(candidates)
    )
    key_cols = points.columns
    candidate_snaps = candidates.selectExpr(
        "*", f"{grid.fraction} AS fraction"
    ).selectExpr(
        *key_cols, f"struct({grid.leg_mm} AS snap_mm, way_id, seq, fraction) AS snap"
    )
    nearest = aggregate(
        union_all([candidate_snaps, points]), key_cols, "min(snap) AS snap"
    )
    return unpack_positions(nearest).selectExpr(*point_cols, "snap.*")
