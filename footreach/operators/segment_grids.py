"""Spatial grids for snapping: cell assignment and distance expressions for points and segments.

``LineGrid`` handles planar segments and ``ArcGrid`` handles great-circle arcs. A probe is a query
point with its rounded coordinates in ``_lon`` and ``_lat``, plus the grid's ``probe_columns``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from footreach.functions import planar, sphere
from footreach.functions.crs import Albers
from footreach.functions.geodesy import EARTH_RADIUS_M, METRES_PER_DEGREE, haversine_mm
from footreach.functions.sphere import SPHERE, Sphere
from footreach.functions.sql import clamp, double
from footreach.operators.frames import choose_task_count
from footreach.operators.nearest import (
    GEOGRAPHIC_SPACE,
    nearest_regions,
    summarise_regions,
)
from footreach.operators.spatial import bbox_around, in_cells
from footreach.operators.vicinity import Vicinity
from footreach.sources.scratch import stage

SEARCH_RADII_M = (56.0, 640.0)
PROBE_METRIC_SPACE = replace(GEOGRAPHIC_SPACE, axes=("_lon", "_lat"))
PROJECTED_ENDS = ("x1", "y1", "x2", "y2")

_EXTENT = "greatest(abs(lon2 - lon1), abs(lat2 - lat1))"
# Cells much wider than a typical segment keep most segments and points in a single cell.
_MIN_CELL_M = 448.0
# Cells span more degrees of longitude than of latitude so that they are square at mid-latitudes.
_CELL_ASPECT = 1.5
# Beyond this latitude, the search radius spans too many cells for a grid search in degrees.
_MAX_GRID_LATITUDE = 85.0
# Long segments are split in successive passes into pieces of these sizes.
_PIECE_DEGREES = (0.5, 0.02)
# Up to this total extent, long segments cross too few cells to justify the cost of splitting.
_MAX_UNSPLIT_DEGREES = 200.0
# Upper bound on the search radius of any grid search, in degrees along either axis.
_MAX_SEARCH_RADIUS_EXPR = (
    f"({double(2 * max(SEARCH_RADII_M) / METRES_PER_DEGREE)}"
    f" / cos(radians(least(abs(lat), {double(_MAX_GRID_LATITUDE)}))))"
)
# Few segments exceed this length, and rounding always moves a point by less than the tolerance.
_SHORT_ARC_M = 5000.0
_ROUNDING_TOLERANCE_M = 2.0
_BBOX_CELL_M = 50_000.0
# Bounding box of a region's segment start points, in the coordinates that order clustered files.
_START_BBOX_AGGS = {
    "x_low": "min(x1)",
    "y_low": "min(y1)",
    "x_high": "max(x1)",
    "y_high": "max(y1)",
}


def with_projected_ends(segments: DataFrame, plane: Albers | Sphere) -> DataFrame:
    """Recompute ``x`` and ``y`` for both endpoints of each segment from longitude and latitude."""
    endpoint_exprs = [
        plane.columns(*(f"{axis}{end}" for axis in ("lon", "lat", "x", "y")))
        for end in (1, 2)
    ]
    return segments.drop(*PROJECTED_ENDS).selectExpr(
        "*", *endpoint_exprs[0], *endpoint_exprs[1]
    )


def _cell_size_m(reach_m: float) -> float:
    return max(2 * reach_m, _MIN_CELL_M)


def _interpolate_position(fraction: str) -> list[str]:
    return [f"({axis}1 + {fraction} * ({axis}2 - {axis}1))" for axis in ("lon", "lat")]


@dataclass(frozen=True)
class LineGrid:
    """Grid for planar segments, whose closest point is found on ``plane``.

    That point is interpolated in degrees, so the grid is also in degrees. Points whose search
    radius would wrap around a pole or the antimeridian match no segments.
    """

    plane: Albers

    box = (
        "least(lon1, lon2)",
        "least(lat1, lat2)",
        "greatest(lon1, lon2)",
        "greatest(lat1, lat2)",
    )
    fraction = planar.closest_fraction("_x", "_y", "x1", "y1", "x2", "y2")
    leg_mm = haversine_mm("_lon", "_lat", *_interpolate_position("fraction"))

    @property
    def probe_columns(self) -> list[str]:
        return self.plane.columns("_lon", "_lat", "_x", "_y")

    def described(self, segments: DataFrame) -> DataFrame:
        """Return the segments with all columns that ``box`` references."""
        return segments

    def measurable(self, candidates: DataFrame) -> DataFrame:
        """Derive the inputs of ``fraction`` and ``leg_mm`` after the join, so they are not shuffled."""
        return with_projected_ends(candidates, self.plane)

    def near(self, points: DataFrame, segments: DataFrame) -> DataFrame:
        """Prefilter clustered segments to a superset of those within the maximum search radius."""
        vicinity = Vicinity.of(
            points,
            bbox_around("lon", "lat", _MAX_SEARCH_RADIUS_EXPR),
            max(_PIECE_DEGREES),
        )
        return vicinity.select(segments, "lon", "lat")

    def stretches(self, points: DataFrame, segments: DataFrame) -> DataFrame:
        """Return the subsegments to search, each bounded by the fractions ``_start`` and ``_end``.

        One misplaced node can make a segment thousands of kilometres long. Such segments are split
        into pieces, and only the pieces in regions that contain points are kept.
        """
        unsplit = segments.selectExpr("*", "0D AS _start", "1D AS _end")
        is_long = f"{_EXTENT} > {double(max(_PIECE_DEGREES))}"
        pieces = unsplit.where(is_long)
        if (
            pieces.selectExpr(f"nvl(sum({_EXTENT}), 0)").first()[0]
            <= _MAX_UNSPLIT_DEGREES
        ):
            return unsplit
        for piece_degrees in _PIECE_DEGREES:
            pieces = stage(
                _split_segments_near_points(points, pieces, piece_degrees),
                "long-segments",
            )
        return unsplit.where(f"NOT {is_long}").unionByName(pieces)

    def cells_in_reach(self, probes: DataFrame, reach_m: float) -> DataFrame:
        """Explode each probe into one row per grid cell in its search box."""
        radius_degrees = reach_m / METRES_PER_DEGREE
        lat_radius = double(radius_degrees)
        aspect = double(_CELL_ASPECT)
        lon_radius = f"{lat_radius} / cos(radians(abs(_lat) + {lat_radius}))"
        is_on_grid = f"abs(_lat) <= {double(_MAX_GRID_LATITUDE)} AND abs(_lon) + {lon_radius} < 180D"
        probes = probes.selectExpr("*", f"if({is_on_grid}, {lon_radius}, 0D) AS _wide")
        bbox = [
            bound
            for sign in "-+"
            for bound in (
                f"(_lon {sign} _wide) / {aspect}",
                f"_lat {sign} {lat_radius}",
            )
        ]
        return in_cells(probes, bbox, _cell_size_m(reach_m) / METRES_PER_DEGREE)

    def cells_crossed(self, subsegments: DataFrame, reach_m: float) -> DataFrame:
        """Explode each subsegment into the cells it crosses, rather than its whole bounding box."""
        cell_height = _cell_size_m(reach_m) / METRES_PER_DEGREE
        u1, v1, u2, v2 = endpoint_cols = "_u1", "_v1", "_u2", "_v2"
        grid_coords = [
            f"{coord} / {double(cell_size)}"
            for fraction in ("_start", "_end")
            for coord, cell_size in zip(
                _interpolate_position(fraction),
                (cell_height * _CELL_ASPECT, cell_height),
            )
        ]

        def grid_column_at(row: str, horizontal_fallback: str) -> str:
            row_fraction = clamp(
                f"coalesce(try_divide({row} - {v1}, {v2} - {v1}), {horizontal_fallback})"
            )
            return f"floor({u1} + {row_fraction} * ({u2} - {u1}))"

        column_range = f"sequence({grid_column_at('_row', '0D')}, {grid_column_at('_row + 1', '1D')})"
        return (
            subsegments.selectExpr(
                "*",
                *(
                    f"{expr} AS {name}"
                    for expr, name in zip(grid_coords, endpoint_cols)
                ),
            )
            .selectExpr("*", f"explode(sequence(floor({v1}), floor({v2}))) AS _row")
            .selectExpr("*", f"explode({column_range}) AS _column")
            .selectExpr("*", f"{planar.cell_id('_column', '_row')} AS cell")
            .drop("_start", "_end", *endpoint_cols, "_column", "_row")
        )

    def in_reach(self, reach_m: float) -> str:
        """Return a cheap join predicate that holds for all probe-segment pairs within ``reach_m``."""
        (west, south, east, north), lat_radius = self.box, double(
            reach_m / METRES_PER_DEGREE
        )
        return f"""_wide > 0 AND _lat >= {south} - {lat_radius} AND _lat <= {north} + {lat_radius}
            AND _lon >= {west} - _wide AND _lon <= {east} + _wide"""


def _split_segments_near_points(
    points: DataFrame, subsegments: DataFrame, piece_degrees: float
) -> DataFrame:
    """Split subsegments to at most ``piece_degrees``, keeping pieces that may be in range of a point."""
    piece_count = f"ceil((_end - _start) * {_EXTENT} / {double(piece_degrees)})"
    pieces = subsegments.repartition(choose_task_count(points)).selectExpr(
        "*", f"{piece_count} AS _count"
    )
    pieces = pieces.selectExpr(
        "*", "explode(sequence(1, _count)) AS _piece"
    ).selectExpr(
        "* EXCEPT (_start, _end, _count, _piece)",
        "_start + (_end - _start) * (_piece - 1) / _count AS _start",
        "_start + (_end - _start) * _piece / _count AS _end",
    )
    midpoint = _interpolate_position("(_start + _end) / 2")
    pieces = pieces.selectExpr(
        "*", f"{planar.point_to_cell_id(*midpoint, piece_degrees)} AS cell"
    )
    search_bbox = bbox_around(
        "lon", "lat", f"({double(piece_degrees / 2)} + {_MAX_SEARCH_RADIUS_EXPR})"
    )
    search_cells = (
        in_cells(points, search_bbox, piece_degrees).select("cell").distinct()
    )
    return pieces.join(search_cells, "cell", "left_semi").drop("cell")


class ArcGrid:
    """The ``LineGrid`` interface for arcs, on the seamless disc projection of ``Sphere``."""

    probe_columns = (
        *SPHERE.columns("_lon", "_lat", "_x", "_y"),
        *sphere.unit_vector("_lon", "_lat", "_p"),
    )
    box = "_mid_lon - _wide", "_mid_lat - _high", "_mid_lon + _wide", "_mid_lat + _high"
    fraction = sphere.closest_fraction("_p")
    leg_mm = sphere.arc_distance_mm("_p", sphere.interpolate_arc("fraction"))

    def described(self, segments: DataFrame) -> DataFrame:
        """Add the bounds of the spherical cap centred on each arc's midpoint.

        An arc can extend outside the bounding box of its endpoints, but never outside this cap.
        """
        lon, lat = sphere.vector_to_lon_lat(sphere.interpolate_arc("0.5D"))
        cap_exprs = (
            f"{lon} AS _mid_lon",
            f"{lat} AS _mid_lat",
            "degrees(_angle) / 2D AS _high",
        )
        lon_radius = (
            "degrees(asin(least(sin(radians(_high)) / cos(radians(_mid_lat)), 1D)))"
        )
        with_caps = _with_arcs(segments).selectExpr("*", *cap_exprs)
        return with_caps.selectExpr(
            "*", f"if(abs(_mid_lat) + _high < 90, {lon_radius}, 180D) AS _wide"
        )

    def near(self, points: DataFrame, segments: DataFrame) -> DataFrame:
        """Prefilter short arcs by endpoint proximity. Keep all long arcs, which may pass anywhere."""
        search_radius = double(
            max(SEARCH_RADII_M) + _SHORT_ARC_M / 2 + _ROUNDING_TOLERANCE_M
        )
        bbox = bbox_around(*SPHERE.project("lon", "lat"), search_radius)
        is_long = f"length_mm > {int(_SHORT_ARC_M * 1000)}L"
        return Vicinity.of(points, bbox, _BBOX_CELL_M).select(
            segments, "x", "y", also=is_long
        )

    def stretches(self, points: DataFrame, segments: DataFrame) -> DataFrame:
        return _with_arcs(segments)

    def measurable(self, candidates: DataFrame) -> DataFrame:
        return _with_arcs(candidates)

    def cells_in_reach(self, probes: DataFrame, reach_m: float) -> DataFrame:
        return in_cells(
            probes, bbox_around("_x", "_y", double(reach_m)), _cell_size_m(reach_m)
        )

    def cells_crossed(self, subsegments: DataFrame, reach_m: float) -> DataFrame:
        """Split arcs into pieces no longer than a cell, and explode each piece into its cells.

        Each piece lies within ``_half`` of its midpoint. Both are rounded to whole metres so that
        they compress well in a shuffle; ``_half`` includes a margin for the rounding.
        """
        arc_length = f"_angle * {double(EARTH_RADIUS_M)}"
        cell_size = _cell_size_m(reach_m)
        x, y = SPHERE.project("_mid_lon", "_mid_lat")
        lon, lat = sphere.vector_to_lon_lat(sphere.interpolate_arc("_share"))
        pieces = (
            subsegments.selectExpr(
                "*", f"floor({arc_length} / {double(cell_size)}) + 1 AS _count"
            )
            .selectExpr("*", "explode(sequence(1, _count)) AS _piece")
            .selectExpr("*", "(_piece - 0.5D) / _count AS _share")
            .selectExpr("*", f"ceil({arc_length} / _count / 2) + 1 AS _half")
            .selectExpr("*", f"{lon} AS _mid_lon", f"{lat} AS _mid_lat")
            .selectExpr("*", f"rint({x}) AS _mid_x", f"rint({y}) AS _mid_y")
        )
        return in_cells(pieces, bbox_around("_mid_x", "_mid_y", "_half"), cell_size)

    def in_reach(self, reach_m: float) -> str:
        return f"{planar.distance('_x', '_y', '_mid_x', '_mid_y')} <= _half + {double(reach_m)}"


def grid_for_plane(plane: Albers | Sphere) -> LineGrid | ArcGrid:
    return ArcGrid() if isinstance(plane, Sphere) else LineGrid(plane)


def segment_regions(
    segments: DataFrame, plane: Albers | Sphere, scope: Sequence[str]
) -> DataFrame:
    """Build a spatial index of snappable segments, with about one row per 20 km square."""
    grid = grid_for_plane(plane)
    bbox_aggs = (f"{expr} AS {name}" for name, expr in _START_BBOX_AGGS.items())
    return summarise_regions(
        grid.described(segments.where("startpoint")),
        grid.box,
        PROBE_METRIC_SPACE,
        scope,
        *bbox_aggs,
    )


def in_nearest_regions(
    probes: DataFrame, segments: DataFrame, regions: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Prefilter clustered segments to a subset that includes each probe's nearest segment.

    ``regions`` is the index returned by ``segment_regions``.
    """
    candidate_regions = nearest_regions(probes, regions, PROBE_METRIC_SPACE, scope)
    return Vicinity.of(candidate_regions, list(_START_BBOX_AGGS), _BBOX_CELL_M).select(
        segments, "x", "y"
    )


def _with_arcs(segments: DataFrame) -> DataFrame:
    for exprs in sphere.arc_columns():
        aliases = (expr.rpartition(" AS ")[2] for expr in exprs)
        segments = segments.drop(*aliases).selectExpr("*", *exprs)
    return segments
