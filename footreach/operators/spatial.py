"""Point projection, and distance joins implemented as equi-joins on grid cells."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from footreach.functions import planar
from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers, Crs
from footreach.functions.geodesy import has_valid_coordinates
from footreach.functions.sql import double, is_finite, literal
from footreach.operators.frames import aggregate, evaluate_once
from footreach.operators.joins import JoinSide, salted_join

DEFAULT_RADIUS_M = 500.0

# Cell id offsets for the 3x3 neighbourhood of a cell, including the cell itself.
NEIGHBOUR_CELL_OFFSETS = tuple(
    (column << 32) + row for column in (-1, 0, 1) for row in (-1, 0, 1)
)

_PREFIXED_XY_COLUMNS = "x AS _x", "y AS _y"


def project(points: DataFrame, plane: Albers = DEFAULT_PLANAR_CRS) -> DataFrame:
    """Keep points with valid ``lon`` and ``lat``, and add projected ``x`` and ``y`` in metres."""
    return points.where(has_valid_coordinates()).selectExpr("*", *plane.columns())


def sites(
    points: DataFrame,
    *agg_exprs: str,
    scope: Sequence[str] = (),
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Group points with valid coordinates by position, apply ``agg_exprs`` and project the result.

    Geocoders often assign many addresses the same position. Deduplicating them into sites means
    each position is processed only once.
    """
    key_cols = ["lon", "lat", *scope]
    valid_points = points.where(has_valid_coordinates())
    sites = (
        aggregate(valid_points, key_cols, *agg_exprs)
        if agg_exprs
        else valid_points.select(*key_cols).distinct()
    )
    return sites.selectExpr("*", *plane.columns())


def to_wgs84(
    points: DataFrame, crs: str, systems: Mapping[str, Crs] | Mapping[int, Crs]
) -> DataFrame:
    """Add ``status``, ``lon`` and ``lat`` to points with ``x`` and ``y`` in mixed coordinate systems.

    The expression ``crs`` selects one of ``systems``; null means WGS84. The status is 'bad_crs',
    'unplaced' or 'ok', and only 'ok' rows get coordinates.
    """
    unprojected = {
        literal(name): system.unproject("x", "y") for name, system in systems.items()
    }
    coord_exprs = [
        f"CASE {crs} {' '.join(f'WHEN {name} THEN {coords[axis]}' for name, coords in unprojected.items())}"
        f" ELSE {source_col} END AS _{alias}"
        for axis, (source_col, alias) in enumerate((("x", "lon"), ("y", "lat")))
    ]
    status_expr = f"""CASE
        WHEN {crs} NOT IN ({", ".join(unprojected)}) THEN 'bad_crs'
        WHEN {is_finite("x")} AND {is_finite("y")} AND {has_valid_coordinates("_lon", "_lat")} THEN 'ok'
        ELSE 'unplaced' END"""
    return (
        points.selectExpr("*", *coord_exprs)
        .selectExpr("*", evaluate_once(status_expr, "status"))
        .selectExpr(
            "*",
            "if(status = 'ok', _lon, NULL) lon",
            "if(status = 'ok', _lat, NULL) lat",
        )
        .drop("_lon", "_lat")
    )


def buffer_corners(points: DataFrame, radius: float, sides: int) -> DataFrame:
    """Explode each projected point into one row per buffer vertex, with its ``x`` and ``y``."""
    ring = planar.buffer_ring("x", "y", radius, sides)
    vertices = points.selectExpr(
        "* EXCEPT (x, y)", f"posexplode({ring}) AS (corner, _at)"
    )
    return vertices.selectExpr("* EXCEPT (_at)", "_at.*")


def in_cells(
    df: DataFrame, bbox: Sequence[str], cell_size: float, cell_col: str = "cell"
) -> DataFrame:
    """Explode each row into the grid cells that its ``bbox`` (west, south, east, north) intersects."""
    west, south, east, north = (
        f"floor(({bound}) / {double(cell_size)})" for bound in bbox
    )
    return (
        df.selectExpr("*", f"explode(sequence({west}, {east})) AS _column")
        .selectExpr("*", f"explode(sequence({south}, {north})) AS _row")
        .selectExpr(
            "* EXCEPT (_column, _row)",
            f"{planar.cell_id('_column', '_row')} AS {cell_col}",
        )
    )


def bbox_around(x: str, y: str, radius: str) -> list[str]:
    """Return expressions for the bounding box that extends ``radius`` to each side of a point."""
    return [f"{x} - {radius}", f"{y} - {radius}", f"{x} + {radius}", f"{y} + {radius}"]


def cell_size_for(radius: float) -> float:
    """Return the grid cell size for joining points within ``radius`` of each other."""
    if not 0 <= radius < float("inf"):
        raise ValueError(f"a radius must be finite and not negative, not {radius}")
    return max(radius, 1.0)


def radius_join(
    centres: DataFrame,
    points: DataFrame,
    radius: float,
    sides: int | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each centre to the points in its circle, or in its polygon buffer if ``sides`` is set.

    Both inputs need ``x`` and ``y``. The result has the scope columns, each side's row as the
    structs ``centre`` and ``point``, and ``straight_m``. Centres are replicated to nine cells, so
    they should be the smaller table.
    """
    centre_side = _neighbour_cells_join_side(
        centres, radius, [*scope, "struct(*) AS centre"], "centre."
    )
    point_side = _home_cell_join_side(points, radius, [*scope, "struct(*) AS point"])
    distance_expr = planar.distance("centre.x", "centre.y", "point.x", "point.y")
    return (
        salted_join(point_side, centre_side, "cell", scope)
        .where(
            planar.in_buffer("point.x - centre.x", "point.y - centre.y", radius, sides)
        )
        .selectExpr(*scope, "centre", "point", f"{distance_expr} AS straight_m")
    )


def within_radius(
    points: DataFrame,
    centres: DataFrame,
    radius: float,
    scope: Sequence[str] = (),
    how: str = "left_semi",
) -> DataFrame:
    """Return the points with a centre within ``radius`` or, for "left_anti", those without one.

    No pairs are materialised: the search for each point stops at its first match.
    """
    left = _home_cell_join_side(points, radius, ["*"])
    right = _neighbour_cells_join_side(
        centres, radius, [*scope, *_PREFIXED_XY_COLUMNS], "_"
    )
    return salted_join(left, right, "cell", scope, _is_near(radius), how).drop("cell")


def occupied_centres(
    centres: DataFrame, points: DataFrame, radius: float, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct centres with a point within ``radius`` (``within_radius`` reversed)."""
    left = _neighbour_cells_join_side(centres, radius, ["*"])
    right = _home_cell_join_side(points, radius, [*scope, *_PREFIXED_XY_COLUMNS])
    matched = salted_join(left, right, "cell", scope, _is_near(radius), "left_semi")
    return matched.drop("cell").distinct()


def prefilter_near_centres(
    points: DataFrame, centres: DataFrame, radius: float
) -> DataFrame:
    """Keep the points in grid cells that extend to within ``radius`` of a centre.

    This is a cheap prefilter for a large table: with few centres, the points are not shuffled.
    """
    cell_size = cell_size_for(radius)
    cells = in_cells(
        centres.select("x", "y"), bbox_around("x", "y", double(radius)), cell_size
    )
    points_with_cell = points.selectExpr(
        "*", f"{planar.point_to_cell_id('x', 'y', cell_size)} AS cell"
    )
    return points_with_cell.join(
        cells.select("cell").distinct(), "cell", "left_semi"
    ).drop("cell")


def stop_house_pairs(
    stops: DataFrame,
    houses: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    sides: int | None = None,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Return stop-house pairs within ``radius``, with ids, ``straight_m`` and the house's offset."""
    pairs = radius_join(
        project(stops.select("stop_id", "lon", "lat"), plane),
        project(houses.select("house_id", "lon", "lat"), plane),
        radius,
        sides,
    )
    return pairs.selectExpr(
        "centre.stop_id",
        "point.house_id",
        "straight_m",
        "point.x - centre.x AS dx",
        "point.y - centre.y AS dy",
    )


def _home_cell_join_side(
    points: DataFrame, radius: float, columns: Sequence[str]
) -> JoinSide:
    """Build a radius join side that selects ``columns`` and keys each point by its own ``cell``."""
    cell_expr = planar.point_to_cell_id("x", "y", cell_size_for(radius))
    return JoinSide(
        points, lambda df: df.selectExpr(*columns, f"{cell_expr} AS cell"), cell_expr
    )


def _neighbour_cells_join_side(
    points: DataFrame, radius: float, columns: Sequence[str], prefix: str = ""
) -> JoinSide:
    """Like ``_home_cell_join_side``, but replicate each point to all cells within ``radius``.

    ``prefix`` is the prefix of the x and y coordinates selected by ``columns``.
    """
    cell_size = cell_size_for(radius)
    bbox = bbox_around(f"{prefix}x", f"{prefix}y", double(radius))

    def replicate_to_cells(df: DataFrame) -> DataFrame:
        return in_cells(df.selectExpr(*columns), bbox, cell_size)

    return JoinSide(
        points,
        replicate_to_cells,
        planar.point_to_cell_id("x", "y", cell_size),
        NEIGHBOUR_CELL_OFFSETS,
    )


def _is_near(radius: float) -> str:
    """Return the join condition that ``(x, y)`` is within ``radius`` of ``(_x, _y)``."""
    return planar.in_buffer("x - _x", "y - _y", radius)
