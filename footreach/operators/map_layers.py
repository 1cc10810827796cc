"""Extract houses and bus stops from the street map, for areas without an official register."""

from pyspark.sql import DataFrame

from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers
from footreach.functions.geodesy import has_valid_coordinates
from footreach.functions.tags import coalesce_tags
from footreach.operators.frames import aggregate, evaluate_once
from footreach.operators.spatial import project

_MIN_FOOTPRINT_M2 = 1


def building_points(
    nodes: DataFrame, ways: DataFrame, plane: Albers = DEFAULT_PLANAR_CRS
) -> DataFrame:
    """Return ``house_id``, ``status``, the centroid and ``footprint_m2`` for each building outline.

    The status is 'not_ring', 'unplaced' (a vertex is missing or has no coordinates), 'no_area' or
    'ok'. The centroid and footprint are null unless the status is 'ok'.
    """
    buildings = ways.where(f"{coalesce_tags('building')} != 'no'").selectExpr(
        "way_id",
        "node_ids",
        "size(node_ids) AS size",
        "size(node_ids) >= 4 AND get(node_ids, 0) = get(node_ids, size(node_ids) - 1) AS is_ring",
    )
    node_refs = buildings.where("is_ring").selectExpr(
        "way_id", "posexplode(node_ids) (seq, node_id)"
    )
    vertices = node_refs.join(
        project(nodes.select("node_id", "lon", "lat"), plane), "node_id"
    )
    rings = aggregate(
        vertices, ["way_id"], "sort_array(collect_list(struct(seq, x, y))) AS ring"
    )

    # Use offsets from the first vertex: products of absolute coordinates lose centimetre precision.
    offsets = "transform(ring, p -> struct(p.x - ring[0].x AS x, p.y - ring[0].y AS y))"
    triangles = """zip_with(slice(local, 1, size(local) - 1), slice(local, 2, size(local)),
        (p, q) -> struct((p.x * q.y - q.x * p.y) / 2 AS area, p.x + q.x AS x, p.y + q.y AS y))"""
    shoelace_sums = f"""aggregate({triangles}, struct(0D AS area, 0D AS x, 0D AS y), (s, t) -> struct(
        s.area + t.area AS area, s.x + t.area * t.x / 3 AS x, s.y + t.area * t.y / 3 AS y))"""
    centroids = (
        rings.selectExpr("*", f"{offsets} AS local")
        .selectExpr(
            "way_id",
            "size(ring) AS found",
            "ring[0] AS first",
            evaluate_once(shoelace_sums, "sums"),
        )
        .selectExpr(
            "*",
            *(
                f"first.{axis} + try_divide(sums.{axis}, sums.area) AS {axis}"
                for axis in "xy"
            ),
        )
    )
    status_expr = f"""CASE
        WHEN NOT is_ring <=> true THEN 'not_ring'
        WHEN NOT found <=> size THEN 'unplaced'
        WHEN abs(sums.area) < {_MIN_FOOTPRINT_M2} THEN 'no_area'
        ELSE 'ok' END AS status"""
    named_exprs = zip(
        ("lon", "lat", "footprint_m2"), (*plane.unproject("x", "y"), "abs(sums.area)")
    )
    classified = buildings.join(centroids, "way_id", "left").selectExpr(
        "*", status_expr
    )
    return classified.selectExpr(
        "way_id AS house_id",
        "status",
        *(_null_unless_ok(*pair) for pair in named_exprs),
    )


def bus_stop_points(nodes: DataFrame) -> DataFrame:
    """Return ``stop_id``, ``status`` ('unplaced' or 'ok') and coordinates for each bus stop."""
    stops = nodes.where(f"{coalesce_tags('highway')} = 'bus_stop'")
    stops = stops.selectExpr(
        "*", f"if({has_valid_coordinates()}, 'ok', 'unplaced') AS status"
    )
    return stops.selectExpr(
        "node_id AS stop_id",
        "status",
        *(_null_unless_ok(axis, axis) for axis in ("lon", "lat")),
    )


def _null_unless_ok(alias: str, expr: str) -> str:
    return f"if(status = 'ok', {expr}, NULL) AS {alias}"
