"""Spherical geometry tests, with a town rotated onto the equator, antimeridian and each pole."""

import pytest

from footreach.functions.sphere import SPHERE
from footreach.operators import clusters, walks
from footreach.operators.network import Network, build_network
from footreach.operators.snapping import snap_stacked
from footreach.sources.tables import TAGS_TYPE, Tables
from tests.brute_force import sphere
from tests.brute_force.geometry import placed
from tests.brute_force.streets import get_tags
from tests.brute_force.world import minima

CENTER_POINT = 83.0071, 55.0033
ROTATION_ANGLES = [
    -CENTER_POINT[1],
    180 - CENTER_POINT[1],
    90 - CENTER_POINT[1],
    -90 - CENTER_POINT[1],
]


@pytest.fixture(scope="module")
def copies(odd_world):
    """Return the streets, houses and stops for each rotation angle."""
    tagged_nodes = [node | {"tags": get_tags(node)} for node in odd_world.nodes]
    tables = tagged_nodes, odd_world.houses, odd_world.stops
    rotated = (
        [sphere.rotate_rows(rows, CENTER_POINT[0], angle) for rows in tables]
        for angle in ROTATION_ANGLES
    )
    return [
        (sphere.ArcStreets(nodes, odd_world.ways), *points)
        for nodes, *points in rotated
    ]


@pytest.fixture(scope="module")
def tables(spark, odd_world, copies):
    """Return the houses, stops and network of all rotated copies combined."""

    def create_df(rows_by_copy, id_column, **extra_columns):
        columns = id_column, "lon", "lat", *extra_columns
        rows = [
            (copy, *map(row.get, columns))
            for copy, copy_rows in enumerate(rows_by_copy)
            for row in copy_rows
        ]
        extra_ddl = "".join(
            f", {name} {data_type}" for name, data_type in extra_columns.items()
        )
        return spark.createDataFrame(
            rows, f"copy int, {id_column} long, lon double, lat double{extra_ddl}"
        )

    streets, houses, stops = zip(*copies, strict=True)
    nodes = create_df(
        [copy_streets.nodes.values() for copy_streets in streets],
        "node_id",
        tags=TAGS_TYPE,
    )
    ways = Tables(spark, odd_world.folder)["osm_ways"]
    ways = ways.selectExpr(
        "*", f"explode(sequence(0, {len(ROTATION_ANGLES) - 1})) AS copy"
    )
    network = build_network(nodes, ways, scope=["copy"], plane=SPHERE).staged()
    return create_df(houses, "house_id"), create_df(stops, "stop_id"), network


@pytest.mark.parametrize("arranged", [Network.staged, Network.clustered])
def test_points_snap_to_nearest_arc_at_any_distance(copies, tables, arranged):
    houses, network = tables[0], arranged(tables[2])
    snapped = snap_stacked(
        houses.where("abs(lat) <= 90 AND abs(lon) <= 180"), network
    ).collect()
    assert len(snapped) == sum(
        placed(house) for _, copy_houses, _ in copies for house in copy_houses
    )
    for row in snapped:
        expected = copies[row.copy][0].snap(row.lon, row.lat)
        assert (row.way_id, row.seq, row.fraction, row.snap_mm) == pytest.approx(
            expected, abs=1e-6
        )


def test_polygon_based_methods_reject_sphere(tables):
    for method in (walks.compact_distances, clusters.batched_catchments):
        with pytest.raises(ValueError, match="sphere"):
            method(*tables)
