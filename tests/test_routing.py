"""Routing tests: hand-computed distances, and results that must not depend on partitioning."""

import math
from types import SimpleNamespace

import pytest

from footreach.functions.geodesy import METRES_PER_DEGREE
from footreach.operators import clusters, walks, walksheds
from footreach.operators.network import build_network
from footreach.operators.profile import Profile
from footreach.operators.routing import (
    Shape,
    Tiling,
    relay,
    route_pairs,
    snap_catchments,
    tile_network,
    trace_routes,
)
from footreach.operators.routing.tiles import replicate_links_to_windows
from footreach.operators.spatial import project, radius_join
from footreach.queries.streets import NIGHT_PROFILE
from footreach.sources.tables import SCHEMAS, Tables
from tests.brute_force import expected
from tests.brute_force.streets import Streets
from tests.brute_force.world import minima
from tests.comparing import assert_same_rows, collect_rows

INF = math.inf
FOOTWAY, STEPS, PRIMARY = (
    {"highway": kind} for kind in ("footway", "steps", "primary")
)
SIGNAL = {"highway": "traffic_signals"}
FENCE = {"barrier": "fence"}


def make_detour(width):
    """Return a path from (0, 0) to (0, 100) that is ``100 + 2 * width`` metres long."""
    return [(0, 0), (width, 0), (width, 100), (0, 100)]


# Short footways that place a stop and a house 10 m from either end of the alternative routes.
APPROACH_WAYS = [(FOOTWAY, [(0, -10), (0, 0)]), (FOOTWAY, [(0, 100), (0, 110)])]
ENDPOINTS = [(0, -10)], (0, 110)
STRAIGHT_PATH = [(0, 0), (0, 100)]

# Each scenario holds ways as (tags, points in metres east and north), the stops and the house.
SCENARIOS = {
    "snap legs": ([(FOOTWAY, [(0, 0), (0, 400)])], [(10, 50)], (20, 350)),
    "quick beats short": (
        [*APPROACH_WAYS, (STEPS, STRAIGHT_PATH), (FOOTWAY, make_detour(25))],
        *ENDPOINTS,
    ),
    "shortest of the stops": (
        [(STEPS, STRAIGHT_PATH), (FOOTWAY, [(0, 100), (0, 250)])],
        [(0, 0), (0, 250)],
        (0, 100),
    ),
    "long detour": ([*APPROACH_WAYS, (FOOTWAY, make_detour(1450))], *ENDPOINTS),
    "signal": (
        [
            *APPROACH_WAYS,
            (
                FOOTWAY,
                [(0, 0), (0, 30, SIGNAL), (0, 50, SIGNAL), (0, 70, SIGNAL), (0, 100)],
            ),
            (FOOTWAY, make_detour(4)),
        ],
        *ENDPOINTS,
    ),
    "main road": (
        [*APPROACH_WAYS, (PRIMARY, STRAIGHT_PATH), (FOOTWAY, make_detour(100))],
        *ENDPOINTS,
    ),
    "second stop of a batch": (
        [(FOOTWAY, [(0, 0), (0, 800)])],
        [(0, 0), (0, 300)],
        (0, 700),
    ),
    "dropped cluster": ([(FOOTWAY, [(0, 0), (0, 800)])], [(0, 0)], (0, 450)),
    "island": (APPROACH_WAYS, *ENDPOINTS),
    "fence": (
        [*APPROACH_WAYS, (FOOTWAY, [(0, 0), (0, 50, FENCE), (0, 100)])],
        *ENDPOINTS,
    ),
    "one-way": (
        [*APPROACH_WAYS, (FOOTWAY | {"oneway:foot": "-1"}, STRAIGHT_PATH)],
        *ENDPOINTS,
    ),
    "out of range": ([(FOOTWAY, [(0, 0), (0, 800)])], [(0, 0)], (0, 510)),
}
EXPECTED_DISTANCES = dict(
    zip(SCENARIOS, [330, 170, 100, 3020, 128, 120, 400, 450, INF, INF, INF, INF])
)


@pytest.fixture(scope="module")
def scenes(spark):
    """Return the nodes, ways, houses and stops of all scenarios, spaced half a degree apart."""
    nodes, ways, houses, stops = {}, [], [], []
    for index, (name, (lines, stop_points, house)) in enumerate(SCENARIOS.items()):

        def to_lon_lat(east, north, tags=None, lon=80 + index / 2):
            metres_per_lon_degree = METRES_PER_DEGREE * math.cos(math.radians(55))
            return (
                lon + east / metres_per_lon_degree,
                55 + north / METRES_PER_DEGREE,
                tags,
            )

        for tags, points in lines:
            ids = [
                nodes.setdefault(to_lon_lat(*p)[:2], (len(nodes), *to_lon_lat(*p), ""))[
                    0
                ]
                for p in points
            ]
            ways.append((len(ways), ids, tags, 1))
        for point in stop_points:
            stops.append((len(stops), *to_lon_lat(*point)[:2]))
        houses.append((index, *to_lon_lat(*house)[:2], name))
    return (
        spark.createDataFrame(nodes.values(), SCHEMAS["osm_nodes"]),
        spark.createDataFrame(ways, SCHEMAS["osm_ways"]),
        spark.createDataFrame(
            houses, "house_id long, lon double, lat double, `the.name` string"
        ),
        spark.createDataFrame(stops, "stop_id long, lon double, lat double"),
    )


def assert_walks(df, overrides):
    """Assert that distances match ``EXPECTED_DISTANCES`` with ``overrides`` applied.

    The tolerance allows for points being rounded to about a metre before routing.
    """
    actual = {
        list(SCENARIOS)[house_id]: distance for house_id, distance in df.collect()
    }
    assert actual == pytest.approx(EXPECTED_DISTANCES | overrides, abs=1.5)


def test_distances_match_hand_computed_values(scenes):
    result = walks.nearest_stop_distance(
        *scenes[2:], build_network(*scenes[:2]).staged()
    )
    assert result.columns == [*scenes[2].columns, "min_distance"]
    assert_walks(result.select("house_id", "min_distance"), {})


def test_comfort_profile_avoids_main_road(scenes):
    network = build_network(*scenes[:2], Profile(comfort=True)).staged()
    result = walks.nearest_stop_distance(*scenes[2:], network)
    assert_walks(result.select("house_id", "min_distance"), {"main road": 320})


def test_batched_catchments_miss_houses_far_from_first_stop(scenes):
    catchments = clusters.batched_catchments(
        *scenes[2:], build_network(*scenes[:2]).staged()
    )
    result = walks.with_min_distance(scenes[2], catchments).select(
        "house_id", "min_distance"
    )
    assert_walks(result, {"second stop of a batch": INF, "dropped cluster": INF})


def test_compact_distances_distinguish_unreachable_from_out_of_range(scenes):
    result = walks.compact_distances(*scenes[2:], build_network(*scenes[:2]).staged())
    unreachable = dict.fromkeys(["island", "fence", "one-way"])
    assert_walks(result.select("destination", "distance"), unreachable)


def test_pair_rows_are_preserved_on_empty_network(scenes):
    nodes, ways, houses, stops = scenes
    catchments = walks.pair_catchments(
        houses, stops, build_network(nodes, ways.limit(0)).staged()
    )
    assert (
        collect_rows(catchments.walks("origin.snap_mm", "distance_mm"))
        == [(None, None)] * 12
    )


RESTRICTED_ACCESS_SETTINGS = {
    "weight_name": "routability",
    "access_blacklist": ["no"],
    "restricted_access": ["private", "destination"],
}
PROFILES = {
    "plain": (Profile(), {}),
    "surcharged": (
        Profile.from_settings(RESTRICTED_ACCESS_SETTINGS),
        RESTRICTED_ACCESS_SETTINGS,
    ),
    "custom turns": (NIGHT_PROFILE, {"night": True}),
}
SMALL_WINDOW_TILING = Tiling(
    tile_m=70, halo_m=20, max_origins=2, max_destinations=40, max_pairs=100
)
ROUTE_COLUMNS = ("origin", "destination", "weight_ms", "length_mm", "distance_mm")


def build_catchments(spark, world, profile, tiling):
    tables = Tables(spark, world.folder)
    network = build_network(tables["osm_nodes"], tables["osm_ways"], profile).staged()
    endpoints = (
        project(tables[f"{name}s"].select(f"{name}_id", "lon", "lat"))
        for name in ("stop", "house")
    )
    return snap_catchments(*endpoints, network, Shape(500), tiling)


def assert_routes(routes, world, route_fn):
    actual_df = routes.select(
        "origin.stop_id", "destination.house_id", *ROUTE_COLUMNS[2:]
    )
    expected_rows = [
        (stop["stop_id"], house["house_id"], *route_fn(stop, house))
        for stop, house, _ in world.pairs
    ]
    assert_same_rows(collect_rows(actual_df), expected_rows)


@pytest.mark.parametrize("profile", PROFILES)
def test_routes_and_paths_are_exact_across_many_small_windows(
    spark, odd_world, profile
):
    catchments = build_catchments(
        spark, odd_world, PROFILES[profile][0], SMALL_WINDOW_TILING
    )
    streets = Streets(odd_world.nodes, odd_world.ways, PROFILES[profile][1])
    routes = catchments.walks(*ROUTE_COLUMNS)
    assert_routes(routes, odd_world, streets.walk)

    routed = routes.where("weight_ms IS NOT NULL")
    traced = trace_routes(catchments.graph, routed).collect()
    assert len(traced) == routed.count()
    for row in traced:
        endpoints = row.origin.asDict(), row.destination.asDict()
        assert streets.cost_along(*endpoints, row.node_path) == (
            row.weight_ms,
            row.length_mm,
        )
        assert sorted(row.way_ids) == sorted(streets.ways_walked(*endpoints))


def test_route_pairs_handles_long_detours_on_reversed_graph(spark, extreme_world):
    catchments = build_catchments(
        spark, extreme_world, Profile(), Tiling(1200, 500, max_pairs=50)
    )
    pairs = radius_join(catchments.origins, catchments.destinations, 500)
    pairs = pairs.selectExpr("centre AS origin", "point AS destination")
    routes = route_pairs(catchments.graph.reversed(), pairs, ROUTE_COLUMNS)
    assert_routes(
        routes,
        extreme_world,
        lambda stop, house: extreme_world.streets.walk(house, stop),
    )
    assert routes.where("length_mm > 40000000").count() > 0


def test_relay_keeps_scopes_isolated(spark, extreme_world):
    tables = Tables(spark, extreme_world.folder)
    ways, houses, stops = (
        tables[name].selectExpr("*", "explode(array(2, 4)) AS min_nodes")
        for name in ("osm_ways", "houses", "stops")
    )
    ways = ways.where("size(node_ids) >= min_nodes")
    network = build_network(tables["osm_nodes"], ways, scope=["min_nodes"])
    riverside_houses = houses.where("town_id >= 9")
    result = walks.nearest_stop_distance(
        riverside_houses, stops, network, tiling=Tiling(1200, 500)
    )

    rows = result.collect()
    for min_nodes in (2, 4):
        scope_ways = [
            way for way in extreme_world.ways if len(way["node_ids"]) >= min_nodes
        ]
        min_distances = minima(
            Streets(extreme_world.nodes, scope_ways), extreme_world.pairs
        )
        actual = {
            row.house_id: row.min_distance for row in rows if row.min_nodes == min_nodes
        }
        assert actual == {house_id: min_distances[house_id] for house_id in actual}
        assert any(40_000 < distance < INF for distance in actual.values()) == (
            min_nodes == 2
        )


def test_only_dense_tiles_are_split_and_routes_stay_exact(spark, odd_world):
    catchments = build_catchments(spark, odd_world, Profile(), Tiling(max_links=100))
    graph = catchments.graph
    sizes = (
        replicate_links_to_windows(graph.graph.links, graph.tiling)
        .groupBy("tile")
        .count()
    )
    assert max(size for _, size in sizes.collect()) <= 100 and graph.crowded is None
    is_split = f"{graph.tiling.home('x', 'y')} != {Tiling().home('x', 'y')}"
    assert {round(row.lon) for row in catchments.origins.where(is_split).collect()} == {
        83
    }
    assert_routes(catchments.walks(*ROUTE_COLUMNS), odd_world, odd_world.streets.walk)


@pytest.fixture
def relay_steps(monkeypatch):
    """Record one entry per iteration in which searches are passed between windows."""
    calls, search_step = [], relay._search_step
    monkeypatch.setattr(
        relay, "_search_step", lambda *args: calls.append(1) or search_step(*args)
    )
    return calls


def build_straight_street(spark, length, extra_ways=()):
    """Build a northbound footway with a node every 1.1 m, and a stop at its start."""
    nodes = [(n, 83.0, 55 + n / 1e5, None, "") for n in range(-length, length + 1)]
    ways = [(list(range(length + 1)), FOOTWAY), *extra_ways]
    ways = [(way_id, *way, 1) for way_id, way in enumerate(ways)]
    tables = map(
        spark.createDataFrame,
        (nodes, ways),
        (SCHEMAS["osm_nodes"], SCHEMAS["osm_ways"]),
    )
    return spark.sql("SELECT 1L stop_id, 83D lon, 55.00001D lat"), build_network(
        *tables
    )


def test_iterations_in_dense_area_scale_with_tiles_not_hops(spark, relay_steps):
    house = spark.sql("SELECT 1L house_id, 83D lon, 55.00299D lat")
    result = walks.nearest_stop_distance(
        house, *build_straight_street(spark, 300), tiling=Tiling(max_links=200)
    )
    assert result.first().min_distance == pytest.approx(
        298 / 1e5 * METRES_PER_DEGREE, abs=0.1
    )
    assert 1 <= len(relay_steps) <= 5


def test_search_terminates_early_for_unreachable_one_way_destination(
    spark, relay_steps
):
    one_way_exit = list(range(-1000, 1)), FOOTWAY | {"oneway:foot": "yes"}
    house = spark.sql("SELECT 1L house_id, 83D lon, 54.999D lat")
    result = walks.nearest_stop_distance(
        house, *build_straight_street(spark, 1000, [one_way_exit]), tiling=Tiling(8, 2)
    )
    assert result.first().min_distance == INF
    assert len(relay_steps) <= 3


def test_handles_junction_exceeding_max_links_per_window(spark):
    stops, network = build_straight_street(
        spark, 8, [([0, -spoke], FOOTWAY) for spoke in range(1, 9)] * 3
    )
    tiling = Tiling(16, 4, max_links=20)
    assert tile_network(network, tiling).crowded.count() > 0
    reached = walksheds.walkshed_nodes(stops, network, 6, tiling)
    expected_lengths = {
        node: pytest.approx(abs(node - 1) * 1112, abs=2) for node in range(-8, 9)
    }
    assert dict(reached.select("node_id", "length_mm").collect()) == expected_lengths


@pytest.mark.parametrize("profile", ["plain", "surcharged"])
def test_walk_time_field_is_exact_across_small_windows(spark, odd_world, profile):
    tables, (routing_profile, settings) = (
        Tables(spark, odd_world.folder),
        PROFILES[profile],
    )
    network = build_network(tables["osm_nodes"], tables["osm_ways"], routing_profile)
    field = walksheds.compute_walk_time_field(tables["stops"], network, Tiling(60, 15))
    streets = Streets(odd_world.nodes, odd_world.ways, settings)
    expected_rows = expected.walk_time_field(
        SimpleNamespace(stops=odd_world.stops, streets=streets)
    )
    assert_same_rows(collect_rows(field), expected_rows)
