"""Tests that jobs shuffle only the data they need, even without automatic broadcast joins."""

from unittest.mock import Mock

import numpy as np
import pytest

from footreach.functions.crs import DEFAULT_PLANAR_CRS
from footreach.functions.geodesy import METRES_PER_DEGREE
from footreach.functions.sphere import SPHERE
from footreach.kernels import rings
from footreach.operators import joins, siting, walks, walksheds
from footreach.operators.network import build_network
from footreach.operators.routing import Tiling, relay, tile_network, tiles, trips
from footreach.operators.snapping import snap_to_network
from footreach.queries.inputs import load_points_and_network
from footreach.queries.streets import NIGHT_PROFILE
from tests.brute_force.geometry import placed
from tests.comparing import assert_same_rows, collect_rows
from tests.plans import count_shuffled_bytes, measured_plans, count_shuffled_rows

STEP_DEGREES = 1e-4
STEP_MM = STEP_DEGREES * METRES_PER_DEGREE * 1000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def build_straight_street(spark, num_segments, **options):
    """Build a synthetic path running north from 83 E, 55 N, with a node every ``STEP_DEGREES``."""
    nodes = create_points_along_street(spark, "node_id", num_segments + 1).selectExpr(
        "*", "map('', '') AS tags"
    )
    ways = spark.range(num_segments).selectExpr(
        "id AS way_id",
        "array(id, id + 1) AS node_ids",
        "map('highway', 'path') AS tags",
    )
    return build_network(nodes, ways, **options)


def create_points_along_street(spark, id_column, count, steps="id"):
    """Create points on the synthetic path, offset from its start by the SQL expression ``steps``."""
    return spark.range(count).selectExpr(
        f"id {id_column}", "83D lon", f"55 + ({steps}) * {STEP_DEGREES}D lat"
    )


def test_port_lookup_does_not_shuffle_segments_without_points(spark):
    houses = create_points_along_street(spark, "house_id", 1, 10)
    stops = create_points_along_street(spark, "stop_id", 1)
    catchments = walks.stop_catchments(
        houses, stops, build_straight_street(spark, 20_000)
    )
    with measured_plans(spark) as plan_metrics:
        (walk,) = catchments.minima().collect()
    assert walk.distance_mm == pytest.approx(10 * STEP_MM, abs=10)
    assert count_shuffled_rows(plan_metrics) < 20_000 / 5


def test_window_sizes_from_aggregated_links_are_exact(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_crowded_windows", Mock(wraps=tiles._crowded_windows))
    tiled = tile_network(
        build_straight_street(spark, 4000, profile=NIGHT_PROFILE),
        Tiling(max_links=9000),
    )
    links, oversized_tiles = tiled.graph.links, set()
    for level in range(-3, 1):
        sizes = (
            tiles.replicate_links_to_windows(links, Tiling(top_level=level))
            .groupBy("tile")
            .count()
        )
        oversized_tiles |= {row.tile for row in sizes.where("count > 9000").collect()}
    assert oversized_tiles and tiled.tiling.split == oversized_tiles
    assert tiles._crowded_windows.call_args.args[0].count() < links.count() / 100


@pytest.mark.parametrize("plane", [DEFAULT_PLANAR_CRS, SPHERE], ids=["plane", "sphere"])
def test_snapping_shuffles_each_segment_about_once_without_derived_columns(
    spark, monkeypatch, plane
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    network = build_straight_street(spark, 5000, plane=plane).staged()
    with measured_plans(spark) as plan_metrics:
        snapped = snap_to_network(
            create_points_along_street(spark, "id", 50, "id * 100 + 0.5"), network
        )
    actual = sorted(collect_rows(snapped.select("id", "way_id", "snap_mm")))
    assert actual == [(point_id, point_id * 100, 0) for point_id in range(50)]
    assert count_shuffled_bytes(plan_metrics) < 5000 * 100


def test_explicit_pairs_are_shuffled_as_ids(spark):
    houses = create_points_along_street(spark, "house_id", 200, "id % 50")
    stops = create_points_along_street(spark, "stop_id", 50)
    pairs = spark.range(10_000).selectExpr(
        "id % 50 AS stop_id", "id DIV 50 AS house_id"
    )
    network = build_straight_street(spark, 50).staged()
    with measured_plans(spark) as plan_metrics:
        actual = collect_rows(walks.given_walks(pairs, houses, stops, network))
    assert sorted(row[:2] for row in actual) == sorted(collect_rows(pairs))
    assert all(
        abs(distance_mm - abs(stop - house % 50) * STEP_MM) < 50
        for stop, house, distance_mm in actual
    )
    assert count_shuffled_bytes(plan_metrics) < 10_000 * 250


def test_distant_pairs_routed_from_higher_fanout_endpoint_match_brute_force(
    spark, odd_world, monkeypatch
):
    monkeypatch.setattr(trips, "_FEW_PAIRS", 1)
    monkeypatch.setattr(relay, "_MANY_SEARCHES", 1)
    monkeypatch.setattr(trips, "_route_staged", Mock(wraps=trips._route_staged))
    houses, stops = (
        [*filter(placed, rows)] for rows in (odd_world.houses, odd_world.stops)
    )
    pairs = [(stop, house) for stop in stops for house in houses[:3]]
    pairs += [(stops[0], house) for house in houses[3:]]
    expected = [
        (a["stop_id"], b["house_id"], odd_world.streets.walk(a, b)[2]) for a, b in pairs
    ]
    pairs_df = spark.createDataFrame(
        [row[:2] for row in expected], "stop_id long, house_id long"
    )
    result = walks.given_walks(
        pairs_df, *load_points_and_network(spark, odd_world.folder), Tiling(150, 30)
    )
    assert_same_rows(collect_rows(result), expected)
    assert {call.args[0].backwards for call in trips._route_staged.call_args_list} == {
        False,
        True,
    }


def test_relocation_does_not_shuffle_candidate_node_house_pairs(spark):
    network = build_straight_street(spark, 44).staged()
    stops = create_points_along_street(spark, "stop_id", 1, 20)
    shuffled_row_counts = []
    houses = create_points_along_street(spark, "house_id", 441, "id / 10").selectExpr(
        "*", "1 AS residents"
    )
    for shift_ms in (30_000, 600_000):
        with measured_plans(spark) as plan_metrics:
            (relocated_stop,) = siting.relocate_stops(
                houses, stops, network, shift_ms
            ).collect()
        assert (relocated_stop.node_id, relocated_stop.n_houses) == (22, 441)
        shuffled_row_counts.append(count_shuffled_rows(plan_metrics))
    # The longer shift adds over thirty candidate nodes, each evaluated against every house.
    assert shuffled_row_counts[1] - shuffled_row_counts[0] < 30 * 441 / 4


def test_only_outlines_of_colocated_stops_are_shuffled(spark):
    network = build_straight_street(spark, 200).staged()
    stops = create_points_along_street(spark, "stop_id", 102, "id % 100 * 2")
    outlines = walksheds.walkshed_outlines(stops, network, [3])
    with measured_plans(spark) as plan_metrics:
        actual = collect_rows(outlines.select("stop_id", "wkt"))
    wkt_by_stop = dict(actual)
    assert sorted(stop for stop, _ in actual) == list(range(102))
    assert (wkt_by_stop[100], wkt_by_stop[101]) == (
        wkt_by_stop[0],
        wkt_by_stop[1],
    ) and wkt_by_stop[0] != wkt_by_stop[50]
    assert count_shuffled_rows(plan_metrics) == 0


def test_outline_cells_does_not_search_for_successor_edges(monkeypatch):
    monkeypatch.delattr(rings, "_successors")
    border_cells = [
        complex(x, y) for x in range(7) for y in range(7) if {x, y} & {0, 6}
    ]
    outlines = rings.outline_cells(np.array([*border_cells, 20 + 0j]))
    assert [len(ring) - 1 for ring in outlines] == [36, 12, 12]
    assert [np.sign(rings.signed_area(ring)) for ring in outlines] == [1, -1, 1]
