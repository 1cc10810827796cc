"""Tests that bound the shuffle volume and storage footprint of large tables."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from footreach.operators import bottlenecks, walks
from footreach.operators.packing import pack_positions, unpack_positions
from footreach.operators.routing import catchments
from footreach.operators.snapping import snap_to_network
from footreach.sources.store import AreaStore
from tests.comparing import collect_rows
from tests.plans import count_shuffled_bytes, measured_plans, count_shuffled_rows
from tests.test_scratch import list_input_files
from tests.test_volumes import create_points_along_street, build_straight_street


@pytest.fixture(autouse=True)
def as_if_large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_position_packing_round_trips_losslessly(spark):
    values = [
        83.1234567,
        -179.9999999,
        180.0,
        -1e-7,
        0.0,
        -0.0,
        1 / 3,
        1e300,
        float("nan"),
        None,
    ]
    rows = [(lon, lat) for lon in values for lat in values]
    packed_df = pack_positions(spark.createDataFrame(rows, "lon double, lat double"))
    assert packed_df.where("_odd_spot IS NULL").count() == 4 * 4
    assert repr([tuple(row) for row in unpack_positions(packed_df).collect()]) == repr(
        rows
    )


def test_spatial_clustering_does_not_shuffle_projected_coordinates(spark):
    network = build_straight_street(spark, 2000).staged()
    with measured_plans(spark) as metrics:
        clustered = network.clustered()
    assert sorted(collect_rows(clustered.segments)) == sorted(
        collect_rows(network.segments)
    )
    assert count_shuffled_bytes(metrics) < 2000 * 8 * (
        len(network.segments.columns) - 1
    )


def test_snapping_by_area_shuffles_only_segment_geometry(spark):
    ways = spark.range(3000).selectExpr("id AS way_id", "1L AS area_id")
    area_network = (
        build_straight_street(spark, 3000).staged().on_ways(ways, ["area_id"])
    )
    points = create_points_along_street(spark, "id", 1, 7.5).selectExpr(
        "*", "1L AS area_id"
    )
    with measured_plans(spark) as metrics:
        (snap,) = snap_to_network(points, area_network).collect()
    assert (snap.way_id, snap.snap_mm) == (7, 0) and count_shuffled_bytes(
        metrics
    ) < 3000 * 120


@pytest.mark.parametrize("count", [3, 100])
def test_store_write_shuffles_only_for_many_areas(spark, tmp_path, count):
    store = AreaStore(spark, str(tmp_path))
    df = spark.range(5000).selectExpr("id", f"id % {count} AS area_id")
    with measured_plans(spark) as metrics:
        store.replace(spark.range(count).toDF("area_id"), {"rows": df})
    assert sorted(collect_rows(store.read("rows"))) == sorted(collect_rows(df))
    assert count_shuffled_rows(metrics) == (5000 if count == 100 else 0)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_walks_to_same_destination_are_stored_contiguously(spark):
    houses = create_points_along_street(spark, "house_id", 30)
    stops = create_points_along_street(spark, "stop_id", 10, "id * 3")
    walks_df = walks.stop_catchments(
        houses, stops, build_straight_street(spark, 30)
    ).walks("destination.lat")
    stored_lats = [
        lat
        for file in list_input_files(walks_df)
        for lat in pq.read_table(file)["lat"].to_pylist()
    ]
    assert len(stored_lats) == 300
    assert (
        sum(
            lat != next_lat
            for lat, next_lat in zip(stored_lats, stored_lats[1:], strict=False)
        )
        == 29
    )


def test_snapped_points_are_stored_without_projected_coordinates(spark):
    houses = create_points_along_street(spark, "house_id", 5)
    network = build_straight_street(spark, 5)
    snapped_df = walks.stop_catchments(
        houses, create_points_along_street(spark, "stop_id", 1), network
    ).destinations
    assert not {"x", "y"} & set(pq.read_schema(list_input_files(snapped_df)[0]).names)
    expected_df = houses.selectExpr(*network.plane.columns())
    assert sorted(collect_rows(snapped_df.select("x", "y"))) == sorted(
        collect_rows(expected_df)
    )


def test_staged_network_stores_coordinates_as_integers(spark):
    network = build_straight_street(spark, 100)
    segments = network.staged().segments
    assert "double" not in map(str, pq.read_schema(list_input_files(segments)[0]).types)
    start_nodes = segments.select("node1", "lon1", "lat1")
    assert sorted(collect_rows(start_nodes)) == sorted(
        collect_rows(create_points_along_street(spark, "node_id", 100))
    )


def test_nodes_are_projected_after_shuffle(spark):
    network = build_straight_street(spark, 2000).staged()
    with measured_plans(spark) as metrics:
        actual = collect_rows(network.nodes().select("node_id", "x", "y"))
    expected_df = create_points_along_street(spark, "node_id", 2001).selectExpr(
        "node_id", *network.plane.columns()
    )
    assert sorted(actual) == sorted(collect_rows(expected_df))
    assert count_shuffled_bytes(metrics) < count_shuffled_rows(metrics) * 56


def test_bridge_search_reshuffles_only_boundary_vertices(spark):
    houses = create_points_along_street(spark, "house_id", 2, 3.5).selectExpr(
        "*", "4 AS residents"
    )
    stops = create_points_along_street(spark, "stop_id", 1, 0.5)
    network = build_straight_street(spark, 4000).staged()
    with measured_plans(spark) as metrics:
        actual = collect_rows(bottlenecks.critical_segments(houses, stops, network))
    assert sorted(actual) == [(way_id, 0, 2, 8) for way_id in range(3)]
    assert count_shuffled_rows(metrics) < 4000 * 11.5


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per `TiledGraph.run` call, which distributes graph edges to windows."""
    calls = []
    original_run = catchments.TiledGraph.run
    monkeypatch.setattr(
        catchments.TiledGraph,
        "run",
        lambda *args: calls.append(1) or original_run(*args),
    )
    return calls
