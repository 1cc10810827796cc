"""Tests for the network layout and spatial pruning that let small jobs read only nearby streets."""

import numpy as np
import pytest
from footreach.functions.geodesy import METRES_PER_DEGREE
from footreach.functions.hilbert import CELL_SIZE_M, hilbert_columns
from footreach.operators.network import build_network, build_networks
from footreach.operators.profile import Profile
from footreach.operators.routing import Tiling, tiles
from footreach.operators.snapping import snap_stacked
from footreach.operators.spatial import bbox_around, project
from footreach.operators.vicinity import Vicinity
from footreach.operators.walks import nearest_stop_distance
from footreach.queries.streets import NIGHT_PROFILE
from footreach.sources.tables import Tables
from tests.comparing import assert_same_rows, collect_rows

TOWNS, NODES_PER_TOWN = 90, 500


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cells = spark.range(64 * 64).selectExpr("id % 64 - 64 AS x", "id DIV 64 + 640 AS y")
    indexed_df = cells.selectExpr(
        "*", *hilbert_columns(f"x * {CELL_SIZE_M}D", f"y * {CELL_SIZE_M}D", "place")
    )
    steps = np.abs(
        np.diff(sorted(collect_rows(indexed_df.select("place", "x", "y"))), axis=0)
    )
    assert (steps[:, 0] == 1).all() and (steps[:, 1:].sum(axis=1) == 1).all()


@pytest.mark.parametrize("count", [0, 32, 33, 5000])
def test_vicinity_covers_all_points_with_bounded_box_count(spark, count):
    points = spark.range(count).selectExpr(
        "id % 71 * 3D - 100 AS x", "id DIV 71 * 5D - 100 AS y"
    )
    vicinity = Vicinity.of(points, bbox_around("x", "y", "0.5D"), 1)
    corners = points.selectExpr(
        "stack(2, x - 0.5D, y - 0.5D, x + 0.5D, y + 0.5D) AS (x1, y1)"
    )
    segments = corners.selectExpr("*", "x1 AS x2", "y1 AS y2")
    assert segments.where(vicinity.may_touch("x", "y")).count() == 2 * count
    assert len(vicinity.boxes) <= 32 and vicinity.is_tight == (count <= 32)


@pytest.mark.parametrize("level", [-3, 0, 5])
def test_window_bbox_contains_all_assigned_points(spark, level):
    points = spark.range(5000).selectExpr(
        "hash(id) / 100D AS x", "hash(id, 1) / 100D AS y"
    )
    tiled_df = points.selectExpr(
        "*", f"explode({Tiling().windows_at('x', 'y', level)}) AS tile"
    )
    boxes = tiled_df.selectExpr("x", "y", *Tiling().window_box("tile")).collect()
    x, y, west, south, east, north = np.array(boxes).T
    assert ((west < x) & (x < east) & (south < y) & (y < north)).all()
    assert np.r_[east - west, north - south] == pytest.approx(12_000 / 2**level + 2)


def test_clustering_preserves_snapping_at_extreme_coordinates(spark, extreme_world):
    tables = Tables(spark, extreme_world.folder)
    network = build_network(tables["osm_nodes"], tables["osm_ways"]).staged()
    houses = project(tables["houses"].select("house_id", "lon", "lat"))
    actual_df, expected_df = (
        snap_stacked(houses, variant) for variant in (network.clustered(), network)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_multi_profile_build_matches_single_profile_builds(spark, odd_world):
    nodes, ways, _ = Tables(spark, odd_world.folder).street_map()
    profiles = [
        Profile(comfort=True),
        Profile(highway_speeds={"footway": 0}, barrier_blacklist=()),
    ]
    combined_df = build_networks(nodes, ways, profiles).staged().segments
    for index, profile in enumerate(profiles):
        expected_df = build_network(nodes, ways, profile).segments
        actual_df = combined_df.where(f"profile = {index}").select(*expected_df.columns)
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    with pytest.raises(ValueError, match="rules"):
        build_networks(nodes, ways, [NIGHT_PROFILE])
