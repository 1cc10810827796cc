"""Tests that the cost of a small update does not grow with the unaffected houses and stops."""

import numpy as np
import pytest

from footreach.functions.crs import DEFAULT_PLANAR_CRS
from footreach.functions.sphere import SPHERE
from footreach.operators.network import build_network
from footreach.operators.vicinity import PointIndex
from footreach.sources.scratch import stage
from footreach.sources.store import KeyedTable
from tests.plans import measured_plans, count_shuffled_rows

TOWNS, POINTS_PER_TOWN = 80, 500
NUM_POINTS = TOWNS * POINTS_PER_TOWN
# Offsets of the neighbours within 500 m. The sphere's disc projection scales meridians by 2 / pi.
STEPS_IN_RANGE = {DEFAULT_PLANAR_CRS: range(-4, 5), SPHERE: range(-7, 8)}


def points_in_towns(spark, id_column):
    """Create towns one degree apart, each with a point every 111 m northwards from 55 N."""
    coord_exprs = (
        f"80D + id DIV {POINTS_PER_TOWN} lon",
        f"55D + id % {POINTS_PER_TOWN} / 1e3 lat",
    )
    return stage(
        spark.range(NUM_POINTS).selectExpr(f"id AS {id_column}", *coord_exprs),
        "register",
    )


@pytest.fixture(
    scope="module", params=[DEFAULT_PLANAR_CRS, SPHERE], ids=["plane", "sphere"]
)
def network(spark, request):
    nodes = spark.range(2).selectExpr(
        "id node_id", "100D lon", "55D + id lat", "map('', '') tags"
    )
    ways = spark.sql(
        "SELECT 1L way_id, array(0L, 1L) node_ids, map('highway', 'path') tags"
    )
    return build_network(nodes, ways, plane=request.param).clustered()


def test_point_index_finds_all_points_in_range_for_any_number_of_centres(spark):
    points = spark.range(20_000).selectExpr(
        "id", "hash(id) / 1e4D AS x", "hash(id, 1) / 1e4D AS y"
    )
    index, (ids, x, y) = PointIndex.of(points), np.array(points.collect()).T
    for num_centres in (0, 1, 30, 300):
        distances = np.hypot(x - x[:num_centres, None], y - y[:num_centres, None])
        candidate_ids = {
            row.id
            for row in index.near(points.where(f"id < {num_centres}"), 3000).collect()
        }
        assert candidate_ids >= set(ids[(distances <= 3000).any(axis=0)])
        assert num_centres > 1 or len(candidate_ids) <= 20 * num_centres


def test_read_after_small_merges_does_not_shuffle_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, value bigint")
    table.merge(
        spark.range(NUM_POINTS).selectExpr("nullif(id, 0) AS id", "0L AS value")
    )
    table.merge(
        spark.sql("VALUES (1L, 1L), (NULL, 1L) AS t(id, value)"), spark.range(1, 4)
    )
    table.merge(spark.sql("VALUES (2L, 2L) AS t(id, value)"))
    with measured_plans(spark) as plan_metrics:
        rows = table.read().collect()
    assert len(rows) == NUM_POINTS - 1 and count_shuffled_rows(plan_metrics) < 10
    assert {key: value for key, value in rows if value or key == 3} == {
        None: 1,
        1: 1,
        2: 2,
    }
