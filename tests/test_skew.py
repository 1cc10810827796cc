"""Data skew tests: with a hot key, results stay complete and work is spread across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footreach.operators import frames, joins, snapping, spatial
from footreach.operators.kmeans import kmeans
from footreach.operators.network import build_network
from footreach.queries.inputs import build_full_network
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that small test data is planned like a large dataset."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def create_skewed_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, -7L, id) AS key"
    )


def test_join_lookup_allows_aqe_skew_join_after_aggregation(spark, as_if_large, capsys):
    df = create_skewed_df(spark, 30_000)
    joined = frames.join_lookup(
        df, frames.aggregate(df, ["key"], "count(*) AS n"), ["key"]
    )
    assert sorted(row.n for row in joined.collect()) == [1] * 10_000 + [20_000] * 20_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def measure_partition_skew(df):
    """Return the fraction of rows in the largest partition, and the total row count."""
    counts_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    partition_sizes = [row["count"] for row in counts_df.collect()]
    return max(partition_sizes) / sum(partition_sizes), sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, monkeypatch, how, either_plan
):
    monkeypatch.setattr(frames, "TASK_PAIRS", 1000)
    large_df = create_skewed_df(spark, 900)
    small_df = create_skewed_df(spark, 90).withColumnRenamed("id", "other")
    joined = joins.salted_join(large_df, small_df, "key", (), "id % 180 < other", how)
    expected_df = large_df.join(
        small_df.toDF("other", "k"), F.expr("key = k AND id % 180 < other"), how
    )
    assert_same_rows(collect_rows(joined), collect_rows(expected_df.drop("k")))
    assert measure_partition_skew(joined)[0] < 1 / 5


def test_salted_join_splits_every_hot_key(spark, monkeypatch, either_plan):
    monkeypatch.setattr(frames, "TASK_PAIRS", 10)
    large_df, small_df = (
        spark.range(600 * n).selectExpr("id % 600 key", f"id AS id{n}") for n in (99, 9)
    )
    joined = joins.salted_join(large_df, small_df, "key").selectExpr(
        "key", "spark_partition_id() AS task"
    )
    stats = (
        joined.groupBy("key", "task")
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    assert stats[0] < 99 * 9 / 3 and stats[1] == 600 * 99 * 9


def test_radius_anti_join_distributes_unmatched_points_across_tasks(spark, either_plan):
    points, centres = (
        spark.range(4000).selectExpr(f"{x}D + id / 1e3 x", "9D y") for x in (0, 900)
    )
    max_share, count = measure_partition_skew(
        spatial.within_radius(points, centres, 500, how="left_anti")
    )
    assert max_share < 1 / 3 and count == 4000


@pytest.fixture(scope="module")
def junction(spark):
    """Build a network of 3,000 short ways that all start at the same node."""
    nodes = spark.range(3001).selectExpr(
        "id node_id", "83 + id / 1e6 lon", "55D lat", "map('', '') tags"
    )
    ways = spark.range(1, 3001).selectExpr(
        "id AS way_id", "array(0, id) AS node_ids", "map('highway', 'path') AS tags"
    )
    return build_network(nodes, ways).staged()


@pytest.fixture
def snapping_joins(monkeypatch):
    """Record the points, segments and result of each grid join performed during snapping."""
    calls = []

    def record_join(segments, points, *args):
        calls.append(
            (points.rows, segments.rows, joins.salted_join(segments, points, *args))
        )
        return calls[-1][2]

    monkeypatch.setattr(snapping, "salted_join", record_join)
    return calls


def test_turns_at_high_degree_junction_are_distributed_across_tasks(junction):
    max_share, count = measure_partition_skew(junction.turns())
    assert max_share < 1 / 3 and count == 3000 * 3000 + 3000


def test_snapping_at_high_degree_junction_is_distributed_across_tasks(
    spark, junction, snapping_joins
):
    dense_points = spark.range(6000).selectExpr(
        "82.9999D - id / 1e8 AS lon", "55.0001D AS lat"
    )
    snapped = snapping.snap_to_network(dense_points, junction)
    assert collect_rows(snapped.groupBy("way_id", "fraction").count()) == [
        (1, 0.0, 6000)
    ]
    assert measure_partition_skew(snapping_joins[0][2])[0] < 1 / 3


def test_duplicate_points_are_snapped_once_and_joined_only_to_nearby_segments(
    spark, odd_world, snapping_joins
):
    duplicate_points = spark.range(500).selectExpr(
        "id", "105D AS lon", "60.001D AS lat"
    )
    snapped = snapping.snap_stacked(
        duplicate_points, build_full_network(spark, odd_world.folder)
    )
    segment = odd_world.streets.snap(105, 60.001)[:2]
    assert collect_rows(snapped.select("way_id", "seq")) == [segment] * 500
    ((points, _, joined),) = snapping_joins
    assert points.count() < 10
    assert {round(row.lon1) for row in joined.collect()} == {105}
    assert (
        "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    )


def test_dense_points_far_from_streets_are_snapped_with_salted_joins(
    spark, odd_world, monkeypatch, either_plan
):
    monkeypatch.setattr(frames, "TASK_PAIRS", 500)
    dense_points = spark.range(300).selectExpr(
        "82.997D - id % 2 - id / 1e6 lon", "55 + id / 1e5 lat"
    )
    snapped = snapping.snap_to_network(
        dense_points, build_full_network(spark, odd_world.folder)
    )
    actual = collect_rows(
        snapped.select("lon", "lat", "way_id", "seq", "fraction", "snap_mm")
    )
    assert_same_rows(
        actual,
        [
            (*point, *odd_world.streets.snap(*point))
            for point in collect_rows(dense_points)
        ],
    )


def test_running_offset_by_ranges_matches_window_for_large_group(spark):
    df = create_skewed_df(spark, 3000)
    by_window, by_ranges = (
        frames.with_running_offset(df, ["key"], ["id"], "id % 5", window_rows)
        for window_rows in (9999, 0)
    )
    assert_same_rows(collect_rows(by_ranges), collect_rows(by_window))


def test_kmeans_refines_group_when_grid_summary_is_too_coarse(spark):
    rng = np.random.default_rng(3)
    points = [
        *rng.normal(0, 20, (150, 2)),
        *rng.normal(400, 20, (50, 2)),
        np.array([9e6, 9e6]),
    ]
    rows = [(1, *(point + 1000).tolist(), 2) for point in points] + [(2, 5.0, 5.0, 1)]
    df = spark.createDataFrame(rows, "town long, x double, y double, n long")
    sizes = kmeans(df, "town", 3, grid=2).groupBy("town", "cluster").count()
    assert sorted(collect_rows(sizes.drop("cluster"))) == [
        (1, 1),
        (1, 50),
        (1, 150),
        (2, 1),
    ]
