"""Tests for heavy-hitter summaries and the join plans derived from them."""

from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footreach.operators import frames, joins, spatial, summaries
from footreach.operators.summaries import KeySummary, get_key_summary
from footreach.sources.scratch import stage
from tests.plans import measured_plans, count_shuffled_rows
from tests.test_skew import measure_partition_skew, create_skewed_df

KEY_COUNTS_STRATEGY = st.lists(st.integers(0, 12), max_size=60).map(Counter)


@patch.object(summaries, "CAPACITY", 3)
@given(st.lists(KEY_COUNTS_STRATEGY, min_size=1, max_size=4), KEY_COUNTS_STRATEGY)
def test_merged_summaries_respect_capacity_and_bound_key_counts(
    left_counts, right_counts
):
    def summarize(counts):
        return KeySummary(counts.total(), counts).trimmed()

    merged = KeySummary.merged(map(summarize, left_counts)).copied_to([0, 1])
    totals = sum(left_counts, Counter())
    totals += Counter({key + 1: count for key, count in totals.items()})
    assert len(merged.heavy) <= 3 and merged.rows == totals.total()
    assert all(
        count <= merged.at_most(key) <= merged.peak for key, count in totals.items()
    )
    assert sum(
        n * right_counts[key] for key, n in totals.items()
    ) <= merged.most_matches(summarize(right_counts))


def test_key_summary_is_cached_and_has_exact_floor(spark):
    df = create_skewed_df(spark, 9000)
    assert get_key_summary(df, "key") == KeySummary(
        9000, {-7: 6000}, floor=1, size=9000 * 16
    )
    assert get_key_summary(df, "key") is get_key_summary(df, "key")
    assert get_key_summary(df.limit(0), "key") == KeySummary(0, {})


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_skewed_join_evaluates_inputs_once_and_supports_map_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    skewed_df = spark.range(1500).selectExpr(
        "0D AS x", "0D AS y", "map('id', id) AS tags"
    )
    centres, points = (
        skewed_df.mapInArrow(count_rows, skewed_df.schema) for _ in range(2)
    )
    assert spatial.radius_join(centres, points, 500).count() == 1500**2
    assert rows_computed.value == 2 * 1500


def test_all_hot_keys_are_salted_when_summary_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(summaries, "CAPACITY", 2)
    monkeypatch.setattr(frames, "TASK_PAIRS", 200)
    large_df, small_df = (
        spark.range(5 * n).selectExpr("id % 5 key", f"id AS id{n}") for n in (200, 20)
    )
    joined_df = joins.salted_join(large_df, small_df, "key").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert (
        joined_df.groupBy("key", "task").count().selectExpr("max(count)").first()[0]
        < 4000 / 3
    )
    assert measure_partition_skew(joined_df)[1] == 5 * 4000


def test_radius_filter_with_single_centre_does_not_shuffle_points(spark):
    houses = stage(
        spark.range(50_000).selectExpr("id * 100D AS x", "0D AS y"), "houses"
    )
    with measured_plans(spark) as metrics:
        nearby = spatial.within_radius(
            houses, spark.sql("SELECT 1e4D AS x, 0D AS y"), 500
        ).collect()
    assert len(nearby) == 11 and count_shuffled_rows(metrics) <= 2


def test_broadcasts_only_join_keys_when_rows_are_too_wide(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    wide_df = spark.range(10).selectExpr(
        "id AS key", "struct(repeat('a', 10000)) AS note"
    )
    large_df = spark.range(50_000).toDF("key")
    sparse_side = joins.JoinSide(wide_df, is_sparse=True)
    joined_df = joins.salted_join(large_df, sparse_side, "key")
    with measured_plans(spark) as metrics:
        assert len(joined_df.collect()) == 10
    assert 20 <= count_shuffled_rows(metrics) <= 30
