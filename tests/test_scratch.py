"""Tests that large intermediate tables are stored compactly and leave no other files on disk."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from footreach.queries.inputs import build_full_network
from footreach.sources import scratch
from tests.comparing import collect_rows

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_input_files(table):
    return [Path(urlsplit(uri).path) for uri in table.inputFiles()]


def test_staged_network_omits_projected_coordinates_and_preserves_rows(
    spark, odd_world
):
    network = build_full_network(spark, odd_world.folder)
    segments = network.staged().segments
    assert not {"x1", "y1", "x2", "y2"} & set(
        pq.read_schema(list_input_files(segments)[0]).names
    )
    assert sorted(map(repr, collect_rows(segments))) == sorted(
        map(repr, collect_rows(network.segments))
    )


def test_bulky_table_is_compressed(spark):
    df = spark.range(200_000).selectExpr("id", "id * 3 + hash(id) % 9 AS weight_ms")
    default_df, compressed_df = (
        scratch.stage(df, "rows", is_bulky=flag) for flag in (False, True)
    )
    sizes = [
        sum(file.stat().st_size for file in list_input_files(table))
        for table in (default_df, compressed_df)
    ]
    assert sizes[1] < sizes[0] / 4 and sorted(collect_rows(compressed_df)) == sorted(
        collect_rows(default_df)
    )


def test_eager_shuffle_cleanup_preserves_session_config(spark):
    with scratch.freeing_shuffles(spark):
        scratch.stage(spark.range(1), "rows", is_bulky=True)
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None

    configured_session = spark.newSession()
    configured_session.conf.set(SHUFFLE_CLEANUP_CONF, "false")
    with scratch.freeing_shuffles(configured_session):
        assert configured_session.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    assert configured_session.conf.get(SHUFFLE_CLEANUP_CONF, None) == "false"


def test_turns_of_unstaged_network_do_not_store_coordinates(spark, odd_world):
    network = build_full_network(spark, odd_world.folder)
    turns = network.turns()
    assert not {"lon1", "lat1", "lon2", "lat2"} & set(
        pq.read_schema(list_input_files(turns)[0]).names
    )
    assert sorted(collect_rows(turns)) == sorted(collect_rows(network.staged().turns()))
