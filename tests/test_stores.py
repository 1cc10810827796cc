"""Tests for stored tables and for jobs under reruns, interruptions and injected failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from footreach.operators.walks import nearest_stop_distance
from footreach.plans import loading, responses, updates
from footreach.queries.inputs import load_points_and_network
from footreach.session import run_concurrently
from footreach.sources.scratch import drop_staged, get_scratch_root, short_lived, stage
from footreach.sources.store import AreaStore, CommitLog, KeyedTable
from footreach.sources.tables import Tables, write_table
from tests.brute_force import expected
from tests.brute_force.world import minima
from tests.comparing import assert_same_rows, collect_rows

FAILING_EXPR = "if(id = 3, raise_error('made-up failure'), id)"


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    path, *_ = stage(spark.range(3), "numbers").inputFiles()
    assert get_scratch_root(spark).removeprefix("file:") in path


def test_short_lived_removes_only_tables_staged_in_its_scope(spark):
    persistent_df = stage(spark.range(3), "lasting")
    with short_lived(spark):
        (temp_df,) = run_concurrently(spark, lambda: stage(persistent_df, "passing"))
        path = Path(temp_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists() and persistent_df.count() == 3


def test_drop_staged_removes_only_staged_tables(spark, tmp_path):
    staged = stage(spark.range(3), "numbers")
    stored = write_table(spark.range(3), str(tmp_path))
    path = Path(staged.inputFiles()[0].removeprefix("file:"))
    drop_staged(staged, stored)
    assert not path.exists() and stored.count() == 3


def test_concurrent_actions_inherit_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/my table")
    stored = write_table(spark.range(2), f"{tmp_path}/my table")
    with pytest.raises(ValueError, match="is read by the job"):
        write_table(stored.where("id > 0"), f"{tmp_path}/my table")
    with pytest.raises(FileExistsError, match="my table"):
        write_table(spark.range(1), str(tmp_path))
    assert stored.count() == 2


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    state = log.commit({}, owner="nobody")
    log.commit(state, owner="first")
    with pytest.raises(FileExistsError):
        log.commit(state, owner="second")
    assert log.latest()["owner"] == "first"


def test_keyed_table_upserts_deletes_compacts_and_survives_failed_merge(
    spark, tmp_path
):
    table, expected_state = (
        KeyedTable(spark, str(tmp_path), ["id"], "id long, turn int"),
        {},
    )
    assert not table.exists() and table.read().count() == 0
    for batch in range(11):
        upserts = spark.range(batch, batch + 3, 1, 1).selectExpr(
            "id", f"{batch} AS turn"
        )
        table.merge(upserts, deleted=spark.range(batch % 4, batch + 1, 5, 1))
        expected_state = {
            key: value
            for key, value in expected_state.items()
            if key not in range(batch % 4, batch + 1, 5)
        }
        expected_state |= dict.fromkeys(range(batch, batch + 3), batch)
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(spark.range(9).selectExpr(f"{FAILING_EXPR} AS id", "99 AS turn"))
    assert sorted(map(tuple, table.read().collect())) == sorted(expected_state.items())


def test_area_store_replaces_only_given_areas_even_with_empty_data(spark, tmp_path):
    store = AreaStore(spark, str(tmp_path))
    areas = spark.range(3).toDF("area_id")
    store.replace(
        areas, {"things": spark.range(6).selectExpr("id % 3 AS area_id", "id")}
    )
    original_mtimes = get_file_mtimes(tmp_path)
    store.replace(
        areas.where("area_id > 0"), {"things": spark.sql("SELECT 1L area_id, 10L id")}
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(
            areas,
            {"things": spark.range(6).selectExpr("0L area_id", f"{FAILING_EXPR} id")},
        )
    with pytest.raises(ValueError, match="other tables"):
        store.replace(areas, {"others": areas})

    assert_same_rows(collect_rows(store.read("things")), [(0, 0), (0, 3), (1, 10)])
    assert (store.read("things", 1).count(), store.areas().count()) == (1, 3)
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_refresh_distances_is_idempotent(spark, odd_world, tmp_path):
    houses, stops, network = load_points_and_network(spark, odd_world.folder)
    table = updates.open_distance_table(spark, str(tmp_path))
    table.merge(houses.selectExpr("house_id + 1 AS house_id", "1D AS min_distance"))
    assert updates.refresh_distances(houses, stops, network, str(tmp_path)).count() > 0
    assert updates.refresh_distances(houses, stops, network, str(tmp_path)).count() == 0
    assert_same_rows(
        collect_rows(table.read()), expected.distances_for_profile(odd_world, {})
    )


def test_merge_daily_minima_is_idempotent(spark, odd_world, tmp_path):
    log = Tables(spark, odd_world.folder)["matrix_responses"]
    responses.merge_daily_minima(log, str(tmp_path))
    assert_same_rows(
        collect_rows(responses.merge_daily_minima(log, str(tmp_path))),
        expected.merge_minima(odd_world),
    )


def test_change_feed_upserts_are_idempotent(spark, odd_world, tmp_path):
    tables = Tables(spark, odd_world.folder)
    ways = updates.upsert_ways(
        tables["osm_ways"], tables["way_changes"], f"{tmp_path}/1"
    ).drop("change_id")
    rerun_ways = updates.upsert_ways(ways, tables["way_changes"], f"{tmp_path}/2").drop(
        "change_id"
    )
    assert_same_rows(collect_rows(rerun_ways), collect_rows(ways))

    points = updates.upsert_features(
        tables["houses"], tables["stops"], tables["feature_changes"], f"{tmp_path}/3"
    )
    for first_run, second_run in zip(
        points,
        updates.upsert_features(*points, tables["feature_changes"], f"{tmp_path}/4"),
    ):
        assert_same_rows(collect_rows(second_run), collect_rows(first_run))
    addresses = {house["house_id"]: house["address"] for house in odd_world.houses}
    assert all(
        row.address == addresses.get(row.house_id) for row in points[0].collect()
    )
    reasons = {
        row.reason for row in spark.read.parquet(f"{tmp_path}/3/quarantine").collect()
    }
    assert reasons == {"bad_layer", "bad_op", "bad_crs", "unplaced"}


def test_invalid_points_and_responses_are_quarantined(spark, odd_world, tmp_path):
    tables = Tables(spark, odd_world.folder)
    loading.validate_points(tables["houses"], tables["stops"], str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("houses", "quarantine/houses")
    )
    assert sorted(row.status for row in quarantined_df.collect()) == [
        "missing",
        "missing",
        "out_of_range",
    ]
    assert_same_rows(
        collect_rows(valid_df.union(quarantined_df.drop("status"))),
        collect_rows(tables["houses"]),
    )

    responses.check_responses(tables["matrix_responses"], f"{tmp_path}/log")
    attempts = list(expected.check_matrix_responses(odd_world))
    invalid_responses = spark.read.parquet(f"{tmp_path}/log/quarantine").select(
        "request_id", "attempt", "status"
    )
    assert_same_rows(
        collect_rows(invalid_responses), [row[:3] for row in attempts if row[2] != "ok"]
    )
    failed_ids = {
        row.request_id
        for row in spark.read.parquet(f"{tmp_path}/log/failed_requests").collect()
    }
    assert failed_ids == {row[0] for row in attempts} - {
        row[0] for row in attempts if row[3]
    }
