"""Jobs that process a log of distance matrix responses from an external router."""

from functools import partial

from pyspark.sql import DataFrame

from footreach.functions.geodesy import metres
from footreach.operators import matrices
from footreach.operators.network import Network
from footreach.operators.walks import given_walks
from footreach.session import run_concurrently
from footreach.sources.scratch import stage
from footreach.sources.store import KeyedTable
from footreach.sources.tables import write_table, write_tables

_MINIMA_SCHEMA = (
    "house_id bigint, distance double, first_day date, best_day date, n_writes bigint"
)


def check_responses(responses: DataFrame, output: str) -> DataFrame:
    """Classify all attempts, quarantine the invalid ones, and write the requests that never succeeded."""
    return _classify_and_write_attempts(
        responses, matrices.with_status(responses), output
    )


def run_matrix_minimum(
    houses: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Validate the log and write every house with its minimum logged distance."""
    parsed = matrices.parse_log(responses)
    _, written = run_concurrently(
        houses.sparkSession,
        partial(_classify_and_write_attempts, responses, parsed, output),
        partial(
            write_table,
            matrices.with_logged_min_distance(houses, parsed),
            f"{output}/houses",
        ),
    )
    return written


def reconcile_log(
    responses: DataFrame, houses: DataFrame, stops: DataFrame, network: Network
) -> DataFrame:
    """Compare the external router's distance for each logged pair with one computed on ``network``.

    ``outcome`` indicates which of the two distances exist, or is 'unknown_point' if the stop or
    house is unknown. ``gap_mm`` is the computed distance minus the logged distance.
    """
    join_keys = ["stop_id", "house_id"]
    logged = stage(matrices.logged_pairs(responses), "logged-pairs")
    computed = given_walks(
        logged.select(*join_keys), houses, stops, network
    ).selectExpr("*", "true AS known")
    outcome_expr = """CASE
        WHEN known IS NULL THEN 'unknown_point'
        WHEN logged_distance IS NULL THEN if(distance_mm IS NULL, 'neither', 'only_own')
        ELSE if(distance_mm IS NULL, 'only_logged', 'both') END"""
    return logged.join(computed, join_keys, "left").selectExpr(
        *logged.columns,
        f"{metres('distance_mm')} AS own_distance",
        "try_subtract(distance_mm, try_cast(rint(logged_distance * 1000D) AS BIGINT)) AS gap_mm",
        f"{outcome_expr} AS outcome",
    )


def merge_daily_minima(responses: DataFrame, output: str) -> DataFrame:
    """Upsert the log's minimum distances into a stored table, with one atomic merge per day."""
    table = KeyedTable(responses.sparkSession, output, ["house_id"], _MINIMA_SCHEMA)
    minima = stage(
        matrices.compute_daily_minima(responses).sortWithinPartitions("day"),
        "daily-minima",
    )
    for row in minima.select("day").distinct().orderBy("day").collect():
        table.merge(
            matrices.get_minima_upserts(
                table.read(), minima.where(f"day = DATE '{row.day}'")
            )
        )
    return table.read()


def _classify_and_write_attempts(
    responses: DataFrame, parsed: DataFrame, output: str
) -> DataFrame:
    attempts = matrices.classify_attempts(parsed)
    attempt_keys = ["request_id", "attempt"]
    invalid_attempts = attempts.where("status != 'ok'").drop("accepted")
    tables = {
        "quarantine": responses.join(invalid_attempts, attempt_keys).dropDuplicates(
            attempt_keys
        ),
        "failed_requests": matrices.failed_requests(attempts),
    }
    write_tables(tables, output)
    return attempts
