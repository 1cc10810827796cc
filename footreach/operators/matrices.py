"""Extract distances from an external router's log of distance-matrix responses."""

from pyspark.sql import DataFrame

from footreach.functions.geodesy import quantize
from footreach.functions.json import parse_object, extract_parsed_object
from footreach.functions.sql import quoted
from footreach.operators.frames import aggregate, join_lookup, evaluate_once, top_rows
from footreach.sources.scratch import stage

MAX_ATTEMPTS = 10

_IS_USABLE = f"status = 'ok' AND attempt <= {MAX_ATTEMPTS}"

_MATRIX_SCHEMA = (
    "code string, distances array<array<double>>,"
    " sources array<struct<distance: double>>, destinations array<struct<distance: double>>"
)


def with_status(responses: DataFrame) -> DataFrame:
    """Replace each attempt's ``body`` with the parsed ``matrix`` and a ``status``.

    The status is the first match among 'no_connection', 'http_error', 'bad_json', 'not_ok',
    'bad_shape' and 'ok'. Supports both batch and streaming DataFrames.
    """
    has_snaps = "size(matrix.{0}) = size({1}) AND forall(matrix.{0}, p -> p.distance IS NOT NULL)"
    # Reparse bodies that fail the matrix schema to distinguish invalid JSON from a schema mismatch.
    envelope = parse_object("if(matrix IS NULL, body, NULL)", "code string")
    status_expr = f"""CASE
        WHEN http_status IS NULL THEN 'no_connection'
        WHEN http_status != 200 THEN 'http_error'
        WHEN matrix IS NULL AND {extract_parsed_object("envelope")} IS NULL THEN 'bad_json'
        WHEN NOT coalesce(matrix.code, {extract_parsed_object("envelope")}.code) <=> 'Ok' THEN 'not_ok'
        WHEN matrix IS NOT NULL AND size(matrix.distances) = size(stop_ids)
            AND forall(matrix.distances, cells -> size(cells) = size(house_ids))
            AND {has_snaps.format("sources", "stop_ids")}
            AND {has_snaps.format("destinations", "house_ids")} THEN 'ok'
        ELSE 'bad_shape' END"""
    return (
        responses.selectExpr(
            "*", evaluate_once(parse_object("body", _MATRIX_SCHEMA), "parsed")
        )
        .selectExpr("* EXCEPT (parsed)", f"{extract_parsed_object('parsed')} AS matrix")
        .selectExpr("*", evaluate_once(envelope, "envelope"))
        .selectExpr("*", evaluate_once(status_expr, "status"))
        .drop("body", "envelope")
    )


def parse_log(responses: DataFrame) -> DataFrame:
    """Materialise ``with_status`` for reuse, adding a ``row_id`` to distinguish duplicate rows."""
    parsed = with_status(responses).selectExpr(
        "*", "monotonically_increasing_id() AS row_id"
    )
    return stage(parsed, "parsed-log")


def classify_attempts(parsed: DataFrame) -> DataFrame:
    """Deduplicate attempts from ``with_status`` and flag the ``accepted`` one for each request."""
    attempts = stage(
        parsed.select("request_id", "attempt", "status").distinct(), "attempts"
    )
    first_successes = aggregate(
        attempts.where(_IS_USABLE), ["request_id"], "min(attempt) AS first_good"
    )
    return join_lookup(attempts, first_successes, ["request_id"]).selectExpr(
        "request_id", "attempt", "status", "attempt <=> first_good AS accepted"
    )


def failed_requests(attempts: DataFrame) -> DataFrame:
    """Return requests with no accepted attempt in ``classify_attempts``, with their last status."""
    requests = aggregate(
        attempts,
        ["request_id"],
        "bool_or(accepted) AS answered",
        "max(attempt) AS last_attempt",
        "max_by(if(status = 'ok', 'too_many_attempts', status), attempt) AS last_error",
    )
    return requests.where("NOT answered").drop("answered")


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Return the first successful attempt of each request, deduplicated, with its ``matrix``."""
    return top_rows(
        with_status(responses).where(_IS_USABLE), ["request_id"], "attempt", 1
    )


def matrix_cells(valid_responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid responses to one row per cell, adding both snap distances to ``distance``."""
    total_distance = "(cell + source_snap + snaps[house_pos])"
    return (
        valid_responses.selectExpr(
            *passthrough_cols,
            "stop_ids",
            "house_ids",
            "matrix.sources.distance AS source_snaps",
            "matrix.destinations.distance AS snaps",
            "matrix.distances",
        )
        .selectExpr(
            "* EXCEPT (distances)", "posexplode(distances) AS (stop_pos, cells)"
        )
        .selectExpr(
            "*",
            "stop_ids[stop_pos] AS stop_id",
            "source_snaps[stop_pos] AS source_snap",
        )
        .selectExpr("*", "posexplode(cells) AS (house_pos, cell)")
        .selectExpr(
            *passthrough_cols,
            "stop_pos",
            "house_pos",
            "stop_id",
            "house_ids[house_pos] AS house_id",
            f"if(abs({total_distance}) < 1e12D, {quantize(total_distance, 3)}, {total_distance}) AS distance",
        )
    )


def with_logged_min_distance(houses: DataFrame, parsed_log: DataFrame) -> DataFrame:
    """Add ``n_pairs`` and ``min_distance`` to each house from the accepted rows of ``parse_log``.

    Accepted rows are selected using only key columns, which avoids sorting the matrices.
    """
    first_row_expr = "min(struct(attempt, row_id)).row_id AS row_id"
    accepted = aggregate(parsed_log.where(_IS_USABLE), ["request_id"], first_row_expr)
    cells = matrix_cells(parsed_log.join(accepted, "row_id", "left_semi"))
    minima = aggregate(
        cells, ["house_id"], "count(*) AS _pairs", "min(distance) AS _least"
    )
    return houses.join(minima, "house_id", "left").selectExpr(
        *map(quoted, houses.columns),
        "coalesce(_pairs, 0L) AS n_pairs",
        "coalesce(_least, double('inf')) AS min_distance",
    )


def compute_daily_minima(responses: DataFrame) -> DataFrame:
    """Return the minimum accepted ``distance`` per ``house_id`` and UTC ``day`` received."""
    day_expr = (
        "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400D))) AS day"
    )
    cells = matrix_cells(accepted_responses(responses).selectExpr("*", day_expr), "day")
    minima = aggregate(cells, ["house_id", "day"], "min(distance) AS distance")
    return minima.where("house_id IS NOT NULL AND distance IS NOT NULL")


def get_minima_upserts(stored_minima: DataFrame, daily_minima: DataFrame) -> DataFrame:
    """Return the rows to upsert into the running-minima table, given one day's minima."""
    previous = stored_minima.selectExpr(
        "house_id", "distance AS before", "first_day", "n_writes"
    )
    upserts = daily_minima.join(previous, "house_id", "left").where(
        "before IS NULL OR distance < before"
    )
    return upserts.selectExpr(
        "house_id",
        "distance",
        "coalesce(first_day, day) AS first_day",
        "day AS best_day",
        "coalesce(n_writes, 0L) + 1 AS n_writes",
    )


def logged_pairs(responses: DataFrame) -> DataFrame:
    """Return the count and minimum distance per ``stop_id`` and ``house_id`` in accepted matrices."""
    cells = matrix_cells(accepted_responses(responses)).dropna(
        subset=["stop_id", "house_id"]
    )
    agg_exprs = "count(*) AS n_logged", "min(distance) AS logged_distance"
    return aggregate(cells, ["stop_id", "house_id"], *agg_exprs)
