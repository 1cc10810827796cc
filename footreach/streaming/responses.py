"""Streaming aggregations over the router response log."""

from pyspark.sql import DataFrame, SparkSession

from footreach.operators.frames import aggregate
from footreach.operators.matrices import matrix_cells, with_status
from footreach.sources.store import KeyedTable
from footreach.streaming.base import StreamJob

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


class RunningMinima(StreamJob):
    """Track each house's minimum ``distance`` and nearest stop across all successful responses.

    Ties are broken by the lowest ``stop_id``, with nulls last.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "house_id bigint, distance double, stop_id bigint"
        self._minima = KeyedTable(spark, f"{output}/minima", ["house_id"], schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        cells = matrix_cells(with_status(stream).where("status = 'ok'"))
        valid_cells = cells.where("house_id IS NOT NULL AND distance IS NOT NULL")
        min_expr = (
            "min(struct(distance, stop_id IS NULL AS is_unnamed, stop_id)) AS best"
        )
        return aggregate(valid_cells, ["house_id"], min_expr).select(
            "house_id", "best.*"
        )

    def apply(self, batch: DataFrame) -> None:
        self._minima.merge(batch)

    def result(self) -> DataFrame:
        return self._minima.read()


class HourlyResponses(StreamJob):
    """Count attempts, retries, successful responses, matrix cells and late rows per hour.

    Rows are grouped into one-hour tumbling windows by request time.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "window_start timestamp, n_attempts bigint, n_retries bigint, n_ok bigint,"
            " n_cells bigint, n_late bigint"
        )
        self._hours = KeyedTable(spark, f"{output}/hours", ["window_start"], schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        attempts = with_status(stream).selectExpr(
            "request_id",
            "attempt",
            "window(requested_at, '1 hour').start AS window_start",
            f"received_at <= requested_at + {LATENESS_THRESHOLD} AS on_time",
            "status = 'ok' AS is_ok",
            "bigint(size(stop_ids)) * size(house_ids) AS cells",
        )
        return aggregate(
            attempts.dropDuplicates(["request_id", "attempt"]),
            ["window_start"],
            "count_if(on_time) AS n_attempts",
            "count_if(on_time AND attempt > 1) AS n_retries",
            "count_if(on_time AND is_ok) AS n_ok",
            "sum(if(on_time AND is_ok, cells, 0)) AS n_cells",
            "count_if(NOT on_time) AS n_late",
        )

    def apply(self, batch: DataFrame) -> None:
        self._hours.merge(batch)

    def result(self) -> DataFrame:
        return self._hours.read()
