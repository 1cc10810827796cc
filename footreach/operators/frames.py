"""General-purpose DataFrame helpers that tolerate skewed keys."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.functions.sql import quoted
from footreach.sources.scratch import stage

TASK_PAIRS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and apply the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup ``table`` on ``keys``, appending its non-key columns.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of the join
    read directly from a shuffle, which is not the case when ``table`` was just grouped by the same
    keys. Adding a hash to the join keys forces a new shuffle on both sides. One bit of the hash is
    enough, and unlike the full hash it compresses well.
    """
    hash_expr = f"xxhash64({', '.join(keys)}) & 1 AS _key_hash"
    joined = rows.selectExpr("*", hash_expr).join(
        table.selectExpr("*", hash_expr), [*keys, "_key_hash"], how
    )
    lookup_columns = [name for name in table.columns if name not in keys]
    return joined.selectExpr(*map(quoted, [*rows.columns, *lookup_columns]))


def top_rows(df: DataFrame, keys: Sequence[str], order: str, count: int) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS rank"
    )
    return df.selectExpr("*", rank_expr).where(f"rank <= {count}")


def with_running_offset(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: str = "1L",
    window_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``position``, the cumulative ``weight`` of the preceding rows in each group.

    A window function sorts each group in one task, which is safe only up to ``window_rows`` rows.
    Larger inputs are range-partitioned and summed within each range, and only the range totals are
    accumulated per group. ``df`` is read more than once, and its keys must not be null.
    """

    def prefix_sum_expr(
        value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
        )
        return f"""coalesce(sum({value}) OVER (
            {partition_clause} ORDER BY {", ".join(order_by)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)"""

    if df.count() <= window_rows:
        return df.selectExpr("*", f"{prefix_sum_expr(weight, keys, order)} AS position")
    partitioned = df.repartitionByRange(*keys, *order)
    partitioned = stage(
        partitioned.selectExpr("*", "spark_partition_id() AS _range"), "ranges"
    )
    range_keys = [*keys, "_range"]
    totals = aggregate(partitioned, range_keys, f"sum({weight}) AS _total")
    offsets = totals.selectExpr(
        *range_keys, f"{prefix_sum_expr('_total', keys, ['_range'])} AS _offset"
    )
    return partitioned.join(offsets, range_keys).selectExpr(
        *map(quoted, df.columns),
        f"_offset + {prefix_sum_expr(weight, range_keys, order)} AS position",
    )


def evaluate_once(expression: str, name: str) -> str:
    """Return a select expression that evaluates ``expression`` only once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter. Wrapping
    it in a generator prevents that, which matters for expensive expressions such as JSON parsing.
    """
    return f"explode(array({expression})) AS {name}"


def choose_task_count(df: DataFrame, requested: float = 0) -> int:
    """Return the task count for compute-heavy work, with at least one task per core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, 2, math.ceil(requested))
