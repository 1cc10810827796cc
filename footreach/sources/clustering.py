"""Cluster rows in Hilbert order so that small bounding-box filters can skip most of the data."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from footreach.functions.hilbert import hilbert_columns
from footreach.sources.folders import Folder
from footreach.sources.scratch import COMPRESSED_WRITE_OPTIONS

# Parquet prunes row groups and pages using min/max statistics, so keep both small.
_CLUSTERED_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 256,
    "parquet.enable.dictionary": "false",
}


class ShuffleCodec(NamedTuple):
    """Transforms that pack rows for a shuffle and unpack them. Both preserve extra columns."""

    pack: Callable[[DataFrame], DataFrame]
    unpack: Callable[[DataFrame], DataFrame]


IDENTITY_CODEC = ShuffleCodec(lambda df: df, lambda df: df)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    x: str = "x1",
    y: str = "y1",
    packing: ShuffleCodec = IDENTITY_CODEC,
) -> None:
    """Write a new table sorted by the Hilbert index of ``x`` and ``y``. Scans the input twice."""
    indexed_df = df.selectExpr("*", *hilbert_columns(x, y, "_place")).select(
        *df.columns, "_place"
    )
    partitioned_df = packing.pack(indexed_df).repartitionByRange(
        *partition_by, "_place"
    )
    sorted_df = packing.unpack(
        partitioned_df.sortWithinPartitions(*partition_by, "_place")
    )
    options = (
        COMPRESSED_WRITE_OPTIONS
        | _CLUSTERED_WRITE_OPTIONS
        | Folder(df.sparkSession, path).parquet_options
    )
    sorted_df.select(*df.columns).write.options(**options).partitionBy(
        *partition_by
    ).parquet(path)
