"""Reader for ``.osm.pbf`` street-map extracts.

A file is a sequence of independent blocks. One cheap pass locates them and a shuffle distributes
them across the cluster, so one huge extract is decoded with the same parallelism as many small ones.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footreach.kernels import pbf
from footreach.operators.frames import aggregate, choose_task_count, top_rows
from footreach.sources.scratch import stage
from footreach.sources.tables import MEMBERS_TYPE, TAGS_TYPE, StreetMap
from footreach.sources.task_files import open_file

_BLOCK_LOCATION_SCHEMA = "file_name string, offset long, block int"
_BLOB_SCHEMA = (
    f"{_BLOCK_LOCATION_SCHEMA}, size long, blob_type string, blob binary, reason string"
)
_OBJECT_SCHEMA = (
    f"{_BLOCK_LOCATION_SCHEMA}, size long, ordinal long, kind string, object_id long, lon double, lat double,"
    f" tags {TAGS_TYPE}, node_ids array<long>, members {MEMBERS_TYPE}, version int, reason string"
)
# Blocks are compressed and expand about tenfold when decoded.
_BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class MapFiles:
    """The objects of all fully readable files, and a table of the unreadable files.

    Each object has its block's ``offset``, ``size`` and ``block`` number, and its ``ordinal`` in it.
    """

    objects: DataFrame
    unreadable: DataFrame

    def per_file(self) -> StreetMap:
        """Return objects with ``file_name``, keeping the first occurrence of each id per file."""
        return to_street_map(self.firsts("file_name"), "file_name")

    def merged(self) -> StreetMap:
        """Merge all files into one map, resolving duplicates to the file name that sorts first."""
        return to_street_map(self.firsts(), "file_name")

    def firsts(self, *extra_keys: str) -> DataFrame:
        """Deduplicate objects by id, kind and ``extra_keys``, keeping the first occurrence."""
        key = ["object_id", "kind", *extra_keys]
        order_by = "file_name, offset, ordinal"
        return stage(top_rows(self.objects, key, order_by, 1), "map-objects")


def to_street_map(objects: DataFrame, *extra_columns: str) -> StreetMap:
    """Split decoded objects into node, way and relation tables."""

    def select_kind(kind: str, *columns: str) -> DataFrame:
        filtered = objects.where(f"kind = '{kind}'")
        return filtered.selectExpr(f"object_id AS {kind}_id", *columns, *extra_columns)

    return StreetMap(
        select_kind("node", "lon", "lat", "tags"),
        select_kind("way", "node_ids", "tags", "version"),
        select_kind("relation", "members", "tags"),
    )


def read_map_files(files: DataFrame) -> MapFiles:
    """Decode the PBF files in a DataFrame with ``file_name`` and ``content`` columns.

    Without a ``content`` column, file names are treated as paths and each task reads only its own
    blocks. Use this for files too large to fit in a single column value.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_BLOB_SCHEMA))

    def split_into_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(_locate_blobs(**file), arrow_schema)

    input_files = files.select(*{"file_name", "content"}.intersection(files.columns))
    decoded = stage(
        decode_blocks(input_files.mapInArrow(split_into_blobs, _BLOB_SCHEMA)),
        "map-blocks",
    )
    unreadable = aggregate(
        decoded.where("reason IS NOT NULL"), ["file_name"], "min(reason) reason"
    )
    unreadable = stage(unreadable, "unreadable-files")
    return MapFiles(
        decoded.join(unreadable, "file_name", "left_anti").drop("reason"), unreadable
    )


def decode_blocks(blobs: DataFrame) -> DataFrame:
    """Decode located blobs into objects. If ``blob`` is null, the task reads it from the file.

    Objects whose ordinals appear in the blob's ``shadowed`` column are dropped.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_OBJECT_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.to_pylist():
                yield from _decode_blob(blob, arrow_schema)

    blobs = stage(blobs, "map-blobs")
    total_bytes = blobs.selectExpr("sum(size)").first()[0] or 0
    blobs = blobs.repartition(
        choose_task_count(blobs, total_bytes / _BYTES_PER_TASK), "file_name", "offset"
    )
    return blobs.mapInArrow(decode_batches, _OBJECT_SCHEMA)


def _locate_blobs(file_name: str, content: bytes | None = None) -> list[dict]:
    try:
        with (
            open_file(file_name) if content is None else pa.BufferReader(content)
        ) as file:
            locations = list(pbf.locate_blobs(file))
    except pbf.DECODING_ERRORS as error:
        return [{"file_name": file_name, "reason": str(error)}]
    block_numbers = itertools.count()
    return [
        {
            "file_name": file_name,
            "offset": offset,
            "block": next(block_numbers) if blob_type == "OSMData" else None,
            "size": size,
            "blob_type": blob_type,
            "blob": None if content is None else content[offset : offset + size],
        }
        for blob_type, offset, size in locations
    ] or [{"file_name": file_name, "reason": "the file is empty"}]


def _decode_blob(blob: dict, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Decode one blob into object batches, or return a single error row if it is unreadable."""
    if blob["reason"] is not None:
        return [pa.RecordBatch.from_pylist([blob], schema)]
    data = blob["blob"]
    if data is None:
        with open_file(blob["file_name"]) as file:
            data = file.read_at(blob["size"], blob["offset"])
    try:
        groups = list(pbf.decode_blob(blob["blob_type"], data))
    except pbf.DECODING_ERRORS as error:
        reason = f"block at byte {blob['offset']}: {error}"
        return [pa.RecordBatch.from_pylist([{**blob, "reason": reason}], schema)]
    batches, start_ordinal = [], 0
    for kind, columns in groups:
        count = len(columns["object_id"])
        constants = {
            name: blob[name] for name in ("file_name", "offset", "block", "size")
        }
        constants["kind"] = kind
        columns |= {name: pa.repeat(value, count) for name, value in constants.items()}
        columns["ordinal"] = np.arange(start_ordinal, start_ordinal + count)
        arrays = [
            columns.get(field.name, pa.nulls(count, field.type)) for field in schema
        ]
        batch = pa.record_batch(arrays, schema=schema)
        shadowed = blob.get("shadowed")
        batches.append(
            batch.filter(~np.isin(columns["ordinal"], shadowed)) if shadowed else batch
        )
        start_ordinal += count
    return batches
