"""Input table schemas and Parquet read and write helpers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from footreach.session import run_concurrently
from footreach.sources.folders import Folder

TAGS_TYPE = "map<string,string>"
MEMBERS_TYPE = "array<struct<type:string,ref:bigint,role:string>>"

# Houses and stops have no fixed schema: they may have any columns besides an id, lon and lat.
SCHEMAS = {
    "osm_nodes": f"node_id bigint, lon double, lat double, tags {TAGS_TYPE}, source_name string",
    "osm_ways": f"way_id bigint, node_ids array<bigint>, tags {TAGS_TYPE}, version int",
    "osm_relations": f"relation_id bigint, members {MEMBERS_TYPE}, tags {TAGS_TYPE}",
    "crop_areas": "area_id bigint, area_name string, geojson string",
    "map_files": "file_name string, content binary",
    "layer_files": "file_name string, layer string, content binary",
    "matrix_responses": (
        "request_id bigint, attempt int, stop_ids array<bigint>, house_ids array<bigint>,"
        " http_status int, body string, requested_at timestamp, received_at timestamp"
    ),
    "feature_changes": (
        "change_id bigint, layer string, feature_id bigint, op string, x double, y double,"
        " crs string, changed_at timestamp, received_at timestamp"
    ),
    "way_changes": (
        "change_id bigint, way_id bigint, version int, op string, node_ids array<bigint>,"
        f" tags {TAGS_TYPE}, changed_at timestamp, received_at timestamp"
    ),
}

_SPARK_OUTPUT_PATTERN = re.compile(r"\.?part-.*|\.?_SUCCESS.*|_temporary")


class StreetMap(NamedTuple):
    """The node, way and relation tables of a street map."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame


@dataclass(frozen=True)
class Tables:
    """A folder that holds each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def street_map(self) -> StreetMap:
        return StreetMap(self["osm_nodes"], self["osm_ways"], self["osm_relations"])


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises if ``path`` holds non-Spark files or a job input."""
    folder = Folder(df.sparkSession, path)
    names = folder.names()
    if unexpected_names := [
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_names[0]}"
        )
    if names and any(map(folder.holds, df.inputFiles())):
        raise ValueError(f"{path} is read by the job that would replace it")
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently with ``write_table``, each to a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))
