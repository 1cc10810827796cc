"""Persistent tables with atomic commits.

Storage is append-only: data is written as Parquet to new folders. A change becomes visible when a
small commit file referencing those folders is written, so readers never see a failed run's output.
Superseded folders stay on disk; those not referenced by the latest commit are safe to delete.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footreach.functions.sql import literal, quoted
from footreach.operators.frames import top_rows, union_all
from footreach.session import run_concurrently
from footreach.sources.clustering import IDENTITY_CODEC, ShuffleCodec, write_clustered
from footreach.sources.folders import Folder
from footreach.sources.scratch import (
    COMPRESSED_WRITE_OPTIONS,
    freeing_shuffles,
    unless_set,
)

_MAX_DELTAS = 8
# Area partitions a task can write concurrently without sorting. Each open file buffers a row group.
_MAX_OPEN_FILES = 64
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_AREA_WRITE_OPTIONS = COMPRESSED_WRITE_OPTIONS | {
    "parquet.block.size": 4 << 20,
    "parquet.enable.dictionary": "false",
}


class CommitLog:
    """A log of numbered JSON commit files. The latest one holds the current state of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._commits = Folder(spark, f"{folder}/_commits")

    def latest(self) -> dict[str, Any]:
        """Return the current state, or an empty dict before the first commit."""
        names = [name for name in self._commits.names() if name.endswith(".json")]
        return json.loads(self._commits.read_text(names[-1])) if names else {}

    def commit(self, previous: Mapping[str, Any], **changes: Any) -> dict[str, Any]:
        """Commit the version after ``previous``. Fails if a concurrent writer committed it first."""
        state = {**previous, **changes, "number": previous.get("number", 0) + 1}
        self._commits.add_text(f"{state['number']:012d}.json", json.dumps(state))
        return state


class KeyedTable:
    """A merge-on-read table with a unique key. Each merge writes the changed rows as a delta."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str], schema: str
    ):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._schema = schema
        self._log = CommitLog(spark, folder)

    def exists(self) -> bool:
        """Return whether any merge has been committed, even an empty one."""
        return bool(self._log.latest())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later merges."""
        return self._resolve(self._log.latest().get("deltas", []))

    def merge(self, upserts: DataFrame, deleted: DataFrame | None = None) -> None:
        """Apply ``upserts`` and delete the keys in ``deleted``. A key in both is upserted."""
        state = self._log.latest()
        deltas = [*state.get("deltas", []), self._write(upserts, deleted)]
        if len(deltas) > _MAX_DELTAS:
            deltas = [self._write(self._resolve(deltas))]
        self._log.commit(state, deltas=deltas)

    def _write(self, upserts: DataFrame, deleted: DataFrame | None = None) -> str:
        delta = upserts.to(StructType.fromDDL(self._schema)).selectExpr(
            "*", "false AS _deleted"
        )
        if deleted is not None:
            delta = union_all(
                [delta, deleted.selectExpr(*self._key, "true AS _deleted")]
            )
        name = f"delta-{uuid.uuid4().hex}"
        delta.write.parquet(f"{self._folder}/{name}")
        return name

    def _resolve(self, deltas: Sequence[str]) -> DataFrame:
        """Merge the deltas. The first holds most rows and is not shuffled while the rest are small."""
        if not deltas:
            return self._spark.read.schema(self._schema).parquet()
        reader = self._spark.read.schema(f"{self._schema}, _deleted boolean")
        snapshot, *later_deltas = (
            reader.parquet(f"{self._folder}/{name}") for name in deltas
        )
        if later_deltas:
            deltas_with_age = (
                df.selectExpr("*", f"{age} AS _age")
                for age, df in enumerate(later_deltas[::-1])
            )
            changes = union_all(deltas_with_age)
            changed_keys = changes.selectExpr(
                *(f"{name} AS _changed_{name}" for name in self._key)
            )
            join_condition = F.expr(
                " AND ".join(f"{name} <=> _changed_{name}" for name in self._key)
            )
            latest_changes = top_rows(changes, self._key, "_age, _deleted", 1).drop(
                "rank", "_age"
            )
            snapshot = snapshot.join(
                changed_keys, join_condition, "left_anti"
            ).unionByName(latest_changes)
        return snapshot.where("NOT _deleted").drop("_deleted")


class AreaStore:
    """Tables partitioned by ``area_id``, where each area can be read or overwritten independently."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._log = CommitLog(spark, folder)

    def areas(self) -> DataFrame:
        """Return the stored areas, including empty ones, with the columns passed to ``replace``."""
        return self._catalog(self._committed()).drop("build")

    def read(self, table: str, area_id: int | None = None) -> DataFrame:
        """Return the current rows of a table, optionally filtered to one area."""
        state = self._committed()
        schema = StructType.fromJson(state["schemas"][table])
        build_dfs = []
        for build in state["builds"]:
            if table not in Folder(self._spark, f"{self._folder}/{build}").names():
                continue
            df = self._spark.read.schema(schema).parquet(
                f"{self._folder}/{build}/{table}"
            )
            if build != state["newest"]:
                active_areas = self._catalog(state).where(f"build = {literal(build)}")
                df = df.join(active_areas, "area_id", "left_semi")
            build_dfs.append(df.select(*map(quoted, schema.names)))
        df = union_all(build_dfs)
        return df if area_id is None else df.where(f"area_id = {literal(area_id)}")

    def replace(
        self,
        areas: DataFrame,
        tables: Mapping[str, DataFrame | None],
        clustered: Collection[str] = (),
        codecs: Mapping[str, ShuffleCodec] | None = None,
    ) -> None:
        """Atomically overwrite ``areas`` with ``tables``, which must not contain other areas.

        A None table has no rows for these areas. ``clustered`` tables are stored in spatial order
        and shuffled using their ``codecs``. Other tables are shuffled only if there are many areas.
        """
        state = self._log.latest()
        build = f"build-{uuid.uuid4().hex}"
        catalog = areas.selectExpr("*", f"{literal(build)} AS build")
        builds = [build]
        if state:
            if state["schemas"].keys() != {*tables, "areas"}:
                raise ValueError(
                    f"{self._folder} stores other tables: {sorted(state['schemas'])}"
                )
            unchanged_areas = self._catalog(state).join(areas, "area_id", "left_anti")
            builds += [
                row.build
                for row in unchanged_areas.select("build").distinct().collect()
            ]
            catalog = catalog.unionByName(unchanged_areas)

        spark = self._spark
        has_many_areas = areas.count() >= _MAX_OPEN_FILES

        def write_partitioned(name: str, df: DataFrame) -> None:
            path = f"{self._folder}/{build}/{name}"
            if name in clustered:
                codec = (codecs or {}).get(name, IDENTITY_CODEC)
                write_clustered(df, path, ["area_id"], packing=codec)
            else:
                # Rebalancing writes one file per small area and splits skewed areas across tasks.
                output_df = df.hint("rebalance", "area_id") if has_many_areas else df
                options = _AREA_WRITE_OPTIONS | Folder(spark, path).parquet_options
                output_df.write.partitionBy("area_id").options(**options).parquet(path)

        tables_to_write = {name: df for name, df in tables.items() if df is not None}
        with freeing_shuffles(spark), unless_set(
            spark, _MAX_OPEN_FILES_CONF, str(_MAX_OPEN_FILES)
        ):
            run_concurrently(
                spark,
                partial(catalog.write.parquet, f"{self._folder}/{build}/areas"),
                *(
                    partial(write_partitioned, name, df)
                    for name, df in tables_to_write.items()
                ),
            )
        written_tables = tables_to_write | {"areas": catalog}
        schemas = dict.fromkeys(tables) | state.get("schemas", {})
        schemas |= {name: df.schema.jsonValue() for name, df in written_tables.items()}
        self._log.commit(state, newest=build, builds=builds, schemas=schemas)

    def _committed(self) -> dict[str, Any]:
        state = self._log.latest()
        if not state:
            raise FileNotFoundError(f"no area has been stored in {self._folder}")
        return state

    def _catalog(self, state: Mapping[str, Any]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(state["schemas"]["areas"]))
        return reader.parquet(f"{self._folder}/{state['newest']}/areas")
