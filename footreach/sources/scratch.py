"""Staging of intermediate tables in the cluster's shared checkpoint folder.

Staging truncates lineage and survives executor loss. Because staged tables are Parquet, later steps
also get column pruning and accurate size statistics, which Spark uses to choose broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from footreach.sources.folders import TemporaryFolder

# Parquet v2 pages use delta encoding for integers and strings.
COMPRESSED_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# Most staged columns are ids and coordinates, for which dictionary encoding only adds overhead.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Spark reads up to a row group at a time, and by default checks row group size only every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, TemporaryFolder] = {}
_step_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "step_folder", default=None
)
_staged_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_borrowed: list[tuple[SparkSession, str]] = []
_borrowed_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footreach-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, valid until the application or the enclosing ``short_lived`` ends."""
    folder, entry = _allocate_scratch_entry(spark, name)
    return f"{folder.path}/{entry}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this block on exit, to limit disk usage in long-running jobs."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), "footreach")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config, unless the session has already set it.

    An existing value takes precedence. Otherwise the config is unset when the last such block exits.
    """
    setting = spark, name
    with _borrowed_lock:
        if is_managed := setting in _borrowed or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _borrowed.append(setting)
    try:
        yield
    finally:
        if is_managed:
            with _borrowed_lock:
                _borrowed.remove(setting)
                if setting not in _borrowed:
                    spark.conf.unset(name)


def freeing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    return unless_set(spark, _SHUFFLE_CLEANUP_CONF, "true")


def stage(
    df: DataFrame,
    name: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
    has_large_rows: bool = False,
    is_bulky: bool = False,
) -> DataFrame:
    """Eagerly materialize a DataFrame as Parquet and read it back, optionally in another session.

    With ``is_bulky``, the table is compressed more heavily and its shuffle files are freed eagerly.
    """
    spark = spark or df.sparkSession
    folder, entry = _allocate_scratch_entry(spark, name)
    path = f"{folder.path}/{entry}"
    options = _WRITE_OPTIONS | folder.parquet_options
    options |= _SMALL_ROW_GROUP_OPTIONS if has_large_rows else {}
    options |= COMPRESSED_WRITE_OPTIONS if is_bulky else {}
    with freeing_shuffles(df.sparkSession) if is_bulky else nullcontext():
        df.write.options(**options).parquet(path, compression=compression)
    staged = spark.read.schema(df.schema).parquet(path)
    _staged_tables[staged] = folder, entry
    return staged


def ensure_staged(df: DataFrame, name: str) -> DataFrame:
    """Stage the DataFrame unless it is already staged."""
    return df if df in _staged_tables else stage(df, name)


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables returned by ``stage``, so that they do not accumulate across iterations.

    Any other DataFrame is ignored.
    """
    for table in tables:
        if table in _staged_tables:
            folder, entry = _staged_tables.pop(table)
            folder.remove_entry(entry)


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Stage the result of ``compute`` and delete the intermediate tables it staged."""
    outer_context = copy_context()
    with short_lived(spark):
        return outer_context.run(stage, compute(), name)


def stage_and_count(
    df: DataFrame, name: str, condition: str = "true", is_bulky: bool = False
) -> tuple[DataFrame, int]:
    """Stage a DataFrame and return it with the number of rows matching ``condition``."""
    staged = stage(df, name, is_bulky=is_bulky)
    return staged, staged.where(condition).count()


def _allocate_scratch_entry(
    spark: SparkSession, name: str
) -> tuple[TemporaryFolder, str]:
    root = get_scratch_root(spark)
    if root not in _run_folders:
        _run_folders[root] = TemporaryFolder(spark, root, "footreach")
    return _step_folder.get() or _run_folders[root], f"{name}-{uuid.uuid4().hex[:12]}"
