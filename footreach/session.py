"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local mode runs many short tasks in one small JVM, so use small memory pages and a
# throughput-oriented garbage collector.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 8


def start_session(local_cores: int | None = None) -> SparkSession:
    """Get or create a session, locally on ``local_cores`` cores or on the configured cluster."""
    builder = SparkSession.builder.appName("footreach").config(map=SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.getOrCreate()


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same cluster with config overrides, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    All actions finish before the first error is raised, so no writes continue after a failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
