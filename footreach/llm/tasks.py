"""Helpers for running NumPy and Arrow code over Spark partitions."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise, starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from footreach.kernels.digraph import component_roots
from footreach.llm.texts import run_starts

Batches = Iterator[pa.RecordBatch]

_STRIP_LENGTH = 1 << 14
_VECTORS_PER_TASK = 1000
_STRIP_SCHEMA = "start long, kind string, numbers binary"


def select_id_and_text(docs: DataFrame, *others: str) -> DataFrame:
    """Select ``doc_id`` as BIGINT and ``text`` as STRING, replacing null text with ''."""
    text_expr = "coalesce(string(text), '') AS text"
    return docs.selectExpr("bigint(doc_id) AS doc_id", text_expr, *others)


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Globally sort ``select_id_and_text`` rows by id, nulls first, breaking ties by text hash."""
    rows = select_id_and_text(docs).selectExpr("*", "xxhash64(text) AS tie")
    partitioned = rows.repartitionByRange("doc_id", "tie")
    return partitioned.sortWithinPartitions("doc_id", "tie").drop("tie")


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Any]
) -> Callable[[], Any]:
    """Return a getter that calls ``build`` once per Python worker and caches it across tasks.

    ``build`` is broadcast together with its closure, which must therefore be of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get


def sum_vectors(
    df: DataFrame,
    compute_vector: Callable[[Batches], np.ndarray],
    length: int,
    partitions: int = 1,
) -> np.ndarray:
    """Compute one integer vector per partition and return their element-wise sum.

    Vectors are split into chunks (strips) that are summed on the executors, so the driver collects
    at most ``length`` values regardless of the partition count. Pass that count as ``partitions``
    to use a tree aggregation deep enough to keep each task's input small.
    """

    def encode_strip(start: int, values: np.ndarray) -> pa.RecordBatch:
        dtype = np.min_scalar_type(-1 - np.abs(values).max())
        packed = values.astype(dtype).tobytes()
        return pa.record_batch(
            {"start": [start], "kind": [dtype.str], "numbers": [packed]}
        )

    def split_vector(batches: Batches) -> Batches:
        vector = compute_vector(batches)
        for start in range(0, length, _STRIP_LENGTH):
            if (values := vector[start : start + _STRIP_LENGTH]).any():
                yield encode_strip(start, values)

    def sum_strips(batches: Batches) -> Batches:
        sums = defaultdict(int)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            sums[row["start"]] += np.frombuffer(row["numbers"], row["kind"]).astype(
                np.int64
            )
        return starmap(encode_strip, sums.items())

    strips = df.mapInArrow(split_vector, _STRIP_SCHEMA)
    while (partitions := partitions // _VECTORS_PER_TASK) > 0:
        strips = strips.repartition(partitions).mapInArrow(sum_strips, _STRIP_SCHEMA)
    sums = strips.repartition("start").mapInArrow(sum_strips, _STRIP_SCHEMA)
    total = np.zeros(length, dtype=np.int64)
    for start, dtype, packed in sums.collect():
        total[start : start + _STRIP_LENGTH] = np.frombuffer(packed, dtype)
    return total


def whole_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by non-null integer keys so that no group spans two batches.

    Yields each batch with its group offsets. The caller must ensure that group sizes are bounded.
    """
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        key_changes = [run_starts(batch[key].to_numpy()) for key in keys]
        offsets = np.flatnonzero(np.logical_or.reduce(key_changes))
        pending = [batch.slice(offsets[-1])]
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])


def iter_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield one batch per group. See ``whole_groups`` for the input requirements."""
    for batch, offsets in whole_groups(batches, keys):
        for start, end in pairwise(offsets.tolist()):
            yield batch.slice(start, end - start)


def merged_roots(
    size: int, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the component root of each of ``size`` nodes, given batches of edges in ``links``.

    Tasks emit these roots instead of the edges, whose count can be quadratic in the node count.
    """
    roots = np.arange(size)
    for left, right in links:
        left, right = roots[left], roots[right]
        if (needs_merge := left != right).any():
            roots = component_roots(size, left[needs_merge], right[needs_merge])[roots]
    return roots
