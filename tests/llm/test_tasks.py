"""Test the helpers that process Spark partitions with Arrow and NumPy."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from footreach.llm import tasks


def test_multilevel_vector_sum_is_exact(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_VECTORS_PER_TASK", 3)
    row_vector = np.concatenate([np.arange(20_000) % 3 - 1, np.arange(20_000) ** 3])

    def sum_partition(batches):
        return row_vector * sum(batch.num_rows for batch in batches)

    total = tasks.sum_vectors(
        spark.range(1000, numPartitions=10), sum_partition, len(row_vector), 10
    )
    assert np.array_equal(total, 1000 * row_vector)


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 5))
def test_iter_groups_yields_complete_groups_across_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        group["key"].to_pylist() for group in tasks.iter_groups(iter(batches), ["key"])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
