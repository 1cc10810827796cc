"""Tests that the GeoPackage writer streams batches instead of buffering the whole file."""

import tracemalloc
from unittest.mock import Mock

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from footreach.sources import file_sets
from footreach.sources.geopackage import GeoPackageWriter
from tests.comparing import written_features


def test_large_file_is_written_with_bounded_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(
        file_sets.TaskContext, "get", lambda: Mock(partitionId=lambda: 0)
    )
    batch = pa.RecordBatch.from_pylist(
        [{"srs": 4326, "at": [83.0, 55.0], "note": "a" * 999}] * 200
    )
    writer = GeoPackageWriter(
        {"path": str(tmp_path)}, from_arrow_schema(batch.schema), True
    )
    tracemalloc.start()
    try:
        commit_message = writer.write(iter([batch] * 100))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    writer.commit([commit_message])
    (file,) = tmp_path.glob("part-*.gpkg")
    assert peak_bytes < file.stat().st_size / 5
    assert [feature[2] for feature in written_features(tmp_path)] == [
        "a" * 999
    ] * 20_000
