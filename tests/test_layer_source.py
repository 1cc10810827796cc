"""Tests for the layer data source and sinks. All corrupt files are synthetic."""

import datetime
import json
import struct
from decimal import Decimal
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from footreach.kernels import features, json_ranges
from footreach.sources import file_sets
from footreach.sources.geopackage import GeoPackageWriter, Layer, write_geopackages
from footreach.sources.layer_files import list_layer_files, read_layer_files
from footreach.sources.layer_source import LayerSource, read_layers
from footreach.sources.layer_splits import split_files
from footreach.sources.shapefile import write_shapefiles
from tests import file_builders as build
from tests.comparing import assert_same_rows, collect_rows
from tests.plans import measured_plans

POINT = {"type": "Point", "coordinates": [83, 55]}
JSON_SYNTAX_TEXT_STRATEGY = st.text('\\"[]{},: aé', max_size=12)


def read_in_ranges(content, range_bytes):
    file, names = pa.BufferReader(content), {}
    boundaries = json_ranges.all_boundaries(file, range_bytes)
    for first, last, start, end in json_ranges.feature_ranges(file, boundaries):
        text = content[start:end]
        _, *chunks = features.read_geojson_range(text, first, last, features.SELECT_ALL)
        for chunk in chunks:
            names.update(zip(chunk.fids, chunk.values["name"], strict=True))
    return names


@given(
    st.lists(JSON_SYNTAX_TEXT_STRATEGY, max_size=6),
    JSON_SYNTAX_TEXT_STRATEGY,
    st.integers(1, 90),
    st.none() | st.just(1),
)
def test_split_geojson_yields_all_features_for_any_range_size(
    names, title, range_bytes, indent
):
    feature_list = [
        {"properties": {"name": name, "features": [1, 2]}} for name in names
    ]
    collection = {
        title: title,
        "bbox": [1, 2],
        "features": feature_list,
        "crs": {"features": [{}, {}]},
    }
    content = json.dumps(
        collection | {"type": "FeatureCollection"}, indent=indent
    ).encode()
    assert read_in_ranges(content, range_bytes) == dict(enumerate(names, start=1))


MALFORMED_JSON_ENDINGS = "[%s,]} [,%s]} [%s}} [%s] [%s [%s]}1 [%s]}{}".split()


@pytest.mark.parametrize(
    "damaged", [*MALFORMED_JSON_ENDINGS, '[%s],"bbox":[1 2]}', '{"a":%s}}']
)
@pytest.mark.parametrize("range_bytes", [1, 7, 999])
def test_malformed_json_is_detected_in_any_split(damaged, range_bytes):
    text = (
        '{"type":"FeatureCollection","features":'
        + damaged % '{"properties":{"name":""}}'
    )
    with pytest.raises(features.DECODING_ERRORS):
        read_in_ranges(text.encode(), range_bytes)


def test_feature_collection_is_read_by_multiple_tasks(spark, tmp_path):
    notes = [f'{i} \\"],[{{' + "\\" * i for i in range(1, 300)]
    content = build.build_feature_collection((POINT, {"note": note}) for note in notes)
    (tmp_path / "whole.geojson").write_bytes(content)
    (tmp_path / "cut.geojson").write_bytes(content[:-2000])
    files = list_layer_files(spark, str(tmp_path), "house")
    assert (
        split_files(files, 4096).selectExpr("spark_partition_id()").distinct().count()
        > 5
    )
    layers = read_layer_files(files, piece_bytes=4096)
    actual_df = layers.points("house").select("fid", "note")
    assert sorted(collect_rows(actual_df)) == list(enumerate(notes, 1))
    assert [row.file_name[-11:] for row in layers.unreadable.collect()] == [
        "cut.geojson"
    ]
    loaded_df = read_layers(spark, f"{tmp_path}/whole.geojson", piece_bytes=4096)
    assert sorted(collect_rows(loaded_df.select("fid", "note"))) == list(
        enumerate(notes, 1)
    )


@pytest.fixture(scope="module")
def register(tmp_path_factory):
    path = tmp_path_factory.mktemp("register") / "houses.gpkg"
    rows = [
        (fid, build.point_blob(83, 55), f"No. {fid}", fid % 100)
        for fid in range(1, 5001)
    ]
    path.write_bytes(build.build_geopackage(rows))
    return str(path)


def test_source_has_typed_columns_and_one_partition_per_range(spark, register):
    loaded_df = read_layers(spark, register, piece_bytes=50_000)
    assert loaded_df.dtypes[-2:] == [("address", "string"), ("residents", "bigint")]
    partition_counts = (
        loaded_df.selectExpr("fid", "spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert len(sizes) > 4 and sum(sizes) == 5000
    assert (loaded_df.where("fid <= 5").count(), loaded_df.count()) == (5, 5000)


@pytest.mark.parametrize(
    ("condition", "count"),
    [
        ("fid > 4000 AND fid <= 4010", 10),
        ("residents = 7", 50),
        ("address = 'No. 12' AND residents < 50", 1),
        ("fid = 9999", 0),
    ],
)
def test_filter_pushdown_decodes_only_matching_features(
    spark, register, condition, count
):
    with measured_plans(spark) as metrics:
        filtered_df = read_layers(spark, register, where=condition, piece_bytes=50_000)
    assert (
        filtered_df.count()
        == sum(rows for kind, _, rows in metrics if kind == "source")
        == count
    )


def write_raw_shapefile(folder, name, **transforms):
    """Write a CP866 shapefile with a PointZ, a null shape, a deleted record and a line."""
    shapes = [
        struct.pack("<i4d", 11, 83, 55, 9, 0),
        bytes(4),
        bytes(4),
        struct.pack("<i40x", 3),
    ]
    body, index = b"", b""
    for record_number, shape in enumerate(shapes, start=1):
        index += struct.pack(">2i", (100 + len(body)) // 2, len(shape) // 2)
        body += struct.pack(">2i", record_number, len(shape) // 2) + shape
    fields = [
        (b"street", b"C", 6, 0),
        (b"area", b"N", 5, 1),
        (b"built", b"D", 8, 0),
        (b"lift", b"L", 1, 0),
    ]
    dbf_header = struct.pack("<B3xIHH20x", 3, 4, 33 + 32 * 4, 21)
    dbf_header += (
        b"".join(struct.pack("<11sc4xBB14x", *field) for field in fields) + b"\r"
    )
    records = [
        "  Мира  12.520240229T",
        "       *****        ?",
        "*Gone    1.0        F",
        " Ёлки      7about 70n",
    ]
    contents = {
        suffix: struct.pack(">i20xi72x", 9994, (100 + len(data)) // 2) + data
        for suffix, data in (("shp", body), ("shx", index))
    }
    contents |= {
        "dbf": dbf_header + "".join(records).encode("cp866"),
        "cpg": b"OEM 866\r\n",
    }
    for suffix, content in contents.items():
        if (content := transforms.get(suffix, bytes)(content)) is not None:
            (folder / f"{name}.{suffix}").write_bytes(content)


@pytest.mark.parametrize("piece_bytes", [200, 1 << 20])
def test_reads_raw_shapefile_and_reports_unreadable_files(spark, tmp_path, piece_bytes):
    write_raw_shapefile(tmp_path, "good")
    write_raw_shapefile(tmp_path, "cut", dbf=lambda content: content[:-1])
    write_raw_shapefile(tmp_path, "alone", shp=lambda _: None)
    write_raw_shapefile(tmp_path, "strange", cpg=lambda _: b"no such encoding")
    files = list_layer_files(spark, str(tmp_path), "house")
    layers = read_layer_files(files, declared_grids=True, piece_bytes=piece_bytes)
    points = layers.points("house", with_unusable=True).drop(
        "file_name", "other_attributes"
    )
    assert sorted(collect_rows(points)) == [
        (1, "ok", 83, 55, " Мира", 12.5, "2024-02-29", True),
        (2, "no_geometry", *[None] * 6),
        (4, "not_point", None, None, "Ёлки", 7.0, "about 70", False),
    ]
    unreadable = {
        row.file_name.rpartition("/")[2] for row in layers.unreadable.collect()
    }
    assert unreadable == {"cut.shp", "alone.shp", "strange.shp"}


def test_shapefiles_round_trip_within_format_limits(spark, tmp_path):
    day = datetime.date(999, 1, 2)
    rows = [(-(2**63), 1.5, 2.5, "é" * 200, Decimal("-0.5"), day)]
    rows += [(1, None, 0.0, "\n ", None, None)]
    schema = "id long, lon double, lat double, a_very_long_name string, area decimal(9,1), day date"
    write_shapefiles(spark.createDataFrame(rows, schema), str(tmp_path))
    actual_df = read_layers(spark, str(tmp_path)).select(
        "id", "x", "y", "a_very_lon", "area", "day"
    )
    expected = [
        (-(2**63), 1.5, 2.5, "é" * 127, -0.5, day),
        (1, None, None, "\n", None, None),
    ]
    assert_same_rows(collect_rows(actual_df), expected)


class FailingFiles:
    """File system wrapper that fails every move after the first `max_moves`."""

    def __init__(self, file_system, max_moves):
        self._files = file_system
        self._moves = iter(range(max_moves))

    def __getattr__(self, name):
        return getattr(self._files, name)

    def move(self, *paths):
        if next(self._moves, None) is None:
            raise OSError("made-up failure")
        self._files.move(*paths)


def write_parts(folder, ids, max_moves=99, abort_on_failure=True):
    """Write one part file per ID, simulating Spark's write/commit/abort protocol."""
    schema = StructType.fromDDL("srs_id int, geometry array<double>, id long")
    writer = GeoPackageWriter({"path": str(folder)}, schema, overwrite=True)
    writer._files = FailingFiles(writer._files, max_moves)
    batches = (
        pa.record_batch([[4326], [[1.0, 2.0]], [key]], schema.names) for key in ids
    )
    with patch.object(file_sets, "TaskContext") as task_context:
        task_context.get().partitionId.side_effect = ids
        messages = [writer.write(iter([batch])) for batch in batches]
    try:
        writer.commit(messages)
    except OSError:
        if abort_on_failure:
            writer.abort(messages)


def read_ids(path):
    reader = LayerSource({"path": path}).reader(StructType.fromDDL("id long"))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return sorted(key for batch in batches for key in batch["id"].to_pylist())


@pytest.mark.parametrize("aborts", [True, False])
@pytest.mark.parametrize("moves", range(7))
def test_commit_is_atomic_when_any_step_fails(spark, tmp_path, moves, aborts):
    write_parts(tmp_path, [1, 2, 3])
    write_parts(tmp_path, [8, 9], moves, aborts)
    # The third move commits the manifest.
    expected = [1, 2, 3] if moves < 3 else [8, 9]
    assert read_ids(str(tmp_path)) == read_ids(f"{tmp_path}/*.gpkg") == expected
    if moves in (2, 3):
        assert list_layer_files(spark, f"{tmp_path}/*.gpkg", "house").count() == len(
            expected
        )
    write_parts(tmp_path, [5])
    assert read_ids(str(tmp_path)) == [5] and len(list(tmp_path.glob("*.gpkg"))) == 1


def test_append_mode_adds_part_files(spark, tmp_path):
    points = spark.range(2, numPartitions=1).selectExpr("id", "1D AS lon", "2D AS lat")
    for mode in ("overwrite", "append"):
        write_geopackages(points, str(tmp_path), Layer("points"), mode)
    assert read_ids(str(tmp_path)) == [0, 0, 1, 1]
