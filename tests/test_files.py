"""Tests for file format readers and writers. All corrupt files are synthetic."""

import datetime
import json
import math
import sqlite3
import struct
from contextlib import closing
from decimal import Decimal

import pytest
from pyarrow.fs import LocalFileSystem

from footreach.functions.crs import DEFAULT_PLANAR_CRS
from footreach.operators.grids import GAUSS_KRUGER, UTM, to_zones
from footreach.plans.exports import export_geopackage, export_zoned, write_points
from footreach.plans.loading import STANDARD_ATTRIBUTES
from footreach.sources import layer_files, task_files
from footreach.sources.geopackage import Layer, write_geopackages
from footreach.sources.layer_files import list_layer_files
from footreach.sources.map_files import read_map_files
from footreach.sources.tables import SCHEMAS
from footreach.sources.task_files import list_files
from tests import file_builders as build
from tests.comparing import assert_same_rows, collect_rows

NODES = [(2**40, -179.5, 64.25, {"name": "Ёж", "": ""}), (-3, 10.125, -0.5, {})]
WAYS = [(-9, [2**40, -3, -3], {"highway": "path"}), (8, [], {})]
RELATIONS = [
    (1, [("way", 8, "outer"), ("node", -3, ""), ("relation", 1, "self")], {"a": "b"})
]
PBF_EXTRACT = build.build_pbf_header() + build.build_pbf_block(NODES, WAYS, RELATIONS)
POINT = {"type": "Point", "coordinates": [83, 55]}


@pytest.mark.parametrize("from_paths", [False, True])
def test_pbf_encodings_decode_identically_and_corrupt_files_are_skipped(
    spark, tmp_path, from_paths
):
    duplicate_node_block = build.build_pbf_block([(-3, 1.0, 1.0, {"late": "yes"})])
    valid_files = {
        "dense": PBF_EXTRACT
        + build.build_pbf_blob("Other", b"skipped")
        + duplicate_node_block,
        "plain": build.build_pbf_header()
        + build.build_pbf_block(NODES, WAYS, RELATIONS, False, False),
        "shifted": build.build_pbf_header()
        + build.build_pbf_block(NODES, WAYS, RELATIONS, step=5000, offset=-(10**9)),
    }
    invalid_files = {
        "cut in a block": PBF_EXTRACT[:-1],
        "cut in a header": PBF_EXTRACT + b"\0\0",
        "bad checksum": PBF_EXTRACT + duplicate_node_block[:-1] + b"?",
        "bad string number": PBF_EXTRACT
        + build.build_pbf_blob(
            "OSMData", bytes.fromhex("120a 1a08 0801 120105 1a0105")
        ),
        "history": build.build_pbf_header("HistoricalInformation")
        + duplicate_node_block,
        "no extract": b"<html>" * 9,
    }
    rows = [
        (str(tmp_path / name), content)
        for name, content in (valid_files | invalid_files).items()
    ]
    for name, content in (valid_files | invalid_files).items():
        (tmp_path / name).write_bytes(content)
    files_df = spark.createDataFrame(rows, SCHEMAS["map_files"])
    decoded = read_map_files(files_df.drop("content") if from_paths else files_df)

    unreadable = {row.file_name for row in decoded.unreadable.collect()}
    assert unreadable == {str(tmp_path / name) for name in invalid_files}
    for actual_df, expected in zip(
        decoded.per_file(), (NODES, WAYS, RELATIONS), strict=True
    ):
        assert sorted(
            map(tuple, actual_df.drop("file_name", "version").collect())
        ) == sorted(expected * 3)


def test_feature_statuses_and_coordinate_systems(spark):
    point, nan = build.point_blob, math.nan
    geometry_blobs = [
        point(83, 55, order=">", envelope=1),
        build.build_geometry_blob(1001, "3d", 83, 55, 9, envelope=2),
        None,
        point(nan, nan),
        point(1, 1, empty=True),
        build.build_geometry_blob(3, "I", 0),
        build.build_geometry_blob(2, "I4d", 2, 0, 0, 1, 1),
        point(183, 55),
    ]
    geojson_geometries = [
        {"type": "Point", "coordinates": [83, 55, 9]},
        None,
        {"type": "Point", "coordinates": []},
        {"type": "MultiPoint", "coordinates": [[83, 55]]},
        {"type": "Point", "coordinates": ["83", 55]},
    ]
    contents = {
        "shapes": build.build_geopackage(
            [(2 * n, blob, None, None) for n, blob in enumerate(geometry_blobs)], -1
        ),
        "json": build.build_feature_collection(
            (geometry, None) for geometry in geojson_geometries
        ),
        "albers": build.build_geopackage(
            [(1, point(17121823.870, 5767614.683), "", 1)], 100000
        ),
        "mercator": build.build_geopackage(
            [(1, point(9239517.736, 7361866.113), "", 1)], 3857
        ),
        "local": build.build_geopackage([(1, None, "", 1)], 100077),
        "cut": build.build_geopackage([(1, point(83, 55), "", 1)])[:-1],
        "cut json": build.build_feature_collection([(None, None)])[:-1],
        "no collection": b'{"type": "Point", "coordinates": [83, 55]}',
        "empty": b"",
    }
    rows = [(name, "house", content) for name, content in contents.items()]
    layers = layer_files.read_layer_files(
        spark.createDataFrame(rows, SCHEMAS["layer_files"])
    )

    features = layers.features.orderBy("fid").collect()
    assert {
        name: [row.status for row in features if row.file_name == name]
        for name in list(contents)[:5]
    } == {
        "shapes": ["ok", "ok", *["no_geometry"] * 4, "not_point", "unplaced"],
        "json": ["ok", "no_geometry", "no_geometry", "not_point", "unplaced"],
        "albers": ["ok"],
        "mercator": ["ok"],
        "local": ["bad_crs"],
    }
    for row in features:
        assert (row.lon, row.lat) == (
            pytest.approx((83, 55)) if row.status == "ok" else (None, None)
        )
    assert {row.file_name for row in layers.unreadable.collect()} == set(
        list(contents)[5:]
    )


@pytest.mark.parametrize("from_paths", [False, True])
def test_large_files_are_split_and_all_attributes_preserved(
    spark, tmp_path, from_paths
):
    gpkg_rows = [
        (n * n, build.point_blob(83, 55), n, b"\0\xff") for n in range(-1, 300, 3)
    ]
    geojson_rows = [
        (
            {"type": "Point", "coordinates": [1, 2]},
            {"height": 2.5, "lon": "east", "a.b": [1]},
        )
    ]
    contents = {
        "big file.gpkg": build.build_geopackage(
            gpkg_rows, columns="height INTEGER, photo BLOB"
        ),
        "small.geojson": build.build_feature_collection(geojson_rows),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    contents_df = spark.createDataFrame(contents.items(), SCHEMAS["map_files"])
    files = list_files(spark, str(tmp_path)) if from_paths else contents_df
    files = files.selectExpr("*", "'house' AS layer")
    layers = layer_files.read_layer_files(files, piece_bytes=4096)
    points = layers.points("house").drop("file_name", "other_attributes")
    assert points.columns == ["fid", "lon", "lat", "height", "lon_", "photo", "a.b"]
    expected = [
        (fid, 83.0, 55.0, float(n), None, photo, None) for fid, _, n, photo in gpkg_rows
    ]
    assert_same_rows(
        collect_rows(points), [*expected, (1, 1.0, 2.0, 2.5, "east", None, "[1]")]
    )


def house_files(spark, contents, **options):
    rows = [(name, "house", content) for name, content in contents.items()]
    files = spark.createDataFrame(rows, SCHEMAS["layer_files"])
    return layer_files.read_layer_files(files, **options)


def modify_geopackage(geopackage, script):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(geopackage)
        connection.executescript(script)
        return connection.serialize()


def test_attribute_types_are_widened_without_data_loss(spark):
    point_blob = build.point_blob(83, 55)
    columns = "residents REAL, flats MEDIUMINT, built DATE"
    properties = [{"residents": 7.0, "levels": 2.5}, {"levels": "5-9"}]
    contents = {
        "a": build.build_geopackage(
            [(3, point_blob, 12, 2**40, "about 1900")], columns=columns
        ),
        "b": build.build_feature_collection((POINT, props) for props in properties),
    }
    layers = house_files(spark, contents)
    points = layers.points("house", STANDARD_ATTRIBUTES["house"])
    assert_same_rows(
        collect_rows(points.select("residents", "levels", "flats", "built")),
        [
            (12.0, None, 2**40, "about 1900"),
            (7.0, "2.5", None, None),
            (None, "5-9", None, None),
        ],
    )
    typed_df = layers.with_attributes({"residents": "int"})
    assert dict(typed_df.select("fid", "residents").collect()) == {3: 12, 1: 7, 2: None}


def test_wide_schema_preserves_columns_and_integer_precision(spark):
    attributes = {f"a{i}": i for i in range(300)}
    features = [(POINT, attributes | {"mixed": 2**53 + 1}), (POINT, {"mixed": 1.5})]
    points = house_files(
        spark, {"wide": build.build_feature_collection(features)}
    ).points("house")
    first, second = sorted(points.collect())
    assert (
        attributes.items() <= first.asDict().items() and first.other_attributes is None
    )
    assert (first.mixed, second.mixed) == ("9007199254740993", "1.5")


def test_attributes_beyond_column_limit_overflow_into_other_attributes(spark, tmp_path):
    attributes = {f"a{i}": str(i) for i in range(2001)}
    contents = {
        "wide": build.build_feature_collection(
            [(POINT, attributes | {"note": "last"})]
        ),
        "narrow": build.build_feature_collection([(POINT, {"note": "only"})]),
    }
    points = house_files(spark, contents, columns=3).points("house")
    narrow, wide = (
        write_points(points, str(tmp_path), "geopackage").orderBy("file_name").collect()
    )
    assert (narrow.note, narrow.other_attributes, wide.note) == ("only", None, "last")
    assert wide.other_attributes | {"a0": wide.a0, "a1": wide.a1} == attributes


def test_second_feature_table_is_reported_or_read_by_name(spark):
    add_table_sql = """CREATE TABLE more AS SELECT geom, 'second' AS address FROM [my "points"];
        INSERT INTO gpkg_contents VALUES ('more', 'features', 4326);
        INSERT INTO gpkg_geometry_columns VALUES ('more', 'geom', 4326);"""
    content = modify_geopackage(
        build.build_geopackage([(1, build.point_blob(83, 55), "first", 1)]),
        add_table_sql,
    )
    layers = house_files(spark, {"two": content})
    assert collect_rows(layers.skipped_tables) == [
        ("two", "more", "further_feature_table")
    ]
    files = spark.createDataFrame([("two", "house", content)], SCHEMAS["layer_files"])
    named_layers = layer_files.read_layer_files(
        files.selectExpr("*", "'more' AS table_name")
    )
    assert [
        result.points("house").first().address for result in (layers, named_layers)
    ] == ["first", "second"]


def test_crs_is_read_from_embedded_wkt_definition(spark):
    # Uses the Ordnance Survey's published worked example for the British National Grid.
    datum_shift = ",TOWGS84[446.448,-125.157,542.06,0.1502,0.247,0.8421,-20.4894]"
    wkt = f"""PROJCS["BNG",GEOGCS["OSGB",DATUM["OSGB",
        SPHEROID["Airy",6377563.396,299.3249646]{datum_shift}],PRIMEM["Greenwich",0],
        UNIT["degree",0.0174532925199433]],PROJECTION["Transverse_Mercator"],
        PARAMETER["latitude_of_origin",49],PARAMETER["central_meridian",-2],
        PARAMETER["scale_factor",0.9996012717],PARAMETER["false_easting",400000],
        PARAMETER["false_northing",-100000],UNIT["metre",1,AUTHORITY["EPSG","9001"]]]"""
    base_gpkg = build.build_geopackage(
        [(1, build.point_blob(422297.792, 412878.741), "", 1)], 27700
    )
    script = "CREATE TABLE gpkg_spatial_ref_sys AS SELECT 27700 AS srs_id, '{}' AS definition"
    contents = {
        "declared": modify_geopackage(base_gpkg, script.format(wkt)),
        "no shift": modify_geopackage(
            base_gpkg, script.format(wkt.replace(datum_shift, ""))
        ),
        "undeclared": base_gpkg,
    }
    features = sorted(
        house_files(spark, contents, declared_grids=True).features.collect()
    )
    assert [row.status for row in features] == ["ok", "bad_crs", "bad_crs"]
    expected = -(1 + 39 / 60 + 51.9920 / 3600), 53 + 36 / 60 + 43.1653 / 3600
    assert (features[0].lon, features[0].lat) == pytest.approx(expected, abs=2e-7)


@pytest.mark.parametrize(
    ("grid", "example"),
    [
        (UTM, (44, 627928.191, 6096620.706)),
        (GAUSS_KRUGER, (14, 14628026.591, 6099117.543)),
    ],
)
def test_zoned_export_round_trips_to_seven_decimals(spark, tmp_path, grid, example):
    coords = [
        (83.0, 55.0),
        (-180.0, 84.0),
        (179.99999, -80.0),
        (0.0, 0.0),
        (-6.0, -33.33333),
    ]
    rows = [(i, *coord) for i, coord in enumerate([*coords, (9.0, 85.0), (None, None)])]
    points = spark.createDataFrame(rows, "id long, lon double, lat double")
    zoned = to_zones(points, grid).first()
    assert (zoned.zone, zoned.x, zoned.y) == pytest.approx(example, abs=0.001)

    export_zoned(points, "id", str(tmp_path), grid)
    files = list_layer_files(spark, str(tmp_path), "house")
    loaded_df = layer_files.read_layer_files(files, declared_grids=True).points(
        "house", None, True
    )
    assert collect_rows(loaded_df.orderBy("id").select("lon", "lat")) == [
        *coords,
        *[(None, None)] * 2,
    ]


@pytest.fixture(scope="module")
def typed_points(spark):
    timestamp = datetime.datetime(2025, 3, 1, 1, 2, 3, 456789, datetime.UTC)
    values = "nul\0 \U0001f3e0", True, Decimal("1" * 28 + ".05"), math.inf
    values += timestamp, timestamp.date(), b"\0"
    return spark.createDataFrame(
        [
            (2**63 - 1, 0.1 + 0.2, -89.99999999999, *values),
            (-1, *[None] * 9),
            (0, 1.0, 2.0, "", *[None] * 6),
        ],
        "fid long, lon double, lat double, geom string, flag boolean, big decimal(30,2),"
        " `min distance` double, seen timestamp, day date, photo binary",
    )


def test_geopackages_are_valid_and_preserve_all_types(typed_points, tmp_path):
    assert_same_rows(
        collect_rows(export_geopackage(typed_points, "fid", str(tmp_path))),
        collect_rows(typed_points),
    )
    assert len(list(tmp_path.glob("part-*"))) >= 2
    for path in tmp_path.glob("part-*"):
        with closing(sqlite3.connect(path)) as connection:
            assert connection.execute("PRAGMA integrity_check").fetchall() == [("ok",)]
            assert connection.execute("PRAGMA foreign_key_check").fetchall() == []
            assert connection.execute(
                "SELECT srs_id FROM gpkg_contents"
            ).fetchall() == [(4326,)]
        assert path.read_bytes()[68:72] == b"GPKG"


def test_rerun_overwrites_geopackages_and_failed_write_changes_nothing(
    typed_points, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    export_geopackage(typed_points, "fid", str(tmp_path))
    before = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    failing_df = typed_points.selectExpr(
        "*", "if(fid = 0, raise_error('made-up failure'), 1) AS bad"
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_points(failing_df, str(tmp_path), "geopackage")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == before

    assert (
        write_points(typed_points.where("fid = 0"), str(tmp_path), "geopackage").count()
        == 1
    )
    assert (tmp_path / "notes.txt").read_text() == "not ours"
    assert len(list(tmp_path.glob("*.gpkg"))) == 1
    superseded = {
        path.name: path.read_bytes() for path in tmp_path.glob("_superseded/*/*")
    }
    assert superseded == {
        name: content for name, content in before.items() if name.endswith(".gpkg")
    }


def test_unsupported_default_file_system_is_rejected_until_registered(
    spark, typed_points, tmp_path, monkeypatch
):
    def open_viewfs(path):
        return LocalFileSystem(), path.replace("viewfs://cluster/data", str(tmp_path))

    monkeypatch.setattr(task_files, "_openers", {})
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        with pytest.raises(OSError, match="cannot open viewfs://cluster/data/out"):
            write_geopackages(typed_points, "/data/out", Layer("points"))
        task_files.register_file_system("viewfs", open_viewfs)
        assert write_points(typed_points, "/data/out", "geopackage").count() == 3
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


@pytest.mark.parametrize(
    ("geometry_type", "nesting", "counts"),
    [
        ("LINESTRING", "{}", "0102000000"),
        ("MULTIPOLYGON", "array(array({}))", "010600000001000000010300000001000000"),
    ],
)
def test_lines_and_polygons_are_written_as_wkb(
    spark, tmp_path, geometry_type, nesting, counts
):
    coordinates = nesting.format("array(array(1D, 2D), array(3D, 4D))")
    write_geopackages(
        spark.range(1),
        str(tmp_path),
        Layer("shapes", geometry_type, coordinates, (), DEFAULT_PLANAR_CRS),
    )
    with closing(sqlite3.connect(next(tmp_path.glob("*.gpkg")))) as connection:
        ((blob,),) = connection.execute("SELECT geom FROM shapes")
        ((wkt,),) = connection.execute(
            "SELECT definition FROM gpkg_spatial_ref_sys WHERE srs_id = 100000"
        )
    assert blob == bytes.fromhex(f"47500001 a0860100 {counts} 02000000") + struct.pack(
        "<4d", 1, 2, 3, 4
    )
    assert "Albers_Conic_Equal_Area" in wkt


def test_geojson_lines_are_strict_json(spark, tmp_path):
    rows = [(1.5, 2.5, math.inf), (math.nan, 0.0, 3.0)]
    write_points(
        spark.createDataFrame(rows, "lon double, lat double, d double"),
        str(tmp_path),
        "geojson",
    )
    lines = [
        line
        for path in tmp_path.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line, parse_constant=pytest.fail) for line in sorted(lines)] == [
        {
            "type": "Feature",
            "geometry": None,
            "properties": {"d": 3.0, "d_status": "finite"},
        },
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [1.5, 2.5]},
            "properties": {"d": None, "d_status": "Infinity"},
        },
    ]
