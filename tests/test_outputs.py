"""Tests for the files that jobs write in addition to the rows they return."""

import struct

import pytest

from footreach.functions.crs import DEFAULT_PLANAR_CRS
from footreach.operators import outlines
from footreach.operators.grids import GAUSS_KRUGER
from footreach.operators.network import build_network
from footreach.plans import loading
from footreach.plans.exports import export_zoned
from footreach.queries import distances, files, inputs
from footreach.sources.shapefile import write_shapefiles
from footreach.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, collect_rows, written_features


def build_linestring_wkb(*coords):
    return struct.pack("<BII4d", 1, 2, 2, *coords)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (files.read_map_files, ["map"]),
        (files.read_layer_files, ["layer"]),
        (distances.nearest_stop_from_files, ["map", "layer"]),
    ],
)
def test_invalid_input_is_quarantined_with_reason(
    spark, odd_world, tmp_path, query, kinds
):
    query(spark, odd_world.folder, str(tmp_path))
    bad_maps = {name for name, objects in odd_world.extracts.items() if not objects}
    for kind in kinds:
        rows = spark.read.parquet(f"{tmp_path}/quarantine/{kind}_files").collect()
        assert {row.file_name for row in rows} == (
            bad_maps if kind == "map" else {"broken.gpkg"}
        )
        assert rows and all(row.reason for row in rows)
    if "layer" in kinds:
        features = spark.read.parquet(f"{tmp_path}/quarantine/features")
        assert collect_rows(features.drop("properties")) == [
            ("houses.gpkg", 10, "house", "no_geometry")
        ]


def test_pair_lines_are_written_in_planar_crs(spark, odd_world, tmp_path):
    rows = collect_rows(files.debug_pair_lines(spark, odd_world.folder, str(tmp_path)))
    expected = [
        (100000, build_linestring_wkb(*row[2:6]), *row[:2], row[6]) for row in rows
    ]
    assert_same_rows(written_features(tmp_path), expected)


def test_house_lines_layer_includes_unmatched_houses(spark, odd_world, tmp_path):
    def build_wkb(lon, lat, *stop):
        if lon is None:
            return None
        return (
            struct.pack("<BI2d", 1, 1, lon, lat)
            if None in stop
            else build_linestring_wkb(lon, lat, *stop)
        )

    rows = collect_rows(files.debug_house_lines(spark, odd_world.folder, str(tmp_path)))
    expected = [(4326, build_wkb(*row[1:5]), row[0], *row[5:]) for row in rows]
    assert_same_rows(written_features(tmp_path), expected)


def test_cluster_outlines_are_written_with_vertices(spark, odd_world, tmp_path):
    rows = files.dissolve_stop_buffers(spark, odd_world.folder, str(tmp_path)).collect()
    written = {
        tuple(attributes): wkb for _, wkb, *attributes in written_features(tmp_path)
    }
    assert written.keys() == {row[:-1] for row in rows}
    for row in rows:
        last_vertex = map(float, row.wkt.rstrip(")").rpartition(",")[2].split())
        assert struct.unpack("<2d", written[row[:-1]][-16:]) == pytest.approx(
            tuple(last_vertex)
        )


def test_outlines_are_independent_of_tile_size(spark):
    ring = spark.range(12).selectExpr(
        "1 AS id", "300 * cos(id / 2) AS x", "300 * sin(id / 2) AS y"
    )
    small, large = (
        outlines.dissolve_buffers(ring, "id", 150, 16, tile_m).first()
        for tile_m in (70, 1e6)
    )
    assert small == large and small.n_holes == 1


def test_distance_job_reads_extracted_map_layers(spark, odd_world, tmp_path):
    files.extract_map_layers(spark, odd_world.folder, str(tmp_path))
    layers = f"{tmp_path}/houses", f"{tmp_path}/stops"
    network = inputs.build_full_network(spark, odd_world.folder)
    houses = loading.run_on_layer_folders(
        *layers, network, f"{tmp_path}/result"
    ).collect()
    assert [house.min_distance < 100 < house.footprint_m2 for house in houses] == [
        True,
        True,
    ]


def test_shapefile_and_zoned_layer_are_joined_across_zone_boundary(spark, tmp_path):
    node_rows = [(1, 83.99, 55.0, {}, ""), (2, 84.01, 55.0, {}, "")]
    nodes = spark.createDataFrame(node_rows, SCHEMAS["osm_nodes"])
    ways = spark.createDataFrame(
        [(1, [1, 2], {"highway": "path"}, 1)], SCHEMAS["osm_ways"]
    )
    houses = spark.sql(
        "SELECT * FROM VALUES (1, 83.998D, 55D), (2, 84.001D, 55D) t(id, lon, lat)"
    )
    write_shapefiles(houses, f"{tmp_path}/houses", plane=DEFAULT_PLANAR_CRS)
    stops = spark.sql("SELECT 1 AS id, 83.999D AS lon, 55D AS lat")
    export_zoned(stops, "id", f"{tmp_path}/stops", GAUSS_KRUGER)
    job_args = (
        f"{tmp_path}/houses",
        f"{tmp_path}/stops",
        build_network(nodes, ways),
        f"{tmp_path}/out",
    )
    actual = dict(
        loading.run_on_layer_folders(*job_args).select("id", "min_distance").collect()
    )
    assert actual == pytest.approx({1: 63.779, 2: 127.558}, abs=0.1)
