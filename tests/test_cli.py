"""End-to-end CLI tests that read input files and check the written output."""

import json
import math

import pytest
from pyspark.sql.types import StructType

from footreach.cli import main
from footreach.sources.geojson import read_feature_lines
from footreach.sources.geopackage import read_geopackages
from tests import file_builders as build
from tests.comparing import assert_same_rows, collect_rows, written_features


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input files, build the network and return their directory.

    The map has 222 m of steps from a stop to a house, a longer footway that bypasses them, and a
    disconnected footway.
    """
    folder = tmp_path_factory.mktemp("files")
    coords = (
        (83, 55),
        (83, 55.002),
        (83.001, 55),
        (83.001, 55.002),
        (83, 54.999),
        (83, 54.998),
    )
    nodes = [(node_id, *coord, {}) for node_id, coord in enumerate(coords, start=1)]
    footway = {"highway": "footway"}
    ways = [
        (1, [1, 2], {"highway": "steps"}),
        (2, [1, 3, 4, 2], footway),
        (3, [5, 6], footway),
    ]
    ring = [[82, 54], [84, 54], [84, 56], [82, 56], [82, 54]]
    houses = [
        (7, build.point_blob(83, 55.002), "Top", 3),
        (8, None, "Nowhere", 1),
        (9, build.point_blob(83, 54.998), "Island", 2),
    ]
    contents = {
        "my map.osm.pbf": build.build_pbf_header() + build.build_pbf_block(nodes, ways),
        "area.geojson": json.dumps(
            {"type": "Polygon", "coordinates": [ring]}, indent=1
        ).encode(),
        "profile.json": json.dumps({"highway_speeds": {"steps": 5}}).encode(),
        "houses.gpkg": build.build_geopackage(houses),
        "stops.geojson": build.build_feature_collection(
            [({"type": "Point", "coordinates": [83, 55]}, {"stop_id": "A"})]
        ),
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    options = [
        "--area",
        "5",
        f"{folder}/area.geojson",
        "--profile",
        f"{folder}/profile.json",
    ]
    main(["build", f"{folder}/*.pbf", f"{folder}/network", *options])
    return folder


def route(input_dir, output_dir, *options):
    paths = [
        f"{input_dir}/{name}" for name in ("houses.gpkg", "stops.geojson", "network")
    ]
    main(
        ["route", *paths, f"{output_dir}/result", "--area", "5", "-m", "300", *options]
    )


def test_route_writes_all_houses_and_debug_layers(spark, folder, tmp_path, capsys):
    report_options = "--debug", f"{tmp_path}/debug", "--report", str(tmp_path)
    route(folder, tmp_path, "--format", "parquet", *report_options)
    houses = spark.read.parquet(f"{tmp_path}/result").orderBy("fid")
    assert collect_rows(
        houses.select("fid", "status", "address", "residents", "min_distance")
    ) == [
        (7, "ok", "Top", 3, 222.39),
        (8, "no_geometry", "Nowhere", 1, math.inf),
        (9, "ok", "Island", 2, math.inf),
    ]
    assert (
        "1 house features have no usable position: no_geometry"
        in capsys.readouterr().out
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/features").first().fid == 8
    lines = [row[2:] for row in written_features(tmp_path / "debug/lines")]
    assert_same_rows(lines, [(0, 0, 222.39), (0, 2, None)])
    assert len(list(written_features(tmp_path / "debug/clusters"))) == 1


@pytest.mark.parametrize(
    ("file_format", "read"),
    [("geojson", read_feature_lines), ("geopackage", read_geopackages)],
)
def test_output_distinguishes_out_of_range_from_no_route(
    spark, folder, tmp_path, file_format, read
):
    route(folder, tmp_path, "--method", "compact", "--format", file_format)
    schema = StructType.fromDDL(
        "destination long, distance double, lon double, lat double"
    )
    actual = read(spark, f"{tmp_path}/result", schema).drop("lon", "lat")
    assert dict(actual.collect()) == {0: 222.39, 1: math.inf, 2: None}


def test_walk_routes_trips_on_spherical_network(spark, folder, tmp_path):
    main(["build", f"{folder}/*.pbf", f"{tmp_path}/network", "--sphere"])
    main(["prepare", f"{tmp_path}/network", f"{tmp_path}/store", "--landmarks", "2"])
    trips = spark.sql("SELECT 83D from_lon, 55D from_lat, 83.001D to_lon, 55D to_lat")
    trips.write.parquet(f"{tmp_path}/trips")
    main(["walk", f"{tmp_path}/trips", f"{tmp_path}/store", f"{tmp_path}/walks"])
    (actual,) = spark.read.parquet(f"{tmp_path}/walks").collect()
    assert (actual.distance, actual.straight_m) == pytest.approx(
        (63.779, 63.779), abs=0.001
    )


def test_build_exits_on_unreadable_map(spark, folder):
    with pytest.raises(SystemExit, match="unreadable map"):
        main(["build", f"{folder}/houses.gpkg", f"{folder}/network"])
