"""Walking distances to public transit: build a network from map extracts, then route on it."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footreach.functions.crs import Albers
from footreach.functions.sphere import SPHERE
from footreach.operators.areas import index_areas
from footreach.operators.changes import LAYERS
from footreach.operators.extracts import STREET_KEYS
from footreach.operators.frames import union_all
from footreach.operators.profile import Profile
from footreach.operators.routing.landmarks import DEFAULT_LANDMARKS
from footreach.operators.spatial import DEFAULT_RADIUS_M
from footreach.plans import distances, exports, loading, networks, trips
from footreach.session import start_session
from footreach.sources.layer_files import MAX_COLUMNS
from footreach.sources.map_catalogue import open_catalogue
from footreach.sources.map_files import read_map_files
from footreach.sources.tables import write_tables
from footreach.sources.task_files import list_files, resolve_task_path

# Routing method -> (job that writes the result, job that exports candidate lines for debugging).
METHODS = {
    "radius": (distances.run_nearest_stop, exports.export_pair_lines),
    "batched": (distances.run_batched, exports.export_batch_lines),
    "compact": (distances.run_compact, exports.export_house_lines),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(start_session(options.cores), options)


def build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the network of each area, or of the whole map if no area is given."""
    settings = json.loads(Path(options.profile).read_text()) if options.profile else {}
    plane = SPHERE if options.sphere else Albers(*options.albers)
    build_options = Profile.from_settings(settings), options.keys, plane
    files = list_files(
        spark, *(resolve_task_path(spark, path) for path in options.maps)
    )
    if options.area:
        raw_dfs = (
            (int(key), spark.read.text(path, wholetext=True))
            for key, path in options.area
        )
        area_dfs = (
            df.selectExpr(f"{key}L AS area_id", "value AS geojson")
            for key, df in raw_dfs
        )
        areas = index_areas(union_all(area_dfs))
        _fail_on_invalid_files(areas.rejected(), "unusable area")
        catalogue = open_catalogue(
            files, options.catalogue or f"{options.network}/catalogue"
        )
        _fail_on_invalid_files(catalogue.unreadable, "unreadable map")
        networks.prepare_networks(
            catalogue.around(areas), areas, options.network, *build_options
        )
    else:
        decoded = read_map_files(files)
        _fail_on_invalid_files(decoded.unreadable, "unreadable map")
        networks.prepare_whole_network(
            decoded.merged(), options.network, *build_options
        )
    networks.describe_networks(spark, options.network).orderBy("area_id").show()


def route(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every input house with its walking distance to a stop."""
    network = networks.load_network(spark, options.network, options.area)
    radius = options.max_dist
    if network.is_on_sphere and (options.debug or options.method != "radius"):
        raise SystemExit(
            "a network on the sphere takes the method 'radius', without --debug"
        )
    tables = options.house_table, options.stop_table
    paths = options.houses, options.stops
    layers = loading.read_layer_folders(spark, *paths, tables, options.columns)
    _fail_on_invalid_files(layers.unreadable, "unreadable layer")
    for layer, reason, count in (
        layers.rejected().groupBy("layer", "reason").count().collect()
    ):
        print(f"{count} {layer} features have no usable position: {reason}")
    if count := layers.skipped_tables.count():
        print(f"{count} further feature tables were not read")
    if options.report:
        write_tables(loading.build_quarantine_tables(layers), options.report)
    houses, stops = (loading.numbered_points(layers, layer) for layer in LAYERS)
    write_result, write_lines = METHODS[options.method]
    write_result(houses, stops, network, options.output, radius, options.format)
    if options.debug:
        exports.export_cluster_outlines(
            stops, f"{options.debug}/clusters", radius, network.plane
        )
        write_lines(houses, stops, network, f"{options.debug}/lines", radius)


def prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store one area's network with landmark distances, for walks of any length."""
    network = networks.load_network(spark, options.network, options.area)
    trips.prepare_routing(network, options.store, options.landmarks)


def walk(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every trip of a table with the weight and distance of its quickest walk."""
    trips.run_trips(spark.read.parquet(options.trips), options.store, options.output)


def _fail_on_invalid_files(errors_df: DataFrame, error_prefix: str) -> None:
    """Exit on the first invalid file, since every file given on the command line is required."""
    if error := errors_df.first():
        raise SystemExit(f"{error_prefix} {error[0]}: {error.reason}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footreach", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on so many local cores, not on a cluster"
    )
    subparsers = parser.add_subparsers(required=True)

    build_cmd = subparsers.add_parser("build", help=build.__doc__)
    build_cmd.set_defaults(command=build)
    build_cmd.add_argument(
        "maps", nargs="+", help=".osm.pbf files, folders or patterns"
    )
    build_cmd.add_argument("network", help="folder in which networks are stored")
    build_cmd.add_argument(
        "--area", nargs=2, action="append", metavar=("ID", "GEOJSON")
    )
    build_cmd.add_argument(
        "--profile", help="JSON file with settings of the walking profile"
    )
    build_cmd.add_argument(
        "--keys", nargs="+", default=STREET_KEYS, help="tag keys of kept ways"
    )
    build_cmd.add_argument(
        "--catalogue", help="folder for the maps' catalogue, to share it"
    )
    crs_group = build_cmd.add_mutually_exclusive_group()
    crs_group.add_argument(
        "--sphere", action="store_true", help="measure by great circles"
    )
    crs_group.add_argument(
        "--albers",
        nargs=4,
        type=float,
        default=(),
        metavar=("PARALLEL", "PARALLEL", "ORIGIN_LAT", "MERIDIAN"),
        help="the plane for straight-line distances; the default suits northern Asia",
    )

    route_cmd = subparsers.add_parser("route", help=route.__doc__)
    route_cmd.set_defaults(command=route)
    route_cmd.add_argument(
        "houses", help="GeoPackage, GeoJSON or Shapefile; or a folder or pattern"
    )
    route_cmd.add_argument(
        "stops", help="GeoPackage, GeoJSON or Shapefile; or a folder or pattern"
    )
    route_cmd.add_argument("network", help="folder written by the build command")
    route_cmd.add_argument("output", help="folder for the result")
    route_cmd.add_argument(
        "-m", "--max-dist", type=float, default=DEFAULT_RADIUS_M, help="metres"
    )
    route_cmd.add_argument(
        "--area", type=int, default=networks.WHOLE_MAP, help="id of the network"
    )
    route_cmd.add_argument("--method", choices=METHODS, default="radius")
    route_cmd.add_argument("--format", choices=exports.FORMATS, default="geopackage")
    route_cmd.add_argument(
        "--house-table", help="feature table to read, if not the first"
    )
    route_cmd.add_argument(
        "--stop-table", help="feature table to read, if not the first"
    )
    route_cmd.add_argument(
        "--report", help="folder for the features and tables that were not used"
    )
    route_cmd.add_argument(
        "--debug", help="folder for cluster outlines and the method's lines"
    )
    route_cmd.add_argument(
        "--columns", type=int, default=MAX_COLUMNS, help="most attribute columns"
    )

    prepare_cmd = subparsers.add_parser("prepare", help=prepare.__doc__)
    prepare_cmd.set_defaults(command=prepare)
    prepare_cmd.add_argument("network", help="folder written by the build command")
    prepare_cmd.add_argument(
        "store", help="folder for the network that is ready to route"
    )
    prepare_cmd.add_argument(
        "--area", type=int, default=networks.WHOLE_MAP, help="id of the network"
    )
    prepare_cmd.add_argument(
        "--landmarks", type=int, default=DEFAULT_LANDMARKS, help="per island"
    )

    walk_cmd = subparsers.add_parser("walk", help=walk.__doc__)
    walk_cmd.set_defaults(command=walk)
    walk_cmd.add_argument(
        "trips", help="Parquet table with from_lon, from_lat, to_lon and to_lat"
    )
    walk_cmd.add_argument("store", help="folder written by the prepare command")
    walk_cmd.add_argument("output", help="folder for the result")
    return parser
