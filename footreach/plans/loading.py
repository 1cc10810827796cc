"""Ingestion jobs that write valid records and quarantine the rest with a rejection reason."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers
from footreach.functions.geodesy import has_valid_coordinates
from footreach.functions.sphere import Sphere
from footreach.operators.changes import LAYERS
from footreach.operators.frames import union_all, with_running_offset
from footreach.operators.network import Network
from footreach.operators.profile import DEFAULT_PROFILE, Profile
from footreach.operators.routing import Shape, snap_catchments
from footreach.operators.spatial import DEFAULT_RADIUS_M, sites
from footreach.operators.validation import POINT_STATUS_EXPR, as_features, check_points
from footreach.operators.walks import with_min_distance
from footreach.plans.exports import write_points
from footreach.plans.networks import prepare_whole_network
from footreach.session import run_concurrently
from footreach.sources.layer_files import (
    MAX_COLUMNS,
    LayerFiles,
    list_layer_files,
    read_layer_files,
)
from footreach.sources.map_files import read_map_files
from footreach.sources.scratch import stage
from footreach.sources.tables import StreetMap, write_tables

# Columns always present for each layer kind. These types apply when the source files lack them.
STANDARD_ATTRIBUTES: Mapping[str, Mapping[str, str]] = {
    "house": {"address": "string", "levels": "int", "residents": "int"},
    "stop": {"stop_name": "string"},
}


def load_map_files(files: DataFrame, output: str) -> StreetMap:
    """Write the nodes, ways and relations of each readable extract, with its ``file_name``."""
    decoded = read_map_files(files)
    tables = {
        **decoded.per_file()._asdict(),
        "quarantine/map_files": decoded.unreadable,
    }
    written = write_tables(tables, output)
    return StreetMap(*(written[name] for name in StreetMap._fields))


def load_layer_files(
    files: DataFrame,
    output: str,
    declared_grids: bool = False,
    columns: int = MAX_COLUMNS,
) -> LayerFiles:
    """Write the valid houses and stops from ``read_layer_files``, with all their attributes."""
    layers = read_layer_files(files, declared_grids=declared_grids, columns=columns)
    tables = {
        f"{layer}s": layers.points(layer, STANDARD_ATTRIBUTES[layer])
        for layer in LAYERS
    }
    write_tables({**tables, **build_quarantine_tables(layers)}, output)
    return layers


def load_layer_folder(
    spark: SparkSession, path: str, layer: str, output: str, columns: int = MAX_COLUMNS
) -> LayerFiles:
    """Run ``load_layer_files`` on a file, folder or glob pattern, using each file's declared CRS."""
    return load_layer_files(list_layer_files(spark, path, layer), output, True, columns)


def numbered_points(layers: LayerFiles, layer: str) -> DataFrame:
    """Return all houses or stops in the layer files, with ``status`` and sequential ids in file order."""
    points = layers.points(layer, with_unusable=True)
    points = points.selectExpr("file_name", "fid", "struct(*) AS point")
    numbered = with_running_offset(points, [], ["file_name", "fid"])
    id_column = f"{layer}_id"
    flattened = numbered.selectExpr("position AS _number", "point.*").withColumnRenamed(
        id_column, f"{id_column}_"
    )
    return stage(flattened.withColumnRenamed("_number", id_column), f"{layer}s")


def validate_points(houses: DataFrame, stops: DataFrame, output: str) -> DataFrame:
    """Write points with valid coordinates, quarantine the rest, and return the ``check_points`` result."""
    tables = {}
    for name, points in (("houses", houses), ("stops", stops)):
        tables[name] = points.where(has_valid_coordinates())
        invalid_points = points.where(f"NOT {has_valid_coordinates()}")
        tables[f"quarantine/{name}"] = invalid_points.selectExpr(
            "*", f"{POINT_STATUS_EXPR} AS status"
        )
    write_tables(tables, output)
    return check_points(as_features(houses, stops))


def run_from_files(
    map_files: DataFrame,
    layer_files: DataFrame,
    output: str,
    max_distance: float = DEFAULT_RADIUS_M,
    profile: Profile = DEFAULT_PROFILE,
    plane: Albers | Sphere = DEFAULT_PLANAR_CRS,
    columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Compute walking distances from map extracts and house and stop layers, as GeoPackages.

    Writes ``houses``, ``quarantine`` and ``network``. The network can be reused by ``run_on_layers``.
    """

    def build_and_save_network() -> Network:
        decoded = read_map_files(map_files)
        write_tables({"quarantine/map_files": decoded.unreadable}, output)
        return prepare_whole_network(
            decoded.merged(), f"{output}/network", profile, plane=plane
        )

    read_layers = partial(read_layer_files, layer_files, columns=columns)
    network, layers = run_concurrently(
        map_files.sparkSession, build_and_save_network, read_layers
    )
    return run_on_layers(layers, network, output, max_distance)


def run_on_layer_folders(
    houses_path: str,
    stops_path: str,
    network: Network,
    output: str,
    max_distance: float = DEFAULT_RADIUS_M,
    columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Call ``run_on_layers`` on files of any format and declared CRS, keeping every input house."""
    layers = read_layer_folders(
        network.segments.sparkSession, houses_path, stops_path, columns=columns
    )
    return run_on_layers(layers, network, output, max_distance, with_unusable=True)


def read_layer_folders(
    spark: SparkSession,
    houses_path: str,
    stops_path: str,
    table_names: Sequence[str | None] = (None, None),
    columns: int = MAX_COLUMNS,
) -> LayerFiles:
    """Read houses and stops from files, folders or glob patterns, using each file's declared CRS."""
    files = union_all(
        list_layer_files(spark, path, layer).withColumn(
            "table_name", F.lit(table_name).cast("string")
        )
        for layer, path, table_name in zip(
            LAYERS, (houses_path, stops_path), table_names, strict=True
        )
    )
    return read_layer_files(files, declared_grids=True, columns=columns)


def run_on_layers(
    layers: LayerFiles,
    network: Network,
    output: str,
    max_distance: float = DEFAULT_RADIUS_M,
    with_unusable: bool = False,
) -> DataFrame:
    """Write the houses in the layer files as GeoPackages, with all attributes and ``min_distance``.

    Houses without valid coordinates are quarantined. ``with_unusable`` also keeps them in the
    output, with a distance of +Infinity, and adds a ``status`` column for every house.
    """
    write_tables(build_quarantine_tables(layers), output)
    valid_features = layers.features.where("status = 'ok'")
    house_sites, stop_sites = (
        sites(valid_features.where(f"layer = '{name}'"), plane=network.plane)
        for name in LAYERS
    )
    catchments = snap_catchments(stop_sites, house_sites, network, Shape(max_distance))
    houses = layers.points("house", STANDARD_ATTRIBUTES["house"], with_unusable)
    return write_points(
        with_min_distance(houses, catchments), f"{output}/houses", "geopackage"
    )


def build_quarantine_tables(layers: LayerFiles) -> dict[str, DataFrame]:
    """Return the rejected files, tables and features, each with a ``reason``, for ``write_tables``."""
    return {
        "quarantine/layer_files": layers.unreadable,
        "quarantine/layer_tables": layers.skipped_tables,
        "quarantine/features": layers.rejected(),
    }
