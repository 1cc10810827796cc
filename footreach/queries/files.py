"""Queries that load, validate and export files."""

from pyspark.sql import DataFrame, SparkSession

from footreach.functions.tags import format_member_list, format_node_list, format_tags
from footreach.operators.extracts import list_objects
from footreach.operators.reports import with_houses_in_radius
from footreach.operators.validation import as_features
from footreach.plans import exports, loading, networks
from footreach.queries import inputs
from footreach.sources.geojson import area_positions, parse_areas
from footreach.sources.map_catalogue import open_catalogue
from footreach.sources.tables import Tables, write_table

_OBJECT_DETAIL_EXPRS = {
    "lon": ("lon", "NULL", "NULL"),
    "lat": ("lat", "NULL", "NULL"),
    "tags_text": [format_tags()] * 3,
    "refs_text": ("''", format_node_list(), format_member_list()),
}


def read_map_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load binary map extracts into tables and list each file's objects."""
    files = Tables(spark, folder)["map_files"]
    output = inputs.resolve_output_folder(spark, output)
    return list_objects(
        loading.load_map_files(files, output), "file_name", **_OBJECT_DETAIL_EXPRS
    )


def catalogue_map_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Catalogue map extracts and return count, ID range and bounding box per block and kind."""
    files = Tables(spark, folder)["map_files"]
    output = inputs.resolve_output_folder(spark, output)
    return open_catalogue(files, output).blocks.selectExpr(
        "file_name", "block", "inline(contents)"
    )


def crop_map_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Catalogue map extracts, crop their highways to each area and list the stored objects."""
    files = Tables(spark, folder)["map_files"]
    output = inputs.resolve_output_folder(spark, output)
    cropped_map = networks.crop_map_files(files, inputs.areas(spark, folder), output)
    source_exprs = {name: [name] * 3 for name in ("file_name", "block")}
    return list_objects(cropped_map, "area_id", **source_exprs, **_OBJECT_DETAIL_EXPRS)


def read_layer_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load GeoPackage and GeoJSON layers into tables and list every feature with its status."""
    files = Tables(spark, folder)["layer_files"]
    output = inputs.resolve_output_folder(spark, output)
    attribute_types = {"address": "string", "residents": "int", "stop_name": "string"}
    return loading.load_layer_files(files, output).with_attributes(attribute_types)


def read_crop_areas(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the ring vertices of valid crop areas and write rejected areas with a reason."""
    parsed = parse_areas(Tables(spark, folder)["crop_areas"])
    rejected = parsed.where("reason IS NOT NULL").select("area_id", "reason")
    write_table(
        rejected, f"{inputs.resolve_output_folder(spark, output)}/rejected_areas"
    )
    return area_positions(parsed)


def validate_points(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate house and stop coordinates, quarantine invalid rows and flag co-located points."""
    output = inputs.resolve_output_folder(spark, output)
    return loading.validate_points(*inputs.points(spark, folder), output)


def export_geopackage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the houses to a folder of GeoPackages and return the exported rows."""
    houses = Tables(spark, folder)["houses"]
    output = inputs.resolve_output_folder(spark, output)
    return exports.export_geopackage(houses, "house_id", output)


def export_geojson_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write stops and their catchment sizes as GeoJSON lines and return the exported rows."""
    houses, stops = inputs.points(spark, folder)
    output = inputs.resolve_output_folder(spark, output)
    return exports.write_points(with_houses_in_radius(stops, houses), output, "geojson")


def debug_pair_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a line feature with the walking distance for each pair from the clustered method."""
    output = inputs.resolve_output_folder(spark, output)
    return exports.export_batch_lines(
        *inputs.load_points_and_network(spark, folder), output
    )


def debug_house_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a line with distances from each house to its first candidate stop (per-stop method)."""
    output = inputs.resolve_output_folder(spark, output)
    return exports.export_house_lines(
        *inputs.load_points_and_network(spark, folder), output
    )


def extract_map_layers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export OSM buildings and bus stops as house and stop layers and list all their features."""
    tables = Tables(spark, folder)
    output = inputs.resolve_output_folder(spark, output)
    houses, stops = exports.export_map_layers(
        tables["osm_nodes"], tables["osm_ways"], output
    )
    stops = stops.selectExpr("*", "double(NULL) AS footprint_m2")
    features = as_features(houses, stops, "status", "footprint_m2")
    return features.select(
        "layer", "feature_id", "status", "lon", "lat", "footprint_m2"
    )


def dissolve_stop_buffers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one dissolved buffer outline per stop cluster."""
    stops = Tables(spark, folder)["stops"]
    output = inputs.resolve_output_folder(spark, output)
    return exports.export_cluster_outlines(stops, output)


def walkshed_outlines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write smoothed three- and six-minute walkshed polygons for each stop."""
    stops = Tables(spark, folder)["stops"]
    output = inputs.resolve_output_folder(spark, output)
    return exports.export_walksheds(
        stops, inputs.build_full_network(spark, folder), output
    )
