"""GeoJSON in Spark SQL: parse crop areas, and read and write newline-delimited point features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footreach.functions.geodesy import has_valid_coordinates
from footreach.functions.json import (
    SENTINEL,
    parse_object,
    extract_parsed_object,
    wrap_with_sentinel,
)
from footreach.functions.sql import is_finite, quoted, make_unique_name
from footreach.operators.frames import evaluate_once
from footreach.sources.tables import safe_overwrite_writer

_GEOMETRY_SCHEMA = "type string, coordinates variant"
_FEATURE_SCHEMA = f"geometry struct<{_GEOMETRY_SCHEMA}>"
_GEOJSON_SCHEMA = (
    f"{_GEOMETRY_SCHEMA}, {_FEATURE_SCHEMA}, features array<struct<{_FEATURE_SCHEMA}>>"
)


def parse_areas(areas_df: DataFrame) -> DataFrame:
    """Parse each area's ``geojson`` into ``polygons``, with a rejection ``reason`` if invalid.

    Accepts a geometry, a Feature, or a FeatureCollection (only its first feature is used).
    ``polygons`` is a nested array of parts, rings and (``lon``, ``lat``) positions.
    """
    # VARIANT rejects duplicate keys, so fall back to parsing only the required fields.
    full_variant = f"try_parse_json({wrap_with_sentinel('geojson')})"
    fallback_struct = parse_object("if(whole IS NULL, geojson, NULL)", _GEOJSON_SCHEMA)
    fallback_json = wrap_with_sentinel(f"to_json({extract_parsed_object('reduced')})")
    document = f"coalesce(whole, try_parse_json({fallback_json}))"
    geometry = f"""CASE {_variant_get_expr("document", "$[0].type", "string")}
        WHEN 'FeatureCollection' THEN {_variant_get_expr("document", "$[0].features[0].geometry")}
        WHEN 'Feature' THEN {_variant_get_expr("document", "$[0].geometry")}
        ELSE {_variant_get_expr("document", "$[0]")} END"""
    rings_type = "array<array<array<variant>>>"
    parts = f"""CASE {_variant_get_expr("geometry", "$.type", "string")}
        WHEN 'Polygon' THEN array({_variant_get_expr("geometry", "$.coordinates", rings_type)})
        WHEN 'MultiPolygon' THEN {_variant_get_expr("geometry", "$.coordinates", f"array<{rings_type}>")} END"""
    position = f"struct({_variant_number_expr('get(p, 0)')} AS lon, {_variant_number_expr('get(p, 1)')} AS lat)"
    polygons = (
        f"transform({parts}, g -> transform(g, r -> transform(r, p -> {position})))"
    )
    reason = f"""CASE
        WHEN geojson IS NULL THEN 'no_text'
        WHEN {_variant_get_expr("document", f"$[1].{SENTINEL}")} IS NULL THEN 'malformed_json'
        WHEN polygons IS NULL THEN 'not_a_polygon'
        WHEN rings IS NULL OR exists(rings, r -> r IS NULL OR NOT forall(
            r, p -> {is_finite("p.lon")} AND {is_finite("p.lat")})) THEN 'bad_coordinates'
        WHEN size(rings) = 0 THEN 'empty'
        WHEN exists(rings, r -> size(r) < 4) THEN 'short_ring'
        WHEN exists(rings, r -> get(r, 0) != get(r, size(r) - 1)) THEN 'open_ring' END"""
    return (
        areas_df.selectExpr("area_id", "geojson", evaluate_once(full_variant, "whole"))
        .selectExpr("*", evaluate_once(fallback_struct, "reduced"))
        .selectExpr("area_id", "geojson", evaluate_once(document, "document"))
        .selectExpr("*", evaluate_once(geometry, "geometry"))
        .selectExpr("*", evaluate_once(polygons, "polygons"))
        .selectExpr("*", "flatten(polygons) AS rings")
        .selectExpr("area_id", "polygons", f"{reason} AS reason")
    )


def area_positions(parsed_df: DataFrame) -> DataFrame:
    """Return one row per vertex of each valid area, indexed by ``part``, ``ring`` and ``seq``."""
    return (
        parsed_df.where("reason IS NULL")
        .selectExpr("area_id", "posexplode(polygons) AS (part, rings)")
        .selectExpr("area_id", "part", "posexplode(rings) AS (ring, positions)")
        .selectExpr(
            "area_id", "part", "ring", "posexplode(positions) AS (seq, position)"
        )
        .select("area_id", "part", "ring", "seq", "position.*")
    )


def write_feature_lines(points_df: DataFrame, folder: str) -> None:
    """Write one Point feature per line, with all columns but ``lon`` and ``lat`` as properties.

    Points without valid coordinates get a null geometry. Strict JSON has no NaN or Infinity, so
    those are also written as null. To distinguish "out of range" from "no route", each
    floating-point property gets a ``..._status`` property: 'finite', 'missing', 'Infinity',
    '-Infinity' or 'NaN'.
    """
    attributes_df = points_df.drop("lon", "lat")
    property_exprs = []
    status_names = _status_names(attributes_df.schema)
    for name in attributes_df.columns:
        expr = quoted(name)
        if name in status_names:
            status_expr = (
                f"if({is_finite(expr)}, 'finite', coalesce(string({expr}), 'missing'))"
            )
            property_exprs.append(f"if({is_finite(expr)}, {expr}, NULL) AS {expr}")
            expr = f"{status_expr} AS {quoted(status_names[name])}"
        property_exprs.append(expr)
    point_expr = "struct('Point' AS type, array(lon, lat) AS coordinates)"
    features_df = points_df.selectExpr(
        "'Feature' AS type",
        f"if({has_valid_coordinates()}, {point_expr}, NULL) AS geometry",
        f"struct({', '.join(property_exprs)}) AS properties",
    )
    safe_overwrite_writer(features_df, folder).json(folder, ignoreNullFields=False)


def read_feature_lines(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_feature_lines`` into a DataFrame with the given schema."""
    properties_schema = StructType(
        [field for field in schema if field.name not in ("lon", "lat")]
    )
    exprs = {name: f"properties.{quoted(name)}" for name in properties_schema.names}
    for name, status_name in _status_names(properties_schema).items():
        non_finite_expr = f"try_cast(properties.{quoted(status_name)} AS {schema[name].dataType.simpleString()})"
        exprs[name] = f"coalesce({exprs[name]}, {non_finite_expr})"
        properties_schema.add(status_name, "string")
    exprs |= {
        "lon": "get(geometry.coordinates, 0)",
        "lat": "get(geometry.coordinates, 1)",
    }
    line_schema = StructType.fromDDL("geometry struct<coordinates: array<double>>")
    features_df = spark.read.json(
        folder, line_schema.add("properties", properties_schema), mode="FAILFAST"
    )
    return features_df.selectExpr(
        *(f"{exprs[name]} AS {quoted(name)}" for name in schema.names)
    )


def _status_names(properties_schema: StructType) -> dict[str, str]:
    """Map each floating-point property to the name of its status property."""
    return {
        field.name: make_unique_name(f"{field.name}_status", properties_schema.names)
        for field in properties_schema
        if field.dataType.typeName() in ("float", "double")
    }


def _variant_get_expr(variant: str, path: str, data_type: str = "variant") -> str:
    return f"try_variant_get({variant}, '{path}', '{data_type}')"


def _variant_number_expr(variant: str) -> str:
    """Return SQL casting a JSON number to double. Other values, even numeric strings, are null."""
    is_number = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"if({is_number}, try_cast({variant} AS DOUBLE), NULL)"
