"""Read point layers and their attributes from GeoPackage, GeoJSON and Shapefiles into WGS84.

The first pass checks that each file is fully readable and infers the attribute types. The second
decodes the readable files directly into typed columns.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from footreach.functions.crs import CRS_BY_SRS_ID, Crs
from footreach.functions.sql import (
    literal,
    null_safe_in,
    quoted,
    make_unique_name,
    try_cast_integer,
)
from footreach.kernels.attributes import find_common_type
from footreach.kernels.features import DECODING_ERRORS
from footreach.operators.frames import aggregate, join_lookup, top_rows
from footreach.operators.grids import unproject_to_wgs84, with_grid
from footreach.operators.spatial import to_wgs84
from footreach.sources import layer_pieces, layer_source
from footreach.sources.file_sets import strays
from footreach.sources.layer_pieces import OTHER_ATTRIBUTES, PIECE_SCHEMA, Piece
from footreach.sources.layer_source import LayerSource, attribute_field, feature_schema
from footreach.sources.layer_splits import map_rows, split_files
from footreach.sources.scratch import stage, stage_and_count
from footreach.sources.task_files import (
    list_files,
    register_data_source,
    resolve_task_path,
)

# The GeoPackage column limit, minus room for the columns that jobs add.
MAX_COLUMNS = 1990

_INSPECTION_SCHEMA = (
    f"{PIECE_SCHEMA}, definition string, skipped_tables array<string>,"
    " attributes array<struct<name: string, types: array<string>>>"
)


class Attribute(NamedTuple):
    """A layer attribute, the ``column`` that stores it, and its type (None if always null)."""

    layer: str
    name: str
    column: str
    data_type: str | None


@dataclass(frozen=True)
class LayerFiles:
    """The features of all fully readable files, plus the list of unreadable files.

    ``features`` has ``file_name``, ``fid``, ``layer``, ``status``, ``lon``, ``lat``, the source
    ``x`` and ``y``, one column per entry in ``attributes``, and ``other_attributes``. ``lon`` and
    ``lat`` are set only when the status is 'ok'. ``skipped_tables`` lists the additional GeoPackage
    feature tables that were not read.
    """

    features: DataFrame
    attributes: Sequence[Attribute]
    unreadable: DataFrame
    skipped_tables: DataFrame

    def points(
        self,
        layer: str,
        required_types: Mapping[str, str] | None = None,
        with_unusable: bool = False,
    ) -> DataFrame:
        """Return a layer's valid features with all their attributes.

        ``with_unusable`` also includes invalid features and the ``status`` column. Attributes in
        ``required_types`` always get a column, of the given type if no file has a value for them.
        Name collisions are resolved by appending underscores.
        """
        layer_df = self.features.where(f"layer = {literal(layer)}")
        layer_df = layer_df if with_unusable else layer_df.where("status = 'ok'")
        attrs_by_name = {
            attr.name: attr for attr in self.attributes if attr.layer == layer
        }
        attr_exprs = {name: attr.column for name, attr in attrs_by_name.items()}
        for name, data_type in (required_types or {}).items():
            if name not in attrs_by_name or attrs_by_name[name].data_type is None:
                attr_exprs[name] = try_cast_expr(
                    f"{OTHER_ATTRIBUTES}[{literal(name)}]", data_type
                )
        used_names = ["file_name", "fid", *["status"] * with_unusable, "lon", "lat"]
        columns = used_names.copy()
        for name, expr in [*attr_exprs.items(), (OTHER_ATTRIBUTES, OTHER_ATTRIBUTES)]:
            used_names.append(make_unique_name(name, used_names))
            columns.append(f"{expr} AS {quoted(used_names[-1])}")
        return layer_df.selectExpr(*columns)

    def with_attributes(self, types: Mapping[str, str]) -> DataFrame:
        """Return all layers' features with only the given attributes, cast by ``try_cast_expr``."""

        def build_attribute_expr(name: str) -> str:
            source_exprs = [
                f"string({attr.column})"
                for attr in self.attributes
                if attr.name == name
            ]
            string_expr = f"coalesce({', '.join([*source_exprs, f'{OTHER_ATTRIBUTES}[{literal(name)}]'])})"
            return f"{try_cast_expr(string_expr, types[name])} AS {quoted(name)}"

        common_cols = "file_name", "fid", "layer", "status", "lon", "lat"
        return self.features.selectExpr(*common_cols, *map(build_attribute_expr, types))

    def rejected(self) -> DataFrame:
        """Return invalid features, with status as ``reason`` and attributes as JSON ``properties``."""
        entries_by_layer: dict[str, list[str]] = {}
        for attr in self.attributes:
            entries_by_layer.setdefault(attr.layer, []).append(
                f"{literal(attr.name)}, {attr.column}"
            )
        other_entry = f"'{OTHER_ATTRIBUTES}', {OTHER_ATTRIBUTES}"
        when_clauses = "".join(
            f"WHEN layer = {literal(layer)} THEN to_json(named_struct({', '.join([*entries, other_entry])}))"
            for layer, entries in entries_by_layer.items()
        )
        properties_expr = f"CASE {when_clauses} WHEN true THEN to_json({OTHER_ATTRIBUTES}) END AS properties"
        invalid_df = self.features.where("status != 'ok'")
        return invalid_df.selectExpr(
            "file_name", "fid", "layer", "status AS reason", properties_expr
        )


def list_layer_files(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """List a file, directory or glob pattern as input for ``read_layer_files``.

    A Shapefile and its sidecar files form one row. For directories written by this library, part
    files that are not in the manifest are excluded.
    """
    files = list_files(spark, resolve_task_path(spark, path))
    orphan_names = [
        orphan.rpartition("/")[2] for orphan in strays(map(unquote, files.inputFiles()))
    ]
    sidecar_pattern = layer_source.REQUIRED_SIDECAR_PATTERN
    name_expr = "file_name"
    for pattern, shp_suffix in (
        (sidecar_pattern, ".shp"),
        (sidecar_pattern.upper(), ".SHP"),
    ):
        name_expr = f"regexp_replace({name_expr}, {literal(pattern)}, '{shp_suffix}')"
    components_df = files.where(
        f"""file_name NOT RLIKE {literal(layer_source.OPTIONAL_SIDECAR_PATTERN)}
        AND NOT {null_safe_in("substring_index(file_name, '/', -1)", orphan_names)}"""
    ).selectExpr(f"{name_expr} AS file_name", "length")
    layer_files_df = aggregate(components_df, ["file_name"], "sum(length) AS length")
    return layer_files_df.selectExpr("*", f"{literal(layer)} AS layer")


def read_layer_files(
    files: DataFrame,
    crs_by_srs_id: Mapping[int, Crs] = CRS_BY_SRS_ID,
    declared_grids: bool = False,
    columns: int = MAX_COLUMNS,
    piece_bytes: int = layer_pieces.PIECE_BYTES,
) -> LayerFiles:
    """Decode the files in a DataFrame of ``file_name``, ``layer`` and ``content``.

    If it has ``length`` instead of ``content``, as returned by ``list_layer_files``, the ``layers``
    data source reads the files, and large ones are split across tasks. An optional ``table_name``
    column selects the GeoPackage feature table; by default the first is read.

    ``crs_by_srs_id`` maps GeoPackage SRS IDs to the supported coordinate systems. With
    ``declared_grids``, a file's own CRS definition takes precedence if ``grids.with_grid``
    supports it.

    Each attribute gets a column whose type fits all its values. If a layer has more than
    ``columns`` attributes, those in the fewest files are stored as strings in ``other_attributes``.
    """
    is_inline = "content" in files.columns
    inline_exprs = "nvl(content, X'') AS content", "nvl(length(content), 0) AS length"
    content_exprs = inline_exprs if is_inline else ["length"]
    table_expr = (
        "table_name" if "table_name" in files.columns else "string(NULL) AS table_name"
    )
    pieces_df = split_files(
        files.selectExpr("file_name", "layer", table_expr, *content_exprs), piece_bytes
    )
    inspection_df = stage(
        map_rows(pieces_df, _inspect_piece_row, _INSPECTION_SCHEMA), "layer-findings"
    )
    failures_df = inspection_df.where("reason IS NOT NULL")
    unreadable_df = aggregate(failures_df, ["file_name"], "min(reason) AS reason")
    inspection_df = inspection_df.join(unreadable_df, "file_name", "left_anti")

    attributes = _attributes(inspection_df, columns)
    schema = feature_schema()
    for attr in attributes:
        schema.add(
            attribute_field(
                attr.column, attr.data_type, attribute=attr.name, layer=attr.layer
            )
        )
    schema.add(OTHER_ATTRIBUTES, MapType(StringType(), StringType()))
    if is_inline:
        features_df = _decode_pieces(
            pieces_df.join(unreadable_df, "file_name", "left_anti"), schema
        )
    else:
        features_df = _load_pieces(inspection_df.select(*Piece._fields), schema)
    features_df = features_df.selectExpr("*", "x AS stored_x", "y AS stored_y")
    features_df = stage(
        _out_of_grids(features_df, inspection_df) if declared_grids else features_df,
        "features",
    )

    status_expr = """CASE
        WHEN status = 'bad_crs' OR shape = 'point' THEN status
        WHEN shape IS NULL THEN 'no_geometry'
        ELSE 'not_point' END AS status"""
    value_exprs = [
        "stored_x x",
        "stored_y y",
        *(attr.column for attr in attributes),
        OTHER_ATTRIBUTES,
    ]
    wgs84_df = to_wgs84(features_df, "srs_id", crs_by_srs_id)
    skipped_df = inspection_df.selectExpr(
        "file_name", "explode(skipped_tables) AS table_name"
    ).distinct()
    return LayerFiles(
        wgs84_df.selectExpr(
            "file_name", "fid", "layer", status_expr, "lon", "lat", *value_exprs
        ),
        attributes,
        unreadable_df,
        skipped_df.selectExpr("*", "'further_feature_table' AS reason"),
    )


def try_cast_expr(expr: str, data_type: str) -> str:
    """Return SQL casting a value or its string form, null on failure. 12.0 counts as an integer."""
    if data_type.startswith(("map", "array", "struct")):
        return f"from_json({expr}, {literal(data_type)})"
    if data_type.endswith("int"):
        return f"coalesce(try_cast({expr} AS {data_type}), {try_cast_integer(expr, data_type)})"
    return f"try_cast({expr} AS {data_type})"


def _inspect_piece_row(**fields: object) -> list[dict]:
    piece, inspection = Piece(**fields), {}
    try:
        metadata, types = layer_pieces.inspect_piece(piece)
        inspection = metadata._asdict() | {
            "attributes": [(n, sorted(t)) for n, t in types.items()]
        }
    except DECODING_ERRORS as error:
        piece = piece if piece.reason else piece.failed(error)
    return [piece._replace(content=None)._asdict() | inspection]


def _attributes(inspection_df: DataFrame, columns: int) -> list[Attribute]:
    exploded_df = inspection_df.selectExpr(
        "file_name", "layer", "posexplode(attributes) AS (place, one)"
    )
    merged_df = aggregate(
        exploded_df.selectExpr("*", "one.name"),
        ["layer", "name"],
        "flatten(collect_set(one.types)) AS types",
        "min(place) AS place",
        "count(DISTINCT file_name) AS files",
    )
    rows = top_rows(merged_df, ["layer"], "files DESC, place, name", columns).collect()
    return [
        Attribute(
            row.layer, row.name, f"attribute{index}", find_common_type(set(row.types))
        )
        for index, row in enumerate(
            sorted(rows, key=lambda row: (row.layer, row.place, row.name))
        )
    ]


def _decode_pieces(pieces_df: DataFrame, schema: StructType) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fields in batch.to_pylist():
                yield from layer_pieces.decode(Piece(**fields), schema)

    return pieces_df.mapInArrow(decode_batches, schema)


def _load_pieces(pieces_df: DataFrame, schema: StructType) -> DataFrame:
    """Scan the pieces. As in any scan, the driver holds only one small entry per partition."""
    spark = pieces_df.sparkSession
    reader = spark.read.format(register_data_source(spark, LayerSource))
    return reader.load(schema=schema, pieces=json.dumps(pieces_df.collect()))


def _out_of_grids(features_df: DataFrame, inspection_df: DataFrame) -> DataFrame:
    """Reproject features to WGS84 for files with a supported CRS definition."""
    join_keys = ["file_name", "layer"]
    grids_df = with_grid(
        inspection_df.select(*join_keys, "definition").distinct()
    ).select(*join_keys, "grid")
    grids_df, non_wgs84_count = stage_and_count(grids_df, "grids", "NOT grid.is_wgs84")
    features_df = join_lookup(features_df, grids_df, join_keys).withColumn(
        "srs_id", F.expr("if(grid IS NULL, srs_id, NULL)")
    )
    return (unproject_to_wgs84(features_df) if non_wgs84_count else features_df).drop(
        "grid"
    )
