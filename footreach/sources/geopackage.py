"""Write a table as a directory of self-contained GeoPackage files, and read point tables back."""

import datetime
import json
import sqlite3
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import DataType, DecimalType, StructType

from footreach.functions.crs import CRS_BY_SRS_ID, WGS84_DEFINITION, Albers, Lambert
from footreach.functions.geodesy import has_valid_coordinates
from footreach.functions.sql import quoted, make_unique_name
from footreach.kernels.features import to_spark_type, encode_geometry, sqlite_name
from footreach.operators.grids import ZoneGrid
from footreach.sources.file_sets import FileSetWriter, Part
from footreach.sources.layer_files import try_cast_expr
from footreach.sources.layer_source import attribute_field, read_layers
from footreach.sources.task_files import register_data_source, resolve_task_path

_WGS84_SRS_ID = 4326
_MAX_FILE_BYTES = 256 << 20
_MAX_EXACT_DIGITS = 15
_CUSTOM_PLANE_SRS_ID = 100001

# Metadata tables and rows that the GeoPackage 1.3 specification requires in every file.
_GPKG_INIT_SQL = f"""
PRAGMA application_id = 0x47504B47;
PRAGMA user_version = 10300;
CREATE TABLE gpkg_spatial_ref_sys (
    srs_name TEXT NOT NULL, srs_id INTEGER NOT NULL PRIMARY KEY, organization TEXT NOT NULL,
    organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, description TEXT);
CREATE TABLE gpkg_contents (
    table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, identifier TEXT UNIQUE,
    description TEXT DEFAULT '',
    last_change DATETIME NOT NULL DEFAULT (strftime('%Y-%m-%dT%H:%M:%fZ','now')),
    min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE,
    srs_id INTEGER REFERENCES gpkg_spatial_ref_sys (srs_id));
CREATE TABLE gpkg_geometry_columns (
    table_name TEXT NOT NULL UNIQUE REFERENCES gpkg_contents (table_name),
    column_name TEXT NOT NULL, geometry_type_name TEXT NOT NULL,
    srs_id INTEGER NOT NULL REFERENCES gpkg_spatial_ref_sys (srs_id),
    z TINYINT NOT NULL, m TINYINT NOT NULL, PRIMARY KEY (table_name, column_name));
INSERT INTO gpkg_spatial_ref_sys VALUES
    ('Undefined Cartesian', -1, 'NONE', -1, 'undefined', NULL),
    ('Undefined geographic', 0, 'NONE', 0, 'undefined', NULL),
    ('WGS 84', 4326, 'EPSG', 4326, '{WGS84_DEFINITION}', NULL);
"""

_COLUMN_TYPES = {
    "boolean": "BOOLEAN",
    "byte": "TINYINT",
    "short": "SMALLINT",
    "integer": "MEDIUMINT",
    "long": "INTEGER",
    "float": "FLOAT",
    "double": "DOUBLE",
    "binary": "BLOB",
    "date": "DATE",
    "timestamp": "DATETIME",
}


@dataclass(frozen=True)
class Layer:
    """Specification of an output layer.

    ``coordinates`` is a SQL expression for arrays of doubles, nested as in GeoJSON. They are in the
    projected CRS ``plane``, in metres in the ``grid`` zone given by the ``srs_id`` column, or
    otherwise in WGS84 degrees. ``replaces`` lists the columns that the geometry makes redundant.
    """

    name: str
    geometry_type: str = "POINT"
    coordinates: str = f"if({has_valid_coordinates()}, array(lon, lat), NULL)"
    replaces: tuple[str, ...] = ("lon", "lat")
    plane: Albers | Lambert | None = None
    grid: ZoneGrid | None = None

    @property
    def srs_id(self) -> int:
        """The SRS ID of all rows or, if ``grid`` is set, the default for rows without a zone."""
        srs_id_by_crs = {crs: srs_id for srs_id, crs in CRS_BY_SRS_ID.items()}
        return (
            _WGS84_SRS_ID
            if self.plane is None
            else srs_id_by_crs.get(self.plane, _CUSTOM_PLANE_SRS_ID)
        )

    @property
    def definitions(self) -> dict[int, str]:
        """The WKT definition of each non-WGS84 CRS that the layer may use, keyed by SRS ID."""
        if self.grid:
            return {
                srs_id: self.grid.definition(srs_id) for srs_id in self.grid.srs_ids
            }
        return {self.srs_id: self.plane.definition} if self.plane else {}


class GeoPackageSink(DataSource):
    """The ``geopackage`` format. Input columns are the SRS ID, coordinates, then attributes.

    Options are ``table``, ``geometry_type`` and ``definitions`` (a JSON map of SRS ID to WKT).
    """

    @classmethod
    def name(cls) -> str:
        return "geopackage"

    def writer(self, schema: StructType, overwrite: bool) -> "GeoPackageWriter":
        return GeoPackageWriter(self.options, schema, overwrite)


class GeoPackageWriter(FileSetWriter):
    """Builds files on the task's local disk, rolling over at the size limit or a new SRS ID."""

    def __init__(self, options: Mapping[str, str], schema: StructType, overwrite: bool):
        super().__init__(options["path"], overwrite)
        self._table = options.get("table", "points")
        self._attributes = schema[2:]
        self._geometry_type = options.get("geometry_type", "POINT")
        self._definitions = json.loads(options.get("definitions", "{}"))

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
        for srs_id, group in groupby(
            _split_batches_by_srs(batches), lambda batch: batch[0][0].as_py()
        ):
            for first_batch in group:
                with self._file(srs_id, chain([first_batch], group)) as file:
                    yield {"gpkg": file}

    def empty_part(self) -> Mapping[str, bytes]:
        with self._file(
            int(next(iter(self._definitions), _WGS84_SRS_ID)), iter(())
        ) as file:
            return {"gpkg": file.read()}

    @contextmanager
    def _file(
        self, srs_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[BinaryIO]:
        placeholders = ", ".join("?" * (len(self._attributes) + 1))
        total_bytes = 0
        with (
            tempfile.NamedTemporaryFile(prefix="footreach-", suffix=".gpkg") as file,
            closing(sqlite3.connect(file.name)) as conn,
        ):
            # A failed task is retried from scratch, so journaling and fsync are unnecessary.
            conn.executescript("PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF;")
            self._create_layer(conn, srs_id)
            for batch in batches:
                geometries = _nested_lists(batch.column(1))
                blobs = [
                    encode_geometry(self._geometry_type, geometry, srs_id)
                    for geometry in geometries
                ]
                conn.executemany(
                    f"INSERT INTO {sqlite_name(self._table)} VALUES (NULL, {placeholders})",
                    zip(blobs, *map(_stored_values, batch.columns[2:]), strict=True),
                )
                total_bytes += batch.nbytes
                if total_bytes >= _MAX_FILE_BYTES:
                    break
            conn.commit()
            yield file

    def _create_layer(self, conn: sqlite3.Connection, srs_id: int) -> None:
        table, fields = self._table, self._attributes
        fid_col, geometry_col = (
            make_unique_name(name, fields.names) for name in ("fid", "geom")
        )
        column_defs = [
            f"{fid_col} INTEGER PRIMARY KEY NOT NULL",
            f"{geometry_col} {self._geometry_type}",
        ]
        column_defs += [
            f"{sqlite_name(field.name)} {_to_sqlite_type(field.dataType)}"
            for field in fields
        ]
        conn.executescript(_GPKG_INIT_SQL)
        conn.execute(f"CREATE TABLE {sqlite_name(table)} ({', '.join(column_defs)})")
        if srs_id != _WGS84_SRS_ID:
            wkt = self._definitions[str(srs_id)]
            conn.execute(
                "INSERT INTO gpkg_spatial_ref_sys VALUES (:name, :id, 'NONE', :id, :text, NULL)",
                {"name": wkt.split('"')[1], "id": srs_id, "text": wkt},
            )
        conn.execute(
            """INSERT INTO gpkg_contents (table_name, data_type, identifier, srs_id)
            VALUES (?, 'features', ?, ?)""",
            (table, table, srs_id),
        )
        conn.execute(
            "INSERT INTO gpkg_geometry_columns VALUES (?, ?, ?, ?, 0, 0)",
            (table, geometry_col, self._geometry_type, srs_id),
        )


def write_geopackages(
    df: DataFrame, folder: str, layer: Layer, mode: str = "overwrite"
) -> None:
    """Write each partition as one or more ``part-*.gpkg`` files, each with a single CRS.

    Existing part files are replaced unless ``mode`` is 'append'; see ``file_sets``.
    """
    srs_id_expr = f"nvl(srs_id, {layer.srs_id})" if layer.grid else layer.srs_id
    geometry_exprs = f"{srs_id_expr} AS _srs_id", f"{layer.coordinates} AS _geometry"
    spark = df.sparkSession
    attribute_cols = map(quoted, df.drop(*layer.replaces).columns)
    features_df = df.selectExpr(*geometry_exprs, *attribute_cols)
    features_df.write.format(register_data_source(spark, GeoPackageSink)).mode(
        mode
    ).save(
        resolve_task_path(spark, folder),
        table=layer.name,
        geometry_type=layer.geometry_type,
        definitions=json.dumps(layer.definitions),
    )


def read_geopackages(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a WGS84 point table with the given schema. Null geometries yield null coordinates."""
    read_schema = StructType([attribute_field(axis, "double") for axis in "xy"])
    exprs = {"lon": "x", "lat": "y"}
    for index, field in enumerate(schema):
        if field.name not in ("lon", "lat"):
            column = f"attribute{index}"
            data_type = to_spark_type(_to_sqlite_type(field.dataType))
            read_schema.add(attribute_field(column, data_type, attribute=field.name))
            exprs[field.name] = try_cast_expr(column, field.dataType.simpleString())
    features_df = read_layers(spark, f"{folder}/part-*.gpkg", schema=read_schema)
    return features_df.selectExpr(
        *(f"{exprs[name]} AS {quoted(name)}" for name in schema.names)
    )


def _split_batches_by_srs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the SRS ID in the first column changes."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[0]).run_ends.to_pylist()]
        ):
            yield batch[start:end]


def _nested_lists(column: pa.Array) -> list:
    """Like ``to_pylist`` for nested numeric lists, but avoids creating per-value Arrow scalars."""
    if not pa.types.is_list(column.type):
        return (
            column.to_pylist() if column.null_count else column.to_numpy(False).tolist()
        )
    items = iter(_nested_lists(column.flatten()))
    sizes = _nested_lists(column.value_lengths())
    return [None if size is None else list(islice(items, size)) for size in sizes]


def _to_sqlite_type(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType) and data_type.precision <= _MAX_EXACT_DIGITS:
        return "DOUBLE"
    return _COLUMN_TYPES.get(data_type.typeName(), "TEXT")


def _stored_values(column: pa.Array) -> list:
    """Convert a column to SQLite-compatible values. Nested values are serialized as JSON."""
    convert: Callable[[Any], str]
    if pa.types.is_timestamp(column.type) and column.type.tz:
        convert = _format_utc_timestamp
    elif pa.types.is_temporal(column.type) or pa.types.is_decimal(column.type):
        convert = str
    elif pa.types.is_nested(column.type):
        convert = json.JSONEncoder(default=str).encode
    else:
        return column.to_pylist()
    values = column.to_pylist(maps_as_pydicts="strict")
    return [None if value is None else convert(value) for value in values]


def _format_utc_timestamp(timestamp: datetime.datetime) -> str:
    return timestamp.astimezone(datetime.UTC).isoformat().replace("+00:00", "Z")
