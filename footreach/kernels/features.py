"""Feature readers for GeoPackage and GeoJSON files, and a codec for GeoPackage geometry blobs."""

import json
import math
import re
import sqlite3
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from itertools import batched, chain
from pathlib import Path
from typing import Any, NamedTuple

DECODING_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    RecursionError,
    FileNotFoundError,
    sqlite3.Error,
    struct.error,
)
CHUNK_ROWS = 2048

# Well-known binary (WKB) codes of the geometry types supported for writing.
GEOMETRY_CODES = {"POINT": 1, "LINESTRING": 2, "POLYGON": 3, "MULTIPOLYGON": 6}

_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
_EMPTY_FLAG = 0x10

# Maps GeoPackage column types to Spark types; unlisted types are read as strings.
_COLUMN_TYPES = {
    "BOOLEAN": "boolean",
    "TINYINT": "int",
    "SMALLINT": "int",
    "MEDIUMINT": "int",
    "INT": "bigint",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "DOUBLE": "double",
    "REAL": "double",
    "BLOB": "binary",
    "DATE": "date",
    "DATETIME": "timestamp",
}
_ESCAPED_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")

# (shape, x, y), where shape is 'point' (with x and y), 'other', or None if null or empty.
ParsedGeometry = tuple[str | None, float | None, float | None]


class LayerMetadata(NamedTuple):
    """The first item a reader yields: the coordinate system and declared Spark attribute types.

    ``skipped_tables`` lists the feature tables that were ignored because no table was specified.
    """

    srs_id: int | None
    types: Mapping[str, str]
    definition: str | None = None
    skipped_tables: Sequence[str] = ()


class FeatureChunk(NamedTuple):
    """A batch of features yielded after the metadata, with ``values`` keyed by attribute name."""

    fids: Sequence[int]
    geometries: Sequence[ParsedGeometry]
    values: Mapping[str, Sequence]


class Selection(NamedTuple):
    """A row id range to read, plus (attribute, operator, value) filters a reader may push down."""

    first_fid: int = -(2**63)
    last_fid: int = 2**63 - 1
    conditions: tuple[tuple[str, str, str | float], ...] = ()

    def within(self, min_fid: int | None, max_fid: int | None) -> "Selection":
        return self._replace(
            first_fid=(
                self.first_fid if min_fid is None else max(self.first_fid, min_fid)
            ),
            last_fid=self.last_fid if max_fid is None else min(self.last_fid, max_fid),
        )


SELECT_ALL = Selection()


def read_geopackage(
    file: bytes | Path, table: str | None, selection: Selection
) -> Iterator[LayerMetadata | FeatureChunk]:
    """Read the selected rows from ``table``, defaulting to the first feature table."""
    with closing(_open_database(file)) as connection:
        table, geometry_column, srs_id, skipped_tables = _find_feature_table(
            connection, table
        )
        columns = connection.execute(
            "SELECT name, type FROM pragma_table_info(?) WHERE NOT pk AND lower(name) != lower(?)",
            (table, geometry_column),
        ).fetchall()
        types = {name: to_spark_type(column_type) for name, column_type in columns}
        yield LayerMetadata(
            int(srs_id), types, _definition(connection, srs_id), skipped_tables
        )

        predicates = ["rowid BETWEEN ? AND ?"]
        params = [selection.first_fid, selection.last_fid]
        for name, operator, value in selection.conditions:
            # SQLite is dynamically typed, so leave values of a different type for Spark to filter.
            column = f"+{sqlite_name(name)}" if name in types else "NULL"
            storage_classes = (
                "'text'" if isinstance(value, str) else "'integer', 'real'"
            )
            type_mismatch = f"typeof({column}) NOT IN ('null', {storage_classes})"
            predicates.append(
                f"({type_mismatch} OR {column} {operator} ? COLLATE BINARY)"
            )
            params.append(value)
        projection = ", ".join(map(sqlite_name, [geometry_column, *types]))
        query = f"SELECT rowid, {projection} FROM {sqlite_name(table)} WHERE {' AND '.join(predicates)}"
        for rows in batched(connection.execute(query, params), CHUNK_ROWS):
            fids, blobs, *values = zip(*rows, strict=True)
            geometries = list(map(decode_geometry, blobs))
            yield FeatureChunk(fids, geometries, dict(zip(types, values, strict=True)))


def to_spark_type(column_type: str) -> str:
    """Map a GeoPackage column type to a Spark type."""
    return _COLUMN_TYPES.get(column_type.upper().split("(")[0], "string")


def fid_bounds(file: bytes | Path, table: str | None) -> tuple[int, int]:
    """Return the minimum and maximum row id of a GeoPackage feature table."""
    with closing(_open_database(file)) as connection:
        table = sqlite_name(_find_feature_table(connection, table)[0])
        cursors = (
            connection.execute(f"SELECT {agg}(rowid) FROM {table}")
            for agg in ("min", "max")
        )
        min_fid, max_fid = (cursor.fetchone()[0] or 0 for cursor in cursors)
        return min_fid, max_fid


def read_geojson(
    content: bytes, selection: Selection
) -> Iterator[LayerMetadata | FeatureChunk]:
    """Read the selected features of a FeatureCollection. Feature ids start at 1."""
    match _parse_json(content.decode("utf-8-sig")):
        case {"type": "FeatureCollection", "features": list(features)}:
            return _json_features(features, 1, selection)
        case _:
            raise ValueError("the JSON text is no FeatureCollection")


def read_geojson_range(
    content: bytes, first_fid: int, last_fid: int | None, selection: Selection
) -> Iterator[LayerMetadata | FeatureChunk]:
    """Like ``read_geojson``, but for a byte range containing consecutive features."""
    features = _parse_json(f"[{content.decode()}]")
    if last_fid is not None and len(features) != last_fid - first_fid + 1:
        raise ValueError(f"entry {last_fid} is missing")
    return _json_features(features, first_fid, selection)


def decode_geometry(blob: bytes | None) -> ParsedGeometry:
    """Decode a GeoPackage geometry blob into its shape and, for a point, its x and y."""
    if not blob:
        return None, None, None
    if blob[:2] != b"GP":
        raise ValueError("a geometry is not in GeoPackage format")
    if blob[3] & _EMPTY_FLAG:
        return None, None, None
    wkb_offset = 8 + _ENVELOPE_BYTES[blob[3] >> 1 & 7]
    byte_order = "<" if blob[wkb_offset] else ">"
    type_code, count = struct.unpack_from(f"{byte_order}II", blob, wkb_offset + 1)
    if (type_code & 0xFFFF) % 1000 != GEOMETRY_CODES["POINT"]:
        return "other" if count else None, None, None
    x, y = struct.unpack_from(f"{byte_order}dd", blob, wkb_offset + 5)
    return None if math.isnan(x) and math.isnan(y) else "point", x, y


def encode_geometry(
    geometry_type: str, coordinates: list | None, srs_id: int
) -> bytes | None:
    """Encode GeoJSON-style nested coordinates as a GeoPackage geometry blob.

    The GEOMETRY type takes a list of positions: one is encoded as a point, several as a line.
    """
    if coordinates is None:
        return None
    if geometry_type == "GEOMETRY":
        shape = (
            ("POINT", coordinates[0])
            if len(coordinates) == 1
            else ("LINESTRING", coordinates)
        )
        geometry_type, coordinates = shape
    return struct.pack("<2sBBi", b"GP", 0, 1, srs_id) + _encode_wkb(
        geometry_type, coordinates
    )


def sqlite_name(name: str) -> str:
    """Quote a table or column name as a SQLite identifier."""
    return '"' + name.replace('"', '""') + '"'


def _find_feature_table(
    connection: sqlite3.Connection, name: str | None
) -> tuple[str, str, int, list[str]]:
    """Return the table to read, its geometry column and SRS id, and any skipped tables."""
    connection.execute("PRAGMA trusted_schema = OFF")
    cursor = connection.execute(
        """SELECT table_name, column_name, coalesce(c.srs_id, g.srs_id)
        FROM gpkg_contents c JOIN gpkg_geometry_columns g USING (table_name)
        WHERE data_type = 'features' ORDER BY c.rowid"""
    )
    layers = {table: details for table, *details in cursor}
    table = name or next(iter(layers), "")
    if table not in layers:
        raise ValueError(f"the GeoPackage has no feature table {table}".rstrip())
    return table, *layers.pop(table), [] if name else list(layers)


def _definition(connection: sqlite3.Connection, srs_id: int) -> str | None:
    """Look up the SRS definition, if any. A file with no SRS table is still readable by SRS id."""
    query = "SELECT min(CAST(definition AS TEXT)) FROM gpkg_spatial_ref_sys WHERE srs_id = ?"
    try:
        return connection.execute(query, (srs_id,)).fetchone()[0]
    except sqlite3.OperationalError:
        return None


def _open_database(file: bytes | Path) -> sqlite3.Connection:
    """Open the database, checking its size first since SQLite zero-fills a truncated last page."""
    if isinstance(file, Path):
        with file.open("rb") as stream:
            header, size = stream.read(100), file.stat().st_size
    else:
        header, size = file, len(file)
    page_size, page_count = struct.unpack_from(">H10xI", header, 16)
    if size < page_count * (65536 if page_size == 1 else page_size):
        raise ValueError("the file is cut off")
    if isinstance(file, Path):
        return sqlite3.connect(f"{file.as_uri()}?immutable=1", uri=True)
    connection = sqlite3.connect(":memory:")
    connection.deserialize(file)
    return connection


def _parse_json(text: str) -> Any:
    """Parse JSON, replacing unpaired surrogates with '?' because UTF-8 cannot encode them."""
    parsed = json.loads(text)
    if _ESCAPED_SURROGATE.search(text):
        return json.loads(
            json.dumps(parsed, ensure_ascii=False).encode(errors="replace")
        )
    return parsed


def _json_features(
    features: list, first_fid: int, selection: Selection
) -> Iterator[LayerMetadata | FeatureChunk]:
    yield LayerMetadata(None, {})
    fid_range = selection.within(first_fid, first_fid + len(features) - 1)
    for fids in batched(range(fid_range.first_fid, fid_range.last_fid + 1), CHUNK_ROWS):
        geometries = []
        values = defaultdict(([None] * len(fids)).copy)
        for row, fid in enumerate(fids):
            feature = features[fid - first_fid]
            properties = (
                feature.get("properties") if isinstance(feature, dict) else False
            )
            if not isinstance(properties, dict | None):
                raise ValueError(f"entry {fid} is no feature")
            geometries.append(_parse_json_geometry(feature.get("geometry")))
            for name, value in (properties or {}).items():
                values[name][row] = value
        yield FeatureChunk(fids, geometries, values)


def _encode_wkb(geometry_type: str, coordinates: list) -> bytes:
    header = struct.pack("<BI", 1, GEOMETRY_CODES[geometry_type])
    if geometry_type == "POINT":
        return header + struct.pack("<2d", *coordinates)
    if geometry_type == "LINESTRING":
        return header + _positions(coordinates)
    if geometry_type == "POLYGON":
        parts = [_positions(ring) for ring in coordinates]
    else:
        parts = [_encode_wkb("POLYGON", rings) for rings in coordinates]
    return header + struct.pack("<I", len(parts)) + b"".join(parts)


def _positions(positions: list) -> bytes:
    return struct.pack(
        f"<I{2 * len(positions)}d", len(positions), *chain.from_iterable(positions)
    )


def _parse_json_geometry(geometry: Any) -> ParsedGeometry:
    match geometry:
        case None | {"coordinates": None | []} | {"geometries": []}:
            return None, None, None
        case {"type": "Point", "coordinates": [x, y, *_]} if {type(x), type(y)} <= {
            int,
            float,
        }:
            return "point", float(str(x)), float(str(y))
        case {"type": "Point"}:
            return "point", None, None
        case _:
            return "other" if geometry else None, None, None
