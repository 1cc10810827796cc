"""Split layer files into pieces (input splits), and inspect or decode a piece within a task."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footreach.kernels import features, json_ranges, shapefiles
from footreach.kernels.attributes import as_text, build_typed_column, infer_types
from footreach.kernels.features import (
    SELECT_ALL,
    FeatureChunk,
    LayerMetadata,
    Selection,
)
from footreach.sources.task_files import open_file, open_file_system

PIECE_BYTES = 16 << 20
OTHER_ATTRIBUTES = "other_attributes"

# Columns common to all features. ``shape`` is 'point', 'other', or null if there is no geometry.
FEATURE_COLUMNS = {
    "file_name": "string",
    "layer": "string",
    "fid": "bigint",
    "srs_id": "bigint",
    "shape": "string",
    "x": "double",
    "y": "double",
}

_SQLITE_MAGIC = b"SQLite format 3\0"
_JSON_START_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?\s*(?:\{|$)")
# Inline file content is copied to every task that reads it, so cap the number of splits.
_MAX_COPIES = 8


class Piece(NamedTuple):
    """An input split: a whole file, or its features from ``first_fid`` to ``last_fid``.

    For GeoJSON, ``start`` and ``end`` give the byte range of those features. ``reason`` is set if
    the file is already known to be unreadable. If ``content`` is None, ``file_name`` is a path.
    """

    file_name: str
    layer: str | None = None
    table_name: str | None = None
    first_fid: int | None = None
    last_fid: int | None = None
    start: int | None = None
    end: int | None = None
    reason: str | None = None
    content: bytes | None = None

    @property
    def is_shapefile(self) -> bool:
        return self.content is None and self.file_name.lower().endswith(".shp")

    def open_part(self, suffix: str) -> pa.NativeFile:
        """Open the Shapefile component with the given extension."""
        stem = self.file_name[:-3]
        shp_suffix = self.file_name[-3:]
        return open_file(stem + (suffix.upper() if shp_suffix.isupper() else suffix))

    def failed(self, error: Exception) -> "Piece":
        return self._replace(reason=f"{type(error).__name__}: {error}")


PIECE_SCHEMA = (
    "file_name string, layer string, table_name string, first_fid long, last_fid long,"
    " start long, end long, reason string, content binary"
)


def split_by_fid(file: Piece, file_size: int, piece_bytes: int) -> list[Piece] | None:
    """Split a file into feature ID ranges of about ``piece_bytes`` each.

    Returns None for GeoJSON that must be split by byte range instead. SQLite supports partial reads
    only on locally mounted files, so remote GeoPackages are not split.
    """
    num_pieces = -(-file_size // piece_bytes)
    try:
        if num_pieces <= 1:
            return [file]
        if file.is_shapefile:
            with file.open_part("shx") as index_file:
                min_fid, max_fid = 1, shapefiles.record_count(index_file)
        elif not _is_geopackage(file):
            return None if file.content is None else [file]
        elif file.content is not None or _get_local_path(file):
            min_fid, max_fid = features.fid_bounds(
                file.content or _get_local_path(file), file.table_name
            )
        else:
            return [file]
    except features.DECODING_ERRORS as error:
        return [file.failed(error)]
    num_pieces = num_pieces if file.content is None else min(num_pieces, _MAX_COPIES)
    bounds = (
        min_fid + (max_fid - min_fid + 1) * i // num_pieces
        for i in range(num_pieces + 1)
    )
    return [
        file._replace(first_fid=low, last_fid=high - 1)
        for low, high in pairwise(bounds)
    ]


def split_at_boundaries(
    file: Piece, boundaries: list[json_ranges.Boundary]
) -> list[Piece]:
    """Split a GeoJSON file at the boundaries found by scanning its byte ranges."""
    try:
        with open_file(file.file_name) as stream:
            ranges = json_ranges.feature_ranges(stream, boundaries)
    except features.DECODING_ERRORS as error:
        return [file.failed(error)]
    return [file._replace(**feature_range._asdict()) for feature_range in ranges]


def inspect_piece(piece: Piece) -> tuple[LayerMetadata, dict[str, set[str]]]:
    """Scan a whole piece and return its metadata and inferred types, in attribute order."""
    records = _records(piece, SELECT_ALL)
    metadata = next(records)
    types = defaultdict(
        set, {name: {declared_type} for name, declared_type in metadata.types.items()}
    )
    for chunk in records:
        for name, values in chunk.values.items():
            types[name] |= infer_types(values, metadata.types.get(name))
    return metadata, types


def attribute_names(schema: StructType, layer: str | None = None) -> dict[str, str]:
    """Map each attribute column to its source attribute for the given layer.

    A column maps to the attribute of the same name unless its field metadata sets ``attribute``.
    The metadata may also restrict the column to one ``layer``.
    """
    return {
        field.name: field.metadata.get("attribute", field.name)
        for field in schema
        if field.name not in (*FEATURE_COLUMNS, OTHER_ATTRIBUTES)
        and field.metadata.get("layer", layer) == layer
    }


def decode(
    piece: Piece, schema: StructType, selection: Selection = SELECT_ALL
) -> Iterator[pa.RecordBatch]:
    """Decode the selected features into record batches that match ``schema``.

    The schema may contain any of ``FEATURE_COLUMNS``, attribute columns, and an
    ``other_attributes`` map of strings.
    """
    arrow_schema = to_arrow_schema(schema)
    attribute_by_column = attribute_names(schema, piece.layer)
    records = _records(piece, selection)
    constants = {
        "file_name": piece.file_name,
        "layer": piece.layer,
        "srs_id": next(records).srs_id,
    }

    def build_column(field: pa.Field, chunk: FeatureChunk) -> pa.Array:
        num_rows = len(chunk.fids)
        if field.name in constants:
            return pa.repeat(pa.scalar(constants[field.name], field.type), num_rows)
        if field.name == "fid":
            return pa.array(chunk.fids, field.type)
        if field.name in FEATURE_COLUMNS:
            index = ("shape", "x", "y").index(field.name)
            return pa.array(
                [geometry[index] for geometry in chunk.geometries], field.type
            )
        if field.name == OTHER_ATTRIBUTES:
            return pa.array(
                _others(chunk, set(attribute_by_column.values())), field.type
            )
        values = chunk.values.get(attribute_by_column.get(field.name))
        return (
            pa.nulls(num_rows, field.type)
            if values is None
            else build_typed_column(values, field.type)
        )

    for chunk in records:
        yield pa.record_batch(
            [build_column(field, chunk) for field in arrow_schema], schema=arrow_schema
        )


def _others(chunk: FeatureChunk, mapped_names: set[str]) -> list[list | None]:
    entries_by_row = defaultdict(list)
    for name in (name for name in chunk.values if name not in mapped_names):
        for row_index, value in enumerate(chunk.values[name]):
            if value is not None:
                entries_by_row[row_index].append((name, as_text(value)))
    return [entries_by_row.get(row_index) for row_index in range(len(chunk.fids))]


def _records(
    piece: Piece, selection: Selection
) -> Iterator[LayerMetadata | FeatureChunk]:
    if piece.reason is not None:
        raise ValueError(piece.reason)
    selection = selection.within(piece.first_fid, piece.last_fid)
    if piece.is_shapefile:
        return shapefiles.read_shapefile(piece.open_part, selection)
    if piece.start is not None:
        content = _read_content(piece, piece.start, piece.end)
        return features.read_geojson_range(
            content, piece.first_fid, piece.last_fid, selection
        )
    if _is_geopackage(piece):
        read = partial(
            features.read_geopackage, table=piece.table_name, selection=selection
        )
        return read(_get_local_path(piece) or _read_content(piece))
    return features.read_geojson(_read_content(piece), selection)


def _is_geopackage(piece: Piece) -> bool:
    """Check the magic bytes. Fails fast, without a full read, if the file is not GeoJSON either."""
    header = _read_content(piece, 0, len(_SQLITE_MAGIC))
    if header != _SQLITE_MAGIC and not _JSON_START_PATTERN.match(header):
        raise ValueError("the file is neither a GeoPackage nor GeoJSON")
    return header == _SQLITE_MAGIC


def _read_content(piece: Piece, start: int = 0, end: int | None = None) -> bytes:
    if piece.content is not None:
        return piece.content[start:end]
    with open_file(piece.file_name) as file:
        return file.read_at((file.size() if end is None else end) - start, start)


def _get_local_path(piece: Piece) -> Path | None:
    if piece.content is not None:
        return None
    fs, path = open_file_system(piece.file_name)
    return Path(path) if isinstance(fs, LocalFileSystem) else None
