"""The ``layers`` Spark data source, which reads GeoPackage, GeoJSON and Shapefile features.

    spark.read.format(register_data_source(spark, LayerSource)).load("houses/*.gpkg")

Each row has the ``FEATURE_COLUMNS``, with ``x`` and ``y`` as stored, plus typed attributes. Each
partition is a row id range within one file. The path is a file, a folder, or a glob in a folder.

| Option | Meaning |
| --- | --- |
| ``table`` | The GeoPackage feature table to read; defaults to the first |
| ``piece_bytes`` | The target partition size in bytes |
| ``pushdown`` | 'true' enables filter pushdown to skip partitions and features; see ``read_layers`` |
| ``pieces`` | A JSON list of pieces planned on the cluster, used instead of a path |

If no schema is given, the driver scans all files once to infer it. The driver also computes GeoJSON
partitions. ``layer_files.read_layer_files`` does both on the cluster and quarantines bad files.
"""

import json
import math
import posixpath
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from fnmatch import fnmatchcase
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from footreach.functions.sql import make_unique_name
from footreach.kernels import json_ranges
from footreach.kernels.attributes import find_common_type
from footreach.kernels.features import SELECT_ALL
from footreach.sources import layer_pieces
from footreach.sources.file_sets import strays
from footreach.sources.layer_pieces import FEATURE_COLUMNS, OTHER_ATTRIBUTES, Piece
from footreach.sources.scratch import stage
from footreach.sources.task_files import (
    open_file,
    open_file_system,
    register_data_source,
    resolve_task_path,
)

# Sidecar files that accompany a Shapefile's .shp file.
REQUIRED_SIDECAR_PATTERN = r"\.(shx|dbf)$"
OPTIONAL_SIDECAR_PATTERN = r"(?i)\.(prj|cpg|qpj|qix|sbn|sbx|shp\.xml)$"

_SPARK_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (
        BooleanType(),
        IntegerType(),
        LongType(),
        DoubleType(),
        StringType(),
        BinaryType(),
        DateType(),
        TimestampType(),
    )
}
_COMPARISON_OPERATORS = {
    datasource.EqualTo: "=",
    datasource.LessThan: "<",
    datasource.LessThanOrEqual: "<=",
    datasource.GreaterThan: ">",
    datasource.GreaterThanOrEqual: ">=",
}


class LayerSource(datasource.DataSource):
    """The ``layers`` data source. See the module docstring for its options."""

    @classmethod
    def name(cls) -> str:
        return "layers"

    def schema(self) -> StructType:
        types_by_attribute = defaultdict(set)
        for piece in self._pieces:
            for name, observed_types in layer_pieces.inspect_piece(piece)[1].items():
                types_by_attribute[name] |= observed_types
        schema = feature_schema()
        for name, observed_types in types_by_attribute.items():
            column = make_unique_name(name, [*schema.names, OTHER_ATTRIBUTES])
            schema.add(
                attribute_field(
                    column, find_common_type(observed_types), attribute=name
                )
            )
        return schema

    def reader(self, schema: StructType) -> "LayerReader":
        pushdown_enabled = self.options.get("pushdown", "false").lower() == "true"
        return (FilteringLayerReader if pushdown_enabled else LayerReader)(
            self._pieces, schema
        )

    @cached_property
    def _pieces(self) -> list[Piece]:
        if "pieces" in self.options:
            return [Piece(*fields) for fields in json.loads(self.options["pieces"])]
        piece_bytes = int(self.options.get("piece_bytes", layer_pieces.PIECE_BYTES))
        pieces = []
        for path, length in _listed_layers(self.options["path"]).items():
            file = Piece(path, table_name=self.options.get("table"))
            pieces += layer_pieces.split_by_fid(
                file, length, piece_bytes
            ) or _split_json(file, piece_bytes)
        return pieces


class LayerReader(datasource.DataSourceReader):
    """Reader that decodes each piece as a separate input partition."""

    def __init__(self, pieces: list[Piece], schema: StructType):
        self._pieces = pieces
        self._schema = schema
        self._selection = SELECT_ALL

    def partitions(self) -> list[datasource.InputPartition]:
        ranges = {
            piece: self._selection.within(piece.first_fid, piece.last_fid)
            for piece in self._pieces
        }
        selected = (
            piece
            for piece in self._pieces
            if ranges[piece].first_fid <= ranges[piece].last_fid
        )
        return [datasource.InputPartition(tuple(piece)) for piece in selected]

    def read(
        self, partition: datasource.InputPartition | None
    ) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield from layer_pieces.decode(
                Piece(*partition.value), self._schema, self._selection
            )


class FilteringLayerReader(LayerReader):
    """Reader with filter pushdown: prunes files and row id ranges, and filters rows in SQLite."""

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported filters. All are returned to Spark, since support varies by format."""
        for predicate in filters:
            if (
                type(predicate) in _COMPARISON_OPERATORS
                and len(predicate.attribute) == 1
            ):
                self._narrow(
                    predicate.attribute[0],
                    _COMPARISON_OPERATORS[type(predicate)],
                    predicate.value,
                )
            elif isinstance(predicate, datasource.In) and predicate.attribute == (
                "fid",
            ):
                fids = [fid for fid in predicate.value if fid is not None] or [0]
                self._selection = self._selection.within(min(fids), max(fids))
        return filters

    def _narrow(self, column: str, operator: str, value: object) -> None:
        attribute = layer_pieces.attribute_names(self._schema).get(column)
        if column == "fid":
            min_fid = None if "<" in operator else value + (operator == ">")
            max_fid = None if ">" in operator else value - (operator == "<")
            self._selection = self._selection.within(min_fid, max_fid)
        elif column == "file_name" and operator == "=":
            self._pieces = [piece for piece in self._pieces if piece.file_name == value]
        elif attribute and _is_pushdown_safe(value):
            conditions = (*self._selection.conditions, (attribute, operator, value))
            self._selection = self._selection._replace(conditions=conditions)


def read_layers(
    spark: SparkSession,
    path: str,
    where: str | None = None,
    schema: StructType | str | None = None,
    **options: str | int,
) -> DataFrame:
    """Load layers. If ``where`` is given, push the predicate down and stage the result.

    Spark 4.1 retains filters pushed into a Python data source across later queries on the same
    DataFrame, which would then miss rows. Pushdown is therefore used for a single query only. It
    requires Spark's Python filter pushdown setting, which this function enables on the session.
    """
    reader = spark.read.format(register_data_source(spark, LayerSource)).options(
        **options
    )
    if where is None:
        return reader.load(resolve_task_path(spark, path), schema=schema)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    features = reader.load(resolve_task_path(spark, path), schema=schema, pushdown=True)
    return stage(features.where(where), "features")


def feature_schema() -> StructType:
    """Return the schema of the columns common to all features."""
    return StructType([attribute_field(*column) for column in FEATURE_COLUMNS.items()])


def attribute_field(column: str, data_type: str | None, **metadata: str) -> StructField:
    """Build a field for ``layer_pieces.decode``. An all-null column defaults to string."""
    return StructField(column, _SPARK_TYPES[data_type or "string"], metadata=metadata)


def _is_pushdown_safe(value: object) -> bool:
    return type(value) in (str, int) or (type(value) is float and math.isfinite(value))


def _split_json(file: Piece, piece_bytes: int) -> list[Piece]:
    with open_file(file.file_name) as stream:
        return layer_pieces.split_at_boundaries(
            file, json_ranges.all_boundaries(stream, piece_bytes)
        )


def _listed_layers(path: str) -> Mapping[str, int]:
    """Return the byte size of each layer under a path, skipping names that start with '_' or '.'."""
    file_system, fs_path = open_file_system(path)
    is_folder = file_system.get_file_info(fs_path).type == FileType.Directory
    folder, pattern = (path.rstrip("/"), "*") if is_folder else posixpath.split(path)
    sizes = Counter()
    for entry in file_system.get_file_info(FileSelector(open_file_system(folder)[1])):
        name = re.sub(REQUIRED_SIDECAR_PATTERN, ".shp", entry.base_name)
        name = re.sub(REQUIRED_SIDECAR_PATTERN.upper(), ".SHP", name)
        is_layer = (
            entry.is_file
            and name[0] not in "_."
            and not re.search(OPTIONAL_SIDECAR_PATTERN, name)
        )
        if is_layer and (name == pattern or fnmatchcase(name, pattern)):
            sizes[f"{folder}/{name}"] += entry.size
    if not sizes and not is_folder:
        raise FileNotFoundError(path)
    return {name: sizes[name] for name in sorted(sizes.keys() - strays(sizes))}
