"""Export of point tables as a folder of Shapefiles, for tools that support no other format."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footreach.functions.crs import Albers
from footreach.functions.geodesy import has_valid_coordinates
from footreach.kernels.arrays import in_chunks
from footreach.kernels.shapefiles import encode_shapefile
from footreach.sources.file_sets import FileSetWriter
from footreach.sources.task_files import register_data_source, resolve_task_path

# Keeps each file well below the format's 2 GB limit, even if every field has the maximum width.
_MAX_CELLS_PER_FILE = 1_000_000


class ShapefileSink(DataSource):
    """The ``shapefile`` sink. The first column is an [x, y] array and the rest are attributes.

    Options are ``encoding`` (the text encoding) and ``definition`` (the CRS definition).
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def writer(self, schema: StructType, overwrite: bool) -> "ShapefileWriter":
        return ShapefileWriter(self.options, schema, overwrite)


class ShapefileWriter(FileSetWriter):
    def __init__(self, options: Mapping[str, str], schema: StructType, overwrite: bool):
        super().__init__(options["path"], overwrite)
        self._schema = schema
        self._encoding = options.get("encoding", "UTF-8")
        self._definition = options.get("definition")

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping[str, bytes]]:
        return map(
            self._encode, in_chunks(batches, _MAX_CELLS_PER_FILE // len(self._schema))
        )

    def empty_part(self) -> Mapping[str, bytes]:
        return self._encode(to_arrow_schema(self._schema).empty_table())

    def _encode(self, table: pa.Table) -> Mapping[str, bytes]:
        files = encode_shapefile(
            table[0].to_pylist(), table.remove_column(0), self._encoding
        )
        return files | ({"prj": self._definition.encode()} if self._definition else {})


def write_shapefiles(
    points: DataFrame, folder: str, encoding: str = "UTF-8", plane: Albers | None = None
) -> None:
    """Write each partition as one or more Shapefiles, overwriting previous output in the folder.

    Points are projected to ``plane`` if given, or else written in WGS84 degrees without a ``.prj``
    file. Invalid coordinates produce a null shape. See ``encode_shapefile`` for attribute handling.
    """
    spark, (x, y) = points.sparkSession, (
        plane.project("lon", "lat") if plane else ("lon", "lat")
    )
    geometry_expr = f"if({has_valid_coordinates()}, array({x}, {y}), NULL) AS _geometry"
    writer = points.selectExpr(geometry_expr, "* EXCEPT (lon, lat)").write.mode(
        "overwrite"
    )
    options = {
        "encoding": encoding,
        **({"definition": plane.definition} if plane else {}),
    }
    writer.save(
        resolve_task_path(spark, folder),
        register_data_source(spark, ShapefileSink),
        **options,
    )
