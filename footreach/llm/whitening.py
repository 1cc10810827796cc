"""PCA whitening of embeddings with MLlib's ``BlockMatrix``.

Centred rows are packed into the blocks of a matrix X. The product X^T X is the scatter matrix,
whose eigenvectors are computed on the driver. A second product projects the rows onto them.

``BlockMatrix.multiply`` sends all blocks that contribute to one output partition to a single task.
For a plain tall-and-skinny matrix that would be every row. To avoid this, the blocks are hashed
across several block columns: the scatter matrix is computed as a grid of partial sums, and the
whitening matrix is replicated along a block diagonal. In both products, a task receives roughly
as many rows as one input partition holds.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footreach.functions.sql import quoted
from footreach.kernels.arrays import in_chunks
from footreach.llm.tasks import Batches
from footreach.llm.vectors import as_matrix, is_finite_vector, principal_axes
from footreach.operators.frames import aggregate
from footreach.sources.scratch import short_lived, stage, stage_result

BLOCK_ENTRIES = 1 << 18

# Ids pass through the projection losslessly as three doubles: null flag, high and low 32 bits.
_ID_COLUMNS = 3
_BLOCK_SCHEMA = StructType().add("number", "long").add("matrix", MatrixUDT())


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` of ``count`` vectors and their ``variances`` along the principal ``axes``.

    Axes are columns, sorted by descending variance. Variances within rounding error are set to 0.
    """

    count: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.variances.sum() or 1)

    def matrix(self, components: int | None = None) -> np.ndarray:
        """Return the whitening matrix for centred rows. Zero-variance components map to 0."""
        std_devs = np.sqrt(self.variances[:components])
        return self.axes[:, :components] / np.where(std_devs > 0, std_devs, np.inf)


def fit_whitening(embeddings: DataFrame, column: str = "embedding") -> WhiteningModel:
    """Fit a whitening model on all rows, using the population covariance.

    Null vectors and vectors with a null or non-finite element are skipped. Shorter vectors are
    zero-padded to the longest. Duplicate rows are all counted, and input with no valid elements
    gives a zero-dimensional model. Only ``column`` is read. The driver holds a few d x d matrices
    for d dimensions, and MLlib holds one index per block.
    """
    vectors = embeddings.selectExpr(f"{quoted(column)} AS vector").where(
        is_finite_vector("vector")
    )
    # Prepend a 1 so that the first total is the row count.
    totals = _entry_sums(vectors, "concat(array(1D), vector)")
    if len(totals) < 2:
        return WhiteningModel(
            int(totals.sum()), np.zeros(0), np.zeros(0), np.zeros((0, 0))
        )
    count = int(totals[0])
    mean = totals[1:] / totals[0]
    with short_lived(embeddings.sparkSession):
        blocks = _RowBlocks.of(vectors, mean)
        partial_sums = blocks.dealt(seed=0).transpose().multiply(blocks.dealt(seed=1))
        scatter = _entry_sums(_dense_blocks(partial_sums), "values").reshape(
            len(mean), -1
        )
    variances, axes = principal_axes(scatter / count)
    tolerance = len(mean) * np.finfo(float).eps
    noise_floor = tolerance * variances[0] + np.square(tolerance * mean).max()
    return WhiteningModel(
        count, mean, np.where(variances > noise_floor, variances, 0), axes
    )


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    components: int | None = None,
    column: str = "embedding",
    id_column: str = "vec_id",
) -> DataFrame:
    """Return the integer id and ``whitened`` vector of every row that ``fit_whitening`` would use.

    The vector holds the first ``components`` components, or all by default. Null ids, duplicate
    ids and duplicate rows are preserved, and empty input produces empty output. No other column
    is read or returned.
    """
    spark = embeddings.sparkSession
    quoted_id = quoted(id_column)
    rows = embeddings.selectExpr(
        f"bigint({quoted_id}) AS id", f"{quoted(column)} AS vector"
    )
    rows, weights = rows.where(is_finite_vector("vector")), model.matrix(components)
    dimensions, width = weights.shape
    if not width:
        return rows.selectExpr(
            f"id AS {quoted_id}", "CAST(array() AS array<double>) AS whitened"
        )
    augmented_weights = np.pad(weights, (0, _ID_COLUMNS))
    augmented_weights[dimensions:, width:] = np.eye(_ID_COLUMNS)

    def entry_expr(col_index: int | str) -> str:
        return f"values[{col_index} * numRows + row]"

    def project() -> DataFrame:
        blocks = _RowBlocks.of(rows, model.mean)
        product = _dense_blocks(
            blocks.dealt(seed=0).multiply(blocks.along_diagonal(augmented_weights))
        )
        id_expr = f"shiftleft(bigint({entry_expr(width + 1)}), 32) | bigint({entry_expr(width + 2)})"
        row_expr = f"""struct(
            if({entry_expr(width)} = 0, {id_expr}, NULL) AS {quoted_id},
            transform(sequence(0, {width - 1}), place -> {entry_expr("place")}) AS whitened)"""
        return product.selectExpr(
            f"inline(transform(sequence(0, numRows - 1), row -> {row_expr}))"
        )

    return stage_result(spark, project, "whitened")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Return the max absolute deviation of the first ``components``' covariance from identity."""
    rows = whitened.selectExpr(
        f"concat(array(1D), slice(whitened, 1, {components})) AS w"
    )
    moments = _entry_sums(rows, "flatten(transform(w, a -> transform(w, b -> a * b)))")
    if len(moments) < 2:
        return 0.0
    moments = moments.reshape(components + 1, -1) / moments[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(components)).max())


@dataclass(frozen=True)
class _RowBlocks:
    """Staged blocks of centred rows, each with a unique ``index`` less than ``limit``."""

    table: DataFrame
    width: int
    limit: int
    block_columns: int

    @classmethod
    def of(cls, rows: DataFrame, mean: np.ndarray) -> "_RowBlocks":
        """Pack each ``vector``, followed by its ``id`` if the rows have one, without a shuffle."""
        has_ids = "id" in rows.columns
        schema = to_arrow_schema(_BLOCK_SCHEMA)
        width = len(mean) + has_ids * _ID_COLUMNS
        height = _rows_per_block(width)

        def pack_blocks(batches: Batches) -> Batches:
            for block_number, chunk in enumerate(in_chunks(batches, height)):
                block = as_matrix(chunk["vector"], len(mean)) - mean
                if has_ids:
                    ids = chunk["id"].fill_null(0).to_numpy()
                    block = np.c_[
                        block, chunk["id"].is_null(), ids >> 32, ids & 0xFFFFFFFF
                    ]
                metadata = {
                    "type": 1,
                    "numRows": len(block),
                    "numCols": width,
                    "isTransposed": True,
                }
                row = {
                    "number": block_number,
                    "matrix": metadata | {"values": block.ravel()},
                }
                yield pa.RecordBatch.from_pylist([row], schema)

        packed = rows.mapInArrow(pack_blocks, _BLOCK_SCHEMA).selectExpr(
            "*", "spark_partition_id() part"
        )
        # Disable compression so that a file split's size reflects its memory use in a task.
        table = stage(packed, "row-blocks", compression="none")
        n_partitions, stride = table.selectExpr(
            "nvl(max(part), 0) + 1", "nvl(max(number), 0) + 1"
        ).first()
        table = table.selectExpr(f"part * {stride} + number AS index", "matrix")
        block_columns = math.ceil(math.sqrt(max(table.rdd.getNumPartitions(), 1)))
        return cls(table, width, n_partitions * stride, block_columns)

    def dealt(self, seed: int) -> BlockMatrix:
        """Return a matrix with one block per block row, assigned to a block column by hash."""
        coords_expr = (
            f"struct(index, pmod(xxhash64({seed}, index), {self.block_columns}))"
        )
        block_shape = _rows_per_block(self.width), self.width
        shape = self.limit * block_shape[0], self.block_columns * block_shape[1]
        # Build in the JVM: given an RDD, the constructor would send each value through Python twice.
        java_matrix = callMLlibFunc(
            "createBlockMatrix",
            self.table.selectExpr(coords_expr, "matrix"),
            *block_shape,
            *shape,
        )
        return BlockMatrix(java_matrix, *block_shape)

    def along_diagonal(self, weights: np.ndarray) -> BlockMatrix:
        """Return a block-diagonal matrix that applies ``weights`` to every block column."""
        block = DenseMatrix(*weights.shape, weights.ravel("F"))
        n_blocks = self.block_columns
        indices = self.table.sparkSession.sparkContext.range(
            n_blocks, numSlices=n_blocks
        )
        blocks = indices.map(lambda i: ((i, i), block))
        return BlockMatrix(
            blocks, *weights.shape, *(n_blocks * dim for dim in weights.shape)
        )


def _rows_per_block(width: int) -> int:
    return max(BLOCK_ENTRIES // width, 1)


def _dense_blocks(product: BlockMatrix) -> DataFrame:
    """Return each block's ``numRows`` and column-major ``values`` without leaving the JVM."""
    blocks = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model)
    matrices = blocks.select(F.unwrap_udt(blocks[1]).alias("matrix"))
    return matrices.select("matrix.numRows", "matrix.values")


def _entry_sums(rows: DataFrame, array_expr: str) -> np.ndarray:
    """Return the element-wise sum of an array of doubles over all rows."""
    entries = rows.selectExpr(f"posexplode({array_expr}) AS (place, entry)")
    sums = aggregate(entries, ["place"], "sum(entry) AS total").toArrow()
    return sums.sort_by("place")["total"].to_numpy()
