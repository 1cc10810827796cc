"""Test distributed whitening against an in-memory NumPy reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from footreach.llm import queries, whitening
from footreach.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import INVALID_VECTORS, clustered_vectors, embeddings


def assert_equal_up_to_sign(actual, expected):
    actual = np.array(actual)
    expected = np.array(expected)
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-7
    )


def reference_whitening(training, rows):
    """Return the whitened rows and component variances, using SVD to avoid a covariance matrix."""
    _, singular_values, axes = np.linalg.svd(
        training - training.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(training)
    return (rows - training.mean(axis=0)) @ axes.T / np.sqrt(variances), variances


def test_matches_reference_with_many_blocks_large_mean_and_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 100)
    matrix = clustered_vectors(400, 8) + 1e6
    matrix[1] = matrix[0]
    ids = [-(2**63), -(2**63), *range(-2, 394), 2**63 - 1, None]
    rows = [*zip(ids, matrix.tolist(), strict=True), *enumerate(INVALID_VECTORS)]
    df = embeddings(spark, rows, partitions=7)
    model = fit_whitening(df)
    result = whiten(df, model)
    actual = sorted(result.collect(), key=lambda row: (row.vec_id is None, row.vec_id))
    expected, variances = reference_whitening(matrix, matrix)
    assert [row.vec_id for row in actual] == ids
    assert_equal_up_to_sign([row.whitened for row in actual], expected)
    assert model.count == 400 and model.variances == pytest.approx(variances)
    assert identity_error(result, 8) < 1e-9


def test_block_matrix_products_avoid_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 10)
    df = spark.range(4000, numPartitions=8).selectExpr("array(1D) AS vector")
    blocks = whitening._RowBlocks.of(df, np.zeros(1))
    scatter = blocks.dealt(0).transpose().multiply(blocks.dealt(1))
    for product in (
        scatter,
        blocks.dealt(0).multiply(blocks.along_diagonal(np.ones((1, 1)))),
    ):
        partitions = product.blocks.glom().collect()
        loads = [
            sum(block.values.sum() for _, block in partition)
            for partition in partitions
        ]
        assert sum(loads) == 4000 and max(loads) < 4000 / 3


def test_pads_short_vectors_and_zeroes_components_without_variance(spark):
    df = embeddings(spark, [(1, []), (2, [2.0]), (3, [2.0, 0.0]), (4, [0.0, 0.0, 0.0])])
    model = fit_whitening(df)
    assert model.explained.tolist() == [1, 0, 0]
    actual = dict(whiten(df, model, components=2).collect())
    assert actual == {1: [-1, 0], 2: [1, 0], 3: [1, 0], 4: [-1, 0]}
    assert whiten(df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        (INVALID_VECTORS, []),
        ([[0.5], [0.501]], [(row, 1, 1, 0, 0.0, 0.0, 0.0) for row in (0, 1)]),
        (
            [[-1e12], [1e12]],
            [(0, 1, 2, None, -1.0, 1.0, 0.0), (1, 1, 2, None, 1.0, 1.0, 0.0)],
        ),
    ],
)
def test_query_on_degenerate_tables(spark, tmp_path, vectors, expected):
    embeddings(spark, list(enumerate(vectors))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())
    assert actual == [pytest.approx(row) for row in expected]


def test_query_deduplicates_vectors_before_fitting(spark, sample_folder, tmp_path):
    sample = pq.read_table(f"{sample_folder}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    vectors = sample + sample[:1] * 200
    embeddings(spark, list(enumerate(vectors))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.whitened_embeddings(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    table = result.toArrow()
    actual = {name: np.reshape(table[name], (-1, 4)) for name in table.column_names}

    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    training = np.unique(quantized, axis=0)
    expected, variances = reference_whitening(training, quantized)
    assert_equal_up_to_sign(actual["whitened"], expected[:, :4])
    assert (actual["n"] == len(sample)).all() and (
        actual["component"] == [1, 2, 3, 4]
    ).all()
    deviations = np.square(len(training) * quantized - training.sum(axis=0)).sum(
        axis=1, keepdims=True
    )
    assert (actual["deviation"] == deviations).all()
    assert actual["explained"][-1] == pytest.approx(variances[:4] / variances.sum())
    assert actual["identity_error"].max() < 1e-9
