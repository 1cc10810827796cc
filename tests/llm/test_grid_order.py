"""Test the embedding similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from footreach.llm import grid_order
from footreach.llm.grid_order import (
    GridOrderConfig,
    IntervalJoin,
    embedding_components,
    orthants,
)
from tests.llm.corpus import (
    INVALID_VECTORS,
    clustered_vectors,
    embeddings,
    find_connected_components,
    sort_rows,
)
from tests.plans import scalable_plans_only


def plain_links(matrix, threshold=0.95):
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix @ matrix.T / np.outer(norms, norms)
    return (cosines >= threshold) & ~np.eye(len(matrix), dtype=bool)


def plain_components(matrix, threshold=0.95):
    adjacency = plain_links(matrix, threshold)
    labels = find_connected_components(np.argwhere(np.triu(adjacency)).tolist())
    degrees = enumerate(adjacency.sum(axis=1).tolist())
    return [
        (row, degree, labels.get(row, row), labels.get(row, row) == row)
        for row, degree in degrees
    ]


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (24, 0.95)])
def test_finds_all_edges_with_many_small_blocks(
    spark, monkeypatch, dimensions, threshold
):
    block_pair_counts = []
    original_close_blocks = grid_order.close_blocks

    def spy_close_blocks(*args):
        pairs_df = original_close_blocks(*args)
        block_pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(grid_order, "close_blocks", spy_close_blocks)
    matrix = clustered_vectors(600, dimensions)
    matrix = np.vstack([matrix, matrix[:1].repeat(300, axis=0)])
    config = GridOrderConfig(
        threshold, block_entries=15 * dimensions, leaf_vectors=4, wave_copies=12
    )
    with scalable_plans_only(spark):
        result_df = embedding_components(
            embeddings(spark, list(enumerate(matrix.tolist()))), config
        )
        assert sorted(result_df.collect()) == plain_components(matrix, threshold)
    # 40 blocks give 820 block pairs, most of which are pruned in low dimensions.
    assert block_pair_counts[0] < 820 / 3 or dimensions > 3


def test_recursion_prunes_distant_intervals():
    config = GridOrderConfig(0.999, leaf_vectors=8)
    matrix = clustered_vectors(2000, 3)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix = matrix[np.lexsort(np.floor(matrix / config.epsilon).T[::-1])]
    join = IntervalJoin(matrix, np.ones((2000, 1)), np.eye(3), config)
    actual = np.hstack(list(join.links((0, 2000), (0, 2000)))).T
    expected = np.argwhere(np.triu(plain_links(matrix, 0.999)))
    assert sorted(np.sort(actual).tolist()) == expected.tolist()
    assert join.compared < 2000**2 / 20


def sort_by_orthant(matrix, axes):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors[np.argsort(orthants(unit_vectors @ axes), kind="stable")]


@pytest.mark.parametrize("threshold", [-1, 0.3, 0.95, 0.999])
@pytest.mark.parametrize("dimensions", [1, 2, 6, 70])
def test_banding_finds_each_edge_exactly_once(monkeypatch, dimensions, threshold):
    monkeypatch.setattr(grid_order, "_BAND_VECTORS", 3)
    rng = np.random.default_rng(dimensions)
    axes = np.eye(dimensions)
    centres = rng.normal(size=(40, dimensions)).repeat(8, axis=0)
    noise = rng.normal(size=centres.shape) * rng.choice([0.02, 0.2], (len(centres), 1))
    matrix = sort_by_orthant(centres + noise, axes)
    join = IntervalJoin(
        matrix, np.ones((320, 1)), axes, GridOrderConfig(threshold, leaf_vectors=20)
    )
    actual = np.sort(np.hstack(list(join.links((0, 320), (0, 320)))).T)
    assert (
        sorted(actual.tolist())
        == np.argwhere(np.triu(plain_links(matrix, threshold))).tolist()
    )


def test_comparisons_grow_subquadratically_for_uniform_vectors():
    rng = np.random.default_rng(0)
    axes = np.eye(64)[:, :16]
    compared_fractions = []
    for count in (4_000, 40_000):
        matrix = sort_by_orthant(rng.normal(size=(count, 64)), axes)
        join = IntervalJoin(
            matrix, np.ones((count, 1)), axes, GridOrderConfig(leaf_vectors=1024)
        )
        assert not any(len(left) for left, _ in join.links((0, count), (0, count)))
        compared_fractions.append(join.compared / (count**2 / 2))
    assert compared_fractions[1] < 0.8 * min(compared_fractions[0], 1)


def test_prefilter_skips_most_dot_products_and_keeps_edges_at_threshold():
    rng = np.random.default_rng(0)
    base, orthogonal = rng.normal(size=(2, 1000, 64))
    # These vectors are zero outside the projection axes, so their upper bound equals their
    # cosine similarity up to rounding error.
    base[:50, 16:] = orthogonal[:50, 16:] = 0
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = 0.95 + np.tile([[1e-12], [-1e-12]], (500, 1))
    matrix = np.vstack([base, base * cosines + orthogonal * np.sqrt(1 - cosines**2)])
    config = GridOrderConfig(leaf_vectors=64)
    join = IntervalJoin(matrix, np.ones((2000, 1)), np.eye(64)[:, :16], config)
    actual = np.sort(np.hstack(list(join.links((0, 2000), (0, 2000)))).T)
    assert sorted(actual.tolist()) == [[row, 1000 + row] for row in range(0, 1000, 2)]
    assert join.multiplied < join.compared / 10


def test_edge_case_rows(spark):
    rows = [
        # Cosine similarity to vector 1 is exactly 0.95 for vector 2 and just below it for vector 3.
        (1, [20.0]),
        (2, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (3, [19.0, -5.0, -3.0, -2.0, -1.000001]),
        (4, [0.0, 1e300]),
        (5, [-0.0, 1e-300]),
        (None, [0.0, 2.0]),
        *[(6, [0.0, 0.0, -1.0])] * 2,
    ]
    invalid_rows = list(enumerate([*INVALID_VECTORS, [], [0.0], [0.0], None], start=10))
    actual = embedding_components(embeddings(spark, rows + invalid_rows)).collect()
    expected_valid = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 2, 4),
        (5, 2, 4),
        (None, 2, 4),
        *[(6, 1, 6)] * 2,
    ]
    expected = expected_valid + [(vec_id, 0, vec_id) for vec_id, _ in invalid_rows]
    assert sort_rows(actual) == sort_rows((*row, row[0] == row[2]) for row in expected)


def test_empty_table(spark):
    assert embedding_components(embeddings(spark, [])).count() == 0
