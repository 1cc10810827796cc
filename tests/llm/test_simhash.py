"""Test SimHash fingerprints against a per-bit reference and block tables against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footreach.llm import simhash
from tests.llm.corpus import (
    awkward_rows,
    documents,
    find_connected_components,
    generate_text,
    sort_rows,
    split_words,
)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprints(*texts):
    return simhash.compute_fingerprints(pa.array(texts, pa.string())).tolist()


def test_each_bit_is_the_sign_of_its_weighted_sum():
    texts = [text for _, text in awkward_rows()]
    for text, actual in zip(texts, fingerprints(*texts), strict=True):
        terms, weights = simhash.weighted_terms(pa.array([text], pa.string()))
        assert len(weights) == len(set(split_words(text, lower=True)))
        weighted_terms = list(zip(terms.values.tolist(), weights.tolist(), strict=True))
        sums = [
            sum(w if term >> bit & 1 else -w for term, w in weighted_terms)
            for bit in range(64)
        ]
        assert actual % 2**64 == sum(1 << bit for bit in range(64) if sums[bit] > 0)
    _, weights = simhash.weighted_terms(pa.array(["of Of OF of a extraordinarily"]))
    assert sorted(weights) == [1, 2 * 3, 7]


def test_hamming_distance_grows_with_fraction_of_text_replaced():
    def mean_distance(n_replaced):
        texts = [
            (generate_text(seed, 400).split(), generate_text(~seed * 7, 400).split())
            for seed in range(1, 60)
        ]
        pairs = [
            (" ".join(old), " ".join(old[n_replaced:] + new[:n_replaced]))
            for old, new in texts
        ]
        return np.mean([distance(*fingerprints(*pair)) for pair in pairs])

    assert mean_distance(0) == 0
    assert mean_distance(4) < 4 < 15 < mean_distance(200) < 23 < mean_distance(400)


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(0, 1024), (3, 1024), (3, 40), (5, 1024)]
)
def test_block_tables_find_all_pairs_regardless_of_bucket_splits(
    spark, radius, bucket_rows
):
    rng = random.Random(radius)
    values = []
    for bits, count in [(range(64), 150), (range(64), 150), (range(50, 64), 300)]:
        centre = rng.getrandbits(64)
        flips = (rng.sample(bits, rng.randint(0, 5)) for _ in range(count))
        values += [
            (centre ^ sum(1 << bit for bit in flipped)) - 2**63 for flipped in flips
        ]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint long"
    )
    pairs = [
        pair
        for pair in combinations(sorted(set(values)), 2)
        if distance(*pair) <= radius
    ]

    actual = simhash.hamming_pairs(df, radius, bucket_rows).collect()
    assert sorted(actual) == [(*pair, distance(*pair)) for pair in pairs]
    components = simhash.hamming_classes(df, radius, bucket_rows).collect()
    assert dict(components) == find_connected_components(pairs)


def test_no_bucket_exceeds_row_limit(spark):
    tables = simhash._block_tables(spark.range(2000).toDF("fingerprint"), 1, 50)
    assert tables.groupBy("bucket").count().agg({"count": "max"}).first()[0] <= 50


def test_groups_edge_case_rows(spark):
    rows = [
        *awkward_rows(),
        (900, generate_text(9, 3000)),
        (901, generate_text(9, 3000).upper() + " more"),
    ]
    hashes = fingerprints(*(text for _, text in rows))
    similar_pairs = [(a, b) for a in hashes for b in hashes if distance(a, b) <= 3]
    roots = find_connected_components(similar_pairs)

    def expected_group_id(fingerprint):
        ids = (
            row[0]
            for row, other in zip(rows, hashes)
            if roots[other] == roots[fingerprint]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    actual = simhash.fingerprint_groups(documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        (r[0], h, expected_group_id(h)) for r, h in zip(rows, hashes)
    )
    assert [row.group_id for row in actual if row.doc_id == 901] == [900]
    assert simhash.fingerprint_groups(documents(spark, [])).count() == 0
