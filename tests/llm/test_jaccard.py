"""Test the Jaccard similarity join and signature trees against brute-force pairwise comparison."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footreach.llm import queries
from footreach.llm.jaccard import drop_near_duplicates, jaccard_components
from footreach.llm.shingle_sets import SimilarityConfig, fragments
from footreach.llm.signature_tree import SignatureForest
from footreach.llm.tasks import iter_groups
from footreach.llm.texts import Ragged
from footreach.llm.tiling import TILE_KEYS, Slicing
from tests.llm.corpus import (
    awkward_rows,
    documents,
    find_connected_components,
    generate_text,
    sort_rows,
    split_words,
)


def linked_pairs(sets, percent):
    def is_similar(a, b):
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]


def expected_components(rows, width, percent):
    """Return the expected (doc_id, n_shingles, component_id, n_links) for each row."""
    sets = []
    for _, text in rows:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, 1)) if words else []
        sets.append({" ".join(words[start : start + width]) for start in starts})
    pairs = linked_pairs(sets, percent)
    roots = find_connected_components(pairs)
    degrees = Counter(n for pair in pairs for n in pair)
    ids_by_root = {}
    for index, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids_by_root.setdefault(roots.get(index, index), []).append(doc_id)
    return [
        (
            doc_id,
            len(sets[n]),
            min(ids_by_root.get(roots.get(n, n), [None])),
            degrees[n],
        )
        for n, (doc_id, _) in enumerate(rows)
    ]


def forest_pairs(sets, bits, percent, offsets, tree_pairs):
    bitmaps = np.array(
        [[sum({1 << token % bits for token in tokens})] for tokens in sets], np.uint64
    )
    sizes = np.array([len(tokens) for tokens in sets])
    forest = SignatureForest(bitmaps, sizes, np.array(offsets), is_exact=bits == 64)
    batches = list(forest.similar_pairs(*np.array(tree_pairs).T, percent))
    return (
        sorted(pair for batch in batches for pair in zip(*batch, strict=True)),
        forest.visited_pairs,
    )


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2), st.integers(1, 100)
)
def test_forest_has_no_false_negatives_and_exact_bitmaps_have_no_false_positives(
    sets, percent
):
    layout = [0, len(sets) // 2, len(sets)], [(0, 0), (0, 1), (1, 1)]
    expected = linked_pairs(sets, percent)
    assert forest_pairs(sets, 64, percent, *layout)[0] == expected
    assert set(forest_pairs(sets, 5, percent, *layout)[0]) >= set(expected)


@pytest.mark.parametrize(
    "other", [set(range(10, 20)), set(range(40))], ids=["tokens", "size"]
)
def test_trees_that_cannot_match_are_pruned_at_their_roots(other):
    sets = [set(range(10))] * 256 + [other] * 256
    assert forest_pairs(sets, 64, 80, [0, 256, 512], [(0, 1)]) == ([], 1)


@given(st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers(0, 99))
def test_sets_at_similarity_threshold_share_a_fragment_key(
    overlap, percent, left_fraction, seed
):
    rng = np.random.default_rng(seed)
    n_different = overlap * 100 // percent - overlap
    hashes = rng.integers(0, 2**64, overlap + n_different, np.uint64)
    split = round(left_fraction * n_different)
    sets = Ragged.from_rows([hashes[: split + overlap], hashes[split:]], "u8").tally()[
        0
    ]
    weights = rng.integers(1, 9, 50)
    left_keys, right_keys = fragments(
        SimilarityConfig(1, percent, sketch_cells=50), weights, sets
    ).rows()
    assert set(left_keys) & set(right_keys)


def edited_rows():
    """Build near-duplicate clusters that straddle any threshold, plus texts sharing a passage."""
    rng = random.Random(5)
    passage = generate_text(999, 60)
    texts = []
    for cluster, length in enumerate([3, 8, 21, 36, 68, 70, 131, 135, 260, 515]):
        words = generate_text(50 + cluster, length).split()
        for _ in range(14):
            edited = list(words)
            for _ in range(rng.randint(0, 1 + length // 60)):
                position = rng.randrange(len(edited))
                edited[position : position + rng.randint(0, 1)] = [f"new{rng.random()}"]
            texts.append(" ".join(edited[: len(edited) - rng.randint(0, length // 10)]))
            words = edited if rng.random() < 0.3 else words
    texts += [f"{passage} {generate_text(200 + i, i)}" for i in range(40)]
    numbered_words = [f"w{i}" for i in range(24)]
    texts += [" ".join(numbered_words[:length]) for length in (19, 20, 23, 24)]
    return list(enumerate(rng.sample(texts, len(texts)), start=1000))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(5, 80, sketch_cells=3, slice_sets=4, slice_shingles=700),
        SimilarityConfig(2, 30, sketch_cells=1000, slice_sets=20),
    ],
    ids=["whole", "sliced", "loose"],
)
def test_join_is_exact_regardless_of_slicing(spark, similarity):
    rows = edited_rows() + awkward_rows()
    actual = jaccard_components(documents(spark, rows), similarity).collect()
    expected = expected_components(rows, similarity.width, similarity.percent)
    assert sort_rows(actual) == sort_rows(expected)
    assert len({row.n_links for row in actual}) > 5


def test_components_without_link_counts_are_exact_across_many_slices(spark):
    rows = edited_rows()
    similarity = SimilarityConfig(4, 85, sketch_cells=1000, slice_sets=2)
    actual = jaccard_components(
        documents(spark, rows), similarity, count_links=False
    ).collect()
    assert sorted(actual) == sorted(row[:3] for row in expected_components(rows, 4, 85))


def test_large_connected_group_avoids_comparing_all_slice_pairs(spark):
    sets_compared = spark.sparkContext.accumulator(0)

    def find_edges(batches):
        """Yield edges connecting all sets with ID >= 2, plus the edges (0, 1) and (1, 2)."""
        for tile in iter_groups(batches, TILE_KEYS):
            ids = set(tile["set_id"].to_pylist())
            sets_compared.add(len(ids))
            edges = [(max(ids), v) for v in ids - {0, 1}]
            edges += [edge for edge in ((0, 1), (1, 2)) if ids >= set(edge)]
            yield pa.record_batch(
                list(np.array(edges, int).reshape(-1, 2).T), ["u", "v"]
            )

    members = spark.range(4000).selectExpr(
        "0 size_class", "0L group", "id set_id", "9L size"
    )
    components = Slicing.of(members, 40, 10**6).components(members, find_edges)
    assert dict(components.collect()) == dict.fromkeys(range(4000), 0)
    assert sets_compared.value < 5 * 4000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    unique_rows = [
        (1, text),
        (4, generate_text(2)),
        (5, None),
        (6, None),
        (7, " "),
        (None, generate_text(3)),
        (4, "a b"),
    ]
    duplicate_rows = [
        (1, text),
        (2, text.upper()),
        (3, text + " and more"),
        (None, text),
        (5, None),
    ]
    actual = drop_near_duplicates(
        documents(spark, duplicate_rows + unique_rows)
    ).collect()
    assert sort_rows(actual) == sort_rows(documents(spark, unique_rows).collect())


def test_empty_table_and_invalid_threshold(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="percent"):
        replace(SimilarityConfig(), percent=0)


def test_query_matches_reference(spark, sample_folder, sample_rows):
    actual = queries.similar_documents(spark, sample_folder).collect()
    assert sorted(actual) == sorted(
        row[:3] for row in expected_components(sample_rows, 4, 85)
    )
