"""Test text statistics, MCD estimates and quality filtering against reference implementations."""

import re
from collections import Counter
from functools import cache
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footreach.llm import queries
from footreach.llm.quality import (
    FEATURES,
    QualityRules,
    score_quality,
    filter_by_quality,
)
from footreach.llm.robust_covariance import chi_square_cdf, chi_square_quantile, fit_mcd
from footreach.llm.text_statistics import compute_batch_statistics
from tests.llm.corpus import (
    awkward_rows,
    documents,
    generate_text,
    sort_rows,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@given(
    st.lists(st.none() | st.text("aaA#é🙂\x00   \n\n\r\x1c", max_size=60), min_size=1)
)
def test_text_statistics_match_reference(texts):
    actual = compute_batch_statistics(
        pa.array(["cut off", *texts], pa.string())[1:]
    ).to_pylist()
    assert [tuple(row.values())[:5] for row in actual] == list(map(plain_counts, texts))


def test_chi_square_matches_published_tables():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def reference_mcd(vectors, std_floors=(0, 0, 0)):
    """Fit the minimum covariance determinant (MCD) with sort-based C-steps, then reweight."""
    dimensions = len(std_floors)

    def estimate(subset, fraction):
        correction = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dimensions), dimensions + 2
        )
        centre = subset.mean(axis=0)
        covariance = correction * np.cov(subset.T, bias=True) + np.diag(
            np.square(std_floors)
        )
        offsets = vectors - centre
        return (
            centre,
            covariance,
            (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1),
        )

    distances = np.square(vectors - np.median(vectors, axis=0)).sum(axis=1)
    for _ in range(20):
        support = np.argsort(distances)[: (len(vectors) + dimensions + 1) // 2]
        *_, distances = estimate(vectors[support], 0.5)
    return estimate(
        vectors[distances <= chi_square_quantile(0.975, dimensions)], 0.975
    )[:2]


def reference_feature_vector(text):
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = plain_counts(text)
    char_counts = [
        sum(map(text.count, charset))
        for charset in (punctuation, ascii_uppercase, digits)
    ]
    n_lines = len(text.split("\n"))
    ratios = [
        *np.divide([n_symbols, *char_counts], n_chars),
        n_dup_lines / n_lines,
        n_repeat_words / n_words,
    ]
    return [np.log(n_chars / n_words), *np.arcsin(np.sqrt(ratios))]


def plain_distances(rows):
    """Yield the Mahalanobis distance of each (doc_id, text, lang, source) row.

    The texts must be distinct and pass the base rules.
    """
    vectors = np.array([reference_feature_vector(row[1]) for row in rows])

    @cache
    def estimate_with_shrinkage(*cohort):
        samples = vectors[[row[2 : 2 + len(cohort)] == cohort for row in rows]]
        centre, covariance = reference_mcd(samples, list(FEATURES.values()))
        if not cohort:
            return centre, covariance
        weight, (parent_centre, parent_cov) = 1 / (
            1 + (20 / len(samples)) ** 4
        ), estimate_with_shrinkage(*cohort[:-1])
        delta = centre - parent_centre
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return (
            parent_centre + weight * delta,
            weight * covariance + (1 - weight) * parent_cov + between_cov,
        )

    for row, vector in zip(rows, vectors, strict=True):
        centre, covariance = estimate_with_shrinkage(*row[2:])
        yield np.sqrt((vector - centre) @ np.linalg.solve(covariance, vector - centre))


def test_scores_match_reference_across_cohort_sizes(spark):
    rows, outlier_ids = [], []
    for index, size in enumerate([1, 2, 8, 15, 25, 49, 50, 120]):
        cohort = ("en", f"source {size}") if index % 2 == 0 else (f"lang {size}", None)
        # The low-quality text is synthetic test data.
        outlier_ids.append(len(rows))
        rows.append((len(rows), generate_text(len(rows)).replace(" ", "### "), *cohort))
        rows += [
            (i, generate_text(i), *cohort)
            for i in range(len(rows), len(rows) + size - 1)
        ]
    actual = sorted(score_quality(documents(spark, rows)).collect())
    expected = list(plain_distances(rows))
    assert [row.distance for row in actual] == pytest.approx(
        expected, rel=0.05, abs=0.1
    )
    assert [row.kept for row in actual] == [
        distance**2 <= 24.322 for distance in expected
    ]
    assert [row.doc_id for row in actual if not row.kept] == outlier_ids


def test_mcd_is_robust_to_40_percent_outliers_per_cohort(spark):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    cohorts = {}
    for cohort, centre in enumerate([0, 50]):
        inliers = rng.multivariate_normal([centre] * 3, true_covariance, 3000)
        # These outliers look typical in each feature and are only detectable by their correlation.
        outliers = rng.normal(centre, [0.5, 0.5, 5], (2000, 3))
        outliers += rng.choice([-1, 1], (2000, 1)) * [2.5, -2.5, 0]
        cohorts[cohort] = np.round(np.vstack([inliers, outliers]) * 1024) / 1024
    rows = [
        (cohort, row) for cohort, vectors in cohorts.items() for row in vectors.tolist()
    ]
    samples = spark.createDataFrame(rows, "cohort long, vector array<double>")
    estimates = fit_mcd(samples, [1e-3] * 3).collect()
    assert len(estimates) == 2
    for cohort, centre, whitening in estimates:
        whitening = np.reshape(whitening, (3, 3))
        covariance = np.linalg.inv(whitening.T @ whitening)
        expected_centre, expected_covariance = reference_mcd(cohorts[cohort])
        assert centre == pytest.approx(expected_centre, abs=0.02)
        assert covariance == pytest.approx(expected_covariance, abs=0.05)
        assert covariance == pytest.approx(true_covariance, rel=0.15, abs=0.15)


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    vectors = (
        np.round(np.random.default_rng(2).normal(size=(300, 2)) * 1024) / 1024
    ).tolist()
    weighted = [(0, vector, 1 + i % 3) for i, vector in enumerate(vectors)]
    repeated = [(1, vector, 1) for _, vector, weight in weighted for _ in range(weight)]
    schema = "cohort long, vector array<double>, times int"
    samples = spark.createDataFrame(weighted + repeated, schema)
    first, second = fit_mcd(samples, [1e-3] * 2, "times").collect()
    assert first.centre + first.whitening == pytest.approx(
        second.centre + second.whitening
    )


def test_each_source_is_scored_against_its_own_distribution(spark):
    # The low-quality texts are synthetic test data. Uppercase is typical of only one source.
    rows = [(i, generate_text(i), "en", "plain") for i in range(150)]
    rows += [(i, generate_text(i).upper(), "en", "loud") for i in range(150, 210)]
    rows += [
        (210, generate_text(210), "en", "tiny"),
        (211, generate_text(211), "xx", "tiny"),
    ]
    bad_rows = [
        (300, generate_text(300).upper(), "en", "plain"),
        (301, generate_text(301).replace(" ", " | "), "en", "plain"),
        (302, generate_text(302), "en", "loud"),
        (303, generate_text(303).replace(" ", "### "), "en", "tiny"),
        (304, generate_text(304, 49), "en", "plain"),
        (305, generate_text(305).replace(" ", "### "), "yy", "tiny"),
    ]
    docs = documents(spark, rows + bad_rows)
    scores = score_quality(docs).collect()
    assert sorted(row.doc_id for row in scores if not row.kept) == [
        row[0] for row in bad_rows
    ]
    assert None not in [row.distance for row in scores]
    reordered_scores = score_quality(
        documents(spark, (rows + bad_rows)[::-1], 7)
    ).collect()
    assert sort_rows(reordered_scores) == sort_rows(scores)
    assert sort_rows(filter_by_quality(docs).collect()) == sort_rows(
        documents(spark, rows).collect()
    )


def test_exact_duplicates_do_not_skew_source_baseline(spark):
    # The low-quality text is synthetic test data.
    good_rows = [(i, generate_text(i), "en", "crawl") for i in range(100)]
    bad_text = generate_text(100).upper().replace(" ", "$$ ")
    duplicates = [(i, bad_text, "en", "crawl") for i in range(100, 400)]
    actual = filter_by_quality(documents(spark, good_rows + duplicates)).collect()
    assert sorted(row.doc_id for row in actual) == list(range(100))


def near_copies(text, count):
    """Yield ``count`` distinct variants of ``text``, each with one word replaced."""
    words = text.split(" ")
    for i in range(count):
        position = i % len(words)
        yield " ".join([*words[:position], f"W{i}", *words[position + 1 :]])


def test_family_keys_collide_for_near_duplicates_but_rarely_for_shared_passages():
    def compute_collision_rate(texts):
        family_keys = compute_batch_statistics(pa.array(texts))["families"].to_pylist()
        key_counts = Counter(key for keys in family_keys for key in keys)
        return np.mean([max(map(key_counts.get, keys)) > 1 for keys in family_keys])

    assert compute_collision_rate(list(near_copies(generate_text(0, 150), 500))) > 0.98
    assert compute_collision_rate([generate_text(i, 150) for i in range(500)]) == 0
    assert (
        compute_collision_rate(
            [f"{generate_text(i, 150)} {generate_text(500, 50)}" for i in range(500)]
        )
        < 0.1
    )


def test_near_duplicates_do_not_skew_source_baseline(spark):
    # The low-quality texts are synthetic test data.
    good_rows = [(i, generate_text(i), "en", "crawl") for i in range(100)]
    bad_texts = near_copies(generate_text(100).upper().replace(" ", "$$ "), 1000)
    duplicates = [(i, text, "en", "crawl") for i, text in enumerate(bad_texts, 100)]
    actual = filter_by_quality(documents(spark, good_rows + duplicates)).collect()
    assert sorted(row.doc_id for row in actual) == list(range(100))


def test_edge_case_rows_and_all_duplicate_cohort(spark):
    rows = awkward_rows() + [(700, generate_text(7), "en", "copies")] * 9
    actual = score_quality(
        documents(spark, rows), QualityRules(even_cohort=5)
    ).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        (row[0], *plain_counts(row[1])) for row in rows
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed)


def test_empty_table(spark):
    assert score_quality(documents(spark, [])).count() == 0


def test_query_agrees_with_held_out_labels(spark, sample_folder, sample_rows):
    scores_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_folder).collect()
    }
    assert [scores_by_id[doc_id][1:6] for doc_id, _ in sample_rows] == [
        plain_counts(text) for _, text in sample_rows
    ]
    labels = spark.read.parquet(f"{sample_folder}/labels.parquet").collect()
    labelled = [(row.quality, scores_by_id[row.doc_id]) for row in labels]
    assert (
        np.mean(
            [row.kept for is_good, row in labelled if is_good and not row.base_failed]
        )
        > 0.99
    )
    assert np.mean([row.kept for is_good, row in labelled if not is_good]) < 0.1
