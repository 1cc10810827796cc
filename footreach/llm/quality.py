"""Filter out documents that are statistical outliers for their language and source.

No labels or per-statistic thresholds are needed. Each document becomes a feature vector of
transformed ratios, each cohort gets a robust estimate of location and covariance, and a document is
rejected if its Mahalanobis distance is too large. The estimate is valid as long as more than half
of a cohort's distinct texts are clean. Exact duplicates count once and near-duplicates are
downweighted; otherwise one heavily duplicated text would dominate the estimate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.functions.sql import double
from footreach.llm.robust_covariance import (
    QUANTIZATION_SCALE,
    chi_square_quantile,
    fit_mcd,
    combine_estimates,
    squared_mahalanobis_distance,
)
from footreach.llm.text_statistics import STATISTICS, text_statistics
from footreach.operators.frames import aggregate, join_lookup
from footreach.sources.scratch import stage, stage_result


def _arcsine_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the variance-stabilizing arcsine square root transform of a ratio."""
    return f"asin(sqrt({numerator} / greatest({denominator}, 1)))"


# Maps each feature expression to its minimum standard deviation within a cohort. The floors are
# higher for features that are usually zero in clean text but occasionally much larger.
FEATURES = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.06,
    _arcsine_ratio("n_symbols", "word_chars"): 0.04,
    _arcsine_ratio("n_punctuation", "word_chars"): 0.04,
    _arcsine_ratio("n_capitals", "word_chars"): 0.05,
    _arcsine_ratio("n_digits", "word_chars"): 0.12,
    _arcsine_ratio("n_dup_lines", "n_lines"): 0.2,
    _arcsine_ratio("n_repeat_words", "n_words"): 0.2,
}

_ORIGIN_EXPR = "struct(string(lang) AS lang, string(source) AS source) AS origin"
# Each text belongs to three cohorts: its (language, source) pair, its language, and the corpus.
_COHORTS_EXPR = (
    "array(xxhash64(to_json(origin)), xxhash64(0, to_json(struct(origin.lang))), 0L)"
)
_TEXT_HASH_EXPR = "xxhash64(string(text)) AS text_hash"
_FEATURE_VECTOR_EXPR = f"array({', '.join(f'rint({QUANTIZATION_SCALE} * {name}) / {QUANTIZATION_SCALE}' for name in FEATURES)}) AS vector"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    A document fails the base rules if it has too few words or too many repeated words. It is an
    outlier if the tail probability of its distance under a normal distribution is below ``tail``.

    Each (language, source) pair has its own estimate, which is shrunk towards the language estimate,
    itself shrunk towards the corpus estimate. A cohort of n distinct texts that pass the base rules
    gives its own estimate the weight ``1 / (1 + (even_cohort / n)^4)``. The curve is steep because
    a handful of samples is too few to detect outliers, while a few dozen is enough. Near-duplicates
    contribute to n by their sample weight.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 0.001
    even_cohort: float = 20

    @property
    def base_failed(self) -> str:
        too_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return f"(n_words < {self.min_words} OR {too_repetitive})"


DEFAULT_RULES = QualityRules()


def score_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Score the quality of each (``doc_id``, ``text``, ``lang``, ``source``) row.

    The result has ``doc_id``, the ``STATISTICS`` columns, ``base_failed``, ``distance`` and
    ``kept``. The distance is null only if no text with that language and source passes the base
    rules. Null and empty texts have no words, so they fail the base rules. A null language or source
    is treated as a regular value. Duplicate rows count once when fitting but are each scored. No
    other column is read, and empty input gives empty output. Computing a text's statistics takes
    about sixteen times its size in memory.
    """
    stats = stage(_counts(docs, ["bigint(doc_id) AS doc_id"]), "statistics")
    scored = _apply_quality_rules(stats, _fit_estimates(stats, rules), rules)
    return scored.select("doc_id", *STATISTICS, "base_failed", "distance", "kept")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their original columns.

    Text statistics are computed twice, which is cheaper than shuffling the texts to join on scores.
    """
    spark = docs.sparkSession
    estimates = stage_result(
        spark,
        lambda: _fit_estimates(stage(_counts(docs, []), "statistics"), rules),
        "estimates",
    )
    scored = _apply_quality_rules(
        _counts(docs, ["struct(*) AS document"]), estimates, rules
    )
    return scored.where("kept").select("document.*")


def _counts(docs: DataFrame, passthrough_exprs: Sequence[str]) -> DataFrame:
    # Wrap the statistics in a generator so Spark does not recompute them for each downstream filter.
    stats_col = F.inline(F.array(text_statistics(F.col("text"))))
    return docs.select(
        *map(F.expr, [*passthrough_exprs, _ORIGIN_EXPR, _TEXT_HASH_EXPR]), stats_col
    )


def _fit_estimates(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a robust estimate (``origin``, ``centre``, ``whitening``) per language and source."""

    def fit() -> DataFrame:
        valid_df = _weight_samples(stats.where(f"NOT {rules.base_failed}"))
        valid_df = stage(
            valid_df.selectExpr("*", f"{_COHORTS_EXPR} AS cohorts"), "vectors"
        )
        samples = valid_df.selectExpr("explode(cohorts) AS cohort", "vector", "weight")
        sizes = aggregate(
            samples,
            ["cohort"],
            f"sum(ceil({QUANTIZATION_SCALE} * weight)) / {QUANTIZATION_SCALE} AS size",
        )
        estimates = fit_mcd(samples, list(FEATURES.values()), "weight").join(
            sizes, "cohort"
        )
        return _shrink_estimates(
            valid_df.select("origin").distinct(), estimates, rules.even_cohort
        )

    return stage_result(stats.sparkSession, fit, "estimates")


def _weight_samples(stats: DataFrame) -> DataFrame:
    """Return (``origin``, ``vector``, ``weight``) for each distinct text per language and source.

    The weight is the inverse size of the text's largest near-duplicate group within its origin.
    """
    texts = stats.selectExpr(
        "xxhash64(text_hash, to_json(origin)) AS text_id",
        "transform(families, key -> xxhash64(key, origin)) AS families",
        "origin",
        _FEATURE_VECTOR_EXPR,
    )
    texts = stage(texts.distinct(), "texts")
    memberships = texts.selectExpr("text_id", "explode(families) AS family")
    group_sizes = aggregate(memberships, ["family"], "count(*) AS size").where(
        "size > 1"
    )
    max_sizes = aggregate(
        join_lookup(memberships, group_sizes, ["family"], "inner"),
        ["text_id"],
        "max(size) AS size",
    )
    return texts.join(max_sizes, "text_id", "left").selectExpr(
        "origin", "vector", "1 / coalesce(size, 1) AS weight"
    )


def _shrink_estimates(
    origins: DataFrame, estimates: DataFrame, half_weight_size: float
) -> DataFrame:
    """Shrink each ``origin``'s estimate towards the language-level and corpus-level estimates."""
    levels = origins.selectExpr(
        "origin", f"posexplode({_COHORTS_EXPR}) AS (level, cohort)"
    )
    cohort_weight_expr = f"1 / (1 + pow({double(half_weight_size)} / size, 4)) AS trust"
    levels_expr = f"sort_array(collect_list(struct(level, {cohort_weight_expr}, centre, whitening))) AS levels"
    origin_weight = "levels[0].trust"
    lang_weight = "levels[1].trust"
    weights_expr = f"array({origin_weight}, (1 - {origin_weight}) * {lang_weight}, (1 - {origin_weight}) * (1 - {lang_weight}))"
    components_expr = f"zip_with(levels, {weights_expr}, (one, s) -> struct(s AS share, one.centre, one.whitening))"
    grouped = aggregate(
        join_lookup(levels, estimates, ["cohort"]), ["origin"], levels_expr
    )
    return grouped.withColumn(
        "mixed", combine_estimates(F.expr(components_expr))
    ).select("origin", "mixed.*")


def _apply_quality_rules(
    stats: DataFrame, estimates: DataFrame, rules: QualityRules
) -> DataFrame:
    max_distance = chi_square_quantile(1 - rules.tail, len(FEATURES)) ** 0.5
    joined = stats.selectExpr("*", _FEATURE_VECTOR_EXPR).join(
        estimates, "origin", "left"
    )
    return joined.selectExpr(
        "*",
        f"{rules.base_failed} AS base_failed",
        f"sqrt({squared_mahalanobis_distance(len(FEATURES))}) AS distance",
    ).selectExpr("*", f"NOT base_failed AND distance <= {double(max_distance)} AS kept")
