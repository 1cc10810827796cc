"""Collocation mining with relational operators.

Frequent phrases are mined with SETM (Houtsma and Swami, 1995). The occurrences of phrases of each
length are materialized as a relation sorted by piece and position. Each iteration groups and counts
them, keeps the frequent groups with a semi join, and merge-joins adjacent positions to extend the
phrases by one word. Every subphrase of a frequent phrase is also frequent, so no phrase is missed
and all counts are exact. These steps are implemented in ``occurrences``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from footreach.functions.sql import literal
from footreach.llm import occurrences
from footreach.operators.frames import aggregate, top_rows, union_all
from footreach.session import create_session_with_settings
from footreach.sources.scratch import drop_staged, stage


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for selecting candidate phrases.

    A candidate has two to ``max_words`` words and occurs at least ``min_count`` times. It is
    dropped if a longer candidate containing it has at least ``absorbed_percent`` of its count.
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80
    per_language: int = 2000
    unknown_language: str = "und"


DEFAULT_RULES = PhraseRules()


def mine_collocations(docs: DataFrame, rules: PhraseRules = DEFAULT_RULES) -> DataFrame:
    """Return the top-scoring phrases per language from the ``text`` and ``lang`` columns.

    The output columns are ``lang``, ``rank``, ``phrase``, the phrase count ``a``, the counts ``l``
    and ``r`` of the two sides of its lowest-scoring split, the language's word count ``n``, and
    ``score``: the Dice coefficient of that split in millionths, rounded down. If splits tie, the
    first is used. Tied scores are ranked by descending count, then by the phrase's byte order.

    See ``frequent_phrases`` for tokenization and the handling of nulls and duplicates.
    """
    spark, (phrases, word_totals) = docs.sparkSession, _mine_frequent_phrases(
        docs, rules
    )
    scored = _select_weakest_split(
        _drop_subsumed_phrases(phrases, rules.absorbed_percent), phrases
    )
    # This threshold lets each task apply the top-N limit locally before the shuffle by language.
    limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(rules.per_language)
    }
    scored = stage(scored, "scores", create_session_with_settings(spark, limit_conf))
    ranked = top_rows(
        scored, ["lang"], "score DESC, a DESC, phrase", rules.per_language
    )
    columns = "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    return (
        stage(ranked, "collocations", spark)
        .join(word_totals, "lang")
        .selectExpr(*columns)
    )


def frequent_phrases(docs: DataFrame, rules: PhraseRules = DEFAULT_RULES) -> DataFrame:
    """Return (``lang``, ``phrase``, ``count``) for all frequent words and word n-grams.

    A-Z are lowercased. Phrases do not span a line break or any of ``.,;:!?``, and occurrences may
    overlap. Null text is treated as empty, a null language becomes ``unknown_language``, and
    duplicate rows are each counted. Only ``text`` and ``lang`` are read, and empty input returns no
    rows. Each text is processed whole, and tokenizing it takes about 30 times its size in memory.
    """
    return _mine_frequent_phrases(docs, rules)[0]


def _mine_frequent_phrases(
    docs: DataFrame, rules: PhraseRules
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent phrases and the total word count ``n`` per language."""
    lang_expr = f"coalesce(string(lang), {literal(rules.unknown_language)}) AS lang"
    relation = occurrences.word_occurrences(
        docs.selectExpr(lang_expr, "nvl(string(text), '') AS text")
    )
    word_counts = relation.selectExpr(
        "inline(arrays_zip(heads, counts)) AS (lang, count)"
    )
    word_totals = stage(
        aggregate(word_counts, ["lang"], "sum(count) AS n"), "languages"
    )
    levels = []
    for length in range(1, rules.max_words + 1):
        prev_relation = relation
        group_counts = occurrences.count_groups(relation, rules.min_count)
        levels.append(
            stage(
                _resolve_phrase_text(
                    group_counts.where("id IS NOT NULL"), *levels[-1:]
                ),
                "phrases",
            )
        )
        if length < rules.max_words:
            relation = occurrences.extend(relation, group_counts)
        drop_staged(prev_relation, group_counts)
    return union_all(levels).drop("id"), word_totals


def _resolve_phrase_text(
    groups: DataFrame, prev_level: DataFrame | None = None
) -> DataFrame:
    """Resolve ``lang`` and ``phrase`` for single words or groups keyed by ``prev_level`` ids."""
    if prev_level is None:
        return groups.selectExpr("id", "head AS lang", "tail AS phrase", "count")
    heads = prev_level.selectExpr("id AS head", "lang", "phrase")
    tails = prev_level.selectExpr(
        "id AS tail", "substring_index(phrase, ' ', -1) AS word"
    )
    joined = groups.join(heads, "head").join(tails, "tail")
    return joined.selectExpr(
        "id", "lang", "concat(phrase, ' ', word) AS phrase", "count"
    )


def _slice_phrase(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Return candidates not subsumed by a longer one, with their ``words`` and count ``a``."""
    candidates = phrases.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    subphrases = (
        candidates.where("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .selectExpr("lang", f"{_slice_phrase('start', 'length')} AS phrase", "a")
    )
    superphrase_counts = aggregate(subphrases, ["lang", "phrase"], "max(a) AS longer")
    joined = candidates.where("size(words) > 1").join(
        superphrase_counts, ["lang", "phrase"], "left"
    )
    return joined.where(
        f"longer IS NULL OR 100 * {_widen_count('longer')} < {percent} * {_widen_count('a')}"
    )


def _select_weakest_split(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    splits = candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
    for side, part_expr in (
        ("l", _slice_phrase("1", "k")),
        ("r", _slice_phrase("k + 1", "size(words)")),
    ):
        counts = phrases.selectExpr("lang", "phrase AS part", f"count AS {side}")
        splits = (
            splits.selectExpr("*", f"{part_expr} AS part")
            .join(counts, ["lang", "part"])
            .drop("part")
        )
    score_expr = f"2000000 * {_widen_count('a')} DIV ({_widen_count('l')} + r)"
    min_split_expr = f"min(struct({score_expr} AS score, k, l, r)) AS cut"
    return aggregate(splits, ["lang", "phrase", "a"], min_split_expr).select(
        "lang", "phrase", "a", "cut.*"
    )


def _widen_count(count_expr: str) -> str:
    """Return SQL that casts a count to decimal so that multiplying it does not overflow."""
    return f"CAST({count_expr} AS DECIMAL(20, 0))"
