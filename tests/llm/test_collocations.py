"""Test phrase mining against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

from footreach.llm import occurrences
from footreach.llm.collocations import PhraseRules, frequent_phrases, mine_collocations
from tests.llm.corpus import ASCII_LOWERCASE_TABLE, awkward_rows, documents, sort_rows


def plain_counts(rows):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, 5):
                ngrams = zip(*(words[start:] for start in range(length)), strict=False)
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def plain_collocations(rows, rules):
    counts = plain_counts(rows)
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            ngram: count
            for (ngram_lang, ngram), count in counts.items()
            if ngram_lang == lang
        }
        total_words = sum(
            count for ngram, count in lang_counts.items() if len(ngram) == 1
        )
        candidates = {
            ngram: count
            for ngram, count in lang_counts.items()
            if len(ngram) > 1 and count >= rules.min_count
        }
        ranking = []
        for ngram, count in candidates.items():
            superphrase_counts = (
                n
                for other, n in candidates.items()
                if other != ngram and holds(other, ngram)
            )
            splits = [
                (lang_counts[ngram[:k]], lang_counts[ngram[k:]])
                for k in range(1, len(ngram))
            ]
            weakest_split = min(
                splits, key=lambda parts, count=count: 2_000_000 * count // sum(parts)
            )
            if 100 * max(superphrase_counts, default=0) < 80 * count:
                ranking.append(
                    (
                        -(2_000_000 * count // sum(weakest_split)),
                        -count,
                        " ".join(ngram).encode(),
                        weakest_split,
                    )
                )
        for rank, (score, count, phrase, weakest_split) in enumerate(
            sorted(ranking)[: rules.per_language], 1
        ):
            yield lang, rank, phrase.decode(), -count, *weakest_split, total_words, -score


def holds(phrase, ngram):
    return any(
        phrase[start : start + len(ngram)] == ngram for start in range(len(phrase))
    )


def generate_random_text(seed):
    rng = random.Random(seed)
    words = [
        "new york",
        "New\tYork  city",
        "of",
        "The",
        "É",
        "é",
        "a b",
        "Ａ",
        "🙂",
        "a b c d e",
    ]
    separators = [" "] * 20 + list(".,;:!?\n\x0b\x0c\r")
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))


def test_edge_case_rows_ties_and_per_language_limit(spark):
    rows = [(*row, "en") for row in awkward_rows()]
    languages = None, "und", "", "de"
    rows += [
        (seed % 50, generate_random_text(seed % 70), languages[seed % 4])
        for seed in range(90)
    ]
    rules = PhraseRules(min_count=4, per_language=60)
    actual = mine_collocations(documents(spark, rows), rules).collect()
    assert sort_rows(actual) == sort_rows(plain_collocations(rows, rules))
    assert max(row.rank for row in actual) == 60


def test_dropped_candidate_still_subsumes_shorter_phrase(spark):
    rows = [(1, "a b c d." * 64 + "a b c." * 16 + "a b." * 20, "en")]
    actual = mine_collocations(documents(spark, rows)).collect()
    assert actual == [("en", 1, "a b c d", 64, 100, 64, 344, 780_487)]


def test_counts_overlapping_ngrams_in_multi_megabyte_segment(spark):
    actual = frequent_phrases(documents(spark, [(1, "La " * 1_000_000)])).collect()
    assert sorted(actual) == [
        ("und", " ".join(["la"] * n), 1_000_001 - n) for n in range(1, 5)
    ]


def test_counts_are_independent_of_run_and_task_sizes(spark, monkeypatch):
    monkeypatch.setattr(occurrences, "RUN_BYTES", 1000)
    monkeypatch.setattr(occurrences, "TASK_GROUPS", 200)
    rows = [
        (seed, generate_random_text(seed) if seed % 9 else "...", "en")
        for seed in range(40)
    ]
    actual = frequent_phrases(
        documents(spark, rows), PhraseRules(min_count=3)
    ).collect()
    counts = plain_counts(rows).items()
    assert sorted(actual) == sorted(
        (lang, " ".join(ngram), n) for (lang, ngram), n in counts if n >= 3
    )


def test_empty_table(spark):
    assert mine_collocations(documents(spark, [])).count() == 0
