"""Test URL classification against hand-written cases and a regex reference. URLs are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footreach.llm import queries
from footreach.llm.url_filter import (
    DEFAULT_VOCABULARY,
    Rule,
    UrlClassifier,
    Vocabulary,
    judge_urls,
)
from tests.llm.corpus import sort_rows, with_clashes

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/casino", "", "", None, "block"),
    (
        "HTTP://WWW.Example.ORG/es/X?a#b",
        "www.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    ("http://Éxample.org/ES/", "Éxample.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://casino.example.org/", "casino.example.org", "/", "org/", "allow"),
    ("http://casino.example.org", "casino.example.org", "", None, "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("http://com/de/a\nb", "com", "/de/a\nb", "com/de/", "block"),
    ("http://a.test?u=http://example.com/de/", "a.test", "", None, "allow"),
    (
        "http://essex.test/alphabet/specialist",
        "essex.test",
        "/alphabet/specialist",
        None,
        "allow",
    ),
    ("http://a.test/poker/poker", "a.test", "/poker/poker", None, "allow"),
    ("http://a.test/free-cash", "a.test", "/free-cash", None, "allow"),
    ("http://a.test/free_Poker7", "a.test", "/free_Poker7", None, "block"),
    ("http://a.test/?q=%63asino", "a.test", "/", None, "block"),
    ("http://xn--casino-gva.test", "xn--casino-gva.test", "", None, "allow"),
    ("http://a.test?" + "y" * 500_000 + "&xxx", "a.test", "", None, "block"),
]


def reference_matching_terms(text, terms):
    return {
        term
        for term in terms
        if re.search(rf"(?<![a-z]){re.escape(term)}(?![a-z])", text)
    }


def test_classifies_urls_with_null_and_duplicate_ids(spark):
    cases = [(index % 5 or None, *case) for index, case in enumerate(CASES)] * 2
    pages = with_clashes(
        spark.createDataFrame([c[:2] for c in cases], "page_id long, url string")
    )
    actual = judge_urls(pages, queries.URL_RULES).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (c[0], *c[2:]) for c in cases
    )
    assert judge_urls(pages.limit(0)).count() == 0
    with pytest.raises(ValueError, match="neither"):
        judge_urls(pages, [Rule("deny", "test")])


@given(st.text("ab-1", max_size=20), st.sets(st.text("ab-", min_size=1, max_size=4)))
def test_matches_all_overlapping_terms(text, terms):
    classifier = UrlClassifier([], Vocabulary(strict=list(terms), soft={}))
    assert set(classifier.terms_in(text)) == reference_matching_terms(text, terms)


@pytest.mark.parametrize(
    ("path", "verdict"),
    [
        *(
            (path, "allow")
            for path in ("x/ads", "report-spam-ads", "farm/track", "sex-education")
        ),
        *(
            (path, "allow")
            for path in ("buy-cheap-tickets", "adult-learning", "pharmacy/hours")
        ),
        *(
            (path, "block")
            for path in ("buy-cheap-pills", "slots/bonus", "payday-loans", "warez")
        ),
    ],
)
def test_allows_benign_paths_and_blocks_spam_paths(path, verdict):
    classifier = UrlClassifier([], DEFAULT_VOCABULARY)
    assert classifier(f"https://a.test/{path}", "a.test", f"/{path}")[1] == verdict


def test_rule_tie_breaking():
    rules = [Rule("block", "test", "/ab"), Rule("allow", "a.test", "/")]
    assert (
        UrlClassifier(rules, DEFAULT_VOCABULARY).rule_for("b.a.test", "/ab") == rules[1]
    )
    rules.append(Rule("block", "a.test", "/"))
    assert (
        UrlClassifier(rules, DEFAULT_VOCABULARY).rule_for("a.test", "/ab") == rules[2]
    )


def test_query_matches_reference(spark, sample_folder, tmp_path):
    def build_expected_row(page):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        strict = DEFAULT_VOCABULARY.strict
        soft = DEFAULT_VOCABULARY.soft
        weights = [soft[term] for term in reference_matching_terms(page["url"], soft)]
        is_blocked = reference_matching_terms(page["url"], strict) or (
            len(weights) > 1 and sum(weights) >= 2
        )
        default = None, "block" if is_blocked else "allow"
        return (
            page["page_id"],
            host,
            path,
            *max(matching_rules, key=lambda r: len(r[0]), default=default),
        )

    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    pages += [{"page_id": -1, "url": "http://slots.test/bonus"}]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    actual = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert sorted(row[:5] for row in actual) == sorted(map(build_expected_row, pages))
    assert any(row.verdict == "block" and row.rule is None for row in actual)
