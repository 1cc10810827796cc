"""Allow or block web pages by URL, applying explicit rules first and then weighted keywords."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.functions.sql import literal
from footreach.llm.tasks import Batches, cache_per_worker

# Terms that on their own identify adult, gambling, drug-selling or spam sites.
STRICT_TERMS = (
    "camgirl camgirls casino casinos cialis hentai keygen porn porno pornography sportsbook viagra "
    "warez xxx"
).split()

# Terms that legitimate sites also use, weighted by how strongly they indicate an unwanted site.
SOFT_TERMS = {
    **dict.fromkeys(
        "betting erotic escort escorts gambling nude nudes payday".split(), 1.5
    ),
    **dict.fromkeys(
        "adult bet bets jackpot pills poker roulette sex slots".split(), 1.25
    ),
    **dict.fromkeys(
        "crack dating loans lottery pharmacy replica torrent webcam".split(), 1.0
    ),
    **dict.fromkeys("bonus buy cash cheap free hot prize win".split(), 0.75),
}

_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")
_PUNYCODE = re.compile(r"\bxn--([a-z0-9-]{1,59})\b")
_HITS_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)
_SCHEMA = (
    "page_id long, host string, path string, rule string, verdict string,"
    " strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


class Rule(NamedTuple):
    """An allow or block ``verdict`` for a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds. A URL is blocked by any strict term, or by at least
    ``min_soft_terms`` distinct soft terms with a total weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = tuple(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


DEFAULT_VOCABULARY = Vocabulary()


class UrlClassifier:
    """Classifies a URL in time independent of the number of terms and of hosts with rules."""

    def __init__(self, rules: Sequence[Rule], vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._strict = {term.casefold() for term in vocabulary.strict}
        self._soft = {
            term.casefold(): weight for term, weight in vocabulary.soft.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._soft.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()
        self._rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self._rules.setdefault(rule.host.lower(), []).append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules), default=0
        )

    def __call__(self, url: str, host: str, path: str) -> tuple:
        """Return (rule, verdict, strict terms, soft terms, soft weight) for the URL."""
        terms = set(self.terms_in(url))
        strict_terms = sorted(terms & self._strict)
        soft_terms = sorted(terms - self._strict)
        weight = sum(self._soft[term] for term in soft_terms)
        if rule := self.rule_for(host, path):
            return rule.host + rule.path, rule.verdict, strict_terms, soft_terms, weight
        thresholds = self._vocabulary
        meets_thresholds = (
            len(soft_terms) >= thresholds.min_soft_terms
            and weight >= thresholds.min_soft_weight
        )
        return (
            None,
            "block" if strict_terms or meets_thresholds else "allow",
            strict_terms,
            soft_terms,
            weight,
        )

    def terms_in(self, url: str) -> Iterator[str]:
        """Yield matched terms with no adjacent letter, so that "essex" does not match "sex"."""
        text = _PUNYCODE.sub(_decode_punycode, unquote(url).casefold())
        for last_index, term in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            start = last_index + 1 - len(term)
            end = last_index + 1
            if not (
                text[max(start - 1, 0) : start].isalpha()
                or text[end : end + 1].isalpha()
            ):
                yield term

    def rule_for(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule, breaking ties by longer host, then block over allow."""
        labels = host.rsplit(".", self._most_labels)
        suffixes = (".".join(labels[start:]) for start in range(len(labels)))
        rules = (rule for suffix in suffixes for rule in self._rules.get(suffix, ()))
        return max(
            (rule for rule in rules if path.startswith(rule.path)),
            key=lambda rule: (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict == "block",
            ),
            default=None,
        )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and matched terms per ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. ``verdict`` comes from the matching rule,
    falling back to the vocabulary, which is matched against the whole URL in one Aho-Corasick pass
    after percent-decoding and Punycode decoding. A null URL is allowed.

    Runs in a single pass without a shuffle, so host skew has no effect. Rows with a null or
    duplicate ``page_id`` are each classified. Only ``page_id`` and ``url`` are read, and empty
    input produces empty output.
    """
    if invalid_rules := [
        rule for rule in rules if rule.verdict not in ("allow", "block")
    ]:
        raise ValueError(f"{invalid_rules[0]} is neither allow nor block")
    get_classifier = cache_per_worker(
        pages.sparkSession, partial(UrlClassifier, rules, vocabulary)
    )

    def classify_batches(batches: Batches) -> Batches:
        for batch in batches:
            url_columns = (batch[name].to_pylist() for name in ("url", "host", "path"))
            hits = pa.array(list(map(get_classifier(), *url_columns)), _HITS_TYPE)
            passthrough = batch.drop_columns("url")
            names = [*passthrough.column_names, *_HITS_TYPE.names]
            yield pa.record_batch([*passthrough.columns, *hits.flatten()], names)

    urls = pages.selectExpr(
        "bigint(page_id) AS page_id", "coalesce(string(url), '') AS url"
    )
    host, path = (f"regexp_extract(url, {_HOST_AND_PATH}, {group})" for group in (1, 2))
    lower_host = f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}') AS host"
    return urls.selectExpr("*", lower_host, f"{path} AS path").mapInArrow(
        classify_batches, _SCHEMA
    )


def _decode_punycode(label: re.Match) -> str:
    try:
        return label[1].encode().decode("punycode")
    except UnicodeError:
        return label[0]
