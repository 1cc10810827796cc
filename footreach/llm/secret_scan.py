"""Detect and redact credentials, including those inside arbitrarily nested encodings.

The scan uses a worklist seeded with the input text. Each entry is scanned for secrets and then
decoded with every encoding detected in it. The decoded layers are added to the worklist until no
new ones appear. A secret in a nested layer is reported as its span in the original text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.llm.tasks import Batches, select_id_and_text
from footreach.llm.texts import small_batches
from footreach.llm.unwrapping import ALL_ESCAPE_KINDS, SpanMap, unwrap


class SecretRule(NamedTuple):
    """A regex rule that reports matches whose ``group`` has at least ``min_length`` characters.

    If ``evidence`` is set, that pattern must also occur shortly before the match.
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 0
    evidence: re.Pattern | None = None

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self.pattern.finditer(text):
            evidence_window = (
                max(match.start() - _EVIDENCE_WINDOW_CHARS, 0),
                match.start(),
            )
            has_evidence = self.evidence is None or self.evidence.search(
                text, *evidence_window
            )
            if has_evidence and len(match[self.group]) >= self.min_length:
                yield match.span()


_ASSIGNMENT_PATTERN = (
    r"""(?=[pstaPSTA])(?i:(password|passwd|secret|token|api_?key))"""
    r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    SecretRule(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII), group=2, min_length=6
    ),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile(r"[0-9a-f][0-9a-f]{23,}")),
)

_EVIDENCE_WINDOW_CHARS = 40
_CREDENTIAL_WORD = re.compile(
    r"(?ai)(?:key|token|secret|passw(?:or)?d|pwd|auth(?:orization)?|bearer|credential|session)s?"
    r"(?![a-z])"
)
# A bare hex string may be a checksum or a long number, so only redact it after a credential word.
REDACTION_RULES = tuple(
    rule._replace(evidence=_CREDENTIAL_WORD) if rule.kind == "hex" else rule
    for rule in RULES
)

# Finding kind for a span that cannot be decoded within the limits, such as a decompression bomb.
UNSCANNED = "unscanned"


@dataclass(frozen=True)
class Limits:
    """Resource limits for decoding one encoded span. The rest of the text is not affected.

    A compressed stream is scanned in overlapping chunks of ``chunk_bytes``. The total size of a
    span's decoded layers is capped at ``span_bytes`` plus ``expansion`` times its length, which
    exceeds deflate's maximum compression ratio. Use ``math.inf`` to disable the cap for sources
    trusted not to contain decompression bombs.
    """

    chunk_bytes: int = 8 << 20
    span_bytes: float = 32 << 20
    expansion: float = 1500


DEFAULT_LIMITS = Limits()

_FINDING_SCHEMA = (
    "struct<kind: string, start: long, end: long, encodings: array<string>>"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A span in code points (end exclusive) and its enclosing encodings, outermost first.

    Encodings decoded in the same step are joined with "+".
    """

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


class _Layer(NamedTuple):
    text: str | None
    encodings: tuple[str, ...] = ()
    span_maps: tuple[SpanMap, ...] = ()
    escapes: tuple[str, ...] = ALL_ESCAPE_KINDS

    def finding(self, kind: str, start: int, end: int) -> Finding:
        for span_map in reversed(self.span_maps):
            start, end = span_map(start, end)
        return Finding(kind, start, end, self.encodings)

    def secrets(self, rules: Sequence[SecretRule]) -> Iterator[Finding]:
        return (
            self.finding(rule.kind, *span)
            for rule in rules
            for span in rule.spans(self.text)
        )

    def inner_layers(self, max_bytes: int) -> Iterator["_Layer"]:
        decode_steps = unwrap(self.text, max_bytes, bool(self.encodings), self.escapes)
        for encoding, text, span_map, escapes in decode_steps:
            yield _Layer(
                text, (*self.encodings, encoding), (*self.span_maps, span_map), escapes
            )


def find_secrets(
    text: str, limits: Limits = DEFAULT_LIMITS, rules: Sequence[SecretRule] = RULES
) -> list[Finding]:
    """Return the findings in a text, deduplicated by kind and span and sorted by start, then kind.

    A layer with the same content and source span as an earlier one is skipped, which breaks cycles
    such as a self-containing archive. To bound memory and time without silently missing secrets,
    the following are reported as ``UNSCANNED``: a span that exceeds ``limits``, a large number of
    overlapping corrupt streams, and a nested stream that does not fit in one chunk.
    """
    findings_by_key: dict[tuple, Finding] = {}
    seen = set()
    kind_order = [*(rule.kind for rule in rules), UNSCANNED]

    def record_finding(finding: Finding) -> None:
        existing = findings_by_key.setdefault(finding[:3], finding)
        if len(finding.encodings) < len(existing.encodings):
            findings_by_key[finding[:3]] = finding

    def scan_layer(layer: _Layer) -> Iterator[_Layer]:
        for finding in layer.secrets(rules):
            record_finding(finding)
        return layer.inner_layers(limits.chunk_bytes)

    # Traverse depth-first with a stack of generators, so only one chain of layers is in memory.
    worklist = [scan_layer(_Layer(text))]
    outermost_span = ()
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
            continue
        content = layer.text or " "
        layer_span = layer.finding(UNSCANNED, 0, len(content))
        layer_key = layer_span[:3], xxhash.xxh3_128_digest(
            content.encode(errors="surrogatepass")
        )
        if len(worklist) == 1 and layer_span[:3] != outermost_span[:3]:
            outermost_span = layer_span
            budget = limits.span_bytes + limits.expansion * (
                layer_span.end - layer_span.start
            )
        budget -= limits.chunk_bytes if layer.text is None else len(content)
        if budget < 0:
            record_finding(outermost_span)
            del worklist[1:]
        elif layer.text is None:
            record_finding(layer_span)
        elif layer_key not in seen:
            seen.add(layer_key)
            worklist.append(scan_layer(layer))
    return sorted(
        findings_by_key.values(),
        key=lambda f: (f.start, kind_order.index(f.kind), f.end),
    )


def redact(
    text: str,
    placeholder: str = "[REDACTED]",
    limits: Limits = DEFAULT_LIMITS,
    rules: Sequence[SecretRule] = REDACTION_RULES,
) -> str:
    """Replace each finding with ``placeholder``, merging overlapping findings into one."""
    parts, position = [], 0
    for finding in find_secrets(text, limits, rules):
        if finding.start >= position:
            parts += [text[position : finding.start], placeholder]
        position = max(position, finding.end)
    return "".join([*parts, text[position:]])


def scan_secrets(
    docs: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Apply ``find_secrets`` to each ``text`` and return (``doc_id``, ``findings``).

    Runs in a single pass without a shuffle. Each input row produces one output row, even if its
    ``doc_id`` is null or duplicated; null and empty texts have no findings. Secret values are not
    returned. No other columns are read, and empty input produces empty output. Decoding a base64
    span takes about 50 times its size in memory.
    """

    def scan_partition(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            findings = [
                find_secrets(text, limits, rules) for text in batch["text"].to_pylist()
            ]
            yield batch.set_column(1, "findings", pa.array(findings, _FINDINGS_TYPE))

    return select_id_and_text(docs).mapInArrow(
        scan_partition, f"doc_id long, findings array<{_FINDING_SCHEMA}>"
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    limits: Limits = DEFAULT_LIMITS,
    rules: Sequence[SecretRule] = REDACTION_RULES,
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. Null text stays null."""

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        redacted_texts = [
            text and redact(text, placeholder, limits, rules) for text in raw_texts
        ]
        return pa.array(redacted_texts, pa.string())

    return docs.withColumn("text", redact_udf(F.col("text").cast("string")))
