"""Test secret scanning. All credentials and corrupted payloads are synthetic test data."""

import base64
import bz2
import gzip
import io
import json
import lzma
import random
import re
import zipfile
import zlib
from hashlib import sha256
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from footreach.llm import queries, secret_scan
from footreach.llm.secret_scan import (
    Limits,
    find_secrets,
    redact,
    redact_secrets,
    scan_secrets,
)
from footreach.llm.unwrapping import DecodedLayer
from tests.llm.corpus import awkward_rows, documents, generate_text, sort_rows

FAKE_PASSWORD_ASSIGNMENT = "password=not-a-real-one"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0TEST0KEY0"


def encode_base64(data):
    return base64.b64encode(data).decode()


def zip_text(text):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("notes.txt", generate_text(0))
        archive.writestr("settings.env", text)
    return buffer.getvalue()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escape": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "html": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "wide": lambda text: text.translate(
        {codepoint: codepoint + 0xFEE0 for codepoint in range(33, 127)}
    ),
    "base64": lambda text: encode_base64(text.encode()),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "wrapped": lambda text: base64.encodebytes(text.encode()).decode().strip(),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode())),
    "zlib": lambda text: encode_base64(zlib.compress(text.encode())),
    "deflate": lambda text: encode_base64(zlib.compress(text.encode(), wbits=-15)),
    "utf-16": lambda text: encode_base64(
        text.encode("utf-16-le" if text.isascii() else "utf-8")
    ),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
    "zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
    "url-gzip": lambda text: quote(gzip.compress(text.encode(), mtime=0)),
}


def plain_spans(text):
    """Return plaintext secret spans by matching regexes, then filtering on minimum length."""
    assignment_pattern = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    )
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "AKIA",
    "0123456789ab",
    "ABCDEFGH",
    "%41",
    "\\ud800",
    "é",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, *"=:\"' \\\n&#;%\u200b"]), max_size=25
    ).map("".join)
)
def test_plaintext_findings_match_reference(text):
    findings = find_secrets(text)
    assert [
        finding[:3] for finding in findings if not finding.encodings
    ] == plain_spans(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(encodings):
    encoded = FAKE_PASSWORD_ASSIGNMENT
    for name in encodings:
        encoded = ENCODERS[name](encoded)
    assert redact(f"Déjà 🙂 vu ({encoded}) again") == "Déjà 🙂 vu ([REDACTED]) again"


def test_spans_cover_only_the_encoded_secret():
    assert find_secrets("see a%20b?token%3Dabc%2Fdef&x=1") == [
        ("assign", 10, 27, ("url",))
    ]
    assert redact("AKIA\u200b" + FAKE_ACCESS_KEY[4:] + " ok") == "[REDACTED] ok"
    assert redact(json.dumps('{"secret": "made-up"}')) == r'"{\"[REDACTED]\"}"'
    encoded = encode_base64(f"ééé is {FAKE_ACCESS_KEY} and some more".encode())
    assert find_secrets(f"x {encoded}") == [("access", 2 + 13, 2 + 40, ("base64",))]


@pytest.mark.parametrize("prefix", ["", "a/", "ab/", "abcd/"])
def test_redacts_every_base64_occurrence_at_any_alignment(prefix):
    encoded = prefix + encode_base64(FAKE_ACCESS_KEY.encode())
    assert redact(f"{encoded} {encoded}") == f"{prefix}[REDACTED] {prefix}[REDACTED]"


def test_decoding_depth_is_unlimited():
    text = "token%" + "25" * 300 + "3Dmade-up"
    assignments = [
        finding for finding in find_secrets(text) if finding.kind == "assign"
    ]
    assert assignments == [("assign", 0, len(text), ("url",) * 301)]


def test_decodes_form_encoded_spaces_and_big_endian_utf16():
    assert redact(f"?q={quote_plus('token = made-up')}&a=b+c") == "?q=[REDACTED]&a=b+c"
    (finding,) = find_secrets(
        encode_base64(f"key {FAKE_ACCESS_KEY}".encode("utf-16-be"))
    )
    assert (finding.kind, finding.encodings) == ("access", ("base64", "utf-16"))


def test_reports_only_the_zip_entry_containing_a_secret():
    archive = zip_text(f"{generate_text(1)} {FAKE_PASSWORD_ASSIGNMENT}")
    (finding,) = find_secrets(encode_base64(archive))
    assert finding.encodings == ("base64", "zip")
    assert finding.start == archive.rindex(b"PK\x03\x04") * 4 // 3
    assert not find_secrets(redact(encode_base64(archive)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([None] * 12 + ["url", "escape", "html", "wide"]), min_size=19
    )
)
def test_redacts_multiword_secret_with_mixed_escapes(encodings):
    encoding_char_pairs = zip(encodings, "token  =  'made-up1")
    encoded = "".join(
        ENCODERS[name](char) if name else char for name, char in encoding_char_pairs
    )
    assert (
        redact(f"a%20b c d e f g {encoded} h i j") == "a%20b c d e f g [REDACTED] h i j"
    )


def test_accidental_backslash_escape_does_not_hide_url_encoded_secret():
    assert find_secrets(r"C:\token%253Dmade-up") == [("assign", 3, 20, ("url", "url"))]


def test_deeply_nested_mixed_escapes_stay_within_budget_without_false_positives():
    escapes = ["a%" + "25" * 9 + "20z", "\\" * 512 + "n", "&" + "amp;" * 9, "\u00a0"]
    text = " ".join([generate_text(1, 20_000), *escapes, generate_text(2, 20_000)])
    assert find_secrets(text, Limits(10_000, 100_000, expansion=1)) == []


def test_overlapping_unterminated_streams_are_reported_as_unscanned():
    # Each gzip header declares a file name that is never terminated.
    text = encode_base64(b"\x1f\x8b\x08\x08" * 20_000)
    (finding,) = find_secrets(text)
    assert (finding.kind, finding.end) == ("unscanned", len(text))


def test_nested_streams_exhaust_budget_even_with_duplicate_layers():
    # Each zlib header starts an uncompressed block that contains the subsequent headers.
    text = encode_base64(b"\x78\x01\x00\xff\xff\x00\x00" * 2000)
    assert {finding.kind for finding in find_secrets(text)} == {"unscanned"}


def test_finds_secret_in_truncated_stream():
    data = gzip.compress(f"{FAKE_ACCESS_KEY} {generate_text(1, 500)}".encode())[:300]
    assert find_secrets(encode_base64(data)) == [("access", 0, 400, ("base64", "gzip"))]


def test_finds_secret_in_binary_data_within_small_budget():
    noise = random.Random(0).randbytes(150_000)
    payload = ENCODERS["url"](f" {FAKE_ACCESS_KEY} ").encode()
    (finding,) = find_secrets(
        encode_base64(noise + payload + noise), Limits(1000, 1000, expansion=4)
    )
    assert finding == ("access", 200_004, 200_084, ("base64", "url"))


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse(text, *_):
        yield DecodedLayer(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", reverse)
    assert find_secrets(FAKE_ACCESS_KEY[::-1] + " x") == [
        ("access", 0, 20, ("mirror",))
    ]


@pytest.mark.parametrize("name", ["gzip", "deflate", "bzip2", "xz", "zstd"])
def test_decompression_bomb_is_reported_as_unscanned_when_over_budget(name):
    bomb = ENCODERS[name](
        " " * 3_000_000 + f"{generate_text(1)} {FAKE_PASSWORD_ASSIGNMENT}"
    )
    strict_limits = Limits(100_000, 100_000, expansion=10)
    assert [finding[:3] for finding in find_secrets(bomb, strict_limits)] == [
        ("unscanned", 0, len(bomb))
    ]
    for limits in (Limits(), Limits(chunk_bytes=100_000)):
        assert [finding[:3] for finding in find_secrets(bomb, limits)] == [
            ("assign", 0, len(bomb))
        ]


@pytest.mark.parametrize("name", ["gzip", "deflate", "bzip2", "xz", "zstd"])
def test_finds_secret_across_chunk_boundaries(name):
    filler = generate_text(1, 400)
    for offset in range(0, len(filler), 37):
        text = ENCODERS[name](
            f"{filler[:offset]} {ENCODERS['zlib'](FAKE_ACCESS_KEY)} {filler[offset:]}"
        )
        assert [
            finding.kind for finding in find_secrets(text, Limits(chunk_bytes=400))
        ] == ["access"]


def test_nested_stream_larger_than_a_chunk_is_reported_as_unscanned():
    text = ENCODERS["gzip"](
        ENCODERS["gzip"](f"{generate_text(1, 2000)} {FAKE_ACCESS_KEY}")
    )
    assert [
        finding.kind for finding in find_secrets(text, Limits(chunk_bytes=400))
    ] == ["unscanned"]


def test_decompression_bombs_do_not_affect_surrounding_text():
    bomb = ENCODERS["bzip2"](" " * 9_000_000)
    clean = ENCODERS["base64"](generate_text(1))
    text = f"{bomb} {bomb} {ENCODERS['base64'](FAKE_PASSWORD_ASSIGNMENT)} {clean}"
    strict_limits = Limits(100_000, 100_000)
    assert [finding.kind for finding in find_secrets(text, strict_limits)] == [
        "unscanned",
        "unscanned",
        "assign",
    ]
    assert redact(text) == f"{bomb} {bomb} [REDACTED] {clean}"


def test_hex_strings_are_redacted_only_after_a_credential_keyword():
    digits = "314159265358979323846264338327950"
    assert redact(f"The author's commit {digits}") == f"The author's commit {digits}"
    assert (
        redact(f"Authorization: Bearer {digits}") == "Authorization: Bearer [REDACTED]"
    )


def test_clean_text_has_no_findings_in_any_encoding():
    assert not [
        name
        for name, encode in ENCODERS.items()
        if find_secrets(encode(generate_text(3)))
    ]


def test_scans_and_redacts_edge_case_rows_preserving_columns(spark):
    long_text = generate_text(1) * 1000
    docs = documents(
        spark,
        [*awkward_rows(), (9, f"{long_text} {ENCODERS['gzip'](FAKE_ACCESS_KEY)}")],
    )
    actual = scan_secrets(docs).collect()
    assert len(actual) == docs.count()
    # The edge-case text "abab..." matches as one long hex string.
    first_findings = {row.doc_id: row.findings[0][:2] for row in actual if row.findings}
    assert first_findings == {9: ("access", len(long_text) + 1), 24: ("hex", 0)}
    expected = documents(spark, [*awkward_rows(), (9, f"{long_text} [REDACTED]")])
    assert sort_rows(redact_secrets(docs).collect()) == sort_rows(expected.collect())
    assert (
        scan_secrets(docs.limit(0)).count()
        == redact_secrets(docs.limit(0)).count()
        == 0
    )


def test_query_matches_reference(spark, sample_folder, sample_rows):
    def build_expected_row(doc_id, text):
        spans = plain_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized, 0

    actual = queries.secret_spans(spark, sample_folder).collect()
    assert sorted(actual) == sorted(build_expected_row(*row) for row in sample_rows)
    assert any(row.spans for row in actual)
