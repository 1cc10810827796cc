"""Decoders for encodings that can hide secrets, each removing one layer of encoding from a text.

Each decoding step yields the decoded text and a function that maps a span in it back to the
source span. Bytes that are not valid UTF-8 are preserved as lone surrogates, so a layer can be
re-encoded to its exact original bytes.
"""

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote_plus

import numpy as np
import zstandard

SpanMap = Callable[[int, int], tuple[int, int]]

# Soft hyphen, zero-width and direction marks, word joiner and byte order mark.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
# The above, plus wide spaces, ligatures, and circled, full-width and mathematical letters.
_CONFUSABLE_CHARS = (
    f"{_INVISIBLE_CHARS}\u00a0\u2000-\u200a\u202f\u24b6-\u24e9\u3000\ufb00-\ufb06\uff01-\uff5e"
    "\U0001d400-\U0001d7ff"
)
# Patterns for each kind of character escape. Form encoding writes a space as "+", which is only
# distinguished from a literal plus sign where it matters: next to an escaped ":" or "=".
_ESCAPES = {
    "url": (
        r"(?ai:(?:(?<!\+)\+++)?%3[ad]\+*|%(?:[cd][0-9a-f]%[89ab][0-9a-f]"
        r"|e[0-9a-f](?:%[89ab][0-9a-f]){2}|f[0-4](?:%[89ab][0-9a-f]){3}|[0-9a-f]{2}))"
    ),
    "escape": (
        r"""\\(?:u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|u[0-9a-fA-F]{4}"""
        r"""|u\{[0-9a-fA-F]{1,5}\}|U000[0-9a-fA-F]{5}|x[0-9a-fA-F]{2}|[\\/"'nrt])"""
    ),
    "html": r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z]{2,8});",
    "unicode": f"[{_CONFUSABLE_CHARS}]",
}
ALL_ESCAPE_KINDS = tuple(_ESCAPES)

_ESCAPE_PATTERNS = {
    kinds: re.compile("|".join(f"(?P<{kind}>{_ESCAPES[kind]})" for kind in kinds))
    for kinds in [ALL_ESCAPE_KINDS, *((kind,) for kind in ALL_ESCAPE_KINDS)]
}
_ESCAPE_START = re.compile(rf"[%\\&{_CONFUSABLE_CHARS}]")
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# The rest of a word plus up to two more. A secret spans at most three words: key, separator, value.
_WORD_AND_CONTEXT = re.compile(r"([^ ]*)(?: ++[^ ]+){0,2}")

# ASCII characters in UTF-16 of either byte order.
_UTF16 = r"(?:[\t\n\r -~]\x00){11,}[\t\n\r -~]\x00?"
_UTF16_RUN = re.compile(_UTF16)

# 16 characters encode 12 bytes, the minimum secret length. Long lines may be wrapped.
_BASE64_RUN = re.compile(
    r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")
_PRINTABLE_RUN = re.compile(
    rb"(?:[\t\n\r -~]|[\xc2-\xf4][\x80-\xbf]{1,3}){12}|" + _UTF16.encode()
)
_VALID_TEXT = re.compile(r"[^\udc80-\udcff]{12,}")

# Magic bytes of each compression format.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
    rb"|(?P<zip>PK\x03\x04.{4}\x08\x00.{20})",
    re.DOTALL,
)
# A ZIP local file header ends with the lengths of the file name and the extra field.
_ZIP_HEADER_FORMAT = "<26xHH"
_DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError)
# zstandard accepts no output limit, so keep each input small enough to expand to at most 2 MB.
_FEED_BYTES = 64
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 31),
    "zlib": zlib.decompressobj,
    "deflate": partial(zlib.decompressobj, -15),
    "zip": partial(zlib.decompressobj, -15),
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=1 << 28),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# Corrupt streams may overlap. This caps the average number of reads of each byte in a layer.
_MAX_REREADS = 64


class DecodedLayer(NamedTuple):
    """The result of one decoding step. ``text`` is None if a stream cannot be fully decoded.

    ``escapes`` lists the escape kinds that remain to be decoded.
    """

    encoding: str
    text: str | None
    to_source: SpanMap
    escapes: tuple[str, ...] = ALL_ESCAPE_KINDS


def unwrap(
    text: str,
    max_bytes: int,
    may_be_binary: bool,
    escapes: tuple[str, ...] = ALL_ESCAPE_KINDS,
) -> Iterator[DecodedLayer]:
    """Yield every layer obtained by decoding one encoding in some part of ``text``.

    In binary data, such as an embedded image, each span of valid text is decoded separately.
    Otherwise, every accidental escape sequence would create another copy of much of the data.
    """
    if may_be_binary:
        yield from _decompress_streams(text, max_bytes)
    valid_spans = (
        map(re.Match.span, _VALID_TEXT.finditer(text))
        if may_be_binary
        else [(0, len(text))]
    )
    for span_start, span_end in valid_spans:
        segment = text[span_start:span_end]
        for start, end in _escaped_spans(segment, _ESCAPE_PATTERNS[escapes]):
            for layer in _unescape_layers(segment[start:end], escapes):
                yield layer._replace(
                    to_source=partial(
                        _map_shifted_span, layer.to_source, span_start + start
                    )
                )
        for match in _BASE64_RUN.finditer(text, span_start, span_end):
            yield from _decode_base64(match, max_bytes)
    for match in _UTF16_RUN.finditer(text) if "\0" in text else ():
        yield DecodedLayer(
            "utf-16", match[0][::2], partial(_map_utf16_span, *match.span())
        )


def _escaped_spans(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """Yield spans of words containing escapes, with enough context for a partially escaped secret.

    Only these spans reach the next layer, so one deeply escaped word does not copy a long text.
    """
    reversed_text, start, end, position = "", 0, 0, 0
    while candidate := _ESCAPE_START.search(text, position):
        position = candidate.end()
        if not pattern.match(text, candidate.start()):
            continue
        reversed_text = reversed_text or text[::-1]
        context_start = (
            len(text)
            - _WORD_AND_CONTEXT.match(reversed_text, len(text) - position).end()
        )
        if context_start > end:
            if end:
                yield start, end
            start = context_start
        right_context = _WORD_AND_CONTEXT.match(text, position)
        position = right_context.end(1)
        end = right_context.end()
    if end:
        yield start, end


def _unescape_layers(text: str, kinds: tuple[str, ...]) -> Iterator[DecodedLayer]:
    """Decode all escape kinds in one pass, since trying every order would multiply their depths.

    If several kinds occur, each is also decoded on its own, because an accidental escape, such as
    the backslash in a Windows path, may hide the start of a secret.
    """
    if combined_layer := _replace_escapes(text, kinds):
        yield combined_layer
        if len(found_kinds := combined_layer.encoding.split("+")) > 1:
            yield from filter(
                None, (_replace_escapes(text, (kind,)) for kind in found_kinds)
            )


def _map_utf16_span(first: int, last: int, start: int, end: int) -> tuple[int, int]:
    return first + 2 * start, min(first + 2 * end, last)


def _map_shifted_span(
    to_source: SpanMap, shift: int, start: int, end: int
) -> tuple[int, int]:
    start, end = to_source(start, end)
    return start + shift, end + shift


def _decode_utf8(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _byte_offsets(text: str) -> np.ndarray:
    """Return the UTF-8 byte offset of each character, followed by the total byte length."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    widths = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
    widths[(code_points >= 0xDC80) & (code_points <= 0xDCFF)] = 1
    return np.concatenate([[0], widths.cumsum()])


def _decode_backslash_escape(escape: str) -> str:
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1], escape[1])
    if escape.count("\\") == 2:
        return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be")
    code_point = int(escape[2:].strip("{}"), 16)
    return "\ufffd" if 0xD800 <= code_point <= 0xDFFF else chr(code_point)


def _normalize_confusable(character: str) -> str:
    return (
        ""
        if character in _INVISIBLE_CHARS
        else unicodedata.normalize("NFKC", character)
    )


_DECODERS = {
    "url": partial(unquote_plus, errors="surrogateescape"),
    "escape": _decode_backslash_escape,
    "html": html.unescape,
    "unicode": _normalize_confusable,
}


def _replace_escapes(text: str, kinds: tuple[str, ...]) -> DecodedLayer | None:
    """Return the unescaped text labelled with the escape kinds found, or None if there are none."""
    # The span of each escape in the decoded text and in the source text.
    starts, ends, source_starts, source_ends = (array("q", [0]) for _ in range(4))
    found_kinds = set()

    def replace(escape: re.Match) -> str:
        replacement = _DECODERS[escape.lastgroup](escape[0])
        if replacement == escape[0]:
            return replacement
        found_kinds.add(escape.lastgroup)
        starts.append(ends[-1] + escape.start() - source_ends[-1])
        ends.append(starts[-1] + len(replacement))
        source_starts.append(escape.start())
        source_ends.append(escape.end())
        return replacement

    def get_source_span(position: int) -> tuple[int, int]:
        index = bisect_right(starts, position) - 1
        if position < ends[index]:
            return source_starts[index], source_ends[index]
        source_position = source_ends[index] + position - ends[index]
        return source_position, source_position + 1

    def to_source(start: int, end: int) -> tuple[int, int]:
        return get_source_span(start)[0], get_source_span(end - 1)[1]

    decoded = _ESCAPE_PATTERNS[kinds].sub(replace, text)
    return (
        DecodedLayer("+".join(sorted(found_kinds)), decoded, to_source, kinds)
        if found_kinds and decoded
        else None
    )


def _decode_base64(match: re.Match, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decode base64 at all four alignments, since a match may start with unrelated characters."""
    normalized = match[0].translate(_TO_STANDARD_BASE64)
    for alignment in range(min(4, len(normalized) - 15)):
        encoded = normalized[alignment:]
        data = binascii.a2b_base64(
            encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
        )
        if _PRINTABLE_RUN.search(data) or _COMPRESSION_MAGIC.search(data):
            text = _decode_utf8(data)
            yield DecodedLayer("base64", text, _base64_spans(match, alignment, text))
        if alignment == 0:
            yield from _decompress_raw_deflate(data, match.span(), max_bytes)


def _decompress_raw_deflate(
    data: bytes, span: tuple[int, int], max_bytes: int
) -> Iterator[DecodedLayer]:
    """Decompress a raw DEFLATE stream, which has no header to identify it.

    To reject false positives, a stream that fits in one chunk must end exactly where ``data`` ends.
    """
    stream = _Stream("deflate", data, 0, max_bytes)
    if stream.has_more or (
        stream.content and stream.is_whole and stream.end == len(data)
    ):
        yield from _iter_decompressed_chunks("base64+deflate", stream, span)


def _base64_spans(match: re.Match, alignment: int, text: str) -> SpanMap:
    offsets = _byte_offsets(text)
    positions = (
        match.start()
        + np.flatnonzero(np.frombuffer(match[0].encode(), np.uint8) > 32)[alignment:]
    )

    def to_source(start: int, end: int) -> tuple[int, int]:
        first = offsets[start] * 4 // 3
        last = (offsets[end] * 4 - 1) // 3
        return int(positions[first]), (
            match.end() if end == len(text) else int(positions[last]) + 1
        )

    return to_source


def _decompress_streams(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield the content of every compressed stream in ``text``.

    A header may be a false positive, so incomplete streams are also searched for further headers.
    """
    data = text.encode(errors="surrogateescape")
    offsets = None
    position = 0
    read_budget = _MAX_REREADS * len(data)
    while header := _COMPRESSION_MAGIC.search(data, position):
        stream = _Stream(header.lastgroup, data, header.start(), max_bytes)
        read_budget -= stream.end - header.start()
        if stream.content or read_budget < 0:
            offsets = _byte_offsets(text) if offsets is None else offsets
            end = len(data) if stream.has_more else stream.end
            span = bisect_right(offsets, header.start()) - 1, bisect_right(
                offsets, end - 1
            )
            if read_budget < 0:
                yield DecodedLayer(
                    header.lastgroup,
                    None,
                    partial(_map_constant_span, (span[0], len(text))),
                )
                return
            yield from _iter_decompressed_chunks(header.lastgroup, stream, span)
        position = stream.end if stream.is_whole else header.end()


def _iter_decompressed_chunks(
    encoding: str, stream: "_Stream", span: tuple[int, int]
) -> Iterator[DecodedLayer]:
    """Yield the content in chunks that overlap by 25%. Every span maps to the whole stream.

    Any substring no longer than the overlap is fully contained in some chunk. An overlap that is
    binary or one unbroken word may be part of a longer nested stream, so it is reported as a layer
    with ``text=None``.
    """
    to_source = partial(_map_constant_span, span)
    while True:
        yield DecodedLayer(encoding, _decode_utf8(stream.content), to_source)
        if not stream.has_more:
            return
        overlap = stream.content = stream.content[-(stream.chunk_bytes // 4) :]
        is_binary = len(overlap) - len(overlap.decode(errors="ignore").encode()) > 6
        if is_binary or not (b" " in overlap or b"\0\0" in overlap):
            yield DecodedLayer(encoding, None, to_source)
        stream.fill()


def _map_constant_span(span: tuple[int, int], *_: int) -> tuple[int, int]:
    return span


class _Stream:
    """Decompresses a stream into ``content`` one chunk at a time, stopping at any corruption.

    ``end`` is the current read offset in the input data.
    """

    def __init__(self, kind: str, data: bytes, start: int, chunk_bytes: int):
        if kind == "zip":
            lengths = struct.unpack_from(_ZIP_HEADER_FORMAT, data, start)
            start += struct.calcsize(_ZIP_HEADER_FORMAT) + sum(lengths)
        self._kind = kind
        self._data = data
        self.chunk_bytes = chunk_bytes
        self._decoder = _DECOMPRESSORS[kind]()
        self.content = bytearray()
        self.end = min(start, len(data))
        self.is_whole = False
        self.fill()

    @property
    def has_more(self) -> bool:
        return not self.is_whole and len(self.content) > self.chunk_bytes

    def fill(self) -> None:
        """Decompress until the chunk is full or the stream ends, is truncated or is corrupt."""
        decoder, compressed = self._decoder, b""
        while not decoder.eof and len(self.content) <= self.chunk_bytes:
            limit_args = (
                []
                if self._kind == "zstd"
                else [self.chunk_bytes + 1 - len(self.content)]
            )
            try:
                output = decoder.decompress(
                    getattr(decoder, "unconsumed_tail", b"") + compressed, *limit_args
                )
            except _DECOMPRESSION_ERRORS:
                self.end += len(compressed)
                return
            self.content += output
            self.end += len(compressed)
            if not (compressed := self._data[self.end : self.end + _FEED_BYTES]):
                break
        if decoder.eof:
            self.is_whole, self.end = True, self.end - len(decoder.unused_data)
