"""Cached tokenization: split texts at safe token boundaries and encode each distinct piece once.

Most of a corpus consists of the same few hundred thousand words, so caching their ids avoids nearly
all tokenizer calls. The ids are identical to those of the unsplit text.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footreach.llm.texts import Ragged, is_ascii_letter, is_whitespace

TOKEN_ID_DTYPE = "<u4"

# Each batch lookup scans the whole cache, so batches are larger than for other text processing.
ENCODING_BATCH_BYTES = 2 << 20
MAX_CACHED_PIECES = 1_000_000

# The two published pre-tokenization pipelines for which ``cut_points`` is known to be safe,
# as serialized in a tokenizer file: byte-level words with a leading space, and lowercased words.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACED_WORDS_PIPELINE = (None, _BYTE_LEVEL | {"use_regex": True})
_LOWER_CASE_WORDS_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)


def read_tokenizer_file(name: str) -> str:
    """Read a tokenizer's JSON text. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    path = (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )
    return path.read_text(encoding="utf-8")


def cut_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over UTF-8 byte offsets, including the end offset.

    Boundaries fall before whitespace that follows visible ASCII, before a space that precedes a
    two-byte letter or visible ASCII other than ``<`` (which may start a special token), and between
    an ASCII letter and one of ``!"#$%&'()*+,-./``.
    """
    is_visible = data - np.uint8(33) < 94
    is_word_start = is_visible & (data != ord("<")) | (data - np.uint8(0xC3) < 29)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible[:-1] & is_whitespace(data[1:])
    is_boundary[1:-1] |= is_ascii_letter(data[:-1]) & (data[1:] - np.uint8(33) < 15)
    is_boundary[:-2] |= (data[:-1] == 32) & is_word_start[1:]
    return is_boundary


def supports_splitting(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids for split and unsplit text."""

    def is_safe(token: dict) -> bool:
        prefixed = np.frombuffer(b" " + token["content"].encode(), np.uint8)
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not (
            is_context_dependent
            or is_whitespace(prefixed[1:]).any()
            or cut_points(prefixed).any()
        )

    pipeline = tokenizer_config["normalizer"], tokenizer_config["pre_tokenizer"]
    is_supported = pipeline in (_SPACED_WORDS_PIPELINE, _LOWER_CASE_WORDS_PIPELINE)
    return is_supported and all(map(is_safe, tokenizer_config["added_tokens"]))


class CachingPieceEncoder:
    """Encodes texts piece by piece, calling ``encode`` only on cache misses.

    When the cache exceeds ``capacity``, the least frequently used pieces are evicted until it is
    half full.
    """

    def __init__(
        self, encode: Callable[[pa.Array], Ragged], capacity: int = MAX_CACHED_PIECES
    ):
        self._encode = encode
        self._capacity = capacity
        self._pieces = pa.array([], pa.binary())
        self._ids = Ragged(np.empty(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64))
        self._uses = np.empty(0, np.int32)

    def __call__(self, texts: pa.Array) -> Ragged:
        data, offsets = Ragged.from_binary(texts)
        is_boundary = cut_points(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = Ragged(data, boundaries).to_binary().dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(
            pieces.indices.to_numpy().astype(np.int64)
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(boundaries, offsets)])

    def _ids_of(self, distinct_pieces: pa.Array) -> Ragged:
        if len(self._pieces) > self._capacity:
            self._forget()
        # Building the hash table on the batch and probing with the cache is cheaper than the reverse.
        batch_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._uses[hits] += 1
        self._learn(distinct_pieces.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, pieces: pa.Array) -> None:
        cached_ids = self._ids
        new_ids = self._encode(pieces.cast(pa.string()))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._uses = np.concatenate([self._uses, np.ones(len(pieces), np.int32)])
        self._ids = Ragged(
            np.concatenate([cached_ids.values, new_ids.values]),
            np.concatenate(
                [cached_ids.offsets, new_ids.offsets[1:] + len(cached_ids.values)]
            ),
        )

    def _forget(self) -> None:
        keep_indices = np.sort(
            np.argsort(-self._uses, kind="stable")[: self._capacity // 2]
        )
        self._pieces, self._ids = self._pieces.take(keep_indices), self._ids.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]
