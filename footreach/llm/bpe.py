"""Byte-pair encoding (BPE) and decoding, using a segment tree to find the next merge.

The tree's leaves are the ranks of a word's adjacent pairs, and its root is the leftmost pair of
lowest rank. A merge updates three leaves, so a word of n symbols takes O(n log n) time even for
very long words. The vocabulary and merges are loaded from a ``tokenizers`` file. That library is
used only for normalization and pre-tokenization, so that its Unicode tables define what counts as
a letter.

All three operators run in a single pass without a shuffle. Every input row produces one output
row, even if its ``doc_id`` is null or duplicated. Null text and null ids are treated as empty.
"""

import json
import re
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from footreach.llm.pieces import (
    ENCODING_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    CachingPieceEncoder,
    supports_splitting,
    read_tokenizer_file,
)
from footreach.llm.tasks import Batches, select_id_and_text, cache_per_worker
from footreach.llm.texts import Ragged, small_batches

# Maps a pair of token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

NO_RANK = 1 << 24
_NO_MERGE = (NO_RANK, -1)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class RankSegmentTree:
    """A min segment tree over the keys ``rank * size + position``."""

    def __init__(self, ranks: list[int]):
        self._size = size = 1 << (len(ranks) - 1).bit_length()
        self._nodes = nodes = [NO_RANK * size] * (2 * size)
        nodes[size : size + len(ranks)] = [
            rank * size + i for i, rank in enumerate(ranks)
        ]
        for node in range(size - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def lowest(self) -> tuple[int, int]:
        """Return the lowest rank and its leftmost position."""
        return divmod(self._nodes[1], self._size)

    def update(self, position: int, rank: int) -> None:
        nodes = self._nodes
        node = self._size + position
        key = rank * self._size + position
        while node and nodes[node] != key:
            nodes[node] = key
            if nodes[node ^ 1] < key:
                key = nodes[node ^ 1]
            node >>= 1


def merge_pairs(symbols: list[int], merges: Merges) -> list[int]:
    """Merge the leftmost pair of lowest rank until no pair is mergeable."""
    num_symbols = len(symbols)
    # A merged token is stored at the pair's left position. The trailing None sentinel never merges.
    tokens = [*symbols, None]
    tree = RankSegmentTree(
        [merges.get(pair, _NO_MERGE)[0] for pair in pairwise(tokens)]
    )
    prev_links = list(range(-1, num_symbols))
    next_links = list(range(1, num_symbols + 1))
    while True:
        rank, left = tree.lowest()
        if rank == NO_RANK:
            return [symbol for symbol in tokens if symbol is not None]
        right = next_links[left]
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        merged_id = merges[tokens[left], tokens[right]][1]
        tokens[left], tokens[right] = merged_id, None
        next_links[left], prev_links[next_pos] = next_pos, left
        tree.update(right, NO_RANK)
        if prev_pos >= 0:
            tree.update(
                prev_pos, merges.get((tokens[prev_pos], merged_id), _NO_MERGE)[0]
            )
        tree.update(left, merges.get((merged_id, tokens[next_pos]), _NO_MERGE)[0])


class BpeCodec:
    """Encodes and decodes batches of text using a JSON tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.encode = (
            CachingPieceEncoder(self._encode_all)
            if supports_splitting(config)
            else self._encode_all
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._is_known = np.isin(np.arange(max(id_to_token) + 2), list(id_to_token))
        self._is_byte_level = config["decoder"] is not None
        to_bytes = (
            partial(_token_to_bytes, _build_byte_alphabet())
            if self._is_byte_level
            else str.encode
        )
        self._spellings = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode token ids to text, keeping special tokens.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = ids.where(self._is_known.take(ids.values, mode="clip"))
        tokens = Ragged(self._spellings.take(ids.values), ids.offsets).to_lists()
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_all(self, texts: pa.Array) -> Ragged:
        return Ragged.from_rows(
            [self._encode_one(text) for text in texts.to_pylist()], TOKEN_ID_DTYPE
        )

    def _encode_one(self, text: str) -> list[int]:
        ids = []
        for part in self._around_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for word in self._words(part):
                tokens = [*word[:-1], word[-1] + self._word_end]
                symbols = [self._ids[token] for token in tokens if token in self._ids]
                ids += merge_pairs(symbols, self._merges)
        return ids

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``text`` into (``doc_id``, ``ids``), without adding tokens, truncating or padding.

    Null text is treated as empty and yields no ids. Every input row produces one output row, even
    if it is a duplicate or its id is null. No other columns are read, and empty input gives empty
    output. Merging a single unbroken word uses about 200 bytes of memory per character.
    """
    get_codec = _make_codec_loader(docs, tokenizer_file)

    def encode_batches(batches: Batches) -> Batches:
        for batch in small_batches(batches, size=ENCODING_BATCH_BYTES):
            yield batch.set_column(
                1, "ids", get_codec().encode(batch["text"]).to_binary()
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into (``doc_id``, ``text``).

    If the tokenizer file has no decoder, tokens are joined with spaces.
    """
    get_codec = _make_codec_loader(encoded_df, tokenizer_file)

    def decode_batches(batches: Batches) -> Batches:
        for batch in small_batches(batches, "ids"):
            texts = get_codec().decode(Ragged.from_binary(batch["ids"], TOKEN_ID_DTYPE))
            yield batch.set_column(1, "text", texts)

    return encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def round_trip_tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and then decode each text, returning (``doc_id``, ``ids``, ``decoded``).

    ``decoded`` is the text as a model sees it after tokenization.
    """
    get_codec = _make_codec_loader(docs, tokenizer_file)

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in small_batches(batches, size=ENCODING_BATCH_BYTES):
            ids = get_codec().encode(batch["text"])
            encoded_batch = batch.set_column(1, "ids", ids.to_binary())
            yield encoded_batch.append_column("decoded", get_codec().decode(ids))

    return select_id_and_text(docs).mapInArrow(
        round_trip_batches, "doc_id long, ids binary, decoded string"
    )


def _make_codec_loader(df: DataFrame, tokenizer_file: str) -> Callable[[], BpeCodec]:
    """Validate the tokenizer file and return a loader that caches its codec per worker.

    Unsupported files would be encoded incorrectly, so they are rejected before any task starts.
    """
    definition = read_tokenizer_file(tokenizer_file)
    config = json.loads(definition)
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or (decoder and decoder["type"] != "ByteLevel"):
        raise ValueError(
            f"{tokenizer_file} is not BPE with a byte-level decoder or with none"
        )
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if unsupported:
        raise ValueError(
            f"{tokenizer_file} uses the unsupported option {unsupported[0]}"
        )
    return cache_per_worker(df.sparkSession, partial(BpeCodec, definition))


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping used by byte-level BPE.

    Printable Latin-1 characters represent themselves; the remaining bytes use U+0100 and up.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }


def _token_to_bytes(alphabet: dict[str, int], token: str) -> bytes:
    return (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )
