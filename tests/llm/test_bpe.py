"""Test byte-pair encoding against a naive implementation and the ``tokenizers`` library."""

import json
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footreach.llm import bpe, queries
from footreach.llm.pieces import (
    CachingPieceEncoder,
    supports_splitting,
    read_tokenizer_file,
)
from footreach.llm.texts import Ragged
from tests.llm.corpus import awkward_rows, documents, generate_text, sort_rows

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u0301'.,<|>1éΣİaBs",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
)


@cache
def library(name):
    return Tokenizer.from_str(read_tokenizer_file(name))


@cache
def codec(name):
    return bpe.BpeCodec(read_tokenizer_file(name))


def library_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.permutations(list(product(range(5), repeat=2))),
)
def test_merges_leftmost_lowest_rank_pair_first(symbols, pairs):
    merges = {pair: (rank, (rank + 3) % 5) for rank, pair in enumerate(pairs[:12])}
    expected = list(symbols)
    while candidates := [
        (merges[p], index) for index, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged), index = min(candidates)
        expected[index : index + 2] = [merged]
    assert bpe.merge_pairs(symbols, merges) == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY.map("".join), min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer(name, texts):
    ids = codec(name).encode(pa.array(texts))
    assert [row.tolist() for row in ids.rows()] == [
        library_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 600) | st.integers(49_000, 51_000), max_size=20))
def test_decode_matches_reference_tokenizer(name, ids):
    decoded = codec(name).decode(Ragged.from_rows([ids], "<u4"))
    assert decoded.to_pylist() == [library(name).decode(ids, skip_special_tokens=False)]


def test_cache_eviction_does_not_change_token_ids():
    cache_misses = []

    def encode_as_bytes(pieces):
        cache_misses.extend(pieces.to_pylist())
        return Ragged.from_rows([piece.encode() for piece in pieces.to_pylist()], "<u4")

    encoder = CachingPieceEncoder(encode_as_bytes, capacity=50)
    for seed in range(10):
        text = " common " + generate_text(seed % 3)
        assert bytes(encoder(pa.array([text])).values.tolist()) == text.encode()
    assert cache_misses.count(" common") == 1
    assert len(cache_misses) > len(set(cache_misses))


def test_unsupported_pre_tokenizer_skips_splitting_and_dropout_is_rejected(
    spark, tmp_path
):
    config = json.loads(read_tokenizer_file(queries.BYTE_TOKENIZER))
    assert supports_splitting(config) and supports_splitting(
        json.loads(read_tokenizer_file(TOKENIZER_FILES[0]))
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(config))
    (row,) = bpe.encode(
        documents(spark, [(1, "One, two.\nThree")]), str(path)
    ).collect()
    assert row.ids == pack_token_ids(
        Tokenizer.from_file(str(path)).encode("One, two.\nThree").ids
    )

    config["model"]["dropout"] = 0.1
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), str(path))


def test_byte_level_round_trip_is_lossless(spark):
    rows = awkward_rows()
    name = queries.BYTE_TOKENIZER
    encoded_df = bpe.encode(documents(spark, rows), name)
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, pack_token_ids(library_ids(name, text))) for doc_id, text in rows
    )
    with_null_df = encoded_df.union(spark.sql("SELECT 7L, binary(NULL)"))
    assert sort_rows(bpe.decode(with_null_df, name).collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in [*rows, (7, "")]
    )


@pytest.mark.parametrize("table", ["sample", "awkward", "empty"])
def test_query_digests_match_reference_tokenizer(spark, sample_rows, tmp_path, table):
    rows = {"sample": sample_rows, "awkward": awkward_rows(), "empty": []}[table]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        ids = library_ids(queries.WORD_TOKENIZER, text)
        decoded = library(queries.WORD_TOKENIZER).decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            *(sha256(x).hexdigest() for x in (pack_token_ids(ids), decoded.encode())),
        )

    actual = queries.bpe_round_trip(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)
