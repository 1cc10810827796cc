"""Test that a multi-megabyte document is not truncated. The credential is fake test data."""

import random

import numpy as np
import pytest

from footreach.llm import bpe, simhash
from footreach.llm.jaccard import jaccard_components
from footreach.llm.language_model import score_corpus
from footreach.llm.packing import pack_by_powers_of_two
from footreach.llm.quality import score_quality
from footreach.llm.queries import BYTE_TOKENIZER
from footreach.llm.secret_scan import redact_secrets
from footreach.llm.token_shards import read_token_shards, write_token_shards
from footreach.sources.scratch import stage
from tests.llm.corpus import documents, generate_text, split_words
from tests.llm.test_bpe import library_ids

FAKE_SECRET = "token=made-up-value"


@pytest.fixture(scope="module")
def text():
    words = ["".join(split_words(generate_text(seed, 12))) for seed in range(500)]
    return " ".join([*random.Random(0).choices(words, k=40_000), FAKE_SECRET])


@pytest.fixture(scope="module")
def docs(spark, text):
    assert len(text) > 2_000_000
    return stage(documents(spark, [(1, text)], partitions=1), "documents")


def test_counts_all_words(docs, text):
    words = split_words(text, lower=True)
    shingles = set(zip(*(words[start:] for start in range(5)), strict=False))
    assert score_quality(docs).first().n_words == len(words)
    assert jaccard_components(docs).first().n_shingles == len(shingles)
    scored = score_corpus(docs, held_out="true").first()
    assert scored.n_tokens == len(words) + 1 and scored.score < -len(words)
    assert docs.select(simhash.simhash_fingerprint(docs.text)).first()[0] != 0


def test_redacts_secret_at_end_of_text(docs, text):
    assert redact_secrets(docs).first().text == text.replace(FAKE_SECRET, "[REDACTED]")


def test_encodes_stores_and_packs_all_tokens(spark, docs, text, tmp_path):
    expected_ids = np.array([*library_ids(BYTE_TOKENIZER, text), 0], "<u4").tobytes()
    assert bpe.encode(docs, BYTE_TOKENIZER).first().ids == expected_ids[:-4]
    write_token_shards(docs, str(tmp_path), BYTE_TOKENIZER)
    assert read_token_shards(spark, str(tmp_path)).first().ids == expected_ids
    chunks = pack_by_powers_of_two(docs, BYTE_TOKENIZER).orderBy("start").collect()
    assert b"".join(chunk.ids for chunk in chunks) == expected_ids
