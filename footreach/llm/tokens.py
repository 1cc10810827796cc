"""Tokenization with the ``tokenizers`` library, used for sequence packing and token shards."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footreach.llm.pieces import (
    ENCODING_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    CachingPieceEncoder,
    supports_splitting,
    read_tokenizer_file,
)
from footreach.llm.tasks import Batches, cache_per_worker
from footreach.llm.texts import Ragged, small_batches

EncodedBatches = Iterator[tuple[pa.Array, Ragged]]

_TEXTS_PER_CALL = 4096


def make_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[Batches], EncodedBatches]:
    """Return a task function mapping (``doc_id``, ``text``) batches to document ids and token ids.

    ``end_id`` is appended to each text. No other special tokens are added, and truncation and
    padding are disabled. The tokenizer is read on the driver and broadcast, so executors do not
    need access to the file.
    """
    get_encoder = cache_per_worker(
        spark, partial(_make_text_encoder, read_tokenizer_file(tokenizer_file))
    )

    def encode(batches: Batches) -> EncodedBatches:
        for batch in small_batches(batches, size=ENCODING_BATCH_BYTES):
            yield batch["doc_id"], get_encoder()(batch["text"]).each_followed_by(end_id)

    return encode


def _make_text_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> Ragged:
        rows = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            chunk = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            rows += [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                )
            ]
        return Ragged.from_rows(rows, TOKEN_ID_DTYPE)

    return (
        CachingPieceEncoder(encode)
        if supports_splitting(json.loads(definition))
        else encode
    )
