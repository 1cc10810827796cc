"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

A document is split by the binary digits of its length: 2,600 ids become 1024 + 1024 + 512 + 32 + 8.
Each chunk is one sequence, and sequences of equal length form a bucket. A batch is drawn from a
single bucket, so it needs no padding and attention never crosses document boundaries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.llm.tasks import Batches, sort_by_doc_id
from footreach.llm.texts import Ragged, lengths_to_offsets
from footreach.llm.tokens import make_document_encoder
from footreach.operators.frames import aggregate, with_running_offset
from footreach.sources.scratch import stage

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, rank long"
)


def decompose_lengths(lengths: np.ndarray, max_length: int) -> Ragged:
    """Return the chunk lengths of each document, longest first."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = lengths[:, None] // sizes
    counts[:, 1:] &= 1
    return Ragged(
        np.tile(sizes, len(lengths)).repeat(counts.ravel()),
        lengths_to_offsets(counts.sum(1)),
    )


def pack_by_powers_of_two(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 1024,
    batch_tokens: int = 1 << 19,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize every ``text``, append ``end_id``, and return one row per sequence.

    - ``doc_id``, ``start``, ``length`` and ``ids`` describe the chunk; ``doc_tokens`` is the length
      of its document. Each token belongs to exactly one chunk, and ``length`` is the bucket key.
    - ``sequence_id`` is a contiguous zero-based index, ordered by descending bucket length, then
      by ``doc_id`` and ``start``. It does not depend on how the input is partitioned.
    - ``batch`` is a zero-based index within each bucket. Every batch except the last in a bucket
      has exactly ``batch_tokens`` ids.

    Null text is treated as empty and yields one sequence containing only the end id. Null
    ``doc_id`` values sort first, duplicate rows are each packed, and empty input gives empty
    output. Write the result with ``partitionBy("length")`` to get one directory per bucket.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    encode = make_document_encoder(docs.sparkSession, tokenizer_file, end_id)

    def split_into_chunks(batches: Batches) -> Batches:
        bucket_counts = dict.fromkeys(
            (1 << power for power in range(max_length.bit_length())), 0
        )
        for doc_ids, ids in encode(batches):
            chunk_lengths = decompose_lengths(ids.lengths, max_length)
            doc_indices = chunk_lengths.owners()
            offsets = lengths_to_offsets(chunk_lengths.values)
            ranks = np.empty_like(doc_indices)
            for length in bucket_counts:
                bucket_indices = np.flatnonzero(chunk_lengths.values == length)
                ranks[bucket_indices] = bucket_counts[length] + np.arange(
                    len(bucket_indices)
                )
                bucket_counts[length] += len(bucket_indices)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": offsets[:-1] - ids.offsets[doc_indices],
                    "length": chunk_lengths.values,
                    "doc_tokens": ids.lengths[doc_indices],
                    "ids": Ragged(ids.values, offsets).to_binary(),
                    "rank": ranks,
                }
            )

    # Rank chunks within each partition and prefix-sum only the per-partition bucket counts. This
    # avoids shuffling the max-length bucket, which holds most of a corpus, to a single partition.
    chunks = sort_by_doc_id(docs).mapInArrow(split_into_chunks, _PIECE_SCHEMA)
    chunks = chunks.selectExpr("*", "spark_partition_id() AS part")
    chunks = stage(chunks, "pieces", compression="zstd")
    totals = aggregate(
        chunks, ["length", "part"], "count(*) AS total", "-length AS bucket"
    )
    global_offsets = with_running_offset(
        stage(totals, "totals"), [], ["bucket", "part"], "total"
    )
    global_offsets = global_offsets.withColumnRenamed("position", "first_id")
    partition_offsets = stage(
        with_running_offset(global_offsets, ["length"], ["part"], "total"), "firsts"
    )
    return chunks.join(partition_offsets, ["length", "part"]).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "first_id + rank AS sequence_id",
        f"(position + rank) * length DIV {batch_tokens} AS batch",
        "ids",
    )
