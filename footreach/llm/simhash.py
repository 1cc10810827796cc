"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku et al., 2007).

Each term adds its weight to, or subtracts it from, each of 64 bit positions according to its hash.
The fraction of bits in which two fingerprints differ estimates the angle between the term vectors.

When the bits are split into blocks, fingerprints within Hamming distance r differ in at most r
blocks. Building one table per combination of matching blocks, keyed on those blocks, therefore puts
every such pair in at least one common bucket. A table is identified by the bit mask of its key
(front) blocks.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.functions.sql import literal
from footreach.llm.tasks import Batches, select_id_and_text, merged_roots, whole_groups
from footreach.llm.texts import Ragged, Words, to_ascii_lower, mix64, small_batches
from footreach.operators.components import connected_components
from footreach.operators.frames import aggregate, join_lookup, union_all
from footreach.sources.scratch import stage, stage_and_count, stage_result

BITS = 64

_MAX_TERM_LENGTH_WEIGHT = 7
_BYTE_TO_BIT_SIGNS = (
    2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
)
_FRONT_BLOCKS = 3
_SAMPLES_PER_FULL_BUCKET = 32


def simhash_fingerprint(text: Column) -> Column:
    """Return the SimHash of a text as a BIGINT, or 0 if the text is null or has no words.

    Terms are ASCII-lowercased words. A term's weight is its byte length (capped at 7), a proxy for
    rarity, times the bit length of its frequency in the text. Weights use no corpus statistics, so
    fingerprints are comparable across corpora and runs. Ties produce a 0 bit. Only the given column
    is read, in small batches of complete texts.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = small_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([compute_fingerprints(batch["text"]) for batch in batches])
        )

    return simhash(text.cast("string"))


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def weighted_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the hashes and weights of each text's distinct terms."""
    words = Words.of(to_ascii_lower(Ragged.from_binary(texts)))
    lengths = np.minimum(words.ends - words.starts, _MAX_TERM_LENGTH_WEIGHT).view(
        np.uint64
    )
    # Pack the length into the low bits of the hash so that it survives sorting and counting.
    terms, counts = Ragged(
        words.hashes().values << np.uint64(3) | lengths, words.offsets
    ).tally()
    weights = (terms.values & np.uint64(7)).view(np.int64) * np.frexp(counts)[1]
    return Ragged(mix64(terms.values), terms.offsets), weights


def compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Compute a batch's fingerprints from a weighted histogram of each byte of the term hashes."""
    terms, weights = weighted_terms(texts)
    bin_offsets = terms.owners() * 256
    weights = weights.astype(np.float64)
    result = np.empty((len(texts), 8), dtype=np.uint8)
    for byte_index, byte_values in enumerate(
        terms.values.view(np.uint8).reshape(-1, 8).T
    ):
        histograms = np.bincount(
            bin_offsets + byte_values, weights, 256 * len(texts)
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(histograms @ _BYTE_TO_BIT_SIGNS > 0)
    return result.view(np.int64).ravel()


def hamming_pairs(
    fingerprints: DataFrame, radius: int = 3, bucket_rows: int = 1024
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within Hamming distance ``radius``.

    Returns (``low``, ``high``, ``distance``). Nulls are ignored. ``bucket_rows`` bounds the work
    per task and does not affect the result.
    """

    def find_pairs(batches: Batches) -> Batches:
        for batch, offsets in whole_groups(batches, ["bucket"]):
            values = batch["fingerprint"].to_numpy()
            for low, high in _close_pairs(values, offsets, radius):
                yield pa.record_batch({"low": values[low], "high": values[high]})

    tables = _block_tables(fingerprints, radius, bucket_rows)
    pairs = (
        tables.mapInArrow(find_pairs, "low long, high long")
        .where("low != high")
        .distinct()
    )
    return pairs.selectExpr("*", "bit_count(low ^ high) AS distance")


def hamming_classes(
    fingerprints: DataFrame, radius: int = 3, bucket_rows: int = 1024
) -> DataFrame:
    """Find the connected components of the graph defined by ``hamming_pairs``.

    Returns (``fingerprint``, ``least``) for each fingerprint that has a neighbour, where ``least``
    is the minimum fingerprint in its component. Pairs are reduced to local components within each
    task, so the full set of pairs is never shuffled.
    """

    def find_edges(batches: Batches) -> Batches:
        for batch, offsets in whole_groups(batches, ["bucket"]):
            values = batch["fingerprint"].to_numpy()
            roots = values[
                merged_roots(len(values), _close_pairs(values, offsets, radius))
            ]
            yield pa.record_batch({"u": roots, "v": values}).filter(roots != values)

    def build_components() -> DataFrame:
        tables = _block_tables(fingerprints, radius, bucket_rows)
        edges = tables.mapInArrow(find_edges, "u long, v long").selectExpr(
            "*", "u AS near"
        )
        return connected_components(edges).toDF("fingerprint", "least")

    return stage_result(fingerprints.sparkSession, build_components, "classes")


def fingerprint_groups(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Return (``doc_id``, ``fingerprint``, ``group_id``) for each (``doc_id``, ``text``) row.

    ``group_id`` is the minimum ``doc_id`` in the connected component formed by linking fingerprints
    within ``radius``. Texts without words form one group. Rows with a null or duplicate ``doc_id``
    are preserved.
    """
    fingerprints = select_id_and_text(docs).select(
        "doc_id", simhash_fingerprint(F.col("text")).alias("fingerprint")
    )
    fingerprints = stage(fingerprints, "fingerprints")
    clustered = fingerprints.join(
        hamming_classes(fingerprints, radius), "fingerprint", "left"
    )
    clustered = clustered.withColumn("least", F.coalesce("least", "fingerprint"))
    groups = aggregate(clustered, ["least"], "min(doc_id) AS group_id")
    return join_lookup(clustered, groups, ["least"]).select(
        "doc_id", "fingerprint", "group_id"
    )


def _block_tables(fingerprints: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Return the (``bucket``, ``fingerprint``) rows of all tables, sorted within partitions.

    Oversized buckets are recursively split into ``radius + 1`` tables over their unmasked bits.
    Bucket sizes are estimated from a sample, which affects only performance.
    """
    if not 0 <= radius <= BITS - _FRONT_BLOCKS:
        raise ValueError(f"radius must be between 0 and {BITS - _FRONT_BLOCKS}")
    bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    blocks = [block.sum() for block in np.array_split(bits, radius + _FRONT_BLOCKS)]
    masks = (
        np.array(list(combinations(blocks, _FRONT_BLOCKS))).sum(axis=1).view(np.int64)
    )
    mask_expr = f"explode(array({', '.join(map(literal, masks.tolist()))})) AS mask"
    distinct = stage(fingerprints.select("fingerprint").dropna().distinct(), "distinct")
    rows = distinct.selectExpr("fingerprint", mask_expr)
    finished = []

    stride = max(bucket_rows // _SAMPLES_PER_FULL_BUCKET, 1)
    sample_filter = (
        f"pmod(hash(fingerprint), {stride}) = 0 AND bit_count(~mask) > {radius}"
    )
    while True:
        rows = rows.selectExpr("*", "xxhash64(mask, fingerprint & mask) AS bucket")
        sizes = aggregate(
            rows.where(sample_filter), ["bucket"], "count(*) AS n", "min(mask) AS mask"
        )
        oversized = sizes.where(f"n * {stride} > {bucket_rows}")
        oversized = oversized.selectExpr("bucket", f"{_finer_masks(radius)} AS finer")
        oversized, oversized_count = stage_and_count(oversized, "crowded")
        if not oversized_count:
            rows = union_all([*finished, rows]).select("bucket", "fingerprint")
            return rows.repartition("bucket").sortWithinPartitions(
                "bucket", "fingerprint"
            )
        finished.append(rows.join(oversized, "bucket", "left_anti"))
        rows = rows.join(oversized, "bucket").selectExpr(
            "fingerprint", "explode(finer) AS mask"
        )
        rows = stage(rows, "tables")


def _finer_masks(radius: int) -> str:
    """Build SQL that extends ``mask`` by each of ``radius + 1`` blocks of its unset bits."""
    bits = f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"
    unset_bits = f"filter({bits}, bit -> (mask & bit) = 0)"
    block = f"filter({unset_bits}, (bit, rank) -> rank % {radius + 1} = number)"
    return f"transform(sequence(0, {radius}), number -> reduce({block}, mask, (a, b) -> a | b))"


def _close_pairs(
    values: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-bucket values within ``radius``, by increasing index gap."""
    values = values.view(np.uint64)
    ends = offsets[1:].repeat(np.diff(offsets))
    left = np.arange(len(values))
    for gap in count(1):
        left = left[left + gap < ends[left]]
        if not len(left):
            return
        matches = left[np.bitwise_count(values[left] ^ values[left + gap]) <= radius]
        yield matches, matches + gap
