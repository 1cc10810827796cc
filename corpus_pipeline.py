"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes a session, the previous stage's output and the input table directory. Its result
is checkpointed as Parquet in the cluster's shared directory, so losing an executor never forces
more than one stage to be recomputed.

Every stage returns empty output for empty input and never truncates its input text. Extra columns,
whatever their names, do not affect the result; all stages but the last pass them through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.llm.jaccard import drop_near_duplicates
from footreach.llm.quality import filter_by_quality
from footreach.llm.queries import placed_pieces
from footreach.llm.secret_scan import redact_secrets
from footreach.sources.scratch import stage
from footreach.sources.tables import Tables


def reject_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows
    are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the lowest id.

    Duplicate rows collapse to one, and null ids rank last. Texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext or encoded credentials with a placeholder and recompute ``n_chars``.

    No rows are dropped, and null text stays null. Checksums and long numbers are not redacted.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences whose lengths are powers of two.

    Null text yields only the end token. Duplicate rows are each packed, and null ids sort first.
    """
    return placed_pieces(docs)


STAGES = [
    ("quality_rules", reject_outliers),
    ("jaccard_join", keep_one_per_group),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences with token ids."""
    docs = Tables(spark, sf_dir)["documents"]
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
