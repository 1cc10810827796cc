"""Text operator queries over a directory of tables, as ``query(spark, data_dir) -> DataFrame``.

Queries return counts and hashes instead of long texts and token ids, so that results are cheap
to compare across runs or against another implementation.
"""

from pyspark.sql import DataFrame, SparkSession

from footreach.functions.sql import double, literal
from footreach.llm import bpe
from footreach.llm.chat import rotate_perspectives
from footreach.llm.collocations import mine_collocations
from footreach.llm.grid_order import embedding_components
from footreach.llm.jaccard import jaccard_components
from footreach.llm.language_model import score_corpus
from footreach.llm.packing import pack_by_powers_of_two
from footreach.llm.quality import score_quality
from footreach.llm.secret_scan import RULES, scan_secrets
from footreach.llm.shingle_sets import SimilarityConfig
from footreach.llm.token_shards import read_token_shards, write_token_shards
from footreach.llm.url_filter import Rule, judge_urls
from footreach.llm.vectors import is_finite_vector
from footreach.llm.whitening import fit_whitening, identity_error, whiten
from footreach.operators.frames import aggregate
from footreach.sources.scratch import new_scratch_path, stage
from footreach.sources.tables import Tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality statistics, filter result and robust distance."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = score_quality(Tables(spark, data_dir)["documents"])
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents."""
    return score_corpus(Tables(spark, data_dir)["documents"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = Tables(spark, data_dir)["documents"]
    return jaccard_components(
        docs, SimilarityConfig(width=4, percent=85), count_links=False
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    return bpe.round_trip_tokenize(
        Tables(spark, data_dir)["documents"], WORD_TOKENIZER
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of plaintext findings, plus all finding spans, per document."""

    def format_spans_sql(findings_col: str) -> str:
        span_sql = "concat_ws(':', f.kind, f.start, f.end)"
        return f"array_join(transform({findings_col}, f -> {span_sql}), ',')"

    findings_df = scan_secrets(Tables(spark, data_dir)["documents"])
    findings_df = findings_df.selectExpr(
        "*", "filter(findings, f -> size(f.encodings) = 0) AS plain"
    )
    return findings_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, f -> f.kind = '{kind}'))) n_{kind}"
            for kind, *_ in RULES
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('findings')} AS spans",
        "bigint(size(findings) - size(plain)) AS n_encoded",
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset and checksum."""
    output_path = output_path or new_scratch_path(spark, "token-shards")
    write_token_shards(
        Tables(spark, data_dir)["documents"], output_path, BYTE_TOKENIZER
    )
    shards_df = read_token_shards(spark, output_path)
    return shards_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML with a loss mask, once per participant."""
    return rotate_perspectives(Tables(spark, data_dir)["conversations"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into sequences of at most 1024 tokens."""
    return placed_pieces(Tables(spark, data_dir)["documents"]).drop("ids")


def placed_pieces(docs: DataFrame) -> DataFrame:
    """Return each packed piece's document and sequence offsets, checksum and token ids."""
    return pack_by_powers_of_two(docs, BYTE_TOKENIZER).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
        "ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    return judge_urls(Tables(spark, data_dir)["pages"], URL_RULES)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4
) -> DataFrame:
    """Return the whitened value and fit metrics for each valid embedding and leading component.

    Embeddings are quantized to steps of 1/256, and the model is fitted on deduplicated vectors.
    ``deviation`` is a vector's squared distance from the mean, scaled by ``n`` squared to make it
    an integer. It is null on 64-bit overflow.
    """
    valid_df = Tables(spark, data_dir)["embeddings"].where(
        is_finite_vector("embedding")
    )
    quantize_sql = (
        "transform(embedding, entry -> floor(256 * double(entry))) AS embedding"
    )
    quantized_df = stage(
        valid_df.selectExpr(
            "vec_id", quantize_sql, "monotonically_increasing_id() row"
        ),
        "levels",
    )
    distinct_df = stage(
        aggregate(quantized_df, ["embedding"], "min(row) AS row"), "distinct-vectors"
    )
    model = fit_whitening(distinct_df)
    whitened_df = whiten(quantized_df, model, n_components, id_column="row")
    rank = int((model.variances[:n_components] > 0).sum())
    error = identity_error(whitened_df.join(distinct_df, "row", "left_semi"), rank)
    explained_sql = f"CAST(array({', '.join(map(double, model.explained[:n_components]))}) AS array<double>)"
    deviations_df = quantized_df.selectExpr(
        "row",
        "vec_id",
        f"{_scaled_squared_deviation(distinct_df, model.count)} deviation",
    )
    exploded_df = deviations_df.join(whitened_df, "row").selectExpr(
        "*", "posexplode(whitened) AS (place, value)"
    )
    return exploded_df.selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{literal(model.count)} AS n",
        "deviation",
        "value AS whitened",
        f"get({explained_sql}, place) AS explained",
        f"{double(error)} AS identity_error",
    )


def _scaled_squared_deviation(vectors_df: DataFrame, count: int) -> str:
    """Build SQL for the squared distance of integer ``count * embedding`` from the vector sum."""
    entries_df = vectors_df.selectExpr("posexplode(embedding) AS (place, entry)")
    totals = [
        row[1]
        for row in sorted(aggregate(entries_df, ["place"], "try_sum(entry)").collect())
    ]
    if not totals or None in totals:
        return "bigint(NULL)"
    diff_sql = f"try_subtract(try_multiply({literal(count)}, nvl(entry, 0)), total)"
    totals_sql = f"array({', '.join(map(literal, totals))})"
    diffs_sql = f"zip_with(embedding, {totals_sql}, (entry, total) -> {diff_sql})"
    return f"aggregate({diffs_sql}, 0L, (so_far, one) -> try_add(so_far, try_multiply(one, one)))"


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations of two to four words for each language."""
    return mine_collocations(Tables(spark, data_dir)["documents"])


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine similarity of 0.95."""
    return embedding_components(Tables(spark, data_dir)["embeddings"])
