"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Signature trees (``signature_tree``) determine which shingle sets are linked. Spark partitions the
corpus into groups small enough for one tree, without separating any linked pair:

1. Identical sets are deduplicated. Each set is indexed by fragments of a few shingles, enough to
   guarantee that linked sets share one. Sets sharing a fragment are assigned to the cell keyed by
   that fragment's minimum set id.
2. Within each cell, trees over short hashed bitmaps prune pairs that collided by chance or through
   a shared passage. The connected components of the remaining candidate pairs form blocks.
3. Within each block, trees over collision-free bitmaps find the exact links. Full sets are shuffled
   only in this step, and only if they have a candidate match.

A cell or block that is too large for one task is split into tiles (``tiling``). Tasks emit one edge
and one count per set instead of all pairs.
"""

from functools import partial

from pyspark.sql import DataFrame

from footreach.llm import shingle_sets
from footreach.llm.shingle_sets import SimilarityConfig, size_class
from footreach.llm.tasks import Batches, select_id_and_text, sum_vectors
from footreach.llm.tiling import Slicing, edges_to_components
from footreach.operators.frames import aggregate, join_lookup, top_rows
from footreach.sources.scratch import stage, stage_result

DEFAULT_SIMILARITY = SimilarityConfig(width=5, percent=80)

# Join key that identifies a row's text even if ids are null or duplicated. A struct key would be
# cast in the join, causing an extra shuffle of the texts.
_ROW_KEY = "concat_ws(':', bigint(doc_id), xxhash64(coalesce(string(text), ''))) AS key"
_SIGNATURE_SCHEMA = "doc_id long, key string, size long, digest binary, fragments array<long>, bitmap binary"


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    count_links: bool = True,
) -> DataFrame:
    """Return (``doc_id``, ``n_shingles``, ``component_id``, ``n_links``) for every row.

    A text's shingle set holds its distinct n-grams of ``width`` words, with A-Z lowercased; a
    shorter text is a single shingle. ``component_id`` is the minimum ``doc_id`` in the connected
    component, and ``n_links`` is the number of other rows linked to this one. Null texts and texts
    without words have no links. Duplicate rows are treated as copies of each other. Rows with a
    null ``doc_id`` take part in the join but never supply a component's id.

    Counting links requires comparing all pairs of distinct texts in a near-duplicate group. If
    ``count_links`` is false, ``n_links`` is omitted and the cost is nearly linear in group size.
    """
    return _label_components(docs, similarity, count_links).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, preserving all columns.

    Components are defined as in ``jaccard_components``. Texts without words are not considered
    duplicates of each other. Rows with the same id and text are deduplicated to a single row.
    """
    labelled = _label_components(docs, similarity, count_links=False)
    representatives = labelled.where("key = leader.key").select("key").distinct()
    rows = docs.selectExpr(_ROW_KEY, "struct(*) AS document")
    tiebreaker = "xxhash64(string(document))"
    return (
        top_rows(rows, ["key"], tiebreaker, 1)
        .join(representatives, "key", "left_semi")
        .select("document.*")
    )


def _label_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``size``, ``leader`` and optional ``n_links``.

    ``leader`` identifies the representative row of the component.
    """

    def compute_labels() -> DataFrame:
        texts = select_id_and_text(docs).selectExpr("*", _ROW_KEY)
        rows = stage_result(
            docs.sparkSession, partial(_assign_blocks, texts, similarity), "blocked"
        )
        linked_sets = stage(
            _linked_sets(texts, rows, similarity, count_links), "linked"
        )
        rows = rows.join(linked_sets, "set_id", "left").selectExpr(
            "doc_id",
            "key",
            "size",
            "coalesce(component, set_id) AS component",
            *(["coalesce(links, 0) + copies - 1 AS n_links"] if count_links else []),
        )
        leader_expr = "min(struct(doc_id IS NULL AS is_unnamed, doc_id, key)) AS leader"
        return join_lookup(
            rows, aggregate(rows, ["component"], leader_expr), ["component"]
        ).drop("component")

    return stage_result(docs.sparkSession, compute_labels, "labels")


def _assign_blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``size``, ``set_id``, ``copies`` and ``block``.

    ``copies`` is the number of rows with the same set. Only one row per set is assigned a block,
    and only if the set has a candidate match.
    """
    rows = _build_signatures(texts, similarity)
    non_empty = rows.where("size > 0")
    distinct_sets = aggregate(
        non_empty, ["digest"], "min(row_id) AS set_id", "count(*) AS copies"
    )
    distinct_sets = stage(distinct_sets, "sets")
    blocks = _blocks(non_empty, distinct_sets, similarity).toDF("row_id", "block")
    rows = rows.join(distinct_sets, "digest", "left").join(blocks, "row_id", "left")
    set_exprs = "nvl(set_id, row_id) AS set_id", "nvl(copies, 1) AS copies"
    return rows.selectExpr("doc_id", "key", "size", *set_exprs, "block")


def _build_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute and stage each text's signature with a unique ``row_id``.

    Fragment order does not affect the links, so a fixed-size frequency sketch is sufficient.
    """
    count_fn = partial(shingle_sets.count_shingles, similarity)
    counts = sum_vectors(texts.select("text"), count_fn, similarity.sketch_cells)
    sketch = texts.sparkSession.sparkContext.broadcast(shingle_sets.rarities(counts))

    def compute_batch_signatures(batches: Batches) -> Batches:
        return shingle_sets.compute_signatures(similarity, sketch.value, batches)

    signatures = texts.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA)
    return stage(
        signatures.selectExpr("*", "monotonically_increasing_id() AS row_id"),
        "descriptions",
    )


def _blocks(
    signatures: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the set pairs that pass the hashed bitmap filter."""
    postings = signatures.selectExpr(
        "explode(fragments) AS fragment", "row_id AS set_id"
    )
    fragment_groups = aggregate(
        postings, ["fragment"], "min(set_id) AS group", "count(*) AS n"
    )
    shared_fragments = stage(
        fragment_groups.where("n > 1").drop("n"), "shared-fragments"
    )
    members = (
        postings.join(shared_fragments, "fragment").select("group", "set_id").distinct()
    )
    members = members.join(distinct_sets, "set_id", "left_semi")

    # Replicate each set to every size class from that of its smallest possible match to its own.
    min_size_expr = f"(size * {similarity.percent} + 99) DIV 100"
    size_class_expr = f"explode(sequence({size_class(min_size_expr)}, {size_class('size')})) AS size_class"
    members = members.join(
        signatures.selectExpr("row_id AS set_id", "size", "bitmap"), "set_id"
    )
    members = stage(members.selectExpr("*", size_class_expr), "cells")
    # A hashed bitmap takes at most 1/16 of the memory of its set.
    slicing = Slicing.of(members, similarity.slice_sets, 16 * similarity.slice_shingles)
    return slicing.components(
        members, partial(shingle_sets.connect_candidates, similarity.percent)
    )


def _linked_sets(
    texts: DataFrame, rows: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return ``set_id``, ``component`` and optionally ``links`` for sets with at least one link."""
    members = rows.where("block IS NOT NULL").selectExpr(
        "*", "block AS group", "0 AS size_class"
    )
    slicing = Slicing.of(members, similarity.slice_sets, similarity.slice_shingles)
    texts = texts.select("key", "text").dropDuplicates(["key"])
    members = members.join(texts, "key").drop("doc_id", "key", "block")
    schema = members.drop("text").schema.add("shingles", "binary")
    members = members.mapInArrow(partial(shingle_sets.with_sets, similarity), schema)
    if not count_links:
        return slicing.components(
            members, partial(shingle_sets.connect_linked, similarity.percent)
        )
    count_fn = partial(shingle_sets.count_links, similarity.percent)
    edges = stage(
        slicing.compare_all(members, count_fn, "u long, v long, links long"), "links"
    )
    link_counts = aggregate(
        edges.withColumnRenamed("v", "set_id"), ["set_id"], "sum(links) AS links"
    )
    return link_counts.join(edges_to_components(edges), "set_id")
