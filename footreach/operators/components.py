"""Connected components and reachability for edge tables of any size.

Vertex ids may be numbers or strings. Tasks process bounded chunks of edges in memory, so a long
chain takes a few Spark passes instead of one per hop.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footreach.kernels.arrays import in_chunks, factorize_columns
from footreach.kernels.digraph import Digraph, component_roots, strong_roots
from footreach.operators.frames import (
    aggregate,
    join_lookup,
    choose_task_count,
    union_all,
)
from footreach.session import run_concurrently
from footreach.sources.scratch import drop_staged, stage, stage_and_count

CHUNK_EDGES = 1_000_000

# Capped because the arcs are replicated once per label bucket.
_MAX_LABEL_BUCKETS = 256


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return (``vertex``, ``component``) for undirected edges (``u``, ``v``, ``near``).

    The component id is its minimum vertex. Each chunk of edges is contracted independently, and
    vertices shared between chunks form the edges of the next, smaller pass. ``near`` is a locality
    hint that only affects performance: edges with equal values, such as a grid cell id, start in
    the same chunk.
    """
    vertex_type = edges.schema["u"].dataType.simpleString()

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, chunk_edges):
            vertex_ids, endpoints = factorize_columns(chunk["u"], chunk["v"])
            order = pc.sort_indices(vertex_ids).to_numpy()
            vertex_ids = vertex_ids.take(order)
            endpoints = np.argsort(order)[endpoints]
            roots = vertex_ids.take(component_roots(len(vertex_ids), *endpoints))
            yield pa.record_batch({"vertex": vertex_ids, "root": roots})

    edges = (
        edges.hint("rebalance", "near").sortWithinPartitions("near").select("u", "v")
    )
    levels = []
    num_chunks = None
    schema = f"vertex {vertex_type}, root {vertex_type}"
    while num_chunks != 0:
        if num_chunks == 1:
            # The last chunk's roots are final only if it is processed in a single task.
            roots = edges.coalesce(1).mapInArrow(contract_chunks, schema)
            levels.append(
                stage(roots.selectExpr("vertex", "root AS component"), "roots")
            )
            break
        if num_chunks:
            edges = edges.repartitionByRange(num_chunks, "u", "v").sortWithinPartitions(
                "u", "v"
            )
        roots = edges.mapInArrow(contract_chunks, schema)
        level = aggregate(
            roots, ["vertex"], "min(root) AS component", "collect_set(root) AS roots"
        )
        other_roots_expr = "array_remove(roots, component) AS others"
        level = stage(
            level.selectExpr("vertex", "component", other_roots_expr), "roots"
        )
        levels.append(level.drop("others"))
        edges = level.selectExpr("component AS u", "explode(others) AS v")
        num_chunks = math.ceil(edges.count() / chunk_edges)

    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(labels.toDF("component", "merged"), "component", "left")
        labels = merged.selectExpr("vertex", "coalesce(merged, component) AS component")
    return labels


def strong_components(arcs: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return (``vertex``, ``component``) for arcs ``u`` -> ``v``; omitted vertices are singletons.

    Cycles never span weakly connected components, so those are solved in parallel. Any that
    exceeds a chunk is split first: each vertex is labelled with its minimum ancestor and minimum
    descendant. If the two match, they identify its component. Arcs between vertices with
    different labels cannot be part of a cycle and are dropped.
    """
    vertex_type = arcs.schema["u"].dataType.simpleString()

    def find_local_sccs(subgraph: pa.Table) -> pa.Table:
        vertex_ids, endpoints = factorize_columns(subgraph["u"], subgraph["v"])
        return pa.table(
            {
                "vertex": vertex_ids,
                "component": vertex_ids.take(strong_roots(len(vertex_ids), *endpoints)),
            }
        )

    arcs = arcs.where("u != v").select("u", "v").distinct()
    results = []
    while True:
        arcs = stage(arcs, "arcs")
        weak_components = connected_components(
            arcs.selectExpr("*", "u AS near"), chunk_edges
        )
        arcs = join_lookup(arcs, weak_components.toDF("u", "piece"), ["u"])
        arcs = join_lookup(
            arcs, aggregate(arcs, ["piece"], "count(*) AS size"), ["piece"]
        )
        arcs, oversized_arc_count = stage_and_count(
            arcs, "pieces", f"size > {chunk_edges}"
        )
        small_subgraphs = arcs.where(f"size BETWEEN 2 AND {chunk_edges}").select(
            "piece", "u", "v"
        )
        small_subgraphs = small_subgraphs.repartition(
            choose_task_count(arcs), "piece"
        ).groupBy("piece")
        results.append(
            stage(
                small_subgraphs.applyInArrow(
                    find_local_sccs, f"vertex {vertex_type}, component {vertex_type}"
                ),
                "cycles",
            )
        )
        if not oversized_arc_count:
            return union_all(results)

        arcs = arcs.where(f"size > {chunk_edges}").select("u", "v")
        min_ancestors = _find_min_ancestors(arcs).toDF("vertex", "above")
        min_descendants = _find_min_ancestors(arcs.toDF("v", "u")).toDF(
            "vertex", "below"
        )
        labels = stage(min_ancestors.join(min_descendants, "vertex"), "labels")
        results.append(
            labels.where("above = below").selectExpr("vertex", "above.vertex component")
        )
        unresolved = labels.where("above != below")
        arcs = arcs.join(unresolved.withColumnRenamed("vertex", "u"), "u").join(
            unresolved.withColumnRenamed("vertex", "v"), ["v", "above", "below"]
        )
        arcs = arcs.select("u", "v")


def relabel(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace vertex ids in ``columns`` with component ids, leaving unmatched ids unchanged."""
    for column in columns:
        labelled = join_lookup(df, components.toDF(column, "_label"), [column])
        df = labelled.selectExpr(
            f"* EXCEPT ({column}, _label)", f"coalesce(_label, {column}) AS {column}"
        )
    return df


@dataclass(frozen=True)
class Condensation:
    """A graph's strongly connected components and the ``arcs`` (``u`` -> ``v``) between them.

    ``members`` has columns (``vertex``, ``component``); omitted vertices are singleton components.
    """

    members: DataFrame
    arcs: DataFrame

    def reached(
        self, targets: DataFrame, sources: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the targets reachable from a source with the same ``key``.

        In both inputs, the ``piece`` column holds the component id.
        """
        cross_component = targets.join(sources, [*key, "piece"], "left_anti")
        entry_components = (
            self.arcs.select("v").union(sources.select("piece")).toDF("u")
        )
        reversed_arcs = self.arcs.join(entry_components, "u", "left_semi").selectExpr(
            "v AS u", "u AS v"
        )
        # A hash collision between components can only cause a false positive, never drop a target.
        cross_component = cross_component.selectExpr("*", "xxhash64(piece) AS label")
        upstream = propagate_labels(
            cross_component.selectExpr("label", "piece AS vertex"), reversed_arcs
        )
        candidates = cross_component.join(
            sources.withColumnRenamed("piece", "_start"), list(key)
        )
        reachable = candidates.join(
            upstream.toDF("label", "_start"), ["label", "_start"], "left_semi"
        )
        same_component = targets.join(sources, [*key, "piece"], "left_semi")
        return same_component.unionByName(reachable.select(*targets.columns).distinct())


def condense(edges: DataFrame, arcs: DataFrame) -> Condensation:
    """Build the condensation of a graph with undirected ``edges`` and directed ``arcs``.

    ``edges`` has the schema that ``connected_components`` expects.
    """
    undirected_components = stage(connected_components(edges), "blobs")
    arcs = stage(
        relabel(arcs.select("u", "v"), undirected_components, "u", "v")
        .where("u != v")
        .distinct(),
        "arcs",
    )
    sccs = strong_components(arcs)
    members = relabel(undirected_components, sccs, "component").union(
        sccs.join(undirected_components, "vertex", "left_anti")
    )
    component_arcs = relabel(arcs, sccs, "u", "v").where("u != v").distinct()
    return Condensation(stage(members, "members"), stage(component_arcs, "arcs"))


def propagate_labels(
    sources: DataFrame, arcs: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Propagate the BIGINT ``label`` of each source ``vertex`` along arcs from ``u`` to ``v``.

    Returns one row per label and reachable vertex, including its sources. Labels are hashed into
    buckets, and each combination of label bucket and arc chunk is processed independently.
    """

    def traverse_chunk(chunk: pa.Table, seeds: pa.Table) -> pa.Table:
        seeds = seeds.sort_by("label")
        vertex_ids, (tails, heads) = factorize_columns(chunk["u"], chunk["v"])
        labels, (seed_label_idx,) = factorize_columns(seeds["label"])
        seed_vertex_idx = (
            pc.index_in(seeds["vertex"], vertex_ids).to_numpy().astype(np.int64)
        )
        label_idx, vertex_idx = Digraph(
            len(vertex_ids), tails, heads, np.zeros(len(tails))
        ).closure(seed_label_idx, seed_vertex_idx)
        return pa.table(
            {"label": labels.take(label_idx), "vertex": vertex_ids.take(vertex_idx)}
        )

    (arcs, num_arcs), visited = run_concurrently(
        arcs.sparkSession,
        partial(stage_and_count, arcs.select("u", "v").dropna(), "arcs"),
        partial(stage, sources.select("label", "vertex").distinct(), "reached"),
    )
    frontier = visited
    num_chunks = max(math.ceil(num_arcs / chunk_edges), 1)
    # Hash on both endpoints so that a high-degree vertex does not skew a single chunk.
    chunk_expr = f"pmod(xxhash64(u, v), {num_chunks}) AS chunk"
    num_buckets = min(choose_task_count(arcs), _MAX_LABEL_BUCKETS)
    group_keys = ["chunk", "bucket"]
    while True:
        seeds = frontier.join(
            arcs.selectExpr("u AS vertex", chunk_expr).distinct(), "vertex"
        )
        seeds = seeds.selectExpr("*", f"pmod(xxhash64(label), {num_buckets}) AS bucket")
        replicated_arcs = arcs.selectExpr(
            "*", chunk_expr, f"explode(sequence(0L, {num_buckets - 1})) AS bucket"
        )
        sides = [
            side.repartition(max(num_chunks, num_buckets), *group_keys)
            for side in (replicated_arcs, seeds)
        ]
        cogrouped = sides[0].groupBy(*group_keys).cogroup(sides[1].groupBy(*group_keys))
        previous_staged = frontier, visited
        frontier = stage(
            cogrouped.applyInArrow(traverse_chunk, visited.schema).subtract(visited),
            "frontier",
        )
        if num_chunks == 1 or frontier.isEmpty():
            return visited.union(frontier)
        visited = stage(visited.union(frontier), "reached")
        drop_staged(*previous_staged)


def _find_min_ancestors(arcs: DataFrame) -> DataFrame:
    """Label each vertex with the minimum, in hash order, of the vertices that can reach it.

    Uses pointer jumping to converge faster on long chains: each vertex also inherits the label of
    its current minimum ancestor.
    """
    vertices = arcs.selectExpr("explode(array(u, v)) AS vertex").distinct()
    labels = vertices.selectExpr(
        "vertex", "struct(xxhash64(vertex) AS draw, vertex) AS label"
    )
    state = labels
    while True:
        shortcuts = labels.selectExpr("label.vertex AS u", "vertex AS v")
        messages = join_lookup(
            arcs.unionByName(shortcuts), labels.toDF("u", "label"), ["u"], "inner"
        )
        messages = messages.selectExpr("v AS vertex", "label")
        candidates = union_all([messages, labels.selectExpr("*", "label AS previous")])
        min_labels = aggregate(
            candidates, ["vertex"], "min(label) AS label", "min(previous) AS previous"
        )
        previous_state = state
        state = stage(min_labels, "labels")
        drop_staged(previous_state)
        labels = state.drop("previous")
        if state.where("label != previous").isEmpty():
            return labels
