"""Find the segments whose closure alone would disconnect houses from every stop.

With all stops merged into one virtual vertex, the critical segments are the bridges of the graph.
They are found by nested dissection. Each task takes one region, resolves the bridges that lead to
dead ends within it, and emits a much smaller contracted graph that preserves the connectivity of
its boundary vertices. Regions are then merged and the process repeats until no edges remain.

An edge runs from ``u`` to ``v``, where null denotes the virtual stop vertex. Its houses are
attributed to ``u``. Edges without a ``way_id`` are virtual edges that cannot be closed.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.functions import planar
from footreach.functions.geodesy import has_valid_coordinates
from footreach.kernels.arrays import concat_columns
from footreach.kernels.digraph import component_roots
from footreach.operators.frames import (
    aggregate,
    join_lookup,
    choose_task_count,
    union_all,
)
from footreach.operators.joins import broadcast_if_small, likely_matches
from footreach.operators.network import Network
from footreach.operators.snapping import snap_to_network
from footreach.operators.topology import node_islands
from footreach.session import run_concurrently
from footreach.sources.scratch import stage, stage_and_count

_SEGMENT_KEYS = ["way_id", "seq"]
_WEIGHT_COLUMNS = ["n_houses", "residents"]
_EDGE_SCHEMA = (
    "u long, v long, way_id long, seq int, n_houses long, residents long, region int"
)
_CELL_M = 1_000.0
# Regions are range-partitioned by tiles of 256x256 cells, then 16x16 cells, then single cells.
_REGION_LEVEL_SHIFTS = (8, 4, 0)
_COMPONENT_ROW_BYTES = 48


def critical_segments(
    houses: DataFrame, stops: DataFrame, network: Network, region_edges: int = 250_000
) -> DataFrame:
    """Return each critical segment's ``way_id`` and ``seq`` with the totals it would disconnect.

    ``n_houses`` and ``residents`` count only houses on other segments. Directions and barriers are
    ignored. Closing a segment also removes its stops, and no points are re-snapped.
    ``region_edges`` is the approximate number of edges per task and does not affect the result.
    """
    network = network.staged()
    loads, components = run_concurrently(
        houses.sparkSession,
        lambda: _loads(houses, stops, network),
        lambda: node_islands(network),
    )
    cell_expr = f"{planar.point_to_cell_id('x1', 'y1', _CELL_M)} AS cell"
    segments = network.segments.selectExpr(*_SEGMENT_KEYS, "node1", "node2", cell_expr)
    segments = join_lookup(segments, components.toDF("node1", "island"), ["node1"])
    segments = segments.join(loads, _SEGMENT_KEYS, "left").fillna(
        0, [*_WEIGHT_COLUMNS, "has_stop"]
    )
    segments, n_segments = stage_and_count(segments, "loaded-segments", is_bulky=True)
    non_stop_sums = (
        f"sum((1 - has_stop) * {name}) AS other_{name}" for name in _WEIGHT_COLUMNS
    )
    served_components = aggregate(
        segments, ["island"], "sum(has_stop) AS stop_segments", *non_stop_sums
    )
    served_components, n_served = stage_and_count(
        served_components.where("stop_segments > 0"), "islands"
    )
    segments = segments.join(
        broadcast_if_small(served_components, n_served * _COMPONENT_ROW_BYTES), "island"
    )

    # Closing a component's only segment with stops disconnects all of it, even if it is on a cycle.
    is_only_stop = "has_stop = 1 AND stop_segments = 1"
    only_stop_df = segments.where(is_only_stop).selectExpr(
        *_SEGMENT_KEYS, *(f"other_{w} AS {w}" for w in _WEIGHT_COLUMNS)
    )
    edges = segments.selectExpr(
        "explode(if(has_stop = 1, array(node1, node2), array(node1))) AS u",
        "if(has_stop = 1, NULL, node2) AS v",
        f"if({is_only_stop}, NULL, way_id) AS way_id",
        "seq",
        *(f"(1 - has_stop) * {name} AS {name}" for name in _WEIGHT_COLUMNS),
        "cell",
    )
    n_regions = choose_task_count(edges, n_segments / region_edges)
    tile_keys = (
        F.expr(f"shiftright({coord}, {bits})")
        for bits in _REGION_LEVEL_SHIFTS
        for coord in planar.decode_cell_id("cell")
    )
    edges = edges.repartitionByRange(n_regions, *tile_keys, "way_id", "seq")
    edges = edges.selectExpr("* EXCEPT (cell)", "spark_partition_id() AS region")
    edges = stage(edges, "edges", is_bulky=True)
    return union_all([only_stop_df, *_bridges(edges, n_regions, region_edges)]).where(
        "n_houses > 0"
    )


def _loads(houses: DataFrame, stops: DataFrame, network: Network) -> DataFrame:
    house_points = houses.selectExpr("lon", "lat", "residents", "0 AS is_stop")
    points = union_all(
        [house_points, stops.selectExpr("lon", "lat", "1 AS is_stop")]
    ).where(has_valid_coordinates())
    agg_exprs = (
        "sum(1 - is_stop) n_houses",
        "sum(residents) residents",
        "max(is_stop) has_stop",
    )
    snapped = snap_to_network(aggregate(points, ["lon", "lat"], *agg_exprs), network)
    sum_exprs = (f"sum({name}) AS {name}" for name in _WEIGHT_COLUMNS)
    return aggregate(snapped, _SEGMENT_KEYS, *sum_exprs, "max(has_stop) AS has_stop")


def _bridges(edges: DataFrame, n_regions: int, region_edges: int) -> list[DataFrame]:
    bridge_dfs = []
    while True:
        vertex_regions = edges.selectExpr(
            "explode(array(u, v)) AS vertex", "region"
        ).dropna()
        vertex_flags = aggregate(
            vertex_regions, ["vertex"], "min(region) != max(region) AS is_shared"
        )
        shared_vertices = stage(
            vertex_flags.where("is_shared").select("vertex"), "borders", is_bulky=True
        )
        boundaries = likely_matches(vertex_regions, shared_vertices, ["vertex"]).join(
            shared_vertices, "vertex", "left_semi"
        )
        boundaries = boundaries.selectExpr("vertex", "region AS side").repartition(
            n_regions, "side"
        )
        grouped = edges.repartition(n_regions, "region").groupBy("region")
        contracted = grouped.cogroup(boundaries.groupBy("side")).applyInArrow(
            _contract_region, _EDGE_SCHEMA
        )
        contracted, n_remaining = stage_and_count(
            contracted, "edges", "region IS NOT NULL"
        )
        bridges = contracted.where("region IS NULL AND way_id IS NOT NULL")
        bridge_dfs.append(bridges.select(*_SEGMENT_KEYS, *_WEIGHT_COLUMNS))
        if not n_remaining:
            return bridge_dfs
        merge_factor = max(n_regions // math.ceil(n_remaining / region_edges), 2)
        edges = contracted.where("region IS NOT NULL")
        edges = edges.selectExpr(
            "* EXCEPT (region)", f"int(region DIV {merge_factor}) AS region"
        )
        n_regions = math.ceil(n_regions / merge_factor)


def _contract_region(edges: pa.Table, boundary: pa.Table) -> pa.Table:
    """Return the resolved bridges, with a null region, and the contracted remaining edges."""
    vertex_ids = concat_columns(edges["u"], edges["v"]).drop_null().unique()
    vertex_ids = pa.concat_arrays([pa.nulls(1, vertex_ids.type), vertex_ids])
    u, v, boundary_vertices = (
        pc.index_in(column, vertex_ids).to_numpy().astype(np.int64)
        for column in (edges["u"], edges["v"], boundary["vertex"])
    )
    terminals = np.union1d(boundary_vertices, [0])
    weights = np.stack([edges[name].to_numpy() for name in _WEIGHT_COLUMNS], axis=1)
    entry_time, exit_time, bridge_child = _search_for_bridges(
        len(vertex_ids), u, v, terminals
    )
    bridges = np.flatnonzero(bridge_child >= 0)
    subtree_start = entry_time[bridge_child[bridges]]
    subtree_end = exit_time[bridge_child[bridges]]

    def sum_bridge_subtrees(vertices: np.ndarray, values: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(vertex_ids) + 1, *values.shape[1:]), dtype=np.int64)
        np.add.at(totals, entry_time[vertices] + 1, values)
        return totals.cumsum(axis=0)[subtree_end] - totals.cumsum(axis=0)[subtree_start]

    is_dead_end = sum_bridge_subtrees(terminals, np.ones_like(terminals)) == 0
    disconnected_weights = (
        sum_bridge_subtrees(u, weights)
        - weights[bridges] * (u == bridge_child)[bridges, None]
    )
    unresolved = bridges[~is_dead_end]

    # Contract each component between unresolved bridges to one vertex, linked to each of its
    # terminals (boundary or stop vertices) by two parallel edges so that neither is a bridge.
    internal_edges = np.setdiff1d(np.arange(len(u)), unresolved)
    component_root = component_roots(
        len(vertex_ids), u[internal_edges], v[internal_edges]
    )
    link_sources = terminals[component_root[terminals] != terminals].repeat(2)
    component_weights = np.zeros(
        (len(vertex_ids), len(_WEIGHT_COLUMNS)), dtype=np.int64
    )
    np.add.at(
        component_weights, component_root[u[internal_edges]], weights[internal_edges]
    )
    weighted_roots = np.flatnonzero(component_weights[1:, 0]) + 1

    def build_edges(
        src, dst, edge_weights, edge_indices=None, region=edges["region"][0]
    ) -> pa.Table:
        edge_indices = (
            pa.nulls(len(src), pa.int64()) if edge_indices is None else edge_indices
        )
        columns = {"u": vertex_ids.take(src), "v": vertex_ids.take(dst)}
        columns |= {name: edges[name].take(edge_indices) for name in _SEGMENT_KEYS}
        columns |= dict(zip(_WEIGHT_COLUMNS, edge_weights.T, strict=True))
        return pa.table(columns | {"region": pa.repeat(region, len(src))})

    dead_ends = bridges[is_dead_end]
    null_region = pa.scalar(None, pa.int32())
    return pa.concat_tables(
        [
            build_edges(
                u[dead_ends],
                v[dead_ends],
                disconnected_weights[is_dead_end],
                dead_ends,
                null_region,
            ),
            build_edges(
                component_root[u[unresolved]],
                component_root[v[unresolved]],
                weights[unresolved],
                unresolved,
            ),
            build_edges(
                link_sources,
                component_root[link_sources],
                np.zeros_like(component_weights[link_sources]),
            ),
            build_edges(
                weighted_roots, weighted_roots, component_weights[weighted_roots]
            ),
        ]
    )


def _search_for_bridges(
    n_vertices: int, u: np.ndarray, v: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Tarjan's bridge-finding DFS from ``roots``, which must reach every vertex.

    Returns each vertex's entry time (preorder index), its exit time (one past its last
    descendant's entry time), and for each edge its child endpoint if it is a bridge, otherwise -1.
    """
    adjacency = [[] for _ in range(n_vertices)]
    for edge, (src, dst) in enumerate(zip(u.tolist(), v.tolist(), strict=True)):
        adjacency[src].append((edge, dst))
        adjacency[dst].append((edge, src))
    entry_time = [-1] * n_vertices
    exit_time = [0] * n_vertices
    low_link = [0] * n_vertices
    bridge_child = [-1] * len(u)
    timer = 0
    for root in roots.tolist():
        stack = [(-1, root)] if entry_time[root] < 0 else []
        while stack:
            parent_edge, vertex = stack[-1]
            if entry_time[vertex] < 0:
                entry_time[vertex] = low_link[vertex] = timer
                timer += 1
            if adjacency[vertex]:
                edge, dst = adjacency[vertex].pop()
                if entry_time[dst] < 0:
                    stack.append((edge, dst))
                elif edge != parent_edge:
                    low_link[vertex] = min(low_link[vertex], entry_time[dst])
                continue
            stack.pop()
            exit_time[vertex] = timer
            if stack and low_link[vertex] == entry_time[vertex]:
                bridge_child[parent_edge] = vertex
            elif stack:
                low_link[stack[-1][1]] = min(low_link[stack[-1][1]], low_link[vertex])
    return np.array(entry_time), np.array(exit_time), np.array(bridge_child)
