"""Path reconstruction for routed pairs: the nodes and ways that each route traverses."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.kernels.arrays import grouped_lists
from footreach.kernels.trace import trace
from footreach.kernels.window import as_costs
from footreach.operators.frames import aggregate
from footreach.operators.routing.relay import snap_key, spread
from footreach.operators.routing.tiles import TiledGraph, build_kernel_schema
from footreach.operators.routing.trips import (
    deal_pairs,
    min_direct_walk_cost,
    read_trips,
    with_legs,
)
from footreach.sources.scratch import stage, stage_and_count

# A corridor search emits every vertex it visits, so limit the number of searches per task.
_FEW_ENDPOINTS_THRESHOLD = 16


def trace_routes(graph: TiledGraph, routes: DataFrame) -> DataFrame:
    """Add ``node_path`` and ``way_ids`` to pairs with known minimum ``weight_ms``, ``length_mm``.

    ``node_path`` lists the nodes between edges of one shortest path, from origin to destination.
    ``way_ids`` is the set of ways on which any shortest path covers more than 0 mm.
    """
    is_direct = f"{min_direct_walk_cost(graph)} <=> struct(weight_ms, length_mm)"
    endpoint_ways = f"""array(
        if(walks_first OR ({is_direct} AND length_mm > 0), origin.way_id, NULL),
        if(walks_last, destination.way_id, NULL))"""
    nodes = "vertices"
    if graph.graph.vertex_type != "bigint":
        nodes = f"transform(vertices, v -> {graph.graph.node_of('v')})"
        previous_node = graph.graph.node_of("vertices[i - 1]")
        nodes = f"filter({nodes}, (node, i) -> i = 0 OR node != {previous_node})"
    return _trace_routes(graph, routes).selectExpr(
        *routes.columns,
        f"if({is_direct}, array(), {nodes}) AS node_path",
        f"array_compact(array_union(ways, {endpoint_ways})) AS way_ids",
    )


def _trace_routes(graph: TiledGraph, routes: DataFrame) -> DataFrame:
    """Trace routes per window. Retry those that may leave it in wider windows, then corridors."""
    passthrough_columns = [*routes.columns, "totals"]
    plan, task_rows = deal_pairs(graph, stage(routes, "pairs", is_bulky=True))
    schema = build_kernel_schema(
        task_rows,
        passthrough_columns,
        f"vertices array<{graph.graph.vertex_type}>, ways array<long>,"
        " walks_first boolean, walks_last boolean, is_complete boolean",
    )

    def kernel(links: pa.Table, rows: pa.Table) -> pa.Table:
        return _trace_in_window(links, rows, passthrough_columns)

    traced = graph.run(plan, task_rows, kernel, schema, link_columns=["way_id"])
    traced, incomplete_count = stage_and_count(
        traced, "traces", "NOT is_complete", is_bulky=True
    )
    if not incomplete_count:
        return traced
    complete = traced.where("is_complete")
    incomplete = traced.where("NOT is_complete")
    incomplete = incomplete.select(*routes.columns)
    if graph.can_widen:
        return complete.unionByName(_trace_routes(graph.widened(), incomplete))
    trips = with_legs(graph, incomplete, with_tiles=True)
    trips = stage(
        trips.selectExpr("*", f"{snap_key('destination')} AS target"), "trips"
    )
    group_key = ["source", "target", *graph.scope]
    corridors = stage(_corridors(graph, trips), "corridors").groupBy(*group_key)
    return complete.unionByName(
        corridors.cogroup(trips.groupBy(*group_key)).applyInArrow(kernel, schema)
    )


def _trace_in_window(
    links: pa.Table, rows: pa.Table, passthrough_columns: Sequence[str]
) -> pa.Table:
    # Sort so that tie-breaking between equal-cost routes does not depend on shuffle order.
    links = links.sort_by([("tail", "ascending"), ("head", "ascending")])
    rows, endpoints, origin_idx = read_trips(links, rows, every_vertex=True)
    window = endpoints.window
    traces, is_complete = trace(
        endpoints, origin_idx, as_costs(rows["weight_ms"], rows["length_mm"])
    )
    arc_trip_idx, arc_idx = traces.arcs[:, window.graph.costs[traces.arcs[1]].imag > 0]
    link_idx = np.mod(window.graph.given_as[arc_idx], max(links.num_rows, 1))
    step_trip_idx, vertex_idx = traces.steps
    return pa.table(
        {
            **{name: rows[name] for name in passthrough_columns},
            "vertices": grouped_lists(
                step_trip_idx, window.names.take(vertex_idx), rows.num_rows
            ),
            "ways": grouped_lists(
                arc_trip_idx,
                links["way_id"].combine_chunks().take(link_idx),
                rows.num_rows,
            ),
            "walks_first": traces.walks_first,
            "walks_last": traces.walks_last,
            "is_complete": is_complete,
        }
    )


def _corridors(graph: TiledGraph, trips: DataFrame) -> DataFrame:
    """Return, per trip, all links incident to a vertex on its shortest paths, across all tiles.

    A vertex is on a shortest path if its costs from the origin and to the destination sum to the
    trip's cost. The result is a borderless window whose size is roughly linear in route length.
    """
    scope = graph.scope
    graph = replace(
        graph, tiling=replace(graph.tiling, max_origins=_FEW_ENDPOINTS_THRESHOLD)
    )

    def compute_vertex_costs(
        search_graph: TiledGraph, endpoint: str, legs_column: str
    ) -> DataFrame:
        sources = trips.selectExpr(
            *scope, f"{endpoint} AS source", "weight_ms AS limit_ms", legs_column
        )
        limits = aggregate(sources, ["source", *scope], "max(limit_ms) AS cap_ms")
        seeds = sources.selectExpr(*scope, "source", f"inline({legs_column})")
        labels = spread(search_graph, seeds.where("weight_ms IS NOT NULL"), limits)
        cost = f"struct(weight_ms, length_mm) AS {endpoint}_cost"
        return labels.selectExpr(*scope, f"source AS {endpoint}", "vertex", cost)

    route_vertices = (
        trips.select(*scope, "source", "target", "weight_ms", "length_mm")
        .distinct()
        .join(
            compute_vertex_costs(graph.reversed(), "target", "arrivals"),
            ["target", *scope],
        )
        .join(
            compute_vertex_costs(graph, "source", "departures"),
            ["source", "vertex", *scope],
        )
        .where("source_cost.weight_ms + target_cost.weight_ms = weight_ms")
        .where("source_cost.length_mm + target_cost.length_mm = length_mm")
        .select(*scope, "source", "target", "vertex")
    )
    links = graph.graph.links.selectExpr(
        *scope,
        *graph.link_columns(),
        "way_id",
        "bigint(NULL) AS tail_home",
        "bigint(NULL) AS head_home",
        "explode(array(tail, head)) AS vertex",
    )
    return links.join(route_vertices, ["vertex", *scope]).drop("vertex")
