"""Minimum-weight routes between snapped points.

Origins and destinations are struct columns with at least the fields added by ``snap_to_network``.
A routed pair has ``weight_ms`` and ``length_mm`` between the two snap points, and the door-to-door
``distance_mm``. All three are null if there is no route.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.kernels.arrays import factorize_columns
from footreach.kernels.window import Ends, cost_columns
from footreach.operators.frames import aggregate, join_lookup, union_all
from footreach.operators.routing.graph import direct_walks, totals
from footreach.operators.routing.relay import snap_key, spread, spread_towards
from footreach.operators.routing.tiles import (
    LANDMARK_COLUMNS,
    Plan,
    TiledGraph,
    build_kernel_schema,
)
from footreach.session import run_concurrently
from footreach.sources.scratch import stage, stage_and_count

WINDOW_RESULT_SCHEMA = "weight_ms long, length_mm long, is_final boolean"

_TOTAL_DISTANCE_EXPR = "origin.snap_mm + length_mm + destination.snap_mm AS distance_mm"
_SWAPPED_ENDPOINTS = "destination AS origin", "origin AS destination"
# Reversing fewer pairs than this does not justify a second pass over the links.
_FEW_PAIRS = 1000


def route_pairs(
    graph: TiledGraph, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Route pairs of ``origin`` and ``destination`` structs, with no distance limit.

    Both structs need ``x`` and ``y``. The result has the scope columns and ``columns``, which are
    expressions over the two structs, ``straight_m`` and the three route metrics.
    """
    pairs = stage(pairs, "pairs")
    fields = "way_id", "seq", "x", "y", "snap_mm"
    endpoint_cols = (
        [f"{end}.{field}" for field in fields] for end in ("origin", "destination")
    )
    graph = graph.with_ports_of(
        *(pairs.select(*graph.scope, *cols) for cols in endpoint_cols)
    )
    return _route_staged(graph, pairs, columns)


def route_from_busier_end(
    graph: TiledGraph, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Route each staged pair by searching from whichever endpoint occurs in more pairs.

    One search serves all pairs with the same source, and a long search covers much of a town. A
    destination with a thousand distant origins thus needs one backward search, not a thousand.
    """
    scope = graph.scope
    with_counts = pairs
    should_reverse = "destination_pairs > origin_pairs"
    for end in ("origin", "destination"):
        join_keys = [f"{end}_spot", *scope]
        key_expr = f"{snap_key(end)} AS {end}_spot"
        counts = aggregate(
            pairs.selectExpr(*scope, key_expr), join_keys, f"count(*) AS {end}_pairs"
        )
        with_counts = join_lookup(
            with_counts.selectExpr("*", key_expr), counts, join_keys
        )
    with_counts = with_counts.selectExpr(
        *pairs.columns, f"{should_reverse} AS is_turned"
    )
    with_counts, reverse_count = stage_and_count(
        with_counts, "pairs", "is_turned", is_bulky=True
    )
    if reverse_count < _FEW_PAIRS:
        return _route_staged(graph, pairs, columns)
    metrics = ["weight_ms", "length_mm", "distance_mm"]
    swapped = with_counts.where("is_turned").selectExpr(*scope, *_SWAPPED_ENDPOINTS)
    forward_routes, backward_routes = run_concurrently(
        pairs.sparkSession,
        partial(
            _route_staged,
            graph,
            with_counts.where("NOT is_turned").drop("is_turned"),
            columns,
        ),
        partial(
            _route_staged,
            graph.reversed(),
            swapped,
            ["origin", "destination", *metrics],
        ),
    )
    restored = backward_routes.selectExpr(*scope, *_SWAPPED_ENDPOINTS, *metrics)
    with_distance = restored.selectExpr("*", f"{graph.graph.straight_m} AS straight_m")
    return forward_routes.unionByName(with_distance.selectExpr(*scope, *columns))


def _route_staged(
    graph: TiledGraph, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    plan, work = deal_pairs(graph, pairs)
    passthrough_cols = [*graph.scope, "origin", "totals", "destination"]
    mark_count = graph.mark_count

    def route_window(links: pa.Table, rows: pa.Table) -> pa.Table:
        rows, endpoints, origin_indices = read_trips(links, rows, mark_count=mark_count)
        cost, is_final = endpoints.route(origin_indices, np.arange(len(origin_indices)))
        passthrough = {name: rows[name] for name in passthrough_cols}
        return pa.table({**passthrough, **cost_columns(cost), "is_final": is_final})

    schema = build_kernel_schema(work, passthrough_cols, WINDOW_RESULT_SCHEMA)
    unsnapped = pairs.where("origin.seq IS NULL OR destination.seq IS NULL")
    unsnapped = unsnapped.selectExpr(
        *graph.scope, "origin", "destination", "true AS is_final"
    )
    window_results = graph.run(
        plan, work, route_window, schema, LANDMARK_COLUMNS if mark_count else ()
    )
    return resolve_routes(graph, union_all([window_results, unsnapped]), columns)


def with_legs(
    graph: TiledGraph, pairs: DataFrame, with_tiles: bool = False
) -> DataFrame:
    """Add the search input columns ``source``, ``departures``, ``arrivals`` and ``totals``."""
    graph = graph.serving(pairs, "origin", "destination")
    with_ports = graph.with_port(
        graph.with_port(pairs, "origin", "_start"), "destination", "_finish"
    )
    return with_ports.selectExpr(
        *pairs.columns,
        f"{snap_key('origin')} AS source",
        f"{graph.legs('_start', 'origin.fraction', True, with_tiles)} AS departures",
        f"{graph.legs('_finish', 'destination.fraction', False, with_tiles)} AS arrivals",
        f"{totals('_start')} AS totals",
    )


def deal_pairs(graph: TiledGraph, pairs: DataFrame) -> tuple[Plan, DataFrame]:
    """Shard staged pairs within their origin tiles. Return the plan and the pairs with legs."""
    tiling = graph.tiling
    tile_key = ["tile", *graph.scope]
    tiled_pairs = pairs.selectExpr(
        "*", f"{tiling.home('origin.x', 'origin.y')} AS tile"
    )
    sources = tiled_pairs.selectExpr(*tile_key, f"{snap_key('origin')} AS source")
    pair_counts = aggregate(sources, [*tile_key, "source"], "count(*) AS pairs")
    shard_counts = tiling.shards("count(*)", "max(pairs)", "sum(pairs)")
    plan = Plan.of(aggregate(pair_counts, tile_key, *shard_counts))
    shard_expr = """pmod(hash(source), origin_shards) * destination_shards
        + pmod(hash(destination), destination_shards) AS shard"""
    return plan, with_legs(graph, tiled_pairs).join(plan.tiles, tile_key).selectExpr(
        "*", shard_expr
    )


def read_trips(
    links: pa.Table, rows: pa.Table, every_vertex: bool = False, mark_count: int = 0
) -> tuple[pa.Table, Ends, np.ndarray]:
    """Return ``with_legs`` rows sorted by source, their endpoints, and each row's origin index."""
    rows = rows.sort_by("source")
    sources, (origin_indices,) = factorize_columns(rows["source"])
    first_row_indices = np.searchsorted(origin_indices, np.arange(len(sources)))
    departures = rows["departures"].take(first_row_indices)
    return (
        rows,
        Ends(links, departures, rows["arrivals"], every_vertex, mark_count),
        origin_indices,
    )


def min_direct_walk_cost(graph: TiledGraph) -> str:
    """Return SQL for a pair's minimum cost within the segment both are snapped to, or null."""
    fractions = ["origin.fraction", "destination.fraction"][
        :: -1 if graph.backwards else 1
    ]
    same_segment = "origin.way_id = destination.way_id AND origin.seq = destination.seq"
    return f"if({same_segment}, least({', '.join(direct_walks('totals', *fractions))}), NULL)"


def resolve_routes(
    graph: TiledGraph,
    window_results: DataFrame,
    columns: Sequence[str],
    retry: Callable[[TiledGraph, DataFrame, Sequence[str]], DataFrame] = _route_staged,
) -> DataFrame:
    """Keep final window results and retry other pairs in wider windows, then across windows."""
    return resolve_routes_per_graph(
        [graph], window_results.selectExpr("*", "0 AS variant"), columns, retry
    )[0]


def resolve_routes_per_graph(
    graphs: Sequence[TiledGraph],
    window_results: DataFrame,
    columns: Sequence[str],
    retry: Callable[[TiledGraph, DataFrame, Sequence[str]], DataFrame] = _route_staged,
) -> list[DataFrame]:
    """Like ``resolve_routes``, for graphs with the same segments, indexed by ``variant``."""
    scope = graphs[0].scope

    def build_output(
        routes: DataFrame, direct_cost: str, *extra_cols: str
    ) -> DataFrame:
        network_cost = "if(weight_ms IS NULL, NULL, struct(weight_ms, length_mm))"
        return (
            routes.selectExpr("*", f"least({network_cost}, {direct_cost}) AS best")
            .selectExpr("* EXCEPT (weight_ms, length_mm)", "best.*")
            .selectExpr(
                "*", _TOTAL_DISTANCE_EXPR, f"{graphs[0].graph.straight_m} AS straight_m"
            )
            .selectExpr(*scope, *columns, *extra_cols)
        )

    pending_expr = "if(is_final, NULL, struct(origin, destination, weight_ms, length_mm)) AS unproven"
    cases = (
        f"WHEN {variant} THEN {min_direct_walk_cost(graph)}"
        for variant, graph in enumerate(graphs)
    )
    results = build_output(
        window_results,
        f"CASE variant {' '.join(cases)} END",
        "variant",
        "is_final",
        pending_expr,
    )
    results = stage(results, "routes", is_bulky=True)

    def resolve_variant(variant: int, graph: TiledGraph) -> DataFrame:
        variant_results = results.where(f"variant = {variant}")
        final = variant_results.where("is_final").drop(
            "variant", "is_final", "unproven"
        )
        pending = variant_results.where("NOT is_final").select(*scope, "unproven.*")
        if not pending.count():
            return final
        if graph.can_widen:
            retry_pairs = stage(pending.drop("weight_ms", "length_mm"), "pairs")
            return final.unionByName(retry(graph.widened(), retry_pairs, columns))
        rerouted = _relay_pairs(graph, stage(pending, "unproven-pairs"))
        return final.unionByName(
            stage(build_output(rerouted, min_direct_walk_cost(graph)), "routes")
        )

    return [resolve_variant(variant, graph) for variant, graph in enumerate(graphs)]


def _relay_pairs(graph: TiledGraph, pairs: DataFrame) -> DataFrame:
    """Replace each pair's cost, an upper bound or null, with the minimum across all windows."""
    scope = graph.scope
    pairs = stage(with_legs(graph, pairs, with_tiles=True), "unproven-pairs")
    seeds = pairs.selectExpr(*scope, "source", "inline(departures)").where(
        "weight_ms IS NOT NULL"
    )
    arrivals = pairs.selectExpr(
        *scope, "source", "weight_ms AS bound", "inline(arrivals)"
    )
    label_keys = ["source", "vertex", *scope]
    cap_expr = "if(count(bound) = count(*), max(bound), NULL) AS cap_ms"
    targets = aggregate(arrivals.where("weight_ms IS NOT NULL"), label_keys, cap_expr)
    labels = stage(
        (spread_towards if graph.mark_count else spread)(graph, seeds, targets),
        "labels",
    )

    candidates = ["if(weight_ms IS NULL, NULL, struct(weight_ms, length_mm))"]
    for leg_index in (0, 1):
        label, leg = f"label{leg_index}", f"arrivals[{leg_index}]"
        vertex_costs = labels.selectExpr(
            *label_keys, f"struct(weight_ms, length_mm) AS {label}"
        )
        pairs = join_lookup(
            pairs.selectExpr("*", f"{leg}.vertex AS vertex"), vertex_costs, label_keys
        ).drop("vertex")
        weight, length = (
            f"{label}.{field} + {leg}.{field}" for field in ("weight_ms", "length_mm")
        )
        candidates.append(
            f"if({weight} IS NULL, NULL, struct({weight} AS weight_ms, {length} AS length_mm))"
        )
    best_routes = pairs.selectExpr(
        *scope, "origin", "destination", "totals", f"least({', '.join(candidates)}) b"
    )
    return best_routes.selectExpr("* EXCEPT (b)", "b.*")
