"""Routing for an explicit list of origin-destination pairs.

Pairs far outnumber points, so each pair is shuffled as just two ids. A point and its legs are sent
once to each task that needs them.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.kernels.window import Ends, cost_columns
from footreach.operators.frames import aggregate, join_lookup, union_all
from footreach.operators.routing.catchments import group_by_snap_point, legged_points
from footreach.operators.routing.tiles import Plan, TiledGraph, build_kernel_schema
from footreach.operators.routing.trips import (
    WINDOW_RESULT_SCHEMA,
    route_from_busier_end,
    resolve_routes,
)
from footreach.sources.scratch import stage

_ENDPOINT_COLUMNS = ("origin", "destination")


def route_listed(
    graph: TiledGraph,
    origins: DataFrame,
    destinations: DataFrame,
    pairs: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Route pairs of ``origin_id`` and ``destination_id``, as ``route_pairs`` does.

    Both ids reference the ``point_id`` of a snapped point. Pairs with an unknown id are dropped.
    """
    graph = graph.with_ports_of(origins, destinations)
    scope, (plan, sharded_pairs) = graph.scope, _dealt_pairs(graph, origins, pairs)
    points = stage(legged_points(graph, origins, destinations), "points", is_bulky=True)

    def assign_points_to_tasks(endpoint: str, **extra_keys: str) -> DataFrame:
        join_keys = {f"{endpoint}_id": f"{endpoint}.point_id", **extra_keys}
        keyed_points = points.selectExpr(
            "*", *(f"{value} AS {name}" for name, value in join_keys.items())
        )
        tasks = sharded_pairs.select(
            "tile", *scope, "shard", f"{endpoint}_id"
        ).distinct()
        return join_lookup(
            tasks,
            keyed_points.where(f"{endpoint} IS NOT NULL"),
            [*join_keys, *scope],
            "inner",
        )

    def route_window(links: pa.Table, rows: pa.Table) -> pa.Table:
        return _route_in_window(links, rows, scope)

    task_origins = assign_points_to_tasks(
        "origin", tile=graph.tiling.home("origin.x", "origin.y")
    )
    task_rows = union_all(
        [sharded_pairs, task_origins, assign_points_to_tasks("destination")]
    )
    schema = build_kernel_schema(
        task_rows, [*scope, "origin", "totals", "destination"], WINDOW_RESULT_SCHEMA
    )
    window_results = graph.run(plan, task_rows, route_window, schema)
    return resolve_routes(graph, window_results, columns, route_from_busier_end)


def _dealt_pairs(
    graph: TiledGraph, origins: DataFrame, pairs: DataFrame
) -> tuple[Plan, DataFrame]:
    """Return the plan and the pairs, each assigned its origin's ``tile`` and a ``shard`` of it."""
    scope = graph.scope
    tiling = graph.tiling
    tile_key = ["tile", *graph.scope]
    origin_tiles = origins.selectExpr(
        *scope, "point_id AS origin_id", f"{tiling.home('x', 'y')} AS tile"
    )
    tiled_pairs = join_lookup(
        pairs, origin_tiles.distinct(), ["origin_id", *scope], "inner"
    )
    tiled_pairs = stage(
        tiled_pairs.select(*tile_key, "origin_id", "destination_id"),
        "pairs",
        is_bulky=True,
    )
    pair_counts = aggregate(tiled_pairs, [*tile_key, "origin_id"], "count(*) AS pairs")
    shard_counts = tiling.shards("count(*)", "max(pairs)", "sum(pairs)")
    plan = Plan.of(aggregate(pair_counts, tile_key, *shard_counts))
    shard_expr = """pmod(hash(origin_id), origin_shards) * destination_shards
        + pmod(hash(destination_id), destination_shards) AS shard"""
    return plan, tiled_pairs.join(plan.tiles, tile_key).selectExpr(
        *tiled_pairs.columns, shard_expr
    )


def _route_in_window(links: pa.Table, rows: pa.Table, scope: Sequence[str]) -> pa.Table:
    """Route the pairs of one task. Rows with null ``legs`` are pairs; the rest are points."""
    origins, destinations = (
        rows.filter(rows[endpoint].is_valid()) for endpoint in _ENDPOINT_COLUMNS
    )
    origins, source_by_origin = group_by_snap_point(origins)
    trips = rows.select(["origin_id", "destination_id"]).filter(rows["legs"].is_null())
    for endpoint, points in zip(
        _ENDPOINT_COLUMNS, (origins, destinations), strict=True
    ):
        index_lookup = pa.table(
            {
                f"{endpoint}_id": points[f"{endpoint}_id"],
                endpoint: np.arange(points.num_rows),
            }
        )
        trips = trips.join(
            index_lookup, f"{endpoint}_id", join_type="inner", use_threads=False
        )
    origin_idx, destination_idx = (
        column.to_numpy()
        for column in trips.select(_ENDPOINT_COLUMNS).sort_by("origin").columns
    )
    cost, is_final = Ends(links, origins["legs"], destinations["legs"]).route(
        source_by_origin[origin_idx], destination_idx
    )
    return pa.table(
        {
            **{
                name: origins[name].take(origin_idx)
                for name in (*scope, "origin", "totals")
            },
            "destination": destinations["destination"].take(destination_idx),
            **cost_columns(cost),
            "is_final": is_final,
        }
    )
