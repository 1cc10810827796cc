"""Routing from snapped origins to network nodes. Costs exclude snap legs."""

from pyspark.sql import DataFrame

from footreach.operators.frames import aggregate
from footreach.operators.routing.relay import spread
from footreach.operators.routing.tiles import TiledGraph


def nodes_within(
    graph: TiledGraph, origins: DataFrame, id_column: str, limit_ms: int
) -> DataFrame:
    """Return the minimum cost from each origin to every ``node_id`` within ``limit_ms``."""
    scope = graph.scope
    limits = origins.selectExpr(
        *scope, f"{id_column} AS source", f"{int(limit_ms)}L AS cap_ms"
    )
    labels = spread(graph, _seeds(graph, origins, f"{id_column} AS source"), limits)
    return _min_label_per_node(
        graph, labels.where(f"weight_ms <= {int(limit_ms)}")
    ).selectExpr(*scope, f"source AS {id_column}", "node_id", "weight_ms", "length_mm")


def soonest_origin(graph: TiledGraph, origins: DataFrame, id_column: str) -> DataFrame:
    """Return the nearest origin for each reachable ``node_id``, by weight, then length, then id.

    All origins in a scope share one multi-source search, so the work scales with network size.
    """
    scope, graph = graph.scope, graph.widened()
    seeds = _seeds(graph, origins, "0L AS source", f"{id_column} AS tag")
    return _min_label_per_node(graph, spread(graph, seeds)).selectExpr(
        *scope, "node_id", f"tag AS {id_column}", "weight_ms", "length_mm"
    )


def _seeds(graph: TiledGraph, origins: DataFrame, *columns: str) -> DataFrame:
    points = origins.selectExpr(
        *graph.scope, *columns, "struct(way_id, seq, fraction) AS snap"
    )
    legs = graph.legs("port", "snap.fraction", of_origin=True, with_tiles=True)
    points_with_ports = graph.serving(points, "snap").with_port(points, "snap", "port")
    seeds = points_with_ports.selectExpr("* EXCEPT (snap, port)", f"inline({legs})")
    return seeds.where("weight_ms IS NOT NULL")


def _min_label_per_node(graph: TiledGraph, labels: DataFrame) -> DataFrame:
    """Return the minimum label per source and node: the arrival cost before any turn penalty."""
    node_labels = labels.selectExpr("*", f"{graph.graph.node_of('vertex')} AS node_id")
    if graph.graph.vertex_type == "bigint":
        return node_labels
    group_key = ["source", "node_id", *graph.scope]
    min_labels = aggregate(
        node_labels, group_key, "min(struct(weight_ms, length_mm, tag)) AS best"
    )
    return min_labels.select(*group_key, "best.*")
