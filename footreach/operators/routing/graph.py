"""Convert a network with turn costs to a plain weighted graph.

Under the built-in turn rules a shortest path never needs a U-turn, since skipping it is always
allowed and never costs more. The remaining turn costs depend only on the node: a signal adds a
penalty to its outgoing edges, and a barrier blocks them. The graph therefore has one vertex per
node and one link per segment, which avoids the much larger turn table. A surcharge for restricted
ways adds a second vertex to their nodes. Only a custom turn rule requires one link per turn.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from footreach.functions import planar
from footreach.functions.geodesy import haversine_m
from footreach.functions.sql import round_half_up
from footreach.operators.frames import aggregate, union_all
from footreach.operators.network import Network
from footreach.sources.scratch import stage

# Maps each segment direction to its (start, end) endpoint numbers.
_ENDPOINTS_BY_DIRECTION = {"forward": (1, 2), "backward": (2, 1)}
_POSITION_COLUMNS = ("x1", "y1", "x2", "y2")


@dataclass(frozen=True)
class Graph:
    """Links between vertices, plus the ports that connect snapped points to those vertices.

    ``links`` has ``tail`` at (``x1``, ``y1``), ``head`` at (``x2``, ``y2``), ``length_mm``, the
    weights ``forward_ms`` and ``backward_ms`` (null if closed) and ``way_id``. ``ports`` has a
    ``port`` struct per ``way_id`` and ``seq``. A vertex is a node id, or a string prefixed
    with one. ``is_clustered`` and ``is_on_sphere`` are copied from the network.
    """

    links: DataFrame
    ports: DataFrame
    scope: tuple[str, ...]
    vertex_type: str
    is_clustered: bool
    is_on_sphere: bool

    @property
    def straight_m(self) -> str:
        """SQL for the straight-line distance between the ``origin`` and ``destination`` structs."""
        if self.is_on_sphere:
            return haversine_m(
                "origin.lon", "origin.lat", "destination.lon", "destination.lat"
            )
        return planar.distance("origin.x", "origin.y", "destination.x", "destination.y")

    def node_of(self, vertex: str) -> str:
        """Return SQL that extracts the node id from a vertex."""
        return (
            vertex
            if self.vertex_type == "bigint"
            else f"bigint(split_part({vertex}, '/', 1))"
        )


def build_graph(network: Network) -> Graph:
    """Build the smallest graph that preserves the network's least-cost paths."""
    if network.has_custom_turns:
        return _graph_of_turns(network)
    if network.surcharged:
        return _graph_of_layers(network)
    segments = _with_vertices(network.segments, "node{end}", with_tolls=True)
    links = segments.selectExpr(
        *network.scope, *_segment_link_columns("forward", "true", "true")
    )
    return _assemble_graph(links, segments, network, "bigint")


def graph_with_openings(network: Network) -> Graph:
    """Build a graph with one vertex per node and additional weights for opened barriers.

    A link blocked by a barrier stores its unblocked weight in ``opened_forward_ms`` or
    ``opened_backward_ms``. Each port stores its barrier-free equivalent in ``opened``.
    """
    segments = _with_vertices(network.segments, "node{end}", with_tolls=True)
    penalties = {end: f"if(signal{end}, signal_ms, 0L)" for end in (1, 2)}
    opened_columns = (
        f"if(barrier{start}, {penalties[start]} + {direction}_ms, NULL) AS opened_{direction}_ms"
        for direction, (start, _) in _ENDPOINTS_BY_DIRECTION.items()
    )
    links = segments.selectExpr(
        *network.scope,
        *_segment_link_columns("forward", "true", "true"),
        *opened_columns,
    )
    port = _port_struct(
        *(f"{penalty} AS toll{end}" for end, penalty in penalties.items())
    )
    return _assemble_graph(links, segments, network, "bigint", f"{port} AS opened")


def toll_ms(end: int) -> str:
    """Return SQL for the penalty of entering a segment at endpoint 1 or 2; null at a barrier."""
    return (
        f"CASE WHEN barrier{end} THEN NULL WHEN signal{end} THEN signal_ms ELSE 0L END"
    )


def leg_fields(
    port: str, fraction: str, direction: str, leaving: bool
) -> dict[str, str]:
    """Return SQL fields for the leg between a snap point and a vertex, in one segment direction.

    A departure leg covers the edge after the snap point. An arrival leg covers the edge before
    it and includes the entry penalty.
    """
    start, end = _ENDPOINTS_BY_DIRECTION[direction]
    weight = f"{port}.{direction}_ms"
    length = f"{port}.length_mm"
    weight_before = _partial_edge_total(fraction, weight, direction)
    length_before = _partial_edge_total(fraction, length, direction)
    endpoint = end if leaving else start
    return {
        "vertex": f"{port}.{direction}_{'end' if leaving else 'start'}",
        "weight_ms": (
            f"{weight} - {weight_before}"
            if leaving
            else f"{port}.toll{endpoint} + {weight_before}"
        ),
        "length_mm": f"{length} - {length_before}" if leaving else length_before,
        "x": f"{port}.x{endpoint}",
        "y": f"{port}.y{endpoint}",
    }


def totals(port: str) -> str:
    """Return a SQL struct of the segment length and weights used by ``direct_walks``."""
    return f"struct({port}.length_mm, {port}.forward_ms, {port}.backward_ms)"


def direct_walks(segment: str, start_fraction: str, end_fraction: str) -> list[str]:
    """Return per-direction SQL costs between two fractions of a segment; null if not applicable."""
    costs = []
    for direction, comparison in (("forward", ">="), ("backward", "<=")):
        weight, length = (
            f"{_partial_edge_total(end_fraction, total, direction)} - {_partial_edge_total(start_fraction, total, direction)}"
            for total in (f"{segment}.{direction}_ms", f"{segment}.length_mm")
        )
        condition = f"{end_fraction} {comparison} {start_fraction} AND {segment}.{direction}_ms IS NOT NULL"
        costs.append(
            f"if({condition}, struct({weight} AS weight_ms, {length} AS length_mm), NULL)"
        )
    return costs


def _partial_edge_total(fraction: str, total: str, direction: str) -> str:
    """Return SQL for the portion of an edge's weight or length before a snap point."""
    forward = round_half_up(f"{fraction} * {total}")
    return forward if direction == "forward" else f"({total} - {forward})"


def _with_vertices(
    segments: DataFrame, vertex_template: str, with_tolls: bool
) -> DataFrame:
    """Add templated start and end vertex columns for both directions, plus the entry penalties."""
    vertex_columns = [
        f"{vertex_template.format(direction=direction, end=end)} AS {direction}_{side}"
        for direction, endpoints in _ENDPOINTS_BY_DIRECTION.items()
        for side, end in zip(("start", "end"), endpoints, strict=True)
    ]
    penalty_columns = [
        f"{toll_ms(end) if with_tolls else '0L'} AS toll{end}" for end in (1, 2)
    ]
    return segments.selectExpr("*", *vertex_columns, *penalty_columns)


def _port_struct(*fields: str) -> str:
    direction_fields = [
        f"{direction}_{suffix}"
        for direction in _ENDPOINTS_BY_DIRECTION
        for suffix in ("ms", "start", "end")
    ]
    return f"struct({', '.join([*_POSITION_COLUMNS, 'length_mm', *fields, *direction_fields])})"


def _assemble_graph(
    links: DataFrame,
    segments: DataFrame,
    network: Network,
    vertex_type: str,
    *port_fields: str,
) -> Graph:
    port = _port_struct("toll1", "toll2", *port_fields)
    ports = segments.selectExpr(*network.scope, "way_id", "seq", f"{port} AS port")
    layout_flags = network.is_clustered, network.is_on_sphere
    return Graph(links, ports, network.scope, vertex_type, *layout_flags)


def _segment_link_columns(
    direction: str, has_forward: str, has_backward: str
) -> list[str]:
    """Return the columns of a segment link that connects the vertices of the given direction."""
    tail, head = ("start", "end") if direction == "forward" else ("end", "start")
    return [
        f"{direction}_{tail} AS tail",
        f"{direction}_{head} AS head",
        *_POSITION_COLUMNS,
        "way_id",
        "length_mm",
        f"if({has_forward}, toll1 + forward_ms, NULL) AS forward_ms",
        f"if({has_backward}, toll2 + backward_ms, NULL) AS backward_ms",
    ]


def _node_link_columns(
    tail: str, head: str, forward_ms: str, backward_ms: str
) -> list[str]:
    """Return the columns of a zero-length link between two vertices of the node at ``x``, ``y``."""
    return [
        f"{tail} AS tail",
        f"{head} AS head",
        *(f"{name[0]} AS {name}" for name in _POSITION_COLUMNS),
        "0L AS length_mm",
        f"bigint({forward_ms}) AS forward_ms",
        f"bigint({backward_ms}) AS backward_ms",
    ]


def _graph_of_layers(network: Network) -> Graph:
    """Build a graph with restricted edges in a second layer, surcharged on entry but not exit."""
    scope = network.scope
    vertex_template = "concat(node{end}, if({direction}_restricted AND entry_ms > 0, '/restricted', ''))"
    segments = _with_vertices(network.segments, vertex_template, with_tolls=True)
    is_same_layer = "forward_start = backward_end"
    transitions = segments.where(
        "(forward_restricted OR backward_restricted) AND entry_ms > 0"
    )
    transitions = transitions.selectExpr(
        "*", "stack(2, node1, x1, y1, node2, x2, y2) AS (node, x, y)"
    )
    links = [
        segments.selectExpr(
            *scope, *_segment_link_columns("forward", "true", is_same_layer)
        ),
        segments.where(f"NOT {is_same_layer}").selectExpr(
            *scope, *_segment_link_columns("backward", "false", "true")
        ),
        transitions.selectExpr(
            *scope,
            *_node_link_columns(
                "string(node)", "concat(node, '/restricted')", "entry_ms", "0"
            ),
        ),
    ]
    return _assemble_graph(union_all(links), segments, network, "string")


def _graph_of_turns(network: Network) -> Graph:
    """Build a graph with two vertices per directed edge and one link per turn between edges."""
    scope = network.scope
    vertex_template = "concat_ws('/', node{end}, way_id, seq, '{direction}')"
    segments = _with_vertices(network.segments, vertex_template, with_tolls=False)
    turns = network.prepared and network.prepared.turn_links
    if turns is None:
        turns = stage(turn_links(network), "turn-links", is_bulky=True)
    links = [
        segments.selectExpr(*scope, *_segment_link_columns("forward", "true", "false")),
        segments.selectExpr(
            *scope, *_segment_link_columns("backward", "false", "true")
        ),
        turns,
    ]
    return _assemble_graph(union_all(links), segments, network, "string")


def turn_links(network: Network) -> DataFrame:
    """Return one link per turn, from the end of one edge to the start of the next."""
    scope = network.scope
    join_key = ["via_node", *network.scope]
    unpivot_endpoints = "stack(2, node1, x1, y1, node2, x2, y2) AS (via_node, x, y)"
    node_positions = aggregate(
        network.segments.selectExpr(*scope, unpivot_endpoints),
        join_key,
        "min(x) x",
        "min(y) y",
    )
    turns = network.turns().join(node_positions, join_key)
    tail, head = (
        f"concat_ws('/', via_node, {side}_way_id, {side}_seq,"
        f" if({side}_forward, 'forward', 'backward'))"
        for side in ("from", "to")
    )
    weight = "if(weight_ms < 0, raise_error('a turn rule gave a negative penalty'), weight_ms)"
    return turns.selectExpr(*scope, *_node_link_columns(tail, head, weight, "NULL"))
