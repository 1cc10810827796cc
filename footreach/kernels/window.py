"""Shortest-path routing within one network window, with a check for global optimality.

A border vertex has links outside the window. A route that uses any of them must first reach the
border and later re-enter from it. Its cost is therefore at least the minimum exit cost plus the
minimum entry cost, and a local route that does not exceed this lower bound is globally optimal.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footreach.kernels.arrays import floats, concat_columns, factorize_columns
from footreach.kernels.digraph import (
    UNREACHED,
    Digraph,
    Goals,
    Legs,
    Seeds,
    component_roots,
    join_chains,
    least,
)
from footreach.kernels.guide import FAR_MS, Guide, as_marks

# Up to this many labels, searching the whole window is cheaper than computing what to prune.
_CHEAP_SEARCH_LABELS = 10_000
# An arc that weighs as much as a long walk would force searches that need it to explore the
# whole window first.
_HEAVY_ARC_MS = 1_000_000


def as_costs(weight_ms: pa.Array, length_mm: pa.Array) -> np.ndarray:
    """Pack weight and length columns into complex costs. A null weight means impassable."""
    costs = np.empty(len(weight_ms), dtype=complex)
    costs.real, costs.imag = floats(weight_ms), floats(length_mm)
    costs[np.isinf(costs.real)] = UNREACHED
    return costs


def cost_columns(costs: np.ndarray) -> dict[str, pa.Array]:
    """Unpack complex costs into weight and length columns; the inverse of ``as_costs``."""
    is_unreached = np.isinf(costs.real)
    finite_costs = np.where(is_unreached, 0, costs)
    return {
        "weight_ms": pa.array(finite_costs.real.astype(np.int64), mask=is_unreached),
        "length_mm": pa.array(finite_costs.imag.astype(np.int64), mask=is_unreached),
    }


class GraphWindow:
    """A directed graph built from the links of one task.

    Two virtual vertices represent the rest of the network: every border vertex has a zero-cost arc
    to ``exit``, and ``entry`` has one to every border vertex. If ``required_vertices`` is given,
    chains of intermediate vertices are contracted, preserving the required and border vertices.
    """

    def __init__(self, links: pa.Table, required_vertices: pa.Array | None = None):
        names, endpoints = factorize_columns(links["tail"], links["head"])
        forward = as_costs(links["forward_ms"], links["length_mm"])
        backward = as_costs(links["backward_ms"], links["length_mm"])
        homes = concat_columns(links["tail_home"], links["head_home"])
        border_endpoints = names.take(
            endpoints.ravel()[homes.is_valid().to_numpy(zero_copy_only=False)]
        )
        if required_vertices is not None:
            keep_mask = pc.is_in(
                names, pa.concat_arrays([required_vertices, border_endpoints])
            ).to_numpy(zero_copy_only=False)
            endpoints, (forward, backward) = join_chains(
                endpoints, keep_mask, [forward, backward]
            )
            remaining, endpoints = np.unique(endpoints, return_inverse=True)
            names = names.take(remaining)

        self.names = names
        self.exit, self.entry, self.size = (len(names) + offset for offset in range(3))
        self.is_border, self.home = np.zeros(self.size, dtype=bool), np.zeros(
            self.size, np.int64
        )
        border_endpoints = self.vertices(border_endpoints, self.exit)
        self.is_border[border_endpoints], self.home[border_endpoints] = (
            True,
            homes.drop_null().to_numpy(),
        )
        border = np.flatnonzero(self.is_border)
        self._two_way = endpoints[
            :, np.isfinite(forward.real) & np.isfinite(backward.real)
        ]
        self.graph = Digraph(
            self.size,
            np.concatenate(
                [endpoints[0], endpoints[1], border, np.full(len(border), self.entry)]
            ),
            np.concatenate(
                [endpoints[1], endpoints[0], np.full(len(border), self.exit), border]
            ),
            np.concatenate([forward, backward, np.zeros(2 * len(border))]),
        )

    def vertices(
        self, names: pa.Array | pa.ChunkedArray, default_index: int
    ) -> np.ndarray:
        """Map vertex names to their indices in this window, or to ``default_index`` if absent."""
        return (
            pc.index_in(names, self.names)
            .fill_null(default_index)
            .to_numpy()
            .astype(np.int64)
        )

    def marks(self, links: pa.Table, count: int) -> np.ndarray:
        """Return each vertex's landmark costs. Virtual vertices get the sentinel ``FAR_MS``."""
        landmark_costs = np.empty((self.size, count))
        for end in ("tail", "head"):
            landmark_costs[self.vertices(links[end], self.exit)] = as_marks(
                links[f"{end}_marks"], count
            )
        landmark_costs[self.exit :] = FAR_MS
        return landmark_costs

    def legs(self, column: pa.ChunkedArray, default_index: int) -> Legs:
        """Convert a list column with two legs per point to ``Legs``."""
        flat_legs = column.combine_chunks().flatten()
        vertex = self.vertices(flat_legs.field("vertex"), default_index)
        cost = as_costs(flat_legs.field("weight_ms"), flat_legs.field("length_mm"))
        return Legs(vertex.reshape(-1, 2).T.copy(), cost.reshape(-1, 2).T.copy())

    @cached_property
    def backwards(self) -> Digraph:
        return self.graph.reversed()

    @cached_property
    def blobs(self) -> tuple[np.ndarray, Digraph]:
        """Each vertex's connected component over two-way links, and the component graph.

        The component graph holds the one-way arcs between components, plus one isolated sentinel
        vertex that represents "no component".
        """
        roots = component_roots(self.size, *self._two_way)
        component = (np.cumsum(roots == np.arange(self.size)) - 1)[roots]
        tails = component[self.graph.tails]
        heads = component[self.graph.heads]
        is_cross_arc = tails != heads
        return component, Digraph(
            component.max() + 2,
            tails[is_cross_arc],
            heads[is_cross_arc],
            np.zeros(is_cross_arc.sum()),
        )


class Ends:
    """Origins and destinations in a window. Trips are pairs of their indices, sorted by origin.

    Computing costs needs only the window's junctions; tracing a route requires ``every_vertex``.
    If the links carry ``mark_count`` landmarks, searches are goal-directed.
    """

    def __init__(
        self,
        links: pa.Table,
        departures: pa.ChunkedArray,
        arrivals: pa.ChunkedArray,
        every_vertex: bool = False,
        mark_count: int = 0,
    ):
        leg_arrays = (
            column.combine_chunks().flatten() for column in (departures, arrivals)
        )
        required_vertices = pa.concat_arrays(
            [legs.field("vertex") for legs in leg_arrays]
        )
        self.window = window = GraphWindow(
            links, None if every_vertex else required_vertices
        )
        self.origins = len(departures)
        self._marks = window.marks(links, mark_count) if mark_count else None
        self.departures = window.legs(departures, window.exit)
        self.arrivals = window.legs(arrivals, window.entry)
        to_border = window.backwards.flood(np.array([window.exit]), np.zeros(1))
        from_border = window.graph.flood(np.array([window.entry]), np.zeros(1))
        self._way_out = least(self.departures.cost + to_border[self.departures.vertex])
        self._way_in = least(from_border[self.arrivals.vertex] + self.arrivals.cost)

    def detour_bound(self, origin: np.ndarray, destination: np.ndarray) -> np.ndarray:
        """Return, per trip, a lower bound on the cost of any route that leaves the window."""
        return self._way_out[origin] + self._way_in[destination]

    def route(
        self, origin: np.ndarray, destination: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trip's minimum in-window cost, and whether it is proven globally optimal."""
        cost = np.full(len(origin), UNREACHED)
        trip_filter = slice(None)
        floor = None
        if self.origins * self.window.size > _CHEAP_SEARCH_LABELS:
            trip_filter = self._connected(origin, destination)
            floor = self._floor
        arrivals = self.arrivals.of(destination[trip_filter])
        cost[trip_filter] = _least_costs(
            self.window.graph,
            self.departures,
            origin[trip_filter],
            arrivals,
            floor,
            self._marks,
        )
        return cost, cost <= self.detour_bound(origin, destination)

    @cached_property
    def _floor(self) -> np.ndarray | None:
        graph = self.window.graph
        if graph.costs.real.max(initial=0) < _HEAVY_ARC_MS:
            return None
        return graph.flood(
            self.departures.vertex.ravel(), self.departures.cost.ravel()
        ).real.copy()

    @cached_property
    def _on_blobs(self) -> list[Legs]:
        component, graph = self.window.blobs
        return [
            Legs(
                np.where(
                    np.isfinite(legs.cost), component[legs.vertex], graph.size - 1
                ),
                legs.cost,
            )
            for legs in (self.departures, self.arrivals)
        ]

    def _connected(self, origin: np.ndarray, destination: np.ndarray) -> np.ndarray:
        """Return a mask of the trips whose destination is reachable within the window.

        Checking this first prevents a single unreachable house from forcing every nearby stop to
        search the whole window. Origins in the same components share one component graph search.
        """
        graph, (origin_legs, destination_legs) = self.window.blobs[1], self._on_blobs
        first_component = origin_legs.vertex[0, origin]
        connected = (first_component == destination_legs.vertex[0, destination]) & (
            first_component < graph.size - 1
        )
        unresolved = np.flatnonzero(~connected)
        group_keys = origin_legs.vertex[0] * graph.size + origin_legs.vertex[1]
        _, representatives, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        unresolved = unresolved[
            np.argsort(representatives[group_ids[origin[unresolved]]])
        ]
        sources = representatives[group_ids[origin[unresolved]]]
        arrivals = destination_legs.of(destination[unresolved])
        connected[unresolved] = np.isfinite(
            _least_costs(graph, origin_legs, sources, arrivals)
        )
        return connected


def _least_costs(
    graph: Digraph,
    departures: Legs,
    origin: np.ndarray,
    arrivals: Legs,
    floor: np.ndarray | None = None,
    landmark_costs: np.ndarray | None = None,
) -> np.ndarray:
    """Return the minimum cost of each trip.

    ``origin`` holds ascending indices into ``departures``; ``arrivals`` has one entry per trip.
    """
    is_first = np.diff(origin, prepend=-1) > 0
    seeds = Seeds.from_legs(departures.of(origin[is_first]))
    cost = np.empty(len(origin), complex)
    goals = Goals(is_first.cumsum() - 1, arrivals, np.full(len(origin), np.inf))
    num_sources, heuristic = is_first.sum(), None
    if landmark_costs is not None:
        heuristic = Guide.towards(
            landmark_costs,
            least(landmark_costs[arrivals.vertex]),
            goals.source,
            num_sources,
        )
    for block in graph.search(num_sources, seeds, goals, floor, heuristic):
        cost[block.goals] = block.goal_cost
    return cost
