"""Reconstruct shortest paths from known costs by backtracking along tight arcs.

An arc is tight if the labels at its endpoints differ by exactly its cost. The tight arcs leading
to a destination form the union of all shortest paths to it.
"""

from typing import NamedTuple

import numpy as np

from footreach.kernels.arrays import sorted_distinct
from footreach.kernels.digraph import Digraph, Goals, Legs, Seeds
from footreach.kernels.window import Ends


class Traces(NamedTuple):
    """Shortest paths for a set of trips.

    ``steps`` holds (trip, vertex) columns: one shortest path per trip, in travel order. ``arcs``
    holds (trip, window graph arc) for every arc on any shortest path. The two ``walks_*`` flags
    indicate whether any shortest path has a first or last leg of non-zero length, respectively.
    """

    steps: np.ndarray
    arcs: np.ndarray
    walks_first: np.ndarray
    walks_last: np.ndarray


def trace(
    endpoints: Ends, origin: np.ndarray, cost: np.ndarray
) -> tuple[Traces, np.ndarray]:
    """Return a window's routes with the given costs, and whether each trip's set is complete.

    There is one trip per destination, and ``origin`` holds the index of each trip's origin.
    """
    window = endpoints.window
    goals = Goals(origin, endpoints.arrivals, cost.real)
    empty_pairs = np.empty((2, 0), dtype=np.int64)
    empty_flags = np.empty(0, dtype=bool)
    all_traces = [Traces(empty_pairs, empty_pairs, empty_flags, empty_flags)]
    for block in window.graph.search(
        endpoints.origins, Seeds.from_legs(endpoints.departures), goals
    ):
        trip_slice = block.goals
        row = origin[block.goals] - block.sources.start
        legs = endpoints.departures.of(origin[trip_slice]), endpoints.arrivals.of(
            trip_slice
        )
        block_traces = _backtrack_routes(
            window.backwards, block.labels, row, *legs, cost[trip_slice]
        )
        block_traces.steps[0] += trip_slice.start
        block_traces.arcs[0] += trip_slice.start
        all_traces.append(block_traces)
    columns = (
        np.concatenate(column, axis=-1) for column in zip(*all_traces, strict=True)
    )
    return Traces(*columns), cost < endpoints.detour_bound(origin, np.arange(len(cost)))


def _backtrack_routes(
    reverse_graph: Digraph,
    labels: np.ndarray,
    row: np.ndarray,
    departures: Legs,
    arrivals: Legs,
    cost: np.ndarray,
) -> Traces:
    """Reconstruct the routes of one search block. States are encoded as ``trip * size + vertex``."""
    size = reverse_graph.size
    trip_offsets = np.arange(len(row)) * size
    is_last_leg = labels[row, arrivals.vertex] + arrivals.cost == cost
    frontier = states = sorted_distinct((trip_offsets + arrivals.vertex)[is_last_leg])
    successors = np.full(len(states), -1)
    arcs = [np.empty((2, 0), dtype=np.int64)]
    while len(frontier):
        degree, arc = reverse_graph.arcs_from(frontier % size)
        current_states = frontier.repeat(degree)
        trip, vertex = np.divmod(current_states, size)
        predecessor = reverse_graph.heads[arc]
        is_tight = (
            labels[row[trip], predecessor] + reverse_graph.costs[arc]
            == labels[row[trip], vertex]
        )
        arcs.append(np.stack([trip[is_tight], reverse_graph.given_as[arc[is_tight]]]))
        predecessor_states, first_index = np.unique(
            (trip * size + predecessor)[is_tight], return_index=True
        )
        is_new = ~np.isin(predecessor_states, states, assume_unique=True)
        frontier = predecessor_states[is_new]
        states = np.concatenate([states, frontier])
        successors = np.concatenate(
            [successors, current_states[is_tight][first_index[is_new]]]
        )

    start_states = trip_offsets + departures.vertex
    is_first_leg = (labels[row, departures.vertex] == departures.cost) & np.isin(
        start_states, states
    )
    order = np.argsort(states)

    def index_of(query_states: np.ndarray) -> np.ndarray:
        return order[np.searchsorted(states, query_states, sorter=order)]

    # The first start discovered has the fewest hops, so its path never doubles back at zero cost.
    discovery_index = np.full(start_states.shape, len(states))
    discovery_index[is_first_leg] = index_of(start_states[is_first_leg])
    path = [states[discovery_index.min(axis=0)[is_first_leg.any(axis=0)]]]
    while len(path[-1]):
        next_states = successors[index_of(path[-1])]
        path.append(next_states[next_states >= 0])
    return Traces(
        np.stack(np.divmod(np.concatenate(path), size)),
        np.concatenate(arcs, axis=1),
        (is_first_leg & (departures.cost.imag > 0)).any(axis=0),
        (is_last_leg & (arrivals.cost.imag > 0)).any(axis=0),
    )
