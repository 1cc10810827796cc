"""Test shortest-path search within a window against Dijkstra's algorithm on random graphs."""

import heapq
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footreach.kernels import arrays, digraph, window
from footreach.kernels.digraph import UNREACHED

NUM_VERTICES = 24
vertices = st.integers(0, NUM_VERTICES - 1)
weights = st.none() | st.integers(0, 4) | st.integers(0, 4) | st.just(3_000_000)
link_costs = st.tuples(st.integers(0, 3), weights, weights)
points = st.lists(
    st.tuples(*[st.tuples(vertices, weights, st.integers(0, 3))] * 2),
    min_size=1,
    max_size=5,
)


@st.composite
def graphs(draw):
    """Generate a path graph with a few shortcuts, long enough that searches take many steps."""
    edges = [(n, n + 1) for n in range(NUM_VERTICES - 1)] + draw(
        st.lists(st.tuples(vertices, vertices), max_size=6)
    )
    return [(*edge, *draw(link_costs | st.just((1, 1, 1)))) for edge in edges]


def dijkstra(links, origin_legs, destination_legs):
    arcs = [
        (u, v, w, mm)
        for a, b, mm, forward_ms, backward_ms in links
        for u, v, w in ((a, b, forward_ms), (b, a, backward_ms))
    ]
    heap = sorted((w, mm, vertex) for vertex, w, mm in origin_legs if w is not None)
    best = {}
    while heap:
        weight, length, vertex = heapq.heappop(heap)
        if vertex not in best:
            best[vertex] = complex(weight, length)
            for _, head, w, mm in (
                arc for arc in arcs if arc[0] == vertex and arc[2] is not None
            ):
                heapq.heappush(heap, (weight + w, length + mm, head))
    costs = [
        best[v] + complex(w, mm)
        for v, w, mm in destination_legs
        if w is not None and v in best
    ]
    return np.min([UNREACHED, *costs])


def build_window_table(links, window_vertices):
    rows = [
        (*link, *(None if vertex in window_vertices else 0 for vertex in link[:2]))
        for link in links
        if window_vertices.intersection(link[:2])
    ]
    columns = "tail head length_mm forward_ms backward_ms tail_home head_home".split()
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def build_legs_column(legs_per_point):
    leg_type = pa.struct(
        dict.fromkeys(("vertex", "weight_ms", "length_mm"), pa.int64())
    )
    return pa.chunked_array([pa.array(map(list, legs_per_point), pa.list_(leg_type))])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(graphs(), points, points, st.sets(vertices, max_size=4), st.booleans())
def test_final_costs_match_dijkstra_on_full_graph(
    links, origins, destinations, outside_vertices, prune_eagerly
):
    table = build_window_table(links, set(range(NUM_VERTICES)) - outside_vertices)
    endpoints = window.Ends(
        table, build_legs_column(origins), build_legs_column(destinations)
    )
    origin, destination = np.divmod(
        np.arange(len(origins) * len(destinations)), len(destinations)
    )
    with (
        mock.patch.object(
            window, "_CHEAP_SEARCH_LABELS", 0 if prune_eagerly else 10**9
        ),
        mock.patch.object(digraph, "_BLOCK_LABELS", 60),
        mock.patch.object(digraph, "_STEPS_BETWEEN_LIMITS", 1 if prune_eagerly else 8),
    ):
        cost, is_final = endpoints.route(origin, destination)
    expected = np.array(
        [
            dijkstra(links, origins[o], destinations[d])
            for o, d in zip(origin, destination)
        ]
    )
    assert (cost >= expected).all()
    assert (cost == expected)[is_final].all()
    assert is_final.all() or outside_vertices


def test_find_pairs_within_radius_yields_all_pairs_in_chunks():
    rng = np.random.default_rng(1)
    centres, targets = (rng.normal(0, 40, (n, 2)).round() @ (1, 1j) for n in (60, 300))
    chunks = list(arrays.find_pairs_within_radius(centres, targets, 25, chunk=200))
    pairs = [
        pair
        for centre_idx, target_idx in chunks
        for pair in zip(centre_idx, target_idx)
    ]
    assert len(chunks) > 5
    assert sorted(pairs) == list(
        zip(*np.nonzero(abs(centres[:, None] - targets) <= 25))
    )


def test_is_k_smallest_in_group_keeps_ties_and_all_infinite_groups():
    values = np.array([3, 1, 1, 2, np.inf, np.inf])
    group_ids = np.array([0, 0, 0, 0, 0, 1])
    assert arrays.is_k_smallest_in_group(values, group_ids, 2, 2).tolist() == [
        False,
        True,
        True,
        True,
        False,
        True,
    ]
