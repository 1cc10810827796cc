"""Test graph components and reachability, using small chunks to exercise the distributed passes."""

import random
from collections import defaultdict

from footreach.operators import bottlenecks, components
from footreach.queries.inputs import load_points_and_network, build_full_network
from tests.brute_force import expected
from tests.brute_force.geometry import closure, groups
from tests.comparing import assert_same_rows, collect_rows


def successors(arcs):
    successors = defaultdict(list)
    for tail, head in arcs:
        successors[tail].append(head)
    return successors.__getitem__


def test_connected_components_of_chain_star_and_pairs(spark):
    vertices = random.Random(1).sample(range(-5000, 5000), 900)
    edges = list(zip(vertices[:400], vertices[1:401])) + [
        (vertices[401], spoke) for spoke in vertices[401:700]
    ]
    edges += zip(vertices[700::2], vertices[701::2])
    edges_df = spark.createDataFrame(
        [(u, v, u % 7) for u, v in edges], "u long, v long, near long"
    )
    assert dict(components.connected_components(edges_df, 60).collect()) == groups(
        vertices, edges
    )


def test_strongly_connected_components_across_chunks(spark):
    randrange = random.Random(2).randrange
    arcs = [
        (offset + n, offset + (n + 1) % 5)
        for offset in range(0, 60, 5)
        for n in range(5)
    ]
    arcs += [(randrange(70), randrange(70)) for _ in range(18)]
    actual = components.strong_components(
        spark.createDataFrame(arcs, "u long, v long"), 30
    ).collect()
    labels = {vertex: vertex for vertex in range(70)} | dict(actual)
    reachable = {vertex: closure([vertex], successors(arcs)) for vertex in labels}
    assert len(actual) == len(dict(actual))
    assert all(
        (labels[a] == labels[b]) == (a in reachable[b] and b in reachable[a])
        for a in labels
        for b in labels
    )


def test_labels_propagate_through_cycles_and_across_chunks(spark):
    arcs = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("c", "d"),
        ("e", "d"),
        ("d", "f"),
        ("g", "h"),
    ]
    seeds = [(1, "b"), (2, "e"), (2, "alone")]
    actual = components.propagate_labels(
        spark.createDataFrame(seeds, "label long, vertex string"),
        spark.createDataFrame([*arcs, ("f", None)], "u string, v string"),
        chunk_edges=3,
    )
    expected_rows = {
        (label, v) for label, seed in seeds for v in closure([seed], successors(arcs))
    }
    assert_same_rows(collect_rows(actual), expected_rows)


def test_critical_segments_are_independent_of_region_size(spark, extreme_world):
    inputs = load_points_and_network(spark, extreme_world.folder)
    actual = bottlenecks.critical_segments(*inputs, region_edges=12)
    assert_same_rows(collect_rows(actual), expected.critical_segments(extreme_world))
