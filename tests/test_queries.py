"""Check each query against its brute-force reference or invariants, and inspect its query plans."""

import inspect

import pytest
from pyspark.sql.types import StructType

from footreach.queries import (
    connectivity,
    distances,
    estimates,
    files,
    geometry,
    reports,
    streets,
)
from footreach.sources.scratch import stage
from tests.plans import scalable_plans_only

QUERIES = {
    name: query
    for module in (
        connectivity,
        distances,
        estimates,
        files,
        geometry,
        reports,
        streets,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

QUERIES_BY_EXTRA_FIXTURE = {
    "sample_world": """nearest_stop_distance route_paths street_foot_traffic dissolve_stop_buffers
        read_map_files read_layer_files nearest_stop_from_files extract_map_layers
        critical_segments reconcile_router_log crop_map_files""",
    "extreme_world": """snap_points route_paths walk_time_field unserved_houses
        project_transverse_mercator""",
    "empty_world": """nearest_stop_batched nearest_stop_per_area nearest_stop_by_profile
        nearest_stop_from_files strong_components dissolve_stop_buffers stream_stop_changes
        radius_sweep merge_minima learn_residents learn_slow_surface learn_walk_distance
        critical_segments reconcile_router_log extract_map_layers debug_house_lines
        crop_map_files""",
}
CASES = [(name, "odd_world") for name in QUERIES]
CASES += [
    (name, world)
    for world, names in QUERIES_BY_EXTRA_FIXTURE.items()
    for name in names.split()
]


def test_detects_cross_join_in_staged_step(spark):
    with scalable_plans_only(spark), pytest.raises(AssertionError, match="NestedLoop"):
        stage(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")
