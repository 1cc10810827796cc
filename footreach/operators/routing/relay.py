"""Shortest-path searches of unbounded range, propagated iteratively across windows.

In each step, every active window searches as far as it can. Border labels that improve on all
earlier ones are sent to the tile that owns the vertex. Each step advances a search by at least the
halo width, so the number of Spark jobs scales with the tiles crossed, not the edges.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.functions.sql import literal
from footreach.kernels.arrays import floats, factorize_columns, sorted_distinct
from footreach.kernels.digraph import SearchBlock, Digraph, Goals, Legs, Seeds
from footreach.kernels.guide import FAR_MS, Guide, as_marks
from footreach.kernels.window import GraphWindow, as_costs, cost_columns
from footreach.operators.components import relabel
from footreach.operators.frames import aggregate, union_all
from footreach.operators.joins import likely_matches
from footreach.operators.routing.tiles import (
    LANDMARK_COLUMNS,
    Kernel,
    Plan,
    TiledGraph,
    build_kernel_schema,
)
from footreach.sources.scratch import drop_staged, stage, stage_and_count

# Prune unreachable goals from searches that are still running after this many steps.
_STEPS_BEFORE_PRUNING = 2
# Pruning scans the whole graph. If the steps do not, defer it until either threshold is reached.
_LOCAL_STEPS_BEFORE_PRUNING = 6
_LOCAL_LABELS_BEFORE_PRUNING = 2_000
# With this many uncapped searches, the first step alone costs more than pruning up front.
_MANY_SEARCHES = 1_000
_STEPS_BETWEEN_COMPACTIONS = 4
# A frontier with at most this many labels needs only one task per window.
_FEW_LABELS_THRESHOLD = 32
# Landmark-guided searches first try routes that exceed their lower bound by at most these factors.
_STRETCH_FACTORS = (1.1, 1.6)
_STRETCH_SLACK_MS = 60_000

_LABEL_FIELDS = ("weight_ms", "length_mm", "tag")


def snap_key(point: str) -> str:
    """Return SQL for a snap location key, so that points snapped to one location share a search."""
    return f"concat_ws('/', {point}.way_id, {point}.seq, {point}.fraction)"


def spread(
    graph: TiledGraph, seeds: DataFrame, goals: DataFrame | None = None
) -> DataFrame:
    """Compute the minimum label per scope, ``source`` and ``vertex``.

    A label is (``weight_ms``, ``length_mm``, ``tag``). ``seeds`` are initial labels with the
    ``tile`` of their vertex. An optional ``tag`` breaks ties and is propagated along a route.
    ``goals`` sets the stopping condition for each source:

    - None: search the whole graph. The result has all labels.
    - (``source``, ``cap_ms``): search up to that weight. The result has all labels within it.
    - (``source``, ``vertex``, ``cap_ms``): search until those vertices are settled. The result is
      exact for each one reachable within its cap; a null cap means no limit. If the goals include
      landmark distances (``marks``), labels that cannot reach one within its cap are pruned early.
    """
    return _min_label_per_key(
        offered_labels(graph, seeds, goals),
        ["vertex", "source", *graph.scope],
        _LABEL_FIELDS,
    )


def offered_labels(
    graph: TiledGraph, seeds: DataFrame, goals: DataFrame | None = None
) -> DataFrame:
    """Return ``spread``'s labels plus some dominated ones, for callers that take minima anyway."""
    scope = graph.scope
    key = ["vertex", "source", *graph.scope]
    is_tagged = "tag" in seeds.columns
    has_targets = goals is not None and "vertex" in goals.columns
    mark_count = graph.mark_count

    def kernel(links: pa.Table, task_rows: pa.Table) -> pa.Table:
        return _propagate_in_window(
            links, task_rows, scope, has_targets, is_tagged, mark_count
        )

    seeds = seeds if is_tagged else seeds.selectExpr("*", "0L AS tag")
    seeds, size = stage_and_count(
        _min_label_per_key(seeds, key, [*_LABEL_FIELDS, "tile"]), "frontier"
    )
    propagated_count = 0
    can_prune = has_targets and "marks" not in goals.columns
    if (
        can_prune
        and size >= _MANY_SEARCHES
        and _uncapped_searches(goals, scope) >= _MANY_SEARCHES
    ):
        goals = stage(_reachable_goals(graph, goals, seeds), "goals")
        can_prune = False
        seeds, size = stage_and_count(
            seeds.join(goals, key[1:], "left_semi"), "frontier"
        )
    frontier = seeds
    known_labels = []
    staged_to_drop = []
    for steps in itertools.count(1):
        labels = _search_step(graph, frontier, size, goals, kernel)
        step_labels, border_count = stage_and_count(
            labels, "labels", "tile IS NOT NULL", is_bulky=True
        )
        known_labels += [
            frontier.drop("tile"),
            step_labels.where("tile IS NULL").drop("tile"),
        ]
        staged_to_drop += (
            [step_labels] if frontier is seeds else [step_labels, frontier]
        )
        if not border_count:
            break
        # Known labels have a null tile and nulls sort first, so only strict improvements are kept.
        border_labels = step_labels.where("tile IS NOT NULL")
        existing_labels = likely_matches(
            union_all(known_labels), border_labels, ["vertex"]
        )
        existing_labels = existing_labels.join(
            border_labels.select(*key), key, "left_semi"
        )
        improved_labels = _min_label_per_key(
            union_all([border_labels, existing_labels]), key, [*_LABEL_FIELDS, "tile"]
        )
        improved_labels = improved_labels.where("tile IS NOT NULL")
        frontier, size = stage_and_count(improved_labels, "frontier", is_bulky=True)
        if not size:
            break
        if has_targets:
            previous_goals = goals
            tightened_goals = _with_lower_caps(goals, step_labels, key)
            goals, unreached_count = stage_and_count(
                tightened_goals, "goals", "cap_ms IS NULL", is_bulky=True
            )
            staged_to_drop += [previous_goals] if steps > 1 else []
            propagated_count += size
            if (
                unreached_count
                and can_prune
                and _should_prune(graph, steps, propagated_count)
            ):
                goals = stage(_reachable_goals(graph, goals, seeds), "goals")
                can_prune = False
        if steps % _STEPS_BETWEEN_COMPACTIONS == 0:
            known_labels = [
                stage(
                    _min_label_per_key(union_all(known_labels), key, _LABEL_FIELDS),
                    "labels",
                    is_bulky=True,
                )
            ]
            drop_staged(*staged_to_drop)
            staged_to_drop = known_labels.copy()
    return union_all(known_labels)


def spread_towards(graph: TiledGraph, seeds: DataFrame, goals: DataFrame) -> DataFrame:
    """Run a landmark-guided ``spread`` to the goal vertices and return only their labels.

    Goals that the landmarks prove unreachable are dropped. The rest are first searched with a cap
    just above their lower bound, which confines the search to a narrow corridor. Only goals that
    need a longer detour are retried, first with a higher cap and finally with no detour limit.
    """
    key = ["vertex", "source"]
    landmark_table = graph.landmarks.table
    seed_landmarks = seeds.join(landmark_table, "vertex").selectExpr(
        "source", "island", "weight_ms", "marks AS own"
    )
    lower_bound = (
        "weight_ms + greatest(array_max(zip_with(marks, own, (a, b) -> a - b)), 0)"
    )
    reachable = goals.join(landmark_table, "vertex").join(
        seed_landmarks, ["source", "island"]
    )
    goals = aggregate(
        reachable, [*key, "cap_ms", "marks"], f"min({lower_bound}) AS bound_ms"
    )
    goals = goals.where(f"bound_ms <= nvl(cap_ms, {literal(FAR_MS // 2)})")
    (goals, pending_count), settled = stage_and_count(goals, "goals"), []
    for stretch in (*_STRETCH_FACTORS, "NULL"):
        if not pending_count:
            break
        attempt_cap = (
            f"least(cap_ms, bigint(bound_ms * {stretch}) + {_STRETCH_SLACK_MS})"
        )
        capped_goals = goals.selectExpr(*key, "marks", f"{attempt_cap} AS cap_ms")
        labels = spread(graph, seeds.join(goals, "source", "left_semi"), capped_goals)
        is_settled = f"nvl(weight_ms <= {attempt_cap}, false) OR cap_ms <=> {attempt_cap} AS is_settled"
        results = goals.join(labels, key, "left").selectExpr("*", is_settled)
        results, pending_count = stage_and_count(
            results, "goals", "NOT is_settled", is_bulky=True
        )
        settled.append(results.where("is_settled AND weight_ms IS NOT NULL"))
        goals = results.where("NOT is_settled").selectExpr(
            *key, "marks", "bound_ms", "least(cap_ms, weight_ms) AS cap_ms"
        )
    return union_all(settled or [seeds.limit(0)]).select(*key, "weight_ms", "length_mm")


def _min_label_per_key(
    labels: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    min_labels = aggregate(labels, key, f"min(struct({', '.join(fields)})) AS best")
    return min_labels.selectExpr(*key, "best.*")


def _with_lower_caps(
    goals: DataFrame, labels: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Lower each goal's cap to its best weight so far, since only cheaper routes still matter."""
    reached_goals = labels.join(goals, key, "left_semi").selectExpr(
        *key, "weight_ms AS cap_ms"
    )
    min_exprs = (f"min({name}) AS {name}" for name in goals.columns if name not in key)
    return aggregate(union_all([goals, reached_goals]), key, *min_exprs)


def _uncapped_searches(goals: DataFrame, scope: Sequence[str]) -> int:
    return goals.where("cap_ms IS NULL").select("source", *scope).distinct().count()


def _should_prune(graph: TiledGraph, steps: int, propagated_count: int) -> bool:
    is_small = (
        steps < _LOCAL_STEPS_BEFORE_PRUNING
        and propagated_count < _LOCAL_LABELS_BEFORE_PRUNING
    )
    return steps >= _STEPS_BEFORE_PRUNING and not (
        graph.graph.is_clustered and is_small
    )


def _reachable_goals(
    graph: TiledGraph, goals: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Drop uncapped goals in components that their source cannot reach.

    A goal that is disconnected or cut off by one-way links would force an exhaustive search.
    """

    def with_component(df: DataFrame) -> DataFrame:
        keyed = df.selectExpr("*", f"{graph.unique_name('vertex')} AS piece")
        return stage(relabel(keyed, graph.pieces.members, "piece"), "pieces")

    key = ["source", *graph.scope]
    uncapped_goals = with_component(goals.where("cap_ms IS NULL"))
    seed_components = with_component(seeds)
    reachable = graph.pieces.reached(
        uncapped_goals, seed_components.select(*key, "piece"), key
    )
    return goals.where("cap_ms IS NOT NULL").unionByName(reachable.drop("piece"))


def _search_step(
    graph: TiledGraph,
    frontier: DataFrame,
    size: int,
    goals: DataFrame | None,
    kernel: Kernel,
) -> DataFrame:
    """Run one search step from a frontier of ``size`` labels. Only border labels get a ``tile``."""
    scope = graph.scope
    tile_key = ["tile", *graph.scope]
    tiling = graph.tiling
    task_rows = frontier
    if goals is not None:
        active_sources = frontier.select(*tile_key, "source").distinct()
        task_rows = union_all(
            [frontier, goals.join(active_sources, ["source", *scope])]
        )
    if size <= _FEW_LABELS_THRESHOLD:
        tiles = frontier.selectExpr(
            *tile_key, "1 origin_shards", "1 destination_shards"
        ).distinct()
        plan = Plan(tiles, size)
        task_rows = task_rows.selectExpr("*", "0 AS shard")
    else:
        tile_counts = aggregate(
            task_rows, tile_key, "count(DISTINCT source) AS sources", "count(*) AS rows"
        )
        target_shards = (
            f"ceil(greatest(sources / {tiling.max_origins}, rows / {tiling.max_pairs}))"
        )
        shard_counts = (
            f"int(least({target_shards}, sources)) AS origin_shards",
            "1 AS destination_shards",
        )
        plan = Plan.of(tile_counts.selectExpr(*tile_key, *shard_counts))
        shard_expr = "pmod(hash(source), origin_shards) AS shard"
        task_rows = task_rows.join(plan.tiles, tile_key).selectExpr("*", shard_expr)
    label_schema = f"vertex {graph.graph.vertex_type}, weight_ms long, length_mm long, tag long, tile long"
    schema = build_kernel_schema(task_rows, [*scope, "source"], label_schema)
    landmark_columns = LANDMARK_COLUMNS if "marks" in task_rows.columns else ()
    return graph.run(
        plan, task_rows, kernel, schema, landmark_columns, on_all_parts=True
    )


def _propagate_in_window(
    links: pa.Table,
    task_rows: pa.Table,
    scope: Sequence[str],
    has_targets: bool,
    is_tagged: bool,
    mark_count: int,
) -> pa.Table:
    """Search one window. Rows of ``task_rows`` with a weight are seeds; the rest are goals."""
    required_vertices = task_rows["vertex"].combine_chunks() if has_targets else None
    window = GraphWindow(links, required_vertices)
    task_rows = task_rows.sort_by("source")
    source_ids, (source,) = factorize_columns(task_rows["source"])
    vertex = window.vertices(task_rows["vertex"], window.entry)
    cost = as_costs(task_rows["weight_ms"], task_rows["length_mm"])
    is_seed = np.isfinite(cost.real) & (vertex != window.entry)
    seeds = Seeds(source[is_seed], vertex[is_seed], cost[is_seed])
    seed_tags = task_rows["tag"].filter(is_seed).to_numpy()
    guide = None
    if "cap_ms" in task_rows.column_names:
        is_goal = np.isinf(cost.real)
        legs = Legs(vertex[None, is_goal], np.zeros((1, is_goal.sum()), dtype=complex))
        goals = Goals(source[is_goal], legs, floats(task_rows["cap_ms"])[is_goal])
        if "marks" in task_rows.column_names:
            goal_landmarks = as_marks(task_rows["marks"].filter(is_goal), mark_count)
            guide = Guide.towards(
                window.marks(links, mark_count),
                goal_landmarks,
                goals.source,
                len(source_ids),
            )
    else:
        goals = Goals.unlimited(len(source_ids))

    empty = np.empty(0, dtype=np.int64)
    chunks = [(empty, empty, empty.astype(complex), empty)]
    for block in window.graph.search(len(source_ids), seeds, goals, guide=guide):
        keys = sorted_distinct(block.touched)
        row, vertex_idx = np.divmod(keys, window.size)
        label = block.labels[row, vertex_idx]
        remaining = (
            guide.remaining(row + block.sources.start, vertex_idx) if guide else 0
        )
        keep_mask = (label.real + remaining <= block.limit[row]) & (
            vertex_idx < window.exit
        )
        if has_targets:
            goal_rows = goals.source[block.goals] - block.sources.start
            goal_keys = goal_rows * window.size + goals.legs.vertex[0, block.goals]
            keep_mask &= window.is_border[vertex_idx] | np.isin(keys, goal_keys)
        row = row[keep_mask]
        vertex_idx = vertex_idx[keep_mask]
        tag = np.zeros_like(row)
        if is_tagged and len(row):
            tag = _least_tags(window.graph, block, seeds, seed_tags)[row, vertex_idx]
        chunks.append((row + block.sources.start, vertex_idx, label[keep_mask], tag))

    source_idx, vertex_idx, label, tag = (
        np.concatenate(column) for column in zip(*chunks, strict=True)
    )
    passthrough = task_rows.select([*scope, "source"]).take(
        np.searchsorted(source, source_idx)
    )
    return pa.table(
        {
            **{name: passthrough[name] for name in passthrough.column_names},
            "vertex": window.names.take(vertex_idx),
            **cost_columns(label),
            "tag": tag,
            "tile": pa.array(
                window.home[vertex_idx], mask=~window.is_border[vertex_idx]
            ),
        }
    )


def _least_tags(
    graph: Digraph, block: SearchBlock, seeds: Seeds, tags: np.ndarray
) -> np.ndarray:
    """Return, per source and reached vertex, the minimum tag of the seeds that yield its label."""
    distinct_tags, tag_ranks = np.unique(tags, return_inverse=True)
    min_tags = np.zeros(block.labels.shape, dtype=np.int64)
    for row, labels in enumerate(block.labels):
        is_tight = labels[graph.tails] + graph.costs == labels[graph.heads]
        tight_subgraph = Digraph(
            graph.size,
            graph.tails[is_tight],
            graph.heads[is_tight],
            np.zeros(is_tight.sum()),
        )
        is_current_source = seeds.source == block.sources.start + row
        is_optimal_seed = is_current_source & (labels[seeds.vertex] == seeds.cost)
        min_ranks = tight_subgraph.flood(
            seeds.vertex[is_optimal_seed], tag_ranks[is_optimal_seed]
        ).real
        min_tags[row] = distinct_tags[
            np.where(np.isfinite(min_ranks), min_ranks, 0).astype(np.int64)
        ]
    return min_tags
