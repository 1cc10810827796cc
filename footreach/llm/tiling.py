"""Tiled all-pairs comparison of the sets in each group, with bounded work per task.

Member rows have ``size_class``, ``group``, ``set_id``, ``size`` and any columns the comparison
needs. A group too large for one task is split into slices. A tile is one slice or a pair of slices.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footreach.llm.tasks import Batches
from footreach.operators.components import connected_components
from footreach.operators.frames import aggregate, join_lookup, top_rows
from footreach.sources.scratch import stage, stage_and_count

Comparison = Callable[[Batches], Batches]

GROUP_KEYS = ["size_class", "group"]
TILE_KEYS = (*GROUP_KEYS, "low", "high")

_EDGE_SCHEMA = "u long, v long"
_HASH_SLICE_EXPR = "pmod(xxhash64(set_id), slices)"
# With up to three slices, all slices are adjacent, so comparing neighbours covers every pair.
_IS_LARGE_GROUP = "slices > 3"


@dataclass(frozen=True)
class Slicing:
    """Slice counts of the groups that need splitting, and whether any exceeds three slices."""

    counts: DataFrame
    has_huge_groups: bool

    @classmethod
    def of(cls, members: DataFrame, max_sets: int, max_size: int) -> "Slicing":
        slices_expr = (
            f"greatest(count(*) / {max_sets}, least(sum(size) / {max_size}, count(*)))"
        )
        counts = aggregate(members, GROUP_KEYS, f"ceil({slices_expr}) AS slices").where(
            "slices > 1"
        )
        counts, n_large_groups = stage_and_count(counts, "slices", _IS_LARGE_GROUP)
        return cls(counts, n_large_groups > 0)

    def compare_all(
        self, members: DataFrame, compare: Comparison, schema: str
    ) -> DataFrame:
        """Run ``compare`` over the tiles, with each pair in a group assigned to exactly one tile."""
        tiles = _tiles(
            self._sliced(members), _HASH_SLICE_EXPR, "sequence(0, slices - 1)"
        )
        return tiles.mapInArrow(compare, schema)

    def components(self, members: DataFrame, find_edges: Comparison) -> DataFrame:
        """Return (``set_id``, ``component``) for the (``u``, ``v``) edges from ``find_edges``.

        The first pass compares each slice only with itself and adjacent slices. In a large group
        of near-duplicates this already connects almost all sets, which need no further comparison
        with each other. The second pass compares only the remaining sets against the whole group,
        so the result equals that of an all-pairs comparison.
        """
        members = self._sliced(members)
        members = stage(members, "members") if self.has_huge_groups else members
        adjacent_slices = "array_distinct(array(slice, (slice + 1) % slices, pmod(slice - 1, slices)))"
        first_pass = edges_to_components(
            _tiles(members, _HASH_SLICE_EXPR, adjacent_slices).mapInArrow(
                find_edges, _EDGE_SCHEMA
            )
        )
        if not self.has_huge_groups:
            return first_pass
        first_pass = stage(first_pass, "components")
        unresolved = _unsettled_tiles(
            members.where(_IS_LARGE_GROUP).join(first_pass, "set_id", "left")
        )
        return edges_to_components(
            first_pass.toDF("v", "u").unionByName(
                unresolved.mapInArrow(find_edges, _EDGE_SCHEMA)
            )
        )

    def _sliced(self, members: DataFrame) -> DataFrame:
        return members.join(self.counts, GROUP_KEYS, "left").fillna(1, "slices")


def edges_to_components(edges: DataFrame) -> DataFrame:
    """Return (``set_id``, ``component``) given edges from a root ``u`` to a set ``v``."""
    return connected_components(edges.selectExpr("*", "u AS near")).toDF(
        "set_id", "component"
    )


def _unsettled_tiles(members: DataFrame) -> DataFrame:
    """Re-slice each group with its largest ``component`` last, omitting tiles internal to it."""
    sizes = aggregate(
        members, [*GROUP_KEYS, "component"], "count(*) AS n", "sum(size) AS load"
    )
    totals = aggregate(sizes, GROUP_KEYS, "sum(n) AS all_n", "sum(load) AS all_load")
    largest = top_rows(
        sizes.where("component IS NOT NULL"), GROUP_KEYS, "n DESC, component", 1
    )
    fraction_expr = "nvl(1 - least(n / all_n, load / all_load), 1D) AS loose_share"
    largest = totals.join(largest, GROUP_KEYS, "left").selectExpr(
        *GROUP_KEYS, "component main", fraction_expr
    )
    members = join_lookup(
        members, stage(largest.where("loose_share > 0"), "mains"), GROUP_KEYS, "inner"
    )
    members = members.selectExpr("*", "ceil(slices * loose_share) AS loose")
    slice_expr = f"if(component = main, loose + {_HASH_SLICE_EXPR}, pmod(xxhash64(set_id), loose))"
    return _tiles(
        members, slice_expr, "sequence(0, loose - 1 + if(component = main, 0, slices))"
    )


def _tiles(members: DataFrame, slice_expr: str, other_slices_expr: str) -> DataFrame:
    """Replicate each member once per slice it is compared with, sorted by tile, slice and size."""
    return (
        members.selectExpr("*", f"{slice_expr} AS slice")
        .selectExpr("*", f"explode({other_slices_expr}) AS other")
        .selectExpr("*", "least(slice, other) AS low", "greatest(slice, other) AS high")
        .drop("slices", "other")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "slice", "size")
    )
