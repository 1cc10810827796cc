"""Nearest-neighbour candidate search at any distance, using a hierarchical grid index.

Items are aggregated into bounding boxes on three grid levels, each 32 times finer than the last.
Each point starts with all coarse boxes. At every level, boxes are pruned if their lower distance
bound exceeds the point's smallest upper bound. The query plan has a fixed number of joins,
regardless of the distance to the nearest item.

The boxes of the middle level are called regions. When stored alongside the items, they act as an
index that limits which items a search has to read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footreach.functions import geodesy, planar
from footreach.functions.sql import clamp, double
from footreach.operators.frames import aggregate
from footreach.operators.joins import JoinSide, salted_join
from footreach.sources.scratch import stage

_LEAVES_PER_HALF_AXIS = 1 << 15
_LEVEL_SHIFTS = (10, 5, 0)
_REGION_SHIFT = _LEVEL_SHIFTS[1]
_FAN_OUT_BITS = 5

# Items whose distances round to the same millimetre must all remain candidates.
_TIE_SLACK_M = 1.0


@dataclass(frozen=True)
class MetricSpace:
    """A pair of coordinate columns with their extent around 0 and a distance metric.

    ``metres_per_unit`` is an upper bound on the distance spanned by one coordinate unit.
    """

    axes: tuple[str, str]
    half_extent: float
    metres_per_unit: float
    distance_m: Callable[[str, str, str, str], str]


GEOGRAPHIC_SPACE = MetricSpace(
    ("lon", "lat"), 180.0, geodesy.METRES_PER_DEGREE, geodesy.haversine_m
)
PLANAR_SPACE = MetricSpace(("x", "y"), 32_768_000.0, 1.0, planar.distance)


def nearest_candidates(
    points: DataFrame,
    items: DataFrame,
    bbox: Sequence[str],
    space: MetricSpace,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each point to a small set of items in its scope, guaranteed to include the nearest.

    ``bbox`` gives an item's west, south, east and north bounds; the caller may measure distance to
    any point within them. The inputs must share only the scope columns, and ``items`` is scanned
    more than once. Points whose scope has no items are dropped.
    """
    leaves = _in_leaves(items, bbox, space)
    leaf_boxes = stage(_merge_boxes(leaves, ["_column", "_row", *scope], bbox), "boxes")
    probes = _in_near_cells(points, leaf_boxes, _LEVEL_SHIFTS, space, scope)
    # Distant points in the same direction all map to the same few leaves, which skews the join.
    leaf_key_exprs = (
        "* EXCEPT (_column, _row)",
        f"{planar.cell_id('_column', '_row')} AS _leaf",
    )
    items = JoinSide(leaves.selectExpr(*leaf_key_exprs), is_view=True)
    probes = JoinSide(probes.selectExpr(*leaf_key_exprs), is_sparse=True)
    return salted_join(items, probes, "_leaf", scope).drop("_leaf")


def summarise_regions(
    items: DataFrame,
    bbox: Sequence[str],
    space: MetricSpace,
    scope: Sequence[str],
    *agg_exprs: str,
) -> DataFrame:
    """Return each region's bounding box and ``agg_exprs`` over its items, keyed by its first leaf."""
    first_leaf_exprs = (
        f"{axis} & {-1 << _REGION_SHIFT}L AS {axis}" for axis in ("_column", "_row")
    )
    regions = _in_leaves(items, bbox, space).selectExpr(
        "* EXCEPT (_column, _row)", *first_leaf_exprs
    )
    return _merge_boxes(regions, ["_column", "_row", *scope], bbox, *agg_exprs)


def nearest_regions(
    points: DataFrame, regions: DataFrame, space: MetricSpace, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``summarise_regions`` that may contain the nearest item to any point."""
    distinct_points = points.select(*space.axes, *scope).distinct()
    cells = _in_near_cells(distinct_points, regions, _LEVEL_SHIFTS[:2], space, scope)
    first_leaf_exprs = (
        f"{axis} << {_REGION_SHIFT} AS {axis}" for axis in ("_column", "_row")
    )
    return regions.join(
        cells.selectExpr(*first_leaf_exprs, *scope),
        ["_column", "_row", *scope],
        "left_semi",
    )


def _in_leaves(items: DataFrame, bbox: Sequence[str], space: MetricSpace) -> DataFrame:
    column, row = (_leaf_index(bound, space) for bound in bbox[:2])
    return items.selectExpr("*", f"{column} AS _column", f"{row} AS _row")


def _in_near_cells(
    points: DataFrame,
    boxes: DataFrame,
    shifts: Sequence[int],
    space: MetricSpace,
    scope: Sequence[str],
) -> DataFrame:
    """Return one row per point and final-level cell that may contain its nearest item."""
    quadrants = "stack(4, -1L, -1L, -1L, 0L, 0L, -1L, 0L, 0L) AS (_column, _row)"
    probes = points.repartition(*space.axes, *scope).selectExpr("*", quadrants)
    for shift in shifts:
        probes = _descend_level(
            probes, _discs(boxes, shift, space, scope), space, scope
        )
    return probes


def _leaf_index(coordinate: str, space: MetricSpace) -> str:
    """Return the leaf index along one axis. Outliers clamp to the edge leaf, expanding its box."""
    index = (
        f"floor(({coordinate}) * {double(_LEAVES_PER_HALF_AXIS / space.half_extent)})"
    )
    return clamp(index, f"{-_LEAVES_PER_HALF_AXIS}L", f"{_LEAVES_PER_HALF_AXIS - 1}L")


def _merge_boxes(
    df: DataFrame, group_cols: Sequence[str], bbox: Sequence[str], *agg_exprs: str
) -> DataFrame:
    west, south, east, north = bbox
    bound_exprs = (
        f"min({west}) w",
        f"min({south}) s",
        f"max({east}) e",
        f"max({north}) n",
    )
    return aggregate(df, group_cols, *bound_exprs, *agg_exprs)


def _discs(
    boxes: DataFrame, shift: int, space: MetricSpace, scope: Sequence[str]
) -> DataFrame:
    """Return a bounding circle for each box at one level, keyed by its parent cell."""
    if shift:
        coarsened = boxes.selectExpr(
            "* EXCEPT (_column, _row)",
            f"_column >> {shift} AS _column",
            f"_row >> {shift} AS _row",
        )
        boxes = _merge_boxes(
            coarsened, ["_column", "_row", *scope], ("w", "s", "e", "n")
        )
    return boxes.selectExpr(
        *scope,
        "_column AS _child_column",
        "_row AS _child_row",
        f"_column >> {_FAN_OUT_BITS} AS _column",
        f"_row >> {_FAN_OUT_BITS} AS _row",
        "(w + e) / 2D AS _u",
        "(s + n) / 2D AS _v",
        f"hypot(e - w, n - s) * {double(space.metres_per_unit / 2)} AS _radius",
    )


def _descend_level(
    probes: DataFrame, circles: DataFrame, space: MetricSpace, scope: Sequence[str]
) -> DataFrame:
    """Replace each point's cells with the child cells that may still contain its nearest item."""
    passthrough_cols = [
        name for name in probes.columns if name not in ("_column", "_row")
    ]
    point_window = f"PARTITION BY {', '.join([*space.axes, *scope])}"
    return (
        probes.join(circles, ["_column", "_row", *scope])
        .selectExpr("*", f"{space.distance_m(*space.axes, '_u', '_v')} AS _gap")
        .selectExpr("*", f"min(_gap + _radius) OVER ({point_window}) AS _at_most")
        .where(f"_gap - _radius <= _at_most + {double(_TIE_SLACK_M)}")
        .selectExpr(*passthrough_cols, "_child_column AS _column", "_child_row AS _row")
    )
