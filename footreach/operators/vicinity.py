"""Bounding-box filters for reading only the relevant part of a spatially clustered table."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footreach.functions import planar
from footreach.functions.sql import double
from footreach.operators.frames import aggregate
from footreach.operators.spatial import bbox_around, cell_size_for
from footreach.sources.clustering import write_clustered
from footreach.sources.scratch import new_scratch_path, stage

Box = Sequence[float]

# Above this many boxes, evaluating the filter costs more than the I/O it saves.
_MAX_BOXES = 32
# Merged boxes may cover most of a table, so use fewer of them to keep the filter cheap.
_MAX_MERGED_BOXES = 8
_MAX_FETCHED_BOXES = 4096
_COARSENING_FACTOR = 64
# Centres within about this many radii of each other share a bounding box.
_BBOX_CELL_RADII = 16
_ROUNDING_TOLERANCE_M = 1.0


@dataclass(frozen=True)
class Vicinity:
    """A small set of bounding boxes (west, south, east, north) covering a set of points.

    Unlike a join with the points, a filter on these literals is pushed down to the Parquet reader.
    ``is_tight`` is true if no boxes had to be merged, so the area they cover is bounded.
    """

    boxes: Sequence[Box]
    is_tight: bool = False

    @classmethod
    def of(
        cls, points: DataFrame, bbox_exprs: Sequence[str], cell_size: float
    ) -> "Vicinity":
        """Cover each point's bounding box, merging boxes whose south-west corners share a cell.

        The grid is coarsened if this yields too many boxes, so points spread across one country
        still allow the rest of the world to be skipped.
        """
        size = cell_size
        while len(bboxes := _hulls(points, bbox_exprs, size)) > _MAX_FETCHED_BOXES:
            size *= _COARSENING_FACTOR
        if size == cell_size and len(bboxes) <= _MAX_BOXES:
            return cls(bboxes, is_tight=True)
        while len(bboxes) > _MAX_MERGED_BOXES:
            size *= 2
            bboxes = _merge_bboxes(bboxes, size)
        return cls(bboxes)

    def holds(self, x: str, y: str) -> str:
        """Return a SQL predicate matching points inside any of the bounding boxes."""
        predicates = (
            f"({x} >= {west} AND {x} <= {east} AND {y} >= {south} AND {y} <= {north})"
            for west, south, east, north in (map(double, bbox) for bbox in self.boxes)
        )
        return " OR ".join(predicates) or "false"

    def may_touch(self, x: str, y: str) -> str:
        """Return a SQL predicate matching lines whose bounding box overlaps any of the boxes.

        The endpoint columns are named ``x`` and ``y`` with the suffixes 1 and 2.
        """

        def overlaps(axis: str, low: float, high: float) -> str:
            bounds = f">= {double(low)}", f"<= {double(high)}"
            return " AND ".join(
                f"({axis}1 {bound} OR {axis}2 {bound})" for bound in bounds
            )

        predicates = (
            f"({overlaps(x, west, east)} AND {overlaps(y, south, north)})"
            for west, south, east, north in self.boxes
        )
        return " OR ".join(predicates) or "false"

    def select(
        self, lines: DataFrame, x: str, y: str, also: str = "false"
    ) -> DataFrame:
        """Return the lines matching ``may_touch`` or the ``also`` predicate, for reuse across jobs.

        If ``is_tight``, the result is small and is staged so the full table is scanned only once.
        """
        selected = lines.where(f"{self.may_touch(x, y)} OR {also}")
        return stage(selected, "nearby") if self.is_tight else selected


@dataclass(frozen=True)
class PointIndex:
    """A spatially clustered ``table`` of projected points, for repeated lookups near a few centres."""

    table: DataFrame

    @classmethod
    def of(cls, points: DataFrame) -> "PointIndex":
        """Write the points once to the shared scratch folder, clustered by ``x`` and ``y``."""
        spark = points.sparkSession
        path = new_scratch_path(points.sparkSession, "point-index")
        write_clustered(points, path, x="x", y="y")
        return cls(spark.read.schema(points.schema).parquet(path))

    def near(self, centres: DataFrame, radius: float) -> DataFrame:
        """Return a superset of the points within ``radius`` of any projected centre.

        Predicate pushdown avoids a full table scan.
        """
        bbox_exprs = bbox_around("x", "y", double(radius + _ROUNDING_TOLERANCE_M))
        vicinity = Vicinity.of(
            centres, bbox_exprs, _BBOX_CELL_RADII * cell_size_for(radius)
        )
        return self.table.where(vicinity.holds("x", "y"))


def _hulls(points: DataFrame, bbox_exprs: Sequence[str], cell_size: float) -> list[Box]:
    west, south, east, north = bbox_exprs
    cells = points.selectExpr(
        "*", f"{planar.point_to_cell_id(west, south, cell_size)} AS _cell"
    )
    agg_exprs = f"min({west})", f"min({south})", f"max({east})", f"max({north})"
    return (
        aggregate(cells, ["_cell"], *agg_exprs)
        .drop("_cell")
        .take(_MAX_FETCHED_BOXES + 1)
    )


def _merge_bboxes(bboxes: Sequence[Box], cell_size: float) -> list[Box]:
    bboxes_by_cell = defaultdict(list)
    for bbox in bboxes:
        bboxes_by_cell[bbox[0] // cell_size, bbox[1] // cell_size].append(bbox)
    bounds = (zip(*cell_bboxes, strict=True) for cell_bboxes in bboxes_by_cell.values())
    return [
        (min(west), min(south), max(east), max(north))
        for west, south, east, north in bounds
    ]
