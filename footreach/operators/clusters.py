"""The clustered method: groups of nearby stops, cut into batches that share their houses.

It suits an outside router that answers one distance matrix at a time. Houses that are near only
the later stops of a batch are missed, so ``walks.nearest_stop_distance`` is the better default.
"""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from footreach.functions import planar
from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers
from footreach.functions.sql import double
from footreach.operators.components import connected_components
from footreach.operators.frames import aggregate, join_lookup, with_running_offset
from footreach.operators.joins import JoinSide, salted_join
from footreach.operators.network import Network
from footreach.operators.routing import (
    DEFAULT_TILING,
    Catchments,
    Shape,
    Tiling,
    snap_catchments,
)
from footreach.operators.spatial import (
    DEFAULT_RADIUS_M,
    bbox_around,
    in_cells,
    project,
    radius_join,
    sites,
)
from footreach.session import run_concurrently
from footreach.sources.scratch import stage

# A stop's buffer, and the reach of a cluster beyond its buffers, as shares of the radius.
BUFFER_RADIUS_RATIO = 1 / 3
CATCHMENT_RADIUS_RATIO = 1 / 2
BUFFER_SIDES = 16
ANCHOR_BUFFER_SIDES = 20
MATRIX_CELLS = 100_000

_NEIGHBOURHOOD_M = 64_000.0
_MAX_WINDOW_GROWTH = 4.0
_MAX_SEARCH_GROWTH = 9.0


def cluster_stops(
    stops: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """The placed stops, projected, with ``cluster_id`` (the least stop id) and ``n_stops``.

    Stops are linked if their buffers touch. The grid is so fine that all stops of a cell are
    linked, and for two cells one link is enough, so dense places cause no flood of pairs.
    """
    if not 0 < radius < math.inf:
        raise ValueError(f"clustering needs a positive radius, not {radius}")
    link = 2 * radius * BUFFER_RADIUS_RATIO
    size = link * math.cos(math.pi / BUFFER_SIDES) / math.sqrt(2)
    cell = f"{planar.point_to_cell_id('x', 'y', size)} AS cell"
    spots = stage(sites(stops, plane=plane).selectExpr("x", "y", cell), "stop-sites")
    near = f"{planar.point_to_cell_id('x', 'y', _NEIGHBOURHOOD_M)} AS near"
    seekers = spots.selectExpr("x", "y", "cell AS home", near)
    seekers = in_cells(seekers, bbox_around("x", "y", double(link)), size).where(
        "cell >= home"
    )
    touches = planar.in_buffer("x2 - x", "y2 - y", link, BUFFER_SIDES)
    sides = (
        JoinSide(rows, is_view=True)
        for rows in (seekers, spots.toDF("x2", "y2", "cell"))
    )
    links = salted_join(*sides, "cell", (), touches, "left_semi")
    groups = connected_components(
        links.selectExpr("home AS u", "cell AS v", "near").distinct()
    )
    placed = project(stops.select("stop_id", "lon", "lat"), plane).selectExpr("*", cell)
    grouped = join_lookup(placed, groups.toDF("cell", "component"), ["cell"])
    names = aggregate(
        grouped, ["component"], "min(stop_id) AS cluster_id", "count(*) AS n_stops"
    )
    return stage(
        join_lookup(grouped, names, ["component"]).drop("cell", "component"), "clusters"
    )


def catchment_houses(
    clusters: DataFrame, houses: DataFrame, radius: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Projected houses, once for every ``cluster_id`` whose merged buffers they are near."""
    buffer = radius * BUFFER_RADIUS_RATIO
    reach = radius * CATCHMENT_RADIUS_RATIO
    size = buffer + reach
    spots = clusters.selectExpr("cluster_id", "x AS _x", "y AS _y").distinct()
    spots = in_cells(spots, bbox_around("_x", "_y", double(size)), size)
    nearby = spots.select("cell", "cluster_id").distinct()
    located = houses.selectExpr(
        "*", f"{planar.point_to_cell_id('x', 'y', size)} AS cell"
    )
    is_near = f"""{planar.in_buffer("x - _x", "y - _y", size)}
        AND {planar.near_buffer("x - _x", "y - _y", buffer, BUFFER_SIDES, reach)}"""
    candidates = join_lookup(located, nearby, ["cell"], "inner")
    return salted_join(
        candidates, spots, "cell", ["cluster_id"], is_near, "left_semi"
    ).drop("cell")


def cluster_counts(
    clusters: DataFrame,
    houses: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """``n_stops`` and ``n_houses`` of the clusters that have a house in their catchment."""
    caught = catchment_houses(
        clusters, sites(houses, "count(*) AS n", plane=plane), radius
    )
    sizes = clusters.where("stop_id = cluster_id").select("cluster_id", "n_stops")
    return sizes.join(
        aggregate(caught, ["cluster_id"], "sum(n) AS n_houses"), "cluster_id"
    )


def stop_batches(
    stops: DataFrame,
    houses: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    matrix_cells: int = MATRIX_CELLS,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Cut each cluster's stops, in id order, into batches of about ``matrix_cells`` pairs.

    Adds ``position``, ``batch`` and the batch's first stop as ``anchor_id``, ``anchor_x`` and
    ``anchor_y`` to the rows of ``cluster_stops``. Clusters without houses are dropped.
    """
    clusters = cluster_stops(stops, radius, plane)
    sizes = cluster_counts(clusters, houses, radius, plane).selectExpr(
        "cluster_id", f"greatest({int(matrix_cells)} div n_houses, 1) AS batch_size"
    )
    numbered = with_running_offset(clusters, ["cluster_id"], ["stop_id"])
    batched = join_lookup(numbered, sizes, ["cluster_id"], "inner")
    batched = stage(
        batched.selectExpr("*", "position div batch_size AS batch"), "batches"
    )
    anchors = batched.where("position = batch * batch_size").selectExpr(
        "cluster_id", "batch", "stop_id AS anchor_id", "x AS anchor_x", "y AS anchor_y"
    )
    return batched.join(anchors, ["cluster_id", "batch"]).drop("batch_size")


def anchor_pairs(
    batches: DataFrame,
    houses: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Every stop of a batch with every house in the buffer of the batch's first stop."""
    centres = batches.selectExpr(
        "stop_id",
        "anchor_id",
        "x AS own_x",
        "y AS own_y",
        "anchor_x AS x",
        "anchor_y AS y",
    )
    placed = project(houses.select("house_id", "lon", "lat"), plane)
    straight = planar.distance("centre.own_x", "centre.own_y", "point.x", "point.y")
    return radius_join(centres, placed, radius, ANCHOR_BUFFER_SIDES).selectExpr(
        "centre.stop_id",
        "point.house_id",
        "centre.anchor_id",
        f"{straight} AS straight_m",
    )


def batch_catchments(
    batches: DataFrame,
    destinations: DataFrame,
    network: Network,
    radius: float = DEFAULT_RADIUS_M,
    stacked: bool = False,
    known_snaps: DataFrame | None = None,
) -> Catchments:
    """The pairs of ``anchor_pairs``, for projected destinations, ready to be routed."""
    shape = Shape(radius, ANCHOR_BUFFER_SIDES, "anchor_x", "anchor_y")
    origins = batches.select("stop_id", "lon", "lat", "x", "y", shape.x, shape.y)
    tiling = _choose_tiling(origins, radius)
    return snap_catchments(
        origins, destinations, network, shape, tiling, stacked, known_snaps=known_snaps
    )


def batched_catchments(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    radius: float = DEFAULT_RADIUS_M,
    known_snaps: DataFrame | None = None,
) -> Catchments:
    """The clustered counterpart of ``walks.stop_catchments``."""
    cut = partial(stop_batches, stops, houses, radius, plane=network.require_plane())
    batches, network = run_concurrently(stops.sparkSession, cut, network.staged)
    alike = ["lon", "lat", "x", "y", "anchor_x", "anchor_y"]
    distinct = stage(aggregate(batches, alike, "min(stop_id) AS stop_id"), "origins")
    destinations = sites(houses, plane=network.plane)
    return batch_catchments(
        distinct, destinations, network, radius, known_snaps=known_snaps
    )


def _choose_tiling(batches: DataFrame, radius: float) -> Tiling:
    """Stops can be far from their batch's houses. Then windows must be wider, and tasks smaller.

    The size suits all but one stop in a thousand, whose windows the router widens by itself.
    """
    gap = planar.distance("x", "y", "anchor_x", "anchor_y")
    measures = f"nvl(percentile_approx({gap}, 0.999), 0D)", f"nvl(avg({gap}), 0D)"
    usual, mean = batches.selectExpr(*measures).first()
    tiling = DEFAULT_TILING.scaled(
        min(1 + usual / DEFAULT_TILING.halo_m, _MAX_WINDOW_GROWTH)
    )
    searched_area = min((1 + mean / radius) ** 2, _MAX_SEARCH_GROWTH)
    return replace(tiling, max_origins=math.ceil(tiling.max_origins / searched_area))
