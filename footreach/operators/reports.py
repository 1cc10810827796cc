"""Transit accessibility reports by area, grid cell, town and stop, and for unserved houses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footreach.functions import planar
from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers
from footreach.functions.geodesy import has_valid_coordinates, metres
from footreach.functions.sql import double, is_finite
from footreach.operators.areas import AreaIndex
from footreach.operators.frames import (
    aggregate,
    join_lookup,
    top_rows,
    union_all,
    with_running_offset,
)
from footreach.operators.nearest import PLANAR_SPACE, nearest_candidates
from footreach.operators.network import Network
from footreach.operators.rankings import HOUSEHOLDS, rank_walks, ranked_sites
from footreach.operators.routing import DESTINATION_POSITION
from footreach.operators.spatial import (
    DEFAULT_RADIUS_M,
    project,
    radius_join,
    sites,
    within_radius,
)
from footreach.operators.topology import node_islands
from footreach.operators.walks import stop_catchments
from footreach.session import run_concurrently
from footreach.sources.scratch import stage

BAND_LIMITS_M = (300, 500, 1000)
GRID_SIZES_M = (250, 1000, 4000)

# Below this straight-line distance, the snap distances alone would inflate the detour ratio.
MIN_DETOUR_BASE_M = 50.0

_IS_SERVED = is_finite("min_distance")
_POSITION_COLUMNS = ["lon", "lat"]


def area_coverage(distances: DataFrame, areas: AreaIndex) -> DataFrame:
    """Count houses and residents per area and ``band`` of ``min_distance``."""
    band_cases = " ".join(
        f"WHEN min_distance <= {limit} THEN 'to_{limit}'" for limit in BAND_LIMITS_M
    )
    band_expr = f"CASE {band_cases} WHEN {_IS_SERVED} THEN 'over_{BAND_LIMITS_M[-1]}' ELSE 'unserved' END"
    banded = distances.selectExpr(
        "house_id", "lon", "lat", "residents", f"{band_expr} AS band"
    )
    return aggregate(areas.locate(banded), ["area_id", "band"], *HOUSEHOLDS).selectExpr(
        "*",
        "try_divide(residents, sum(residents) OVER (PARTITION BY area_id)) AS resident_share",
    )


def access_grid(
    distances: DataFrame,
    cell_sizes: Sequence[int] = GRID_SIZES_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Aggregate house counts and walking distances per square grid cell, for each cell size."""
    cells = project(distances.select("lon", "lat", "min_distance"), plane).selectExpr(
        "*",
        f"explode(array({', '.join(str(int(size)) for size in cell_sizes)})) AS cell_m",
    )
    cells = cells.selectExpr(
        "cell_m",
        "floor(x / cell_m) AS cell_x",
        "floor(y / cell_m) AS cell_y",
        f"if({_IS_SERVED}, min_distance, NULL) AS walk",
    )
    return aggregate(
        cells,
        ["cell_m", "cell_x", "cell_y"],
        "count(*) AS n_houses",
        "count(walk) AS n_served",
        "avg(walk) AS mean_distance",
        "max(walk) AS max_distance",
    )


def get_worst_served_houses(distances: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` served houses with the longest walking distance in each town."""
    served = distances.where(_IS_SERVED)
    return top_rows(served, ["town_id"], "min_distance DESC, house_id", count).select(
        "house_id", "town_id", "rank", "address", "residents", "min_distance"
    )


def with_houses_in_radius(
    stops: DataFrame,
    houses: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Add ``n_houses`` to each stop: the number of houses within a straight-line ``radius``."""
    pairs = radius_join(
        sites(stops, plane=plane), sites(houses, "count(*) n", plane=plane), radius
    )
    counts = pairs.select("centre.lon", "centre.lat", "point.n")
    stops_with_counts = join_lookup(
        stops,
        aggregate(counts, _POSITION_COLUMNS, "sum(n) AS n_houses"),
        _POSITION_COLUMNS,
    )
    return stops_with_counts.fillna(0, ["n_houses"])


def catchment_load(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Count the houses in each stop's radius, and the houses and residents assigned to it.

    Each house is assigned to its nearest stop by walking distance.
    """
    catchments = stop_catchments(
        houses, stops, network, radius, house_measures=HOUSEHOLDS
    )
    walks = catchments.walks(
        *DESTINATION_POSITION,
        "destination.n_houses",
        "destination.residents",
        "origin.stop_id",
        "distance_mm",
    )
    in_radius = aggregate(walks, ["stop_id"], "sum(n_houses) AS n_in_radius")
    in_radius = catchments.origins.join(in_radius, "stop_id").select(
        *_POSITION_COLUMNS, "n_in_radius"
    )
    assigned = aggregate(
        rank_walks(walks, _POSITION_COLUMNS, 1),
        ["stop_id"],
        "sum(n_houses) AS n_houses",
        "sum(residents) AS residents",
        f"{metres('sum(double(distance_mm) * n_houses) / sum(n_houses)')} AS mean_distance",
        f"{metres('max(distance_mm)')} AS max_distance",
    )
    stops_with_counts = join_lookup(
        stops.select("stop_id", *_POSITION_COLUMNS), in_radius, _POSITION_COLUMNS
    ).drop(*_POSITION_COLUMNS)
    loads = stops_with_counts.join(assigned, "stop_id", "left")
    return loads.fillna(0, ["n_in_radius", "n_houses", "residents"])


def closure_impact(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Compute the extra walking distance and loss of service caused by closing each stop.

    Only stops that are the nearest stop of at least one house are included.
    """
    fallbacks = aggregate(
        ranked_sites(houses, stops, network, 2, radius, *HOUSEHOLDS),
        [*_POSITION_COLUMNS, "n_houses", "residents"],
        "min_by(stop_id, rank) AS stop_id",
        "max(if(rank = 2, distance_mm, NULL)) - min(distance_mm) AS further_mm",
    )
    return aggregate(
        fallbacks,
        ["stop_id"],
        "sum(n_houses) AS n_affected",
        "sum(if(further_mm IS NULL, n_houses, 0)) AS n_lost",
        "sum(if(further_mm IS NULL, residents, 0)) AS residents_lost",
        "sum(n_houses * coalesce(further_mm, 0)) AS extra_mm",
    )


def detour_ratios(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Compute the exact median and maximum ratio of walking to straight-line distance per stop."""
    catchments = stop_catchments(
        houses, stops, network, radius, house_measures=["count(*) AS n"]
    )
    walks = catchments.walks(
        "origin.stop_id", "destination.n", "straight_m", "distance_mm"
    )
    ratios = walks.where(f"straight_m >= {double(MIN_DETOUR_BASE_M)}").selectExpr(
        "stop_id", "n", f"{metres('distance_mm')} / straight_m AS ratio"
    )
    totals = aggregate(
        ratios,
        ["stop_id"],
        "sum(n) AS n_pairs",
        "sum(if(ratio IS NULL, 0, n)) AS n_routed",
        "max(ratio) AS max_ratio",
    )
    ordered = with_running_offset(
        ratios.where("ratio IS NOT NULL"), ["stop_id"], ["ratio"], weight="n"
    )
    lower_median, upper_median = (
        f"max(if(position <= {count_expr} div 2, ratio, NULL))"
        for count_expr in ("(n_routed - 1)", "n_routed")
    )
    medians = aggregate(
        ordered.join(totals, "stop_id"),
        ["stop_id"],
        f"({lower_median} + {upper_median}) / 2 AS median_ratio",
    )
    site_stats = catchments.origins.join(totals, "stop_id").join(
        medians, "stop_id", "left"
    )
    site_stats = site_stats.selectExpr(
        *_POSITION_COLUMNS,
        "n_pairs",
        "n_pairs - n_routed AS n_unrouted",
        "median_ratio",
        "max_ratio",
    )
    return join_lookup(
        stops.select("stop_id", *_POSITION_COLUMNS),
        site_stats,
        _POSITION_COLUMNS,
        "inner",
    ).drop(*_POSITION_COLUMNS)


def unserved_houses(
    houses: DataFrame,
    stops: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Return the houses outside every stop's radius, with their nearest stop in a straight line.

    Houses without valid coordinates are excluded.
    """
    stop_sites = stage(
        sites(stops, "min(stop_id) AS stop_id", plane=plane), "stop-sites"
    )
    unserved_sites = within_radius(
        sites(houses, plane=plane), stop_sites, radius, how="left_anti"
    )
    unserved_sites = stage(unserved_sites, "remote-houses")
    targets = stop_sites.selectExpr("stop_id", "x AS stop_x", "y AS stop_y")
    distance_expr = planar.distance("x", "y", "stop_x", "stop_y")
    candidates = nearest_candidates(
        unserved_sites, targets, ("stop_x", "stop_y") * 2, PLANAR_SPACE
    ).selectExpr(
        *_POSITION_COLUMNS, f"struct({distance_expr} AS straight_m, stop_id) AS found"
    )
    nearest = aggregate(
        union_all([candidates, unserved_sites.select(*_POSITION_COLUMNS)]),
        _POSITION_COLUMNS,
        "min(found).stop_id AS nearest_stop_id",
        "min(found).straight_m AS straight_m",
    )
    return join_lookup(houses, nearest, _POSITION_COLUMNS, "inner")


def unreachable_reasons(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Return each house that has no route, with the ``reason`` and its number of candidate stops.

    The reasons are 'unplaced', 'no_stop_near', 'no_network', 'island' (no candidate is in the same
    connected component) and 'blocked' (by barriers or one-way edges).
    """
    network.require_plane()
    network = network.staged()
    catchments, components = run_concurrently(
        houses.sparkSession,
        lambda: stop_catchments(houses, stops, network, radius),
        lambda: node_islands(network).toDF("node1", "island"),
    )
    components = network.segments.join(components, "node1").select(
        "way_id", "seq", "island"
    )
    min_distances = stage(catchments.minima(), "minima")
    unreachable = catchments.destinations.join(
        min_distances.where("distance_mm IS NULL"), _POSITION_COLUMNS
    )
    endpoints = (
        df.join(components, ["way_id", "seq"], "left")
        for df in (catchments.origins, unreachable)
    )
    pairs = radius_join(*endpoints, radius).selectExpr(
        "point.lon",
        "point.lat",
        "centre.n_stops",
        "centre.island = point.island AS together",
    )
    cause_expr = """CASE max(together)
        WHEN true THEN 'blocked' WHEN false THEN 'island' ELSE 'no_network' END AS cause"""
    causes = aggregate(
        pairs, _POSITION_COLUMNS, cause_expr, "sum(n_stops) AS n_candidates"
    )
    site_status = union_all([causes, min_distances.where("distance_mm IS NOT NULL")])
    house_status = join_lookup(
        houses.select("house_id", *_POSITION_COLUMNS), site_status, _POSITION_COLUMNS
    )
    return house_status.where("distance_mm IS NULL").selectExpr(
        "house_id",
        f"if({has_valid_coordinates()}, coalesce(cause, 'no_stop_near'), 'unplaced') AS reason",
        "coalesce(n_candidates, 0L) AS n_candidates",
    )
