"""Stop placement: demand clustering, site selection for new stops, and stop relocation."""

from pyspark.sql import DataFrame

from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers
from footreach.functions.geodesy import haversine_m, metres
from footreach.operators.frames import aggregate, join_lookup, top_rows, union_all
from footreach.operators.joins import likely_matches
from footreach.operators.kmeans import kmeans
from footreach.operators.network import Network
from footreach.operators.rankings import HOUSEHOLDS, best_stops
from footreach.operators.routing import Catchments, Shape, nodes_within
from footreach.operators.snapping import snap_stacked
from footreach.operators.spatial import (
    DEFAULT_RADIUS_M,
    prefilter_near_centres,
    project,
    radius_join,
    sites,
    within_radius,
)
from footreach.operators.walks import stop_catchments
from footreach.session import run_concurrently
from footreach.sources.scratch import stage

_TOWN_SITE_KEY = ["lon", "lat", "town_id"]


def demand_groups(
    houses: DataFrame,
    stops: DataFrame,
    k: int = 3,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Group each town's uncovered houses into ``k`` clusters, with ``group_id`` and the centroid."""
    demand = _find_uncovered_sites(
        houses, stops, radius, plane, "count(*) AS n", "min(house_id) AS first_id"
    )
    clustered = stage(kmeans(demand, "town_id", k), "demand")
    cluster_key = ["town_id", "cluster"]
    centroid_aggs = [f"sum(n * {axis}) / sum(n) AS centre_{axis}" for axis in "xy"]
    clusters = aggregate(
        clustered, cluster_key, "min(first_id) AS group_id", *centroid_aggs
    )
    labelled_sites = join_lookup(
        clustered.select(*_TOWN_SITE_KEY, "cluster"), clusters, cluster_key
    ).drop("cluster")
    house_sites = houses.select("house_id", *_TOWN_SITE_KEY)
    return join_lookup(house_sites, labelled_sites, _TOWN_SITE_KEY, "inner").drop(
        "lon", "lat"
    )


def new_stop_sites(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    picks: int = 3,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Greedily select up to ``picks`` street nodes per town that cover the most uncovered houses."""
    endpoints = network.segments.where("startpoint").selectExpr(
        "stack(2, node1, x1, y1, node2, x2, y2) AS (node_id, x, y)"
    )
    plane = network.require_plane()
    demand = stage(
        _find_uncovered_sites(houses, stops, radius, plane, *HOUSEHOLDS), "demand"
    )
    nearby_nodes = prefilter_near_centres(endpoints, demand, radius)
    candidates = stage(
        aggregate(nearby_nodes, ["x", "y"], "min(node_id) AS node_id"), "sites"
    )
    gains = _compute_coverage(demand, candidates, radius)
    selected = []
    for pick in range(1, picks + 1):
        if selected:
            # Update gains incrementally: rejoin only the demand covered by the previous pick.
            covered = within_radius(demand, selected[-1], radius, ["town_id"])
            demand = within_radius(
                demand, selected[-1], radius, ["town_id"], "left_anti"
            )
            demand_delta = covered.withColumns(
                {name: -covered[name] for name in ("n_houses", "residents")}
            )
            gains = gains.unionByName(
                _compute_coverage(demand_delta, candidates, radius)
            )
        sum_aggs = "sum(n_houses) AS n_houses", "sum(residents) AS residents"
        gains = aggregate(gains, ["town_id", "node_id", "x", "y"], *sum_aggs)
        gains = stage(gains.where("n_houses > 0"), "gains")
        best_sites = top_rows(gains, ["town_id"], "n_houses DESC, node_id", 1)
        selected.append(stage(best_sites.selectExpr("*", f"{pick} AS pick"), "picks"))
    return union_all(selected).select(
        "town_id", "pick", "node_id", "n_houses", "residents"
    )


def relocate_stops(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    max_shift_ms: int = 120_000,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Move each stop to the street node that minimises its residents' total walking distance.

    Every node within a ``max_shift_ms`` walk is evaluated by routing from it to all houses that
    have this stop as their best stop. A node qualifies only if all of them stay in range and
    reachable, so no house loses service and the total distance never increases. Rerun the job on
    its own output to reassign houses and move the stops further.

    The result has each stop's old and new position, ``node_id`` (null if unmoved), ``moved_m``, its
    house and resident counts, and the total walking distance before and after, in resident-metres.
    """
    plane = network.require_plane()
    network = network.staged()
    house_aggs = ["count(*) AS n_houses", "sum(greatest(residents, 0)) AS residents"]
    catchments = stop_catchments(
        houses, stops, network, radius, house_measures=house_aggs
    )

    def stage_served_sites() -> DataFrame:
        assigned_sites = best_stops(catchments).join(
            catchments.destinations, ["lon", "lat"]
        )
        return stage(assigned_sites, "served", is_bulky=True)

    def stage_candidate_nodes() -> DataFrame:
        endpoints = network.segments.where("startpoint").selectExpr(
            "stack(2, node1, lon1, lat1, node2, lon2, lat2) AS (node_id, lon, lat)"
        )
        nearby_nodes = nodes_within(
            catchments.graph, catchments.origins, "stop_id", max_shift_ms
        )
        nearby_nodes = stage(
            nearby_nodes.select("stop_id", "node_id"), "near-nodes", is_bulky=True
        )
        node_coords = likely_matches(endpoints, nearby_nodes, ["node_id"]).distinct()
        candidate_nodes = stage(
            nearby_nodes.join(node_coords, "node_id"), "near-nodes", is_bulky=True
        )
        return stage(
            project(snap_stacked(candidate_nodes, network), plane),
            "options",
            is_bulky=True,
        )

    served_sites, candidates = run_concurrently(
        houses.sparkSession, stage_served_sites, stage_candidate_nodes
    )
    total_walk_expr = "sum(double(distance_mm) * residents)"
    baseline = aggregate(
        served_sites,
        ["stop_id"],
        "count(*) AS n_sites",
        "sum(n_houses) AS n_houses",
        "sum(residents) AS residents",
        f"{total_walk_expr} AS before_mm",
    )
    destinations = served_sites.drop("distance_mm", "n_houses")
    per_stop_shape = Shape(radius, group="stop_id")
    candidate_catchments = Catchments.of(
        catchments.graph, candidates, destinations, per_stop_shape
    )
    origin_cols = [
        "origin.stop_id",
        "origin.node_id",
        "origin.lon AS new_lon",
        "origin.lat AS new_lat",
    ]
    walks = candidate_catchments.walks(
        *origin_cols, "destination.residents", "distance_mm"
    )
    candidate_totals = aggregate(
        walks,
        ["stop_id", "node_id", "new_lon", "new_lat"],
        "count(distance_mm) AS n_sites",
        f"{total_walk_expr} AS after_mm",
    )
    improvements = candidate_totals.join(baseline, ["stop_id", "n_sites"]).where(
        "after_mm < before_mm"
    )
    moves = top_rows(improvements, ["stop_id"], "after_mm, node_id", 1).select(
        *candidate_totals.columns
    )
    stops_with_moves = stops.join(baseline, "stop_id", "left").join(
        moves.drop("n_sites"), "stop_id", "left"
    )
    return stops_with_moves.selectExpr(
        "stop_id",
        "lon AS old_lon",
        "lat AS old_lat",
        "coalesce(new_lon, lon) AS lon",
        "coalesce(new_lat, lat) AS lat",
        "node_id",
        f"if(node_id IS NULL, 0D, {haversine_m('lon', 'lat', 'new_lon', 'new_lat')}) AS moved_m",
        "coalesce(n_houses, 0L) AS n_houses",
        "coalesce(residents, 0L) AS residents",
        f"{metres('coalesce(before_mm, 0D)')} AS walk_before_m",
        f"{metres('coalesce(after_mm, before_mm, 0D)')} AS walk_after_m",
    )


def _compute_coverage(
    demand: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Pair each candidate with the house and resident counts of each demand site in its radius."""
    pairs = radius_join(demand, candidates, radius)
    return pairs.select(
        "centre.town_id", "centre.n_houses", "centre.residents", "point.*"
    )


def _find_uncovered_sites(
    houses: DataFrame, stops: DataFrame, radius: float, plane: Albers, *agg_exprs: str
) -> DataFrame:
    """Return each town's distinct house positions that have no stop within ``radius``."""
    house_sites = sites(
        houses.where("town_id IS NOT NULL"), *agg_exprs, scope=["town_id"], plane=plane
    )
    return within_radius(
        house_sites, sites(stops, plane=plane), radius, how="left_anti"
    )
