"""Walking routes between stops and nearby houses, and each house's nearest stop.

Stops and houses are deduplicated by position before routing. A walk's ``origin`` is a stop
position, labelled with its minimum ``stop_id``, and its ``destination`` is a house position.
Results are joined back to individual houses on ``lon`` and ``lat``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from footreach.functions.geodesy import (
    has_valid_coordinates,
    metres,
    mm_to_metres_or_infinity,
)
from footreach.functions.sql import literal, quoted
from footreach.operators.frames import aggregate, join_lookup
from footreach.operators.network import Network, build_networks
from footreach.operators.profile import DEFAULT_PROFILE, Profile
from footreach.operators.routing import (
    DEFAULT_TILING,
    DESTINATION_POSITION,
    Catchments,
    Shape,
    TiledGraph,
    Tiling,
    route_listed,
    route_pairs,
    snap_catchments,
    tile_network,
)
from footreach.operators.snapping import snap_stacked, snap_to_network
from footreach.operators.spatial import DEFAULT_RADIUS_M, project, sites
from footreach.operators.validation import as_features
from footreach.session import run_concurrently
from footreach.sources.scratch import stage

PER_STOP_BUFFER_SIDES = 64


def stop_catchments(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    radius: float = DEFAULT_RADIUS_M,
    sides: int | None = None,
    house_measures: Sequence[str] = (),
    tiling: Tiling | TiledGraph = DEFAULT_TILING,
    known_snaps: DataFrame | None = None,
) -> Catchments:
    """Build the catchment of houses around each stop. Origins include ``stop_id`` and ``n_stops``.

    ``house_measures`` are aggregate expressions over the houses at each position, which become
    destination columns.
    """
    site_options = {"scope": network.scope, "plane": network.plane}
    origins = sites(
        stops, "min(stop_id) AS stop_id", "count(*) AS n_stops", **site_options
    )
    destinations = sites(houses, *house_measures, **site_options)
    shape = Shape(radius, sides)
    return snap_catchments(
        origins, destinations, network, shape, tiling, known_snaps=known_snaps
    )


def pair_catchments(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    radius: float = DEFAULT_RADIUS_M,
) -> Catchments:
    """Build catchments of individual stops and houses, for results with one row per id pair."""
    origins, destinations = (
        project(points.select(*network.scope, id_column, "lon", "lat"), network.plane)
        for points, id_column in ((stops, "stop_id"), (houses, "house_id"))
    )
    return snap_catchments(origins, destinations, network, Shape(radius), stacked=True)


def with_min_distance(houses: DataFrame, catchments: Catchments) -> DataFrame:
    """Add ``min_distance`` in metres to every house, using +Infinity if it has no route."""
    minima = catchments.minima().withColumnRenamed("distance_mm", "_least_mm")
    houses = houses.drop("min_distance")
    return join_lookup(houses, minima, catchments.position).selectExpr(
        *map(quoted, houses.columns),
        f"{mm_to_metres_or_infinity('_least_mm')} AS min_distance",
    )


def nearest_stop_distance(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    max_distance: float = DEFAULT_RADIUS_M,
    tiling: Tiling | TiledGraph = DEFAULT_TILING,
) -> DataFrame:
    """Add each house's minimum walking distance from a stop as ``min_distance``.

    Candidate stops are those within ``max_distance`` metres in a straight line. The result is the
    minimum length of their fastest routes, with no limit on route length.
    """
    catchments = stop_catchments(houses, stops, network, max_distance, tiling=tiling)
    return with_min_distance(houses, catchments)


def compute_distances_by_profile(
    houses: DataFrame,
    stops: DataFrame,
    nodes: DataFrame,
    ways: DataFrame,
    profiles: Sequence[tuple[str, Profile]],
    max_distance: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Return (``profile_name``, ``house_id``, ``min_distance``) for every named profile and house.

    All profiles run in one job and share the map geometry and the candidate search.
    """
    network = build_networks(
        nodes, ways, [profile for _, profile in profiles] or [DEFAULT_PROFILE]
    )
    names_expr = f"CAST(array({', '.join(literal(name) for name, _ in profiles)}) AS array<string>)"
    scope_exprs = {"profile": f"transform({names_expr}, (name, number) -> number)"}
    origins, destinations = (
        sites(points, plane=network.plane) for points in (stops, houses)
    )
    shape = Shape(max_distance)
    catchments = snap_catchments(
        origins, destinations, network, shape, shared_by=scope_exprs
    )
    explode_expr = f"posexplode({names_expr}) AS (profile, profile_name)"
    routed = with_min_distance(
        houses.selectExpr("house_id", "lon", "lat", explode_expr), catchments
    )
    return routed.select("profile_name", "house_id", "min_distance")


def compact_distances(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    max_distance: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Return each house's id, position and ``distance``, selecting candidates by polygon buffer.

    The distance is +Infinity for houses outside all buffers, and null for houses that are inside
    a buffer but have no route.
    """
    catchments = stop_catchments(
        houses, stops, network, max_distance, PER_STOP_BUFFER_SIDES
    )
    minima = catchments.minima().selectExpr("*", "true AS in_range")
    house_positions = houses.select("house_id", *catchments.position)
    return join_lookup(house_positions, minima, catchments.position).selectExpr(
        *network.scope,
        "house_id AS destination",
        "lon",
        "lat",
        f"if(in_range, {metres('distance_mm')}, double('inf')) AS distance",
        "bigint(NULL) AS source",
    )


def house_lines(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    max_distance: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Return each house with its first and best candidate stops, to debug ``compact_distances``.

    The house is at (``lon1``, ``lat1``) and the candidate with the lowest id, ``line_stop_id``, is
    at (``lon2``, ``lat2``). ``line_distance`` is the walking distance from that stop. ``distance``
    is the minimum over all candidates, measured from ``best_stop_id``.
    """
    catchments = stop_catchments(
        houses, stops, network, max_distance, PER_STOP_BUFFER_SIDES
    )
    walk_expr = "struct(origin.stop_id, origin.lon, origin.lat, distance_mm) AS walk"
    selected_walks = aggregate(
        catchments.walks(*DESTINATION_POSITION, walk_expr),
        catchments.position,
        "min(walk) AS line",
        "min(struct(walk.distance_mm, walk.stop_id)) FILTER (WHERE walk.distance_mm >= 0) AS best",
    )
    house_positions = houses.select("house_id", *catchments.position)
    return join_lookup(house_positions, selected_walks, catchments.position).selectExpr(
        *network.scope,
        "house_id AS destination",
        *(
            f"if({has_valid_coordinates()}, {axis}, NULL) AS {axis}1"
            for axis in ("lon", "lat")
        ),
        "line.lon AS lon2",
        "line.lat AS lat2",
        "line.stop_id AS line_stop_id",
        f"{metres('line.distance_mm')} AS line_distance",
        "best.stop_id AS best_stop_id",
        f"if(line IS NULL, double('inf'), {metres('best.distance_mm')}) AS distance",
    )


def trip_walks(
    trips: DataFrame, network: Network, tiling: Tiling | TiledGraph = DEFAULT_TILING
) -> DataFrame:
    """Add the fastest route's metrics to every trip, on a single network with no distance limit.

    A trip runs from (``from_lon``, ``from_lat``) to (``to_lon``, ``to_lat``). The added columns are
    ``straight_m``, the route's ``weight_ms``, and ``distance`` in metres including both snap legs.
    The last two are null if there is no route, and all three are null if an endpoint has invalid
    coordinates. Trips are deduplicated by their endpoints before routing.
    """
    network = network.staged()
    roles = {"from": "origin", "to": "destination"}
    join_keys = [f"{prefix}_{axis}" for prefix in roles for axis in ("lon", "lat")]
    is_routable = " AND ".join(
        has_valid_coordinates(f"{prefix}_lon", f"{prefix}_lat") for prefix in roles
    )
    pairs = stage(trips.select(*join_keys).where(is_routable).distinct(), "trips")
    endpoints = pairs.selectExpr(f"stack(2, {', '.join(join_keys)}) AS (lon, lat)")
    endpoints = sites(endpoints, plane=network.plane)
    snapped, graph = run_concurrently(
        trips.sparkSession,
        partial(snap_to_network, endpoints, network),
        partial(tile_network, network, tiling),
    )
    for prefix, role in roles.items():
        lookup = snapped.selectExpr(
            f"lon AS {prefix}_lon", f"lat AS {prefix}_lat", f"struct(*) AS {role}"
        )
        pairs = join_lookup(pairs, lookup, lookup.columns[:2], "inner")
    position_exprs = [
        f"{role}.{axis} AS {prefix}_{axis}"
        for prefix, role in roles.items()
        for axis in ("lon", "lat")
    ]
    metric_exprs = "straight_m", "weight_ms", f"{metres('distance_mm')} AS distance"
    walks = route_pairs(
        graph, pairs.select(*roles.values()), [*position_exprs, *metric_exprs]
    )
    return join_lookup(
        trips.drop("straight_m", "weight_ms", "distance"), walks, join_keys
    )


def given_walks(
    pairs: DataFrame,
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    tiling: Tiling | TiledGraph = DEFAULT_TILING,
) -> DataFrame:
    """Return ``distance_mm`` for distinct (``stop_id``, ``house_id``) pairs, with no distance limit.

    The distance is null if there is no route. Pairs with an unknown id or invalid coordinates are
    dropped.
    """
    network = network.staged()
    point_ids = pairs.selectExpr(
        "stack(2, 'stop', stop_id, 'house', house_id) AS (layer, feature_id)"
    )
    points = as_features(houses, stops).join(
        point_ids.distinct(), ["layer", "feature_id"], "left_semi"
    )
    snapped, graph = run_concurrently(
        pairs.sparkSession,
        lambda: stage(snap_stacked(project(points, network.plane), network), "snaps"),
        partial(tile_network, network, tiling),
    )
    snapped = snapped.withColumnRenamed("feature_id", "point_id")
    endpoints = (
        snapped.where(f"layer = '{layer}'").drop("layer") for layer in ("stop", "house")
    )
    id_pairs = pairs.selectExpr("stop_id AS origin_id", "house_id AS destination_id")
    id_exprs = "origin.point_id AS stop_id", "destination.point_id AS house_id"
    return route_listed(graph, *endpoints, id_pairs, [*id_exprs, "distance_mm"])


def stop_transfers(
    stops: DataFrame, network: Network, radius: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Compute the walk between every ordered pair of different stops within ``radius``."""
    projected = project(
        stops.select(*network.scope, "stop_id", "lon", "lat"), network.plane
    )
    walks = snap_catchments(
        projected, projected, network, Shape(radius), stacked=True
    ).walks(
        "origin.stop_id AS from_stop_id",
        "destination.stop_id AS to_stop_id",
        "straight_m",
        f"{metres('distance_mm')} AS distance",
        "weight_ms",
    )
    return walks.where("from_stop_id != to_stop_id")
