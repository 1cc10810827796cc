"""Queries for walking distances between stops and houses."""

from pyspark.sql import DataFrame, SparkSession

from footreach.functions.geodesy import has_valid_coordinates, metres
from footreach.functions.sql import try_cast_integer
from footreach.operators import rankings, walks
from footreach.operators.profile import Profile, named_profiles
from footreach.operators.snapping import snap_stacked
from footreach.operators.validation import as_features
from footreach.plans import distances, loading, networks
from footreach.queries import inputs
from footreach.queries.streets import NIGHT_PROFILE
from footreach.sources.tables import Tables


def nearest_stop_distance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute each house's shortest walk from any stop within a 500 m straight-line radius."""
    output = inputs.resolve_output_folder(spark, output)
    return distances.run_nearest_stop(
        *inputs.load_points_and_network(spark, folder), output
    )


def nearest_stop_batched(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute each house's shortest walk over the candidate stops from the clustered method."""
    output = inputs.resolve_output_folder(spark, output)
    return distances.run_batched(*inputs.load_points_and_network(spark, folder), output)


def nearest_stop_compact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the ID, coordinates and walking distance of each house.

    The distance is null if no route exists and infinite if no stop is in range.
    """
    output = inputs.resolve_output_folder(spark, output)
    return distances.run_compact(*inputs.load_points_and_network(spark, folder), output)


def nearest_stop_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write distance GeoPackages from map extracts and layer files, using a 1000 m radius."""
    tables = Tables(spark, folder)
    output = inputs.resolve_output_folder(spark, output)
    houses = loading.run_from_files(
        tables["map_files"], tables["layer_files"], output, 1000.0
    )
    attr_exprs = (
        "string(address) AS address",
        f"{try_cast_integer('residents')} AS residents",
    )
    return houses.selectExpr(
        "file_name", "fid", "lon", "lat", *attr_exprs, "min_distance"
    )


def nearest_stop_per_area(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute nearest-stop distances per crop area, using each area's persisted network."""
    output = inputs.resolve_output_folder(spark, output)
    areas = inputs.areas(spark, folder)
    networks.prepare_networks(
        Tables(spark, folder).street_map(), areas, f"{output}/networks"
    )
    return distances.run_per_area(
        *inputs.points(spark, folder),
        areas,
        f"{output}/networks",
        f"{output}/distances",
    ).drop("n_routed")


def nearest_stop_resumed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the distance job in two checkpointed chunks, processing one chunk per run."""
    houses, stops, network = inputs.load_points_and_network(spark, folder)
    job_args = (
        houses,
        stops,
        network.staged(),
        inputs.resolve_output_folder(spark, output),
    )
    result = None
    while result is None:
        result = distances.run_resumable(*job_args, portions=2, stop_after=1)
    return result


def nearest_stop_comfort(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each house's distance with weights that favour footways over roads and steps."""
    houses, stops, network = inputs.load_points_and_network(
        spark, folder, Profile(comfort=True)
    )
    return walks.nearest_stop_distance(houses, stops, network).select(
        "house_id", "min_distance"
    )


def nearest_stop_custom_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Find each house's best stop and distance using the three ``NIGHT_PROFILE`` rules."""
    tables = Tables(spark, folder)
    return distances.distances_under_rules(
        *(tables[name] for name in ("houses", "stops", "osm_nodes", "osm_ways")),
        node_rule=NIGHT_PROFILE.node_rule,
        way_rule=NIGHT_PROFILE.way_rule,
        turn_rule=NIGHT_PROFILE.turn_rule,
    )


def nearest_stop_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each house's nearest-stop distance for every user-defined walking profile."""
    tables = Tables(spark, folder)
    return walks.compute_distances_by_profile(
        *(tables[name] for name in ("houses", "stops", "osm_nodes", "osm_ways")),
        named_profiles(tables["walk_profiles"]),
    )


def nearest_stop_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Find each house's nearest stop by walking distance for every transit mode."""
    return rankings.nearest_by_mode(*inputs.load_points_and_network(spark, folder))


def three_nearest_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Find each house's three nearest stops by walking distance."""
    return rankings.nearest_stops(
        *inputs.load_points_and_network(spark, folder), count=3
    )


def snap_points(spark: SparkSession, folder: str) -> DataFrame:
    """Snap houses and stops to the nearest walkable segment, with no distance limit.

    Points with invalid coordinates are excluded.
    """
    houses, stops, network = inputs.load_points_and_network(spark, folder)
    snapped = snap_stacked(
        as_features(houses, stops).where(has_valid_coordinates()), network
    )
    return snapped.select("layer", "feature_id", "way_id", "seq", "fraction", "snap_mm")


def route_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fastest network route's time and length for each stop-house pair in range."""
    catchments = walks.pair_catchments(*inputs.load_points_and_network(spark, folder))
    return catchments.walks(
        "origin.stop_id", "destination.house_id", "weight_ms", "length_mm"
    )


def route_from_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the door-to-door and both snap distances for each stop-house pair in range."""
    return walks.pair_catchments(*inputs.load_points_and_network(spark, folder)).walks(
        "origin.stop_id AS source",
        "destination.house_id AS destination",
        f"{metres('distance_mm')} AS distance",
        f"{metres('origin.snap_mm')} AS source_snap",
        f"{metres('destination.snap_mm')} AS destination_snap",
    )


def route_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path to each served house from its best stop."""
    return rankings.route_paths(*inputs.load_points_and_network(spark, folder))


def stop_transfer_walks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute walking transfers between stops within 500 m of each other."""
    network = inputs.build_full_network(spark, folder)
    return walks.stop_transfers(Tables(spark, folder)["stops"], network)
