"""Queries for planning reports, what-if analyses and stop siting proposals."""

from pyspark.sql import DataFrame, SparkSession

from footreach.operators import comparisons, rankings, reports, siting
from footreach.operators.extracts import filter_by_tag
from footreach.operators.walks import nearest_stop_distance
from footreach.plans.networks import area_streets
from footreach.queries import inputs
from footreach.session import run_concurrently
from footreach.sources.tables import Tables


def area_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count houses and residents by area and walking distance band."""
    distances, areas = run_concurrently(
        spark, lambda: _distances(spark, folder), lambda: inputs.areas(spark, folder)
    )
    return reports.area_coverage(distances, areas)


def access_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate walking distances into square grid cells at three zoom levels for heat maps."""
    return reports.access_grid(_distances(spark, folder))


def worst_served_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten served houses with the longest walking distance in each town."""
    return reports.get_worst_served_houses(_distances(spark, folder))


def stop_catchment_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count the houses and residents for which each stop is the nearest by walking distance."""
    return reports.catchment_load(*inputs.load_points_and_network(spark, folder))


def stop_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the longer walks and lost service caused by closing each stop individually."""
    return reports.closure_impact(*inputs.load_points_and_network(spark, folder))


def stop_detour_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ratios of walking distance to straight-line distance for each stop."""
    return reports.detour_ratios(*inputs.load_points_and_network(spark, folder))


def unreachable_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Classify houses with no walking distance by the reason they are unreachable."""
    return reports.unreachable_reasons(*inputs.load_points_and_network(spark, folder))


def street_foot_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per way, the houses and residents whose route to their best stop uses it."""
    return rankings.foot_traffic(*inputs.load_points_and_network(spark, folder))


def radius_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare routing workload and results for search radii from 250 to 1000 m."""
    radii = (250, 500, 750, 1000)
    return comparisons.radius_sweep(
        *inputs.load_points_and_network(spark, folder), radii
    )


def return_walk_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stop-to-house and house-to-stop walking distances for each house."""
    return comparisons.return_walks(*inputs.load_points_and_network(spark, folder))


def batched_method_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return houses whose results differ between the clustered method and the full search."""
    return comparisons.batched_method_gap(
        *inputs.load_points_and_network(spark, folder)
    )


def highway_filter_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return houses whose results change when the highway filter drops ferries, piers, etc."""
    network, filtered_map = run_concurrently(
        spark,
        inputs.build_full_network(spark, folder).staged,
        lambda: filter_by_tag(Tables(spark, folder).street_map()),
    )
    houses, stops = inputs.points(spark, folder)
    return comparisons.filter_loss(
        houses, stops, network, network.on_ways(filtered_map.ways)
    )


def barrier_opening_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-town impact of making all fences, walls and closed gates passable."""
    return comparisons.barrier_opening_gain(
        *inputs.load_points_and_network(spark, folder)
    )


def snap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report snap distances from each area's houses to the network built for that area."""
    tables = Tables(spark, folder)
    areas = inputs.areas(spark, folder)
    full_network, streets = run_concurrently(
        spark,
        inputs.build_full_network(spark, folder).staged,
        lambda: area_streets(tables.street_map(), areas),
    )
    area_networks = full_network.on_ways(streets.ways, ["area_id"])
    return comparisons.snap_audit(tables["houses"], areas, area_networks, full_network)


def new_stop_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to three new stop sites per town that bring the most houses into range."""
    return siting.new_stop_sites(
        *inputs.points(spark, folder), inputs.build_full_network(spark, folder)
    )


def relocate_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Find the street node near each stop that minimises its residents' total walking distance."""
    return siting.relocate_stops(*inputs.load_points_and_network(spark, folder))


def cluster_unserved_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each town's out-of-range houses around three demand centres."""
    return siting.demand_groups(*inputs.points(spark, folder))


def _distances(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_stop_distance(*inputs.load_points_and_network(spark, folder))
