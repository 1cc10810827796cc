"""Approximate queries and ML models, for when exact results are too slow or data is missing."""

from pyspark.sql import DataFrame, SparkSession

from footreach.learning import distances, residents, surfaces
from footreach.operators import estimates
from footreach.operators.walks import nearest_stop_distance, pair_catchments
from footreach.plans.training import publish_fit
from footreach.queries import inputs
from footreach.session import run_concurrently
from footreach.sources.tables import Tables, write_table


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of walking distance, per town and overall."""
    houses = nearest_stop_distance(*inputs.load_points_and_network(spark, folder))
    return estimates.distance_quantiles(houses)


def approx_houses_in_range(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct houses in range per transit mode from persisted, mergeable sketches."""
    sketches = estimates.mode_sketches(*inputs.points(spark, folder))
    return estimates.estimate_houses_in_range(
        write_table(sketches, inputs.resolve_output_folder(spark, output))
    )


def approx_catchment_area(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the land area within 500 m of each crop area's stops."""
    return estimates.estimate_catchment_area(
        Tables(spark, folder)["stops"], inputs.areas(spark, folder)
    )


def sampled_coverage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate each area's share of houses within a 500 m walk by routing a sample of 400."""
    houses, stops = inputs.points(spark, folder)
    sample, network = run_concurrently(
        spark,
        lambda: estimates.sample_houses(houses, inputs.areas(spark, folder)),
        inputs.build_full_network(spark, folder).staged,
    )
    sample_distances = nearest_stop_distance(sample, stops, network)
    return estimates.estimate_served_share(
        write_table(sample_distances, inputs.resolve_output_folder(spark, output))
    )


def learn_walk_distance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a model to estimate distance without routing, and score every routed pair."""
    fit = distances.train_walk_distance_model(
        pair_catchments(*inputs.load_points_and_network(spark, folder))
    )
    return publish_fit(fit, inputs.resolve_output_folder(spark, output))


def learn_residents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a model on building features and predict each house's resident count."""
    fit = residents.learn_residents(Tables(spark, folder)["houses"])
    return publish_fit(fit, inputs.resolve_output_folder(spark, output))


def learn_slow_surface(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a classifier and predict each walkable way's probability of having a slow surface."""
    fit = surfaces.train_slow_surface_model(Tables(spark, folder)["osm_ways"])
    return publish_fit(fit, inputs.resolve_output_folder(spark, output))
