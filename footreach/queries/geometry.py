"""Queries for projections, buffers, spatial joins and stop clustering."""

from pyspark.sql import DataFrame, SparkSession

from footreach.functions import planar
from footreach.functions.crs import CRS_BY_NAME
from footreach.operators import clusters, grids, reports, spatial
from footreach.operators.frames import union_all
from footreach.operators.spatial import DEFAULT_RADIUS_M
from footreach.operators.validation import as_features
from footreach.operators.walks import PER_STOP_BUFFER_SIDES
from footreach.queries import inputs
from footreach.sources.tables import Tables


def project_albers(spark: SparkSession, folder: str) -> DataFrame:
    """Project houses and stops with valid coordinates to Albers x/y in metres."""
    return spatial.project(as_features(*inputs.points(spark, folder))).drop(
        "lon", "lat"
    )


def project_transverse_mercator(spark: SparkSession, folder: str) -> DataFrame:
    """Project houses and stops with valid coordinates to their UTM and Gauss-Kruger zones."""
    features = as_features(*inputs.points(spark, folder))
    projected = union_all(
        grids.to_zones(features, grid).selectExpr("*", f"'{grid.name}' AS grid")
        for grid in (grids.UTM, grids.GAUSS_KRUGER)
    )
    return projected.where("zone IS NOT NULL").select(
        "layer", "feature_id", "grid", "zone", "x", "y"
    )


def reproject_to_wgs84(spark: SparkSession, folder: str) -> DataFrame:
    """Reproject the change feed's coordinates from their source CRS to WGS84."""
    upserts = Tables(spark, folder)["feature_changes"].where("op = 'put'")
    deduplicated = upserts.select("change_id", "x", "y", "crs").distinct()
    return spatial.to_wgs84(deduplicated, "crs", CRS_BY_NAME).drop("x", "y", "crs")


def buffer_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices of the buffer polygon used to cluster each stop."""
    stops = spatial.project(Tables(spark, folder)["stops"]).select("stop_id", "x", "y")
    radius = DEFAULT_RADIUS_M * clusters.BUFFER_RADIUS_RATIO
    return spatial.buffer_corners(stops, radius, clusters.BUFFER_SIDES)


def stop_house_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stop to all houses within a 500 m straight-line radius."""
    houses, stops = inputs.points(spark, folder)
    return spatial.stop_house_pairs(stops, houses).drop("dx", "dy")


def buffer_house_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join stops to houses in their 64-sided buffer, flagging those also in a 20-sided one."""
    houses, stops = inputs.points(spark, folder)
    in_coarse_expr = planar.in_buffer(
        "dx", "dy", DEFAULT_RADIUS_M, clusters.ANCHOR_BUFFER_SIDES
    )
    pairs = spatial.stop_house_pairs(stops, houses, sides=PER_STOP_BUFFER_SIDES)
    return pairs.selectExpr("stop_id", "house_id", f"{in_coarse_expr} AS in_coarse")


def houses_in_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Join each house to every crop area that contains it."""
    houses = Tables(spark, folder)["houses"].select("house_id", "lon", "lat")
    return (
        inputs.areas(spark, folder).locate(houses).select("area_id", "house_id", "part")
    )


def unserved_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Return houses with no stop within 500 m and their nearest stop by straight-line distance."""
    unserved = reports.unserved_houses(*inputs.points(spark, folder))
    return unserved.select(
        "house_id", "town_id", "residents", "nearest_stop_id", "straight_m"
    )


def cluster_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stops into connected components of intersecting buffers."""
    members = clusters.cluster_stops(Tables(spark, folder)["stops"])
    return members.select("stop_id", "cluster_id", "n_stops")


def cluster_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the houses within 250 m of each cluster's dissolved buffers."""
    houses, stops = inputs.points(spark, folder)
    projected_houses = spatial.project(houses.select("house_id", "lon", "lat"))
    catchment_houses = clusters.catchment_houses(
        clusters.cluster_stops(stops), projected_houses
    )
    return catchment_houses.select("cluster_id", "house_id")


def cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stops and catchment houses of each cluster with at least one house."""
    houses, stops = inputs.points(spark, folder)
    return clusters.cluster_counts(clusters.cluster_stops(stops), houses)


def stop_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch each cluster's stops so that each distance matrix has about 100,000 cells."""
    houses, stops = inputs.points(spark, folder)
    batches = clusters.stop_batches(stops, houses)
    return batches.select("stop_id", "cluster_id", "position", "batch", "anchor_id")


def anchor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair every stop in a batch with all houses near the batch's anchor (its first stop)."""
    houses, stops = inputs.points(spark, folder)
    return clusters.anchor_pairs(clusters.stop_batches(stops, houses), houses)
