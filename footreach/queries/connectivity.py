"""Queries on network connectivity and reachability from stops."""

from pyspark.sql import DataFrame, SparkSession

from footreach.operators import bottlenecks, topology, walksheds
from footreach.queries import inputs
from footreach.sources.tables import Tables


def network_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Return every network node with its connected component."""
    return topology.island_sizes(inputs.build_full_network(spark, folder))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return every edge with its strongly connected component."""
    return topology.edge_components(inputs.build_full_network(spark, folder))


def missing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dead ends within 30 m of another connected component."""
    return topology.missing_links(inputs.build_full_network(spark, folder))


def critical_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segments whose removal alone would disconnect houses from every stop."""
    return bottlenecks.critical_segments(*inputs.load_points_and_network(spark, folder))


def walk_time_field(spark: SparkSession, folder: str) -> DataFrame:
    """Return every network node with its nearest stop by walking time, with no distance limit."""
    network = inputs.build_full_network(spark, folder)
    return walksheds.compute_walk_time_field(Tables(spark, folder)["stops"], network)


def stop_walksheds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network nodes within a six-minute walk of each stop."""
    network = inputs.build_full_network(spark, folder)
    return walksheds.walkshed_nodes(Tables(spark, folder)["stops"], network, minutes=6)
