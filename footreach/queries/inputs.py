"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from footreach.operators.areas import AreaIndex, index_areas
from footreach.operators.network import Network, build_network
from footreach.operators.profile import DEFAULT_PROFILE, Profile
from footreach.sources.scratch import new_scratch_path
from footreach.sources.tables import Tables


def build_full_network(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT_PROFILE
) -> Network:
    """Lazily build the network for the full map, without cropping or filtering."""
    tables = Tables(spark, folder)
    return build_network(tables["osm_nodes"], tables["osm_ways"], profile)


def points(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the houses and stops tables."""
    tables = Tables(spark, folder)
    return tables["houses"], tables["stops"]


def load_points_and_network(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT_PROFILE
) -> tuple[DataFrame, DataFrame, Network]:
    """Load the houses, the stops and the full network."""
    return *points(spark, folder), build_full_network(spark, folder, profile)


def areas(spark: SparkSession, folder: str) -> AreaIndex:
    """Load the crop areas and build their spatial index."""
    return index_areas(Tables(spark, folder)["crop_areas"])


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new path in the scratch folder."""
    return output or new_scratch_path(spark, "output")
