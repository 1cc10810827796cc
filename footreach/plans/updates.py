"""Jobs that apply change feeds to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from footreach.operators import changes
from footreach.operators.network import Network
from footreach.operators.spatial import DEFAULT_RADIUS_M
from footreach.operators.walks import nearest_stop_distance
from footreach.sources.scratch import stage
from footreach.sources.store import KeyedTable
from footreach.sources.tables import write_table, write_tables


def upsert_features(
    houses: DataFrame, stops: DataFrame, change_feed: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Apply a change feed to houses and stops, write both, and quarantine the invalid changes."""
    validated = changes.check_feature_changes(change_feed)
    latest_changes = stage(changes.latest_feature_changes(validated), "feature-changes")
    invalid_changes = validated.where("reason IS NOT NULL").select(
        *change_feed.columns, "reason"
    )
    tables = {
        "houses": changes.apply_feature_changes(houses, "house", latest_changes),
        "stops": changes.apply_feature_changes(stops, "stop", latest_changes),
        "quarantine": invalid_changes.distinct(),
    }
    written = write_tables(tables, output)
    return written["houses"], written["stops"]


def upsert_ways(ways: DataFrame, change_feed: DataFrame, output: str) -> DataFrame:
    """Apply a change feed to the ways, write them, and return them with any applied ``change_id``."""
    latest_changes = stage(changes.latest_way_changes(change_feed, ways), "way-changes")
    written = write_table(changes.apply_way_changes(ways, latest_changes), output)
    return written.join(latest_changes.select("way_id", "change_id"), "way_id", "left")


def open_distance_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the distance table maintained by ``refresh_distances``."""
    schema = "house_id bigint, min_distance double"
    return KeyedTable(spark, output, ["house_id"], schema)


def refresh_distances(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    output: str,
    max_distance: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Merge the current distances into the stored table, and return the houses that changed.

    A single edit, such as to a bridge, can affect distant routes, so all houses are rerouted, but
    only changed rows are written. The first run is a full load.
    """
    table = open_distance_table(houses.sparkSession, output)
    points = houses.select("house_id", "lon", "lat")
    current = nearest_stop_distance(points, stops, network, max_distance)
    changed_rows = stage(
        changes.distance_changes(table.read(), current), "distance-changes"
    )
    upserts = changed_rows.where("outcome != 'removed'").selectExpr(
        "house_id", "new_distance AS min_distance"
    )
    table.merge(upserts, deleted=changed_rows.where("outcome = 'removed'"))
    return changed_rows
