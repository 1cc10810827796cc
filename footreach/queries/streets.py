"""Queries for street maps, walking profiles and the networks built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.functions.tags import coalesce_tags
from footreach.operators import extracts, rules, validation
from footreach.operators.frames import aggregate
from footreach.operators.profile import Profile, for_each_profile
from footreach.plans import networks
from footreach.queries import inputs
from footreach.sources.tables import Tables

_REF_COUNT_EXPRS = ("0", "size(node_ids)", "size(members)")


def crop_to_area(spark: SparkSession, folder: str) -> DataFrame:
    """Crop the map to each area and list all retained objects, without filtering by tag."""
    cropped_map = extracts.crop_to_areas(
        Tables(spark, folder).street_map(), inputs.areas(spark, folder)
    )
    return extracts.list_objects(cropped_map, "area_id")


def crop_map(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write each area's highway objects and list the stored objects."""
    street_map = Tables(spark, folder).street_map()
    output = inputs.resolve_output_folder(spark, output)
    cropped_map = networks.crop_map(street_map, inputs.areas(spark, folder), output)
    return extracts.list_objects(cropped_map, "area_id", n_refs=_REF_COUNT_EXPRS)


def filter_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the full map to highway ways and relations, plus all objects they reference."""
    filtered_map = extracts.filter_by_tag(Tables(spark, folder).street_map())
    match_expr = extracts.has_any(extracts.STREET_KEYS)
    return extracts.list_objects(
        filtered_map, matched=("false", match_expr, match_expr)
    )


def prepare_network(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one pedestrian network per area and return a summary of each."""
    street_map = Tables(spark, folder).street_map()
    output = inputs.resolve_output_folder(spark, output)
    return networks.prepare_networks(street_map, inputs.areas(spark, folder), output)


def validate_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the street map objects that fail validation."""
    return validation.map_problems(Tables(spark, folder).street_map())


def map_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each map source's extent and how much of it is routable or outside all areas."""
    nodes = Tables(spark, folder)["osm_nodes"]
    network = inputs.build_full_network(spark, folder)
    return validation.summarise_sources(nodes, network, inputs.areas(spark, folder))


def node_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tagged node's access value and its barrier and traffic signal flags."""
    tagged_nodes = Tables(spark, folder)["osm_nodes"].where("size(tags) > 0")
    return rules.with_node_flags(tagged_nodes).select(
        "node_id", "access", "barrier", "signal"
    )


def way_access(spark: SparkSession, folder: str) -> DataFrame:
    """Return each way's pedestrian access status and which of its directions are open."""
    return rules.with_access(Tables(spark, folder)["osm_ways"]).drop(
        "node_ids", "tags", "version"
    )


def way_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the travel mode and speed for each walkable direction of each way."""
    return rules.walkable_directions(Tables(spark, folder)["osm_ways"]).drop(
        "restricted"
    )


def way_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the road class, flags and names of each walkable way."""
    return rules.way_labels(Tables(spark, folder)["osm_ways"])


def build_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the directed edges of the full map, with length and walking time."""
    return inputs.build_full_network(spark, folder).edges().drop("restricted")


def comfort_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build directed edges with comfort weights that favour footways over roads and steps."""
    return (
        inputs.build_full_network(spark, folder, Profile(comfort=True))
        .edges()
        .drop("restricted")
    )


def build_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the allowed edge-to-edge turns and their penalties."""
    return inputs.build_full_network(spark, folder).turns().drop("weight_ms")


def custom_profile_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the speed of each walkable direction for every user-defined profile."""
    tables = Tables(spark, folder)
    return for_each_profile(
        tables["walk_profiles"],
        lambda profile: rules.walkable_directions(tables["osm_ways"], profile).drop(
            "travel_mode"
        ),
    )


def custom_profile_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the allowed turns for every user-defined profile."""
    return for_each_profile(
        Tables(spark, folder)["walk_profiles"],
        lambda profile: inputs.build_full_network(spark, folder, profile).turns(),
    )


def _shut_gates(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn(
        "barrier", F.expr(f"barrier OR {coalesce_tags('barrier')} <=> 'gate'")
    )


def _cap_unlit_speeds(ways: DataFrame) -> DataFrame:
    cap_template = f"if({coalesce_tags('lit')} = 'no' AND {{0}} > 3, 3D, {{0}})"
    speed_cols = ("forward_kmh", "backward_kmh")
    return ways.withColumns(
        {name: F.expr(cap_template.format(name)) for name in speed_cols}
    )


def _hesitate_between_ways(turns: DataFrame) -> DataFrame:
    penalty_expr = "penalty_ms + if(from_way_id = to_way_id, 0, 1000)"
    return turns.withColumn("penalty_ms", F.expr(penalty_expr))


# Example of custom rule hooks: treat gates as barriers, cap the speed on unlit ways and penalise
# turns onto a different way.
NIGHT_PROFILE = Profile(
    node_rule=_shut_gates, way_rule=_cap_unlit_speeds, turn_rule=_hesitate_between_ways
)


def custom_profile_hooks(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate edge and turn counts and costs per way using ``NIGHT_PROFILE``."""
    network = inputs.build_full_network(spark, folder, NIGHT_PROFILE).staged()
    edge_stats = aggregate(
        network.edges(), ["way_id"], "count(*) n_edges", "sum(weight_ms) weight_ms"
    )
    outgoing_turns = network.turns().withColumnRenamed("from_way_id", "way_id")
    turn_stats = aggregate(
        outgoing_turns,
        ["way_id"],
        "count(*) AS n_turns",
        "sum(penalty_ms) AS penalty_ms",
    )
    return edge_stats.join(turn_stats, "way_id", "left").fillna(0)


# Example of overriding settings: prioritise general access tags over foot tags, avoid tolls, speed
# up ferries, lower the speed on platforms to model crowding and make parks walkable.
VISITOR_PROFILE = Profile(
    access_keys=("access", "foot"),
    avoid=("toll",),
    ferry_speed=12,
    other_speeds={
        "railway": {"platform": 3},
        "public_transport": {"platform": 3.5},
        "leisure": {"park": 4},
    },
    comfort=True,
    comfort_factors={"footway": 0.9, "residential": 1.5, "primary": 3, "steps": 5},
)


def custom_profile_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Build edges with their speed, walking time and comfort weight using ``VISITOR_PROFILE``."""
    join_keys = ["way_id", "forward"]
    ways = Tables(spark, folder)["osm_ways"]
    speeds = rules.walkable_directions(ways, VISITOR_PROFILE).select(
        *join_keys, "speed_kmh"
    )
    edges = inputs.build_full_network(spark, folder, VISITOR_PROFILE).edges(
        "dst_barrier"
    )
    return edges.join(speeds, join_keys).selectExpr(
        "way_id",
        "seq",
        "forward",
        "speed_kmh",
        "length_mm",
        f"{rules.weight_ms('length_mm', 'speed_kmh', 'NULL')} AS weight_ms",
        "weight_ms AS comfort_weight",
        "dst_barrier",
    )
