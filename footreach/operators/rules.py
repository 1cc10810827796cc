"""Apply a walking profile to node and way tags. None of these transformations shuffles."""

from pyspark.sql import DataFrame

from footreach.functions.sql import (
    double,
    literal,
    look_up,
    null_safe_in,
    round_half_up,
)
from footreach.functions.tags import coalesce_tags
from footreach.operators.frames import evaluate_once
from footreach.operators.profile import (
    AVOIDABLE_TAGS,
    DEFAULT_PROFILE,
    ROUTABLE_KEYS,
    Profile,
)

DIRECTIONS = ("forward", "backward")

# Values of oneway:foot that close a direction. The plain oneway tag applies only to vehicles.
CLOSING_ONEWAY_VALUES = {"forward": ("-1",), "backward": ("yes", "1", "true")}

# SQL predicate for whether a ``with_speeds`` row is walkable in at least one direction.
IS_WALKABLE = "coalesce(greatest(forward_kmh, backward_kmh) > 0, false)"


def with_node_flags(nodes: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``access``, ``barrier`` and ``signal``. An access value overrides the barrier tag."""
    access = coalesce_tags(*profile.access_keys)
    is_barrier = f"{null_safe_in(coalesce_tags('barrier'), profile.barrier_blacklist)} AND NOT {coalesce_tags('bollard')} <=> 'rising'"
    flagged = nodes.selectExpr(
        "*",
        f"{access} AS access",
        f"if({access} IS NULL, {is_barrier}, {null_safe_in(access, profile.access_blacklist)}) AS barrier",
        f"{coalesce_tags('highway')} <=> 'traffic_signals' AS signal",
    )
    return flagged.transform(profile.node_rule) if profile.node_rule else flagged


def with_access(ways: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``status`` and, for each direction, the effective access value and an open flag.

    The status is 'no_key', the name of a feature that the profile avoids, or 'considered'.
    """
    avoid_cases = " ".join(
        f"WHEN {coalesce_tags(key)} = {literal(value)} THEN {literal(name)}"
        for name in profile.avoid
        for key, value in AVOIDABLE_TAGS[name].items()
    )
    status = f"""CASE WHEN {coalesce_tags(*ROUTABLE_KEYS)} IS NULL THEN 'no_key' {avoid_cases}
        ELSE 'considered' END AS status"""
    access_exprs = []
    for direction in DIRECTIONS:
        keys = (
            name for key in profile.access_keys for name in (f"{key}:{direction}", key)
        )
        access_exprs.append(f"{coalesce_tags(*keys)} AS {direction}_access")
    open_exprs = [
        f"""status = 'considered'
        AND NOT {null_safe_in(f"{direction}_access", profile.access_blacklist)}
        AND NOT {null_safe_in(coalesce_tags("oneway:foot"), CLOSING_ONEWAY_VALUES[direction])} AS {direction}_open"""
        for direction in DIRECTIONS
    ]
    return ways.selectExpr("*", status, *access_exprs).selectExpr("*", *open_exprs)


def with_speeds(ways: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``travel_mode``, ``startpoint`` and, for each direction, a speed and a restricted flag.

    A direction is walkable if its speed is above 0. ``startpoint`` indicates whether houses and
    stops may snap to the way, and is false for ferries.
    """
    base_speeds = ", ".join(
        look_up(coalesce_tags(key), table) for key, table in profile.base_speeds()
    )
    speed_caps = ", ".join(
        look_up(coalesce_tags(key), table)
        for key, table in profile.speed_caps().items()
    )
    speeds_df = with_access(ways, profile).selectExpr(
        "*",
        f"coalesce({base_speeds}) AS listed_kmh",
        f"least({speed_caps}) AS cap_kmh",
        f"if({coalesce_tags('route')} = 'ferry', 'ferry', 'walking') AS travel_mode",
    )
    speed = f"least(coalesce(listed_kmh, {double(profile.default_speed)}), cap_kmh)"
    columns = ["travel_mode = 'walking' AS startpoint"]
    for direction in DIRECTIONS:
        has_speed = f"{direction}_open AND (listed_kmh IS NOT NULL OR {direction}_access IS NOT NULL)"
        columns.append(f"if({has_speed}, {speed}, NULL) AS {direction}_kmh")
        columns.append(
            f"{null_safe_in(f'{direction}_access', profile.restricted_access)} AS {direction}_restricted"
        )
    speeds_df = speeds_df.selectExpr("*", *columns).drop("listed_kmh", "cap_kmh")
    return speeds_df.transform(profile.way_rule) if profile.way_rule else speeds_df


def walkable_ways(ways: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Return the ``with_speeds`` rows that are walkable in at least one direction."""
    flagged = with_speeds(ways, profile).selectExpr(
        "*", evaluate_once(IS_WALKABLE, "is_walkable")
    )
    return flagged.where("is_walkable").drop("is_walkable")


def walkable_directions(
    ways: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per way and walkable direction. Forward means in node order."""
    directions = """stack(2,
        true, forward_kmh, forward_restricted,
        false, backward_kmh, backward_restricted) AS (forward, speed_kmh, restricted)"""
    return (
        with_speeds(ways, profile)
        .selectExpr("way_id", "travel_mode", "startpoint", directions)
        .where("speed_kmh > 0")
        .select(
            "way_id", "forward", "travel_mode", "speed_kmh", "startpoint", "restricted"
        )
    )


def way_labels(ways: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Return the road class, link and roundabout flags, and names of each walkable way."""
    return walkable_ways(ways, profile).selectExpr(
        "way_id",
        f"{coalesce_tags('highway')} AS road_class",
        f"coalesce(endswith({coalesce_tags('highway')}, '_link'), false) AS is_link",
        f"{null_safe_in(coalesce_tags('junction'), ('roundabout', 'circular'))} AS roundabout",
        f"{coalesce_tags('name')} AS name",
        f"{coalesce_tags('ref')} AS ref",
        f"{coalesce_tags('name:pronunciation')} AS pronunciation",
        f"{coalesce_tags('destination')} AS destination",
    )


def comfort_factor(profile: Profile) -> str:
    """Return SQL for a way's comfort factor, or null where the weight is walking time."""
    return look_up(
        coalesce_tags("highway"), profile.comfort_factors if profile.comfort else {}
    )


def weight_ms(length_mm: str, kmh: str, factor: str) -> str:
    """Return SQL for the routing weight, or null if closed. Integer arithmetic keeps it exact."""
    speed = f"greatest({round_half_up(f'least({kmh}, 1e15D) * 100D')}, 1L)"
    time_weight = f"(720L * {length_mm} + {speed}) div (2L * {speed})"
    comfort_weight = (
        f"({length_mm} * {round_half_up(f'{factor} * 1e6D')} + 500000L) div 1000000L"
    )
    return f"if({kmh} > 0, coalesce({comfort_weight}, {time_weight}), NULL)"
