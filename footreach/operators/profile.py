"""Walking profiles: the settings that decide where, and how fast, a pedestrian may go."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from footreach.functions.sql import literal
from footreach.operators.frames import union_all
from footreach.session import run_concurrently

Rule = Callable[[DataFrame], DataFrame]

# A way must have at least one of these tag keys to be considered routable.
ROUTABLE_KEYS = (
    "highway",
    "bridge",
    "route",
    "leisure",
    "man_made",
    "railway",
    "platform",
    "amenity",
    "public_transport",
)

# Tag values that allow full walking speed, by tag key. Keys are listed in order of precedence.
WALKABLE_VALUES = {
    "highway": (
        "primary",
        "primary_link",
        "secondary",
        "secondary_link",
        "tertiary",
        "tertiary_link",
        "unclassified",
        "residential",
        "road",
        "living_street",
        "service",
        "track",
        "path",
        "pedestrian",
        "footway",
        "pier",
    ),
    "railway": ("platform",),
    "amenity": ("parking", "parking_entrance"),
    "man_made": ("pier",),
    "leisure": ("track",),
}

# Walking speed multipliers for steps and loose surfaces.
STEPS_SPEED_FACTOR = 0.5
SURFACE_SPEED_FACTORS = {
    "fine_gravel": 0.85,
    "gravel": 0.85,
    "pebblestone": 0.85,
    "mud": 0.75,
    "sand": 0.75,
}

# Weight per unit of length by highway value, for walkers who prefer footways to roads and steps.
COMFORT_FACTORS = {
    "path": 1.05,
    "track": 1.1,
    "service": 1.2,
    "cycleway": 2,
    "living_street": 2,
    "steps": 2,
    "residential": 2.5,
    "road": 2.5,
    "unclassified": 2.5,
    "secondary": 2.5,
    "secondary_link": 2.5,
    "tertiary": 2.5,
    "tertiary_link": 2.5,
    "primary": 4,
    "primary_link": 4,
    "trunk": 4,
    "trunk_link": 4,
    "motorway": 6,
    "motorway_link": 6,
}

# Maps each ``Profile.avoid`` option to the tags that exclude a way from routing.
AVOIDABLE_TAGS = {
    "impassable": {"status": "impassable", "impassable": "yes"},
    "toll": {"toll": "yes"},
    "ferry": {"route": "ferry"},
    "steps": {"highway": "steps"},
}

RESTRICTED_ENTRY_MS = 3_000_000


@dataclass(frozen=True)
class Profile:
    """Pedestrian routing settings. Speeds are km/h by tag value, and a speed of 0 closes a way.

    ``weight_name`` "routability" adds a penalty for entering a way whose access value is in
    ``restricted_access``. ``comfort`` weights roads by ``comfort_factors`` instead of by time.

    The ``*_speeds`` tables for a single tag key are merged with the defaults. The following
    settings replace their defaults instead:

    - ``access_keys``: the access tags in order of precedence; the first one present is used.
    - ``avoid``: keys of ``AVOIDABLE_TAGS``.
    - ``other_speeds``: fallback speeds by key and value for ways without a highway speed; the
      first matching key is used. Defaults to ``WALKABLE_VALUES`` at walking speed.
    - ``ferry_speed`` and ``comfort_factors``.

    The three optional rules are DataFrame transformations, applied after the built-in ones:

    - ``node_rule`` receives the nodes with ``tags`` and may change ``barrier`` and ``signal``.
    - ``way_rule`` receives the ways with ``tags`` and may change ``forward_kmh`` and
      ``backward_kmh`` (null for a closed direction), ``startpoint`` and the two ``*_restricted``
      flags.
    - ``turn_rule`` receives the rows of ``Network.turns`` and may filter them, or set
      ``penalty_ms`` to any non-negative value.
    """

    weight_name: str = "duration"
    walking_speed: float = 5.0
    highway_speeds: Mapping[str, float] = field(default_factory=dict)
    surface_speeds: Mapping[str, float] = field(default_factory=dict)
    tracktype_speeds: Mapping[str, float] = field(default_factory=dict)
    smoothness_speeds: Mapping[str, float] = field(default_factory=dict)
    bridge_speeds: Mapping[str, float] = field(default_factory=dict)
    barrier_blacklist: tuple[str, ...] = ("yes", "wall", "fence")
    access_blacklist: tuple[str, ...] = (
        "no",
        "agricultural",
        "forestry",
        "private",
        "delivery",
    )
    restricted_access: tuple[str, ...] = ()
    u_turn_ms: int = 2000
    signal_ms: int = 2000
    comfort: bool = False
    access_keys: tuple[str, ...] = ("foot", "access")
    avoid: tuple[str, ...] = ("impassable",)
    other_speeds: Mapping[str, Mapping[str, float]] | None = None
    ferry_speed: float = 5.0
    comfort_factors: Mapping[str, float] = field(default_factory=COMFORT_FACTORS.copy)
    node_rule: Rule | None = None
    way_rule: Rule | None = None
    turn_rule: Rule | None = None

    def __post_init__(self) -> None:
        if min(self.u_turn_ms, self.signal_ms) < 0:
            raise ValueError("turn penalties cannot be negative")
        if min(self.comfort_factors.values(), default=0) < 0:
            raise ValueError("comfort factors cannot be negative")
        if unknown := set(self.avoid) - AVOIDABLE_TAGS.keys():
            raise ValueError(
                f"cannot avoid {sorted(unknown)}; choose from {list(AVOIDABLE_TAGS)}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Profile":
        """Build a profile from a table row or JSON object, using defaults for invalid values."""
        validated = {
            f.name: _validate_setting(f.name, settings.get(f.name)) for f in fields(cls)
        }
        return cls(
            **{name: value for name, value in validated.items() if value is not None}
        )

    @property
    def entry_ms(self) -> int:
        """The penalty for turning from an unrestricted edge onto a restricted one."""
        return RESTRICTED_ENTRY_MS if self.weight_name == "routability" else 0

    @property
    def default_speed(self) -> float:
        """The fallback speed for ways that an access tag allows but no speed table lists."""
        return _round_speed(self.walking_speed)

    def base_speeds(self) -> list[tuple[str, dict[str, float]]]:
        """Return (tag key, speed table) pairs. The first matching table sets a way's speed."""
        default_speeds = {
            key: dict.fromkeys(values, self.default_speed)
            for key, values in WALKABLE_VALUES.items()
        }
        steps_speed = {"steps": _round_speed(self.walking_speed, STEPS_SPEED_FACTOR)}
        tables = [
            ("route", {"ferry": self.ferry_speed}),
            ("bridge", self.bridge_speeds),
            (
                "highway",
                default_speeds.pop("highway") | steps_speed | dict(self.highway_speeds),
            ),
            *(
                default_speeds if self.other_speeds is None else self.other_speeds
            ).items(),
        ]
        return [(key, _rounded_speeds(table)) for key, table in tables]

    def speed_caps(self) -> dict[str, dict[str, float]]:
        """Return speed limits by tag key. The lowest matching limit caps a way's speed."""
        default_surface_speeds = {
            surface: _round_speed(self.walking_speed, factor)
            for surface, factor in SURFACE_SPEED_FACTORS.items()
        }
        return {
            "surface": default_surface_speeds | _rounded_speeds(self.surface_speeds),
            "tracktype": _rounded_speeds(self.tracktype_speeds),
            "smoothness": _rounded_speeds(self.smoothness_speeds),
        }


DEFAULT_PROFILE = Profile()


def named_profiles(settings: DataFrame) -> list[tuple[str, Profile]]:
    """Return a (``profile_name``, profile) pair for each row of a settings table.

    Profiles are configuration: the rows are read on the driver and become literals in the query
    plan, so the settings table is never joined.
    """
    rows = settings.toLocalIterator()
    return [(row.profile_name, Profile.from_settings(row.asDict())) for row in rows]


def for_each_profile(
    settings: DataFrame, job: Callable[[Profile], DataFrame]
) -> DataFrame:
    """Run ``job`` per profile and union the results, with ``profile_name`` as the first column."""

    def run_job(name: str, profile: Profile) -> DataFrame:
        return job(profile).selectExpr(f"{literal(name)} AS profile_name", "*")

    tasks = [
        partial(run_job, *named_profile) for named_profile in named_profiles(settings)
    ]
    if not tasks:
        return run_job("", DEFAULT_PROFILE).where("false")
    return union_all(run_concurrently(settings.sparkSession, *tasks))


def _validate_setting(name: str, value: Any) -> Any:
    if isinstance(value, Mapping):
        return {
            key: speed
            for key, speed in value.items()
            if _validate_setting(name, speed) is not None
        }
    if isinstance(value, list | tuple):
        return tuple(entry for entry in value if entry is not None)
    if isinstance(value, float) and not math.isfinite(value):
        return None
    if name.endswith("_ms") and value is not None and value < 0:
        return None
    return value


def _round_speed(kmh: float, factor: float = 1.0) -> float:
    """Return ``kmh * factor`` rounded half up to two decimals, using exact decimal values."""
    exact = Fraction(str(kmh)) * Fraction(str(factor))
    return math.floor(exact * 100 + Fraction(1, 2)) / 100


def _rounded_speeds(table: Mapping[str, float]) -> dict[str, float]:
    return {value: _round_speed(kmh) for value, kmh in table.items()}
