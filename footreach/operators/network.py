"""The pedestrian network: segments of walkable ways, and the edges and turns derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers
from footreach.functions.geodesy import haversine_mm, has_valid_coordinates
from footreach.functions.sphere import Sphere
from footreach.functions.sql import literal
from footreach.operators import rules
from footreach.operators.frames import aggregate, union_all
from footreach.operators.joins import JoinSide, broadcast_if_small, salted_join
from footreach.operators.packing import (
    ENDPOINT_PATTERNS,
    pack_positions,
    unpack_positions,
)
from footreach.operators.profile import DEFAULT_PROFILE, Profile, Rule
from footreach.operators.segment_grids import (
    PROJECTED_ENDS,
    segment_regions,
    with_projected_ends,
)
from footreach.sources.clustering import ShuffleCodec, write_clustered
from footreach.sources.scratch import (
    new_scratch_path,
    short_lived,
    stage,
    stage_and_count,
)

# Profile-dependent columns that a segment inherits from its way.
_WAY_COST_COLUMNS = (
    "startpoint",
    *(
        f"{direction}_{name}"
        for direction in rules.DIRECTIONS
        for name in ("kmh", "restricted")
    ),
    "factor",
)
_ID_BYTES = 8


@dataclass(frozen=True)
class PrecomputedRouting:
    """Routing data that would otherwise be recomputed from a stored network on every run.

    Holds the ``split`` tiles and ``crowded`` windows of the default tiling, and the links that
    represent custom turns.
    """

    split: frozenset[int]
    crowded: DataFrame | None
    turn_links: DataFrame | None


@dataclass(frozen=True)
class Network:
    """A single network, or multiple independent networks keyed by the ``scope`` columns.

    ``segments`` has one row per pair of consecutive nodes of a walkable way:

    - ``way_id``, ``seq``: the segment key; ``length_mm``; ``startpoint``.
    - ``node``, ``lon``, ``lat``, ``x``, ``y``, ``barrier``, ``signal``, each suffixed with 1 and 2.
    - ``forward_ms``, ``backward_ms``: weights, null if closed; two ``*_restricted`` flags.
    - ``u_turn_ms``, ``signal_ms``, ``entry_ms``: the profile's turn costs.

    ``surcharged`` indicates that ``entry_ms`` has non-zero values. Turns are derived from the
    segments, unless a custom ``turn_rule`` modifies them or modified turns were loaded as a table.
    Spatially clustered segments also have ``regions``, from ``segment_regions``.
    """

    segments: DataFrame
    scope: tuple[str, ...] = ()
    plane: Albers | Sphere = DEFAULT_PLANAR_CRS
    surcharged: bool = False
    turn_rule: Rule | None = None
    stored_turns: DataFrame | None = None
    is_staged: bool = False
    regions: DataFrame | None = None
    prepared: PrecomputedRouting | None = None

    @property
    def is_clustered(self) -> bool:
        return self.regions is not None

    @property
    def has_custom_turns(self) -> bool:
        return self.turn_rule is not None or self.stored_turns is not None

    @property
    def is_on_sphere(self) -> bool:
        return isinstance(self.plane, Sphere)

    @property
    def packing(self) -> ShuffleCodec:
        """Shuffle codec that packs lon/lat and recomputes the projected endpoints on unpacking."""
        return ShuffleCodec(
            lambda df: pack_positions(df.drop(*PROJECTED_ENDS), *ENDPOINT_PATTERNS),
            lambda df: with_projected_ends(
                unpack_positions(df, *ENDPOINT_PATTERNS), self.plane
            ),
        )

    def require_plane(self) -> Albers:
        """Return the planar CRS for operators that need ``x`` and ``y``; raise if on the sphere."""
        if isinstance(self.plane, Sphere):
            raise ValueError("this needs a network on a plane, not on the sphere")
        return self.plane

    def staged(self) -> "Network":
        """Return the network with its segments materialised for reuse across jobs.

        Projected coordinates would take over a third of the table, so they are recomputed on read.
        """
        if self.is_staged:
            return self
        packed = stage(self.packing.pack(self.segments), "segments", is_bulky=True)
        segments = self.packing.unpack(packed).select(*self.segments.columns)
        return replace(self, segments=segments, is_staged=True)

    def clustered(self) -> "Network":
        """Return the network spatially clustered, for many small jobs such as micro-batches.

        Snapping and routing can then skip data that is not near their query points. A network
        loaded from a store is already clustered.
        """
        if self.is_clustered:
            return self
        spark = self.segments.sparkSession
        path = new_scratch_path(spark, "segments")
        with short_lived(spark):
            write_clustered(self.staged().segments, path, packing=self.packing)
        segments = spark.read.schema(self.segments.schema).parquet(path)
        regions = stage(segment_regions(segments, self.plane, self.scope), "regions")
        return replace(self, segments=segments, is_staged=True, regions=regions)

    def nodes(self) -> DataFrame:
        """Return the distinct edge endpoints; ``startpoint`` is true if any incident edge has it."""
        endpoints_expr = """stack(2,
            node1, lon1, lat1, barrier1, signal1,
            node2, lon2, lat2, barrier2, signal2) AS (node_id, lon, lat, barrier, signal)"""
        endpoints = pack_positions(
            self.segments.selectExpr(*self.scope, "startpoint", endpoints_expr)
        )
        group_cols = endpoints.drop("startpoint").columns
        nodes = unpack_positions(
            aggregate(endpoints, group_cols, "bool_or(startpoint) AS startpoint")
        )
        coord_exprs = "lon", "lat", *self.plane.columns()
        return nodes.selectExpr(
            *self.scope, "node_id", *coord_exprs, "barrier", "signal", "startpoint"
        )

    def edges(self, *extra_cols: str) -> DataFrame:
        """Return one row per segment and open direction, with ``src`` and ``dst`` in travel order.

        ``extra_cols`` may include segment columns, ``dst_barrier`` and ``dst_signal``.
        """
        edge_key = [*self.scope, "way_id", "seq", "forward"]
        return self._directed().select(
            *edge_key,
            "src",
            "dst",
            "length_mm",
            "weight_ms",
            "startpoint",
            "restricted",
            *extra_cols,
        )

    def turns(self) -> DataFrame:
        """Return the allowed edge-to-edge transitions. Only U-turns are allowed at a barrier.

        ``penalty_ms`` is the delay; ``weight_ms`` adds the surcharge for entering a restricted way.
        """
        if self.stored_turns is not None:
            return self.stored_turns
        segments = self.segments.drop("lon1", "lat1", "lon2", "lat2", *PROJECTED_ENDS)
        segments = (
            segments if self.is_staged else stage(segments, "segments", is_bulky=True)
        )
        edges = replace(self, segments=segments)._directed()
        edge_key = ("way_id", "seq", "forward")
        incoming = edges.selectExpr(
            *self.scope,
            "dst AS via_node",
            *(f"{name} AS from_{name}" for name in (*edge_key, "restricted")),
            "dst_barrier",
            "if(dst_signal, signal_ms, NULL) AS wait_ms",
            "u_turn_ms",
            "entry_ms",
        )
        outgoing = edges.selectExpr(
            *self.scope,
            "src AS via_node",
            *(f"{name} AS to_{name}" for name in (*edge_key, "restricted")),
        )
        # A junction that is a hot key on one side is hot on both, so sampling the edges detects it.
        join_sides = (
            JoinSide(df, is_view=True, counted_share=0.01)
            for df in (incoming, outgoing)
        )
        turns = (
            salted_join(*join_sides, "via_node", self.scope)
            .selectExpr("*", "from_way_id = to_way_id AND from_seq = to_seq AS u_turn")
            .where("u_turn OR NOT dst_barrier")
            .selectExpr(
                "*", "coalesce(wait_ms, if(u_turn, u_turn_ms, 0L)) AS penalty_ms"
            )
        )
        return (
            turns.transform(self.turn_rule) if self.turn_rule else turns
        ).selectExpr(
            *self.scope,
            *(f"{prefix}_{name}" for prefix in ("from", "to") for name in edge_key),
            "via_node",
            "u_turn",
            "bigint(penalty_ms) AS penalty_ms",
            "bigint(penalty_ms) + if(to_restricted AND NOT from_restricted, entry_ms, 0) weight_ms",
        )

    def on_ways(self, ways: DataFrame, scope: Sequence[str] = ()) -> "Network":
        """Restrict a newly built network to the given ways, once for each of their scopes.

        A staged network that only drops a few ways is not copied; they are filtered out on read.
        """
        if self.stored_turns is not None:
            raise ValueError(
                "stored turns cannot follow a change of ways; build the network anew"
            )
        if self.is_staged and not scope:
            removed_ways = self.segments.select("way_id").subtract(
                ways.select("way_id")
            )
            removed_ways, count = stage_and_count(removed_ways, "lost-ways")
            if (
                broadcast_ways := broadcast_if_small(removed_ways, count * _ID_BYTES)
            ) is not removed_ways:
                segments = self.segments.where("way_id IS NOT NULL").join(
                    broadcast_ways, "way_id", "left_anti"
                )
                return replace(self, segments=segments, regions=None, prepared=None)
        pack, unpack = self.packing
        segments = unpack(
            pack(self.segments).join(ways.select("way_id", *scope), "way_id")
        )
        segments = segments.select(*self.segments.columns, *scope)
        scope = (*self.scope, *scope)
        return Network(segments, scope, self.plane, self.surcharged, self.turn_rule)

    def without_barriers(self) -> "Network":
        """Return the network with all barriers (fences, walls and gates) treated as passable."""
        if self.stored_turns is not None:
            raise ValueError(
                "stored turns already reflect the barriers; build the network anew"
            )
        segments = self.segments.drop("barrier1", "barrier2")
        return replace(
            self, segments=segments.selectExpr("*", "false barrier1", "false barrier2")
        )

    def _directed(self) -> DataFrame:
        directions = """stack(2,
            true, node1, node2, forward_ms, forward_restricted, barrier2, signal2,
            false, node2, node1, backward_ms, backward_restricted, barrier1, signal1
        ) AS (forward, src, dst, weight_ms, restricted, dst_barrier, dst_signal)"""
        return self.segments.selectExpr("*", directions).where("weight_ms IS NOT NULL")


def build_network(
    nodes: DataFrame,
    ways: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    scope: Sequence[str] = (),
    plane: Albers | Sphere = DEFAULT_PLANAR_CRS,
) -> Network:
    """Apply a profile to a map and split its walkable ways into segments.

    A segment is dropped if its node ids are equal or either node is missing or lacks valid
    coordinates. The ``scope`` columns of ``ways`` split the result into independent networks, which
    share ``nodes`` unless it also has the scope columns. With ``SPHERE`` as the ``plane``,
    candidates and snap points use great-circle geometry, which is valid anywhere on the globe.
    """
    node_scope = [name for name in scope if name in nodes.columns]
    valid_nodes = nodes.where(has_valid_coordinates()).select(
        "node_id", "lon", "lat", "tags", *node_scope
    )
    flagged_nodes = rules.with_node_flags(valid_nodes, profile)
    node_pairs = _node_pairs(
        _with_way_costs(ways, profile),
        [*scope, "way_id", *_WAY_COST_COLUMNS],
        rules.IS_WALKABLE,
    )
    unweighted = _with_segment_geometry(
        node_pairs, flagged_nodes, ["barrier", "signal"], node_scope, plane
    )
    segments = _with_segment_weights(unweighted).selectExpr("*", *_turn_costs(profile))
    return Network(
        segments, tuple(scope), plane, profile.entry_ms > 0, profile.turn_rule
    )


def build_networks(
    nodes: DataFrame,
    ways: DataFrame,
    profiles: Sequence[Profile],
    plane: Albers | Sphere = DEFAULT_PLANAR_CRS,
) -> Network:
    """Like ``build_network`` for several profiles, computing the joins and geometry only once.

    The scope column ``profile`` is the index into ``profiles``. Profiles with custom rules are
    rejected, because such a rule may modify the shared map.
    """
    if not profiles or any(p.node_rule or p.way_rule or p.turn_rule for p in profiles):
        raise ValueError(
            "give at least one profile, and none with node, way or turn rules"
        )
    nodes = nodes.where(has_valid_coordinates()).select("node_id", "lon", "lat", "tags")
    flag_cols = [f"flags{index}" for index in range(len(profiles))]
    way_cost_dfs = []
    for index, profile in enumerate(profiles):
        flagged_nodes = rules.with_node_flags(nodes, profile)
        nodes = flagged_nodes.selectExpr(
            *nodes.columns, f"struct(barrier, signal) AS {flag_cols[index]}"
        )
        cost_struct = f"struct({', '.join([f'{index} AS profile', *_WAY_COST_COLUMNS, *_turn_costs(profile)])})"
        way_cost_dfs.append(
            _with_way_costs(ways, profile).selectExpr(
                "way_id", "node_ids", f"{cost_struct} AS rate"
            )
        )
    nodes = nodes.selectExpr("*", f"array({', '.join(flag_cols)}) AS flags")
    # Evaluating several profiles' way rules in one projection generates too much code to compile.
    ways = aggregate(
        union_all(way_cost_dfs), ["way_id", "node_ids"], "collect_list(rate) AS rates"
    )

    is_walkable = "array_max(concat(rates.forward_kmh, rates.backward_kmh)) > 0"
    node_pairs = _node_pairs(ways, ["way_id", "rates"], is_walkable)
    segments = _with_segment_geometry(
        node_pairs, nodes, ["flags"], [], plane
    ).selectExpr("*", "inline(rates)")
    flag_exprs = (
        f"flags{end}[profile].{flag} AS {flag}{end}"
        for end in (1, 2)
        for flag in ("barrier", "signal")
    )
    segments = segments.where(rules.IS_WALKABLE).selectExpr(
        "* EXCEPT (rates, flags1, flags2)", *flag_exprs
    )
    return Network(
        _with_segment_weights(segments),
        ("profile",),
        plane,
        any(p.entry_ms for p in profiles),
    )


def _with_way_costs(ways: DataFrame, profile: Profile) -> DataFrame:
    """Add the ``_WAY_COST_COLUMNS`` to each way."""
    factor_expr = f"{rules.comfort_factor(profile)} AS factor"
    return rules.with_speeds(ways, profile).drop("factor").selectExpr("*", factor_expr)


def _node_pairs(
    ways: DataFrame, inherited_cols: Sequence[str], is_walkable: str
) -> DataFrame:
    """Explode walkable ways into pairs of consecutive node ids, keeping ``inherited_cols``."""
    # Drop closed ways inside the generator: a filter would evaluate all tag rules twice.
    next_node_ids = f"if({is_walkable}, slice(node_ids, 2, size(node_ids)), NULL)"
    return (
        ways.select(*inherited_cols, "node_ids")
        .selectExpr("*", f"posexplode({next_node_ids}) AS (seq, node2)")
        .selectExpr(*inherited_cols, "seq", "node_ids[seq] AS node1", "node2")
        .where("node1 != node2")
    )


def _with_segment_geometry(
    node_pairs: DataFrame,
    nodes: DataFrame,
    flag_cols: Sequence[str],
    scope: Sequence[str],
    plane: Albers,
) -> DataFrame:
    """Add the length and both endpoints' coordinates and ``flag_cols`` to each node pair."""
    nodes = pack_positions(nodes.select("node_id", *scope, "lon", "lat", *flag_cols))
    for end in (1, 2):
        suffixed_cols = [
            f"{name} AS {name}{end}" for name in nodes.drop("node_id", *scope).columns
        ]
        endpoint_nodes = nodes.selectExpr(
            f"node_id AS node{end}", *scope, *suffixed_cols
        )
        # Use a sort-merge join: with about as many nodes as segments, a broadcast does not pay off.
        node_pairs = node_pairs.join(
            endpoint_nodes.hint("merge"), [f"node{end}", *scope]
        )
    node_pairs = unpack_positions(node_pairs, *ENDPOINT_PATTERNS)
    length_expr = f"{haversine_mm('lon1', 'lat1', 'lon2', 'lat2')} AS length_mm"
    return with_projected_ends(node_pairs.selectExpr("*", length_expr), plane)


def _with_segment_weights(segments: DataFrame) -> DataFrame:
    return segments.selectExpr(
        "* EXCEPT (forward_kmh, backward_kmh, factor)",
        f"{rules.weight_ms('length_mm', 'forward_kmh', 'factor')} AS forward_ms",
        f"{rules.weight_ms('length_mm', 'backward_kmh', 'factor')} AS backward_ms",
    )


def _turn_costs(profile: Profile) -> list[str]:
    cost_cols = "u_turn_ms", "signal_ms", "entry_ms"
    return [f"{literal(int(getattr(profile, name)))} AS {name}" for name in cost_cols]
