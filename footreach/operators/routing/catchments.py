"""Routing from each origin to all destinations in its catchment.

Pairs far outnumber points, so they are never shuffled: points are partitioned by window, and pairs
are generated and routed within each task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footreach.functions import planar
from footreach.functions.geodesy import EARTH_RADIUS_M, haversine_m
from footreach.functions.sql import double
from footreach.kernels.arrays import (
    is_k_smallest_in_group,
    floats,
    find_pairs_within_radius,
)
from footreach.kernels.window import Ends, cost_columns
from footreach.operators.frames import aggregate, union_all
from footreach.operators.network import Network
from footreach.operators.routing.graph import build_graph, graph_with_openings, totals
from footreach.operators.routing.tiles import (
    DEFAULT_TILING,
    Plan,
    TiledGraph,
    Tiling,
    build_kernel_schema,
    tile_network,
)
from footreach.operators.routing.trips import (
    WINDOW_RESULT_SCHEMA,
    resolve_routes,
    resolve_routes_per_graph,
)
from footreach.operators.snapping import (
    SNAP_COLUMNS,
    snap_remaining,
    snap_stacked,
    snap_to_network,
)
from footreach.operators.spatial import (
    bbox_around,
    cell_size_for,
    in_cells,
    occupied_centres,
    within_radius,
)
from footreach.session import run_concurrently
from footreach.sources.scratch import stage

DESTINATION_POSITION = ("destination.lon", "destination.lat")

_TOLERANCE_M = 1e-6
_OPEN_BARRIER_WEIGHTS = ("opened_forward_ms", "opened_backward_ms")


@dataclass(frozen=True)
class Shape:
    """Catchment geometry: a circle, or a polygon with ``sides`` sides, around columns ``x``, ``y``.

    ``snap_catchments`` sets ``is_on_sphere`` from the network. If a ``group`` column is given, the
    catchment contains only destinations that match the origin on that column.
    """

    radius: float
    sides: int | None = None
    x: str = "x"
    y: str = "y"
    is_on_sphere: bool = False
    group: str | None = None

    def __post_init__(self) -> None:
        if self.is_on_sphere and (self.sides or (self.x, self.y) != ("x", "y")):
            raise ValueError(
                "on the sphere, a catchment is a circle around its own origin"
            )

    @property
    def holds_pair(self) -> str:
        """SQL predicate for whether the ``destination`` struct is in the ``origin`` catchment."""
        same_group = (
            f"origin.{self.group} = destination.{self.group}" if self.group else "true"
        )
        return f"{same_group} AND ({self._is_near})"

    @property
    def _is_near(self) -> str:
        if self.is_on_sphere:
            distance = haversine_m("origin.lon", "origin.lat", *DESTINATION_POSITION)
            return f"{distance} <= {double(self.radius)}"
        offset = f"destination.x - origin.{self.x}", f"destination.y - origin.{self.y}"
        return planar.in_buffer(*offset, self.radius, self.sides)

    def places(self, points: pa.Table, role: str) -> np.ndarray:
        """Return Cartesian coordinates in metres, one row per point.

        A destination within ``inner_radius`` of an origin is guaranteed to be in its catchment.
        """
        if not self.is_on_sphere:
            return np.c_[floats(points["x"]), floats(points["y"])]
        structs = points[role].combine_chunks()
        lon, lat = (np.radians(floats(structs.field(axis))) for axis in ("lon", "lat"))
        cos_lat = np.cos(lat)
        return (
            EARTH_RADIUS_M
            * np.c_[cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)]
        )

    @property
    def inner_radius(self) -> float:
        if self.is_on_sphere:
            return 2 * EARTH_RADIUS_M * math.sin(self.radius / EARTH_RADIUS_M / 2)
        return self.radius * (math.cos(math.pi / self.sides) if self.sides else 1)


@dataclass(frozen=True)
class Catchments:
    """Snapped origins and destinations, and a ``plan`` of the tasks that will route them."""

    graph: TiledGraph
    origins: DataFrame
    destinations: DataFrame
    shape: Shape
    plan: Plan

    @classmethod
    def of(
        cls,
        graph: TiledGraph,
        origins: DataFrame,
        destinations: DataFrame,
        shape: Shape,
    ) -> "Catchments":
        """Build catchments from staged points that are already snapped to the graph's network."""
        shape = replace(shape, is_on_sphere=graph.graph.is_on_sphere)
        centres = origins.withColumns({"x": origins[shape.x], "y": origins[shape.y]})
        plan = _plan_shards(graph, centres, destinations, shape.radius, shape.group)
        return cls(graph, origins, destinations, shape, plan)

    @property
    def position(self) -> list[str]:
        """The key columns that identify a destination's position."""
        return ["lon", "lat", *self.graph.scope]

    @property
    def snaps(self) -> DataFrame:
        """The positions of all origins and destinations, with their snap columns."""
        endpoints = self.origins, self.destinations
        return union_all(
            points.select(*self.position, *SNAP_COLUMNS) for points in endpoints
        )

    def walks(self, *columns: str, shortest: int | None = None) -> DataFrame:
        """Return the scope and ``columns`` for each origin and destination in its catchment.

        ``columns`` are SQL expressions, as in ``route_pairs``. Callers that only need the top k
        walks per destination can pass k as ``shortest`` to prune pairs that cannot qualify.
        """
        graph = self.graph.with_ports_of(self.origins, self.destinations)
        scope = graph.scope
        shape = self.shape
        sharded_points = self._dealt_points(graph)

        def route_window(links: pa.Table, points: pa.Table) -> pa.Table:
            return _route_in_window(links, points, scope, shape, shortest)

        schema = build_kernel_schema(
            sharded_points,
            [*scope, "origin", "totals", "destination"],
            WINDOW_RESULT_SCHEMA,
        )
        window_routes = graph.run(self.plan, sharded_points, route_window, schema)
        return resolve_routes(graph, window_routes.where(shape.holds_pair), columns)

    def short_walks(self) -> DataFrame:
        """Return candidate ``distance_mm`` values per catchment position, including the minimum."""
        return self.walks(*DESTINATION_POSITION, "distance_mm", shortest=1)

    def minima(self) -> DataFrame:
        """Return the minimum ``distance_mm`` per catchment position, or null if unreachable."""
        return aggregate(
            self.short_walks(), self.position, "min(distance_mm) AS distance_mm"
        )

    def reversed(self) -> "Catchments":
        """Return catchments that route the same pairs from destination to origin."""
        return replace(self, graph=self.graph.reversed())

    def on(self, network: Network) -> "Catchments":
        """Reuse the snapped points on a variant of the network that has the same segments."""
        return replace(
            self, graph=replace(self.graph, graph=build_graph(network), landmarks=None)
        )

    def short_walks_both_ways(self) -> list[DataFrame]:
        """Compute ``short_walks`` in the forward and reverse directions in a single pass."""
        return self._short_walks_beside(self.reversed().graph, _reverse_links)

    def short_walks_closed_and_open(self, network: Network) -> list[DataFrame]:
        """Compute ``short_walks`` on the catchments' own ``network``, with and without barriers.

        Uses a single pass, unless turn rules or entry penalties split a node into several vertices.
        """
        barrier_free = self.on(network.without_barriers())
        if network.has_custom_turns or network.surcharged:
            return run_concurrently(
                self.origins.sparkSession, self.short_walks, barrier_free.short_walks
            )
        combined = replace(
            self, graph=replace(self.graph, graph=graph_with_openings(network))
        )
        return combined._short_walks_beside(
            barrier_free.graph, _open_barriers, "port.opened", _OPEN_BARRIER_WEIGHTS
        )

    def _short_walks_beside(
        self,
        other_graph: TiledGraph,
        reweight_links: Callable[[pa.Table], pa.Table],
        port: str = "port",
        link_columns: Sequence[str] = (),
    ) -> list[DataFrame]:
        """Route on both graphs; each task derives ``other_graph`` links with ``reweight_links``."""
        graph = self.graph.with_ports_of(self.origins, self.destinations)
        scope, shape = graph.scope, self.shape
        sharded_points = self._dealt_points(
            graph, f"{_legs(other_graph, port)} AS other_legs"
        )

        def route_window(links: pa.Table, points: pa.Table) -> pa.Table:
            other_points = points.drop_columns("legs").rename_columns(
                {"other_legs": "legs"}
            )
            results = []
            for variant_id, variant in enumerate(
                [(links, points), (reweight_links(links), other_points)]
            ):
                routes = _route_in_window(*variant, scope, shape, shortest=1)
                variant_ids = pa.array(
                    np.full(routes.num_rows, variant_id, dtype=np.int32)
                )
                results.append(routes.append_column("variant", variant_ids))
            return pa.concat_tables(results)

        passthrough_columns = [*scope, "origin", "totals", "destination"]
        schema = build_kernel_schema(
            sharded_points, passthrough_columns, f"{WINDOW_RESULT_SCHEMA}, variant int"
        )
        window_routes = graph.run(
            self.plan, sharded_points, route_window, schema, link_columns
        )
        columns = *DESTINATION_POSITION, "distance_mm"
        return resolve_routes_per_graph(
            [graph, other_graph], window_routes.where(shape.holds_pair), columns
        )

    def _dealt_points(self, graph: TiledGraph, *extra_columns: str) -> DataFrame:
        """Assign each origin to its tile and replicate each destination to all tiles in range.

        A tile's shards form a grid. Each origin is replicated across one row and each destination
        across one column, so every pair shares exactly one shard.
        """
        shape = self.shape
        points = legged_points(
            graph, self.origins, self.destinations, *extra_columns
        ).selectExpr(
            "*",
            f"if(origin IS NULL, destination.x, origin.{shape.x}) AS x",
            f"if(origin IS NULL, destination.y, origin.{shape.y}) AS y",
        )
        radius_expr = f"if(origin IS NULL, {double(shape.radius + _TOLERANCE_M)}, 0D)"
        tiled_points = graph.tiling.in_tiles(points, bbox_around("x", "y", radius_expr))
        row_offset = "pmod(hash(origin), origin_shards) * destination_shards"
        column_index = "pmod(hash(destination), destination_shards)"
        shards_expr = f"""if(origin IS NULL,
            sequence({column_index}, origin_shards * destination_shards - 1, destination_shards),
            sequence({row_offset}, {row_offset} + destination_shards - 1))"""
        return tiled_points.join(self.plan.tiles, ["tile", *graph.scope]).selectExpr(
            "* EXCEPT (origin_shards, destination_shards)",
            f"explode({shards_expr}) AS shard",
        )


def snap_catchments(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    shape: Shape,
    tiling: Tiling | TiledGraph = DEFAULT_TILING,
    stacked: bool = False,
    shared_by: Mapping[str, str] | None = None,
    known_snaps: DataFrame | None = None,
) -> Catchments:
    """Snap the origins and destinations that are in at least one pair.

    Both inputs must be distinct and projected. Set ``stacked`` if many points may share a position,
    so that each position is snapped only once. ``shared_by`` maps each scope column missing from
    the points to a SQL array of all its values. Every point then belongs to each of those networks,
    and the radius search runs only once. ``known_snaps`` are existing ``Catchments.snaps`` that are
    also valid on this network.
    """
    snap_points = snap_stacked if stacked else snap_to_network
    if known_snaps is not None:
        snap_points = partial(snap_remaining, known=known_snaps)
    spark, shared_by = origins.sparkSession, shared_by or {}
    shape = replace(shape, is_on_sphere=network.is_on_sphere)
    scope = [name for name in network.scope if name not in shared_by]
    centre_columns = [*scope, f"{shape.x} AS x", f"{shape.y} AS y"]
    projected_columns = network.plane.columns()

    def find_sites_in_range() -> DataFrame:
        # Stage both inputs so that the two joins reuse the same tables and their summaries.
        centres, points = run_concurrently(
            spark,
            partial(
                stage,
                origins.selectExpr(*centre_columns, "struct(*) AS origin"),
                "origins",
            ),
            partial(stage, destinations, "destinations", is_bulky=True),
        )
        matched_origins, matched_destinations = run_concurrently(
            spark,
            partial(occupied_centres, centres, points, shape.radius, scope),
            partial(within_radius, points, centres, shape.radius, scope),
        )
        matched_origins = matched_origins.selectExpr("origin.*", "true AS is_origin")
        matched_sites = union_all(
            [
                matched_origins,
                matched_destinations.selectExpr("*", "false AS is_origin"),
            ]
        )
        for name, values in shared_by.items():
            matched_sites = matched_sites.selectExpr(
                "*", f"explode({values}) AS {name}"
            )
        # Projected coordinates are recomputed on read to avoid carrying them through snapping.
        return stage(matched_sites.drop("x", "y"), "sites", is_bulky=True)

    network, sites = run_concurrently(spark, network.staged, find_sites_in_range)

    def build_graph_and_plan() -> tuple[TiledGraph, Plan]:
        graph = tile_network(network, tiling)
        projected_sites = sites.selectExpr("*", *projected_columns)
        centres = projected_sites.where("is_origin").selectExpr(
            *shared_by, *centre_columns
        )
        return graph, _plan_shards(
            graph, centres, projected_sites.where("NOT is_origin"), shape.radius
        )

    snapped, (graph, plan) = run_concurrently(
        spark, lambda: snap_points(sites, network), build_graph_and_plan
    )
    snapped = snapped.selectExpr("*", *projected_columns)
    return Catchments(
        graph,
        snapped.where("is_origin").select(*origins.columns, *shared_by, *SNAP_COLUMNS),
        snapped.where("NOT is_origin").select(
            *destinations.columns, *shared_by, *SNAP_COLUMNS
        ),
        shape,
        plan,
    )


def legged_points(
    graph: TiledGraph, origins: DataFrame, destinations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union the snapped points as ``origin`` or ``destination``, adding ``legs`` and ``totals``.

    ``extra_columns`` are additional SQL expressions, which may reference ``snap`` and ``port``.
    """
    common_columns = [*graph.scope, "struct(way_id, seq, fraction) AS snap"]
    points_by_role = {"origin": origins, "destination": destinations}
    points = union_all(
        df.selectExpr(*common_columns, f"struct(*) {role}")
        for role, df in points_by_role.items()
    )
    points_with_ports = graph.serving(points, "snap").with_port(points, "snap", "port")
    return union_all([points_with_ports, points.where("snap.seq IS NULL")]).selectExpr(
        "* EXCEPT (snap, port)",
        f"{_legs(graph, 'port')} AS legs",
        f"if(origin IS NULL, NULL, {totals('port')}) AS totals",
        *extra_columns,
    )


def _legs(graph: TiledGraph, port: str) -> str:
    departure_legs, arrival_legs = (
        graph.legs(port, "snap.fraction", is_origin) for is_origin in (True, False)
    )
    return f"if(origin IS NULL, {arrival_legs}, {departure_legs})"


def _reverse_links(links: pa.Table) -> pa.Table:
    return links.rename_columns(
        {"forward_ms": "backward_ms", "backward_ms": "forward_ms"}
    )


def _open_barriers(links: pa.Table) -> pa.Table:
    for opened_column in _OPEN_BARRIER_WEIGHTS:
        weight_column = opened_column.removeprefix("opened_")
        weights = pc.coalesce(links[weight_column], links[opened_column])
        links = links.drop_columns(weight_column).append_column(weight_column, weights)
    return links


def _plan_shards(
    graph: TiledGraph,
    centres: DataFrame,
    points: DataFrame,
    radius: float,
    group: str | None = None,
) -> Plan:
    """Estimate shard counts for tiles with pairs, from point counts in radius-sized grid cells."""
    scope = graph.scope
    cell_size = cell_size_for(radius)
    join_keys = [*scope, group] if group else scope
    tiled_centres = centres.selectExpr("*", f"{graph.tiling.home('x', 'y')} AS tile")
    origin_cells = in_cells(
        tiled_centres, bbox_around("x", "y", double(radius)), cell_size
    )
    origin_cells = aggregate(
        origin_cells, ["cell", "tile", *join_keys], "count(*) AS origins"
    )
    destination_cells = points.selectExpr(
        *join_keys, f"{planar.point_to_cell_id('x', 'y', cell_size)} AS cell"
    )
    destination_cells = aggregate(
        destination_cells, ["cell", *join_keys], "count(*) AS destinations"
    )
    # An origin's bounding box overlaps nine cells; its circle covers about a third of their area.
    shard_exprs = graph.tiling.shards(
        "greatest(ceil(sum(origins) / 9), max(origins))",
        "sum(destinations)",
        "sum(double(origins) * destinations) / 3",
    )
    return Plan.of(
        aggregate(
            origin_cells.join(destination_cells, ["cell", *join_keys]),
            ["tile", *scope],
            *shard_exprs,
        )
    )


def _route_in_window(
    links: pa.Table,
    points: pa.Table,
    scope: Sequence[str],
    shape: Shape,
    shortest: int | None,
) -> pa.Table:
    """Pair and route the points of one task. Spark applies the exact catchment filter later."""
    origins, destinations = (
        points.filter(points[role].is_valid()) for role in ("origin", "destination")
    )
    origins, search_idx = group_by_snap_point(origins)
    endpoints = Ends(links, origins["legs"], destinations["legs"])
    origin_xy, dest_xy = (
        floats(side["x"]) + 1j * floats(side["y"]) for side in (origins, destinations)
    )
    coords = shape.places(origins, "origin"), shape.places(destinations, "destination")
    snaps = (
        origins["origin"].combine_chunks(),
        destinations["destination"].combine_chunks(),
    )
    snap_mm = [floats(snap.field("snap_mm")) for snap in snaps]
    segment_keys = [
        floats(snap.field("way_id"), 0) + 1j * floats(snap.field("seq"), 0)
        for snap in snaps
    ]

    def prune_trips(*trips: np.ndarray) -> Sequence[np.ndarray]:
        """Drop trips outside the top ``shortest`` per destination.

        Only pairs that Spark will neither filter out nor shorten are ranked; all others are kept.
        """
        if shortest is None:
            return trips
        origin_idx, dest_idx, cost, is_final = trips
        straight_m = np.linalg.norm(coords[1][dest_idx] - coords[0][origin_idx], axis=1)
        is_inside = straight_m < shape.inner_radius - _TOLERANCE_M
        rankable = np.flatnonzero(
            is_final
            & is_inside
            & (segment_keys[0][origin_idx] != segment_keys[1][dest_idx])
        )
        distance_mm = (
            snap_mm[0][origin_idx[rankable]]
            + cost.imag[rankable]
            + snap_mm[1][dest_idx[rankable]]
        )
        keep_mask = np.ones(len(origin_idx), dtype=bool)
        keep_mask[rankable] = is_k_smallest_in_group(
            distance_mm, dest_idx[rankable], len(dest_xy), shortest
        )
        return [column[keep_mask] for column in trips]

    groups = None
    if shape.group:
        group_values = pa.concat_arrays([snap.field(shape.group) for snap in snaps])
        groups = group_values.dictionary_encode(
            null_encoding="encode"
        ).indices.to_numpy()
    pairs = find_pairs_within_radius(
        origin_xy, dest_xy, shape.radius + _TOLERANCE_M, groups=groups
    )
    batches = [
        prune_trips(
            origin_idx, dest_idx, *endpoints.route(search_idx[origin_idx], dest_idx)
        )
        for origin_idx, dest_idx in pairs
    ]
    trips = prune_trips(*map(np.concatenate, zip(*batches, strict=True)))
    # Sort by destination so that it is stored once and its walks are aggregated before a shuffle.
    order = np.argsort(trips[1], kind="stable")
    origin_idx, dest_idx, cost, is_final = (column[order] for column in trips)
    return pa.table(
        {
            **{
                name: origins[name].take(origin_idx)
                for name in (*scope, "origin", "totals")
            },
            "destination": destinations["destination"].take(dest_idx),
            **cost_columns(cost),
            "is_final": is_final,
        }
    )


def group_by_snap_point(origins: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the origins sorted by snap point and, for each, the first row index of its group.

    Origins with the same snap point reuse the search of that first row.
    """
    origin_structs = origins["origin"].combine_chunks()
    key_parts = (
        origin_structs.field(name).cast(pa.string())
        for name in ("way_id", "seq", "fraction")
    )
    keys = pc.binary_join_element_wise(*key_parts, "/", null_handling="replace")
    group_ids = keys.dictionary_encode().indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    return origins.take(order), np.searchsorted(group_ids[order], group_ids[order])
