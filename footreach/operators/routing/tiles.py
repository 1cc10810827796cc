"""Spatial partitioning of a graph, and the searches on it, into tasks of bounded size.

A window is a square tile of the plane plus a halo, and contains every link with an endpoint in it.
Tiles form a quadtree: only those whose windows have too many links are split.
The sizes configured here affect only how the work is distributed, never the results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footreach.functions import planar
from footreach.functions.sql import double, literal
from footreach.operators.components import Condensation, condense
from footreach.operators.frames import aggregate, choose_task_count, union_all
from footreach.operators.joins import broadcast_if_small, likely_matches
from footreach.operators.network import Network
from footreach.operators.routing.graph import Graph, build_graph, leg_fields
from footreach.operators.rules import DIRECTIONS
from footreach.operators.spatial import bbox_around
from footreach.operators.vicinity import Vicinity
from footreach.sources.scratch import stage

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

LANDMARK_COLUMNS = ("tail_marks", "head_marks")

_OUTPUT_BATCH_ROWS = 10_000
_TASKS_PER_CORE = 4
_MIN_SHARDS_PER_TASK = 4
_MAX_SHARDS_PER_TASK = 64
_PLAN_ROW_BYTES = 48
# A level-k tile has 2^-k times the base side length. The high bits of a tile ID encode the level.
_WIDEST_LEVEL = -3
_LEVEL_UNIT = 1 << 58
_SMALLEST_TILE_M = 2.0
# Search radius for a snapped point's segment, padded to allow for projection distortion.
_PORT_REACH = "(snap_mm * 1.25e-3D + 100D)"
_CORNER_OFFSETS = "array(array(-1, -1), array(-1, 1), array(1, -1), array(1, 1))"


@dataclass(frozen=True)
class Tiling:
    """Window sizes and per-task workload limits.

    A tile whose window would exceed ``max_links`` is split into four quadrants, each with half the
    halo. A tile that exceeds the origin, destination or pair limit is sharded across several tasks.
    ``tile_network`` populates ``split`` with the IDs of the split tiles; each level has at most
    eight of them per ``max_links`` links in the network.
    """

    tile_m: float = 8000.0
    halo_m: float = 2000.0
    max_links: int = 1_000_000
    max_origins: int = 2048
    max_destinations: int = 200_000
    max_pairs: int = 500_000
    top_level: int = 0
    split: frozenset[int] = frozenset()

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.halo_m < self.tile_m:
            raise ValueError("the halo must be less than half a tile")

    def scaled(self, factor: float) -> "Tiling":
        return replace(self, tile_m=self.tile_m * factor, halo_m=self.halo_m * factor)

    def home(self, x: str, y: str) -> str:
        """Return SQL for the leaf tile that contains a position."""
        top_tile = self.tile(x, y, self.top_level)
        if len(self._levels) == 1:
            return top_tile
        level_tiles = (
            f"transform({self._level_list}, level -> {self.tile(x, y, 'level')})"
        )
        unsplit_tiles = f"filter({level_tiles}, one -> NOT {self._is_split('one')})"
        return f"if({self._is_split(top_tile)}, {unsplit_tiles}[0], {top_tile})"

    def windows(self, x: str, y: str) -> str:
        """Return SQL for the tiles whose windows contain a position, possibly with duplicates."""
        top_tiles = self.windows_at(x, y, self.top_level)
        if len(self._levels) == 1:
            return top_tiles
        halo = self._halo("level")
        corner = f"{x} + side[0] * {halo}", f"{y} + side[1] * {halo}"
        tile, parent = (self.tile(*corner, level) for level in ("level", "(level - 1)"))
        exists = f"(level = {self.top_level} OR {self._is_split(parent)})"
        leaf = f"if({exists} AND NOT {self._is_split(tile)}, {tile}, NULL)"
        leaves = f"transform({self._level_list}, level -> transform({_CORNER_OFFSETS}, side -> {leaf}))"
        any_split = f"exists({top_tiles}, one -> {self._is_split('one')})"
        return f"if({any_split}, array_compact(flatten({leaves})), {top_tiles})"

    def tile(self, x: str, y: str, level: int | str) -> str:
        """Return SQL for the tile at ``level`` that contains a position, leaf or not."""
        size = f"({double(self.tile_m)} / pow(2, {level}))"
        cell = planar.cell_id(f"floor(({x}) / {size})", f"floor(({y}) / {size})")
        return f"({cell} + {level} * {literal(_LEVEL_UNIT)})"

    def windows_at(self, x: str, y: str, level: int) -> str:
        """Like ``windows``, but for a uniform grid of tiles at ``level``."""
        halo = self._halo(level)
        corners = (
            (f"{x} {dx} {halo}", f"{y} {dy} {halo}") for dx in "-+" for dy in "-+"
        )
        return f"array({', '.join(self.tile(*corner, level) for corner in corners)})"

    def window_box(self, tile: str) -> list[str]:
        """Return SQL for a tile's window bounding box (west, south, east, north), at any level."""
        level_bits = _LEVEL_UNIT.bit_length() - 1
        level = f"shiftright({tile} + {literal(_LEVEL_UNIT // 2)}, {level_bits})"
        size = f"({double(self.tile_m)} / pow(2, {level}))"
        cell_indices = planar.decode_cell_id(
            f"{tile} - {level} * {literal(_LEVEL_UNIT)}"
        )
        center = (f"({index} + 0.5D) * {size}" for index in cell_indices)
        return bbox_around(*center, f"({size} / 2 + {self._halo(level)} + 1)")

    def in_tiles(self, df: DataFrame, bbox: Sequence[str]) -> DataFrame:
        """Replicate each row to every ``tile`` intersecting ``bbox`` (west, south, east, north)."""
        for level in self._levels:
            size = double(self.tile_m / 2**level)
            west, south, east, north = (f"floor(({bound}) / {size})" for bound in bbox)
            tile = (
                f"{planar.cell_id('_column', '_row')} + {literal(level * _LEVEL_UNIT)}"
            )
            is_split = self._is_split("tile")
            for axis, low, high in (("_column", west, east), ("_row", south, north)):
                indices = f"sequence({low}, {high})"
                if level > self.top_level:
                    children = f"sequence(greatest({low}, 2 * {axis}), least({high}, 2 * {axis} + 1))"
                    indices = f"if({is_split}, {children}, array(0L))"
                df = df.withColumn(axis, F.explode(F.expr(indices)))
            tile = tile if level == self.top_level else f"if({is_split}, {tile}, tile)"
            df = df.withColumn("tile", F.expr(tile))
        return df.drop("_column", "_row")

    @property
    def _levels(self) -> range:
        max_level = max(
            (_get_tile_level(tile) + 1 for tile in self.split), default=self.top_level
        )
        return range(self.top_level, max(max_level, self.top_level) + 1)

    @property
    def _level_list(self) -> str:
        return f"sequence({self._levels[0]}, {self._levels[-1]})"

    def _halo(self, level: int | str) -> str:
        return f"({double(self.halo_m)} / pow(2, {level}))"

    def _is_split(self, tile: str) -> str:
        return f"({tile} IN ({', '.join(map(literal, sorted(self.split)))}))"

    def shards(self, origins: str, destinations: str, pairs: str) -> list[str]:
        """Return SQL columns for a tile's origin and destination shard counts."""
        pair_shards = f"ceil({pairs} / {self.max_pairs})"
        rows = f"greatest(ceil({origins} / {self.max_origins}), least({origins}, {pair_shards}), 1)"
        columns = f"greatest({destinations} / {self.max_destinations}, {pair_shards} / {rows}, 1)"
        return [
            f"int({rows}) AS origin_shards",
            f"int(ceil({columns})) AS destination_shards",
        ]


DEFAULT_TILING = Tiling()


@dataclass(frozen=True)
class Plan:
    """The ``tiles`` to process, with their shard counts, and the total number of ``shards``."""

    tiles: DataFrame
    shards: int

    @classmethod
    def of(cls, tiles: DataFrame) -> "Plan":
        tiles = stage(tiles, "plan")
        total_shards = (
            tiles.selectExpr("sum(origin_shards * destination_shards)").first()[0] or 0
        )
        return cls(
            broadcast_if_small(tiles, total_shards * _PLAN_ROW_BYTES), total_shards
        )

    @property
    def tasks(self) -> int:
        """The task count: several per core, of a few shards each, because shard cost is skewed."""
        cores = choose_task_count(self.tiles)
        target_tasks = min(self.shards // _MIN_SHARDS_PER_TASK, _TASKS_PER_CORE * cores)
        return max(
            target_tasks,
            min(self.shards, cores),
            self.shards // _MAX_SHARDS_PER_TASK,
            1,
        )


@dataclass(frozen=True)
class Landmarks:
    """A ``table`` with the ``island`` and ``marks`` (of length ``width``) of each ``vertex``."""

    table: DataFrame
    width: int


@dataclass(frozen=True)
class TiledGraph:
    """A graph partitioned into windows, searched along or against the direction of travel.

    ``crowded`` lists the windows that exceed the link limit even at a few metres across, which only
    happens at a huge junction, with the number of ``parts`` their links are hash-partitioned into.
    If ``landmarks`` is set, the links have ``tail_marks`` and ``head_marks`` columns.
    """

    graph: Graph
    tiling: Tiling
    crowded: DataFrame | None = None
    backwards: bool = False
    landmarks: Landmarks | None = None

    @property
    def scope(self) -> tuple[str, ...]:
        return self.graph.scope

    def reversed(self) -> "TiledGraph":
        """Return the reversed graph, where a search from an origin finds the routes into it."""
        return replace(self, backwards=not self.backwards)

    @property
    def can_widen(self) -> bool:
        return self.tiling.top_level > _WIDEST_LEVEL

    def widened(self) -> "TiledGraph":
        """Return the graph with the largest windows that fit, which long searches rarely leave."""
        return replace(self, tiling=replace(self.tiling, top_level=_WIDEST_LEVEL))

    @property
    def mark_count(self) -> int:
        """The number of landmarks guiding a search. They are valid only for forward searches."""
        return 0 if self.landmarks is None or self.backwards else self.landmarks.width

    def with_ports_of(self, *point_dfs: DataFrame) -> "TiledGraph":
        """Prune the ports to those near the snapped points, if the points lie in a few areas."""
        if not self.graph.is_clustered:
            return self
        join_keys = ["way_id", "seq", *self.scope]
        snaps = union_all(
            df.select(*join_keys, "x", "y", "snap_mm") for df in point_dfs
        )
        snaps = snaps.where("seq IS NOT NULL")
        vicinity = Vicinity.of(
            snaps, bbox_around("x", "y", _PORT_REACH), 4 * self.tiling.tile_m
        )
        if not vicinity.is_tight:
            return self
        ports = vicinity.select(self.graph.ports, "port.x", "port.y")
        # Projection distortion is unbounded far from the center, so the filter may miss a port.
        if not snaps.join(ports, join_keys, "left_anti").isEmpty():
            return self
        return replace(self, graph=replace(self.graph, ports=ports))

    def serving(self, df: DataFrame, *point_cols: str) -> "TiledGraph":
        """Prune the ports with a Bloom filter of the segments that ``point_cols`` are snapped to.

        A few false positives may remain. Most segments have no snapped point, so this keeps them
        out of the shuffle in ``with_port``.
        """
        snaps = union_all(
            df.select(f"{point}.way_id", f"{point}.seq") for point in point_cols
        )
        ports = likely_matches(self.graph.ports, snaps, ["way_id", "seq"])
        return replace(self, graph=replace(self.graph, ports=ports))

    def legs(
        self, port: str, fraction: str, of_origin: bool, with_tiles: bool = False
    ) -> str:
        """Return SQL for the two legs by which a search leaves an origin or reaches a destination."""
        legs = []
        for direction in DIRECTIONS:
            fields = leg_fields(
                port, fraction, direction, leaving=of_origin != self.backwards
            )
            tile = self.tiling.home(fields.pop("x"), fields.pop("y"))
            if with_tiles:
                fields["tile"] = tile
            legs.append(
                ", ".join(f"{value} AS {name}" for name, value in fields.items())
            )
        return f"array(struct({legs[0]}), struct({legs[1]}))"

    def with_port(self, df: DataFrame, point_col: str, name: str) -> DataFrame:
        """Add the port of the segment that ``point_col`` is snapped to, dropping unmatched rows."""
        keyed = df.selectExpr(
            "*", f"{point_col}.way_id AS _way_id", f"{point_col}.seq AS _seq"
        )
        ports = self.graph.ports.toDF(*self.scope, "_way_id", "_seq", name)
        return keyed.join(ports, ["_way_id", "_seq", *self.scope]).drop(
            "_way_id", "_seq"
        )

    def link_columns(self) -> list[str]:
        """Return the link columns that a search needs, oriented in the search direction."""
        directions = DIRECTIONS[::-1] if self.backwards else DIRECTIONS
        weights = (
            f"{old}_ms AS {new}_ms"
            for old, new in zip(directions, DIRECTIONS, strict=True)
        )
        return ["tail", "head", "length_mm", *weights]

    def run(
        self,
        plan: Plan,
        work: DataFrame,
        kernel: Kernel,
        schema: StructType,
        link_columns: Sequence[str] = (),
        on_all_parts: bool = False,
    ) -> DataFrame:
        """Call ``kernel(links, work)`` for each ``tile`` and ``shard`` of the work.

        Links of tiles that are not in the plan are never shuffled, and in a clustered graph most
        are not even read. In a crowded window the work is cogrouped with only the first part of
        the links, or with each part if ``on_all_parts`` is set.
        """
        tile_key = ["tile", *self.scope]
        links = replicate_links_to_windows(self._links_near(plan), self.tiling).join(
            plan.tiles, tile_key
        )
        links = self._with_parts(links).selectExpr(
            *tile_key,
            *self.link_columns(),
            *link_columns,
            "int(pmod(xxhash64(tail, head, way_id), parts)) AS part",
            f"if(tail_inside AND parts = 1, NULL, {self.tiling.home('x1', 'y1')}) AS tail_home",
            f"if(head_inside AND parts = 1, NULL, {self.tiling.home('x2', 'y2')}) AS head_home",
            "explode(sequence(0, origin_shards * destination_shards - 1)) AS shard",
        )
        if on_all_parts:
            work = self._with_parts(work).selectExpr(
                "*", "explode(sequence(0, parts - 1)) AS part"
            )
        else:
            links, work = links.where("part = 0"), work.selectExpr("*", "0 AS part")

        def apply_kernel(group_links: pa.Table, group_work: pa.Table) -> pa.Table:
            result = kernel(group_links, group_work)
            return pa.Table.from_batches(
                result.to_batches(_OUTPUT_BATCH_ROWS), result.schema
            )

        keys = [*tile_key, "part", "shard"]
        links, work = (
            df.repartition(plan.tasks, *keys).groupBy(*keys) for df in (links, work)
        )
        return links.cogroup(work).applyInArrow(apply_kernel, schema)

    @cached_property
    def pieces(self) -> Condensation:
        """The strongly connected components, with vertices identified by ``unique_name``."""
        links = self.graph.links.selectExpr(
            *self.scope,
            *self.link_columns(),
            f"{self.tiling.tile('x1', 'y1', 0)} AS near",
        )
        tail = self.unique_name("tail")
        head = self.unique_name("head")
        arcs = links.where("coalesce(forward_ms, backward_ms) IS NOT NULL").selectExpr(
            f"if(forward_ms IS NULL, {head}, {tail}) AS u",
            f"if(forward_ms IS NULL, {tail}, {head}) AS v",
            "forward_ms + backward_ms IS NOT NULL AS is_two_way",
            "near",
        )
        return condense(arcs.where("is_two_way"), arcs.where("NOT is_two_way"))

    def unique_name(self, vertex: str) -> str:
        """Return SQL for a vertex ID that is unique across all scopes."""
        if not self.scope:
            return vertex
        return f"to_json(struct({vertex} AS vertex, {', '.join(self.scope)}))"

    def _links_near(self, plan: Plan) -> DataFrame:
        if not self.graph.is_clustered:
            return self.graph.links
        max_tile_m = self.tiling.tile_m * 2.0**-self.tiling.top_level
        vicinity = Vicinity.of(
            plan.tiles, self.tiling.window_box("tile"), 4 * max_tile_m
        )
        return self.graph.links.where(vicinity.may_touch("x", "y"))

    def _with_parts(self, df: DataFrame) -> DataFrame:
        if self.crowded is None:
            return df.selectExpr("*", "1 AS parts")
        return df.join(self.crowded, ["tile", *self.scope], "left").fillna(1, ["parts"])


def tile_network(
    network: Network, tiling: Tiling | TiledGraph = DEFAULT_TILING
) -> TiledGraph:
    """Prepare a network for routing, using smaller tiles only where it is dense.

    This scans the network unless it was loaded from a store. To avoid repeating the scan, pass the
    result as ``tiling`` when routing on the same network again.
    """
    if isinstance(tiling, TiledGraph):
        return tiling
    graph = build_graph(network.staged())
    if network.prepared and tiling == DEFAULT_TILING:
        prepared = network.prepared
        return TiledGraph(
            graph, replace(tiling, split=prepared.split), prepared.crowded
        )
    return tile_graph(graph, tiling)


def tile_graph(graph: Graph, tiling: Tiling = DEFAULT_TILING) -> TiledGraph:
    """Find the tiles to split, and the windows that still exceed ``max_links`` after splitting."""
    if graph.links.count() <= tiling.max_links:
        return TiledGraph(graph, tiling)
    max_level = max(math.floor(math.log2(tiling.tile_m / _SMALLEST_TILE_M)), 0)
    link_counts = _aggregate_links_by_cell(graph, tiling)
    crowded = _crowded_windows(
        link_counts, graph.scope, tiling, range(_WIDEST_LEVEL, 1)
    )
    dense_tiles = crowded.where("level = 0").select("tile").distinct()
    if max_level and not dense_tiles.isEmpty():
        # A window lies within its parent's, so finer levels only count links of crowded windows.
        links = replicate_links_to_windows(graph.links, tiling).join(
            dense_tiles, "tile", "left_semi"
        )
        links = (
            links.select(*graph.links.columns)
            .distinct()
            .selectExpr("*", "1L AS n_links")
        )
        crowded = crowded.union(
            _crowded_windows(links, graph.scope, tiling, range(1, max_level + 1))
        )
    tile_ids = {row.tile for row in crowded.select("tile").distinct().collect()}
    split = frozenset(tile for tile in tile_ids if _get_tile_level(tile) < max_level)
    unsplittable = (
        crowded.where(f"level = {max_level}").drop("level")
        if tile_ids - split
        else None
    )
    return TiledGraph(graph, replace(tiling, split=split), unsplittable)


def _aggregate_links_by_cell(graph: Graph, tiling: Tiling) -> DataFrame:
    """Aggregate links that connect the same two grid cells into one row, counted in ``n_links``.

    The borders of all windows of the base size or larger align with the grid, so windows are
    computed once per cell pair and their link counts remain exact.
    """
    size = double(
        math.gcd(round(tiling.tile_m * 1000), round(tiling.halo_m * 1000)) / 1000
    )
    coords = "x1", "y1", "x2", "y2"
    cells = (f"floor({coord} / {size}) AS {coord}" for coord in coords)
    link_cells = graph.links.selectExpr(*graph.scope, *cells)
    counts = aggregate(link_cells, link_cells.columns, "count(*) AS n_links")
    centers = (f"({coord} + 0.5D) * {size} AS {coord}" for coord in coords)
    return counts.repartition(choose_task_count(counts)).selectExpr(
        *graph.scope, *centers, "n_links"
    )


def _crowded_windows(
    links: DataFrame, scope: Sequence[str], tiling: Tiling, levels: range
) -> DataFrame:
    """Return the windows at ``levels`` that exceed ``max_links``, with the ``parts`` each needs."""

    def build_stack_row(level: int) -> str:
        endpoint_windows = (
            tiling.windows_at(f"x{end}", f"y{end}", level) for end in (1, 2)
        )
        return f"{level}, array_union({', '.join(endpoint_windows)})"

    by_level = f"stack({len(levels)}, {', '.join(map(build_stack_row, levels))}) AS (level, tiles)"
    exploded = links.selectExpr(*scope, "n_links", by_level).selectExpr(
        "*", "explode(tiles) AS tile"
    )
    parts = f"int(ceil(sum(n_links) / {tiling.max_links})) AS parts"
    part_counts = aggregate(exploded, ["tile", *scope, "level"], parts)
    return stage(part_counts.where("parts > 1"), "crowded-windows")


def _get_tile_level(tile: int) -> int:
    return (tile + _LEVEL_UNIT // 2) // _LEVEL_UNIT


def replicate_links_to_windows(links: DataFrame, tiling: Tiling) -> DataFrame:
    """Replicate each link to every ``tile`` whose window contains one of its endpoints."""
    return (
        links.selectExpr(
            "*",
            f"{tiling.windows('x1', 'y1')} AS _tail_windows",
            f"{tiling.windows('x2', 'y2')} AS _head_windows",
        )
        .selectExpr("*", "explode(array_union(_tail_windows, _head_windows)) AS tile")
        .selectExpr(
            "* EXCEPT (_tail_windows, _head_windows)",
            "array_contains(_tail_windows, tile) AS tail_inside",
            "array_contains(_head_windows, tile) AS head_inside",
        )
    )


def build_kernel_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a kernel's output schema from pass-through columns of ``df`` and a DDL of new ones."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )
