"""What each stop reaches on foot: network nodes, the soonest stop of every node, and isochrones."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from footreach.functions.sql import double
from footreach.kernels.rings import outline_cells
from footreach.operators.frames import aggregate, join_lookup, choose_task_count
from footreach.operators.joins import JoinSide, likely_matches, salted_join
from footreach.operators.network import Network
from footreach.operators.outlines import draw_outlines
from footreach.operators.routing import (
    DEFAULT_TILING,
    Tiling,
    nodes_within,
    soonest_origin,
    tile_network,
)
from footreach.operators.routing.graph import toll_ms
from footreach.operators.snapping import snap_to_network
from footreach.operators.spatial import sites
from footreach.sources.scratch import stage

MINUTE_MS = 60_000

_CELL_SIZE_M = 25.0
_SITES_PER_TASK = 1000


def compute_walk_time_field(
    stops: DataFrame, network: Network, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Every node with the ``stop_id`` that reaches it soonest and the cost; null if none does."""
    network, key = network.staged(), [*network.scope, "node_id"]
    field = soonest_origin(
        tile_network(network, tiling), _stop_sites(stops, network), "site_id"
    )
    ends = network.segments.selectExpr(
        *network.scope, "explode(array(node1, node2)) AS node_id"
    )
    return ends.distinct().join(
        field.withColumnRenamed("site_id", "stop_id"), key, "left"
    )


def walkshed_nodes(
    stops: DataFrame, network: Network, minutes: float, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Each stop with every node that it reaches within ``minutes``, and the least cost."""
    network = network.staged()
    origins = _stop_sites(stops, network)
    reached = nodes_within(
        tile_network(network, tiling), origins, "site_id", minutes * MINUTE_MS
    )
    return _expand_sites_to_stops(reached, stops, origins, network)


def walkshed_outlines(
    stops: DataFrame, network: Network, minutes: Sequence[int]
) -> DataFrame:
    """Per stop and number of ``minutes``, a smooth outline around the streets in reach.

    Streets count as far as they can be walked in time, also partway along a segment. They are
    drawn on a 25 m grid and widened by one cell, so an outline's size is bounded by the walk.
    """
    if network.scope or network.surcharged or network.has_custom_turns:
        raise ValueError(
            "outlines are drawn for a single network with plain turn costs"
        )
    network.require_plane()
    network = network.staged()
    origins = _stop_sites(stops, network)
    limit_ms = MINUTE_MS * max(minutes)
    cell = double(_CELL_SIZE_M)
    share = f"least(coalesce(try_divide({limit_ms} - start_ms, weight_ms), 1D), 1D)"
    # A site's stretches meet once, in tasks sized by their work. Its many cells are never shuffled.
    samples = (
        _stretches(origins, network, limit_ms)
        .where(f"weight_ms IS NOT NULL AND start_ms <= {limit_ms}")
        .repartition(
            choose_task_count(origins, origins.count() / _SITES_PER_TASK), "site_id"
        )
        .selectExpr("*", f"{share} AS share")
        .selectExpr(
            "*", f"floor(share * hypot(x2 - x1, y2 - y1) / {cell}) + 1 AS steps"
        )
        .selectExpr("*", "explode(sequence(0, steps)) AS step")
        .selectExpr("*", "share * step / steps AS along")
        .selectExpr(
            "site_id",
            f"floor((x1 + along * (x2 - x1)) / {cell}) AS cell_x",
            f"floor((y1 + along * (y2 - y1)) / {cell}) AS cell_y",
            "rint(start_ms + along * weight_ms) AS at_ms",
        )
    )
    cells = aggregate(samples, ["site_id", "cell_x", "cell_y"], "min(at_ms) AS at_ms")
    bands = (
        f"explode(array({', '.join(str(int(each)) for each in minutes)})) AS minutes"
    )
    reached = aggregate(
        cells.selectExpr("*", bands).where(f"at_ms <= {MINUTE_MS} * minutes"),
        ["site_id", "minutes"],
        "flatten(collect_list(array(double(cell_x), double(cell_y)))) AS numbers",
    )

    def draw(numbers: np.ndarray) -> list[np.ndarray]:
        return [
            ring * _CELL_SIZE_M
            for ring in outline_cells(numbers[::2] + 1j * numbers[1::2])
        ]

    return _expand_sites_to_stops(draw_outlines(reached, draw), stops, origins, network)


def _stop_sites(stops: DataFrame, network: Network) -> DataFrame:
    """The snapped positions of the stops, each named by its least stop as ``site_id``."""
    distinct = sites(
        stops, "min(stop_id) AS site_id", scope=network.scope, plane=network.plane
    )
    return snap_to_network(distinct, network)


def _expand_sites_to_stops(
    rows: DataFrame, stops: DataFrame, origins: DataFrame, network: Network
) -> DataFrame:
    """Repeat the rows of each site for all stops there, as a view of staged tables.

    Most sites have only the stop that names them, and their rows are not shuffled.
    """
    position = ["lon", "lat", *network.scope]
    key = [*network.scope, "site_id"]
    members = join_lookup(stops.select("stop_id", *position), origins, position).select(
        *key, "stop_id"
    )
    rows = stage(rows, "by-site", is_bulky=True).where("site_id IS NOT NULL")
    naming = origins.selectExpr(*key, "site_id AS stop_id").distinct()
    others = stage(
        members.where("site_id IS NOT NULL").exceptAll(naming), "other-stops"
    )
    shared = stage(likely_matches(rows, others, key), "by-site", is_bulky=True)
    copies = stage(
        salted_join(others, shared, "site_id", network.scope), "by-stop", is_bulky=True
    )
    return copies.unionByName(rows.selectExpr("*", "site_id AS stop_id")).drop(
        "site_id"
    )


def _stretches(origins: DataFrame, network: Network, limit_ms: int) -> DataFrame:
    """Straight stretches that a site starts on at ``start_ms`` and covers in ``weight_ms``."""
    edges = network.segments.selectExpr(
        "way_id",
        "seq",
        f"""stack(2,
            true, node1, x1, y1, x2, y2, forward_ms, {toll_ms(1)},
            false, node2, x2, y2, x1, y1, backward_ms, {toll_ms(2)}
        ) AS (forward, node_id, x1, y1, x2, y2, weight_ms, toll_ms)""",
    )
    nodes = nodes_within(tile_network(network), origins, "site_id", limit_ms)
    arrivals = nodes.selectExpr("site_id", "node_id", "weight_ms AS at_ms")
    arrivals = stage(arrivals, "arrivals", is_bulky=True)
    key = ["way_id", "seq"]
    leaving = JoinSide(likely_matches(edges, arrivals, ["node_id"]), is_view=True)
    onward = salted_join(arrivals, leaving, "node_id")
    own_edges = likely_matches(edges, origins, key)
    first = origins.select("site_id", *key, "fraction").join(own_edges, key)
    first = first.selectExpr(
        "*", "if(forward, fraction, 1 - fraction) AS behind"
    ).selectExpr(
        "site_id",
        "x1 + behind * (x2 - x1) AS x1",
        "y1 + behind * (y2 - y1) AS y1",
        "x2",
        "y2",
        "(1 - behind) * weight_ms AS weight_ms",
        "0L AS start_ms",
    )
    return first.union(
        onward.selectExpr(*first.columns[:-1], "at_ms + toll_ms AS start_ms")
    )
