"""Exact shortest-path routing on a weighted network of any size.

``graph`` encodes turn costs in a plain weighted graph and ``tiles`` partitions it into overlapping
windows. ``catchments`` and ``trips`` route within each window, to the points around an origin or
between given pairs. Routes that cannot be proven optimal there fall back to ``relay``, which
continues searches across windows. ``landmarks`` provides goal-directed search for distant targets.
``paths`` reconstructs the routes, and ``reach`` routes to all nodes. ``listed`` is the equivalent
of ``trips`` for pairs specified by ID.
"""

from footreach.operators.routing.catchments import (
    DESTINATION_POSITION,
    Catchments,
    Shape,
    snap_catchments,
)
from footreach.operators.routing.listed import route_listed
from footreach.operators.routing.paths import trace_routes
from footreach.operators.routing.reach import nodes_within, soonest_origin
from footreach.operators.routing.tiles import (
    DEFAULT_TILING,
    TiledGraph,
    Tiling,
    tile_network,
)
from footreach.operators.routing.trips import route_pairs

__all__ = [
    "DEFAULT_TILING",
    "DESTINATION_POSITION",
    "Catchments",
    "Shape",
    "TiledGraph",
    "Tiling",
    "nodes_within",
    "route_listed",
    "route_pairs",
    "snap_catchments",
    "soonest_origin",
    "tile_network",
    "trace_routes",
]
