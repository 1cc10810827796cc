"""Assemble polygons from unordered boundary segments. Points are complex numbers, ``x + iy``.

Every segment has the interior on its left, so exterior rings are anticlockwise and holes clockwise.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_JOIN_TOLERANCE_M = 1e-3
_NEIGHBOUR_OFFSETS = [complex(dx, dy) for dx in (0, -1, 1) for dy in (0, -1, 1)]


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a closed ring, positive if it is anticlockwise."""
    translated = ring - ring[0]
    return float((translated[:-1].conjugate() * translated[1:]).imag.sum() / 2)


def stitch_rings(paths: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Stitch directed paths into closed rings, joining each end to the nearest unused start."""
    paths = sorted(
        paths, key=lambda path: (path[0].real, path[0].imag, path[1].real, path[1].imag)
    )
    starts, ends = (np.array([path[index] for path in paths]) for index in (0, -1))
    successors = _successors(starts, ends, range(len(paths)))
    # For nearly parallel edges, rounding error can move an endpoint beyond the join tolerance.
    unmatched = sorted(set(range(len(paths))) - set(successors.values()))
    for segment in sorted(set(range(len(paths))) - successors.keys()):
        successors[segment] = unmatched.pop(
            int(np.abs(starts[unmatched] - ends[segment]).argmin())
        )
    rings = []
    for chain in _chains(len(paths), successors):
        vertices = np.concatenate([paths[segment][:-1] for segment in chain])
        if len(vertices) > 2:
            rings.append(
                np.append(np.roll(vertices, -vertices.argmin()), vertices.min())
            )
    return sorted(rings, key=lambda ring: (ring[0].real, ring[0].imag))


def stitch_paths(
    starts: np.ndarray, ends: np.ndarray, tile_m: float
) -> list[np.ndarray]:
    """Stitch the segments that start in one grid tile into paths, stopping at the tile border."""
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    tile_centre = (
        complex(starts[0].real // tile_m, starts[0].imag // tile_m) + 0.5 + 0.5j
    ) * tile_m
    centre_distance = np.maximum(
        np.abs((ends - tile_centre).real), np.abs((ends - tile_centre).imag)
    )
    interior_segments = np.flatnonzero(
        centre_distance < tile_m / 2 - 2 * _JOIN_TOLERANCE_M
    ).tolist()
    chains = _chains(len(starts), _successors(starts, ends, interior_segments))
    return [np.append(starts[chain], ends[chain[-1]]) for chain in chains]


def nest_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into polygons, largest first. Each is an exterior ring followed by its holes."""
    exteriors = sorted(
        (ring for ring in rings if signed_area(ring) > 0), key=signed_area
    )
    polygons = [[exterior] for exterior in exteriors]
    for hole in (ring for ring in rings if signed_area(ring) < 0):
        enclosing = (
            polygon
            for polygon in polygons[:-1]
            if _encloses(polygon[0], hole[:2].mean())
        )
        next(enclosing, polygons[-1]).append(hole)
    return polygons[::-1]


def outline_cells(cells: np.ndarray) -> list[np.ndarray]:
    """Return smoothed boundary rings of unit grid cells, dilated by their eight neighbours."""
    grid_origin = complex(cells.real.min() - 2, cells.imag.min() - 2)
    dilated = ((cells - grid_origin)[:, None] + _NEIGHBOUR_OFFSETS).ravel()
    column = dilated.real.astype(int)
    row = dilated.imag.astype(int)
    filled = np.zeros((column.max() + 2, row.max() + 2), dtype=bool)
    filled[column, row] = True
    edges = []
    for dx, dy in ((1, 0), (0, 1), (-1, 0), (0, -1)):
        column, row = np.nonzero(filled & ~np.roll(filled, (-dx, -dy), axis=(0, 1)))
        half_step = complex(dx, dy) / 2
        midpoints = grid_origin + column + 1j * row + (0.5 + 0.5j) + half_step
        edges.append(midpoints[:, None] + [-1j * half_step, 1j * half_step])
    starts, ends = np.concatenate(edges).T
    order = np.lexsort((ends.imag, ends.real, starts.imag, starts.real))
    starts, ends = starts[order], ends[order]
    # Every grid vertex has equal in- and out-degree, so the n-th sorted end matches the n-th start.
    successors = dict(
        zip(np.argsort(ends, kind="stable").tolist(), range(len(ends)), strict=True)
    )
    return [
        _smooth_ring(starts[[*chain, chain[0]]])
        for chain in _chains(len(starts), successors)
    ]


def as_coordinates(polygons: list[list[np.ndarray]]) -> list:
    """Convert polygons to nested lists of ``[x, y]`` coordinates."""
    return [
        [np.stack([r.real, r.imag], axis=1).tolist() for r in rings]
        for rings in polygons
    ]


def _successors(
    starts: np.ndarray, ends: np.ndarray, pieces: Iterable[int]
) -> dict[int, int]:
    """Map each segment in ``pieces`` to the nearest unused one starting at its end, if any."""
    unused_by_cell, successors = defaultdict(list), {}
    for segment, cell in enumerate(np.round(starts / _JOIN_TOLERANCE_M).tolist()):
        unused_by_cell[cell].append(segment)
    end_cells = np.round(ends / _JOIN_TOLERANCE_M).tolist()
    for segment in pieces:
        nearby_cells = (end_cells[segment] + offset for offset in _NEIGHBOUR_OFFSETS)
        if candidates := [
            (cell, other)
            for cell in nearby_cells
            for other in unused_by_cell.get(cell, ())
        ]:
            successor_cell, successor = min(
                candidates,
                key=lambda candidate: abs(starts[candidate[1]] - ends[segment]),
            )
            unused_by_cell[successor_cell].remove(successor)
            successors[segment] = successor
    return successors


def _chains(count: int, successors: dict[int, int]) -> Iterator[list[int]]:
    """Yield chains of segment indices: open chains first, then cycles."""
    unvisited = set(range(count))
    for segment in [*sorted(unvisited - set(successors.values())), *range(count)]:
        chain = []
        while segment in unvisited:
            unvisited.remove(segment)
            chain.append(segment)
            segment = successors.get(segment)
        if chain:
            yield chain


def _smooth_ring(ring: np.ndarray, passes: int = 3) -> np.ndarray:
    """Smooth a ring by repeatedly replacing its vertices with its edge midpoints."""
    for _ in range(passes):
        midpoints = (ring[:-1] + ring[1:]) / 2
        ring = np.concatenate([midpoints, midpoints[:1]])
    return ring


def _encloses(ring: np.ndarray, point: complex) -> bool:
    vectors = ring - point
    return abs(np.angle(vectors[1:] * vectors[:-1].conjugate()).sum()) > np.pi
