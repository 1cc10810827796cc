"""Planar geometry in metres: distances, grid cells and polygon buffers."""

import math

from footreach.functions.sql import clamp, double

# Floating-point tolerance, so that a point computed to lie on a boundary counts as on it.
BOUNDARY_TOLERANCE_M = 1e-9


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the Euclidean distance between two points."""
    return f"sqrt(({x2} - {x1}) * ({x2} - {x1}) + ({y2} - {y1}) * ({y2} - {y1}))"


def cell_id(column: str, row: str) -> str:
    """Encode a grid cell's column and row as a single BIGINT.

    The result is non-nullable, which stops Spark from duplicating the underlying expressions in an
    inferred not-null filter below every join.
    """
    return f"coalesce(shiftleft(bigint({column}), 32) + {row}, 0L)"


def decode_cell_id(cell: str) -> tuple[str, str]:
    """Decode a ``cell_id`` into its column and row."""
    column = f"shiftright({cell} + {1 << 31}L, 32)"
    return column, f"({cell} - shiftleft({column}, 32))"


def point_to_cell_id(x: str, y: str, cell_size: float) -> str:
    """Return the id of the square grid cell that contains a point."""
    return cell_id(
        f"floor(({x}) / {double(cell_size)})", f"floor(({y}) / {double(cell_size)})"
    )


def buffer_offsets(radius: float, sides: int) -> list[tuple[float, float]]:
    """Return the vertices of a regular polygon around the origin, anticlockwise from the x axis."""
    angles = (2 * math.pi * i / sides for i in range(sides))
    return [(radius * math.cos(angle), radius * math.sin(angle)) for angle in angles]


def buffer_ring(x: str, y: str, radius: float, sides: int) -> str:
    """Return a point's buffer as an array of (x, y) vertices, without a closing vertex."""
    vertices = (
        f"named_struct('x', {x} + {double(dx)}, 'y', {y} + {double(dy)})"
        for dx, dy in buffer_offsets(radius, sides)
    )
    return f"array({', '.join(vertices)})"


def _angle_to_facing_side(dx: str, dy: str, sides: int) -> str:
    """Return the angle between an offset and the normal of the buffer side it points at."""
    sector = 2 * math.pi / sides
    return f"(pmod(atan2({dy}, {dx}), {double(sector)}) - {double(sector / 2)})"


def in_buffer(dx: str, dy: str, radius: float, sides: int | None = None) -> str:
    """Check whether an offset is in a buffer, boundary included. ``sides=None`` means a circle."""
    length = f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"
    in_circle = f"{length} <= {double(radius)}"
    if sides is None:
        return f"({in_circle})"
    apothem = double(radius * math.cos(math.pi / sides) + BOUNDARY_TOLERANCE_M)
    in_half_plane = (
        f"{length} * cos({_angle_to_facing_side(dx, dy, sides)}) <= {apothem}"
    )
    return f"({in_circle} AND ({length} <= {apothem} OR {in_half_plane}))"


def near_buffer(
    dx: str, dy: str, radius: float, sides: int, max_distance: float
) -> str:
    """Check whether an offset is in a buffer or within ``max_distance`` of it."""
    length = f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"
    angle = _angle_to_facing_side(dx, dy, sides)
    apothem = radius * math.cos(math.pi / sides)
    half_side = radius * math.sin(math.pi / sides)
    normal_dist = f"{length} * cos({angle}) - {double(apothem)}"
    tangential_dist = (
        f"greatest(abs({length} * sin({angle})) - {double(half_side)}, 0D)"
    )
    return (
        f"({length} <= {double(apothem + max_distance)}"
        f" OR hypot({normal_dist}, {tangential_dist}) <= {double(max_distance)})"
    )


def closest_fraction(x: str, y: str, x1: str, y1: str, x2: str, y2: str) -> str:
    """Project a point onto a segment: 0 at its start, 1 at its end, 0 if it has zero length."""
    dx, dy = f"({x2} - {x1})", f"({y2} - {y1})"
    dot_product = f"({x} - {x1}) * {dx} + ({y} - {y1}) * {dy}"
    return clamp(f"coalesce(try_divide({dot_product}, {dx} * {dx} + {dy} * {dy}), 0D)")
