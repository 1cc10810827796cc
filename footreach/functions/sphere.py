"""Spherical geometry, for data anywhere on the globe."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from footreach.functions.geodesy import EARTH_RADIUS_M
from footreach.functions.sql import clamp, double, round_half_up

AXES = "uvw"


@dataclass(frozen=True)
class Sphere:
    """An alternative to a planar CRS in which lines are great circles and segments are their arcs.

    Points still get an ``x`` and a ``y``, but only to assign grid cells and routing windows. Both
    hemispheres share one polar azimuthal projection. It has no discontinuities and scales path
    lengths by a factor between 2 / pi and 1. A radius search on the projection therefore returns a
    superset of the matches on the sphere, which is then refined by great-circle distance.
    """

    def project(self, lon: str, lat: str) -> tuple[str, str]:
        """Return a point's polar azimuthal x and y in metres."""
        rho = f"(90D - abs({lat})) * {double(EARTH_RADIUS_M / 90)}"
        return f"({rho} * cos(radians({lon})))", f"({rho} * sin(radians({lon})))"

    def columns(
        self, lon: str = "lon", lat: str = "lat", x: str = "x", y: str = "y"
    ) -> list[str]:
        """Return the result of ``project`` as two aliased column expressions."""
        return [
            f"{value} AS {name}" for value, name in zip(self.project(lon, lat), (x, y))
        ]


SPHERE = Sphere()


def unit_vector(lon: str, lat: str, prefix: str) -> list[str]:
    """Return a point's unit vector as three columns, named ``prefix`` plus a letter of ``AXES``."""
    lon, lat = f"radians({lon})", f"radians({lat})"
    components = f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"
    return [
        f"{expr} AS {prefix}{axis}" for expr, axis in zip(components, AXES, strict=True)
    ]


def arc_columns() -> list[list[str]]:
    """Return the column expressions for a segment's arc, grouped into steps to apply in order.

    The arc starts at the vector ``_a`` with tangent ``_t`` and ends at ``_b``, spanning ``_angle``.
    """
    chord_squared = " + ".join(f"pow(_b{axis} - _a{axis}, 2)" for axis in AXES)
    orthogonal = [f"(_b{axis} - _a{axis} + _chord2 / 2D * _a{axis})" for axis in AXES]
    sin_angle = f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in orthogonal)})"
    # A zero-length arc has no tangent and does not need one, so default to zero.
    tangent = [
        f"nvl(try_divide({expr}, _sine), 0D) AS _t{a}"
        for expr, a in zip(orthogonal, AXES)
    ]
    return [
        [*unit_vector("lon1", "lat1", "_a"), *unit_vector("lon2", "lat2", "_b")],
        [f"{chord_squared} AS _chord2"],
        [f"{sin_angle} AS _sine"],
        [*tangent, "atan2(_sine, 1D - _chord2 / 2D) AS _angle"],
    ]


def closest_fraction(point: str) -> str:
    """Return the fraction along the arc at which it is closest to a unit vector."""
    tangent_dot = " + ".join(f"({point}{axis} - _a{axis}) * _t{axis}" for axis in AXES)
    start_dot = " + ".join(f"{point}{axis} * _a{axis}" for axis in AXES)
    angle = f"atan2({tangent_dot}, {start_dot})"
    # The angle wraps around, so a point far enough behind the start is closer to the end.
    is_nearer_end = f"_angle > 0 AND {angle} < _angle / 2D - {double(math.pi)}"
    return f"if({is_nearer_end}, 1D, {clamp(f'nvl(try_divide({angle}, _angle), 0D)')})"


def interpolate_arc(fraction: str) -> list[str]:
    """Return the unit vector at a fraction along the arc.

    Endpoints are exact, so distance ties at a shared node are preserved.
    """
    angle = f"({fraction}) * _angle"
    interpolated = (
        f"_a{axis} * cos({angle}) + _t{axis} * sin({angle})" for axis in AXES
    )
    return [
        f"if({fraction} = 1, _b{axis}, {expr})"
        for axis, expr in zip(AXES, interpolated)
    ]


def vector_to_lon_lat(vector: Sequence[str]) -> tuple[str, str]:
    """Convert a vector to longitude and latitude in degrees."""
    u, v, w = vector
    return f"degrees(atan2({v}, {u}))", f"degrees(atan2({w}, hypot({u}, {v})))"


def arc_distance_mm(point: str, vector: Sequence[str]) -> str:
    """Return the great-circle distance between two unit vectors, in integer millimetres."""
    chord_squared = " + ".join(
        f"pow({point}{axis} - {expr}, 2)" for axis, expr in zip(AXES, vector)
    )
    return round_half_up(
        f"{double(2000 * EARTH_RADIUS_M)} * asin(least(sqrt({chord_squared}) / 2D, 1D))"
    )
