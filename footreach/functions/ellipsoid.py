"""Formulas on an ellipsoid whose parameters are SQL expressions, so they can vary by row.

Angles are in radians. Transverse Mercator uses the fourth-order Krueger series as given by
C. F. F. Karney (2011), which is accurate to well under a millimetre within a few zone widths.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from footreach.functions.crs import (
    FLATTENING,
    AUTHALIC_TO_GEODETIC_COEFFS,
    SEMI_MAJOR_M,
)
from footreach.functions.sql import double

# Row j holds the factors of n, n^2, n^3 and n^4 in the coefficient of sin(2jx), where n is the
# third flattening. The series are forward TM, inverse TM, and conformal to geodetic latitude.
_TM_FORWARD_COEFFS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_TM_INVERSE_COEFFS = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_CONFORMAL_TO_GEODETIC_COEFFS = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


@dataclass(frozen=True)
class Ellipsoid:
    """An ellipsoid defined by its semi-major ``axis`` in metres and its ``flattening``."""

    axis: str
    flattening: str

    @property
    def rectifying_radius(self) -> str:
        """The radius of a sphere with the same meridian length."""
        n = self._third_flattening
        return (
            f"({self.axis} / (1D + {n}) * (1D + pow({n}, 2) / 4D + pow({n}, 4) / 64D))"
        )

    def geocentric(
        self, lon: str, lat: str, height: str = "0D"
    ) -> tuple[str, str, str]:
        """Convert geodetic coordinates to geocentric (ECEF) x, y and z in metres."""
        e2 = self._eccentricity_squared
        normal_radius = f"({self.axis} / sqrt(1D - {e2} * pow(sin({lat}), 2)))"
        xy_radius = f"({normal_radius} + {height}) * cos({lat})"
        z = f"({normal_radius} * (1D - {e2}) + {height}) * sin({lat})"
        return f"{xy_radius} * cos({lon})", f"{xy_radius} * sin({lon})", z

    def geodetic(self, x: str, y: str, z: str) -> tuple[str, str]:
        """Return the longitude and latitude of a near-surface point, using Bowring's formula."""
        axis_ratio = f"(1D - {self.flattening})"
        e2_a = f"{self._eccentricity_squared} * {self.axis}"
        xy_radius = f"hypot({x}, {y})"
        reduced_lat = f"atan2({z}, {axis_ratio} * {xy_radius})"
        numerator = f"{z} + {e2_a} / {axis_ratio} * pow(sin({reduced_lat}), 3)"
        return (
            f"atan2({y}, {x})",
            f"atan2({numerator}, {xy_radius} - {e2_a} * pow(cos({reduced_lat}), 3))",
        )

    def rough_height(self, x: str, y: str, z: str) -> str:
        """Approximate a point's ellipsoidal height to within 0.5%."""
        return f"(hypot(hypot({x}, {y}), {z} / (1D - {self.flattening})) - {self.axis})"

    def conformal_tangent(self, lat: str) -> str:
        """Return the tangent of the conformal latitude."""
        e = f"sqrt({self._eccentricity_squared})"
        return f"sinh(asinh(tan({lat})) - {e} * atanh({e} * sin({lat})))"

    def geodetic_latitude(self, conformal: str) -> str:
        return f"{conformal} + {self._series(_CONFORMAL_TO_GEODETIC_COEFFS, f'sin({{0}} * {conformal})')}"

    def authalic_latitude(self, q: str) -> str:
        """Return the authalic latitude for Snyder's area function q, or NaN beyond the poles."""
        e2 = self._eccentricity_squared
        e = f"sqrt({self._eccentricity_squared})"
        sin_lat = f"{q} / (1D + (1D - {e2}) * nvl(try_divide(atanh({e}), {e}), 1D))"
        # At the poles, rounding error can push the sine slightly outside [-1, 1].
        return f"asin(if(abs({sin_lat}) BETWEEN 1 AND 1.000000000001D, signum({q}), {sin_lat}))"

    def from_authalic(self, authalic: str) -> str:
        """Convert authalic latitude to geodetic latitude."""
        series = self._series(
            AUTHALIC_TO_GEODETIC_COEFFS,
            f"sin({{0}} * {authalic})",
            self._eccentricity_squared,
        )
        return f"{authalic} + {series}"

    def to_map(self, north: str, east: str) -> tuple[str, str]:
        """Convert Transverse Mercator coordinates from the conformal sphere to the ellipsoid."""
        return self._bent(_TM_FORWARD_COEFFS, "+", north, east)

    def from_map(self, north: str, east: str) -> tuple[str, str]:
        """Invert ``to_map``. Both methods work in units of the rectifying radius."""
        return self._bent(_TM_INVERSE_COEFFS, "-", north, east)

    @property
    def _eccentricity_squared(self) -> str:
        return f"({self.flattening} * (2D - {self.flattening}))"

    @property
    def _third_flattening(self) -> str:
        return f"({self.flattening} / (2D - {self.flattening}))"

    def _bent(
        self, table: Sequence, sign: str, north: str, east: str
    ) -> tuple[str, str]:
        delta_north = self._series(
            table, f"sin({{0}} * {north}) * cosh({{0}} * {east})"
        )
        delta_east = self._series(table, f"cos({{0}} * {north}) * sinh({{0}} * {east})")
        return f"({north} {sign} {delta_north})", f"({east} {sign} {delta_east})"

    def _series(
        self, table: Sequence, term_template: str, variable: str | None = None
    ) -> str:
        terms = []
        variable = variable or self._third_flattening
        for order, factors in enumerate(table, start=1):
            coefficient = "0D"
            for factor in reversed(factors):
                coefficient = f"{variable} * ({double(factor)} + {coefficient})"
            terms.append(f"{coefficient} * {term_template.format(2 * order)}")
        return f"({' + '.join(terms)})"


WGS84 = Ellipsoid(double(SEMI_MAJOR_M), double(FLATTENING))
