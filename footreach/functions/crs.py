"""Coordinate reference systems: WGS84, Web Mercator, Lambert, and Albers for planar distances."""

import math
from dataclasses import astuple, dataclass
from functools import cached_property

from footreach.functions.geodesy import wrap_longitude
from footreach.functions.sql import double

# The WGS84 ellipsoid.
SEMI_MAJOR_M = 6378137.0
FLATTENING = 1 / 298.257223563

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)

WGS84_DEFINITION = (
    'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4326"]]'
)

# Row j holds the factors of e^2, e^4, e^6 and e^8 in the coefficient of sin(2jb), in the series
# from authalic to geodetic latitude.
AUTHALIC_TO_GEODETIC_COEFFS = (
    (1 / 3, 31 / 180, 517 / 5040, 120389 / 1814400),
    (0, 23 / 360, 251 / 3780, 102287 / 1814400),
    (0, 0, 761 / 45360, 47561 / 1814400),
    (0, 0, 0, 6059 / 1209600),
)
_AUTHALIC_SERIES = [
    sum(factor * _E2**power for power, factor in enumerate(row, start=1))
    for row in AUTHALIC_TO_GEODETIC_COEFFS
]


def albers_cone(
    first: float,
    second: float,
    origin: float,
    axis: float = SEMI_MAJOR_M,
    flattening: float = FLATTENING,
) -> tuple[float, float, float]:
    """Return the constants n, C and rho0 (origin-to-apex distance) for two standard parallels."""
    e2 = flattening * (2 - flattening)
    if first == second:
        n = math.sin(math.radians(first))
    else:
        n = (_m_squared(first, e2) - _m_squared(second, e2)) / (
            _authalic_q(second, e2) - _authalic_q(first, e2)
        )
    c = _m_squared(first, e2) + n * _authalic_q(first, e2)
    return n, c, axis * math.sqrt(c - n * _authalic_q(origin, e2)) / n


def lambert_cone(
    first: float,
    second: float,
    origin: float,
    axis: float = SEMI_MAJOR_M,
    flattening: float = FLATTENING,
) -> tuple[float, float, float]:
    """Return the Lambert cone constant n, the equator-to-apex distance and rho0."""
    e2 = flattening * (2 - flattening)
    if first == second:
        n = math.sin(math.radians(first))
    else:
        log_m_ratio = math.log(_m_squared(first, e2) / _m_squared(second, e2)) / 2
        n = log_m_ratio / (
            _isometric_latitude(second, e2) - _isometric_latitude(first, e2)
        )
    c = (
        axis
        * math.sqrt(_m_squared(first, e2))
        * math.exp(n * _isometric_latitude(first, e2))
        / n
    )
    return n, c, c * math.exp(-n * _isometric_latitude(origin, e2))


def _authalic_q(latitude: float, e2: float = _E2) -> float:
    sin_lat = math.sin(math.radians(latitude))
    e = math.sqrt(e2)
    return (1 - e2) * (
        sin_lat / (1 - e2 * sin_lat**2)
        + (math.atanh(e * sin_lat) / e if e else sin_lat)
    )


def _m_squared(latitude: float, e2: float) -> float:
    lat_rad = math.radians(latitude)
    return math.cos(lat_rad) ** 2 / (1 - e2 * math.sin(lat_rad) ** 2)


def _isometric_latitude(latitude: float, e2: float) -> float:
    lat_rad = math.radians(max(-90.0, min(latitude, 90.0)))
    e = math.sqrt(e2)
    return math.asinh(math.tan(lat_rad)) - e * math.atanh(e * math.sin(lat_rad))


@dataclass(frozen=True)
class Geographic:
    """Unprojected WGS84 coordinates: x is the longitude and y is the latitude."""

    def unproject(self, x: str, y: str) -> tuple[str, str]:
        return x, y


@dataclass(frozen=True)
class WebMercator:
    """The spherical Mercator projection used by web maps."""

    def unproject(self, x: str, y: str) -> tuple[str, str]:
        radius = double(SEMI_MAJOR_M)
        return (
            wrap_longitude(f"degrees({x} / {radius})"),
            f"degrees(atan(sinh({y} / {radius})))",
        )


@dataclass(frozen=True)
class Albers:
    """The Albers equal-area conic projection; the defaults suit northern Asia.

    Symbols follow J. P. Snyder, "Map Projections: A Working Manual" (1987), chapter 14.
    """

    first_parallel: float = 52.0
    second_parallel: float = 64.0
    origin_latitude: float = 0.0
    central_meridian: float = 105.0
    false_easting: float = 18_500_000.0
    false_northing: float = 0.0

    def __post_init__(self) -> None:
        if self.first_parallel + self.second_parallel == 0:
            raise ValueError(
                "standard parallels that mirror the equator define no cone"
            )

    @cached_property
    def _cone(self) -> tuple[float, float, float]:
        """The constants n and C, and the northing of the cone's apex."""
        n, c, rho0 = albers_cone(
            self.first_parallel, self.second_parallel, self.origin_latitude
        )
        return n, c, rho0 + self.false_northing

    @property
    def definition(self) -> str:
        """The CRS definition in WKT1 format."""
        names = """standard_parallel_1 standard_parallel_2 latitude_of_center longitude_of_center
            false_easting false_northing""".split()
        params = (
            f'PARAMETER["{name}",{value}]' for name, value in zip(names, astuple(self))
        )
        projection = 'PROJECTION["Albers_Conic_Equal_Area"]'
        parts = ",".join([WGS84_DEFINITION, projection, *params])
        return f'PROJCS["Albers",{parts},UNIT["metre",1]]'

    def project(self, lon: str, lat: str) -> tuple[str, str]:
        """Return the easting and northing in metres."""
        n, c, apex = map(double, self._cone)
        sin_lat, e = f"sin(radians({lat}))", double(_E)
        q = (
            f"{double(1 - _E2)} * ({sin_lat} / (1D - {double(_E2)} * {sin_lat} * {sin_lat})"
            f" - ln((1D - {e} * {sin_lat}) / (1D + {e} * {sin_lat})) / {double(2 * _E)})"
        )
        rho = f"({double(SEMI_MAJOR_M)} * sqrt({c} - {n} * ({q})) / {n})"
        theta = f"{n} * radians({wrap_longitude(f'({lon} - {double(self.central_meridian)})')})"
        return (
            f"({double(self.false_easting)} + {rho} * sin({theta}))",
            f"({apex} - {rho} * cos({theta}))",
        )

    def columns(
        self, lon: str = "lon", lat: str = "lat", x: str = "x", y: str = "y"
    ) -> list[str]:
        """Return the result of ``project`` as two aliased column expressions."""
        easting, northing = self.project(lon, lat)
        return [f"{easting} AS {x}", f"{northing} AS {y}"]

    def unproject(self, x: str, y: str) -> tuple[str, str]:
        """Return the longitude and latitude in degrees; the latitude is NaN beyond the poles."""
        n, c, apex = map(double, self._cone)
        east = f"(signum({n}) * ({x} - {double(self.false_easting)}))"
        south = f"(signum({n}) * ({apex} - {y}))"
        q = f"({c} - pow(hypot({east}, {south}) * {n} / {double(SEMI_MAJOR_M)}, 2D)) / {n}"
        authalic = f"asin({q} / {double(_authalic_q(90))})"
        series = " + ".join(
            f"{double(coefficient)} * sin({2 * order}D * {authalic})"
            for order, coefficient in enumerate(_AUTHALIC_SERIES, start=1)
        )
        lon = (
            f"({double(self.central_meridian)} + degrees(atan2({east}, {south}) / {n}))"
        )
        return wrap_longitude(lon), f"degrees({authalic} + {series})"


@dataclass(frozen=True)
class Lambert:
    """The Lambert conformal conic projection of WGS84 (Snyder, chapter 15), for writing layers.

    The false origin is in metres, and coordinates are in units of ``unit_m``.
    """

    first_parallel: float
    second_parallel: float
    origin_latitude: float
    central_meridian: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit_m: float = 1.0

    def project(self, lon: str, lat: str) -> tuple[str, str]:
        """Return the easting and northing in units of ``unit_m``."""
        parallels = self.first_parallel, self.second_parallel
        n, c, rho0 = lambert_cone(*parallels, self.origin_latitude)
        lat_rad = f"radians({lat})"
        e = double(_E)
        unit = double(self.unit_m)
        isometric = f"(asinh(tan({lat_rad})) - {e} * atanh({e} * sin({lat_rad})))"
        rho = f"{double(c)} * exp({double(-n)} * {isometric})"
        delta_lon = wrap_longitude(f"({lon} - {double(self.central_meridian)})")
        theta = f"{double(n)} * radians({delta_lon})"
        return (
            f"(({double(self.false_easting)} + {rho} * sin({theta})) / {unit})",
            f"(({double(self.false_northing + rho0)} - {rho} * cos({theta})) / {unit})",
        )

    @property
    def definition(self) -> str:
        """The CRS definition in WKT2 format."""
        degree = 'ANGLEUNIT["degree",0.0174532925199433]'
        metre = 'LENGTHUNIT["metre",1]'
        units = {
            "Latitude of 1st standard parallel": degree,
            "Latitude of 2nd standard parallel": degree,
            "Latitude of false origin": degree,
            "Longitude of false origin": degree,
            "Easting at false origin": metre,
            "Northing at false origin": metre,
        }
        params = (
            f'PARAMETER["{n}",{value},{units[n]}]'
            for n, value in zip(units, astuple(self))
        )
        unit_name = {1: "metre", 0.3048: "foot"}.get(self.unit_m, "grid unit")
        return (
            'PROJCRS["Lambert",BASEGEOGCRS["WGS 84",DATUM["World Geodetic System 1984",'
            f'ELLIPSOID["WGS 84",6378137,298.257223563,{metre}]],PRIMEM["Greenwich",0,{degree}],'
            'ID["EPSG",4326]],CONVERSION["Lambert",METHOD["Lambert Conic Conformal (2SP)"],'
            f'{",".join(params)}],CS[Cartesian,2],AXIS["easting (X)",east,ORDER[1]],'
            f'AXIS["northing (Y)",north,ORDER[2]],LENGTHUNIT["{unit_name}",{self.unit_m}]]'
        )


Crs = Geographic | WebMercator | Albers

DEFAULT_PLANAR_CRS = Albers()

# CRS lookups by the name used in change feeds, and by GeoPackage SRS id.
CRS_BY_NAME: dict[str, Crs] = {
    "EPSG:4326": Geographic(),
    "EPSG:3857": WebMercator(),
    "ALBERS": DEFAULT_PLANAR_CRS,
}
CRS_BY_SRS_ID: dict[int, Crs] = {
    -1: Geographic(),
    0: Geographic(),
    3857: WebMercator(),
    4326: Geographic(),
    100000: DEFAULT_PLANAR_CRS,
}
