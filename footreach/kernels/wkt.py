"""Parse coordinate reference system (CRS) parameters from well-known text (WKT1 or WKT2)."""

import math
import re
from typing import NamedTuple

from footreach.functions.crs import albers_cone, lambert_cone
from footreach.functions.datums import DATUMS

_TOKEN = re.compile(r'"((?:[^"]|"")*)"|([A-Za-z]\w*)\s*[\[(]|([\])])|([^\s,"\[\]()]+)')

# Keywords cover both WKT versions. Aliases are normalized to lowercase letters and digits.
_GEOGRAPHIC_KEYWORDS = "GEOGCS GEOGCRS GEODCRS BASEGEOGCRS BASEGEODCRS".split()
_PROJECTED_KEYWORDS = "PROJCS PROJCRS".split()
_UNIT_KEYWORDS = "UNIT LENGTHUNIT ANGLEUNIT SCALEUNIT".split()
_METHOD_ALIASES = {
    "mercator": "transversemercator gausskruger",
    "lambert": """lambertconformalconic lambertconformalconic1sp lambertconformalconic2sp
        lambertconicconformal1sp lambertconicconformal2sp""",
    "albers": "albers albersconicequalarea albersequalarea",
    "web": "popularvisualisationpseudomercator mercatorauxiliarysphere",
}
_PARAMETER_ALIASES = {
    "meridian": """centralmeridian longitudeofcenter longitudeoforigin longitudeofnaturalorigin
        longitudeoffalseorigin""",
    "origin": "latitudeofcenter latitudeoforigin latitudeofnaturalorigin latitudeoffalseorigin",
    "first": "standardparallel1 latitudeof1ststandardparallel",
    "second": "standardparallel2 latitudeof2ndstandardparallel",
    "scale": "scalefactor scalefactoratnaturalorigin",
    "easting": "falseeasting eastingatfalseorigin",
    "northing": "falsenorthing northingatfalseorigin",
}


class CrsDefinition(NamedTuple):
    """CRS parameters in radians and metres; ``unit`` converts x and y to those units.

    ``shift`` holds the TOWGS84 datum shift declared in the WKT, and ``datum`` is the EPSG code of
    the geographic CRS. Conic projections have the constants ``n`` and ``c``, with the cone's apex
    at ``northing``.
    """

    method: str
    axis: float
    flattening: float
    shift: list[float] | None
    datum: int | None
    unit: float
    meridian: float
    origin: float = 0.0
    scale: float = 1.0
    easting: float = 0.0
    northing: float = 0.0
    n: float = 1.0
    c: float = 1.0


class _Node(NamedTuple):
    keyword: str
    items: list

    def all(self, *keywords: str) -> list["_Node"]:
        return [
            item
            for item in self.items
            if isinstance(item, _Node) and item.keyword in keywords
        ]

    def one(self, *keywords: str) -> "_Node":
        return self.all(*keywords)[0]

    @property
    def name(self) -> str:
        return re.sub(r"[^a-z0-9]", "", self.items[0].removeprefix("D_").lower())

    def unit(self, default: float) -> float:
        return next(
            (float(unit.items[1]) for unit in self.all(*_UNIT_KEYWORDS)), default
        )

    def measure(self, default_unit: float) -> float:
        return float(self.items[1]) * self.unit(default_unit)


def parse_wkt_crs(wkt: str) -> CrsDefinition | None:
    """Parse a WKT string, returning None if it is malformed or the CRS is unsupported."""
    try:
        root = _parse_wkt_tree(wkt)
        root = next(iter(root.all("COMPD_CS", "COMPOUNDCRS")), root).one(
            *_GEOGRAPHIC_KEYWORDS, *_PROJECTED_KEYWORDS
        )
        crs = (
            _parse_geographic_crs(root)
            if root.keyword in _GEOGRAPHIC_KEYWORDS
            else _parse_projected_crs(root)
        )
    except (ValueError, LookupError, TypeError, AttributeError, ArithmeticError):
        return None
    float_values = [
        value for value in (*crs, *(crs.shift or ())) if isinstance(value, float)
    ]
    is_valid = min(crs.axis, crs.unit, crs.scale) > 0 and 0 <= crs.flattening < 0.1
    return crs if is_valid and crs.c and all(map(math.isfinite, float_values)) else None


def _parse_wkt_tree(wkt: str) -> _Node:
    stack = [_Node("", [])]
    for quoted, keyword, closing_bracket, unquoted in _TOKEN.findall(wkt):
        if keyword:
            stack.append(_Node(keyword.upper(), []))
        else:
            item = stack.pop() if closing_bracket else unquoted or quoted
            stack[-1].items.append(item)
    (root,) = stack
    return root


def _parse_geographic_crs(crs_node: _Node) -> CrsDefinition:
    datum = crs_node.one("DATUM", "GEODETICDATUM", "ENSEMBLE")
    ellipsoid = datum.one("SPHEROID", "ELLIPSOID")
    unit = _parse_axis_unit(crs_node, math.radians(1))
    inverse_flattening = float(ellipsoid.items[2])
    shifts = (
        [*map(float, shift.items), *[0.0] * 7][:7] for shift in datum.all("TOWGS84")
    )
    epsg_codes = [
        int(authority.items[1])
        for authority in crs_node.all("AUTHORITY", "ID")
        if authority.name == "epsg"
    ]
    epsg_codes += [
        code
        for code, known_datum in DATUMS.items()
        if datum.name in known_datum.names.split()
    ]
    # WKT1 gives the prime meridian in degrees, regardless of the angular unit.
    prime_meridian_unit = math.radians(1) if crs_node.keyword == "GEOGCS" else unit
    return CrsDefinition(
        "geographic",
        ellipsoid.measure(1.0),
        1 / inverse_flattening if inverse_flattening else 0.0,
        next(shifts, None),
        next((code for code in epsg_codes if code in DATUMS), None),
        unit,
        sum(
            (
                meridian.measure(prime_meridian_unit)
                for meridian in crs_node.all("PRIMEM")
            ),
            0.0,
        ),
    )


def _parse_projected_crs(crs_node: _Node) -> CrsDefinition:
    base_crs = _parse_geographic_crs(crs_node.one(*_GEOGRAPHIC_KEYWORDS))
    unit = _parse_axis_unit(crs_node, 1.0)
    conversion = next(iter(crs_node.all("CONVERSION")), crs_node)
    method_name = conversion.one("PROJECTION", "METHOD").name
    (method,) = (
        method
        for method, aliases in _METHOD_ALIASES.items()
        if method_name in aliases.split()
    )

    def get_parameter(key: str, default_unit: float, default: float) -> float:
        aliases = _PARAMETER_ALIASES[key].split()
        matches = (node for node in conversion.all("PARAMETER") if node.name in aliases)
        return next((node.measure(default_unit) for node in matches), default)

    crs = base_crs._replace(
        method=method,
        unit=unit,
        meridian=base_crs.meridian + get_parameter("meridian", base_crs.unit, 0.0),
        origin=get_parameter("origin", base_crs.unit, 0.0),
        scale=get_parameter("scale", 1.0, 1.0),
        easting=get_parameter("easting", unit, 0.0),
        northing=get_parameter("northing", unit, 0.0),
    )
    if method not in ("lambert", "albers"):
        return crs
    first_parallel = get_parameter("first", base_crs.unit, crs.origin)
    latitudes = map(
        math.degrees,
        (
            first_parallel,
            get_parameter("second", base_crs.unit, first_parallel),
            crs.origin,
        ),
    )
    cone_fn = lambert_cone if method == "lambert" else albers_cone
    n, c, apex_offset = cone_fn(*latitudes, crs.axis * crs.scale, crs.flattening)
    return crs._replace(n=n, c=c, northing=crs.northing + apex_offset)


def _parse_axis_unit(crs_node: _Node, default: float) -> float:
    """Return the axis unit's conversion factor, rejecting axes that point west or south.

    Axis order is ignored because layer files store east before north regardless of the WKT.
    """
    axes = crs_node.all("AXIS")
    if any(axis.items[1].lower() in ("west", "south") for axis in axes):
        raise ValueError("an axis points west or south")
    return crs_node.unit(axes[0].unit(default) if axes else default)
