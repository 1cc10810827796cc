"""Project points to UTM and Gauss-Kruger zones, and from a file's declared CRS back to WGS84.

Transforms are column expressions that need no shuffle, and each row may use a different CRS.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footreach.functions.crs import FLATTENING, SEMI_MAJOR_M
from footreach.functions.datums import DATUMS
from footreach.functions.ellipsoid import WGS84, Ellipsoid
from footreach.functions.geodesy import has_valid_coordinates, quantize, wrap_longitude
from footreach.functions.sql import double, literal, quoted
from footreach.kernels.wkt import CrsDefinition, parse_wkt_crs

_NUM_ZONES = 60
_ZONE_DEGREES = 6
_DECIMALS = 7
_GRID_TYPE = pa.struct(
    dict.fromkeys(CrsDefinition._fields, pa.float64())
    | {"method": pa.string(), "shift": pa.list_(pa.float64()), "datum": pa.int64()}
)
_XYZ = ("_x", "_y", "_z")


@dataclass(frozen=True)
class ZoneGrid:
    """A Transverse Mercator grid of 60 six-degree zones, numbered east from meridian ``start``.

    ``to_wgs84`` is the geocentric translation from the datum to WGS84, in metres. ``zone_easting``
    is multiplied by the zone number and added to the false easting. In files, zone z has the SRS id
    ``srs_base + z``, plus 100 in the southern hemisphere if the grid has a false northing there.
    If ``base_code`` is set, the WKT references that geographic CRS and omits the datum shift.
    """

    name: str
    datum: str
    srs_base: int
    start: int
    scale: float
    axis: float = SEMI_MAJOR_M
    flattening: float = FLATTENING
    to_wgs84: tuple[float, float, float] = (0, 0, 0)
    zone_easting: float = 0
    southern_northing: float = 0
    base_code: int | None = None

    @property
    def srs_ids(self) -> list[int]:
        bases = [self.srs_base, *[self.srs_base + 100] * bool(self.southern_northing)]
        return [base + zone for base in bases for zone in range(1, _NUM_ZONES + 1)]

    def definition(self, srs_id: int) -> str:
        """Return the WKT definition of the zone with the given SRS id."""
        is_south, zone = divmod(srs_id - self.srs_base, 100)
        parameters = {
            "latitude_of_origin": 0,
            "central_meridian": (self.start + _ZONE_DEGREES * (zone - 0.5) + 180) % 360
            - 180,
            "scale_factor": self.scale,
            "false_easting": 500_000 + zone * self.zone_easting,
            "false_northing": is_south * self.southern_northing,
        }
        datum_shift = (
            ""
            if self.base_code
            else f",TOWGS84[{','.join(map(str, self.to_wgs84))},0,0,0,0]"
        )
        authority = f',AUTHORITY["EPSG","{self.base_code}"]' if self.base_code else ""
        return (
            f'PROJCS["{self.datum} / {self.name} zone {zone}",GEOGCS["{self.datum}",'
            f'DATUM["{self.datum}",SPHEROID["{self.datum}",{self.axis},{1 / self.flattening:.12g}]'
            f'{datum_shift}],PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]{authority}],'
            'PROJECTION["Transverse_Mercator"],'
            + "".join(
                f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
            )
            + 'UNIT["metre",1]]'
        )


UTM = ZoneGrid(
    "utm", "WGS_1984", 32_600, start=-180, scale=0.9996, southern_northing=1e7
)
GAUSS_KRUGER = ZoneGrid(
    "gk",
    "Pulkovo_1942",
    200_000,
    start=0,
    scale=1.0,
    axis=6378245.0,
    flattening=1 / 298.3,
    to_wgs84=(28, -130, -95),
    zone_easting=1e6,
)


def to_zones(points: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Project ``lon`` and ``lat`` to ``grid``, adding ``zone``, ``srs_id``, ``x`` and ``y``.

    Points on a zone boundary are assigned to the eastern zone. All four columns are null for
    invalid coordinates and for points outside the grid's range of 80 degrees south to 84 north.
    """
    ellipsoid = Ellipsoid(double(grid.axis), double(grid.flattening))
    zone_index = (
        f"floor(floor(lon) / {_ZONE_DEGREES}) - {literal(grid.start // _ZONE_DEGREES)}"
    )
    in_bounds = f"{has_valid_coordinates()} AND lat >= -80 AND lat <= 84"
    df = points.selectExpr(
        "*", f"if({in_bounds}, int(pmod({zone_index}, {_NUM_ZONES})) + 1, NULL) AS zone"
    )

    wgs84_xyz = WGS84.geocentric("radians(lon)", "radians(lat)")
    datum_xyz = (
        f"{coord} - {double(shift)}"
        for coord, shift in zip(wgs84_xyz, grid.to_wgs84, strict=True)
    )
    df = _with_columns(df, _XYZ, datum_xyz)
    df = _with_columns(df, ("_lon", "_lat"), ellipsoid.geodetic(*_XYZ))
    delta_lon = f"_lon - radians({grid.start} + {_ZONE_DEGREES} * (zone - 0.5D))"
    df = _with_columns(
        df, ("_turn", "_tangent"), (delta_lon, ellipsoid.conformal_tangent("_lat"))
    )
    spherical_coords = (
        "atan2(_tangent, cos(_turn))",
        "atanh(sin(_turn) / hypot(1D, _tangent))",
    )
    df = _with_columns(df, ("_north", "_east"), spherical_coords)

    north, east = ellipsoid.to_map("_north", "_east")
    radius = f"{double(grid.scale)} * {ellipsoid.rectifying_radius}"
    is_south = "int(lat < 0)" if grid.southern_northing else "0"
    return df.selectExpr(
        *map(quoted, points.columns),
        "zone",
        f"{grid.srs_base} + zone + 100 * {is_south} AS srs_id",
        f"5e5D + zone * {double(grid.zone_easting)} + {radius} * {east} AS x",
        f"{is_south} * {double(grid.southern_northing)} + {radius} * {north} AS y",
    )


def with_grid(definitions: DataFrame) -> DataFrame:
    """Parse the WKT in ``definition`` into a ``grid`` column for ``unproject_to_wgs84``.

    Supports Transverse Mercator, Lambert conformal conic, Albers, Web Mercator and geographic
    coordinates, in any unit. The datum shift to WGS84 comes from the WKT, falling back to
    ``DATUMS``. ``grid`` is null for any other CRS. It is also null for an unknown datum on a
    non-WGS84 ellipsoid, since the coordinates would be off by hundreds of metres.
    """

    @F.arrow_udf(from_arrow_type(_GRID_TYPE))
    def parse_crs_udf(wkt_strings: pa.Array) -> pa.Array:
        return pa.array(
            [parse_wkt_crs(wkt or "") for wkt in wkt_strings.to_pylist()], _GRID_TYPE
        )

    shifts = [
        [*map(float, datum.to_wgs84), *[0.0] * 7][:7] for datum in DATUMS.values()
    ]
    datum_lookup = pa.table({"_datum": list(DATUMS), "_implied": shifts})
    datum_lookup = definitions.sparkSession.createDataFrame(datum_lookup)
    zero_shift = "array_repeat(0D, 7)"
    default_shift = f"if(_text.axis = {double(SEMI_MAJOR_M)} AND _text.flattening > 0, {zero_shift}, NULL)"
    is_wgs84 = f"""_text.method = 'geographic' AND _shift <=> {default_shift} AND _text.meridian = 0
        AND abs(degrees(_text.unit) - 1) < 1e-9D AS is_wgs84"""
    fields = [
        f"_text.{name}"
        for name in CrsDefinition._fields
        if name not in ("shift", "datum")
    ]
    return (
        definitions.withColumn("_text", parse_crs_udf("definition"))
        .join(F.broadcast(datum_lookup), F.expr("_text.datum = _datum"), "left")
        .selectExpr("*", f"coalesce(_text.shift, _implied, {default_shift}) AS _shift")
        .selectExpr(
            *map(quoted, definitions.columns),
            f"if(_shift IS NULL, NULL, struct({', '.join(fields)}, _shift shift, {is_wgs84})) grid",
        )
    )


def unproject_to_wgs84(points: DataFrame) -> DataFrame:
    """Convert ``x`` and ``y`` to WGS84 degrees for rows that have a non-WGS84 ``grid``.

    Converted values are rounded to seven decimal places, about one centimetre.
    """
    ellipsoid = Ellipsoid("grid.axis", "grid.flattening")
    df = _invert_projection(points, ellipsoid)

    # Inputs are 2D, so derive the source-datum height by assuming the point lies on WGS84.
    df = _with_columns(
        _with_columns(df, _XYZ, ellipsoid.geocentric("_lon", "_lat")),
        _XYZ,
        _helmert_transform_exprs(),
    )
    df = _with_columns(df, ["_height"], [f"-{WGS84.rough_height(*_XYZ)}"])
    df = _with_columns(
        _with_columns(df, _XYZ, ellipsoid.geocentric("_lon", "_lat", "_height")),
        _XYZ,
        _helmert_transform_exprs(),
    )
    df = _with_columns(
        df, ("_lon", "_lat"), (f"degrees({angle})" for angle in WGS84.geodetic(*_XYZ))
    )
    lon = wrap_longitude(quantize("_lon", _DECIMALS))
    lat = quantize("_lat", _DECIMALS)
    needs_transform = "NOT grid.is_wgs84"
    df = _with_columns(
        df,
        "xy",
        (f"if({needs_transform}, {lon}, x)", f"if({needs_transform}, {lat}, y)"),
    )
    return df.select(*map(quoted, points.columns))


def _invert_projection(points: DataFrame, ellipsoid: Ellipsoid) -> DataFrame:
    """Apply each row's inverse projection, adding ``_lon`` and ``_lat`` in radians."""

    def case_by_method(**exprs: str) -> str:
        cases = (
            f"WHEN {literal(method)} THEN {expr}" for method, expr in exprs.items()
        )
        return f"CASE grid.method {' '.join(cases)} END"

    offsets = "x * grid.unit - grid.easting", "y * grid.unit - grid.northing"
    origin_lat = f"atan({ellipsoid.conformal_tangent('grid.origin')})"
    constants = origin_lat, f"grid.scale * {ellipsoid.rectifying_radius}"
    df = _with_columns(
        points, ("_dx", "_dy", "_origin", "_radius"), (*offsets, *constants)
    )
    north = f"_dy / _radius + {ellipsoid.to_map('_origin', '0D')[0]}"
    albers_q = (
        "(grid.c - pow(hypot(_dx, _dy) * grid.n / grid.axis / grid.scale, 2)) / grid.n"
    )
    df = _with_columns(
        df, ("_north", "_east", "_q"), (north, "_dx / _radius", albers_q)
    )
    df = _with_columns(df, ("_north", "_east"), ellipsoid.from_map("_north", "_east"))

    conic_delta_lon = "atan2(signum(grid.n) * _dx, -signum(grid.n) * _dy) / grid.n"
    delta_lon = case_by_method(
        mercator="atan2(sinh(_east), cos(_north))",
        lambert=conic_delta_lon,
        albers=conic_delta_lon,
        web="_dx / grid.axis",
        geographic="_dx",
    )
    spherical_lat = case_by_method(
        mercator="asin(sin(_north) / cosh(_east))",
        lambert="atan(sinh(-ln(greatest(hypot(_dx, _dy) / abs(grid.c), 1e-300D)) / grid.n))",
        albers=ellipsoid.authalic_latitude("_q"),
        web="atan(sinh(_dy / grid.axis))",
        geographic="if(abs(degrees(_dy)) < 90.0000001D, _dy, NULL)",
    )
    df = _with_columns(
        df, ("_lon", "_lat"), (f"grid.meridian + {delta_lon}", spherical_lat)
    )
    geodetic_lat = f"""CASE
        WHEN grid.method IN ('mercator', 'lambert') THEN {ellipsoid.geodetic_latitude("_lat")}
        WHEN grid.method = 'albers' THEN {ellipsoid.from_authalic("_lat")} ELSE _lat END"""
    return _with_columns(df, ["_lat"], [geodetic_lat])


def _helmert_transform_exprs() -> list[str]:
    """Return SQL expressions for the seven-parameter Helmert transform in ``grid.shift``.

    Translation is in metres, rotation in arcseconds and scale in parts per million.
    """
    rotations = [f"radians(grid.shift[{3 + axis}] / 3600D)" for axis in range(3)]
    return [
        f"""grid.shift[{axis}] + (1D + grid.shift[6] / 1e6D) * ({_XYZ[axis]}
            + {rotations[axis - 2]} * {_XYZ[axis - 1]} - {rotations[axis - 1]} * {_XYZ[axis - 2]})"""
        for axis in range(3)
    ]


def _with_columns(
    df: DataFrame, names: Iterable[str], exprs: Iterable[str]
) -> DataFrame:
    """Set several columns at once, so later steps can reference them instead of inlining SQL."""
    return df.withColumns(dict(zip(names, map(F.expr, exprs), strict=True)))
