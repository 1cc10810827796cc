"""Losslessly pack coordinates into half the bytes for shuffles and intermediate tables.

Street map coordinates have seven decimal places, so longitude and latitude fit into one long. As
doubles they compress poorly. Coordinates that would not round-trip exactly are stored unpacked.
"""

from pyspark.sql import DataFrame

from footreach.functions.sql import quoted

ENDPOINT_PATTERNS = ("{}1", "{}2")

_UNITS_PER_DEGREE = "1e7D"


def pack_positions(df: DataFrame, *patterns: str) -> DataFrame:
    """Pack ``lon`` and ``lat``, or the column pairs named by format patterns such as "{}1"."""
    for pattern in patterns or ("{}",):
        lon, lat, packed_col, fallback_col = map(
            pattern.format, ("lon", "lat", "_spot", "_odd_spot")
        )
        if {dtype for name, dtype in df.dtypes if name in (lon, lat)} != {"double"}:
            continue
        fixed_point = {
            axis: f"rint({axis} * {_UNITS_PER_DEGREE})" for axis in (lon, lat)
        }
        # Exclude zero because packing would lose the sign of -0.0.
        is_packable = " AND ".join(
            f"abs({axis}) <= 180D AND {axis} != 0D AND {scaled} / {_UNITS_PER_DEGREE} = {axis}"
            for axis, scaled in fixed_point.items()
        )
        packed_expr = f"shiftleft(bigint({fixed_point[lon]}), 32) | (bigint({fixed_point[lat]}) & {2**32 - 1}L)"
        df = df.selectExpr(
            f"if({is_packable}, {packed_expr}, NULL) AS {packed_col}",
            f"if({is_packable}, NULL, struct({lon} AS lon, {lat} AS lat)) AS {fallback_col}",
            *(quoted(name) for name in df.columns if name not in (lon, lat)),
        )
    return df


def unpack_positions(df: DataFrame, *patterns: str) -> DataFrame:
    """Reverse ``pack_positions``, appending the restored coordinates as the last columns."""
    for pattern in patterns or ("{}",):
        lon, lat, packed_col, fallback_col = map(
            pattern.format, ("lon", "lat", "_spot", "_odd_spot")
        )
        if packed_col not in df.columns:
            continue
        high_bits = f"shiftright({packed_col}, 32)"
        low_bits = f"shiftright(shiftleft({packed_col}, 32), 32)"
        df = df.selectExpr(
            *(
                quoted(name)
                for name in df.columns
                if name not in (packed_col, fallback_col)
            ),
            f"if({fallback_col} IS NULL, {high_bits} / {_UNITS_PER_DEGREE}, {fallback_col}.lon) AS {lon}",
            f"if({fallback_col} IS NULL, {low_bits} / {_UNITS_PER_DEGREE}, {fallback_col}.lat) AS {lat}",
        )
    return df
