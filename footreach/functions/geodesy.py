"""Formulas on WGS84 coordinates. Lengths are integer millimetres unless stated otherwise."""

import math

from footreach.functions.sql import double, round_half_up

EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def has_valid_coordinates(lon: str = "lon", lat: str = "lat") -> str:
    """Check that both coordinates are in range and neither null nor NaN."""
    return f"coalesce(abs({lon}) <= 180D AND abs({lat}) <= 90D, false)"


def wrap_longitude(lon: str) -> str:
    """Normalize a longitude to [-180, 180). Values already in range are returned unchanged."""
    return (
        f"if({lon} >= -180D AND {lon} < 180D, {lon}, pmod({lon} + 180D, 360D) - 180D)"
    )


def quantize(degrees: str, digits: int = 5) -> str:
    """Round a coordinate half away from zero, by default to the precision used for routing."""
    scale = double(10**digits)
    return (
        f"(signum({degrees}) * {round_half_up(f'abs({degrees}) * {scale}')} / {scale})"
    )


def haversine_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the great-circle distance in metres."""
    half_chord_squared = (
        f"pow(sin(radians({lat2} - {lat1}) / 2D), 2D) + cos(radians({lat1}))"
        f" * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2D), 2D)"
    )
    return (
        f"({double(2 * EARTH_RADIUS_M)} * asin(sqrt(least({half_chord_squared}, 1D))))"
    )


def haversine_mm(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the great-circle distance in integer millimetres."""
    return round_half_up(f"{haversine_m(lon1, lat1, lon2, lat2)} * 1000D")


def metres(millimetres: str) -> str:
    """Convert millimetres to metres, preserving nulls."""
    return f"(({millimetres}) / 1000D)"


def mm_to_metres_or_infinity(millimetres: str) -> str:
    """Convert millimetres to metres, mapping null (unreachable) to +Infinity."""
    return f"coalesce({metres(millimetres)}, double('inf'))"
