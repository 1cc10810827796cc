"""Spherical geometry: point rotation, and candidate pairs and snapping by great-circle distance."""

import math
from functools import cached_property

import numpy as np

from tests.brute_force.geometry import placed
from tests.brute_force.streets import Streets

EARTH_RADIUS_M = 6371008.8


def vector(lon, lat):
    lon, lat = math.radians(lon), math.radians(lat)
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def central_angle(u, v):
    cross_norm = np.linalg.norm(np.cross(u, v - u), axis=-1)
    return np.arctan2(cross_norm, (u * v).sum(axis=-1))


def rotate_rows(rows, meridian, degrees):
    """Rotate the rows so ``meridian`` lies at longitude 0, then northwards along it by ``degrees``."""
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))

    def rotate_row(row):
        rotation = [[cos, 0, -sin], [0, 1, 0], [sin, 0, cos]]
        x, y, z = rotation @ vector(row["lon"] - meridian, row["lat"])
        lon = math.atan2(y, x)
        lat = math.atan2(z, math.hypot(x, y))
        return row | {"lon": math.degrees(lon), "lat": math.degrees(lat)}

    return [rotate_row(row) if placed(row) else row for row in rows]


def pairs(stops, houses, radius=500):
    houses = list(filter(placed, houses))
    house_vectors = np.array(
        [vector(house["lon"], house["lat"]) for house in houses]
    ).reshape(-1, 3)
    matches = []
    for stop in filter(placed, stops):
        distances = EARTH_RADIUS_M * central_angle(
            house_vectors, vector(stop["lon"], stop["lat"])
        )
        matches += [
            (stop, houses[index]) for index in np.flatnonzero(distances <= radius)
        ]
    return matches


class ArcStreets(Streets):
    @cached_property
    def _arcs(self):
        keys, lon_lat, _ = self._start_segments
        return keys, *(
            np.array([vector(p.real, p.imag) for p in endpoints])
            for endpoints in lon_lat
        )

    def _snap(self, lon, lat):
        """Snap to the nearest arc, using its closer endpoint if the projection falls outside it."""
        keys, a, b = self._arcs
        lon, lat = (
            math.copysign(math.floor(abs(v) * 1e5 + 0.5) / 1e5, v) for v in (lon, lat)
        )
        point = vector(lon, lat)
        with np.errstate(invalid="ignore", divide="ignore"):
            normal = np.cross(a, b - a)
            normal /= np.linalg.norm(normal, axis=1, keepdims=True)
            projected = (
                point - ((point - a) * normal).sum(axis=1, keepdims=True) * normal
            )
            orientations = [
                (np.cross(u, v - u) * normal).sum(axis=1)
                for u, v in ((a, projected), (projected, b))
            ]
            is_on_arc = np.minimum(*orientations) > 0
            to_a = central_angle(a, point)
            to_b = central_angle(b, point)
            fraction = np.where(
                is_on_arc,
                central_angle(a, projected) / central_angle(a, b),
                to_b < to_a,
            )
        distances = np.where(
            is_on_arc, central_angle(projected, point), np.minimum(to_a, to_b)
        )
        distances = np.floor(1000 * EARTH_RADIUS_M * distances + 0.5)
        nearest = distances.argmin()
        return *keys[nearest], float(fraction[nearest]), int(distances[nearest])
