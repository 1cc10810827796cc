"""Map projections, distances and point-in-polygon tests."""

import cmath
import json
import math

import numpy as np

SEMI_MAJOR_AXIS_M = 6378137.0
E2 = (2 - 1 / 298.257223563) / 298.257223563
CONE = 0.8434256089126365
C = 1.704652475725263
RHO0 = 9873360.329115102


def placed(point):
    lon, lat = point["lon"], point["lat"]
    return lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90


def cone_radius(lat):
    sin_lat = math.sin(math.radians(lat))
    e = math.sqrt(E2)
    q = (1 - E2) * (
        sin_lat / (1 - E2 * sin_lat**2)
        - math.log((1 - e * sin_lat) / (1 + e * sin_lat)) / (2 * e)
    )
    return SEMI_MAJOR_AXIS_M * math.sqrt(C - CONE * q) / CONE


def albers(lon, lat):
    """Project a point to Albers coordinates, returned as the complex number ``x + iy``."""
    theta = CONE * math.radians((lon - 105 + 180) % 360 - 180)
    rho = cone_radius(lat)
    return complex(18_500_000 + rho * math.sin(theta), RHO0 - rho * math.cos(theta))


def to_wgs84(x, y, crs):
    """Convert a point to WGS 84 as (status, lon, lat). The Albers latitude is found by bisection."""
    if crs not in (None, "EPSG:4326", "EPSG:3857", "ALBERS"):
        return "bad_crs", None, None
    if x is None or y is None or not math.isfinite(x + y):
        return "unplaced", None, None
    lon, lat = x, y
    if crs == "EPSG:3857":
        lon = (math.degrees(x / SEMI_MAJOR_AXIS_M) + 180) % 360 - 180
        lat = (
            math.degrees(2 * math.atan(math.exp(min(y / SEMI_MAJOR_AXIS_M, 700)))) - 90
        )
    if crs == "ALBERS":
        east = x - 18_500_000
        south = RHO0 - y
        low = -90.0
        high = 90.0
        if not cone_radius(high) <= math.hypot(east, south) <= cone_radius(low):
            return "unplaced", None, None
        for _ in range(60):
            lat = (low + high) / 2
            low, high = (
                (lat, high)
                if cone_radius(lat) > math.hypot(east, south)
                else (low, lat)
            )
        lon = (105 + math.degrees(math.atan2(east, south) / CONE) + 180) % 360 - 180
    return (
        ("ok", lon, lat)
        if placed({"lon": lon, "lat": lat})
        else ("unplaced", None, None)
    )


def haversine_mm(lon1, lat1, lon2, lat2):
    cos_product = np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    a = (
        np.sin(np.radians(lat2 - lat1) / 2) ** 2
        + cos_product * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    )
    return np.floor(2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(a, 1))) * 1000 + 0.5)


def corners(radius, n_sides):
    return radius * np.exp(2j * np.pi * np.arange(n_sides) / n_sides)


def in_polygon_buffer(offsets, radius, n_sides):
    """Return a mask of the offsets inside, or on the boundary of, a buffer around the origin."""
    ring = corners(radius, n_sides)
    cross = (
        (np.roll(ring, -1) - ring).conjugate() * (np.asarray(offsets)[..., None] - ring)
    ).imag
    return (cross >= 0).all(axis=-1)


def distance_to_buffer(offsets, radius, n_sides):
    ring = corners(radius, n_sides)
    edges = np.roll(ring, -1) - ring
    relative = np.asarray(offsets)[..., None] - ring
    distances = np.abs(relative - np.clip((relative / edges).real, 0, 1) * edges).min(
        axis=-1
    )
    return np.where(in_polygon_buffer(offsets, radius, n_sides), 0, distances)


def area_polygons(geojson):
    """Parse an area's GeoJSON into a list of polygons, or return None if it is invalid."""
    try:
        shape = json.loads(geojson)
        if shape["type"] == "FeatureCollection":
            shape = shape["features"][0]["geometry"]
        elif shape["type"] == "Feature":
            shape = shape["geometry"]
        polygons = {
            "Polygon": [shape["coordinates"]],
            "MultiPolygon": shape["coordinates"],
        }
        polygons = [
            [[(p[0], p[1]) for p in ring] for ring in polygon]
            for polygon in polygons[shape["type"]]
        ]
    except (TypeError, ValueError, LookupError):
        return None
    rings = [ring for polygon in polygons for ring in polygon]
    all_numeric = all(
        type(value) in (int, float) for ring in rings for p in ring for value in p
    )
    all_closed = all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
    return polygons if rings and all_numeric and all_closed else None


def points_in_rings(rings, lons, lats):
    """Return a mask of the points that lie on a ring or inside the rings by the even-odd rule."""
    inside = np.zeros(len(lons), dtype=bool)
    on_ring = np.zeros(len(lons), dtype=bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            in_bbox = ((lons - x1) * (lons - x2) <= 0) & (
                (lats - y1) * (lats - y2) <= 0
            )
            on_ring |= in_bbox & ((x2 - x1) * (lats - y1) == (y2 - y1) * (lons - x1))
            if y1 != y2:
                crossing_lon = x1 + (lats - y1) * (x2 - x1) / (y2 - y1)
                inside ^= ((y1 > lats) != (y2 > lats)) & (lons < crossing_lon)
    return inside | on_ring


def groups(vertices, edges):
    """Map each vertex of an undirected graph to the smallest vertex in its connected component."""
    neighbours = {vertex: [] for vertex in vertices}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    labels = {}
    for root in sorted(neighbours):
        if root not in labels:
            labels |= dict.fromkeys(closure([root], neighbours.get), root)
    return labels


def closure(sources, get_successors):
    visited, stack = set(sources), list(sources)
    while stack:
        unvisited = set(get_successors(stack.pop())) - visited
        visited |= unvisited
        stack.extend(unvisited)
    return visited


def project_to_zone(lon, lat, grid):
    """Return (zone, easting, northing) using the power series in Snyder's manual, accurate to 1 mm."""
    start_lon, semi_major, flattening, scale, datum_shift = {
        "utm": (-180, SEMI_MAJOR_AXIS_M, 1 / 298.257223563, 0.9996, (0, 0, 0)),
        "gk": (0, 6378245, 1 / 298.3, 1, (-28, 130, 95)),
    }[grid]
    zone = int((lon - start_lon) // 6 % 60) + 1
    false_easting = 500_000 + (1e6 * zone if grid == "gk" else 0)
    false_northing = 1e7 if grid == "utm" and lat < 0 else 0

    lon = math.radians(lon)
    lat = math.radians(lat)
    e2 = (2 - 1 / 298.257223563) / 298.257223563
    normal_radius = SEMI_MAJOR_AXIS_M / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    ecef_xy = cmath.rect(normal_radius * math.cos(lat), lon) + complex(*datum_shift[:2])
    ecef_z = normal_radius * (1 - e2) * math.sin(lat) + datum_shift[2]
    e2 = flattening * (2 - flattening)
    for _ in range(10):
        normal_radius = semi_major / math.sqrt(1 - e2 * math.sin(lat) ** 2)
        lat = math.atan2(ecef_z + e2 * normal_radius * math.sin(lat), abs(ecef_xy))

    abscissas, weights = np.polynomial.legendre.leggauss(20)
    radii = (
        semi_major
        * (1 - e2)
        * (1 - e2 * np.sin(lat * (abscissas + 1) / 2) ** 2) ** -1.5
    )
    meridian_arc = lat / 2 * weights @ radii
    a = cmath.phase(
        ecef_xy / cmath.rect(1, math.radians(start_lon + 6 * zone - 3))
    ) * math.cos(lat)
    t, e_prime2 = math.tan(lat) ** 2, e2 / (1 - e2)
    c = e_prime2 * math.cos(lat) ** 2
    east_series = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * e_prime2) * a**5 / 120
    )
    north_series = a**2 / 2 + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
    north_series += (61 - 58 * t + t * t + 600 * c - 330 * e_prime2) * a**6 / 720
    northing = meridian_arc + normal_radius * math.tan(lat) * north_series
    return (
        zone,
        false_easting + scale * normal_radius * east_series,
        false_northing + scale * northing,
    )
