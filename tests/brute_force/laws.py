"""What must hold for the queries whose result is not unique. A check is named after its query."""

import math
import re
import statistics
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import geometry, streets
from tests.brute_force.expected import (
    counts,
    features,
    normalise_transit_mode,
    node_costs,
)
from tests.brute_force.world import group_by, project_valid_points

PROPERTY_CHECKS = {}

# Models are held to their quality only where there are enough rows to learn from.
MIN_SAMPLE_SIZE = 500
OUTLINE_SCHEMA = "n_holes bigint, area_m2 double, perimeter_m double, wkt string"


def register_property_check(schema):
    """Register a function of a ``World`` and the result rows as the check of its query."""

    def register(check):
        PROPERTY_CHECKS[check.__name__] = schema, check
        return check

    return register


def parse_outline_rings(row):
    """The rings in an outline's text, which must be closed and agree with its figures."""
    texts = re.findall(r"\(([^()]+)\)", row["wkt"])
    rings = [
        np.array([complex(*map(float, p.split())) for p in t.split(",")]) for t in texts
    ]
    areas = [
        ((r[:-1] - r[0]).conjugate() * (r[1:] - r[0])).imag.sum() / 2 for r in rings
    ]
    assert all(ring[0] == ring[-1] for ring in rings)
    assert row["area_m2"] == pytest.approx(sum(areas))
    assert row["perimeter_m"] == pytest.approx(
        sum(np.abs(np.diff(ring)).sum() for ring in rings)
    )
    assert row["n_holes"] == sum(area <= -1 for area in areas)
    return rings


def covers(rings, points):
    pairs = [list(zip(ring.real, ring.imag)) for ring in rings]
    return geometry.points_in_rings(pairs, np.real(points), np.imag(points))


def union_figures(centres, radius, sides):
    """Area and perimeter of a union of buffers, from the sides cut at all their crossings."""
    centres = np.unique(centres) - centres[0]
    ring = geometry.corners(radius, sides)
    area = 0.0
    perimeter = 0.0
    for centre in centres:
        others = centres[(centres != centre) & (np.abs(centres - centre) <= 2 * radius)]
        origins = (others[:, None] + ring).ravel()
        steps = np.tile(np.roll(ring, -1) - ring, len(others))
        for start, step in zip(centre + ring, np.roll(ring, -1) - ring):
            turn = (step.conjugate() * steps).imag
            crosses = abs(turn) > 1e-6
            cuts = ((origins - start).conjugate() * steps).imag[crosses] / turn[crosses]
            points = start + step * np.unique(np.clip([0, 1, *cuts], 0, 1))
            middles = (points[:-1] + points[1:]) / 2
            free = ~geometry.in_polygon_buffer(
                middles[:, None] - others, radius, sides
            ).any(axis=1)
            area += (points[:-1].conjugate() * points[1:]).imag[free].sum() / 2
            perimeter += np.abs(np.diff(points))[free].sum()
    return area, perimeter


@register_property_check(f"cluster_id bigint, n_stops bigint, {OUTLINE_SCHEMA}")
def dissolve_stop_buffers(w, rows):
    assert sorted(row["cluster_id"] for row in rows) == sorted(w.clusters)
    for row in rows:
        centres = np.array([stop["at"] for stop in w.clusters[row["cluster_id"]]])
        assert (
            row["n_stops"]
            == covers(parse_outline_rings(row), centres).sum()
            == len(centres)
        )
        assert (row["area_m2"], row["perimeter_m"]) == pytest.approx(
            union_figures(centres, 500 / 3, 16)
        )


@register_property_check(f"stop_id bigint, minutes int, {OUTLINE_SCHEMA}")
def walkshed_outlines(w, rows):
    outlines = {(row["stop_id"], row["minutes"]): row for row in rows}
    stops = [
        stop
        for stop in project_valid_points(w.stops)
        if w.streets.snap(stop["lon"], stop["lat"])
    ]
    assert len(rows) == 2 * len(stops)
    for stop in stops:
        inner, outer = (outlines[stop["stop_id"], minutes] for minutes in (3, 6))
        assert 0 < inner["area_m2"] <= outer["area_m2"] < 3e6
        for row in (inner, outer):
            nodes = [
                n
                for n, cost in node_costs(w, stop).items()
                if cost[0] <= 60_000 * row["minutes"]
            ]
            spots = np.array(
                [geometry.albers(*w.streets.degrees(node)) for node in nodes]
            )
            assert covers(parse_outline_rings(row), spots).all()


@register_property_check(
    "house_id bigint, stop_id bigint, distance double, weight_ms bigint, node_path string"
)
def route_paths(w, rows):
    assert sorted(row["house_id"] for row in rows) == sorted(w.rankings)
    for row in rows:
        millimetres, stop_id, stop, house = w.rankings[row["house_id"]][0]
        best = w.streets.walk(stop, house)[:2]
        assert (row["stop_id"], row["distance"]) == (stop_id, millimetres / 1000)
        assert row["weight_ms"] == best[0]
        path = [int(node) for node in row["node_path"].split(",") if node]
        assert w.streets.cost_along(stop, house, path) == best


@register_property_check(
    "scope string, town_id bigint, n_served bigint, p50 double, p90 double, p99 double"
)
def approx_distance_quantiles(w, rows):
    best = [ranked[0] for ranked in w.rankings.values()]
    groups = group_by(best, lambda walk: ("town", walk[3]["town_id"]))
    groups |= group_by(best, lambda _: ("all", None))
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(walk[0] / 1000 for walk in groups[row["scope"], row["town_id"]])
        assert row["n_served"] == len(values)
        for percent in (50, 90, 99):
            low, high = ((percent + slack) * len(values) / 100 for slack in (-0.5, 0.5))
            assert (
                row[f"p{percent}"]
                in values[max(math.floor(low) - 1, 0) : math.ceil(high)]
            )


@register_property_check(
    "scope string, transit_mode string, n_pairs bigint, approx_houses bigint"
)
def approx_houses_in_range(w, rows):
    groups = group_by(w.pairs, lambda p: ("mode", normalise_transit_mode(p[0])))
    groups |= group_by(w.pairs, lambda _: ("all", None))
    assert len(rows) == len(groups)
    for row in rows:
        houses = [
            house["house_id"]
            for _, house, _ in groups[row["scope"], row["transit_mode"]]
        ]
        assert row["n_pairs"] == len(houses)
        assert row["approx_houses"] == pytest.approx(len(set(houses)), rel=0.05, abs=2)


@register_property_check("area_id bigint, n_stops bigint, covered_km2 double")
def approx_catchment_area(w, rows):
    inside = w.in_areas(w.stops)
    turns = np.arange(2000) + 0.5
    evenly_spread = (
        500 * np.sqrt(turns / len(turns)) * np.exp(1j * turns * math.pi * (3 - 5**0.5))
    )
    assert sorted(row["area_id"] for row in rows) == sorted(w.areas)
    for row in rows:
        centres = np.array(
            [stop["at"] for stop in project_valid_points(inside[row["area_id"]])]
        )
        overlaps = (
            (np.abs(c + evenly_spread[:, None] - centres) <= 500).sum(axis=1)
            for c in centres
        )
        assert row["n_stops"] == len(centres)
        assert row["covered_km2"] == pytest.approx(
            sum((math.pi / 4 / n).mean() for n in overlaps), rel=0.02
        )


@register_property_check(
    "area_id bigint, n_houses bigint, n_sampled bigint, share double"
)
def sampled_coverage(w, rows):
    assert len(rows) == sum(map(bool, w.area_houses.values()))
    for row in rows:
        near = [
            w.distance[house["house_id"]] <= 500
            for house in w.area_houses[row["area_id"]]
        ]
        assert (row["n_houses"], row["n_sampled"]) == (len(near), min(len(near), 400))
        assert abs(row["share"] - sum(near) / len(near)) <= (
            0.11 if len(near) > 400 else 0
        )


@register_property_check(
    f"{counts('house_id', 'town_id', 'group_id')}, centre_x double, centre_y double"
)
def cluster_unserved_houses(w, rows):
    at = {
        house["house_id"]: house["at"]
        for house in w.out_of_range
        if house["town_id"] is not None
    }
    assert sorted(row["house_id"] for row in rows) == sorted(at)
    for town in group_by(rows, lambda row: row["town_id"]).values():
        groups = group_by(
            town,
            lambda row: (row["group_id"], complex(row["centre_x"], row["centre_y"])),
        )
        assert len(groups) == min(3, len({at[row["house_id"]] for row in town}))
        for (group_id, centre), members in groups.items():
            spots = np.array([at[row["house_id"]] for row in members])
            assert group_id == min(row["house_id"] for row in members)
            assert abs(spots.mean() - centre) <= 1
            assert all(
                (abs(spots - centre) <= abs(spots - other) + 1).all()
                for _, other in groups
            )


@register_property_check(
    "stop_id bigint, old_lon double, old_lat double, lon double, lat double, node_id bigint,"
    " moved_m double, n_houses bigint, residents bigint, walk_before_m double, walk_after_m double"
)
def relocate_stops(w, rows):
    clients = group_by(
        (ranked[0] for ranked in w.rankings.values()), lambda walk: walk[1]
    )
    on_land = {
        node
        for edge in w.streets.edges.values()
        if edge.startpoint
        for node in edge[:2]
    }

    def total_walk(site, houses):
        walks = [w.streets.walk(site, house)[2] for house in houses]
        in_range = all(
            abs(project_valid_points([site])[0]["at"] - house["at"]) <= 500
            for house in houses
        )
        if None in walks or not in_range:
            return math.inf
        return (
            sum(walk * max(h["residents"] or 0, 0) for walk, h in zip(walks, houses))
            / 1000
        )

    assert sorted(row["stop_id"] for row in rows) == sorted(
        stop["stop_id"] for stop in w.stops
    )
    for row in rows:
        houses = [walk[3] for walk in clients[row["stop_id"]]]
        assert row["n_houses"] == len(houses)
        assert (row["node_id"] is not None) == (
            row["walk_after_m"] < row["walk_before_m"]
        )
        if houses:
            stop = clients[row["stop_id"]][0][2]
            near = {
                node for node, cost in node_costs(w, stop).items() if cost[0] <= 120_000
            }
            nodes = [w.streets.nodes[node] for node in near & on_land]
            assert row["walk_before_m"] == total_walk(stop, houses)
            assert row["walk_after_m"] == total_walk(row, houses)
            assert row["walk_after_m"] == min(
                total_walk(site, houses) for site in [stop, *nodes]
            )


def assert_beats(errors, baseline_errors, factor):
    if len(errors) >= MIN_SAMPLE_SIZE:
        assert sum(errors) <= factor * sum(baseline_errors)


@register_property_check(
    "stop_id bigint, house_id bigint, held_out boolean, distance double, predicted double"
)
def learn_walk_distance(w, rows):
    walks = {
        (walk[1], house): walk
        for house, ranked in w.rankings.items()
        for walk in ranked
    }
    assert Counter((row["stop_id"], row["house_id"]) for row in rows) == Counter(
        walks.keys()
    )
    errors, baseline_errors = [], []
    for row in rows:
        millimetres, _, stop, house = walks[row["stop_id"], row["house_id"]]
        assert (row["distance"], row["held_out"]) == (
            millimetres / 1000,
            row["house_id"] % 5 == 0,
        )
        assert 0 <= row["predicted"] < math.inf
        if row["held_out"]:
            errors.append(abs(row["predicted"] - row["distance"]))
            baseline_errors.append(abs(abs(stop["at"] - house["at"]) - row["distance"]))
    assert_beats(errors, baseline_errors, 0.75)


def assign_split(row_id, has_label):
    return ("train" if row_id % 5 else "test") if has_label else "unknown"


@register_property_check(
    "house_id bigint, split string, residents int, predicted double"
)
def learn_residents(w, rows):
    assert Counter((r["house_id"], r["residents"]) for r in rows) == Counter(
        (house["house_id"], house["residents"]) for house in w.houses
    )
    for row in rows:
        assert row["split"] == assign_split(
            row["house_id"], row["residents"] is not None and row["residents"] >= 0
        )
        assert 0 <= row["predicted"] < math.inf
    splits = group_by(rows, lambda row: row["split"])
    median = statistics.median([row["residents"] for row in splits["train"]] or [0])
    errors = [abs(row["predicted"] - row["residents"]) for row in splits["test"]]
    assert_beats(
        errors, [abs(median - row["residents"]) for row in splits["test"]], 0.5
    )


@register_property_check(
    "way_id bigint, split string, slow boolean, probability double"
)
def learn_slow_surface(w, rows):
    surfaces = {
        way["way_id"]: streets.get_tags(way).get("surface")
        for way in w.ways
        if streets.walkable(way)
    }
    assert sorted(row["way_id"] for row in rows) == sorted(surfaces)
    for row in rows:
        surface = surfaces[row["way_id"]]
        assert row["slow"] == (
            None
            if surface is None
            else surface in " ".join(streets.SURFACE_SPEED_FACTORS.values()).split()
        )
        assert row["split"] == assign_split(row["way_id"], surface is not None)
        assert 0 <= row["probability"] <= 1
    splits = group_by(rows, lambda row: row["split"])
    share = statistics.fmean([row["slow"] for row in splits["train"]] or [0])
    errors = [(row["probability"] - row["slow"]) ** 2 for row in splits["test"]]
    assert_beats(errors, [(share - row["slow"]) ** 2 for row in splits["test"]], 0.92)


@register_property_check(
    "layer string, feature_id bigint, grid string, zone int, x double, y double"
)
def project_transverse_mercator(w, rows):
    wanted = {
        (layer, feature_id, grid): geometry.project_to_zone(
            point["lon"], point["lat"], grid
        )
        for layer, feature_id, point in features(w)
        if geometry.placed(point) and -80 <= point["lat"] <= 84
        for grid in ("utm", "gk")
    }
    for row in map(tuple, map(dict.values, rows)):
        assert row[3:] == pytest.approx(wanted.pop(row[:3]), abs=0.002)
    assert not wanted


@register_property_check(
    "layer string, feature_id bigint, status string, lon double, lat double, footprint_m2 double"
)
def extract_map_layers(w, rows):
    found = {(row["layer"], row["feature_id"]): tuple(row.values())[2:] for row in rows}
    assert len(found) == len(rows)
    for node in w.nodes:
        if streets.get_tags(node).get("highway") == "bus_stop":
            place = (
                ("ok", node["lon"], node["lat"])
                if geometry.placed(node)
                else ("unplaced",)
            )
            assert (
                found.pop(("stop", node["node_id"])) == (*place, None, None, None)[:4]
            )

    spots = {node["node_id"]: node["at"] for node in project_valid_points(w.nodes)}
    for way in (
        way for way in w.ways if streets.get_tags(way).get("building", "no") != "no"
    ):
        ids, (status, *values) = way["node_ids"], found.pop(("house", way["way_id"]))
        assert (status == "ok") == (values != [None] * 3)
        if len(ids) < 4 or ids[0] is None or ids[0] != ids[-1]:
            assert status == "not_ring"
        elif not spots.keys() >= set(ids):
            assert status == "unplaced"
        else:
            ring = np.array([spots[node] - spots[ids[0]] for node in ids])
            areas = (ring[:-1].conjugate() * ring[1:]).imag / 2
            assert status == ("ok" if abs(areas.sum()) >= 1 else "no_area")
        if status == "ok":
            centroid = spots[ids[0]] + areas @ (ring[:-1] + ring[1:]) / 3 / areas.sum()
            assert abs(geometry.albers(*values[:2]) - centroid) < 0.01
            assert values[2] == pytest.approx(abs(areas.sum()))
    assert not found
