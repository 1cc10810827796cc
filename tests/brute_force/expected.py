"""The exact rows of each query with a fixed result. A function is named after its query."""

import datetime
import math
import statistics
from collections import ChainMap, Counter, defaultdict
from fractions import Fraction

from tests.brute_force import geometry, streets
from tests.brute_force.streets import Streets, get_tags
from tests.brute_force.world import (
    World,
    group_by,
    highway_objects,
    project_valid_points,
    minima,
    pairs,
    references,
    response_cells,
    response_status,
    build_street_network,
)

EXPECTED = {}
INF = math.inf

HOUSE_SCHEMA = (
    "house_id bigint, lon double, lat double, town_id bigint, address string, building string,"
    " levels int, footprint_m2 decimal(9,1), residents int, surveyed_on date, note string"
)
EDGE_SCHEMA = (
    "way_id bigint, seq int, forward boolean, src bigint, dst bigint, length_mm bigint,"
    " weight_ms bigint, startpoint boolean"
)
TURN_SCHEMA = (
    "from_way_id bigint, from_seq int, from_forward boolean, to_way_id bigint, to_seq int,"
    " to_forward boolean, via_node bigint, u_turn boolean, penalty_ms bigint"
)


def returns(schema):
    """Register a function of a ``World`` as the rows, in this schema, of its query."""

    def register(rows):
        EXPECTED[rows.__name__] = schema, rows
        return rows

    return register


def counts(*names):
    return ", ".join(f"{name} bigint" for name in names)


def metres(millimetres):
    return None if millimetres is None else millimetres / 1000


def residents(houses):
    return sum(house["residents"] or 0 for house in houses)


def mean_and_max(values):
    return (statistics.fmean(values), max(values)) if values else (None, None)


def features(w):
    for layer, rows in (("house", w.houses), ("stop", w.stops)):
        for row in rows:
            yield layer, row[f"{layer}_id"], row


def normalise_transit_mode(stop):
    return (stop["transit_mode"] or "").strip(" ").lower() or "unknown"


def as_exported(point):
    return tuple(
        (
            point if geometry.placed(point) else point | {"lon": None, "lat": None}
        ).values()
    )


def turn_rows(network):
    for key, successors in network.turns.items():
        for other, costs in successors.items():
            yield *key, *other, network.edges[key].dst, *costs


def network_figures(network):
    edges = network.edges.values()
    turns = list(turn_rows(network))
    sizes = (
        len(network.islands),
        len({key[0] for key in network.edges}),
        len(edges),
        len(turns),
    )
    totals = (
        sum(e.length for e in edges),
        sum(e.weight for e in edges),
        sum(t[8] for t in turns),
    )
    return *sizes, *totals


@returns("layer string, feature_id bigint, x double, y double")
def project_albers(w):
    for layer, feature_id, row in features(w):
        for point in project_valid_points([row]):
            yield layer, feature_id, point["at"].real, point["at"].imag


@returns("change_id bigint, status string, lon double, lat double")
def reproject_to_wgs84(w):
    puts = (change for change in w.feature_changes if change["op"] == "put")
    return [
        (c["change_id"], *geometry.to_wgs84(c["x"], c["y"], c["crs"])) for c in puts
    ]


@returns("stop_id bigint, corner int, x double, y double")
def buffer_stops(w):
    for stop in project_valid_points(w.stops):
        for corner, at in enumerate(stop["at"] + geometry.corners(500 / 3, 16)):
            yield stop["stop_id"], corner, at.real, at.imag


@returns("stop_id bigint, house_id bigint, straight_m double")
def stop_house_pairs(w):
    return [
        (stop["stop_id"], house["house_id"], straight)
        for stop, house, straight in w.pairs
    ]


@returns("stop_id bigint, house_id bigint, in_coarse boolean")
def buffer_house_pairs(w):
    for stop, house, _ in w.pairs:
        fine, coarse = (
            geometry.in_polygon_buffer(house["at"] - stop["at"], 500, n)
            for n in (64, 20)
        )
        if fine:
            yield stop["stop_id"], house["house_id"], bool(coarse)


@returns("area_id bigint, house_id bigint, part int")
def houses_in_areas(w):
    return [
        (a, h["house_id"], h["part"])
        for a, houses in w.area_houses.items()
        for h in houses
    ]


@returns("area_id bigint, part int, ring int, seq int, lon double, lat double")
def read_crop_areas(w):
    for area, parts in w.areas.items():
        for part, rings in enumerate(parts):
            for ring, positions in enumerate(rings):
                for seq, (lon, lat) in enumerate(positions):
                    yield area, part, ring, seq, float(lon), float(lat)


@returns(
    "house_id bigint, town_id bigint, residents int, nearest_stop_id bigint, straight_m double"
)
def unserved_houses(w):
    stops = project_valid_points(w.stops)
    for h in w.out_of_range:
        gaps = ((abs(stop["at"] - h["at"]), stop["stop_id"]) for stop in stops)
        yield h["house_id"], h["town_id"], h["residents"], *min(
            gaps, default=(None, None)
        )[::-1]


@returns(counts("stop_id", "cluster_id", "n_stops"))
def cluster_stops(w):
    return [
        (s["stop_id"], c, len(stops)) for c, stops in w.clusters.items() for s in stops
    ]


@returns(counts("cluster_id", "house_id"))
def cluster_catchments(w):
    return w.cluster_houses


@returns(counts("cluster_id", "n_stops", "n_houses"))
def cluster_counts(w):
    sizes = Counter(cluster for cluster, _ in w.cluster_houses)
    return [
        (cluster, len(w.clusters[cluster]), size) for cluster, size in sizes.items()
    ]


@returns(counts("stop_id", "cluster_id", "position", "batch", "anchor_id"))
def stop_batches(w):
    return [(stop["stop_id"], *rest) for stop, *rest in w.batches]


@returns("stop_id bigint, house_id bigint, anchor_id bigint, straight_m double")
def anchor_pairs(w):
    return [
        (s["stop_id"], h["house_id"], a, abs(s["at"] - h["at"]))
        for s, h, a in w.anchor_pairs
    ]


@returns(
    "layer string, feature_id bigint, status string, n_stacked bigint, first_id bigint"
)
def validate_points(w):
    stacks = group_by(features(w), lambda f: (f[0], f[2]["lon"], f[2]["lat"]))
    for layer, feature_id, row in features(w):
        if geometry.placed(row):
            stack = stacks[layer, row["lon"], row["lat"]]
            yield layer, feature_id, "ok", len(stack), min(other[1] for other in stack)
        else:
            missing = any(
                row[axis] is None or math.isnan(row[axis]) for axis in ("lon", "lat")
            )
            yield layer, feature_id, (
                "missing" if missing else "out_of_range"
            ), None, None


@returns("kind string, object_id bigint, problem string, n bigint")
def validate_map(w):
    objects = w.objects()
    lists = group_by(w.ways, lambda way: tuple(way["node_ids"]))
    for (kind, object_id), row in objects.items():
        listed = references(kind, row)
        absent = sum(target not in objects for target in listed)
        if kind == "node":
            problems = {"unplaced": not geometry.placed(row)}
        elif kind == "way":
            problems = {
                "too_short": len(listed) < 2,
                "missing_node": absent,
                "repeated_node": sum(
                    a == b != ("node", None) for a, b in zip(listed, listed[1:])
                ),
                "duplicate_way": any(
                    o["way_id"] < object_id for o in lists[tuple(row["node_ids"])]
                ),
            }
        else:
            problems = {"empty": not listed, "missing_member": absent}
        yield from (
            (kind, object_id, name, int(n)) for name, n in problems.items() if n
        )


@returns(
    "source_name string, n_nodes bigint, n_routable bigint, n_outside bigint,"
    " min_lon double, max_lon double, min_lat double, max_lat double"
)
def map_source_summary(w):
    inner = {node["node_id"] for nodes in w.area_nodes.values() for node in nodes}
    for source, nodes in group_by(w.nodes, lambda node: node["source_name"]).items():
        ids, usable = {node["node_id"] for node in nodes}, list(
            filter(geometry.placed, nodes)
        )
        extent = [
            f((n[axis] for n in usable), default=None)
            for axis in ("lon", "lat")
            for f in (min, max)
        ]
        yield source, len(ids), len(ids & w.streets.islands.keys()), len(
            ids - inner
        ), *extent


@returns("area_id bigint, kind string, object_id bigint")
def crop_to_area(w):
    return [(area, *key) for area, objects in w.crops().items() for key in objects]


@returns("area_id bigint, kind string, object_id bigint, n_refs int")
def crop_map(w):
    for area, objects in w.area_maps.items():
        yield from (
            (area, *key, len(references(key[0], row))) for key, row in objects.items()
        )


@returns("kind string, object_id bigint, matched boolean")
def filter_by_tag(w):
    kept = highway_objects(w.objects())
    return [
        (*key, key[0] != "node" and "highway" in get_tags(row))
        for key, row in kept.items()
    ]


@returns(
    counts(
        *"area_id n_nodes n_ways n_edges n_turns length_mm weight_ms penalty_ms".split()
    )
)
def prepare_network(w):
    return [
        (area, *network_figures(network)) for area, network in w.area_streets.items()
    ]


@returns(
    "area_id bigint, rebuilt boolean, "
    + counts("n_edges", "n_turns", "length_mm", "weight_ms")
)
def rebuild_changed_areas(w):
    for area, cropped in w.crops(w.ways_after).items():
        before, after = w.area_maps[area], highway_objects(cropped)
        rebuilt = before.keys() != after.keys() or any(
            ("way", way) in after for way in w.way_edits
        )
        yield area, rebuilt, *network_figures(build_street_network(after))[2:6]


@returns("node_id bigint, access string, barrier boolean, signal boolean")
def node_profile(w):
    return [
        (n["node_id"], *streets.node_flags(get_tags(n), {}))
        for n in w.nodes
        if n["tags"]
    ]


@returns(
    "way_id bigint, status string, forward_access string, backward_access string,"
    " forward_open boolean, backward_open boolean"
)
def way_access(w):
    for way in w.ways:
        values, verdicts = zip(
            *(streets.direction_access(get_tags(way), f, {}) for f in (True, False))
        )
        yield way["way_id"], streets.way_status(get_tags(way)), *values, *verdicts


def directions(w, profile):
    for way in w.ways:
        for forward in (True, False):
            if speed := streets.get_direction_speed(get_tags(way), forward, profile):
                yield way["way_id"], forward, float(speed), get_tags(way)


@returns(
    "way_id bigint, forward boolean, travel_mode string, speed_kmh double, startpoint boolean"
)
def way_speeds(w):
    for way_id, forward, speed, tags in directions(w, {}):
        on_foot = tags.get("route") != "ferry"
        yield way_id, forward, "walking" if on_foot else "ferry", speed, on_foot


@returns(
    "profile_name string, way_id bigint, forward boolean, speed_kmh double, startpoint boolean,"
    " restricted boolean"
)
def custom_profile_speeds(w):
    for profile in w.profiles:
        for *key, speed, tags in directions(w, profile):
            access = streets.direction_access(tags, key[1], profile)[0]
            restricted = access is not None and access in (
                profile["restricted_access"] or []
            )
            yield profile["profile_name"], *key, speed, tags.get(
                "route"
            ) != "ferry", restricted


@returns(
    "way_id bigint, road_class string, is_link boolean, roundabout boolean, name string,"
    " ref string, pronunciation string, destination string"
)
def way_labels(w):
    for way in filter(streets.walkable, w.ways):
        tags = get_tags(way)
        is_link = tags.get("highway", "").endswith("_link")
        flags = is_link, tags.get("junction") in ("roundabout", "circular")
        names = map(tags.get, ("name", "ref", "name:pronunciation", "destination"))
        yield way["way_id"], tags.get("highway"), *flags, *names


@returns(EDGE_SCHEMA)
def build_edges(w):
    return [(*key, *edge[:5]) for key, edge in w.streets.edges.items()]


@returns(EDGE_SCHEMA)
def comfort_edges(w):
    return [
        (*k, *edge[:5])
        for k, edge in Streets(w.nodes, w.ways, {"comfort": True}).edges.items()
    ]


@returns(TURN_SCHEMA)
def build_turns(w):
    return [turn[:-1] for turn in turn_rows(w.streets)]


@returns(f"profile_name string, {TURN_SCHEMA}, weight_ms bigint")
def custom_profile_turns(w):
    return [
        (p["profile_name"], *t)
        for p in w.profiles
        for t in turn_rows(Streets(w.nodes, w.ways, p))
    ]


@returns(counts("way_id", "n_edges", "weight_ms", "n_turns", "penalty_ms"))
def custom_profile_hooks(w):
    night = Streets(w.nodes, w.ways, {"night": True})
    for way_id, keys in group_by(night.edges, lambda key: key[0]).items():
        penalties = [costs[1] for key in keys for costs in night.turns[key].values()]
        weight = sum(night.edges[key].weight for key in keys)
        yield way_id, len(keys), weight, len(penalties), sum(penalties)


@returns(counts("node_id", "island_id", "n_nodes"))
def network_islands(w):
    sizes = Counter(w.streets.islands.values())
    return [(node, island, sizes[island]) for node, island in w.streets.islands.items()]


@returns(
    "way_id bigint, seq int, forward boolean, root_way_id bigint, root_seq int,"
    " root_forward boolean, n_edges bigint"
)
def strong_components(w):
    sizes = Counter(w.streets.strong_roots.values())
    return [(*key, *root, sizes[root]) for key, root in w.streets.strong_roots.items()]


@returns(
    "node_id bigint, other_node_id bigint, gap_m double, island_id bigint, other_island_id bigint"
)
def missing_links(w):
    neighbours = defaultdict(set)
    island = w.streets.islands
    for edge in w.streets.edges.values():
        neighbours[edge.src].add(edge.dst)
        neighbours[edge.dst].add(edge.src)
    nodes = [w.streets.nodes[node] for node in neighbours]
    near = pairs(
        [node for node in nodes if len(neighbours[node["node_id"]]) == 1], nodes, 30
    )
    gaps = [(one["node_id"], gap, other["node_id"]) for one, other, gap in near]
    for found in group_by(
        [g for g in gaps if island[g[0]] != island[g[2]]], lambda g: g[0]
    ).values():
        node, gap, other = min(found)
        yield node, other, gap, island[node], island[other]


def node_costs(w, stop):
    least = {}
    for key, cost in w.streets.labels(w.streets.snap(stop["lon"], stop["lat"]))[
        1
    ].items():
        least.setdefault(w.streets.edges[key].dst, cost)
    return least


@returns(counts("stop_id", "node_id", "weight_ms", "length_mm"))
def stop_walksheds(w):
    for stop in project_valid_points(w.stops):
        yield from (
            (stop["stop_id"], n, *c)
            for n, c in node_costs(w, stop).items()
            if c[0] <= 360_000
        )


@returns(counts("node_id", "stop_id", "weight_ms", "length_mm"))
def walk_time_field(w):
    best = {}
    for stop in project_valid_points(w.stops):
        for node, cost in node_costs(w, stop).items():
            best[node] = min(best.get(node, (INF,)), (*cost, stop["stop_id"]))
    for node in w.streets.islands:
        weight, length, stop_id = best.get(node, (None, None, None))
        yield node, stop_id, weight, length


@returns(
    "layer string, feature_id bigint, way_id bigint, seq int, fraction double, snap_mm bigint"
)
def snap_points(w):
    for layer, feature_id, row in features(w):
        if geometry.placed(row):
            yield layer, feature_id, *(
                w.streets.snap(row["lon"], row["lat"]) or [None] * 4
            )


@returns(
    counts("area_id", "n_houses", "n_far", "n_moved", "max_snap_mm", "worst_house_id")
)
def snap_audit(w):
    for area, houses in w.area_houses.items():
        own = [
            w.area_streets[area].snap(house["lon"], house["lat"]) for house in houses
        ]
        if houses and own[0] is None:
            yield area, len(houses), len(houses), len(houses), None, None
        elif houses:
            usual = [w.streets.snap(house["lon"], house["lat"]) for house in houses]
            moved = sum(one[:2] != other[:2] for one, other in zip(own, usual))
            negated, worst = min(
                (-snap[3], house["house_id"]) for snap, house in zip(own, houses)
            )
            yield area, len(houses), sum(
                snap[3] > 100_000 for snap in own
            ), moved, -negated, worst


@returns(counts("stop_id", "house_id", "weight_ms", "length_mm"))
def route_lengths(w):
    return [
        (s["stop_id"], h["house_id"], *w.streets.walk(s, h)[:2]) for s, h, _ in w.pairs
    ]


@returns(
    "source bigint, destination bigint, distance double, source_snap double,"
    " destination_snap double"
)
def route_from_stop(w):
    for stop, house, _ in w.pairs:
        snaps = (w.streets.snap(point["lon"], point["lat"]) for point in (stop, house))
        legs = (snap and snap[3] / 1000 for snap in snaps)
        yield stop["stop_id"], house["house_id"], metres(
            w.streets.walk(stop, house)[2]
        ), *legs


@returns(
    "from_stop_id bigint, to_stop_id bigint, straight_m double, distance double, weight_ms bigint"
)
def stop_transfer_walks(w):
    for one, other, straight in pairs(w.stops, w.stops):
        if one["stop_id"] != other["stop_id"]:
            weight, _, distance = w.streets.walk(one, other)
            yield one["stop_id"], other["stop_id"], straight, metres(distance), weight


@returns(f"{HOUSE_SCHEMA}, min_distance double")
def nearest_stop_distance(w):
    return [(*house.values(), w.distance[house["house_id"]]) for house in w.houses]


@returns(f"{HOUSE_SCHEMA}, min_distance double")
def nearest_stop_batched(w):
    least = minima(w.streets, w.anchor_pairs)
    return [(*house.values(), least[house["house_id"]]) for house in w.houses]


@returns("destination bigint, lon double, lat double, distance double, source bigint")
def nearest_stop_compact(w):
    near = [
        p
        for p in w.pairs
        if geometry.in_polygon_buffer(p[1]["at"] - p[0]["at"], 500, 64)
    ]
    least = minima(w.streets, near)
    in_range = {house["house_id"] for _, house, _ in near}
    for house_id, lon, lat, *_ in map(dict.values, w.houses):
        unrouted = house_id in in_range and least[house_id] == INF
        yield house_id, lon, lat, None if unrouted else least[house_id], None


@returns("area_id bigint, house_id bigint, n_candidates bigint, min_distance double")
def nearest_stop_per_area(w):
    for area, stops in w.in_areas(w.stops).items():
        near = pairs(stops, w.area_houses[area])
        least = minima(w.area_streets[area], near)
        sizes = Counter(p[1]["house_id"] for p in near)
        for house_id in (house["house_id"] for house in w.area_houses[area]):
            yield area, house_id, sizes[house_id], least[house_id]


@returns("house_id bigint, n_candidates bigint, n_routed bigint, min_distance double")
def nearest_stop_resumed(w):
    for h in (house["house_id"] for house in w.houses):
        yield h, len(w.candidates.get(h, ())), len(w.rankings.get(h, ())), w.distance[h]


def distances_for_profile(w, profile):
    least = minima(Streets(w.nodes, w.ways, profile), w.pairs)
    return [(house["house_id"], least[house["house_id"]]) for house in w.houses]


@returns("house_id bigint, min_distance double")
def nearest_stop_comfort(w):
    return distances_for_profile(w, {"comfort": True})


@returns("profile_name string, house_id bigint, min_distance double")
def nearest_stop_by_profile(w):
    return [
        (p["profile_name"], *row)
        for p in w.profiles
        for row in distances_for_profile(w, p)
    ]


@returns(
    "house_id bigint, transit_mode string, stop_id bigint, distance double, n_stops bigint"
)
def nearest_stop_by_mode(w):
    for house_id, ranked in w.rankings.items():
        for mode, own in group_by(
            ranked, lambda walk: normalise_transit_mode(walk[2])
        ).items():
            yield house_id, mode, own[0][1], own[0][0] / 1000, len(own)


@returns("house_id bigint, rank int, stop_id bigint, distance double")
def three_nearest_stops(w):
    for house_id, ranked in w.rankings.items():
        yield from (
            (house_id, n, r[1], r[0] / 1000) for n, r in enumerate(ranked[:3], start=1)
        )


@returns(
    "stop_id bigint, house_id bigint, x1 double, y1 double, x2 double, y2 double, distance double"
)
def debug_pair_lines(w):
    for stop, house, _ in w.anchor_pairs:
        line = stop["at"].real, stop["at"].imag, house["at"].real, house["at"].imag
        yield stop["stop_id"], house["house_id"], *line, metres(
            w.streets.walk(stop, house)[2]
        )


@returns(
    f"radius_m int, {counts('n_pairs', 'n_in_range', 'n_served', 'n_worse')}, mean_distance double"
)
def radius_sweep(w):
    widest = dict(minima(w.streets, pairs(w.stops, w.houses, 1000)))
    for radius in (250, 500, 750, 1000):
        near = pairs(w.stops, w.houses, radius)
        least, in_range = dict(minima(w.streets, near)), {
            house["house_id"] for _, house, _ in near
        }
        worse = sum(
            least.get(house_id, INF) > best for house_id, best in widest.items()
        )
        mean, _ = mean_and_max(list(least.values()))
        yield radius, len(near), len(in_range), len(least), worse, mean


@returns("house_id bigint, from_stop double, to_stop double, differs boolean")
def return_walk_distance(w):
    for house_id, near in w.candidates.items():
        back = [metres(w.streets.walk(house, stop)[2]) for stop, house, _ in near]
        back = min((distance for distance in back if distance is not None), default=INF)
        yield house_id, w.distance[house_id], back, back != w.distance[house_id]


def differences(w, other):
    ids = (house["house_id"] for house in w.houses)
    return [(h, w.distance[h], other[h]) for h in ids if w.distance[h] != other[h]]


@returns(
    "house_id bigint, radius_distance double, batched_distance double, outcome string"
)
def batched_method_gap(w):
    for house_id, full, batched in differences(w, minima(w.streets, w.anchor_pairs)):
        names = ("missed", "extra") if INF in (full, batched) else ("longer", "shorter")
        yield house_id, full, batched, names[batched < full]


@returns(
    "house_id bigint, full_distance double, filtered_distance double, cut_off boolean"
)
def highway_filter_loss(w):
    filtered = minima(build_street_network(highway_objects(w.objects())), w.pairs)
    return [(*row, row[2] == INF) for row in differences(w, filtered)]


@returns(
    counts("town_id", "n_houses", "n_newly_served", "n_shorter", "n_longer", "saved_mm")
)
def barrier_opening_gain(w):
    opened = dict(distances_for_profile(w, {"open": True}))
    for town, houses in group_by(w.houses, lambda house: house["town_id"]).items():
        gains = [
            w.distance[house["house_id"]] - opened[house["house_id"]]
            for house in houses
        ]
        saved = [round(gain * 1000) for gain in gains if math.isfinite(gain)]
        changed = sum(gain > 0 for gain in saved), sum(gain < 0 for gain in saved)
        yield town, len(houses), gains.count(INF), *changed, sum(saved)


@returns(
    "area_id bigint, band string, n_houses bigint, residents bigint, resident_share double"
)
def area_coverage(w):
    limits = {
        "to_300": 300,
        "to_500": 500,
        "to_1000": 1000,
        "over_1000": 1e300,
        "unserved": INF,
    }

    def band(house):
        return next(
            name for name, top in limits.items() if w.distance[house["house_id"]] <= top
        )

    for area, houses in w.area_houses.items():
        for name, own in group_by(houses, band).items():
            share = residents(own) / residents(houses) if residents(houses) else None
            yield area, name, len(own), residents(own), share


@returns(
    f"cell_m int, {counts('cell_x', 'cell_y', 'n_houses', 'n_served')},"
    " mean_distance double, max_distance double"
)
def access_grid(w):
    cells = defaultdict(list)
    for house in project_valid_points(w.houses):
        for size in (250, 1000, 4000):
            cell = size, int(house["at"].real // size), int(house["at"].imag // size)
            cells[cell].append(w.distance[house["house_id"]])
    for cell, distances in cells.items():
        finite = list(filter(math.isfinite, distances))
        yield *cell, len(distances), len(finite), *mean_and_max(finite)


@returns(
    "house_id bigint, town_id bigint, rank int, address string, residents int, min_distance double"
)
def worst_served_houses(w):
    served = sorted(
        (-ranked[0][0], house_id, ranked[0][3])
        for house_id, ranked in w.rankings.items()
    )
    for town, own in group_by(served, lambda entry: entry[2]["town_id"]).items():
        for rank, (negated, house_id, house) in enumerate(own[:10], start=1):
            yield house_id, town, rank, house["address"], house[
                "residents"
            ], -negated / 1000


@returns(
    f"{counts('stop_id', 'n_in_radius', 'n_houses', 'residents')},"
    " mean_distance double, max_distance double"
)
def stop_catchment_load(w):
    in_radius = Counter(stop["stop_id"] for stop, _, _ in w.pairs)
    assigned = group_by(
        (ranked[0] for ranked in w.rankings.values()), lambda walk: walk[1]
    )
    for stop_id in (stop["stop_id"] for stop in w.stops):
        own = assigned[stop_id]
        people = residents(walk[3] for walk in own)
        walks = [walk[0] / 1000 for walk in own]
        yield stop_id, in_radius[stop_id], len(own), people, *mean_and_max(walks)


@returns(counts("stop_id", "n_affected", "n_lost", "residents_lost", "extra_mm"))
def stop_closure_impact(w):
    for stop_id, own in group_by(
        w.rankings.values(), lambda ranked: ranked[0][1]
    ).items():
        lost = [ranked[0][3] for ranked in own if len(ranked) == 1]
        extra = sum(ranked[1][0] - ranked[0][0] for ranked in own if len(ranked) > 1)
        yield stop_id, len(own), len(lost), residents(lost), extra


@returns(
    "stop_id bigint, n_pairs bigint, n_unrouted bigint, median_ratio double, max_ratio double"
)
def stop_detour_ratios(w):
    for stop_id, own in group_by(
        (p for p in w.pairs if p[2] >= 50), lambda p: p[0]["stop_id"]
    ).items():
        walks = [
            (w.streets.walk(stop, house)[2], straight) for stop, house, straight in own
        ]
        ratios = [
            walk / 1000 / straight for walk, straight in walks if walk is not None
        ]
        middle = statistics.median(ratios) if ratios else None
        yield stop_id, len(own), len(own) - len(ratios), middle, max(
            ratios, default=None
        )


@returns("house_id bigint, reason string, n_candidates bigint")
def unreachable_reasons(w):
    def island(point):
        edges = w.streets.offsets(w.streets.snap(point["lon"], point["lat"]))
        return next(
            (w.streets.islands[w.streets.edges[key].src] for key in edges), None
        )

    for house in w.houses:
        near = w.candidates.get(house["house_id"], [])
        if house["house_id"] in w.rankings:
            continue
        if not near:
            reason = "no_stop_near" if geometry.placed(house) else "unplaced"
        elif island(house) is None:
            reason = "no_network"
        else:
            reason = (
                "blocked"
                if any(island(p[0]) == island(house) for p in near)
                else "island"
            )
        yield house["house_id"], reason, len(near)


@returns(counts("way_id", "n_houses", "residents", "n_stops"))
def street_foot_traffic(w):
    best = (ranked[0] for ranked in w.rankings.values())
    uses = [
        (way, stop_id, h)
        for _, stop_id, s, h in best
        for way in w.streets.ways_walked(s, h)
    ]
    for way_id, own in group_by(uses, lambda use: use[0]).items():
        yield way_id, len(own), residents(use[2] for use in own), len(
            {use[1] for use in own}
        )


@returns("town_id bigint, pick int, node_id bigint, n_houses bigint, residents bigint")
def new_stop_sites(w):
    ends = {
        node
        for edge in w.streets.edges.values()
        if edge.startpoint
        for node in edge[:2]
    }
    waiting = [house for house in w.out_of_range if house["town_id"] is not None]
    near = pairs(waiting, [w.streets.nodes[node] for node in ends])
    for town, own in group_by(near, lambda pair: pair[0]["town_id"]).items():
        for pick in (1, 2, 3):
            if covers := group_by(own, lambda pair: pair[1]["node_id"]):
                _, site = min((-len(found), node) for node, found in covers.items())
                covered = {house["house_id"]: house for house, _, _ in covers[site]}
                yield town, pick, site, len(covered), residents(covered.values())
                own = [pair for pair in own if pair[0]["house_id"] not in covered]


def format_tags(row):
    return "|".join(f"{key}={value}" for key, value in sorted(get_tags(row).items()))


@returns(
    "file_name string, kind string, object_id bigint, lon double, lat double, tags_text string,"
    " refs_text string"
)
def read_map_files(w):
    for name, objects in w.extracts.items():
        for key, row in objects.items():
            yield name, *key, *object_details(row)


@returns(
    "file_name string, block int, kind string, n_objects bigint, first_id bigint, last_id bigint,"
    " west double, south double, east double, north double"
)
def catalogue_map_files(w):
    for name, blocks in w.blocks.items():
        for number, block in enumerate(blocks):
            for kind, objects in group_by(block, lambda one: one[0]).items():
                ids, lons, lats = (
                    [row[key] for _, row in objects if key in row]
                    for key in (f"{kind}_id", "lon", "lat")
                )
                box = (
                    end(values, default=None)
                    for end in (min, max)
                    for values in (lons, lats)
                )
                yield name, number, kind, len(ids), min(ids), max(ids), *box


def object_details(row):
    members = (
        "{type}:{ref}:{role}".format(**member) for member in row.get("members", ())
    )
    listed = ",".join(map(str, row.get("node_ids", members)))
    return row.get("lon"), row.get("lat"), format_tags(row), listed


@returns(
    "area_id bigint, kind string, object_id bigint, file_name string, block int, lon double,"
    " lat double, tags_text string, refs_text string"
)
def crop_map_files(w):
    merged = World(w.folder)
    names = sorted(w.extracts, reverse=True)
    objects = {
        k: row | {"file": name} for name in names for k, row in w.extracts[name].items()
    }
    for kind in ("node", "way", "relation"):
        setattr(
            merged, f"{kind}s", [row for key, row in objects.items() if key[0] == kind]
        )
    for area, kept in merged.area_maps.items():
        for key, row in kept.items():
            yield area, *key, row["file"], row["block"], *object_details(row)


@returns(
    "file_name string, fid bigint, layer string, status string, lon double, lat double,"
    " address string, residents int, stop_name string"
)
def read_layer_files(w):
    names = "file_name fid layer status lon lat address residents stop_name".split()
    return [tuple(map(feature.get, names)) for feature in w.features]


@returns(
    "file_name string, fid bigint, lon double, lat double, address string, residents int,"
    " min_distance double"
)
def nearest_stop_from_files(w):
    objects = dict(ChainMap(*(w.extracts[name] for name in sorted(w.extracts))))
    usable = [
        each | {"house_id": n}
        for n, each in enumerate(w.features)
        if each["status"] == "ok"
    ]
    layers = group_by(usable, lambda feature: feature["layer"])
    least = minima(
        build_street_network(highway_objects(objects)),
        pairs(layers["stop"], layers["house"], 1000),
    )
    names = "file_name fid lon lat address residents".split()
    return [
        (*map(house.get, names), least[house["house_id"]]) for house in layers["house"]
    ]


@returns(HOUSE_SCHEMA)
def export_geopackage(w):
    return map(as_exported, w.houses)


@returns(
    "stop_id bigint, lon double, lat double, stop_name string, transit_mode string, n_houses bigint"
)
def export_geojson_lines(w):
    sizes = Counter(stop["stop_id"] for stop, _, _ in w.pairs)
    return [(*as_exported(stop), sizes[stop["stop_id"]]) for stop in w.stops]


@returns("request_id bigint, attempt int, status string, accepted boolean")
def check_matrix_responses(w):
    accepted = {(row["request_id"], row["attempt"]) for row in w.accepted_responses}
    for row in w.responses:
        key = row["request_id"], row["attempt"]
        yield *key, response_status(row), key in accepted


@returns(
    "request_id bigint, stop_pos int, house_pos int, stop_id bigint, house_id bigint,"
    " distance double"
)
def matrix_pair_distances(w):
    return [
        (row["request_id"], *cell)
        for row in w.accepted_responses
        for cell in response_cells(row)
    ]


@returns(
    "house_id bigint, lon double, lat double, address string, n_pairs bigint, min_distance double"
)
def matrix_min_distance(w):
    cells = group_by(matrix_pair_distances(w), lambda cell: cell[4])
    for h in w.houses:
        least = min(
            (cell[5] for cell in cells[h["house_id"]] if cell[5] is not None),
            default=INF,
        )
        yield h["house_id"], h["lon"], h["lat"], h["address"], len(
            cells[h["house_id"]]
        ), least


def usable_cells(responses):
    for row in responses:
        for _, _, stop_id, house_id, distance in response_cells(row):
            if house_id is not None and distance is not None:
                yield row["received_at"].date(), distance, house_id, stop_id


@returns(
    "house_id bigint, distance double, first_day date, best_day date, n_writes bigint"
)
def merge_minima(w):
    table = {}
    for day, distance, house_id, _ in sorted(
        usable_cells(w.accepted_responses), key=lambda c: c[:2]
    ):
        _, least, first_day, _, writes = table.get(
            house_id, (house_id, INF, day, day, 0)
        )
        if distance < least:
            table[house_id] = house_id, distance, first_day, day, writes + 1
    return table.values()


@returns("house_id bigint, distance double, stop_id bigint")
def stream_matrix_minima(w):
    cells = usable_cells(row for row in w.responses if response_status(row) == "ok")
    for house_id, own in group_by(cells, lambda cell: cell[2]).items():
        least = min(cell[1] for cell in own)
        stops = (cell[3] for cell in own if cell[1] == least and cell[3] is not None)
        yield house_id, least, min(stops, default=None)


@returns(
    "window_start timestamp, "
    + counts("n_attempts", "n_retries", "n_ok", "n_cells", "n_late")
)
def stream_response_windows(w):
    hours = group_by(
        w.responses,
        lambda r: r["requested_at"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, rows in hours.items():
        timely = [
            r
            for r in rows
            if r["received_at"] - r["requested_at"] <= datetime.timedelta(hours=1)
        ]
        cells = [
            len(r["stop_ids"]) * len(r["house_ids"])
            for r in timely
            if response_status(r) == "ok"
        ]
        retries = sum(row["attempt"] > 1 for row in timely)
        yield hour, len(timely), retries, len(cells), sum(cells), len(rows) - len(
            timely
        )


@returns("layer string, feature_id bigint, lon double, lat double, change_id bigint")
def upsert_features(w):
    for layer in ("house", "stop"):
        for row in w.features_after(layer):
            yield layer, row[f"{layer}_id"], row["lon"], row["lat"], row["change_id"]


@returns(
    "way_id bigint, version int, refs_text string, tags_text string, change_id bigint"
)
def upsert_ways(w):
    for way in w.ways_after:
        nodes = ",".join(str(node) for node in way["node_ids"] if node is not None)
        yield way["way_id"], way["version"], nodes, format_tags(way), way["change_id"]


@returns("house_id bigint, outcome string, old_distance double, new_distance double")
def refresh_distances(w):
    houses = w.features_after("house")
    least = minima(
        Streets(w.nodes, w.ways_after), pairs(w.features_after("stop"), houses)
    )
    old = {house["house_id"]: w.distance[house["house_id"]] for house in w.houses}
    new = {house["house_id"]: least[house["house_id"]] for house in houses}
    for h in old | new:
        if old.get(h) != new.get(h):
            outcome = "added" if h not in old else "changed" if h in new else "removed"
            yield h, outcome, old.get(h), new.get(h)


@returns(
    "change_id bigint, house_id bigint, lon double, lat double, min_distance double"
)
def stream_house_distance(w):
    houses = {
        c["change_id"]: c["feature_id"]
        for c in w.feature_changes
        if c["layer"] == "house"
    }
    puts = [
        (c, lon, lat)
        for c, status, lon, lat in reproject_to_wgs84(w)
        if status == "ok" and c in houses
    ]
    points = [dict(zip(("house_id", "lon", "lat"), put)) for put in puts]
    least = minima(w.streets, pairs(w.stops, points))
    return [
        (change, houses[change], lon, lat, least[change]) for change, lon, lat in puts
    ]


@returns("house_id bigint, stop_id bigint, min_distance double")
def stream_stop_changes(w):
    best = {house["house_id"]: (INF, None) for house in w.houses}
    for stop, house, _ in pairs(w.features_after("stop"), w.houses):
        if (walk := w.streets.walk(stop, house)[2]) is not None:
            best[house["house_id"]] = min(
                best[house["house_id"]], (walk / 1000, stop["stop_id"])
            )
    return [
        (house_id, stop_id, distance) for house_id, (distance, stop_id) in best.items()
    ]


@returns("change_id bigint, way_id bigint, closed_at timestamp, reopened_at timestamp")
def stream_way_closures(w):
    at_first = {way["way_id"] for way in filter(streets.walkable, w.ways)}
    for way_id, edits in w.way_edits.items():
        after = [edit["op"] == "put" and streets.walkable(edit) for edit in edits]
        for n, was_open in enumerate([way_id in at_first, *after[:-1]]):
            if was_open and not after[n]:
                later = (
                    edit["changed_at"]
                    for edit, is_open in zip(edits[n:], after[n:])
                    if is_open
                )
                yield edits[n]["change_id"], way_id, edits[n]["changed_at"], next(
                    later, None
                )


@returns("house_id bigint, stop_id bigint, weight_ms bigint, min_distance double")
def nearest_stop_custom_turns(w):
    night = Streets(w.nodes, w.ways, {"night": True})
    options = defaultdict(list)
    for stop, house, _ in w.pairs:
        weight, _, millimetres = night.walk(stop, house)
        if weight is not None:
            options[house["house_id"]].append(
                (millimetres / 1000, stop["stop_id"], weight)
            )
    for house in w.houses:
        distance, *walk = min(options[house["house_id"]], default=(INF, None, None))
        yield house["house_id"], *walk, distance


@returns(
    "destination bigint, lon1 double, lat1 double, lon2 double, lat2 double, line_stop_id bigint,"
    " line_distance double, best_stop_id bigint, distance double"
)
def debug_house_lines(w):
    lines = defaultdict(list)
    for stop, house, _ in sorted(w.pairs, key=lambda pair: pair[0]["stop_id"]):
        if geometry.in_polygon_buffer(house["at"] - stop["at"], 500, 64):
            distance = metres(w.streets.walk(stop, house)[2])
            lines[house["house_id"]].append(
                (stop["lon"], stop["lat"], stop["stop_id"], distance)
            )
    for house in w.houses:
        own = lines[house["house_id"]]
        routed = [
            (distance, stop_id) for *_, stop_id, distance in own if distance is not None
        ]
        best = min(routed, default=(None if own else INF, None))
        yield *as_exported(house)[:3], *(own[0] if own else [None] * 4), *best[::-1]


@returns(
    "stop_id bigint, house_id bigint, n_logged bigint, logged_distance double,"
    " own_distance double, gap_mm bigint, outcome string"
)
def reconcile_router_log(w):
    points = {
        (layer, key): row for layer, key, row in features(w) if geometry.placed(row)
    }
    for (stop_id, house_id), cells in group_by(
        matrix_pair_distances(w), lambda c: c[3:5]
    ).items():
        ends = points.get(("stop", stop_id)), points.get(("house", house_id))
        logged = min((cell[5] for cell in cells if cell[5] is not None), default=None)
        own = w.streets.walk(*ends)[2] if all(ends) else None
        outcome = [["both", "only_logged"], ["only_own", "neither"]][logged is None][
            own is None
        ]
        gap = own - round(logged * 1000) if outcome == "both" else None
        outcome = outcome if all(ends) else "unknown_point"
        if None not in (stop_id, house_id):
            yield stop_id, house_id, len(cells), logged, metres(own), gap, outcome


@returns("way_id bigint, seq int, n_houses bigint, residents bigint")
def critical_segments(w):
    ends = {key[:2]: edge[:2] for key, edge in w.streets.edges.items()}
    meeting = defaultdict(set)
    for segment, nodes in ends.items():
        for node in nodes:
            meeting[node].add(segment)
    homes, stops = (
        group_by(
            project_valid_points(points),
            lambda point: w.streets.snap(point["lon"], point["lat"])[:2],
        )
        for points in (w.houses, w.stops)
    )

    def connected(closed):
        return geometry.closure(
            stops.keys() - closed,
            lambda at: (meeting[ends[at][0]] | meeting[ends[at][1]]) - closed,
        )

    for segment in (before := connected(set())):
        if lost := [
            h
            for other in before - connected({segment}) - {segment}
            for h in homes[other]
        ]:
            yield *segment, len(lost), residents(lost)


@returns(
    "way_id bigint, seq int, forward boolean, speed_kmh double, length_mm bigint, weight_ms bigint,"
    " comfort_weight bigint, dst_barrier boolean"
)
def custom_profile_settings(w):
    profile = {"visitor": True}
    tags = {way["way_id"]: get_tags(way) for way in w.ways}
    network = Streets(w.nodes, w.ways, profile)
    for (way_id, seq, forward), edge in network.edges.items():
        speed = float(streets.get_direction_speed(tags[way_id], forward, profile))
        comfort = edge.weight
        if factor := streets.VISITOR_COMFORT_FACTORS.get(tags[way_id].get("highway")):
            comfort = math.floor(edge.length * Fraction(factor) + Fraction(1, 2))
        barrier = streets.node_flags(get_tags(network.nodes[edge.dst]), profile)[1]
        yield way_id, seq, forward, speed, edge.length, edge.weight, comfort, barrier
