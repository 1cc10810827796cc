"""Pedestrian routing: access and speed rules, edges, turns, snapping and edge-based Dijkstra."""

import heapq
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np

from tests.brute_force.geometry import albers, closure, groups, haversine_mm, placed

ROUTABLE_TAG_KEYS = "highway bridge route leisure man_made railway platform amenity public_transport".split()
DENIED_ACCESS_VALUES = ["no", "agricultural", "forestry", "private", "delivery"]
WALKABLE_HIGHWAYS = (
    """primary primary_link secondary secondary_link tertiary tertiary_link unclassified
    residential road living_street service track path pedestrian footway pier""".split()
)
WALKABLE_NON_HIGHWAY_TAGS = "railway=platform amenity=parking amenity=parking_entrance man_made=pier leisure=track"
SURFACE_SPEED_FACTORS = {"0.85": "fine_gravel gravel pebblestone", "0.75": "mud sand"}
COMFORT_FACTORS = {
    "1.05": "path",
    "1.1": "track",
    "1.2": "service",
    "2": "cycleway living_street steps",
    "2.5": "residential road unclassified secondary secondary_link tertiary tertiary_link",
    "4": "primary primary_link trunk trunk_link",
    "6": "motorway motorway_link",
}
VISITOR_SPEEDS = {
    "railway=platform": "3",
    "public_transport=platform": "3.5",
    "leisure=park": "4",
}
VISITOR_COMFORT_FACTORS = {
    "footway": "0.9",
    "residential": "1.5",
    "primary": "3",
    "steps": "5",
}


class Edge(NamedTuple):
    src: int
    dst: int
    length: int
    weight: int
    startpoint: bool
    restricted: bool


def get_tags(row):
    return {
        key: value
        for key, value in dict(row["tags"] or {}).items()
        if value is not None
    }


def get_setting(profile, name, default):
    value = profile.get(name)
    is_invalid = value is None or (
        isinstance(value, float) and not math.isfinite(value)
    )
    return default if is_invalid or (name.endswith("_ms") and value < 0) else value


def access_keys(profile):
    return ["access", "foot"] if profile.get("visitor") else ["foot", "access"]


def node_flags(tags, profile):
    access = next((tags[key] for key in access_keys(profile) if key in tags), None)
    if access is not None:
        is_barrier = access in get_setting(
            profile, "access_blacklist", DENIED_ACCESS_VALUES
        )
    else:
        blocking_barriers = set(
            get_setting(profile, "barrier_blacklist", ["yes", "wall", "fence"])
        ) - {None}
        is_barrier = (
            tags.get("barrier") in blocking_barriers and tags.get("bollard") != "rising"
        )
    return access, is_barrier, tags.get("highway") == "traffic_signals"


def way_status(tags, is_visitor=False):
    if not any(key in tags for key in ROUTABLE_TAG_KEYS):
        return "no_key"
    if is_visitor:
        return "toll" if tags.get("toll") == "yes" else "considered"
    is_impassable = (
        tags.get("status") == "impassable" or tags.get("impassable") == "yes"
    )
    return "impassable" if is_impassable else "considered"


def direction_access(tags, forward, profile):
    direction = "forward" if forward else "backward"
    keys = [
        name for key in access_keys(profile) for name in (f"{key}:{direction}", key)
    ]
    access = next((tags[key] for key in keys if key in tags), None)
    is_denied = access is not None and access in get_setting(
        profile, "access_blacklist", DENIED_ACCESS_VALUES
    )
    against_oneway = tags.get("oneway:foot") in (
        ["-1"] if forward else ["yes", "1", "true"]
    )
    status = way_status(tags, profile.get("visitor"))
    return access, status == "considered" and not is_denied and not against_oneway


def get_direction_speed(tags, forward, profile):
    """Return the speed in km/h as an exact Decimal, or None if the direction is not walkable."""

    def get_speed_table(key):
        entries = dict(profile.get(f"{key}_speeds") or {}).items()
        return {
            k: Decimal(str(v)) for k, v in entries if v is not None and math.isfinite(v)
        }

    access, is_open = direction_access(tags, forward, profile)
    base_speed = Decimal(str(get_setting(profile, "walking_speed", 5)))
    highway_speeds = (
        dict.fromkeys(WALKABLE_HIGHWAYS, base_speed)
        | {"steps": base_speed / 2}
        | get_speed_table("highway")
    )
    tag_speeds = dict.fromkeys(WALKABLE_NON_HIGHWAY_TAGS.split(), base_speed)
    tag_speeds = VISITOR_SPEEDS if profile.get("visitor") else tag_speeds
    if not is_open:
        return None
    if tags.get("route") == "ferry":
        speed = Decimal(12 if profile.get("visitor") else 5)
    elif tags.get("bridge") in get_speed_table("bridge"):
        speed = get_speed_table("bridge")[tags["bridge"]]
    elif tags.get("highway") in highway_speeds:
        speed = highway_speeds[tags["highway"]]
    elif matches := [
        kmh for tag, kmh in tag_speeds.items() if tuple(tag.split("=")) in tags.items()
    ]:
        speed = Decimal(matches[0])
    elif access is not None:
        speed = base_speed
    else:
        return None
    caps = {key: get_speed_table(key) for key in ("surface", "tracktype", "smoothness")}
    for factor, surfaces in SURFACE_SPEED_FACTORS.items():
        caps["surface"] = (
            dict.fromkeys(surfaces.split(), base_speed * Decimal(factor))
            | caps["surface"]
        )
    speed = min(
        [speed, *(caps[key][tags[key]] for key in caps if tags.get(key) in caps[key])]
    )
    speed = speed.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return speed if speed > 0 else None


def walkable(row):
    return any(
        get_direction_speed(get_tags(row), forward, {}) for forward in (True, False)
    )


class Streets:
    """A routing graph. The profile holds settings and optional "comfort", "open", "night" or "visitor" flags."""

    def __init__(self, nodes, ways, profile=None):
        self.profile = profile or {}
        self.nodes = {node["node_id"]: node for node in nodes if placed(node)}
        self.edges = {}
        for way in ways:
            for forward in (True, False):
                self._add_edges(way, forward)
        self.snap, self.labels = cache(self._snap), cache(self._labels)

    def _add_edges(self, way, forward):
        tags = get_tags(way)
        speed = get_direction_speed(tags, forward, self.profile)
        if speed is None:
            return
        if self.profile.get("night") and tags.get("lit") == "no":
            speed = min(speed, 3)
        weight_per_mm = Fraction(36, 10) / Fraction(speed)
        for factor, highways in COMFORT_FACTORS.items():
            if self.profile.get("comfort") and tags.get("highway") in highways.split():
                weight_per_mm = Fraction(factor)
        access = direction_access(tags, forward, self.profile)[0]
        restricted = access is not None and access in get_setting(
            self.profile, "restricted_access", []
        )
        for seq, (a, b) in enumerate(zip(way["node_ids"], way["node_ids"][1:])):
            if a != b and a in self.nodes and b in self.nodes:
                length = int(haversine_mm(*self.degrees(a), *self.degrees(b)))
                weight = math.floor(length * weight_per_mm + Fraction(1, 2))
                endpoints = (a, b) if forward else (b, a)
                edge = Edge(
                    *endpoints, length, weight, tags.get("route") != "ferry", restricted
                )
                self.edges[way["way_id"], seq, forward] = edge

    def degrees(self, node_id):
        return self.nodes[node_id]["lon"], self.nodes[node_id]["lat"]

    @cached_property
    def turns(self):
        """Map each edge to its allowed successors, each with (is_u_turn, penalty, weight)."""
        out_edges = defaultdict(list)
        turns = {key: {} for key in self.edges}
        for key, edge in self.edges.items():
            out_edges[edge.src].append(key)
        is_night = self.profile.get("night")
        for key, edge in self.edges.items():
            tags = get_tags(self.nodes[edge.dst])
            _, is_barrier, is_signal = node_flags(tags, self.profile)
            is_barrier = is_barrier or (is_night and tags.get("barrier") == "gate")
            for next_key in out_edges[edge.dst]:
                is_u_turn = next_key[:2] == key[:2]
                if is_barrier and not is_u_turn and not self.profile.get("open"):
                    continue
                setting_name = "signal_ms" if is_signal else "u_turn_ms"
                penalty = (
                    get_setting(self.profile, setting_name, 2000)
                    if is_signal or is_u_turn
                    else 0
                )
                penalty += 1000 if is_night and next_key[0] != key[0] else 0
                enters_restricted = (
                    self.edges[next_key].restricted and not edge.restricted
                )
                access_penalty = (
                    3_000_000
                    if enters_restricted
                    and self.profile["weight_name"] == "routability"
                    else 0
                )
                turns[key][next_key] = is_u_turn, penalty, penalty + access_penalty
        return turns

    @cached_property
    def islands(self):
        node_pairs = [edge[:2] for edge in self.edges.values()]
        return groups({node for pair in node_pairs for node in pair}, node_pairs)

    @cached_property
    def strong_roots(self):
        """Map each edge to the smallest edge key in its strongly connected component."""
        predecessors, roots = defaultdict(list), {}
        for key, successors in self.turns.items():
            for next_key in successors:
                predecessors[next_key].append(key)
        for key in sorted(self.edges):
            if key not in roots:
                reachable = closure(
                    [key], lambda k: [e for e in self.turns[k] if e not in roots]
                )
                component = closure(
                    [key],
                    lambda k, reachable=reachable: [
                        e for e in predecessors[k] if e in reachable
                    ],
                )
                roots |= dict.fromkeys(component, key)
        return roots

    @cached_property
    def _start_segments(self):
        endpoints = {
            k[:2]: e[:2] if k[2] else e[1::-1]
            for k, e in self.edges.items()
            if e.startpoint
        }
        keys = sorted(endpoints)
        lon_lat = np.array(
            [[complex(*self.degrees(node)) for node in endpoints[key]] for key in keys]
        )
        projected = np.array(
            [[albers(*self.degrees(node)) for node in endpoints[key]] for key in keys]
        )
        return keys, lon_lat.T, projected.T

    def _snap(self, lon, lat):
        """Return (way_id, seq, fraction, distance_mm) for the nearest segment, or None if there are none."""
        keys, lon_lat, projected = self._start_segments
        if not keys:
            return None
        lon, lat = (
            math.copysign(math.floor(abs(v) * 1e5 + 0.5) / 1e5, v) for v in (lon, lat)
        )
        direction = projected[1] - projected[0]
        offset = albers(lon, lat) - projected[0]
        length_sq = direction.real * direction.real + direction.imag * direction.imag
        dot = offset.real * direction.real + offset.imag * direction.imag
        fraction = np.clip(dot / np.where(length_sq == 0, 1, length_sq), 0, 1)
        snapped = lon_lat[0] + fraction * (lon_lat[1] - lon_lat[0])
        distances = haversine_mm(lon, lat, snapped.real, snapped.imag)
        nearest = distances.argmin()
        return *keys[nearest], float(fraction[nearest]), int(distances[nearest])

    def offsets(self, snap):
        """Map each edge of the snapped segment to its weight and length up to the snap point."""
        edge_offsets = {}
        for forward in (True, False) if snap else ():
            if edge := self.edges.get((*snap[:2], forward)):
                totals = edge.weight, edge.length
                partials = [math.floor(snap[2] * total + 0.5) for total in totals]
                remainders = [
                    total - partial for total, partial in zip(totals, partials)
                ]
                edge_offsets[*snap[:2], forward] = partials if forward else remainders
        return edge_offsets

    def _labels(self, snap):
        """Run Dijkstra from a snap point, returning the minimum costs to enter (via a turn) and exit each edge."""
        entry_costs, exit_costs, heap = {}, {}, []
        for key, (weight, length) in self.offsets(snap).items():
            heapq.heappush(
                heap,
                (self.edges[key].weight - weight, self.edges[key].length - length, key),
            )
        while heap:
            weight, length, key = heapq.heappop(heap)
            if key in exit_costs:
                continue
            exit_costs[key] = weight, length
            for next_key, (_, _, turn_weight) in self.turns[key].items():
                if (
                    next_key not in entry_costs
                    or (weight + turn_weight, length) < entry_costs[next_key]
                ):
                    entry_costs[next_key], edge = (
                        weight + turn_weight,
                        length,
                    ), self.edges[next_key]
                    heapq.heappush(
                        heap,
                        (
                            weight + turn_weight + edge.weight,
                            length + edge.length,
                            next_key,
                        ),
                    )
        return entry_costs, exit_costs

    def endings(self, source, target):
        """Yield (cost, last_edge, is_direct) for each candidate route between two snap points."""
        source_offsets = self.offsets(source)
        entry_costs = self.labels(source)[0]
        for key, (weight, length) in self.offsets(target).items():
            if key in entry_costs:
                yield (
                    entry_costs[key][0] + weight,
                    entry_costs[key][1] + length,
                ), key, False
            if key in source_offsets and (
                target[2] >= source[2] if key[2] else target[2] <= source[2]
            ):
                yield (
                    weight - source_offsets[key][0],
                    length - source_offsets[key][1],
                ), key, True

    def walk(self, origin, destination):
        """Return the best route's (weight, length, door-to-door mm), all None if there is no route."""
        source, target = (
            self.snap(point["lon"], point["lat"]) for point in (origin, destination)
        )
        best_cost = min(
            (cost for cost, _, _ in self.endings(source, target)), default=None
        )
        return (
            (*best_cost, source[3] + best_cost[1] + target[3])
            if best_cost
            else (None, None, None)
        )

    @cached_property
    def _arriving(self):
        predecessors = defaultdict(list)
        for key, successors in self.turns.items():
            for next_key, (_, _, weight) in successors.items():
                predecessors[next_key].append((key, weight))
        return predecessors

    def ways_walked(self, origin, destination):
        """Return the IDs of the ways that any optimal route traverses for a non-zero length."""
        source, target = (
            self.snap(point["lon"], point["lat"]) for point in (origin, destination)
        )
        best_cost, (entry_costs, exit_costs) = self.walk(origin, destination)[
            :2
        ], self.labels(source)
        ways = set()
        stack = []
        visited = set()
        source_offsets = self.offsets(source)
        for cost, key, is_direct in self.endings(source, target):
            if cost == best_cost:
                ways |= (
                    {key[0]}
                    if (cost if is_direct else self.offsets(target)[key])[1]
                    else set()
                )
                stack += [] if is_direct else [key]
        while stack:
            next_key = stack.pop()
            for key, turn_weight in self._arriving[next_key]:
                if key in visited or key not in exit_costs:
                    continue
                (weight, length), edge = exit_costs[key], self.edges[key]
                if (weight + turn_weight, length) == entry_costs[next_key]:
                    visited.add(key)
                    if (
                        source_offsets.get(key)
                        == [edge.weight - weight, edge.length - length]
                        and length
                    ):
                        ways.add(key[0])
                    if entry_costs.get(key) == (
                        weight - edge.weight,
                        length - edge.length,
                    ):
                        ways |= {key[0]} if edge.length else set()
                        stack.append(key)
        return ways

    def cost_along(self, origin, destination, node_path):
        """Return the minimum cost of a route through exactly the given nodes, or None if there is none."""
        source, target = (
            self.snap(point["lon"], point["lat"]) for point in (origin, destination)
        )
        if not node_path:
            return min(
                (
                    cost
                    for cost, _, is_direct in self.endings(source, target)
                    if is_direct
                ),
                default=None,
            )
        states = {
            (key, -weight, -length)
            for key, (weight, length) in self.offsets(source).items()
        }
        for node in node_path:
            states = {
                (
                    next_key,
                    weight + self.edges[key].weight + turn_weight,
                    length + self.edges[key].length,
                )
                for key, weight, length in states
                if self.edges[key].dst == node
                for next_key, (_, _, turn_weight) in self.turns[key].items()
            }
        target_offsets = self.offsets(target)
        costs = (
            (w + target_offsets[key][0], mm + target_offsets[key][1])
            for key, w, mm in states
            if key in target_offsets
        )
        return min(costs, default=None)
