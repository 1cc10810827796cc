"""In-memory input tables, with cached intermediate results shared by the reference checks."""

import json
import math
from collections import Counter, defaultdict
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force import files, geometry
from tests.brute_force.files import KINDS
from tests.brute_force.streets import Streets, get_tags


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def project_valid_points(points):
    """Return the points with valid coordinates, adding their projected position as ``at``."""
    return [
        {**p, "at": geometry.albers(p["lon"], p["lat"])}
        for p in points
        if geometry.placed(p)
    ]


def pairs(stops, houses, radius=500):
    """Return (stop, house, Euclidean distance) for all valid point pairs within the radius."""
    houses = project_valid_points(houses)
    positions = np.array([house["at"] for house in houses], dtype=complex)
    return [
        (stop, houses[index], abs(houses[index]["at"] - stop["at"]))
        for stop in project_valid_points(stops)
        for index in np.flatnonzero(np.abs(positions - stop["at"]) <= radius)
    ]


def minima(streets, candidates):
    """Return the minimum walking distance in metres per house id, defaulting to infinity."""
    min_distances = defaultdict(lambda: math.inf)
    for stop, house, *_ in candidates:
        if (millimetres := streets.walk(stop, house)[2]) is not None:
            min_distances[house["house_id"]] = min(
                min_distances[house["house_id"]], millimetres / 1000
            )
    return min_distances


def references(kind, row):
    if kind == "way":
        return [("node", node) for node in row["node_ids"] or ()]
    members = row.get("members", ())
    return [
        (member["type"], member["ref"]) if member else (None, None)
        for member in members
    ]


def highway_objects(objects):
    """Return highway ways and relations plus their transitive references, keyed by (kind, id)."""
    matches = [
        k for k, row in objects.items() if k[0] != "node" and "highway" in get_tags(row)
    ]
    selected_keys = geometry.closure(
        matches, lambda k: objects.keys() & references(k[0], objects[k])
    )
    return {key: objects[key] for key in selected_keys}


def build_street_network(objects):
    return Streets(
        *([row for k, row in objects.items() if k[0] == kind] for kind in KINDS[:2])
    )


def response_status(row):
    def is_number(value):
        return type(value) in (int, float)

    def has_matching_length(values, ids):
        return isinstance(values, list) and len(values) == len(ids)

    if row["http_status"] != 200:
        return "no_connection" if row["http_status"] is None else "http_error"
    try:
        body = json.loads(row["body"], parse_constant=int)
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(body, dict):
        return "bad_json"
    if body.get("code") != "Ok":
        return "not_ok"
    is_valid = has_matching_length(body.get("distances"), row["stop_ids"]) and all(
        has_matching_length(matrix_row, row["house_ids"])
        and all(cell is None or is_number(cell) for cell in matrix_row)
        for matrix_row in body["distances"]
    )
    for side, id_column in (("sources", "stop_ids"), ("destinations", "house_ids")):
        is_valid = is_valid and has_matching_length(body.get(side), row[id_column])
        is_valid = is_valid and all(
            isinstance(p, dict) and is_number(p.get("distance")) for p in body[side]
        )
    return "ok" if is_valid else "bad_shape"


def response_cells(row):
    """Yield (row, column, stop id, house id, distance) for each cell of a valid response."""
    body = json.loads(row["body"])
    for i, matrix_row in enumerate(body["distances"]):
        for j, cell in enumerate(matrix_row):
            snap_distance = (
                body["sources"][i]["distance"] + body["destinations"][j]["distance"]
            )
            distance = None if cell is None else round(float(cell + snap_distance), 3)
            yield i, j, row["stop_ids"][i], row["house_ids"][j], distance


class World:
    def __init__(self, folder):
        def read_rows(name):
            return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

        def read_deduplicated(name, *key_columns):
            return list(
                {
                    tuple(row[k] for k in key_columns): row for row in read_rows(name)
                }.values()
            )

        self.folder = str(folder)
        self.nodes, self.ways, self.relations = (
            read_rows(f"osm_{kind}s") for kind in KINDS
        )
        self.houses = read_rows("houses")
        self.stops = read_rows("stops")
        self.profiles = read_rows("walk_profiles")
        self.responses = read_deduplicated("matrix_responses", "request_id", "attempt")
        self.feature_changes = read_deduplicated("feature_changes", "change_id")
        self.way_changes = read_deduplicated("way_changes", "change_id")
        self.blocks = {
            row["file_name"]: files.map_blocks(row["content"])
            for row in read_rows("map_files")
        }
        self.extracts = {
            name: files.map_objects(blocks) for name, blocks in self.blocks.items()
        }
        self.features = [
            feature
            for row in read_rows("layer_files")
            for feature in files.layer_features(**row)
        ]
        polygons_by_area = {
            row["area_id"]: geometry.area_polygons(row["geojson"])
            for row in read_rows("crop_areas")
        }
        self.areas = {area: parts for area, parts in polygons_by_area.items() if parts}

    def in_areas(self, points):
        """Return the valid points in each area, with the first containing polygon as ``part``."""
        points, points_by_area = [
            point for point in points if geometry.placed(point)
        ], {}
        lons, lats = (
            np.array([point[axis] for point in points]) for axis in ("lon", "lat")
        )
        for area, parts in self.areas.items():
            first_part = {}
            for part, rings in reversed(list(enumerate(parts))):
                first_part |= dict.fromkeys(
                    np.flatnonzero(geometry.points_in_rings(rings, lons, lats)), part
                )
            points_by_area[area] = [
                {**points[index], "part": part} for index, part in first_part.items()
            ]
        return points_by_area

    def objects(self, ways=None):
        tables = zip(
            KINDS, (self.nodes, self.ways if ways is None else ways, self.relations)
        )
        return {
            (kind, row[f"{kind}_id"]): row for kind, table in tables for row in table
        }

    def crops(self, ways=None):
        objects = self.objects(ways)
        parents = defaultdict(list)
        objects_by_area = {}
        for key, row in objects.items():
            for target in references(key[0], row):
                parents[target].append(key)
        for area, nodes in self.area_nodes.items():
            inside_nodes = {("node", node["node_id"]) for node in nodes}
            parent_ways = {
                parent
                for node in inside_nodes
                for parent in parents[node]
                if parent[0] == "way"
            }
            way_nodes = {
                node for way in parent_ways for node in references("way", objects[way])
            }
            selected_keys = geometry.closure(
                inside_nodes | parent_ways | (way_nodes & objects.keys()),
                lambda key: [
                    parent for parent in parents[key] if parent[0] == "relation"
                ],
            )
            objects_by_area[area] = {key: objects[key] for key in selected_keys}
        return objects_by_area

    @cached_property
    def area_nodes(self):
        return self.in_areas(self.nodes)

    @cached_property
    def area_houses(self):
        return self.in_areas(self.houses)

    @cached_property
    def area_maps(self):
        return {
            area: highway_objects(objects) for area, objects in self.crops().items()
        }

    @cached_property
    def area_streets(self):
        return {
            area: build_street_network(objects)
            for area, objects in self.area_maps.items()
        }

    @cached_property
    def streets(self):
        return Streets(self.nodes, self.ways)

    @cached_property
    def pairs(self):
        return pairs(self.stops, self.houses)

    @cached_property
    def candidates(self):
        return group_by(self.pairs, lambda pair: pair[1]["house_id"])

    @cached_property
    def distance(self):
        return minima(self.streets, self.pairs)

    @cached_property
    def rankings(self):
        """Map each reachable house id to (millimetres, stop id, stop, house), nearest first."""
        walks = [
            (self.streets.walk(s, h)[2], s["stop_id"], s, h) for s, h, _ in self.pairs
        ]
        routed = sorted(
            (walk for walk in walks if walk[0] is not None), key=lambda w: w[:2]
        )
        return dict(group_by(routed, lambda walk: walk[3]["house_id"]))

    @cached_property
    def out_of_range(self):
        return [
            house
            for house in project_valid_points(self.houses)
            if not self.candidates.get(house["house_id"])
        ]

    @cached_property
    def clusters(self):
        """Map each cluster id to its stops, sorted by stop id."""
        edges = [
            (left["stop_id"], right["stop_id"])
            for left, right, _ in pairs(self.stops, self.stops)
            if geometry.in_polygon_buffer(right["at"] - left["at"], 1000 / 3, 16)
        ]
        stops = sorted(
            project_valid_points(self.stops), key=lambda stop: stop["stop_id"]
        )
        cluster_by_stop = geometry.groups([stop["stop_id"] for stop in stops], edges)
        return group_by(stops, lambda stop: cluster_by_stop[stop["stop_id"]])

    @cached_property
    def cluster_houses(self):
        cluster_by_stop = {
            s["stop_id"]: c for c, stops in self.clusters.items() for s in stops
        }
        return {
            (cluster_by_stop[stop["stop_id"]], house["house_id"])
            for stop, house, _ in self.pairs
            if geometry.distance_to_buffer(house["at"] - stop["at"], 500 / 3, 16) <= 250
        }

    @cached_property
    def batches(self):
        """Return the batch assignments as (stop, cluster id, position, batch, anchor id)."""
        assignments = []
        for cluster, house_count in Counter(
            cluster for cluster, _ in self.cluster_houses
        ).items():
            batch_size = max(100_000 // house_count, 1)
            stops = self.clusters[cluster]
            for i, stop in enumerate(stops):
                assignments.append(
                    (
                        stop,
                        cluster,
                        i,
                        i // batch_size,
                        stops[i - i % batch_size]["stop_id"],
                    )
                )
        return assignments

    @cached_property
    def anchor_pairs(self):
        """Return (stop, house, anchor id) for each house near the anchor of a stop's batch."""
        nearby_pairs = [
            (s, h)
            for s, h, _ in self.pairs
            if geometry.in_polygon_buffer(h["at"] - s["at"], 500, 20)
        ]
        nearby_pairs = group_by(nearby_pairs, lambda pair: pair[0]["stop_id"])
        return [
            (stop, h, anchor)
            for stop, *_, anchor in self.batches
            for _, h in nearby_pairs[anchor]
        ]

    @cached_property
    def accepted_responses(self):
        valid_responses = [
            r
            for r in self.responses
            if response_status(r) == "ok" and r["attempt"] <= 10
        ]
        requests = group_by(valid_responses, lambda row: row["request_id"]).values()
        return [min(attempts, key=lambda row: row["attempt"]) for attempts in requests]

    def features_after(self, layer):
        """Return the houses or stops after applying the change feed, each with its ``change_id``."""
        key = f"{layer}_id"
        state = {
            row[key]: {**row, "change_id": None} for row in getattr(self, f"{layer}s")
        }
        layer_changes = [
            change for change in self.feature_changes if change["layer"] == layer
        ]
        for change in sorted(
            layer_changes,
            key=lambda change: (change["changed_at"], change["change_id"]),
        ):
            status, lon, lat = geometry.to_wgs84(
                change["x"], change["y"], change["crs"]
            )
            feature_id = change["feature_id"]
            if change["op"] == "delete":
                state.pop(feature_id, None)
            elif change["op"] == "put" and status == "ok":
                state[feature_id] = {
                    key: feature_id,
                    "lon": lon,
                    "lat": lat,
                    "change_id": change["change_id"],
                }
        return list(state.values())

    @cached_property
    def way_edits(self):
        """Map each way id to its puts and deletes newer than the stored version, in version order."""
        stored_versions = {way["way_id"]: way["version"] for way in self.ways}
        applicable_changes = [
            change
            for change in sorted(
                self.way_changes, key=lambda c: (c["version"], c["change_id"])
            )
            if change["op"] in ("put", "delete")
            and change["version"] > stored_versions.get(change["way_id"], -math.inf)
        ]
        return dict(group_by(applicable_changes, lambda change: change["way_id"]))

    @cached_property
    def ways_after(self):
        unchanged = [
            {**w, "change_id": None}
            for w in self.ways
            if w["way_id"] not in self.way_edits
        ]
        upserts = [
            edits[-1] for edits in self.way_edits.values() if edits[-1]["op"] == "put"
        ]
        return unchanged + [
            {**way, "node_ids": way["node_ids"] or []} for way in upserts
        ]
