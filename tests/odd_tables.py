"""A small synthetic dataset covering the edge cases the jobs must handle.

It has a regular street grid that produces many ties, and dirty rows in every table. The optional
extremes add towns on the antimeridian, on the projection seam and at the pole, and river banks with
a distant bridge or none. All corrupted strings and files are synthetic test data.
"""

import datetime
import json
import math
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footreach.sources.tables import SCHEMAS
from tests import file_builders as files
from tests.brute_force.expected import HOUSE_SCHEMA
from tests.brute_force.geometry import albers

NAN = math.nan
START_TIME = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)
SPEED_TABLES = ("highway", "surface", "tracktype", "smoothness", "bridge")
ALL_SCHEMAS = {
    **SCHEMAS,
    "houses": HOUSE_SCHEMA,
    "stops": "stop_id bigint, lon double, lat double, stop_name string, transit_mode string",
    "walk_profiles": (
        "profile_name string, weight_name string, walking_speed double, "
        + "".join(f"{key}_speeds map<string,double>, " for key in SPEED_TABLES)
        + "barrier_blacklist array<string>, access_blacklist array<string>,"
        " restricted_access array<string>, u_turn_ms int, signal_ms int"
    ),
}

FOOTWAY = {"highway": "footway"}
NODE_TAGS = [
    {},
    {"barrier": "fence"},
    {"barrier": "Fence"},
    {"barrier": "gate"},
    {"barrier": "wall", "access": "customers"},
    {"barrier": "yes", "bollard": "rising"},
    {"barrier": "wall", "foot": None},
    {"access": "private"},
    {"highway": "traffic_signals"},
    {"highway": "traffic_signals", "barrier": "fence"},
]
WAY_TYPE_TAGS = [
    *(
        {"highway": kind}
        for kind in "residential steps primary_link path motorway Footway".split()
    ),
    {"highway": "cycleway", "foot:forward": "yes"},
    {"highway": None, "railway": "platform"},
    {"route": "ferry"},
    {"building": "yes"},
]
WAY_EXTRA_TAGS = [
    {"surface": "gravel"},
    {"surface": "sand", "lit": "no"},
    {"surface": "asphalt", "name": "", "junction": "circular"},
    {"oneway:foot": "yes"},
    {"oneway:foot": "-1"},
    {"oneway": "yes", "name": "Ёлочная 'улица'"},
    {"access": "private"},
    {"access": "destination"},
    {"access:backward": "destination"},
    {"access": "no", "foot:backward": "yes"},
    {"impassable": "yes"},
    {"bridge": "it's ${odd}\\", "tracktype": "grade5"},
]


class TableBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.tables = {name: [] for name in ALL_SCHEMAS}

    def add(self, table, *values):
        """Append a row and return its generated ID. IDs are unordered, and half are negative."""
        row_id = len(self.tables[table]) * 7919 % 10007 - 5000
        self.tables[table].append((row_id, *values))
        return row_id

    def node(self, lon, lat, tags=None):
        return self.add(
            "osm_nodes", (lon + 180) % 360 - 180, lat, tags, f"source-{lat:.0f}"
        )

    def way(self, nodes, tags=FOOTWAY):
        return self.add("osm_ways", nodes, tags, 2)

    def house(self, lon, lat, town_id):
        levels = self.random.choice([None, 1, 2, 9])
        footprint = self.random.randint(300, 5000)
        residents = self.random.choice([None, *[(levels or 1) * footprint // 300] * 5])
        note = self.random.choice(
            [None, "", 'two\n"lines" ́\U0001f3e0', "long " * 3000]
        )
        building = self.random.choice([None, "detached", "apartments"])
        details = (
            building,
            levels,
            Decimal(footprint) / 10,
            residents,
            START_TIME.date(),
            note,
        )
        return self.add("houses", lon, lat, town_id, f"Улица {footprint}", *details)

    def stop(self, lon, lat):
        mode = self.random.choice(["bus", " BUS ", "tram", "", None])
        return self.add(
            "stops", lon, lat, self.random.choice(["", None, "Тополя"]), mode
        )

    def grid_town(self, town_id, lon, lat, columns, rows, oddness):
        choice = self.random.choice
        rand = self.random.random
        coords = {
            (i, j): (lon + i * 0.0016, lat + j * 0.0009)
            for i in range(columns)
            for j in range(rows)
        }
        nodes = {
            cell: self.node(*coord, choice(NODE_TAGS) if rand() < oddness else None)
            for cell, coord in coords.items()
        }
        for (i, j), node in nodes.items():
            for di, dj in ((1, 0), (0, 1)):
                next_cells = [(i + n * di, j + n * dj) for n in (1, 2)]
                tags = choice(WAY_TYPE_TAGS) if rand() < oddness else FOOTWAY
                tags = tags | (choice(WAY_EXTRA_TAGS) if rand() < 1.5 * oddness else {})
                if (i * di + j * dj) % 2 == 0:
                    self.way(
                        [node, *(nodes[cell] for cell in next_cells if cell in nodes)],
                        tags,
                    )

        def sample_position():
            x, y = choice(list(coords.values()))
            if rand() < 0.8:
                x, y = x + rand() * 0.002, y + rand() * 0.001
            return round((x + 180) % 360 - 180, 7), round(y, 7)

        for _ in range(len(nodes)):
            self.house(*sample_position(), town_id)
        for _ in range(len(nodes) // 8 + 1):
            self.stop(*sample_position())
        return nodes

    def river(self, town_id, lon, lat, bridge_tags):
        """Add two river banks, 130 m apart and 22 km long, optionally bridged at the far end."""
        banks = [
            [self.node(lon + dx, lat + n * 0.01) for n in range(21)]
            for dx in (0, 0.002)
        ]
        for bank in (*banks, banks[0][3:9]):
            self.way(bank)
        if bridge_tags is not None:
            self.way(
                [
                    banks[0][-1],
                    self.node(lon + 0.001, lat + 0.2, bridge_tags),
                    banks[1][-1],
                ]
            )
        self.stop(lon, lat + 0.001)
        for dx in (-0.0002, 0.0021, 0.0023):
            self.house(lon + dx, lat + 0.002, town_id)

    def streets_and_points(self):
        nodes = self.grid_town(1, 83.0, 55.0, 11, 9, oddness=0.35)
        self.grid_town(2, 104.9968, 60.0, 5, 5, oddness=0)
        self.grid_town(None, 179.2, 64.0, 4, 3, oddness=0.1)

        colocated = self.node(83.0016, 55.0009)
        invalid = self.add("osm_nodes", 500.0, NAN, {}, "bad")
        self.way(
            [
                nodes[1, 1],
                colocated,
                colocated,
                nodes[2, 2],
                None,
                nodes[3, 3],
                2**62,
                invalid,
                colocated,
            ]
        )
        self.way(
            [nodes[4, 4], nodes[5, 5], nodes[4, 6], nodes[4, 4]],
            FOOTWAY | {"oneway:foot": "1"},
        )
        for spoke in self.random.sample(sorted(nodes.values()), 6):
            self.way([nodes[8, 6], spoke], {"highway": "steps"})
        for node_ids in (
            [],
            [],
            [colocated],
            [nodes[0, 0], nodes[0, 1]],
            [nodes[0, 0], nodes[0, 1]],
        ):
            self.way(node_ids, FOOTWAY if node_ids else None)
        self.way([self.node(83.0002, 54.9999), self.node(83.0002, 54.999)])
        self.way([self.node(90.0, 56.0 + n * 0.005) for n in range(15)])

        for _ in range(40):
            self.house(83.005, 55.003, 1)
        for _ in range(4):
            self.stop(83.0055, 55.0031)
        for n in range(30):
            self.house(90.0 + n % 3 * 0.001, 56.02 + n // 3 * 0.004, 4)
        edge_cases = [
            (None, 1.0),
            (NAN, NAN),
            (83.0, 550.0),
            (0.0, 0.0),
            (-0.0, 0.0),
            (55.0, 83.0),
        ]
        for lon, lat in (
            *edge_cases,
            (50.0, 89.9995),
            (82.995, 55.0),
            (82.9, 55.0),
            (180.0, 64.0),
        ):
            self.house(lon, lat, 7)
        for lon, lat in (*edge_cases[:3], (82.996, 55.001), (120.0, 50.0)):
            self.stop(lon, lat)

    def amenities(self):
        """Add building outlines of every status, bus stops, and ways only some profiles allow."""
        corners = (0, 0), (3, 0), (3, 1), (1, 1), (1, 2), (0, 2)
        ring = [
            self.node(104.9 + east / 1e4, 60.1 + north / 1e4) for east, north in corners
        ]
        for node_ids in (
            ring,
            ring[::-1],
            [*ring[:2], ring[1]],
            [*ring, None],
            [*ring, 2**61],
        ):
            self.way([*node_ids, node_ids[0]], {"building": "house"})
        for node_ids, kind in (
            (ring, "shed"),
            ([None, *ring, None], ""),
            ([*ring, ring[0]], "no"),
        ):
            self.way(node_ids, {"building": kind})
        self.node(104.9, 60.1, {"highway": "bus_stop"})
        self.add("osm_nodes", 104.9, 91.0, {"highway": "bus_stop"}, "bad")
        gate = self.node(104.9, 60.099, {"access": "no", "foot": "yes"})
        for tags in (
            {"leisure": "park"},
            {"public_transport": "platform", "leisure": "park"},
        ):
            self.way([ring[0], gate], tags)
        self.way([ring[1], gate], FOOTWAY | {"toll": "yes"})

    def extremes(self):
        self.grid_town(3, 179.9961, 64.0, 5, 3, oddness=0.1)
        self.grid_town(8, -75.0021, 45.0, 4, 3, oddness=0.1)
        for town_id, bridge_tags in enumerate(
            ({}, None, {"barrier": "fence"}), start=9
        ):
            self.river(town_id, 86.0 + town_id, 56.0, bridge_tags)
        self.way([self.node(10.0, 89.999), self.node(100.0, 89.999)])
        self.stop(60.0, 89.9992)
        self.stop(0.0, 0.0)

    def relations(self):
        ways, nodes = (
            [row[0] for row in self.tables[f"osm_{kind}s"]] for kind in ("way", "node")
        )

        def add_relation(members, tags):
            return self.add(
                "osm_relations",
                [member and (*member, "role") for member in members],
                tags,
            )

        child_id = add_relation(
            [("way", way) for way in ways[:60]] + [("node", nodes[-1])], None
        )
        for depth in range(12):
            child_id = add_relation(
                [("relation", child_id)], FOOTWAY if depth == 9 else {}
            )
        add_relation([], FOOTWAY)
        add_relation(
            [None, ("way", None), ("area", 1), ("way", 2**60), ("node", nodes[100])],
            FOOTWAY,
        )
        self.tables["osm_relations"] += [
            (
                20_001,
                [("relation", 20_002, ""), ("node", nodes[0], "")],
                {"highway": None},
            ),
            (20_002, [("relation", 20_001, ""), ("relation", 20_002, "")], FOOTWAY),
        ]

    def areas(self):
        def box(west, south, east, north):
            return [
                [west, south],
                [east, south],
                [east, north, 12],
                [west, north],
                [west, south],
            ]

        def polygon(*rings):
            return {"coordinates": rings, "type": "Polygon"}

        with_hole = polygon(
            box(82.9, 54.9, 83.01, 55.006), box(83.002, 55.001, 83.005, 55.003)
        )
        parts = [
            [box(104, 59, 105, 61)[::-1]],
            [box(104.999, 59, 106, 61)],
            [box(89, 55, 91, 56.1)],
        ]
        slanted = polygon(
            [[83, 55], [83.02, 55.001], [83.008, 55.004], [83.01, 55.01], [83, 55]]
        )
        shapes = [
            {"type": "Feature", "geometry": with_hole},
            {"type": "MultiPolygon", "coordinates": parts},
            {
                "type": "FeatureCollection",
                "features": [{"geometry": slanted}, {"geometry": with_hole}],
            },
            polygon(box(179, 63, 181, 65)),
            polygon(box(-1, -1, 0, 0)),
            polygon(box(69.9, 57.9, 70.1, 58.002)),
            polygon(box(82, 54, 84, 56)[:-1]),
            polygon(box(82, 54, 84, 56), [[0, 0], [1, 1], [0, 0]]),
            polygon(box(82, 54, "84", 56)),
            polygon(box(82, 54, None, 56)),
            polygon(),
            {"type": "Point", "coordinates": [83, 55]},
            {"type": "FeatureCollection", "features": []},
            [with_hole],
        ]
        texts = [json.dumps(shape) for shape in shapes]
        duplicate_key = texts[0][:-1] + ', "properties": {"name": 1, "name": 2}}'
        texts += [
            duplicate_key,
            duplicate_key + ",1",
            texts[0] + ',"end"',
            texts[0] + " trailing",
        ]
        for text in (*texts, texts[0][:-9], "", None):
            self.add("crop_areas", None, text)

    def profiles(self):
        speed_tables = (
            {"steps": 0.0, "motorway": 4.4, "path": None},
            {"sand": NAN},
            {"grade5": 1.005},
        )
        self.tables["walk_profiles"] += [
            ("as it's shipped", *[None] * 12),
            (
                "slow",
                None,
                4.5,
                *speed_tables,
                {},
                {"it's ${odd}\\": 7.0},
                ["gate", None],
                [],
                None,
                0,
                9000,
            ),
            (
                "polite",
                "routability",
                NAN,
                *[None] * 6,
                ["no"],
                ["private", "destination"],
                -1,
                0,
            ),
        ]

    def moment(self, hours):
        return START_TIME + datetime.timedelta(
            minutes=self.random.randrange(0, hours * 60, 30)
        )

    def responses(self):
        houses = [row[0] for row in self.tables["houses"][:12]] + [None, 2**50]
        stops = [self.tables["stops"][row][0] for row in (0, 1, 14)] + [None, 2]

        def make_body(**overrides):
            matrix = [
                [self.random.choice([None, 80, 100.5, 230.25]) for _ in "abc"]
                for _ in "ab"
            ]
            waypoints = {
                "sources": [{"distance": 5}] * 2,
                "destinations": [{"distance": 1.1}] * 3,
            }
            return json.dumps(
                {"code": "Ok", "distances": matrix, **waypoints, **overrides}
            )

        invalid_bodies = [
            *(
                None,
                "",
                "<html>",
                "null",
                "7",
                f"[{make_body()}]",
                make_body()[:-5],
                make_body() + "}",
            ),
            *(
                make_body().replace('"', "'"),
                make_body(distances=[[NAN] * 3] * 2),
                "{}",
                make_body(code="ok"),
            ),
            *(
                make_body(code=1),
                make_body(distances=[["1", 2, 3]] * 2),
                make_body(distances=[[1, 2, 3], None]),
            ),
            *(
                make_body(distances=[[1, 2]] * 2),
                make_body(sources=[{"distance": 1}, None]),
                make_body(sources=3),
            ),
            *(
                make_body(destinations=[{"distance": True}] * 3),
                make_body(code="NoTable", distances="none"),
            ),
            *(
                make_body() + ',"x":1',
                f"{make_body()},{make_body()}",
                make_body() + "]",
            ),
        ]
        first_responses = [(200, text) for text in invalid_bodies] + [
            (None, None),
            (502, make_body()),
        ]
        for request_id, first_response in enumerate(first_responses):
            ids = self.random.sample(stops, 2), self.random.sample(houses, 3)
            retries = [
                (number, (200, make_body()))
                for number in ([], [2], [2, 3], [11])[request_id % 4]
            ]
            for attempt, response in [(1, first_response), *retries]:
                requested_at = self.moment(6)
                delay = datetime.timedelta(hours=self.random.choice([0, 1, 2, 30, 70]))
                self.tables["matrix_responses"].append(
                    (
                        request_id,
                        attempt,
                        *ids,
                        *response,
                        requested_at,
                        requested_at + delay,
                    )
                )

    def feature_changes(self):
        choice = self.random.choice
        for _ in range(90):
            layer = choice(["house", "house", "stop", "stop", "Stop"])
            feature_id = choice(
                [row[0] for row in self.tables[f"{layer.lower()}s"][:10]]
                + [70_001, 70_002]
            )
            lon = 83 + self.random.random() / 60
            lat = 55 + self.random.random() / 140
            mercator = math.radians(lon), math.asinh(math.tan(math.radians(lat)))
            valid_positions = [
                (lon, lat, None),
                (lon, lat, "EPSG:4326"),
                (albers(lon, lat).real, albers(lon, lat).imag, "ALBERS"),
                (
                    6378137 * (mercator[0] + choice([0, 2 * math.pi])),
                    6378137 * mercator[1],
                    "EPSG:3857",
                ),
            ]
            invalid_positions = [
                (lon, lat, "LOCAL"),
                (lon, 91.0, None),
                (1e9, 0.0, "ALBERS"),
                (0.0, math.inf, "EPSG:3857"),
            ]
            op = choice(["put"] * 6 + ["delete", "delete", "PUT", None])
            position = choice(valid_positions * 3 + invalid_positions)
            self.add(
                "feature_changes",
                layer,
                feature_id,
                op,
                *position,
                self.moment(4),
                self.moment(99),
            )

    def way_changes(self):
        choice = self.random.choice
        ways = self.tables["osm_ways"]
        for _ in range(70):
            way_id = choice([row[0] for row in ways[:8]] + [80_001])
            tags = choice([FOOTWAY, FOOTWAY, FOOTWAY | {"foot": "no"}, None])
            change = choice(
                [("put", choice(ways[:40])[1], tags)] * 4
                + [("delete", None, None), ("PUT", [], {})]
            )
            self.add(
                "way_changes",
                way_id,
                self.random.randint(1, 6),
                *change,
                self.moment(99),
                self.moment(99),
            )

    def input_files(self):
        """Add layer files and three OSM extracts.

        One extract holds a street. The other two duplicate one of its nodes at a wrong position.
        """
        nodes = [(1, 70.0, 58.0, {}), (2, 70.0, 58.004, {})]
        street_pbf = files.build_pbf_header() + files.build_pbf_block(
            nodes, [(1, [1, 2], FOOTWAY)]
        )
        conflicting_pbf = files.build_pbf_header() + files.build_pbf_block(
            [(2, 71.0, 58.0, {})]
        )
        self.tables["map_files"] += [
            ("a.pbf", conflicting_pbf[:-3]),
            ("b.pbf", street_pbf),
            ("c.pbf", conflicting_pbf),
        ]
        houses = [
            (3, files.point_blob(70.0, 58.003), "near", 4),
            (9, files.point_blob(70, 59), "", None),
        ]
        stops = files.build_feature_collection(
            [({"type": "Point", "coordinates": [70, 58.001]}, None)]
        )
        self.tables["layer_files"] += [
            (
                "houses.gpkg",
                "house",
                files.build_geopackage([*houses, (10, None, None, 1)]),
            ),
            ("broken.gpkg", "house", files.build_geopackage(houses)[:-10]),
            ("stops.geojson", "stop", stops),
        ]


def build_tables(seed=1, extremes=False):
    builder = TableBuilder(seed)
    builder.streets_and_points()
    if extremes:
        builder.extremes()
    builder.relations()
    builder.areas()
    builder.profiles()
    builder.responses()
    builder.feature_changes()
    builder.way_changes()
    builder.input_files()
    builder.amenities()
    for feed in ("matrix_responses", "feature_changes", "way_changes"):
        builder.tables[feed] += builder.tables[feed][::4]
    return builder.tables


def write_tables(tables, folder):
    """Write a mapping of table names to row tuples as Parquet. Missing tables are written empty."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)
