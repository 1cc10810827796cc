"""Writers for the input file formats, implemented from the format specifications."""

import json
import sqlite3
import struct
import zlib
from contextlib import closing

OSM_ELEMENT_TYPES = ("node", "way", "relation")


def varint(value):
    value, encoded = value % (1 << 64), b""
    while value >= 0x80:
        encoded = encoded + bytes([value & 0x7F | 0x80])
        value = value >> 7
    return encoded + bytes([value])


def zigzag_encode(value):
    return 2 * value if value >= 0 else -2 * value - 1


def field(field_number, value):
    """Encode an integer, bytes or a packed list of integers as a protobuf field."""
    if isinstance(value, int):
        return varint(field_number << 3) + varint(value)
    payload = value if isinstance(value, bytes) else b"".join(map(varint, value))
    return varint(field_number << 3 | 2) + varint(len(payload)) + payload


def deltas(values):
    return [
        zigzag_encode(value - previous) for value, previous in zip(values, [0, *values])
    ]


def build_pbf_blob(blob_type, message, compress=True):
    compressed = field(2, len(message)) + field(3, zlib.compress(message))
    body = compressed if compress else field(1, message)
    header = field(1, blob_type.encode()) + field(3, len(body))
    return len(header).to_bytes(4) + header + body


def build_pbf_header(*features):
    required_features = ("OsmSchema-V0.6", "DenseNodes", *features)
    return build_pbf_blob(
        "OSMHeader", b"".join(field(4, name.encode()) for name in required_features)
    )


def build_pbf_block(
    nodes=(), ways=(), relations=(), dense=True, compress=True, step=100, offset=0
):
    """Build an OSM PBF data block.

    Nodes are (id, lon, lat, tags), ways (id, node ids, tags) and relations (id, members, tags).
    """
    string_table = {None: 0}

    def intern_string(text):
        return string_table.setdefault(text, len(string_table))

    def encode_tags(tags):
        return field(2, map(intern_string, tags)) + field(
            3, map(intern_string, tags.values())
        )

    ids = [node[0] for node in nodes]
    lons, lats = (
        [round((node[axis] * 1e9 - offset) / step) for node in nodes] for axis in (1, 2)
    )
    if dense:
        keys_vals = (
            [text for entry in node[3].items() for text in entry] + [None]
            for node in nodes
        )
        columns = (
            field(1, deltas(ids)) + field(8, deltas(lats)) + field(9, deltas(lons))
        )
        node_group = field(
            2,
            columns
            + field(
                10,
                [intern_string(text) for node_tags in keys_vals for text in node_tags],
            ),
        )
    else:
        node_group = b""
        for (node_id, *_, tags), lon, lat in zip(nodes, lons, lats):
            position = field(8, zigzag_encode(lat)) + field(9, zigzag_encode(lon))
            node_group += field(
                1, field(1, zigzag_encode(node_id)) + encode_tags(tags) + position
            )
    way_group = b"".join(
        field(3, field(1, way_id) + encode_tags(tags) + field(8, deltas(refs)))
        for way_id, refs, tags in ways
    )
    relation_group = b""
    for relation_id, members, tags in relations:
        member_fields = field(8, [intern_string(role) for _, _, role in members])
        member_fields += field(9, deltas([ref for _, ref, _ in members]))
        member_fields += field(
            10, [OSM_ELEMENT_TYPES.index(kind) for kind, _, _ in members]
        )
        relation_group += field(
            4, field(1, relation_id) + encode_tags(tags) + member_fields
        )
    message = field(
        1, b"".join(field(1, (text or "").encode()) for text in string_table)
    )
    message += b"".join(
        field(2, group) for group in (node_group, way_group, relation_group)
    )
    if (step, offset) != (100, 0):
        message += field(17, step) + field(19, offset) + field(20, offset)
    return build_pbf_blob("OSMData", message, compress)


def build_geometry_blob(code, layout, *values, order="<", envelope=0, empty=False):
    """Build a GeoPackage geometry blob whose WKB has the given type code and values."""
    flags = (order == "<") | envelope << 1 | empty << 4
    header = struct.pack(f"{order}2sBBi", b"GP", 0, flags, 0) + bytes(
        (0, 32, 48, 48, 64)[envelope]
    )
    return header + struct.pack(f"{order}BI{layout}", order == "<", code, *values)


def point_blob(x, y, **options):
    return build_geometry_blob(1, "2d", x, y, **options)


def build_geopackage(rows, srs_id=4326, columns="address TEXT, residents INTEGER"):
    """Build a serialized GeoPackage from (fid, geometry blob, *attributes) rows."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            f"""
            CREATE TABLE gpkg_contents (table_name TEXT, data_type TEXT, srs_id INTEGER);
            CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, srs_id INTEGER);
            INSERT INTO gpkg_contents VALUES ('my "points"', 'features', {srs_id});
            INSERT INTO gpkg_geometry_columns VALUES ('my "points"', 'geom', {srs_id});
            CREATE TABLE [my "points"] (fid INTEGER PRIMARY KEY, geom GEOMETRY, {columns});"""
        )
        for row in rows:
            connection.execute(
                f'INSERT INTO [my "points"] VALUES ({", ".join("?" * len(row))})', row
            )
        connection.commit()
        return connection.serialize()


def build_feature_collection(features):
    """Build a serialized GeoJSON FeatureCollection from (geometry, properties) pairs."""
    geojson_features = [
        {"type": "Feature", "geometry": geometry, "properties": p}
        for geometry, p in features
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": geojson_features}, ensure_ascii=False
    ).encode()
