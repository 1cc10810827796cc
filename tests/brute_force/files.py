"""Non-vectorised reference decoders for the OSM PBF, GeoPackage and GeoJSON input files."""

import io
import json
import math
import sqlite3
import struct
import zlib
from collections import defaultdict
from contextlib import closing
from itertools import accumulate

from tests.brute_force.geometry import to_wgs84

KINDS = ("node", "way", "relation")
CRS_BY_SRS_ID = {4326: None, 0: None, -1: None, 3857: "EPSG:3857", 100000: "ALBERS"}


def read_exactly(stream, size):
    if len(data := stream.read(size)) < size:
        raise EOFError
    return data


def read_varint(stream):
    byte = read_exactly(stream, 1)[0]
    return byte if byte < 128 else byte - 128 + 128 * read_varint(stream)


def message(data):
    stream = io.BytesIO(data)
    fields = defaultdict(list)
    while stream.tell() < len(data):
        field_number, wire_type = divmod(read_varint(stream), 8)
        fields[field_number].append(
            read_exactly(stream, read_varint(stream))
            if wire_type
            else read_varint(stream)
        )
    return fields


def decode_packed_varints(chunks):
    stream = io.BytesIO(data := b"".join(chunks))
    while stream.tell() < len(data):
        yield read_varint(stream)


def signed(value):
    return -(value + 1) // 2 if value % 2 else value // 2


def decode_deltas(chunks):
    return list(accumulate(map(signed, decode_packed_varints(chunks))))


def block_objects(block):
    strings = [entry.decode() for entry in message(block[1][0])[1]]

    def build_node(node_id, lat, lon, tags):
        offsets = [
            ((block[field] or [0])[0] + 2**63) % 2**64 - 2**63 for field in (19, 20)
        ]
        lat, lon = (
            (offset + (block[17] or [100])[0] * v) / 1e9
            for offset, v in zip(offsets, (lat, lon))
        )
        return "node", {"node_id": node_id, "lon": lon, "lat": lat, "tags": tags}

    def decode_tags(fields):
        return {
            strings[key]: strings[value]
            for key, value in zip(
                decode_packed_varints(fields[2]), decode_packed_varints(fields[3])
            )
        }

    for group in map(message, block[2]):
        for node in map(message, group[1]):
            yield build_node(
                *(signed(node[field][0]) for field in (1, 8, 9)), decode_tags(node)
            )
        for dense in map(message, group[2]):
            keys_vals = decode_packed_varints(dense[10])
            for values in zip(*(decode_deltas(dense[field]) for field in (1, 8, 9))):
                node_tags = {}
                while key := next(keys_vals, 0):
                    node_tags[strings[key]] = strings[next(keys_vals)]
                yield build_node(*values, node_tags)
        for way in map(message, group[3]):
            yield "way", {
                "way_id": way[1][0],
                "node_ids": decode_deltas(way[8]),
                "tags": decode_tags(way),
            }
        for relation in map(message, group[4]):
            raw_members = zip(
                decode_packed_varints(relation[10]),
                decode_deltas(relation[9]),
                decode_packed_varints(relation[8]),
            )
            members = [
                {"type": KINDS[k], "ref": ref, "role": strings[role]}
                for k, ref, role in raw_members
            ]
            yield "relation", {
                "relation_id": relation[1][0],
                "members": members,
                "tags": decode_tags(relation),
            }


def map_blocks(content):
    """Return a list of (kind, row) per data block of a PBF extract, or no blocks if it is truncated."""
    stream, blocks = io.BytesIO(content), []
    try:
        while stream.tell() < len(content):
            header = message(
                read_exactly(stream, int.from_bytes(read_exactly(stream, 4)))
            )
            blob = message(read_exactly(stream, header[3][0]))
            if header[1] == [b"OSMData"]:
                block = message(blob[1][0] if blob[1] else zlib.decompress(blob[3][0]))
                blocks.append(list(block_objects(block)))
    except EOFError:
        return []
    return blocks


def map_objects(blocks):
    """Deduplicate objects by (kind, id), keeping the first occurrence and its block index."""
    objects = {}
    for block_index, block in enumerate(blocks):
        for kind, row in block:
            objects.setdefault((kind, row[f"{kind}_id"]), row | {"block": block_index})
    return objects


def decode_geometry_blob(blob):
    if blob is None or blob[3] & 16:
        return None
    wkb = blob[8 + 16 * (0, 2, 3, 3, 4)[blob[3] // 2 % 8] :]
    type_code, *position = struct.unpack_from("><"[wkb[0]] + "Idd", wkb, 1)
    if type_code % 1000 != 1:
        return {"type": "Other", "coordinates": [0]}
    return (
        None
        if all(map(math.isnan, position))
        else {"type": "Point", "coordinates": position}
    )


def raw_features(file_name, content):
    if file_name.endswith(".geojson"):
        features = enumerate(json.loads(content)["features"], start=1)
        return [
            (fid, 4326, feature["geometry"], feature["properties"] or {})
            for fid, feature in features
        ]
    if len(content) % int.from_bytes(content[16:18]):
        raise ValueError("the last page is cut off")
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.deserialize(content)
        conn.row_factory = sqlite3.Row
        table, srs_id = conn.execute(
            "SELECT table_name, srs_id FROM gpkg_contents"
        ).fetchone()
        rows = conn.execute(f"SELECT * FROM [{table}]")
        return [
            (row["fid"], srs_id, decode_geometry_blob(row["geom"]), dict(row))
            for row in rows
        ]


def layer_features(file_name, layer, content):
    """Yield a layer file's features with their attributes and status, or nothing if it is unreadable."""
    try:
        features = raw_features(file_name, content)
    except (ValueError, sqlite3.Error):
        return
    for fid, srs_id, geom, attributes in features:
        if srs_id not in CRS_BY_SRS_ID:
            result = "bad_crs", None, None
        elif not geom or not geom["coordinates"]:
            result = "no_geometry", None, None
        elif geom["type"] != "Point":
            result = "not_point", None, None
        else:
            result = to_wgs84(
                *map(float, geom["coordinates"][:2]), CRS_BY_SRS_ID[srs_id]
            )
        base_fields = zip(
            ("file_name", "fid", "layer", "status", "lon", "lat"),
            (file_name, fid, layer, *result),
        )
        yield attributes | dict(base_fields)
