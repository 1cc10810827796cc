"""DuckDB SQL equivalents of selected queries over the input tables, for cross-checking results."""

_DENIED_ACCESS_VALUES = "('no', 'agricultural', 'forestry', 'private', 'delivery')"
_VALID_COORDS_PREDICATE = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"

NODE_FLAGS_SQL = f"""
SELECT node_id, coalesce(tags['foot'], tags['access']) AS access,
    CASE WHEN access IS NOT NULL THEN access IN {_DENIED_ACCESS_VALUES}
        ELSE coalesce(tags['barrier'] IN ('yes', 'wall', 'fence'), false)
            AND tags['bollard'] IS DISTINCT FROM 'rising' END AS barrier,
    tags['highway'] IS NOT DISTINCT FROM 'traffic_signals' AS signal
FROM osm_nodes WHERE cardinality(tags) > 0
"""

WAY_ACCESS_SQL = f"""
SELECT way_id,
    CASE WHEN coalesce(tags['highway'], tags['bridge'], tags['route'], tags['leisure'],
            tags['man_made'], tags['railway'], tags['platform'], tags['amenity'],
            tags['public_transport']) IS NULL THEN 'no_key'
        WHEN tags['status'] = 'impassable' OR tags['impassable'] = 'yes' THEN 'impassable'
        ELSE 'considered' END AS status,
    coalesce(tags['foot:forward'], tags['foot'], tags['access:forward'], tags['access'])
        AS forward_access,
    coalesce(tags['foot:backward'], tags['foot'], tags['access:backward'], tags['access'])
        AS backward_access,
    status = 'considered' AND coalesce(forward_access, '') NOT IN {_DENIED_ACCESS_VALUES}
        AND coalesce(tags['oneway:foot'], '') != '-1' AS forward_open,
    status = 'considered' AND coalesce(backward_access, '') NOT IN {_DENIED_ACCESS_VALUES}
        AND coalesce(tags['oneway:foot'], '') NOT IN ('yes', '1', 'true') AS backward_open
FROM osm_ways
"""

WAY_SPEEDS_SQL = f"""
WITH directions AS (
    SELECT way_id, unnest([true, false]) AS forward,
        unnest([forward_access, backward_access]) AS access,
        unnest([forward_open, backward_open]) AS is_open
    FROM ({WAY_ACCESS_SQL})
), rated AS (
    SELECT way_id, forward, tags['route'] IS DISTINCT FROM 'ferry' AS startpoint,
        CASE WHEN tags['route'] = 'ferry' THEN 5
            WHEN tags['highway'] = 'steps' THEN 2.5
            WHEN tags['highway'] IN ('primary', 'primary_link', 'secondary', 'secondary_link',
                    'tertiary', 'tertiary_link', 'unclassified', 'residential', 'road',
                    'living_street', 'service', 'track', 'path', 'pedestrian', 'footway', 'pier')
                OR tags['railway'] = 'platform'
                OR tags['amenity'] IN ('parking', 'parking_entrance')
                OR tags['man_made'] = 'pier' OR tags['leisure'] = 'track'
                OR access IS NOT NULL THEN 5 END AS base,
        CASE WHEN tags['surface'] IN ('fine_gravel', 'gravel', 'pebblestone') THEN 4.25
            WHEN tags['surface'] IN ('mud', 'sand') THEN 3.75 END AS cap
    FROM directions JOIN osm_ways USING (way_id) WHERE is_open
)
SELECT way_id, forward, if(startpoint, 'walking', 'ferry') AS travel_mode,
    least(base, cap)::DOUBLE AS speed_kmh, startpoint
FROM rated WHERE base IS NOT NULL
"""

WAY_LABELS_SQL = f"""
SELECT way_id, tags['highway'] AS road_class,
    coalesce(ends_with(tags['highway'], '_link'), false) AS is_link,
    coalesce(tags['junction'] IN ('roundabout', 'circular'), false) AS roundabout,
    tags['name'] AS name, tags['ref'] AS ref, tags['name:pronunciation'] AS pronunciation,
    tags['destination'] AS destination
FROM osm_ways WHERE way_id IN (SELECT way_id FROM ({WAY_SPEEDS_SQL}))
"""

EDGES_SQL = f"""
WITH entries AS (
    SELECT way_id, unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1) - 1 AS seq
    FROM osm_ways
), located AS (
    SELECT way_id, seq, node_id, lon, lat
    FROM entries JOIN osm_nodes USING (node_id) WHERE {_VALID_COORDS_PREDICATE}
), segments AS (
    SELECT a.way_id, a.seq::INTEGER AS seq, a.node_id AS node1, b.node_id AS node2,
        floor(2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )) * 1000 + 0.5)::BIGINT AS length_mm
    FROM located a JOIN located b ON a.way_id = b.way_id AND a.seq + 1 = b.seq
    WHERE a.node_id != b.node_id
)
SELECT way_id, seq, forward, if(forward, node1, node2) AS src, if(forward, node2, node1) AS dst,
    length_mm,
    (720 * length_mm + (100 * speed_kmh)::BIGINT) // (200 * speed_kmh)::BIGINT AS weight_ms,
    startpoint
FROM segments JOIN ({WAY_SPEEDS_SQL}) USING (way_id)
"""

TURNS_SQL = f"""
WITH edges AS ({EDGES_SQL}), moves AS (
    SELECT a.way_id AS from_way_id, a.seq AS from_seq, a.forward AS from_forward,
        b.way_id AS to_way_id, b.seq AS to_seq, b.forward AS to_forward, a.dst AS via_node,
        a.way_id = b.way_id AND a.seq = b.seq AS u_turn
    FROM edges a JOIN edges b ON a.dst = b.src
)
SELECT moves.*, if(signal OR u_turn, 2000, 0)::BIGINT AS penalty_ms
FROM moves LEFT JOIN ({NODE_FLAGS_SQL}) ON node_id = via_node
WHERE u_turn OR barrier IS NOT TRUE
"""

ISLANDS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM ({EDGES_SQL})
), labels (node_id, island_id) USING KEY (node_id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(fresh.island_id)
    FROM labels fresh JOIN links ON here = fresh.node_id
        JOIN recurring.labels known ON known.node_id = there
    WHERE fresh.island_id < known.island_id GROUP BY there
)
SELECT node_id, island_id, count(*) OVER (PARTITION BY island_id) AS n_nodes FROM labels
"""

_MAP_OBJECTS_CTE = """
objects AS (
    SELECT 'node' AS kind, node_id AS object_id, false AS matched FROM osm_nodes
    UNION ALL SELECT 'way', way_id, tags['highway'] IS NOT NULL FROM osm_ways
    UNION ALL SELECT 'relation', relation_id, tags['highway'] IS NOT NULL FROM osm_relations
), mentions AS (
    SELECT 'way' AS by_kind, way_id AS by_id, 'node' AS kind, unnest(node_ids) AS object_id
    FROM osm_ways
    UNION ALL SELECT 'relation', relation_id, member.type, member.ref
    FROM (SELECT relation_id, unnest(members) AS member FROM osm_relations)
)"""

HIGHWAY_OBJECTS_SQL = f"""
WITH RECURSIVE {_MAP_OBJECTS_CTE}, kept AS (
    SELECT kind, object_id FROM objects WHERE matched
    UNION SELECT m.kind, m.object_id
    FROM kept JOIN mentions m ON by_kind = kept.kind AND by_id = kept.object_id
)
SELECT kind, object_id, matched FROM kept JOIN objects USING (kind, object_id)
"""

MAP_PROBLEMS_SQL = f"""
WITH {_MAP_OBJECTS_CTE}, problems (kind, object_id, problem, n) AS (
    SELECT by_kind, by_id, if(by_kind = 'way', 'missing_node', 'missing_member'), count(*)
    FROM mentions ANTI JOIN objects USING (kind, object_id) GROUP BY by_kind, by_id
    UNION ALL SELECT 'node', node_id, 'unplaced', if({_VALID_COORDS_PREDICATE}, 0, 1) FROM osm_nodes
    UNION ALL SELECT 'way', way_id, 'too_short', if(len(node_ids) < 2, 1, 0) FROM osm_ways
    UNION ALL SELECT 'way', way_id, 'repeated_node',
        len(list_filter(range(1, len(node_ids)), lambda i: node_ids[i] = node_ids[i + 1]))
    FROM osm_ways
    UNION ALL SELECT 'way', way_id, 'duplicate_way',
        if(way_id > min(way_id) OVER (PARTITION BY node_ids), 1, 0) FROM osm_ways
    UNION ALL SELECT 'relation', relation_id, 'empty', if(len(members) = 0, 1, 0) FROM osm_relations
)
SELECT * FROM problems WHERE n > 0
"""

POINT_CHECKS_SQL = f"""
WITH features AS (
    SELECT 'house' AS layer, house_id AS feature_id, lon, lat FROM houses
    UNION ALL SELECT 'stop', stop_id, lon, lat FROM stops
)
SELECT layer, feature_id,
    CASE WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'missing'
        WHEN {_VALID_COORDS_PREDICATE} THEN 'ok' ELSE 'out_of_range' END AS status,
    if(status = 'ok', count(*) OVER stack, NULL) AS n_stacked,
    if(status = 'ok', min(feature_id) OVER stack, NULL) AS first_id
FROM features WINDOW stack AS (PARTITION BY layer, lon, lat)
"""

_VALID_EDITS_CTE = """
edits AS (
    SELECT DISTINCT c.* FROM way_changes c LEFT JOIN osm_ways w USING (way_id)
    WHERE op IN ('put', 'delete') AND (w.version IS NULL OR w.version < c.version)
)"""

UPDATED_WAYS_SQL = f"""
WITH {_VALID_EDITS_CTE}, winners AS (
    SELECT * FROM edits
    QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC, change_id DESC) = 1
), updated AS (
    SELECT way_id, version, node_ids, tags, change_id FROM winners WHERE op = 'put'
    UNION ALL SELECT way_id, version, node_ids, tags, NULL
    FROM osm_ways ANTI JOIN winners USING (way_id)
)
SELECT way_id, version, coalesce(array_to_string(node_ids, ','), '') AS refs_text,
    coalesce(array_to_string(list_transform(
        list_sort(map_entries(tags)), lambda e: e.key || '=' || e.value), '|'), '') AS tags_text,
    change_id
FROM updated
"""

# Albers projection formulas from Snyder's manual. The cone constants are derived from the three
# rows of the "parallels" CTE: the latitude of origin and the two standard parallels.
_AUTHALIC_Q_EXPR = """(1 - e * e) * (sin(radians(lat)) / (1 - pow(e * sin(radians(lat)), 2))
    + atanh(e * sin(radians(lat))) / e)"""
_ALBERS_CONSTANTS_SQL = f"""
WITH parallels AS (
    SELECT lat, e, {_AUTHALIC_Q_EXPR} AS q,
        pow(cos(radians(lat)), 2) / (1 - pow(e * sin(radians(lat)), 2)) AS m2
    FROM (VALUES (0), (52), (64)) t(lat), (SELECT sqrt(2 * 298.257223563 - 1) / 298.257223563 AS e)
)
SELECT a.e, (a.m2 - b.m2) / (b.q - a.q) AS n, a.m2 + n * a.q AS c,
    6378137 * sqrt(c - n * origin.q) / n AS apex
FROM parallels a, parallels b, parallels origin WHERE (origin.lat, a.lat, b.lat) = (0, 52, 64)
"""


def _project_albers_sql(table_name: str) -> str:
    return f"""
    SELECT * EXCLUDE (e, n, c, apex, rho, theta),
        18500000 + rho * sin(theta) AS x, apex - rho * cos(theta) AS y
    FROM (
        SELECT *, 6378137 * sqrt(c - n * {_AUTHALIC_Q_EXPR}) / n AS rho,
            n * radians(if(lon < -75, lon + 255, lon - 105)) AS theta
        FROM {table_name}, ({_ALBERS_CONSTANTS_SQL}) WHERE {_VALID_COORDS_PREDICATE})"""


PAIRS_IN_RADIUS_SQL = f"""
SELECT stop_id, house_id, sqrt(pow(h.x - s.x, 2) + pow(h.y - s.y, 2)) AS straight_m
FROM ({_project_albers_sql("stops")}) s, ({_project_albers_sql("houses")}) h
WHERE h.x BETWEEN s.x - 500 AND s.x + 500 AND straight_m <= 500
"""

HOUSES_OUT_OF_RANGE_SQL = f"""
SELECT house_id, town_id, residents, stop_id AS nearest_stop_id,
    sqrt(pow(h.x - s.x, 2) + pow(h.y - s.y, 2)) AS straight_m
FROM ({_project_albers_sql("houses")}) h LEFT JOIN ({_project_albers_sql("stops")}) s ON true
WHERE house_id NOT IN (SELECT house_id FROM ({PAIRS_IN_RADIUS_SQL}))
QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY straight_m, stop_id) = 1
"""
