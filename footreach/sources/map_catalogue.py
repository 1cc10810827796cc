"""A persistent block index for map extracts, so that a crop decodes only the blocks it needs.

Pruning by block bounding box is not enough: a crop keeps whole ways, including nodes far outside
the area, and relations, which have no coordinates. The catalogue therefore resolves all references
once, across blocks and files, and lists for each block the grid cells whose crops may need it.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footreach.functions import planar
from footreach.functions.geodesy import has_valid_coordinates
from footreach.functions.sql import double
from footreach.operators.areas import AreaIndex
from footreach.operators.components import propagate_labels
from footreach.operators.extracts import members, way_nodes
from footreach.operators.frames import aggregate, union_all
from footreach.sources.map_files import to_street_map, decode_blocks, read_map_files
from footreach.sources.scratch import short_lived, stage
from footreach.sources.store import CommitLog
from footreach.sources.tables import StreetMap, write_tables

_CELL_SIZE_DEGREES = 1 / 64
_BLOCK_COLUMNS = ("file_name", "offset", "block", "size")
# A hash collision is harmless: it only causes both blocks to be read together.
_BLOCK_KEY_EXPR = "xxhash64(file_name, offset) AS block_key"
_CATALOGUE_TABLES = ("blocks", "cells", "unreadable")


@dataclass(frozen=True)
class MapCatalogue:
    """The block catalogue for ``files``, a DataFrame in the form ``read_map_files`` accepts.

    ``blocks`` locates each block of every readable file. Its ``contents`` column holds the count,
    id range and bounding box per object kind, and ``shadowed`` lists the ordinals of duplicates of
    earlier objects. ``cells`` holds the bounds of the grid cells in which each block is needed.
    """

    files: DataFrame
    blocks: DataFrame
    cells: DataFrame
    unreadable: DataFrame

    def needed_blocks(self, areas: AreaIndex) -> DataFrame:
        """Return the blocks that may contain an object retained by a crop of these areas."""
        return self.blocks.join(areas.touching(self.cells), "block_key", "left_semi")

    def around(self, areas: AreaIndex) -> StreetMap:
        """Return a subset of the merged map that yields the same crops of these areas.

        Each object includes its ``file_name`` and ``block``.
        """
        blocks = self.needed_blocks(areas)
        fields = ("offset", "block", "size", "shadowed")
        if "content" in self.files.columns:
            blocks_by_file = aggregate(
                blocks, ["file_name"], f"collect_list(({', '.join(fields)})) AS own"
            )
            blob_expr = "substring(content, int(one.offset + 1), int(one.size)) AS blob"
            slices_expr = f"transform(own, one -> struct({', '.join(f'one.{n}' for n in fields)}, {blob_expr}))"
            blocks = self.files.join(stage(blocks_by_file, "blocks"), "file_name")
            blocks = blocks.selectExpr("file_name", f"inline({slices_expr})")
        else:
            blocks = blocks.selectExpr("file_name", *fields, "binary(NULL) AS blob")
        blobs = blocks.selectExpr(
            "*", "'OSMData' AS blob_type", "string(NULL) AS reason"
        )
        objects = decode_blocks(blobs)
        error_expr = "raise_error(file_name || ' has changed since it was catalogued: ' || reason)"
        objects = stage(
            objects.where(f"if(reason IS NULL, true, {error_expr})"), "map-objects"
        )
        return to_street_map(objects, "file_name", "block")


def open_catalogue(files: DataFrame, folder: str) -> MapCatalogue:
    """Load the catalogue from a folder, building it first if it is missing or the files changed.

    Files are fingerprinted by name and content, or by the metadata from ``list_files``.
    """
    spark = files.sparkSession
    log = CommitLog(files.sparkSession, folder)
    fingerprint_columns = sorted(
        {"file_name", "content", "length", "modified"}.intersection(files.columns)
    )
    digest_expr = (
        f"sum(CAST(xxhash64({', '.join(fingerprint_columns)}) AS DECIMAL(38, 0)))"
    )
    state, fingerprint = (
        log.latest(),
        files.selectExpr(f"string(nvl({digest_expr}, 0))").first()[0],
    )
    if state.get("fingerprint") != fingerprint:
        build = f"build-{uuid.uuid4().hex}"
        with short_lived(spark):
            write_tables(
                dict(
                    zip(_CATALOGUE_TABLES, _build_catalogue_tables(files), strict=True)
                ),
                f"{folder}/{build}",
            )
        state = log.commit(state, build=build, fingerprint=fingerprint)
    tables = (
        spark.read.parquet(f"{folder}/{state['build']}/{name}")
        for name in _CATALOGUE_TABLES
    )
    return MapCatalogue(files, *tables)


def _build_catalogue_tables(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    decoded = read_map_files(files)
    deduplicated = decoded.firsts()
    cell_size = double(_CELL_SIZE_DEGREES)
    cells = _cells_of_blocks(to_street_map(deduplicated, _BLOCK_KEY_EXPR))
    cells = cells.selectExpr("*", f"(cell + {1 << 31}) >> 32 AS column").selectExpr(
        "block_key",
        f"column * {cell_size} AS west",
        f"(cell - (column << 32)) * {cell_size} AS south",
    )
    cells = cells.selectExpr(
        "*", f"west + {cell_size} AS east", f"south + {cell_size} AS north"
    )
    return _blocks(decoded.objects, deduplicated), cells, decoded.unreadable


def _blocks(objects: DataFrame, deduplicated: DataFrame) -> DataFrame:
    stats_expr = """struct(kind, count(*) n_objects, min(object_id) first_id, max(object_id) last_id,
        min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north) AS content"""
    stats_by_kind = aggregate(objects, [*_BLOCK_COLUMNS, "kind"], stats_expr)
    blocks = aggregate(
        stats_by_kind,
        _BLOCK_COLUMNS,
        "collect_list(content) contents",
        "sum(content.n_objects) n",
    )
    retained_ordinals = aggregate(
        deduplicated, _BLOCK_COLUMNS, "collect_list(ordinal) AS own"
    )
    shadowed_expr = "array_except(sequence(0L, n - 1), nvl(own, array())) AS shadowed"
    blocks = blocks.join(retained_ordinals, list(_BLOCK_COLUMNS), "left")
    return blocks.selectExpr(
        *_BLOCK_COLUMNS, _BLOCK_KEY_EXPR, "contents", shadowed_expr
    )


def _cells_of_blocks(street_map: StreetMap) -> DataFrame:
    """Return (``block_key``, ``cell``) pairs where cropping a node in the cell requires the block."""
    nodes, ways, relations = street_map
    cell_expr = f"if({has_valid_coordinates()}, {planar.point_to_cell_id('lon', 'lat', _CELL_SIZE_DEGREES)}, NULL) AS cell"
    nodes = nodes.selectExpr("node_id", "block_key AS node_block", cell_expr)
    way_node_cells = way_nodes(ways, ["way_id", "block_key"]).join(nodes, "node_id")
    agg_exprs = "collect_set(cell) AS cells", "collect_set(node_block) AS node_blocks"
    way_coverage = stage(
        aggregate(way_node_cells, ["way_id", "block_key"], *agg_exprs), "way-cells"
    )
    way_cells = way_coverage.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")

    # A crop retains a relation if it retains any member, including a node retained through a way.
    member_nodes = members(relations, "node", ["relation_id"])
    member_ways = members(relations, "way", ["relation_id"])
    parent_ways = member_nodes.join(way_nodes(ways, ["way_id"]), "node_id").drop(
        "node_id"
    )
    member_cell_dfs = (
        member_nodes.join(nodes, "node_id"),
        member_ways.unionByName(parent_ways).distinct().join(way_cells, "way_id"),
    )
    seed_labels = union_all(
        df.selectExpr("cell AS label", "relation_id AS vertex")
        for df in member_cell_dfs
    )
    parent_edges = members(
        relations.withColumnRenamed("relation_id", "v"), "relation", ["v"]
    )
    relation_cells = propagate_labels(
        seed_labels.dropna(), parent_edges.withColumnRenamed("relation_id", "u")
    )
    block_cell_dfs = (
        nodes.selectExpr("node_block AS block_key", "cell"),
        way_cells.selectExpr(
            "explode(array_append(node_blocks, block_key)) AS block_key", "cell"
        ),
        relations.join(relation_cells.toDF("cell", "relation_id"), "relation_id"),
    )
    return (
        union_all(df.select("block_key", "cell") for df in block_cell_dfs)
        .dropna()
        .distinct()
    )
