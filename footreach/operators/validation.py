"""Data quality checks for points and street maps, to run before downstream processing."""

from pyspark.sql import DataFrame

from footreach.functions.geodesy import has_valid_coordinates
from footreach.operators.areas import AreaIndex
from footreach.operators.extracts import list_objects, way_nodes
from footreach.operators.frames import aggregate, join_lookup, union_all
from footreach.operators.network import Network
from footreach.sources.tables import StreetMap

POINT_STATUS_EXPR = f"""CASE
    WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'missing'
    WHEN {has_valid_coordinates()} THEN 'ok'
    ELSE 'out_of_range' END"""


def as_features(houses: DataFrame, stops: DataFrame, *extra_cols: str) -> DataFrame:
    """Union houses and stops into one table of ``layer``, ``feature_id``, ``lon`` and ``lat``."""
    return union_all(
        points.selectExpr(
            f"'{layer}' AS layer",
            f"{layer}_id AS feature_id",
            "lon",
            "lat",
            *extra_cols,
        )
        for layer, points in (("house", houses), ("stop", stops))
    )


def check_points(features: DataFrame) -> DataFrame:
    """Return each feature's ``status`` and, if 'ok', the count of its layer's features at its position."""
    key_cols = ["lon", "lat", "layer"]
    valid_features = features.where(has_valid_coordinates())
    position_counts = aggregate(
        valid_features, key_cols, "count(*) AS n_stacked", "min(feature_id) AS first_id"
    )
    return join_lookup(
        features, position_counts.where("n_stacked > 1"), key_cols
    ).selectExpr(
        "layer",
        "feature_id",
        f"{POINT_STATUS_EXPR} AS status",
        f"if({has_valid_coordinates()}, coalesce(n_stacked, 1L), NULL) AS n_stacked",
        f"if({has_valid_coordinates()}, coalesce(first_id, feature_id), NULL) AS first_id",
    )


def map_problems(street_map: StreetMap) -> DataFrame:
    """Return one row per invalid object and ``problem``, with the count ``n`` of offending entries."""
    nodes, ways, relations = street_map

    def to_problem_rows(
        df: DataFrame, kind: str, problem: str, count_expr: str = "1"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id object_id",
            f"'{problem}' problem",
            f"bigint({count_expr}) n",
        )

    repeat_count_expr = "size(filter(node_ids, (id, i) -> id = get(node_ids, i - 1)))"
    node_ids = nodes.select("node_id").hint("merge")
    missing_nodes = way_nodes(ways, ["way_id"]).join(node_ids, "node_id", "left_anti")
    members = relations.selectExpr(
        "relation_id", "explode(members) AS member"
    ).selectExpr("relation_id", "member.type AS kind", "member.ref AS object_id")
    objects = list_objects(street_map).hint("merge")
    missing_members = members.join(objects, ["object_id", "kind"], "left_anti")
    problem_dfs = [
        to_problem_rows(
            nodes.where(f"NOT {has_valid_coordinates()}"), "node", "unplaced"
        ),
        to_problem_rows(ways.where("size(node_ids) < 2"), "way", "too_short"),
        to_problem_rows(ways, "way", "repeated_node", repeat_count_expr).where("n > 0"),
        to_problem_rows(
            missing_nodes.groupBy("way_id").count(), "way", "missing_node", "count"
        ),
        to_problem_rows(_later_copies(ways), "way", "duplicate_way"),
        to_problem_rows(relations.where("size(members) = 0"), "relation", "empty"),
        to_problem_rows(
            missing_members.groupBy("relation_id").count(),
            "relation",
            "missing_member",
            "count",
        ),
    ]
    return union_all(problem_dfs)


def summarise_sources(
    nodes: DataFrame, network: Network, areas: AreaIndex
) -> DataFrame:
    """Return total, routable and out-of-area node counts and the extent for each ``source_name``."""
    nodes_in_areas = areas.locate(nodes.select("node_id", "lon", "lat"))
    node_flags = union_all(
        [
            network.segments.selectExpr(
                "explode(array(node1, node2)) node_id", "true routable"
            ),
            nodes_in_areas.selectExpr("node_id", "true AS inside"),
        ]
    )
    node_flags = aggregate(
        node_flags, ["node_id"], "max(routable) AS routable", "max(inside) AS inside"
    )
    extent_aggs = [
        f"{agg_func}(if({has_valid_coordinates()}, {axis}, NULL)) AS {agg_func}_{axis}"
        for axis in ("lon", "lat")
        for agg_func in ("min", "max")
    ]
    return aggregate(
        nodes.join(node_flags, "node_id", "left"),
        ["source_name"],
        "count(*) AS n_nodes",
        "count(routable) AS n_routable",
        "count_if(inside IS NULL) AS n_outside",
        *extent_aggs,
    )


def _later_copies(ways: DataFrame) -> DataFrame:
    """Return the ways whose node list duplicates that of a way with a smaller id."""
    node_lists = ways.select("way_id", "node_ids")
    node_list_counts = aggregate(
        node_lists, ["node_ids"], "min(way_id) AS first_id", "count(*) AS copies"
    )
    duplicates = node_list_counts.where("copies > 1")
    return join_lookup(node_lists, duplicates, ["node_ids"], "inner").where(
        "way_id > first_id"
    )
