"""Export point, pair-line and outline layers for GIS tools and web maps."""

from functools import partial

from pyspark.sql import DataFrame

from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers, Lambert
from footreach.functions.geodesy import has_valid_coordinates, metres
from footreach.operators import clusters, map_layers, outlines, walks, walksheds
from footreach.operators.frames import choose_task_count
from footreach.operators.grids import ZoneGrid, to_zones
from footreach.operators.network import Network
from footreach.operators.routing import Catchments
from footreach.operators.spatial import DEFAULT_RADIUS_M, project
from footreach.session import run_concurrently
from footreach.sources.geojson import read_feature_lines, write_feature_lines
from footreach.sources.geopackage import Layer, read_geopackages, write_geopackages
from footreach.sources.scratch import stage
from footreach.sources.tables import write_table

FORMATS = ("parquet", "geopackage", "geojson")

_POINTS_PER_FILE = 1_000_000


def write_points(
    points: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a table with ``lon`` and ``lat`` to a folder of files, and read it back."""
    spark = points.sparkSession
    if file_format == "parquet":
        return write_table(points, output)
    if file_format == "geopackage":
        write_geopackages(points, output, Layer("points"))
        return read_geopackages(spark, output, points.schema)
    if file_format == "geojson":
        write_feature_lines(points, output)
        return read_feature_lines(spark, output, points.schema)
    raise ValueError(f"unknown format {file_format!r}; choose one of {FORMATS}")


def export_geopackage(points: DataFrame, id_column: str, output: str) -> DataFrame:
    """Write points as GeoPackages, range-partitioned by ``id_column``."""
    num_files = choose_task_count(points, points.count() / _POINTS_PER_FILE)
    return write_points(
        points.repartitionByRange(num_files, id_column), output, "geopackage"
    )


def export_zoned(
    points: DataFrame, id_column: str, output: str, grid: ZoneGrid
) -> None:
    """Write points as GeoPackages in a zone grid, each file with one zone and its CRS definition.

    Points outside all zones are written with a null geometry.
    """
    num_files = choose_task_count(points, points.count() / _POINTS_PER_FILE)
    zoned = to_zones(points, grid).repartitionByRange(num_files, "srs_id", id_column)
    replaced_columns = ("lon", "lat", "zone", "srs_id", "x", "y")
    layer = Layer(
        "points",
        "POINT",
        "if(zone IS NULL, NULL, array(x, y))",
        replaced_columns,
        grid=grid,
    )
    write_geopackages(zoned.sortWithinPartitions("srs_id", id_column), output, layer)


def export_projected(
    points: DataFrame, id_column: str, output: str, plane: Albers | Lambert
) -> None:
    """Write points as GeoPackages in a conic projection, with null geometry for invalid coordinates."""
    num_files = choose_task_count(points, points.count() / _POINTS_PER_FILE)
    geometry_expr = f"if({has_valid_coordinates()}, array({', '.join(plane.project('lon', 'lat'))}), NULL)"
    layer = Layer("points", "POINT", geometry_expr, plane=plane)
    write_geopackages(points.repartitionByRange(num_files, id_column), output, layer)


def export_pair_lines(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    output: str,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Write a straight line and the walking distance for each stop-house pair within ``radius``."""
    catchments = walks.pair_catchments(houses, stops, network, radius)
    return _write_pair_lines(catchments, output, network.require_plane())


def export_batch_lines(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    output: str,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Like ``export_pair_lines``, but for the pairs produced by the clustered method."""
    plane = network.require_plane()
    batches = clusters.stop_batches(stops, houses, radius, plane=plane)
    projected_houses = project(houses.select("house_id", "lon", "lat"), plane)
    catchments = clusters.batch_catchments(
        batches, projected_houses, network, radius, stacked=True
    )
    return _write_pair_lines(catchments, output, plane)


def export_house_lines(
    houses: DataFrame,
    stops: DataFrame,
    network: Network,
    output: str,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Write ``walks.house_lines`` in WGS84; houses with no candidate stop become points."""
    lines = stage(walks.house_lines(houses, stops, network, radius), "house-lines")
    endpoints_expr = (
        "filter(array(array(lon1, lat1), array(lon2, lat2)), p -> p[0] IS NOT NULL)"
    )
    geometry_expr = f"if(lon1 IS NULL, NULL, {endpoints_expr})"
    replaced_columns = ("lon1", "lat1", "lon2", "lat2")
    write_geopackages(
        lines, output, Layer("house_lines", "GEOMETRY", geometry_expr, replaced_columns)
    )
    return lines


def export_map_layers(
    nodes: DataFrame, ways: DataFrame, output: str, plane: Albers = DEFAULT_PLANAR_CRS
) -> tuple[DataFrame, DataFrame]:
    """Write a map's valid buildings and bus stops as the layers ``houses`` and ``stops``.

    Returns both tables with their ``status``, including the invalid rows.
    """

    def export_layer(points: DataFrame, name: str) -> DataFrame:
        points = stage(points, name)
        valid_points = points.where("status = 'ok'").drop("status")
        write_geopackages(valid_points, f"{output}/{name}", Layer(name))
        return points

    export_houses = partial(
        export_layer, map_layers.building_points(nodes, ways, plane), "houses"
    )
    export_stops = partial(export_layer, map_layers.bus_stop_points(nodes), "stops")
    return tuple(run_concurrently(nodes.sparkSession, export_houses, export_stops))


def export_cluster_outlines(
    stops: DataFrame,
    output: str,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Write the dissolved buffers of each stop cluster as polygons."""
    clustered_stops = clusters.cluster_stops(stops, radius, plane)
    polygons = outlines.dissolve_buffers(
        clustered_stops,
        "cluster_id",
        radius * clusters.BUFFER_RADIUS_RATIO,
        clusters.BUFFER_SIDES,
    )
    cluster_sizes = clustered_stops.where("stop_id = cluster_id").select(
        "cluster_id", "n_stops"
    )
    cluster_outlines = stage(
        cluster_sizes.join(polygons.hint("merge"), "cluster_id"), "outlines"
    )
    return _write_outlines(cluster_outlines, output, "clusters", plane)


def export_walksheds(
    stops: DataFrame, network: Network, output: str, minutes: tuple[int, ...] = (3, 6)
) -> DataFrame:
    """Write smoothed isochrone polygons for each stop and walking time limit in ``minutes``."""
    isochrones = walksheds.walkshed_outlines(stops, network, minutes)
    return _write_outlines(isochrones, output, "walksheds", network.plane)


def _write_pair_lines(catchments: Catchments, output: str, plane: Albers) -> DataFrame:
    lines = catchments.walks(
        "origin.stop_id",
        "destination.house_id",
        "origin.x AS x1",
        "origin.y AS y1",
        "destination.x AS x2",
        "destination.y AS y2",
        f"{metres('distance_mm')} AS distance",
    )
    geometry_expr = "array(array(x1, y1), array(x2, y2))"
    layer = Layer(
        "pair_lines", "LINESTRING", geometry_expr, ("x1", "y1", "x2", "y2"), plane
    )
    write_geopackages(lines, output, layer)
    return lines


def _write_outlines(
    df: DataFrame, output: str, layer_name: str, plane: Albers
) -> DataFrame:
    layer = Layer(layer_name, "MULTIPOLYGON", "polygons", ("polygons", "wkt"), plane)
    write_geopackages(df, output, layer)
    return df.drop("polygons")
