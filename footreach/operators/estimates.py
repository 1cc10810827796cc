"""Fast approximations with known error bounds, using sketches, rasterisation and sampling."""

from pyspark.sql import DataFrame

from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers
from footreach.functions.sql import double, is_finite
from footreach.operators.areas import AreaIndex
from footreach.operators.frames import aggregate, join_lookup, top_rows
from footreach.operators.rankings import MODE
from footreach.operators.spatial import DEFAULT_RADIUS_M, radius_join, sites
from footreach.sources.scratch import stage

# Quantiles have a 0.01% rank error; HyperLogLog with 2**14 registers has a 0.8% standard error.
_QUANTILE_ACCURACY = 10_000
_SKETCH_BITS = 14

# At this resolution, the rasterised area of a disc is accurate to within 1%.
_CELLS_PER_RADIUS = 32


def distance_quantiles(distances: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of the finite distances, per town and overall."""
    served = distances.where(is_finite("min_distance")).selectExpr(
        "min_distance", "stack(2, 'town', town_id, 'all', NULL) AS (scope, town_id)"
    )
    quantiles_expr = f"percentile_approx(min_distance, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
    return aggregate(
        served, ["scope", "town_id"], "count(*) AS n_served", quantiles_expr
    ).selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")


def mode_sketches(
    houses: DataFrame,
    stops: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Return the exact ``n_pairs`` and a HyperLogLog ``sketch`` of houses per ``transit_mode``."""
    stop_modes = stops.selectExpr("lon", "lat", f"{MODE} AS transit_mode")
    centres = sites(stop_modes, "count(*) AS n", scope=["transit_mode"], plane=plane)
    pairs = radius_join(centres, sites(houses, plane=plane), radius)
    pairs = pairs.select("point.lon", "point.lat", "centre.transit_mode", "centre.n")
    stop_counts = aggregate(pairs, ["lon", "lat", "transit_mode"], "sum(n) AS n_stops")
    return aggregate(
        join_lookup(
            houses.select("house_id", "lon", "lat"),
            stop_counts,
            ["lon", "lat"],
            "inner",
        ),
        ["transit_mode"],
        "sum(n_stops) AS n_pairs",
        f"hll_sketch_agg(house_id, {_SKETCH_BITS}) AS sketch",
    )


def estimate_houses_in_range(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct house count per transit mode and across all the given modes."""
    scoped = sketches.selectExpr(
        "n_pairs",
        "sketch",
        "stack(2, 'mode', transit_mode, 'all', NULL) AS (scope, transit_mode)",
    )
    return aggregate(
        scoped,
        ["scope", "transit_mode"],
        "sum(n_pairs) AS n_pairs",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_houses",
    )


def estimate_catchment_area(
    stops: DataFrame,
    areas: AreaIndex,
    radius: float = DEFAULT_RADIUS_M,
    plane: Albers = DEFAULT_PLANAR_CRS,
) -> DataFrame:
    """Return each area's stop count and the square kilometres within ``radius`` of its stops.

    Discs are rasterised into bitmap rows with 64 cells per word, so their union is a bitwise OR
    that Spark partially aggregates before the shuffle.
    """
    cell_size = radius / _CELLS_PER_RADIUS
    area_stops = stage(
        areas.locate(sites(stops, "count(*) AS n", plane=plane)), "area-stops"
    )
    radius_cells = _CELLS_PER_RADIUS
    bitmap_words = (
        area_stops.selectExpr(
            "area_id", f"x / {double(cell_size)} AS u", f"y / {double(cell_size)} AS v"
        )
        .selectExpr(
            "*",
            f"explode(sequence(ceil(v - {radius_cells}), floor(v + {radius_cells}))) AS line",
        )
        .selectExpr(
            "*",
            f"sqrt(greatest({radius_cells**2} - (line - v) * (line - v), 0D)) AS half",
        )
        .selectExpr(
            "area_id", "line", "ceil(u - half) AS west", "floor(u + half) AS east"
        )
        .where("west <= east")
        .selectExpr("*", "explode(sequence(west >> 6, east >> 6)) AS word")
    )
    mask_expr = """shiftleft(-1L, int(greatest(west - 64 * word, 0)))
        & shiftrightunsigned(-1L, int(greatest(64 * word + 63 - east, 0)))"""
    cell_counts = aggregate(
        bitmap_words,
        ["area_id", "line", "word"],
        f"bit_count(bit_or({mask_expr})) AS cells",
    )
    coverage = aggregate(
        cell_counts,
        ["area_id"],
        f"sum(cells) * {double(cell_size**2 / 1e6)} AS covered_km2",
    )
    stop_counts = aggregate(area_stops, ["area_id"], "sum(n) AS n_stops")
    return (
        areas.accepted()
        .join(stop_counts.join(coverage, "area_id"), "area_id", "left")
        .fillna(0)
    )


def sample_houses(
    houses: DataFrame, areas: AreaIndex, size: int = 400, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` houses per area and add the area's total ``n_houses``.

    Houses are selected by a hash of their ids, so the sample is deterministic.
    """
    area_houses = stage(
        areas.locate(houses.select("house_id", "lon", "lat")), "area-houses"
    )
    hash_order = f"xxhash64(house_id, area_id, {int(seed)}), house_id"
    sampled = top_rows(area_houses, ["area_id"], hash_order, size).drop("rank", "part")
    return stage(
        sampled.join(
            aggregate(area_houses, ["area_id"], "count(*) n_houses"), "area_id"
        ),
        "sample",
    )


def estimate_served_share(
    sample: DataFrame, walk_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return each area's ``share`` of sampled houses with ``min_distance`` at most ``walk_m``."""
    share_expr = f"count_if(min_distance <= {double(walk_m)}) / count(*) AS share"
    return aggregate(
        sample, ["area_id", "n_houses"], "count(*) AS n_sampled", share_expr
    )
