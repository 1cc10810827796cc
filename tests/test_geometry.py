"""Tests for projections, SQL rendering and buffer unions."""

import numpy as np
import pytest

from footreach.functions import sql
from footreach.functions.crs import DEFAULT_PLANAR_CRS, Albers
from footreach.functions.geodesy import quantize
from footreach.operators.outlines import dissolve_buffers
from tests.brute_force.geometry import corners
from tests.brute_force.laws import parse_outline_rings, union_figures


def evaluate_expressions(spark, *expressions):
    return tuple(spark.range(1).selectExpr(*expressions).first())


@pytest.mark.parametrize(
    ("lon", "lat", "x", "y"),
    [
        (105, 0, 18500000.0, 0.0),
        (105, 52, 18500000.0, 5207909.784),
        (83, 55, 17121823.870, 5767614.683),
        (37.6, 55.75, 14944328.066, 7550747.215),
        (-175, 66, 21364995.449, 8685119.772),
    ],
)
def test_projection_matches_reference_coordinates(spark, lon, lat, x, y):
    actual = evaluate_expressions(
        spark, *DEFAULT_PLANAR_CRS.project(sql.double(lon), sql.double(lat))
    )
    assert actual == pytest.approx((x, y), abs=1e-3)


@pytest.mark.parametrize(
    "plane",
    [DEFAULT_PLANAR_CRS, Albers(-18, -36, -10, 132, 0, 5e6), Albers(40, 40, 23, -96)],
)
def test_projection_round_trips(spark, plane):
    points = spark.range(500).selectExpr(
        "id * 0.71D - 179 AS lon", "id * 7 % 171 - 85D AS lat"
    )
    lon, lat = plane.unproject("x", "y")
    errors = points.selectExpr("*", *plane.columns()).selectExpr(
        f"hypot({lon} - lon, {lat} - lat)"
    )
    assert max(error for (error,) in errors.collect()) < 1e-9


def test_coordinates_round_half_away_from_zero(spark):
    actual = evaluate_expressions(
        spark, *(quantize(f"{value}D", 1) for value in (0.25, -0.25, 0.24, 0))
    )
    assert actual == (0.3, -0.3, 0.2, 0.0)


def test_literals_round_trip_through_sql_parser(spark):
    values = (
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "Ёж\n",
        True,
        -(2**63),
        1e-300,
        float("inf"),
    )
    assert evaluate_expressions(spark, *map(sql.literal, values)) == values


def test_buffer_union_handles_holes_dense_clusters_and_collinear_edges(spark):
    edge = np.diff(corners(100, 16))[0]
    layouts = {
        "ring with a hole": 300 * np.exp(2j * np.pi * (np.arange(12) + 0.1) / 12),
        "crowd": np.random.default_rng(1).normal(0, 15, (90, 2)) @ (1, 1j),
        "island in a lake": np.append(
            400 * np.exp(2j * np.pi * np.arange(17) / 17), 3 + 4j
        ),
        "in line": np.array([0, edge / 3, edge]),
    }
    rows = [
        (name, point.real, point.imag)
        for name, points in layouts.items()
        for point in points.tolist()
    ]
    df = spark.createDataFrame(rows, "name string, x double, y double")
    actual = {
        row["name"]: row for row in dissolve_buffers(df, "name", 100, 16).collect()
    }

    area, perimeter = union_figures(np.zeros(1), 100, 16)
    expected = {
        name: union_figures(points, 100, 16) for name, points in layouts.items()
    }
    expected["in line"] = area + abs(edge) * 200 * np.cos(
        np.pi / 16
    ), perimeter + 2 * abs(edge)
    for name, row in actual.items():
        assert (row.area_m2, row.perimeter_m) == pytest.approx(expected[name]), name
    assert [len(parse_outline_rings(actual[name])) for name in layouts] == [2, 1, 3, 1]
    assert [len(rings) for rings in actual["island in a lake"].polygons] == [2, 1]
