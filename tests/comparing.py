"""Helpers for reading results and comparing rows regardless of order."""

import datetime
import math
import sqlite3
from contextlib import closing


def collect_rows(table):
    """Collect a DataFrame or an Arrow table as a list of tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets. Floats use a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _order(row):
    exact_values = [
        v.timestamp() if isinstance(v, datetime.datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return [str(value) for value in exact_values], [
        f"{v + 0.0:.5f}" for v in row if isinstance(v, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-13, abs_tol=1e-7)
    return actual == expected


def written_features(folder):
    """Yield (SRS id, WKB, *attributes) for each feature in a folder of GeoPackages."""
    for path in sorted(folder.glob("part-*.gpkg")):
        with closing(sqlite3.connect(path)) as connection:
            ((table, srs_id),) = connection.execute(
                "SELECT table_name, srs_id FROM gpkg_contents"
            )
            for _, blob, *attributes in connection.execute(f"SELECT * FROM {table}"):
                yield srs_id, blob and blob[8:], *attributes
