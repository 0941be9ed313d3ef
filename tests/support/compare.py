"""Helpers for comparing DataFrames regardless of row order."""

import math

from pyspark.sql import DataFrame


def collect_records(data):
    """Collect a DataFrame as a list of dictionaries. Other inputs are returned unchanged."""
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else data


def collect_as_map(data, key_column, value_column):
    """Return a dictionary mapping ``key_column`` to ``value_column``."""
    return {row[key_column]: row[value_column] for row in collect_records(data)}


def _row_sort_key(row):
    exact_values = [
        repr(value)
        for value in row.values()
        if isinstance(value, (int, str)) or hasattr(value, "toordinal")
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that both tables have the same columns in the same order, and the same rows in any order."""
    actual = sorted(collect_records(actual), key=_row_sort_key)
    expected = sorted(collect_records(expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} instead of {expected_row}"
