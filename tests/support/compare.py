"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, recursively converting arrays and structs."""
    return [_to_tuples(row) for row in df.collect()]


def assert_rows_equal(df, expected):
    """Assert that the rows match as multisets, comparing doubles with a small tolerance."""
    actual = Counter(collect_rows(df))
    expected = Counter(map(_to_tuples, expected))
    extra = sorted((actual - expected).elements(), key=_get_sort_key)
    missing = sorted((expected - actual).elements(), key=_get_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} has other columns than {expected_row}"
        mismatches = {
            name: pair
            for name, *pair in zip(df.columns, actual_row, expected_row)
            if not _is_close(*pair)
        }
        assert not mismatches, f"in row {actual_row[:3]}, got and wanted: {mismatches}"


def _to_tuples(value):
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _get_sort_key(row):
    return [str(value) for value in row if not isinstance(value, float)]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the final plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
