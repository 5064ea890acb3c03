"""Helpers for array columns, such as those parsed from repeated XML elements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, least, size, transform, when


def first_item(items: Column) -> Column:
    """Return the first element, or null if the array is empty."""
    return get(items, 0)


def only_item(items: Column) -> Column:
    """Return the element of a single-element array, or null for any other size."""
    return when(size(items) == 1, get(items, 0))


def find_first_index(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based index of the first element matching the predicate, or null if none."""
    position = array_position(transform(items, predicate), True)
    return when(position > 0, position - 1).cast("int")


def can_zip_by_position(left_count: Column, right_count: Column) -> Column:
    """Check whether two arrays can be zipped: both have one element, or both have more than one."""
    return (least(left_count, right_count) > 1) | (
        (left_count == 1) & (right_count == 1)
    )
