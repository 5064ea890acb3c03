"""Helpers for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, greatest, length, lit, lpad, when

WHITE_SPACE = " \t\r\n"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. A ``$`` anchor would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def pad_left(text: Column, width: int, pad: str) -> Column:
    """Left-pad to at least ``width`` characters. Unlike ``lpad``, this never truncates."""
    return lpad(text, greatest(length(text), lit(width)), pad)
