"""Parsing, formatting and arithmetic for monetary amounts, integers and doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    format_string,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)

from fundloom.functions.text import matches_fully

AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"

_AMOUNT_PATTERN = r"[+-]?\d{1,12}(?:\.\d{1,2})?"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN"


def read_amount(text: Column) -> Column:
    """Parse an amount (optional sign, up to 12 integer digits and 2 decimals); null if invalid."""
    return when(matches_fully(text, _AMOUNT_PATTERN), text).cast(AMOUNT_TYPE)


def read_amounts(texts: Column) -> Column:
    """Apply ``read_amount`` to each element of an array."""
    return transform(texts, read_amount)


def parse_unsigned_integer(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` (at most 18) digits as a bigint; null if invalid."""
    return when(matches_fully(text, rf"\d{{1,{max_digits}}}"), text).cast("bigint")


def read_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent, or NaN, as a double; null if invalid.

    A plain cast would also accept Java literals such as ``12d``.
    """
    return when(matches_fully(text, NUMBER_PATTERN), text).cast("double")


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def sum_amounts(amounts: Column) -> Column:
    """Sum an array of amounts, returning null if any element is null."""
    zero = lit(0).cast(TOTAL_TYPE)
    return aggregate(amounts, zero, lambda acc, amount: (acc + amount).cast(TOTAL_TYPE))


def shortest_spelling(value: Column) -> Column:
    """Format a double as its shortest round-trip string, such as ``7.1`` or ``10000000.0``.

    Magnitudes below 0.0001 or at least 1e16 use scientific notation (``1e-05``), and overflow
    is formatted as ``inf``.
    """
    # The JVM uses scientific notation from 1e7 and can emit an extra digit in long representations.
    jvm_string = value.cast("string")
    candidates = [format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)]
    scientific = get(
        F.filter(array(*candidates), lambda text: text.cast("double") == value), 0
    )
    fixed_point = scientific.try_cast("decimal(38,21)").cast("string")
    magnitude = F.abs(value)
    return (
        when(matches_fully(jvm_string, r"-?[\d.]{3,16}"), jvm_string)
        .when(magnitude == float("inf"), regexp_replace(jvm_string, "Infinity", "inf"))
        .when(
            (magnitude >= 1e-4) & (magnitude < 1e16),
            regexp_replace(fixed_point, r"(?<=\d)0+\z", ""),
        )
        .otherwise(regexp_replace(scientific, r"\.?0*e", "e"))
    )


def divide_and_round(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide a decimal by a positive decimal, rounding half away from zero to ``scale`` <= 6.

    Spark already rounds the quotient, so double rounding can be off by one in the last place.
    To avoid this, first adjust the dividend to the nearest multiple that divides exactly.
    """
    quantum = Decimal(1).scaleb(-scale)
    shifted = F.abs(dividend) + divisor * lit(quantum / 2)
    magnitude = (shifted - shifted % (divisor * lit(quantum))) / divisor
    return when(dividend < 0, -magnitude).otherwise(magnitude)
