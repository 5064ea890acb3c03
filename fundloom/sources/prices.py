"""Parse the daily fixed-width price file and the price id lookup file."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    max_by,
    min_by,
    rtrim,
    substring,
    when,
)

from fundloom.functions.amounts import parse_unsigned_integer
from fundloom.functions.dates import parse_date, parse_yyyymmdd
from fundloom.functions.rules import fund_number
from fundloom.functions.text import matches_fully, strip
from fundloom.operators.versions import latest_per_key

# The fields of a price line, in order, with their widths in characters.
PRICE_LAYOUT = {
    "sa1_code": 6,
    "sa2_code": 4,
    "price_day": 8,
    "unit_value": 12,
    "fund_name": 51,
    "fund_code": 6,
}
_IMPLIED_DECIMALS = 9

SERIES_KEY = ("sa1_code", "sa2_code")
PRICE_KEY = (*SERIES_KEY, "price_day")


def split_fixed_width(line: Column, layout: Mapping[str, int]) -> dict[str, Column]:
    """Split a fixed-width line into raw string columns, keyed by field name."""
    fields, start = {}, 1
    for name, width in layout.items():
        fields[name] = substring(line, start, width)
        start += width
    return fields


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Add each ``line``'s typed fields and first ``fault``; fields are null for invalid lines."""
    line = col("line")
    raw = split_fixed_width(line, PRICE_LAYOUT)
    scale = lit(Decimal(1).scaleb(-_IMPLIED_DECIMALS))
    typed_fields = {
        **raw,
        "price_day": parse_yyyymmdd(raw["price_day"]),
        "unit_value": (raw["unit_value"].try_cast("decimal(12,0)") * scale).cast(
            "decimal(12,9)"
        ),
        "fund_name": rtrim(raw["fund_name"]),
    }
    fault = (
        when(~length(line).eqNullSafe(sum(PRICE_LAYOUT.values())), "bad_length")
        .when(typed_fields["price_day"].isNull(), "bad_date")
        .when(~matches_fully(raw["unit_value"], r"\d+"), "bad_value")
        .when(~matches_fully(raw["fund_code"], r"\d+"), "bad_fund")
    )
    is_valid = col("fault").isNull()
    return lines.withColumn("fault", fault).withColumns(
        {name: when(is_valid, value) for name, value in typed_fields.items()}
    )


def get_valid_prices(lines: DataFrame) -> DataFrame:
    """Return the valid parsed price lines, including duplicates and restatements."""
    return parse_price_lines(lines).filter(col("fault").isNull()).drop("line", "fault")


def get_series_prices(lines: DataFrame) -> DataFrame:
    """Return the latest ``unit_value`` per series and day. Zero prices are treated as missing."""
    prices = get_valid_prices(lines).filter(col("unit_value") > 0)
    price_versions = prices.select(*PRICE_KEY, "unit_value", "line_id")
    return latest_per_key(price_versions, PRICE_KEY, "line_id").drop("line_id")


def get_fund_prices(lines: DataFrame) -> DataFrame:
    """Return the latest ``unit_value`` and the ``first_value`` per ``fund_number`` and day.

    Zero prices are treated as missing.
    """
    return (
        get_valid_prices(lines)
        .filter(col("unit_value") > 0)
        .groupBy(fund_number(col("fund_code")).alias("fund_number"), "price_day")
        .agg(
            max_by("unit_value", "line_id").alias("unit_value"),
            min_by("unit_value", "line_id").alias("first_value"),
        )
    )


def get_valid_price_ids(lookup: DataFrame) -> DataFrame:
    """Return the lookup rows that have both codes, a valid date and a numeric ``unit_value_id``."""
    return lookup.select(
        col("unit_vlu_sa1_cde").alias("sa1_code"),
        col("unit_vlu_sa2_cde").alias("sa2_code"),
        parse_date(strip(col("unit_vlu_perf_dte"))).alias("price_day"),
        parse_unsigned_integer(col("unit_vlu_id"), 18).alias("unit_value_id"),
    ).dropna()
