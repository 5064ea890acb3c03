"""Parse the desks' portfolio manager CSV files, each with a header and a trailer record.

A delivery consists of the lines that share ``file_name`` and ``delivered_on``, ordered by
``line_id``. Its first and last lines are found by aggregation, so it need not fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from fundloom.functions.amounts import parse_unsigned_integer
from fundloom.functions.delimited import split_fields
from fundloom.functions.once import with_optimizer_barrier
from fundloom.functions.text import non_empty
from fundloom.operators.joins import lookup_join
from fundloom.operators.versions import latest_per_key

# The header line: operator code, person's name, manager id.
HEADER = "OPNCd,PrsnNm,PrtfMgrIdCd"

DELIVERY_KEY = ("file_name", "delivered_on")
ENTRY_FIELDS = ("manager_code", "manager_name", "manager_id")


def parse_manager_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into three fields; null if empty or if the field count is not three."""
    fields = col("_fields")
    has_three_fields = array_size(fields) == len(ENTRY_FIELDS)
    field_columns = {
        name: when(has_three_fields, non_empty(get(fields, position)))
        for position, name in enumerate(ENTRY_FIELDS)
    }
    return (
        lines.withColumn(
            "_fields", with_optimizer_barrier(split_fields(col("line"), ","))
        )
        .withColumns({**field_columns, "has_three_fields": has_three_fields})
        .drop("_fields")
    )


def reconcile_deliveries(
    parsed_lines: DataFrame, count_includes_header: bool = True
) -> DataFrame:
    """Return one row per delivery, reconciled against its trailer (date, file name, count)."""
    line_id = col("line_id")
    matches_file_name = col("has_three_fields") & (
        coalesce("manager_name", lit("")) == col("file_name")
    )
    has_code = col("manager_code").isNotNull()
    deliveries = parsed_lines.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("lines"),
        count_if(has_code).alias("coded_lines"),
        F.min(line_id).alias("first_line_id"),
        F.max(line_id).alias("last_line_id"),
        min_by(col("line").eqNullSafe(HEADER), line_id).alias("has_header"),
        max_by(matches_file_name.eqNullSafe(True), line_id).alias("has_trailer"),
        max_by(has_code, line_id).alias("last_has_code"),
        max_by(parse_unsigned_integer(col("manager_id"), 9), line_id).alias(
            "last_number"
        ),
    )

    has_header = col("has_header")
    has_trailer = col("has_trailer")
    line_count = col("lines")
    control_line_count = least(
        has_header.cast("int") + (has_trailer & col("last_has_code")).cast("int"),
        line_count,
    )
    stated_count = when(has_trailer, col("last_number"))
    difference = line_count - (1 if count_includes_header else 2) - stated_count
    status = (
        when(~has_trailer, "no_trailer")
        .when(~has_header, "no_header")
        .when(stated_count.isNull(), "bad_count")
        .when(difference != 0, "mismatch")
        .otherwise("balanced")
    )
    return deliveries.select(
        *DELIVERY_KEY,
        line_count,
        (col("coded_lines") - control_line_count).alias("entries"),
        stated_count.alias("stated_count"),
        difference.alias("difference"),
        status.alias("status"),
        "first_line_id",
        "last_line_id",
    )


def balanced(deliveries: DataFrame) -> DataFrame:
    """Return the key and line id range of each delivery that reconciles with its trailer."""
    balanced_deliveries = deliveries.filter(col("status") == "balanced")
    return balanced_deliveries.select(*DELIVERY_KEY, "first_line_id", "last_line_id")


def extract_entries(
    parsed_lines: DataFrame, balanced_deliveries: DataFrame
) -> DataFrame:
    """Return the lines with a manager code between each delivery's header and trailer."""
    lines_with_code = parsed_lines.filter(col("manager_code").isNotNull()).select(
        *DELIVERY_KEY, "line_id", *ENTRY_FIELDS
    )
    return (
        lookup_join(lines_with_code, balanced_deliveries, DELIVERY_KEY, "inner")
        .filter("line_id > first_line_id AND line_id < last_line_id")
        .drop("first_line_id", "last_line_id")
    )


def build_rosters(parsed_lines: DataFrame, balanced_deliveries: DataFrame) -> DataFrame:
    """Return the latest entry for each delivery and manager code."""
    entries = extract_entries(parsed_lines, balanced_deliveries)
    return latest_per_key(entries, [*DELIVERY_KEY, "manager_code"], "line_id").drop(
        "line_id"
    )
