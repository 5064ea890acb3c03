"""Jobs that load, reconcile and forward-fill the daily unit values of funds.

Each series has one row per day, so window partition sizes are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    month,
    sequence,
    weekday,
    when,
    year,
)

from fundloom.operators.joins import lookup_join
from fundloom.sinks.tables import VersionedTable, write_with_quarantine
from fundloom.sources.loads import LOAD_STARTS, split_into_loads
from fundloom.sources.prices import (
    PRICE_KEY,
    PRICE_LAYOUT,
    SERIES_KEY,
    parse_price_lines,
    get_series_prices,
    get_valid_prices,
    get_valid_price_ids,
)
from fundloom.sources.tables import read_table
from fundloom.workspace import output_folder

# Besides the current price, the table stores the state needed to merge out-of-order loads.
PRICE_TABLE_SCHEMA = (
    "sa1_code string, sa2_code string, price_day date, line_id bigint, unit_value decimal(12,9),"
    " fund_code string, first_value decimal(12,9), restated boolean, first_line_id bigint"
)

# A price is suspect if it moves by more than 1 / PRICE_JUMP_DIVISOR of the previous price.
PRICE_JUMP_DIVISOR = 5


def unit_value_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load price lines into a typed table with their ids; return every line with its status.

    Invalid lines are quarantined with their raw text. A price with multiple ids gets the highest.
    """
    lines = parse_price_lines(read_table(spark, data_dir, "unit_value_lines"))
    ids = (
        get_valid_price_ids(read_table(spark, data_dir, "unit_value_lookup"))
        .groupBy(*PRICE_KEY)
        .agg(F.max("unit_value_id").alias("unit_value_id"))
    )
    # Carry the raw text through the join only for invalid lines.
    pruned = lines.withColumn("line", when(col("fault").isNotNull(), col("line")))
    status = coalesce(
        "fault", when(col("unit_value_id").isNull(), "no_id"), lit("loaded")
    )
    loaded = lookup_join(pruned, ids, PRICE_KEY).select(
        "line_id", status.alias("status"), *PRICE_LAYOUT, "unit_value_id", "line"
    )
    path = f"{output_folder(spark, 'unit_value_load', output_dir)}/unit_values"
    is_invalid = ~col("status").isin("loaded", "no_id")
    return write_with_quarantine(loaded, path, is_invalid, "line").drop(
        "line", "quarantined"
    )


def unit_value_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: Sequence[date] = LOAD_STARTS,
) -> DataFrame:
    """Incrementally upsert the price files, keeping one current price per series and day."""
    folder = output_folder(spark, "unit_value_upsert", output_dir)
    table = VersionedTable(spark, f"{folder}/prices", PRICE_TABLE_SCHEMA)
    lines = read_table(spark, data_dir, "unit_value_lines")
    for load in split_into_loads(lines, "delivered_on", load_starts):
        merge_prices(table, load)
    return table.read().drop("first_line_id")


def merge_prices(table: VersionedTable, lines: DataFrame) -> None:
    """Merge one load of price lines, rewriting only the affected monthly partitions.

    The merge is idempotent, and loads may arrive in any order.
    """
    changes = get_valid_prices(lines).select(
        *PRICE_KEY,
        "line_id",
        "unit_value",
        "fund_code",
        col("unit_value").alias("first_value"),
        lit(False).alias("restated"),
        col("line_id").alias("first_line_id"),
    )
    table.merge(changes, _combine_prices, 100 * year("price_day") + month("price_day"))


def _combine_prices(prices: DataFrame) -> DataFrame:
    values_differ = F.min("unit_value") != F.max("unit_value")
    return prices.groupBy(*PRICE_KEY).agg(
        F.max("line_id").alias("line_id"),
        max_by("unit_value", "line_id").alias("unit_value"),
        max_by("fund_code", "line_id").alias("fund_code"),
        min_by("first_value", "first_line_id").alias("first_value"),
        (bool_or("restated") | values_differ).alias("restated"),
        F.min("first_line_id").alias("first_line_id"),
    )


def unit_value_lookup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price keys with no id or multiple ids, and ids with no matching price."""
    prices = get_valid_prices(read_table(spark, data_dir, "unit_value_lines")).select(
        *PRICE_KEY
    )
    ids = get_valid_price_ids(read_table(spark, data_dir, "unit_value_lookup"))
    counts = (
        prices.unionByName(ids, allowMissingColumns=True)
        .groupBy(*PRICE_KEY)
        .agg(
            count_if(col("unit_value_id").isNull()).alias("price_lines"),
            count_distinct("unit_value_id").alias("ids"),
        )
    )
    finding = (
        when(col("ids") == 0, "no_id")
        .when(col("price_lines") == 0, "no_price")
        .when(col("ids") > 1, "many_ids")
    )
    findings = counts.select(*PRICE_KEY, finding.alias("finding"), "price_lines", "ids")
    return findings.dropna(subset="finding")


def unit_value_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price-to-price returns and drawdowns for each series, and flag suspect jumps."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("price_day")
    value = col("unit_value")
    previous_value = lag("unit_value").over(series_window)
    peak = F.max("unit_value").over(series_window)
    is_jump = F.abs(value - previous_value) * PRICE_JUMP_DIVISOR > previous_value
    return get_series_prices(read_table(spark, data_dir, "unit_value_lines")).select(
        *PRICE_KEY,
        value,
        lag("price_day").over(series_window).alias("previous_day"),
        (value.cast("double") / previous_value.cast("double") - 1).alias("change"),
        (value.cast("double") / peak.cast("double") - 1).alias("drawdown"),
        coalesce(is_jump, lit(False)).alias("suspect"),
    )


def unit_value_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series to one price per weekday, with the price's age in days."""
    next_day = lead("price_day").over(
        Window.partitionBy(*SERIES_KEY).orderBy("price_day")
    )
    days_valid = coalesce(datediff(next_day, "price_day"), lit(1))
    return (
        get_series_prices(read_table(spark, data_dir, "unit_value_lines"))
        .withColumn("days_valid", days_valid)
        .withColumn("stale_days", explode(sequence(lit(0), col("days_valid") - 1)))
        .withColumn("calendar_day", date_add("price_day", "stale_days"))
        .filter(weekday("calendar_day") < 5)
        .select(*SERIES_KEY, "calendar_day", "price_day", "unit_value", "stale_days")
    )
