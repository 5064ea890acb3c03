"""Allocations priced at the funds' unit values: units, positions and rates of return."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    sort_array,
    struct,
)

from fundloom.functions import rules
from fundloom.functions.amounts import divide_and_round, total
from fundloom.functions.growth import solve_daily_growth
from fundloom.model import facts
from fundloom.operators.joins import as_of_join, lookup_join
from fundloom.sources.archive import read_transaction_funds
from fundloom.sources.prices import get_fund_prices
from fundloom.sources.tables import read_table
from fundloom.workspace import stage

# Returns are measured as of the start of this day.
VALUATION_DAY = date(2024, 3, 30)


def allocation_units_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each allocation to units at its fund's latest price as of the effective day."""
    allocations = _read_allocations(spark, data_dir)
    return _convert_to_units(allocations, _read_prices(spark, data_dir))


def price_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocations whose price was restated, with the resulting change in units.

    ``first_units`` uses the original unit value for the price day; ``units`` uses the latest.
    """
    prices = _read_prices(spark, data_dir)
    restated = _join_prices_as_of(
        _read_allocations(spark, data_dir).dropna(subset="amount"), prices
    ).filter(col("first_value") != col("unit_value"))
    return restated.select(
        "trx_num",
        "fund_pos",
        "policy_number",
        "fund_number",
        "amount",
        "price_day",
        "first_value",
        "unit_value",
        _compute_units("first_value").alias("first_units"),
        _compute_units("unit_value").alias("units"),
    ).withColumn("unit_change", col("units") - col("first_units"))


def policy_fund_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net units per policy and fund, valued at the latest price."""
    prices = _read_prices(spark, data_dir)
    allocations = _read_allocations(spark, data_dir).dropna(subset="policy_number")
    positions = (
        _convert_to_units(allocations, prices)
        .groupBy("policy_number", "fund_number")
        .agg(
            count("*").alias("allocations"),
            count_if(col("units").isNull()).alias("unpriced"),
            coalesce(F.sum("units"), lit(0)).cast("decimal(38,6)").alias("net_units"),
        )
    )
    market_value = col("net_units").cast("double") * col("last_value").cast("double")
    return lookup_join(positions, _get_latest_prices(prices), ["fund_number"]).select(
        *positions.columns,
        "last_price_day",
        "last_value",
        market_value.alias("market_value"),
    )


def policy_money_weighted_return(
    spark: SparkSession, data_dir: str, valuation_day: date = VALUATION_DAY
) -> DataFrame:
    """Compute the money-weighted return on each policy's premiums as a daily growth factor.

    Deposits are summed per day first, so a policy's equation has one term per calendar day.
    """
    prices = _read_prices(spark, data_dir).filter(col("price_day") < valuation_day)
    premiums = stage(
        _read_allocations(spark, data_dir)
        .filter(col("trx_code").isin(*rules.PREMIUMS) & (col("amount") > 0))
        .filter(
            col("policy_number").isNotNull() & (col("effective_day") < valuation_day)
        )
    )
    closing_prices = _get_latest_prices(prices).drop("last_price_day")
    price_history = lookup_join(prices, closing_prices, ["fund_number"], "inner")
    deposits = as_of_join(
        premiums, price_history, "fund_number", "effective_day", "price_day"
    )

    amount, purchase_price, closing_price = (
        col(name).cast("double") for name in ("amount", "unit_value", "last_value")
    )
    daily_deposits = (
        deposits.dropna(subset="unit_value")
        .groupBy(
            "policy_number", datediff(lit(valuation_day), "effective_day").alias("days")
        )
        .agg(
            count("*").alias("deposits"),
            F.sum("amount").alias("amount"),
            F.sum(amount * (closing_price / purchase_price)).alias("closing_value"),
        )
    )
    policies = daily_deposits.groupBy("policy_number").agg(
        F.sum("deposits").alias("deposits"),
        total("amount").alias("paid"),
        F.sum("closing_value").alias("closing_value"),
        sort_array(collect_list(struct("days", amount.alias("amount")))).alias(
            "payments"
        ),
    )
    growth = solve_daily_growth(col("payments"), col("closing_value"))
    return policies.withColumn("daily_growth", growth).drop("payments")


def _read_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = [facts.POLICY_NUMBER, facts.FUND_NUMBER, facts.EFFECTIVE_DAY, facts.AMOUNT]
    return read_transaction_funds(spark, data_dir, *fields).select(
        "trx_num",
        "fund_pos",
        "policy_number",
        "trx_code",
        "fund_number",
        "effective_day",
        "amount",
    )


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_fund_prices(read_table(spark, data_dir, "unit_value_lines"))


def _join_prices_as_of(allocations: DataFrame, prices: DataFrame) -> DataFrame:
    return as_of_join(
        stage(allocations), prices, "fund_number", "effective_day", "price_day"
    )


def _compute_units(price_col: str) -> Column:
    return divide_and_round(col("amount"), col(price_col), 6).cast("decimal(28,6)")


def _convert_to_units(allocations: DataFrame, prices: DataFrame) -> DataFrame:
    return _join_prices_as_of(allocations, prices).select(
        *allocations.columns,
        "price_day",
        "unit_value",
        _compute_units("unit_value").alias("units"),
    )


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy("fund_number").agg(
        F.max("price_day").alias("last_price_day"),
        max_by("unit_value", "price_day").alias("last_value"),
    )
