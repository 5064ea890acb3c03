"""Monitoring metrics computed from sketches and partial aggregates that are cheap to merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    trunc,
)

from fundloom.functions.amounts import AMOUNT_TYPE
from fundloom.model import facts
from fundloom.sinks.tables import write_table
from fundloom.sources.archive import read_events, read_listed_events, read_listed_funds
from fundloom.workspace import output_folder, stage

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_policies_per_fund(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct policy count for each fund, per month and overall.

    The monthly HyperLogLog sketches are persisted; ``estimate_policies`` can merge any subset.
    """
    allocations = read_listed_funds(
        spark, data_dir, facts.POLICY_NUMBER, facts.FUND_NUMBER
    )
    month = substring(col("batch_date").cast("string"), 1, 7)
    monthly_sketches = (
        allocations.dropna(subset="policy_number")
        .groupBy("fund_number", month.alias("period"))
        .agg(
            count("*").alias("allocations"),
            hll_sketch_agg("policy_number", _SKETCH_BITS).alias("sketch"),
        )
    )
    folder = output_folder(spark, "approx_policies_per_fund", output_dir)
    sketches = write_table(monthly_sketches, f"{folder}/sketches")
    periods = explode(array("period", lit("all")))
    return estimate_policies(sketches.withColumn("period", periods), "period")


def estimate_policies(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge monthly sketches to estimate distinct policies per fund and any additional keys."""
    return sketches.groupBy("fund_number", *keys).agg(
        F.sum("allocations").alias("allocations"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("policies"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the absolute gross amount per listed code, excluding reversals."""
    events = read_listed_events(spark, data_dir, facts.GROSS, facts.IS_REVERSAL)
    abs_gross = F.abs("gross")
    # percentile_approx stores doubles, which represent whole cents exactly.
    cents = (abs_gross * 100).cast("bigint")
    summaries = (
        events.filter(~col("is_reversal") & abs_gross.isNotNull())
        .groupBy("trx_code")
        .agg(
            count("*").alias("events"),
            F.min(abs_gross).alias("smallest"),
            percentile_approx(
                cents, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("cents"),
            F.max(abs_gross).alias("largest"),
        )
    )
    quantiles = [
        (col("cents")[position].cast("decimal(16,0)") / 100)
        .cast(AMOUNT_TYPE)
        .alias(name)
        for position, name in enumerate(QUANTILES)
    ]
    return summaries.select("trx_code", "events", "smallest", *quantiles, "largest")


def heavy_policies(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Find heavy hitters: policies with more than ``1 / one_in`` of a month's events.

    Counts are exact because the cost of counting per policy is negligible compared to XML parsing.
    """
    events = read_events(spark, data_dir, facts.POLICY_NUMBER)
    counts = stage(
        events.dropna(subset="policy_number")
        .groupBy(trunc("batch_date", "month").alias("month"), "policy_number")
        .agg(count("*").alias("events"))
    )
    # Safe to broadcast: one row per calendar month.
    monthly_totals = broadcast(
        counts.groupBy("month").agg(F.sum("events").alias("month_events"))
    )
    return counts.join(monthly_totals, "month").filter(
        col("events") * one_in > col("month_events")
    )
