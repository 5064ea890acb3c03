"""Estimate expected surrender charges to help detect waived or incorrect charges.

Each plan charges a percentage of the withdrawal that declines every policy year until it reaches
zero. The model estimates this schedule using medians, which are robust to waived and incorrect
charges in the training data. It is stored as a small table that actuaries can review and correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    grouping,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from fundloom.functions import rules
from fundloom.learning.holdout import split_train_test
from fundloom.model import facts
from fundloom.operators.joins import broadcast_if_small
from fundloom.sinks.tables import write_table
from fundloom.sources.archive import read_transactions
from fundloom.workspace import output_folder, stage

# Plan-years with fewer samples than this fall back to the plan's linear trend.
_MIN_SAMPLES = 3
_PLAN_YEAR_KEYS = ["plan_code", "policy_year"]


def surrender_charge_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the charge schedule, then return the test set with ``expected`` charges."""
    train_df, test_df = split_train_test(stage(_read_withdrawals(spark, data_dir)))
    output_path = output_folder(spark, "surrender_charge_model", output_dir)
    schedule_df = write_table(fit_charge_schedule(train_df), f"{output_path}/model")
    return predict_charges(schedule_df, test_df).drop("plan_code", "policy_year")


def _read_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read partial withdrawals and surrenders that have a known amount and charge."""
    transactions_df = read_transactions(
        spark,
        data_dir,
        facts.IS_REVERSAL,
        facts.GROSS,
        facts.SURRENDER_CHARGE,
        facts.PLAN_CODE,
        facts.POLICY_YEAR,
    )
    withdrawal_amount = -col("gross")
    return (
        transactions_df.filter(
            col("trx_code").isin(rules.PARTIAL_WITHDRAWAL, rules.SURRENDER)
        )
        .filter(
            ~col("is_reversal") & (withdrawal_amount > 0) & col("charge").isNotNull()
        )
        .select(
            "trx_num",
            withdrawal_amount.alias("withdrawn"),
            "charge",
            "plan_code",
            "policy_year",
        )
    )


def fit_charge_schedule(train_df: DataFrame) -> DataFrame:
    """Estimate charge rates at four granularities (``level``), from most to least specific.

    * ``plan_year``: the median rate per plan and policy year;
    * ``plan``: a linear trend of those medians, with intercept ``rate`` and yearly slope ``step``;
    * ``year``: the median rate per policy year across all plans;
    * ``overall``: the median rate across all rows.
    """
    plan = col("plan_code")
    year = col("policy_year")
    level = (
        when(grouping(plan) == 0, "plan_year")
        .when(grouping(year) == 0, "year")
        .otherwise("overall")
    )
    medians_df = stage(
        train_df.groupingSets([[plan, year], [year], []], plan, year).agg(
            level.alias("level"),
            _approx_median(col("charge").cast("double") / col("withdrawn")).alias(
                "rate"
            ),
            count("*").alias("cases"),
        )
    )
    is_plan_year = col("level") == "plan_year"
    reliable_rates_df = medians_df.filter(
        ~is_plan_year | (col("cases") >= _MIN_SAMPLES)
    ).drop("cases")
    return reliable_rates_df.unionByName(
        _fit_linear_trends(medians_df.filter(is_plan_year)), allowMissingColumns=True
    )


def predict_charges(schedule_df: DataFrame, withdrawals_df: DataFrame) -> DataFrame:
    """Add the ``expected`` charge using the most specific matching rate in a saved schedule."""
    lookup_df = broadcast_if_small(schedule_df)

    def select_rates(level: str, *columns: str) -> DataFrame:
        return lookup_df.filter(col("level") == level).select(
            *columns, col("rate").alias(level)
        )

    joined_df = (
        withdrawals_df.join(
            select_rates("plan_year", *_PLAN_YEAR_KEYS), _PLAN_YEAR_KEYS, "left"
        )
        .join(select_rates("plan", "plan_code", "step"), "plan_code", "left")
        .join(select_rates("year", "policy_year"), "policy_year", "left")
    )
    trend_rate = col("plan") + col("step") * col("policy_year")
    overall_rate = schedule_df.filter(col("level") == "overall").select("rate").scalar()
    rate = coalesce("plan_year", trend_rate, "year", overall_rate)
    clamped_rate = least(greatest(rate, lit(0.0)), lit(1.0))
    return joined_df.select(
        *withdrawals_df.columns, (clamped_rate * col("withdrawn")).alias("expected")
    )


def _fit_linear_trends(plan_years_df: DataFrame) -> DataFrame:
    """Fit a linear trend to each plan's positive rates, using one median slope for all plans."""
    positive_rates_df = plan_years_df.dropna().filter(col("rate") > 0)
    plan_window = Window.partitionBy("plan_code").orderBy("policy_year")
    rate, year = col("rate"), col("policy_year")
    slope = try_divide(
        rate - first(rate).over(plan_window), year - first(year).over(plan_window)
    )
    median_slope = (
        positive_rates_df.select(slope.alias("slope"))
        .agg(_approx_median(col("slope")))
        .scalar()
    )
    return (
        positive_rates_df.withColumn("step", coalesce(median_slope, lit(0.0)))
        .groupBy("plan_code", "step")
        .agg(
            lit("plan").alias("level"),
            _approx_median(rate - col("step") * year).alias("rate"),
        )
    )


def _approx_median(value: Column) -> Column:
    """Approximate the median with a mergeable sketch so no task has to hold an entire group."""
    return percentile_approx(value, 0.5)
