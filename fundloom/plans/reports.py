"""Financial reports.

Most reports aggregate *transactions*: events deduplicated to the latest per transaction number,
then filtered by the code list. Amounts are signed, so a reversal offsets the original transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    row_number,
    trunc,
    try_divide,
    when,
    year,
)

from fundloom.functions import rules
from fundloom.functions.amounts import TOTAL_TYPE, total
from fundloom.model import facts
from fundloom.sources.archive import (
    read_listed_events,
    read_transaction_funds,
    read_transactions,
)
from fundloom.workspace import stage


def daily_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transactions by processing date and reclassified code for ledger reconciliation."""
    transactions = read_transactions(
        spark,
        data_dir,
        facts.PROCESSED_DAY,
        facts.RECLASSIFIED_CODE,
        facts.IS_REVERSAL,
        facts.POLICY_NUMBER,
        facts.GROSS,
        facts.NET,
    )
    return transactions.groupBy("processed_day", "trans_cd").agg(
        count("*").alias("transactions"),
        count_if("is_reversal").alias("reversals"),
        count_distinct("policy_number").alias("policies"),
        total("gross").alias("gross"),
        total("net").alias("net"),
    )


def fund_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflows, outflows, gains, fees and cumulative net per fund and effective month."""
    allocations = read_transaction_funds(
        spark,
        data_dir,
        facts.EFFECTIVE_DAY,
        facts.FUND_NUMBER,
        facts.AMOUNT,
        facts.GAIN,
        facts.FEE,
    )
    amount = col("amount")
    monthly_flows = (
        allocations.dropna(subset="effective_day")
        .groupBy("fund_number", trunc("effective_day", "month").alias("month"))
        .agg(
            count("*").alias("allocations"),
            total(when(amount > 0, amount)).alias("inflow"),
            total(when(amount < 0, amount)).alias("outflow"),
            total("gain").alias("gain"),
            total("fee").alias("fees"),
        )
    )
    cumulative_window = Window.partitionBy("fund_number").orderBy("month")
    cumulative_net = F.sum(col("inflow") + col("outflow")).over(cumulative_window)
    return monthly_flows.withColumn("cumulative_net", cumulative_net.cast(TOTAL_TYPE))


def commission_withheld_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up premiums and agent-withheld commission by issue state and plan, with subtotals."""
    transactions = read_transactions(
        spark,
        data_dir,
        facts.ISSUE_STATE.named("state").or_else(""),
        facts.PLAN_CODE.or_else(""),
        facts.GROSS,
        facts.COMMISSION,
    )
    totals = (
        transactions.filter(col("trx_code").isin(*rules.PREMIUMS))
        .rollup("state", "plan_code")
        .agg(
            count("*").alias("transactions"),
            total("gross").alias("premium"),
            total("commission").alias("commission"),
        )
    )
    level = (
        when(col("state").isNull(), "total")
        .when(col("plan_code").isNull(), "state")
        .otherwise("plan")
    )
    rate = try_divide(col("commission").cast("double"), col("premium").cast("double"))
    return totals.select(level.alias("level"), "*", rate.alias("rate"))


def tax_withholding_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tax withheld by year, owner's state of residence and tax status, for remittance."""
    transactions = read_transactions(
        spark,
        data_dir,
        facts.PROCESSED_DAY,
        facts.OWNER_STATE.named("state").or_else(""),
        facts.QUALIFIED.or_else(""),
        facts.POLICY_NUMBER,
        facts.GROSS,
        facts.FEDERAL_WITHHELD,
        facts.STATE_WITHHELD,
    )
    return (
        transactions.dropna(subset="processed_day")
        .filter((col("federal_withheld") != 0) | (col("state_withheld") != 0))
        .groupBy(year("processed_day").alias("tax_year"), "state", "qualified")
        .agg(
            count("*").alias("transactions"),
            count_distinct("policy_number").alias("policies"),
            total(-col("gross")).alias("paid_out"),
            total("federal_withheld").alias("federal_withheld"),
            total("state_withheld").alias("state_withheld"),
        )
    )


def required_distributions_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize required minimum distributions (RMDs) and other withdrawals per policy and year."""
    transactions = read_transactions(
        spark,
        data_dir,
        facts.POLICY_NUMBER,
        facts.EFFECTIVE_DAY,
        facts.RECLASSIFIED_CODE,
        facts.IS_REVERSAL,
        facts.GROSS,
    )
    is_rmd = col("trx_code") != col("trans_cd")
    is_rmd_payment = is_rmd & ~col("is_reversal")
    paid_amount = -col("gross")
    return (
        transactions.dropna(subset=["policy_number", "effective_day"])
        .filter(
            col("trx_code").isin(rules.SYSTEMATIC_WITHDRAWAL, rules.PARTIAL_WITHDRAWAL)
        )
        .groupBy("policy_number", year("effective_day").alias("year"))
        .agg(
            bool_or(is_rmd).alias("has_required"),
            count_if(is_rmd_payment).alias("payments"),
            F.max(when(is_rmd_payment, col("effective_day"))).alias("last_payment"),
            total(when(is_rmd, paid_amount)).alias("required_paid"),
            total(when(~is_rmd, paid_amount)).alias("other_paid"),
        )
        .filter("has_required")
        .drop("has_required")
    )


def premium_mix_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each plan's monthly premium into new money, other premium and exchanges.

    Also computes the month-over-month change in total premium.
    """
    transactions = read_transactions(
        spark,
        data_dir,
        facts.PLAN_CODE.or_else(""),
        facts.EFFECTIVE_DAY,
        facts.RECLASSIFIED_CODE,
        facts.GROSS,
    )
    premium_codes = {
        "new_money": rules.NEW_MONEY_CODE,
        "other_premium": rules.PREMIUM,
        "exchanges": rules.EXCHANGE_PREMIUM,
    }
    monthly_premiums = (
        transactions.filter(col("trx_code").isin(*rules.PREMIUMS))
        .dropna(subset=["effective_day", "gross"])
        .groupBy("plan_code", trunc("effective_day", "month").alias("month"))
        .agg(
            *(
                total(when(col("trans_cd") == code, col("gross"))).alias(name)
                for name, code in premium_codes.items()
            ),
            total("gross").alias("total"),
        )
    )
    plan_window = Window.partitionBy("plan_code").orderBy("month")
    is_consecutive_month = lag("month").over(plan_window) == add_months("month", -1)
    change = when(is_consecutive_month, col("total") - lag("total").over(plan_window))
    return monthly_premiums.withColumn("change", change.cast(TOTAL_TYPE))


def top_policies_per_fund(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each fund's top ``places`` policies by net inflow, with their share of its inflows."""
    allocations = read_transaction_funds(
        spark,
        data_dir,
        facts.POLICY_NUMBER,
        facts.FUND_CODE,
        facts.FUND_NUMBER,
        facts.AMOUNT,
    )
    inflows = stage(
        allocations.dropna(subset=["policy_number", "amount"])
        .filter(col("fund_code") != "")
        .groupBy("fund_number", "policy_number")
        .agg(total("amount").alias("net_inflow"))
        .filter(col("net_inflow") > 0)
    )
    # Spark applies the top-N limit per task before the shuffle, so a popular fund causes no skew.
    rank_window = Window.partitionBy("fund_number").orderBy(
        desc("net_inflow"), "policy_number"
    )
    top_policies = inflows.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    fund_totals = inflows.groupBy("fund_number").agg(
        F.sum("net_inflow").alias("fund_inflow")
    )
    share = col("net_inflow").cast("double") / col("fund_inflow").cast("double")
    return top_policies.join(fund_totals, "fund_number").select(
        "fund_number", "place", "policy_number", "net_inflow", share.alias("share")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and backdated events with listed codes per batch, and sum prior-month gross."""
    events = read_listed_events(
        spark, data_dir, facts.PROCESSED_DAY, facts.EFFECTIVE_DAY, facts.GROSS
    )
    batch_date = col("batch_date")
    processed_day = col("processed_day")
    is_prior_month = processed_day < trunc(batch_date, "month")
    return events.groupBy("batch_date").agg(
        count("*").alias("events"),
        count_if(datediff(col("received_at").cast("date"), batch_date) > 1).alias(
            "delayed"
        ),
        count_if(processed_day < batch_date).alias("processed_earlier"),
        count_if(col("effective_day") < processed_day).alias("backdated"),
        F.max(datediff(batch_date, processed_day)).alias("max_lag_days"),
        total(when(is_prior_month, col("gross"))).alias("prior_month_gross"),
    )
