"""Jobs over each policy's ordered history.

The data is skewed: one group policy can hold a large share of all events, so no job here puts all
of a policy's rows into one window partition. Rows are ordered in blocks or pre-aggregated by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    max_by,
    struct,
    unix_date,
    when,
)

from fundloom.functions import rules
from fundloom.functions.amounts import TOTAL_TYPE, total
from fundloom.model import facts
from fundloom.operators.joins import lookup_join
from fundloom.operators.ordering import (
    BLOCK,
    BlockedOrder,
    number_rows,
    with_range_block,
)
from fundloom.operators.versions import latest_per_key
from fundloom.sinks.tables import write_table
from fundloom.sources.archive import read_events, read_transactions
from fundloom.workspace import output_folder, stage

# Premiums paid up to this many days before a free-look cancellation are refundable.
FREE_LOOK_DAYS = 30


def _trailing_window(days: int) -> WindowSpec:
    """Return a window over a policy's daily aggregates: the effective day and ``days`` before."""
    policy_window = Window.partitionBy("policy_number").orderBy(
        unix_date("effective_day")
    )
    return policy_window.rangeBetween(-days, Window.currentRow)


def policy_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each policy's ledger by effective day, with running and trailing 30-day net amounts."""
    transactions = read_transactions(
        spark, data_dir, facts.POLICY_NUMBER, facts.EFFECTIVE_DAY, facts.NET
    )
    entries = stage(transactions.drop("batch_date", "trx_code").dropna())
    ordering = BlockedOrder(["policy_number"], ["effective_day", BLOCK], ["event_id"])
    numbered = ordering.numbered(
        with_range_block(entries, "event_id"),
        "seq",
        net_before=ordering.before_block(F.sum("net")),
        net_30_days=F.sum(F.sum("net")).over(_trailing_window(29)),
        day_before=lag("effective_day").over(ordering.across_blocks),
    )
    running_net = col("net_before") + F.sum("net").over(ordering.block_so_far)
    previous_day = coalesce(
        lag("effective_day").over(ordering.within_block), "day_before"
    )
    return numbered.select(
        "trx_num",
        "policy_number",
        "effective_day",
        "seq",
        "net",
        running_net.cast(TOTAL_TYPE).alias("running_net"),
        col("net_30_days").cast(TOTAL_TYPE),
        datediff("effective_day", previous_day).alias("days_since_previous"),
    )


def policy_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table with one validity period per run of events with the same status."""
    fields = [facts.TRX_NUM, facts.POLICY_NUMBER, facts.STATUS, facts.PROCESSED_DAY]
    events = (
        read_events(spark, data_dir, *fields)
        .drop("batch_date")
        .dropna(subset="trx_num")
    )
    latest_events = latest_per_key(events, ["trx_num"], "event_id").drop("trx_num")
    status_events = stage(latest_events.dropna().filter(col("status") != ""))
    ordering = BlockedOrder(["policy_number"], ["processed_day", BLOCK], ["event_id"])

    # A run starts wherever the status differs from the previous event's status.
    numbered = ordering.numbered(
        with_range_block(status_events, "event_id"),
        "position",
        status_before=lag(max_by("status", "event_id")).over(ordering.across_blocks),
        policy_events=ordering.in_group(count("*")),
    )
    previous_status = coalesce(
        lag("status").over(ordering.within_block), "status_before"
    )
    run_starts = stage(
        numbered.withColumn("previous_status", previous_status).filter(
            ~col("status").eqNullSafe(col("previous_status"))
        )
    )

    # A run ends where the next run starts.
    start = struct("position", "processed_day")
    runs = ordering.numbered(
        run_starts,
        "version",
        start_after=lead(F.min(start)).over(ordering.across_blocks),
    ).withColumn(
        "next", coalesce(lead(start).over(ordering.within_block), "start_after")
    )
    end_position = coalesce("next.position", col("policy_events") + 1)
    periods = runs.select(
        "policy_number",
        col("version").cast("int"),
        "status",
        "previous_status",
        col("processed_day").alias("valid_from"),
        col("next.processed_day").alias("valid_to"),
        (end_position - col("position")).alias("events"),
    )
    folder = output_folder(spark, "policy_status_history", output_dir)
    return write_table(periods, f"{folder}/history")


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original transaction, if there is one.

    Among transactions with the same policy, code, effective day and amount, the k-th reversal
    matches the k-th original. Matching on row number avoids generating all candidate pairs.
    """
    transactions = read_transactions(
        spark,
        data_dir,
        facts.POLICY_NUMBER,
        facts.EFFECTIVE_DAY,
        facts.GROSS,
        facts.IS_REVERSAL,
    )
    is_reversal = col("is_reversal")
    gross = col("gross")
    amount = when(is_reversal, -gross).otherwise(gross)
    candidates = stage(transactions.dropna().withColumn("amount", amount).drop("gross"))
    match_key = ["policy_number", "trx_code", "effective_day", "amount"]
    delivery = struct("trx_num", "batch_date")
    return (
        number_rows(candidates, [*match_key, "is_reversal"], ["event_id"], "turn")
        .groupBy(*match_key, "turn")
        .agg(
            F.max(when(is_reversal, delivery)).alias("reversal"),
            F.max(when(~is_reversal, delivery)).alias("original"),
        )
        .filter(col("reversal").isNotNull())
        .select(
            col("reversal.trx_num").alias("reversal_trx"),
            col("original.trx_num").alias("original_trx"),
            *match_key,
            datediff("reversal.batch_date", "original.batch_date").alias(
                "days_between"
            ),
        )
    )


def free_look_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refundable premiums and commission clawback for each free-look cancellation."""
    transactions = read_transactions(
        spark,
        data_dir,
        facts.POLICY_NUMBER,
        facts.EFFECTIVE_DAY,
        facts.IS_REVERSAL,
        facts.GROSS,
        facts.COMMISSION,
    )
    policy_day_key = ["policy_number", "effective_day"]
    is_premium = col("trx_code").isin(*rules.PREMIUMS)
    is_cancellation = (col("trx_code") == rules.FREE_LOOK_CANCELLATION) & ~col(
        "is_reversal"
    )
    filtered = stage(
        transactions.dropna(subset=policy_day_key).filter(is_premium | is_cancellation)
    )

    refund_window = _trailing_window(FREE_LOOK_DAYS)
    paid, commission = (
        total(when(is_premium, col(name))) for name in ("gross", "commission")
    )
    refundable = (
        filtered.groupBy(*policy_day_key)
        .agg(
            bool_or(is_cancellation).alias("cancelled"),
            F.sum(count_if(is_premium)).over(refund_window).alias("premiums"),
            F.sum(paid).over(refund_window).cast(TOTAL_TYPE).alias("premium_paid"),
            F.sum(commission).over(refund_window).cast(TOTAL_TYPE).alias("commission"),
        )
        .filter("cancelled")
    )
    cancellations = filtered.filter(is_cancellation).drop("commission")
    return lookup_join(cancellations, refundable, policy_day_key, "inner").select(
        "trx_num",
        "policy_number",
        col("effective_day").alias("cancelled_on"),
        "premiums",
        "premium_paid",
        "commission",
        (-col("gross")).alias("refunded"),
    )
