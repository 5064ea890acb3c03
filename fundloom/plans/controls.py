"""Data quality controls for the extract: rejected events, output validation and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    transform,
    unhex,
    unix_date,
    when,
)

from fundloom.functions.amounts import (
    TOTAL_TYPE,
    read_amount,
    parse_unsigned_integer,
    sum_amounts,
    total,
)
from fundloom.functions.arrays import can_zip_by_position
from fundloom.functions.dates import parse_yyyymmdd
from fundloom.functions.text import matches_fully
from fundloom.model import facts
from fundloom.model.extract import EXTRACT_LAYOUT
from fundloom.model.fields import field
from fundloom.operators.flatten import flatten_events, build_extract_rows
from fundloom.operators.ordering import BLOCK, with_range_block
from fundloom.operators.screening import (
    CONTROL_TAGS,
    compute_control_totals,
    get_rejected_events,
    validate_events,
)
from fundloom.sinks.tables import write_table
from fundloom.sources.archive import read_events, read_listed_events
from fundloom.sources.tables import SOURCE_SYSTEM, read_archive, read_codes, read_table
from fundloom.workspace import output_folder, stage

# The downstream consumer's format checks: (rule name, violation predicate, columns).
FORMAT_RULES = (
    (
        "blank",
        lambda value: value == "",
        ("POLICY_NUMBER", "TRANS_SEQ_NUM", "PLAN_CODE", "ISS_AGE", "PROC_YRMO"),
    ),
    (
        "date",
        lambda value: parse_yyyymmdd(value).isNull(),
        (
            "POLICY_EFF_DT",
            "POLICY_ISS_DT",
            "TRANS_PROCESSED_DATE",
            "TRANS_EFFECTIVE_DATE",
        ),
    ),
    (
        "amount",
        lambda value: (value != "") & read_amount(value).isNull(),
        ("GROS_AMT", "NET_AMT", "FUND_ALLOC_AMT"),
    ),
    ("fund", lambda value: ~matches_fully(value, r"(?!0{8})\d{8}"), ("FUND_NUMBER",)),
)


def event_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reasons for each rejected event, with one row per failing field.

    Rejected events are written to a quarantine table with their payloads. Events with unlisted
    codes are skipped, not rejected.
    """
    archive = read_archive(spark, data_dir, "batch_date")
    codes = read_codes(spark, data_dir)
    rejects = get_rejected_events(
        validate_events(archive, codes), "event_id", "batch_date"
    )
    quarantined = write_table(
        rejects, f"{output_folder(spark, 'event_rejects', output_dir)}/quarantine"
    )
    return quarantined.select("event_id", inline("faults"), "batch_date")


def batch_control_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each batch's event counts by outcome, with control totals for sign-off."""
    archive = read_archive(spark, data_dir, "batch_date")
    codes = read_codes(spark, data_dir)
    totals = compute_control_totals(
        validate_events(archive, codes, CONTROL_TAGS), "batch_date"
    )
    return write_table(
        totals, f"{output_folder(spark, 'batch_control_totals', output_dir)}/audit"
    )


def code_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every observed or listed transaction code, to identify unlisted and unused codes."""
    events = read_events(spark, data_dir, facts.TRX_CODE, facts.GROSS)
    observed_codes = events.groupBy("trx_code").agg(
        count("*").alias("events"),
        total("gross").alias("gross"),
        F.max("batch_date").alias("last_batch"),
    )
    is_source_system = col("src_sys") == SOURCE_SYSTEM
    reference_codes = (
        read_table(spark, data_dir, "fin_trans_val")
        .groupBy(col("fin_trans_cd").alias("trx_code"))
        .agg(
            bool_or(is_source_system).alias("listed"),
            count_distinct(when(~is_source_system, col("src_sys"))).alias(
                "other_systems"
            ),
        )
    )
    return (
        reference_codes.join(observed_codes, "trx_code", "full")
        .fillna({"listed": False, "other_systems": 0, "events": 0, "gross": 0})
        .filter(col("trx_code").isNotNull() & (col("listed") | (col("events") > 0)))
    )


def extract_format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the downstream format checks on the final extract and return one row per violation."""
    layout = EXTRACT_LAYOUT.only(
        *(name for _, _, names in FORMAT_RULES for name in names)
    )
    extract_rows = build_extract_rows(
        read_archive(spark, data_dir), read_codes(spark, data_dir), layout
    )
    violations = [
        when(
            is_invalid(col(name)),
            struct(
                lit(name).alias("column_name"),
                lit(rule).alias("rule"),
                col(name).alias("value"),
            ),
        )
        for rule, is_invalid, names in FORMAT_RULES
        for name in names
    ]
    return extract_rows.select(
        "event_id", "fund_pos", inline(array_compact(array(*violations)))
    )


def fund_detail_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed events whose allocations do not reconcile with the result count or net amount."""

    def compute_difference(amounts: Column, net: Column) -> Column:
        return (sum_amounts(transform(amounts, read_amount)) - read_amount(net)).cast(
            TOTAL_TYPE
        )

    difference = field("difference", "Amount", "NetAmtApplied", rule=compute_difference)
    events = read_listed_events(
        spark, data_dir, facts.ALLOCATIONS, facts.RESULTS, difference
    )
    allocation_count = col("allocations")
    result_count = col("results")
    paired_count = when(
        can_zip_by_position(allocation_count, result_count),
        least(allocation_count, result_count),
    )
    is_mismatched = (allocation_count != result_count) | ~col("difference").eqNullSafe(
        0
    )
    return events.filter((allocation_count > 0) & is_mismatched).select(
        "event_id",
        allocation_count,
        result_count,
        (allocation_count - paired_count.otherwise(0)).alias("unpaired"),
        "difference",
    )


def redelivered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions delivered more than once and compare their first and last deliveries."""
    archive = read_archive(spark, data_dir, "batch_date")
    events = flatten_events(
        archive.withColumn("digest", unhex(sha2("payload", 256))),
        [facts.TRX_NUM, facts.ALLOCATIONS, facts.GROSS],
    )

    def compute_change(value: Column | str) -> Column:
        return max_by(value, "event_id") - min_by(value, "event_id")

    return (
        events.filter(col("trx_num").isNotNull())
        .groupBy("trx_num")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("digest").alias("versions"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
            compute_change(unix_date("batch_date")).alias("days_apart"),
            compute_change("allocations").alias("allocation_change"),
            compute_change("gross").cast(TOTAL_TYPE).alias("gross_change"),
        )
        .filter(col("deliveries") > 1)
    )


def transaction_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction number sequence. Unparseable numbers count as missing."""
    number_field = field(
        "number", "TrxNum", rule=lambda text: parse_unsigned_integer(text, 18)
    )
    events = read_events(spark, data_dir, number_field).dropna()
    distinct_numbers = stage(
        events.groupBy("number").agg(F.min("batch_date").alias("batch_date"))
    )

    # Search the ranges in parallel. Copy each range's first number into the previous range
    # to detect gaps that cross a partition boundary.
    ranges = with_range_block(distinct_numbers, "number")
    boundary_rows = ranges.groupBy((col(BLOCK) - 1).alias(BLOCK)).agg(
        F.min("number").alias("number"),
        min_by("batch_date", "number").alias("batch_date"),
    )
    window = Window.partitionBy(BLOCK).orderBy("number")
    number = col("number")
    next_number = lead("number").over(window)
    return (
        ranges.unionByName(boundary_rows)
        .select(
            (number + 1).alias("gap_start"),
            (next_number - 1).alias("gap_end"),
            (next_number - number - 1).alias("missing_numbers"),
            col("batch_date").alias("batch_before"),
            lead("batch_date").over(window).alias("batch_after"),
        )
        .filter(col("missing_numbers") > 0)
    )
