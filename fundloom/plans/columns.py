"""Jobs that compute subsets of the extract columns, to check each rule in isolation.

All jobs reuse the extract layout's definitions, so they stay in sync with it. Unless stated
otherwise, each returns one row per well-formed event, including unlisted and incomplete events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundloom.functions.amounts import read_number
from fundloom.functions.arrays import can_zip_by_position
from fundloom.functions.rules import owner_position
from fundloom.model import facts
from fundloom.model.extract import (
    CORRECTABLE_COLUMNS,
    DISABLED_FIELDS,
    EXTRACT_LAYOUT,
    BASE_LAYOUT,
)
from fundloom.model.fields import field
from fundloom.operators.flatten import (
    flatten_events,
    build_extract_rows,
    flatten_listed_events,
    flatten_listed_funds,
)
from fundloom.operators.overrides import apply_corrections
from fundloom.sources.tables import read_archive, read_codes, read_table


def normalised_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's year and seven dates as yyyyMMdd (zeros for no date, null if invalid)."""
    layout = BASE_LAYOUT.only(
        "TRANS_PROCESSED_DATE",
        "TRANS_EFFECTIVE_DATE",
        "REVERSAL_DATE",
        "POLICY_EFF_DT",
        "LAST_STAT_CHG_DT",
        "ANUIT_COMMENCEMNT_DT",
        "POLICY_ISS_DT",
        "PROC_YRMO",
    )
    return flatten_events(read_archive(spark, data_dir), layout.fields)


def reversal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reversal events. The two indicators differ for dates such as 01/01/1900."""
    layout = BASE_LAYOUT.only(
        "REVERSAL_DATE", "TRANS_RVSL_CD", "REVERSAL_INDICATOR", "TRANS_RVSL_CD_DESC"
    )
    return flatten_events(read_archive(spark, data_dir), layout.fields)


def reclassified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed event's raw and reclassified codes, with exchange and tax flags."""
    layout = BASE_LAYOUT.only(
        "TRANS_CD",
        "TRANS_CD_DESC",
        "1035_EXCHG_IND",
        "1035_EXCHG_IND_DESC",
        "QUAL_NON_QUAL_IND",
        "QUAL_NON_QUAL_IND_DESC",
    )
    archive = read_archive(spark, data_dir)
    codes = read_codes(spark, data_dir)
    events = flatten_listed_events(archive, codes, layout.fields)
    return events.withColumnRenamed("trx_code", "raw_code")


def owner_residence_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of the first owner in each event's roles, and that owner's state."""
    position = field("owner_pos", "RoleType", rule=owner_position)
    state_layout = BASE_LAYOUT.only("RESDNT_ST", "RESDNT_ST_DESC")
    return flatten_events(
        read_archive(spark, data_dir), [position, *state_layout.fields]
    )


def interest_sign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cumulative interest into loss and profit columns, for events where it is numeric."""
    layout = BASE_LAYOUT.only("CNCL_FREE_LOOK_INVST_LOSS", "INVST_PROFIT").plus(
        field("interest", "CumInterest", rule=read_number)
    )
    events = flatten_events(read_archive(spark, data_dir), layout.fields)
    return events.filter(col("interest").isNotNull()).drop("interest")


def optional_field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disbursement, payment, replacement and commission fields with defaults applied."""
    layout = BASE_LAYOUT.only(
        "DSBRSMNT_IND",
        "DSBRSMNT_IND_DESC",
        "DSBRSMNT_AMT",
        "CHK_AMT",
        "DTH_CLM_SEC_PAYEE_CHK_AMT",
        "FLAT_FEE",
        "TRANS_AMT",
        "DTH_CLM_DTH_CLM_INT_AMT",
        "FUND_AMOUNT",
        "FUND_NET_PREM",
        "FUND_AMT_SURR",
        "FUND_SURR_PEN",
        "REPLC_TYP_CD",
        "REPLC_TYP_CD_DESC",
        "DPST_RETAIN_AGENT_1_AMT",
    )
    return flatten_events(read_archive(spark, data_dir), layout.fields)


def fund_allocation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per allocation of each listed event, with its paired fund result."""
    allocation_cols = ["FUND_NUMBER", "FUND_NAME", "FUND_ALLOC_AMT"]
    result_cols = [
        "FUND_TYP_CD",
        "FUND_TYP_CD_DESC",
        "FUND_GAIN",
        "FUND_LOSS",
        "FUND_ADMIN_FEE",
    ]
    layout = BASE_LAYOUT.only(*allocation_cols, *result_cols).plus(
        facts.ALLOCATIONS, facts.RESULTS
    )
    archive = read_archive(spark, data_dir)
    codes = read_codes(spark, data_dir)
    result_count = col("results")
    is_paired = can_zip_by_position(col("allocations"), result_count) & (
        col("fund_pos") < result_count
    )
    return flatten_listed_funds(archive, codes, layout.fields).select(
        "event_id",
        "fund_pos",
        *allocation_cols,
        is_paired.alias("paired"),
        *result_cols,
    )


def keyed_column_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed event's correctable columns with ``column_overrides`` applied."""
    fields = [
        BASE_LAYOUT[name].or_else("")
        for name in ("TRANS_SEQ_NUM", *CORRECTABLE_COLUMNS)
    ]
    events = flatten_listed_events(
        read_archive(spark, data_dir), read_codes(spark, data_dir), fields
    )
    corrections = read_table(spark, data_dir, "column_overrides")
    return apply_corrections(events.drop("trx_code"), corrections, CORRECTABLE_COLUMNS)


def dormant_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disabled columns for every extract row by adding them to the layout."""
    extended_layout = EXTRACT_LAYOUT.plus(*DISABLED_FIELDS)
    disabled_layout = extended_layout.only(*(f.name for f in DISABLED_FIELDS))
    return build_extract_rows(
        read_archive(spark, data_dir), read_codes(spark, data_dir), disabled_layout
    )
