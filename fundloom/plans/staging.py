"""Load and maintain staging tables derived from the event archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    first,
    lag,
    sort_array,
    when,
)

from fundloom.functions.dates import states_a_date
from fundloom.model import events, facts
from fundloom.model.extract import BASE_LAYOUT
from fundloom.model.fields import Field, derived_field, field
from fundloom.operators.code_filter import prefilter_payloads_by_codes
from fundloom.operators.flatten import (
    explode_funds,
    build_extract_rows,
    get_fund_row_tags,
    parse_accepted_events,
    flatten_listed_events,
)
from fundloom.operators.parsing import NESTED_EVENT, with_nested_event
from fundloom.operators.versions import latest_per_key
from fundloom.sinks.tables import VersionedTable, write_table, write_with_quarantine
from fundloom.sources.code_table import codes_of
from fundloom.sources.loads import LOAD_STARTS, split_into_loads
from fundloom.sources.tables import SOURCE_SYSTEM, read_archive, read_codes, read_table
from fundloom.workspace import output_folder, stage

FUND_ROW_SCHEMA = (
    "TRANS_SEQ_NUM string, fund_pos int, event_id bigint, batch_date date, POLICY_NUMBER string,"
    " TRANS_CD string, GROS_AMT string, FUND_NUMBER string, FUND_ALLOC_AMT string"
)
_FUND_ROW_LAYOUT = BASE_LAYOUT.only(
    "TRANS_SEQ_NUM",
    "POLICY_NUMBER",
    "TRANS_CD",
    "GROS_AMT",
    "FUND_NUMBER",
    "FUND_ALLOC_AMT",
)

_TYPED_FIELDS = (
    facts.PROCESSED_DAY,
    facts.EFFECTIVE_DAY,
    facts.REVERSAL_DAY,
    facts.ISSUE_AGE,
    facts.GROSS,
    facts.NET,
    facts.FEDERAL_WITHHELD,
)


def nested_event_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the archive once into a nested table of all leaves, partitioned by batch date.

    Returns the key and array columns. Every repeating element becomes an array of structs,
    whether it occurs zero, one or many times. Malformed payloads are quarantined. Reports can run
    on this table; see ``sources.archive``.
    """
    nested_df = with_nested_event(
        read_archive(spark, data_dir, "batch_date", "received_at")
    )
    path = f"{output_folder(spark, 'nested_event_table', output_dir)}/events"
    event = col(NESTED_EVENT)
    written_df = write_with_quarantine(
        nested_df, path, event.isNull(), "payload", ["batch_date"]
    )
    return written_df.filter(~col("quarantined")).select(
        "event_id",
        "batch_date",
        event["TrxNum"].alias("trx_num"),
        event["PolicyNumber"].alias("policy_number"),
        _project_array(
            events.ALLOCATIONS,
            fund_code="Fund.code",
            fund_name="Fund.text",
            amount="Amount",
        ).alias("allocations"),
        _project_array(
            events.RESULTS,
            fund_type="FundType.code",
            gain_loss="GainLoss",
            index_fee="IndexFee",
        ).alias("results"),
        _project_array(
            events.ROLES, role_type="RoleType.text", state="AddressState.code"
        ).alias("roles"),
        event[events.CASH_DETAILS].getField("CommissionWithheld").alias("commissions"),
    )


def _project_array(array_name: str, **field_paths: str) -> Column:
    """Select and alias struct fields in each element of a nested event array."""
    projection = ", ".join(
        f"item.{path} AS {name}" for name, path in field_paths.items()
    )
    return expr(f"transform({NESTED_EVENT}.{array_name}, item -> struct({projection}))")


def typed_transaction_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage events with listed codes as typed rows, recording the leaves that failed to convert."""
    fields = [
        facts.TRX_NUM,
        facts.POLICY_NUMBER,
        *_TYPED_FIELDS,
        _failed_conversions_field(_TYPED_FIELDS),
    ]
    typed_df = flatten_listed_events(
        read_archive(spark, data_dir), read_codes(spark, data_dir), fields
    )
    columns = [output_field.name for output_field in fields]
    folder = output_folder(spark, "typed_transaction_table", output_dir)
    return write_table(
        typed_df.select("event_id", *columns[:2], "trx_code", *columns[2:]),
        f"{folder}/transactions",
    )


def _failed_conversions_field(typed_fields: Sequence[Field]) -> Field:
    """Build a field listing the sorted tags of populated leaves that converted to null."""

    def build_failure_field(typed_field: Field) -> Field:
        (tag,) = typed_field.tags
        is_date = events.LEAVES[tag].kind is events.DATE
        is_populated = field(
            "stated", tag, rule=states_a_date if is_date else lambda text: text != ""
        )
        return derived_field(
            tag,
            [is_populated, typed_field],
            lambda present, parsed: when(present & parsed.isNull(), tag),
        )

    return derived_field(
        "unconverted",
        [build_failure_field(typed_field) for typed_field in typed_fields],
        lambda *tags: sort_array(array_compact(array(*tags))),
    )


def fund_row_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: Sequence[date] = LOAD_STARTS,
) -> DataFrame:
    """Incrementally upsert the archive into a table of each transaction's current fund rows."""
    folder = output_folder(spark, "fund_row_upsert", output_dir)
    table = VersionedTable(spark, f"{folder}/fund_rows", FUND_ROW_SCHEMA)
    archive = read_archive(spark, data_dir, "batch_date")
    codes = read_codes(spark, data_dir)
    for load_df in split_into_loads(
        parse_accepted_versions(archive, codes), "batch_date", load_starts
    ):
        merge_fund_rows(table, load_df)
    return current_fund_rows(table.read())


def parse_accepted_versions(archive: DataFrame, codes: DataFrame) -> DataFrame:
    """Parse accepted events that have a transaction number, as input for ``merge_fund_rows``."""
    versions = parse_accepted_events(archive, codes, _FUND_ROW_LAYOUT).filter(
        col("TrxNum") != ""
    )
    return versions.select(
        "event_id", "batch_date", *get_fund_row_tags(_FUND_ROW_LAYOUT.fields)
    )


def merge_fund_rows(
    table: VersionedTable, versions: DataFrame, loads_per_compaction: int = 30
) -> None:
    """Upsert one load at a cost proportional to its size. Loads may be replayed or out of order.

    Corrections arrive months late and are scattered across the table, so this uses merge-on-read.
    The load's latest versions are appended, and periodic compaction drops superseded rows.
    """
    latest_df = latest_per_key(versions, ["TrxNum"], "event_id")
    table.append(
        explode_funds(latest_df, _FUND_ROW_LAYOUT.fields, ["event_id", "batch_date"])
    )
    table.compact(current_fund_rows, loads_per_compaction)
    table.expire()


def current_fund_rows(rows: DataFrame) -> DataFrame:
    """Return the deduplicated fund rows of each transaction's latest version (highest event ID)."""
    # Window partitions stay small: at most one event's rows per load since the last compaction.
    version_window = Window.partitionBy("TRANS_SEQ_NUM").orderBy(
        desc("event_id"), "fund_pos"
    )
    is_duplicate = lag("fund_pos").over(version_window).eqNullSafe(col("fund_pos"))
    is_current = (
        col("event_id") == first("event_id").over(version_window)
    ) & ~is_duplicate
    return rows.withColumn("current", is_current).filter("current").drop("current")


def newly_listed_code_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    added_system: str = "LIF",
) -> DataFrame:
    """Write the extract, add another system's codes to the code list, and backfill their events.

    Returns the key columns of the backfilled rows. Existing extract rows are left unchanged.
    """
    archive = read_archive(spark, data_dir, "batch_date")
    code_table = read_table(spark, data_dir, "fin_trans_val")
    old_codes = codes_of(code_table, SOURCE_SYSTEM)
    extract_df = build_extract_rows(archive, old_codes)
    folder = output_folder(spark, "newly_listed_code_backfill", output_dir)
    table = VersionedTable(spark, f"{folder}/extract", extract_df.schema)
    if table.read().isEmpty():
        table.append(extract_df)

    new_codes = codes_of(code_table, SOURCE_SYSTEM, added_system)
    return backfill(table, archive, old_codes, new_codes).select(
        "event_id",
        "fund_pos",
        "batch_date",
        "TRANS_SEQ_NUM",
        "POLICY_NUMBER",
        "TRANS_CD",
        "FUND_NUMBER",
        "FUND_ALLOC_AMT",
    )


def backfill(
    table: VersionedTable,
    archive: DataFrame,
    old_codes: DataFrame,
    new_codes: DataFrame,
) -> DataFrame:
    """Append and return the extract rows for codes in ``new_codes`` but not in ``old_codes``.

    Events already in the table are skipped, so the backfill is idempotent.
    """
    added_codes = stage(new_codes.subtract(old_codes))
    backfill_df = build_extract_rows(
        prefilter_payloads_by_codes(archive, added_codes), added_codes
    )
    existing_event_ids = table.read().filter(col("fund_pos") == 0).select("event_id")
    return table.append(backfill_df.join(existing_event_ids, "event_id", "left_anti"))
