"""Follow-up reports on rejected events, manual overrides and redelivered transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from fundloom.model import facts
from fundloom.model.extract import CORRECTABLE_COLUMNS, EXTRACT_LAYOUT
from fundloom.operators.flatten import build_extract_rows
from fundloom.operators.joins import broadcast_if_small, lookup_join
from fundloom.operators.ordering import with_previous_value
from fundloom.operators.screening import REJECTED_OUTCOMES, validate_events
from fundloom.sources.tables import read_archive, read_codes, read_table
from fundloom.workspace import stage


def reject_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transaction with a rejected delivery still needs to be resent.

    ``state`` is ``repaired`` if a later version was kept, ``stale`` if the receiver has only an
    earlier version, and ``missing`` if it has none. ``outcome`` and ``gross`` come from the latest
    rejected delivery. Malformed payloads have no transaction number; see
    ``transaction_number_gaps`` for those.
    """
    archive = read_archive(spark, data_dir, "batch_date")
    codes = read_codes(spark, data_dir)
    is_rejected = col("outcome").isin(*REJECTED_OUTCOMES)
    rejected_id = when(is_rejected, col("event_id"))
    last_rejected_id = F.max(rejected_id)
    last_kept_id = F.max(when(col("outcome") == "kept", col("event_id")))
    state = (
        when(last_kept_id.isNull(), "missing")
        .when(last_kept_id < last_rejected_id, "stale")
        .otherwise("repaired")
    )
    return (
        validate_events(archive, codes)
        .groupBy(facts.TRX_NUM.column().alias("trx_num"))
        .agg(
            state.alias("state"),
            count_if(is_rejected).alias("rejections"),
            F.min(when(is_rejected, col("batch_date"))).alias("first_rejected_on"),
            last_rejected_id.alias("rejected_event_id"),
            max_by("outcome", rejected_id).alias("outcome"),
            max_by(facts.GROSS.column(), rejected_id).alias("gross"),
            last_kept_id.alias("kept_event_id"),
        )
        .dropna(subset=["trx_num", "rejected_event_id"])
    )


def override_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manual override is applied, since invalid overrides are ignored.

    ``status`` is the first match of: ``unknown_column``, ``locked_column`` (the column cannot be
    overridden), ``no_event`` (no listed event has the transaction number), ``event_rejected``
    (the extract keeps none of the matching events), ``superseded`` (by a later override of the
    same cell) or ``applied``. ``events`` counts the kept events that the override updates.
    """
    overrides = read_table(spark, data_dir, "column_overrides").drop("new_value")
    cell_key = ["trx_num", "target_column"]
    latest_ids = overrides.groupBy(*cell_key).agg(
        F.max("override_id").alias("winner_id")
    )
    event_counts = (
        validate_events(read_archive(spark, data_dir), read_codes(spark, data_dir))
        .filter("listed")
        .groupBy(facts.TRX_NUM.column().alias("trx_num"))
        .agg(count_if(col("outcome") == "kept").alias("kept"))
    )
    target = col("target_column")
    status = (
        when(~target.isin(EXTRACT_LAYOUT.names), "unknown_column")
        .when(~target.isin(*CORRECTABLE_COLUMNS), "locked_column")
        .when(col("kept").isNull(), "no_event")
        .when(col("kept") == 0, "event_rejected")
        .when(col("override_id") < col("winner_id"), "superseded")
        .otherwise("applied")
    )
    return lookup_join(
        lookup_join(overrides, latest_ids, cell_key), event_counts, ["trx_num"]
    ).select(
        *overrides.columns,
        status.alias("status"),
        when(status == "superseded", col("winner_id")).alias("superseded_by"),
        when(status == "applied", col("kept")).otherwise(0).alias("events"),
    )


def extract_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the extract rows of each kept redelivery against the previous kept version.

    A fund row present in both versions yields one ``changed`` row per differing cell. A fund row
    present only in the new or the old version yields a single ``added`` or ``removed`` row with a
    null column name. Exact duplicates yield no rows.
    """
    layout = EXTRACT_LAYOUT.only(
        *(field.name for field in EXTRACT_LAYOUT.fields if field.sources)
    )
    rows = build_extract_rows(
        read_archive(spark, data_dir), read_codes(spark, data_dir), layout
    )
    rows = stage(rows.filter(col("TRANS_SEQ_NUM") != ""))

    versions = rows.filter(col("fund_pos") == 0).select(
        col("TRANS_SEQ_NUM").alias("trx_num"), "event_id"
    )
    pairs = with_previous_value(
        versions, ["trx_num"], "event_id", "previous_event_id"
    ).dropna()
    # An event appears in at most two version pairs, however often its transaction is delivered.
    pair_events = pairs.withColumn(
        "side_id", explode(array("previous_event_id", "event_id"))
    )
    # Spark estimates an array's size as one element and would otherwise broadcast the full extract.
    pair_events = broadcast_if_small(stage(pair_events).hint("shuffle_hash"))
    cells = rows.select(
        col("event_id").alias("side_id"),
        "fund_pos",
        array(*layout.names).alias("cells"),
    )

    def get_event_cells(id_col: str) -> Column:
        return any_value(when(col("side_id") == col(id_col), col("cells")), True)

    group_key = ["trx_num", "event_id", "previous_event_id", "fund_pos"]
    return (
        pair_events.join(cells, "side_id")
        .groupBy(*group_key)
        .agg(
            get_event_cells("previous_event_id").alias("old"),
            get_event_cells("event_id").alias("new"),
        )
        .select(*group_key, inline(_diff_cells(layout.names, col("old"), col("new"))))
    )


def _diff_cells(names: Sequence[str], old: Column, new: Column) -> Column:
    """Return the changes between two nullable arrays of cell values, labeled by ``names``."""

    def build_change(
        change_type: Column, name: Column, old_value: Column, new_value: Column
    ) -> Column:
        return struct(
            change_type.alias("change"),
            name.alias("column_name"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    cell_pairs = transform(
        lit(list(names)),
        lambda name, i: build_change(lit("changed"), name, old[i], new[i]),
    )
    changed_cells = F.filter(
        cell_pairs, lambda cell: cell["old_value"] != cell["new_value"]
    )
    row_change_type = when(old.isNull(), "added").when(new.isNull(), "removed")
    null_string = lit(None).cast("string")
    return when(row_change_type.isNull(), changed_cells).otherwise(
        array(build_change(row_change_type, null_string, null_string, null_string))
    )
