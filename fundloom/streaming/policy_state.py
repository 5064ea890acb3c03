"""Track each policy's current status, plan and balance, regardless of event arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from fundloom.model import facts
from fundloom.operators.flatten import flatten_events
from fundloom.operators.versions import latest_per_key
from fundloom.sinks.tables import VersionedTable
from fundloom.streaming.replay import run_available_now, replay
from fundloom.workspace import output_folder

_SCHEMA = (
    "policy_number string, events bigint, first_day date, last_day date, event_id bigint,"
    " status string, plan_code string, balance decimal(14,2)"
)


def stream_policy_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the archive and return each policy's state as of its latest processed event."""
    folder = output_folder(spark, "stream_policy_state", output_dir)
    run_available_now(
        upsert_policy_state(replay(spark, data_dir, folder), folder), state_partitions
    )
    return read_policy_state(spark, folder)


def upsert_policy_state(
    stream: DataFrame, folder: str, batches_per_compaction: int = 24
) -> DataStreamWriter:
    """Upsert the policies that changed in each micro-batch, using merge-on-read.

    Updates are spread across the whole table, so rewriting it would cost far more than the batch.
    Instead, new rows are appended and periodic compaction removes the superseded ones.
    """
    state_fields = [facts.STATUS, facts.PLAN_CODE, facts.BALANCE]
    events = flatten_events(
        stream, [facts.POLICY_NUMBER, facts.PROCESSED_DAY, *state_fields]
    )
    state_struct = struct(
        col("processed_day").alias("last_day"),
        "event_id",
        *(field.name for field in state_fields),
    )
    policies = (
        events.dropna(subset=["policy_number", "processed_day"])
        .groupBy("policy_number")
        .agg(
            count("*").alias("events"),
            F.min("processed_day").alias("first_day"),
            F.max(state_struct).alias("latest"),
        )
        .select("policy_number", "events", "first_day", "latest.*")
    )
    table = _policy_state_table(stream.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id)
        table.compact(_get_latest_rows, batches_per_compaction)
        table.expire()

    return (
        policies.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )


def read_policy_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per policy, as of the last completed micro-batch."""
    return _get_latest_rows(_policy_state_table(spark, folder).read())


def _policy_state_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/policies", _SCHEMA)


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row per policy by event count, which increases with every update."""
    return latest_per_key(rows, ["policy_number"], "events")
