"""Running totals per processing day and transaction code, updated as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from fundloom.functions.amounts import total
from fundloom.model import facts
from fundloom.operators.flatten import flatten_listed_events
from fundloom.sinks.tables import VersionedTable
from fundloom.sources.tables import read_codes
from fundloom.streaming.replay import run_available_now, replay
from fundloom.workspace import output_folder

_SCHEMA = (
    "processed_day date, trx_code string, events bigint, fund_rows bigint, gross decimal(24,2),"
    " last_batch date"
)


def stream_daily_code_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the archive and return totals for the listed codes, including redelivered events."""
    folder = output_folder(spark, "stream_daily_code_totals", output_dir)
    stream = replay(spark, data_dir, folder)
    run_available_now(
        keep_daily_totals(stream, read_codes(spark, data_dir), folder), state_partitions
    )
    return daily_totals_table(spark, folder).read()


def keep_daily_totals(
    stream: DataFrame, codes: DataFrame, folder: str
) -> DataStreamWriter:
    """Overwrite the totals table each micro-batch. It stays small at one row per day and code."""
    events = flatten_listed_events(
        stream, codes, [facts.PROCESSED_DAY, facts.ALLOCATIONS, facts.GROSS]
    )
    totals = (
        events.dropna(subset="processed_day")
        .groupBy("processed_day", "trx_code")
        .agg(
            count("*").alias("events"),
            F.sum("allocations").alias("fund_rows"),
            total("gross").alias("gross"),
            F.max("batch_date").alias("last_batch"),
        )
    )
    table = daily_totals_table(stream.sparkSession, folder)

    def overwrite_totals(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, batch_id)
        table.expire()

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(overwrite_totals)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )


def daily_totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the totals table that the stream writes to."""
    return VersionedTable(spark, f"{folder}/totals", _SCHEMA)
