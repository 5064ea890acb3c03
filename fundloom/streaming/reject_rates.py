"""Monitor the event reject rate per hour of arrival to detect data quality problems in a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from fundloom.operators.screening import REJECTED_OUTCOMES, validate_events
from fundloom.sinks.tables import VersionedTable
from fundloom.sources.tables import read_codes
from fundloom.streaming.replay import run_available_now, replay
from fundloom.workspace import output_folder, staged

# Alert on hours with at least ALERT_MIN_EVENTS events and a reject rate > 1/ALERT_RATE_DENOMINATOR.
ALERT_MIN_EVENTS = 5
ALERT_RATE_DENOMINATOR = 10

_HOUR_KEY = ("received_day", "received_hour")
_RATES_SCHEMA = (
    "received_day date, received_hour int, received bigint, rejected bigint, reject_rate double,"
    " alert boolean"
)
_QUARANTINE_SCHEMA = "event_id bigint, batch_date date, received_at timestamp_ntz, outcome string, payload string"


def stream_hourly_reject_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and return the reject rate and alert flag for each UTC hour."""
    folder = output_folder(spark, "stream_hourly_reject_rates", output_dir)
    stream = replay(spark, data_dir, folder)
    run_available_now(watch_reject_rates(stream, read_codes(spark, data_dir), folder))
    return reject_rates_table(spark, folder).read()


def watch_reject_rates(
    stream: DataFrame, codes: DataFrame, folder: str, batches_per_compaction: int = 100
) -> DataStreamWriter:
    """Quarantine each micro-batch's rejected events and merge its counts into the hourly rates."""
    is_rejected = col("outcome").isin(*REJECTED_OUTCOMES)
    validated_events = validate_events(stream, codes).select(
        "event_id",
        "batch_date",
        "received_at",
        "outcome",
        when(is_rejected, col("payload")).alias("payload"),
    )
    quarantine = quarantine_table(stream.sparkSession, folder)
    rates = reject_rates_table(stream.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as events:
            quarantine.append(events.filter(is_rejected), batch_id)
            counts = events.select(
                col("received_at").cast("date").alias("received_day"),
                hour("received_at").alias("received_hour"),
                lit(1).alias("received"),
                is_rejected.cast("int").alias("rejected"),
            )
            rates.replace(
                _compute_reject_rates(
                    rates.read().select(*counts.columns).union(counts)
                ),
                batch_id,
            )
        quarantine.file_away(unix_date("batch_date"), batches_per_compaction)
        quarantine.expire()
        rates.expire()

    return validated_events.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def reject_rates_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the reject rates table, which has one row per hour."""
    return VersionedTable(spark, f"{folder}/rates", _RATES_SCHEMA)


def quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of rejected events and their payloads."""
    return VersionedTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)


def _compute_reject_rates(counts: DataFrame) -> DataFrame:
    received = F.sum("received")
    rejected = F.sum("rejected")
    return counts.groupBy(*_HOUR_KEY).agg(
        received.alias("received"),
        rejected.alias("rejected"),
        (rejected / received).alias("reject_rate"),
        (
            (received >= ALERT_MIN_EVENTS)
            & (rejected * ALERT_RATE_DENOMINATOR > received)
        ).alias("alert"),
    )
