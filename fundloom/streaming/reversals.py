"""Match reversals to recently received originals so that commission can be withheld in time.

A stream-stream join must either drop late events or keep unbounded state. Instead, the join keys
of past events are stored in a table, and each micro-batch reads only the time range it can match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    unix_date,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from fundloom.model import facts
from fundloom.operators.flatten import flatten_listed_events
from fundloom.operators.joins import lookup_join
from fundloom.sinks.tables import VersionedTable
from fundloom.sources.tables import read_codes
from fundloom.streaming.replay import run_available_now, replay
from fundloom.workspace import output_folder

# Maximum delay between receiving an original and receiving its reversal, in whole days.
MATCH_WINDOW = timedelta(days=30)

_MATCH_KEY = ["policy_number", "trx_code", "effective_day", "amount"]
_MATCH_KEY_SCHEMA = (
    "policy_number string, trx_code string, effective_day date, amount decimal(14,2)"
)
_SEEN_SCHEMA = (
    f"event_id bigint, received_at timestamp_ntz, is_reversal boolean, {_MATCH_KEY_SCHEMA},"
    " batch_id bigint"
)
_MATCH_SCHEMA = (
    f"reversal_event_id bigint, original_event_id bigint, {_MATCH_KEY_SCHEMA}"
)


def stream_reversal_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and return each reversal paired with every original it may reverse."""
    folder = output_folder(spark, "stream_reversal_matches", output_dir)
    stream = replay(spark, data_dir, folder)
    run_available_now(
        emit_reversal_matches(stream, read_codes(spark, data_dir), folder)
    )
    return reversal_matches_table(spark, folder).read()


def emit_reversal_matches(
    stream: DataFrame, codes: DataFrame, folder: str, batches_per_compaction: int = 100
) -> DataStreamWriter:
    """Append each matched pair once, in the micro-batch where its second event arrives."""
    fields = [facts.POLICY_NUMBER, facts.EFFECTIVE_DAY, facts.GROSS, facts.IS_REVERSAL]
    gross = col("gross")
    events = (
        flatten_listed_events(stream, codes, fields)
        .withColumn("amount", when(col("is_reversal"), -gross).otherwise(gross))
        .filter(gross != 0)
        .select("event_id", "received_at", "is_reversal", *_MATCH_KEY)
        .dropna()
    )
    seen_table = VersionedTable(stream.sparkSession, f"{folder}/seen", _SEEN_SCHEMA)
    matches_table = reversal_matches_table(stream.sparkSession, folder)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = seen_table.append(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        prior_df = _prune_seen_partitions(seen_table, new_df).filter(
            col("batch_id") < batch_id
        )
        pairs = _match_within_window(new_df, new_df.unionByName(prior_df)).unionByName(
            _match_within_window(prior_df, new_df)
        )
        matches_table.append(pairs, batch_id)
        seen_table.file_away(_epoch_day("received_at"), batches_per_compaction)
        matches_table.file_away(year("effective_day"), batches_per_compaction)
        seen_table.expire()
        matches_table.expire()

    return events.writeStream.foreachBatch(match_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def reversal_matches_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the sink table that the stream appends matched pairs to."""
    return VersionedTable(spark, f"{folder}/matches", _MATCH_SCHEMA)


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(col(timestamp_col).cast("date"))


def _prune_seen_partitions(seen_table: VersionedTable, new_df: DataFrame) -> DataFrame:
    """Read seen events from the day partitions within MATCH_WINDOW of the batch's date range."""
    day = _epoch_day("received_at")
    min_day, max_day = new_df.agg(
        zeroifnull(F.min(day)), zeroifnull(F.max(day))
    ).first()
    days = range(min_day - MATCH_WINDOW.days, max_day + MATCH_WINDOW.days + 1)
    return seen_table.read(days).filter(day.between(days[0], days[-1]))


def _join_candidate_pairs(
    reversal_source: DataFrame, original_source: DataFrame
) -> DataFrame:
    """Join reversals to originals on the match key, within the same or the previous time bucket.

    Each bucket (``period``) is as long as the match window, so no match is missed and events with
    the same key in more distant buckets are never joined.
    """

    def prepare_join_side(
        events: DataFrame, role: str, time_bucket: Column
    ) -> DataFrame:
        return events.filter(col("is_reversal") == (role == "reversal")).select(
            col("event_id").alias(f"{role}_event_id"),
            col("received_at").alias(f"{role}_at"),
            *_MATCH_KEY,
            time_bucket.alias("period"),
        )

    bucket = floor(_epoch_day("received_at") / MATCH_WINDOW.days)
    reversals = prepare_join_side(
        reversal_source, "reversal", explode(array(bucket - 1, bucket))
    )
    originals = prepare_join_side(original_source, "original", bucket)
    return lookup_join(originals, reversals, [*_MATCH_KEY, "period"], "inner")


def _match_within_window(
    reversal_source: DataFrame, original_source: DataFrame
) -> DataFrame:
    original_at = col("original_at")
    return (
        _join_candidate_pairs(reversal_source, original_source)
        .filter(col("reversal_at").between(original_at, original_at + MATCH_WINDOW))
        .select("reversal_event_id", "original_event_id", *_MATCH_KEY)
    )
