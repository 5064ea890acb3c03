"""Deduplicate the event stream by payload, dropping exact duplicates but keeping corrections."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2
from pyspark.sql.streaming import DataStreamWriter

from fundloom.model import facts
from fundloom.operators.flatten import flatten_events
from fundloom.streaming.replay import run_available_now, replay
from fundloom.workspace import output_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "payload_sha256 string, trx_num string, policy_number string, trx_code string, event_id bigint"


def stream_distinct_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the archive and return one row per distinct payload that has a transaction number."""
    folder = output_folder(spark, "stream_distinct_deliveries", output_dir)
    run_available_now(
        emit_distinct_deliveries(replay(spark, data_dir, folder), folder),
        state_partitions,
    )
    return read_distinct_deliveries(spark, folder)


def emit_distinct_deliveries(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Append each new payload to ``versions``. State retains one hash per payload indefinitely."""
    fields = [facts.TRX_NUM, facts.RAW_POLICY_NUMBER, facts.TRX_CODE]
    versions = (
        flatten_events(
            stream.withColumn("payload_sha256", sha2("payload", 256)), fields
        )
        .dropna(subset="trx_num")
        .select("payload_sha256", *(field.name for field in fields), "event_id")
        .mapInArrow(_deduplicate_locally, _SCHEMA)
        .dropDuplicates(["payload_sha256"])
    )
    return versions.writeStream.format("parquet").options(
        path=f"{folder}/versions", checkpointLocation=f"{folder}/checkpoint"
    )


def read_distinct_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event versions emitted so far."""
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/versions")


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle; streaming ``dropDuplicates`` does not.

    Otherwise, a source stuck resending a payload would skew all its duplicates onto a single task.
    """
    for batch in batches:
        hashes = batch["payload_sha256"]
        yield batch.take(pc.index_in(pc.unique(hashes), value_set=hashes))
