"""Flatten landed files as they arrive, instead of waiting for the nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from fundloom.model.extract import EXTRACT_LAYOUT
from fundloom.operators.flatten import build_extract_rows
from fundloom.operators.joins import broadcast_if_small
from fundloom.sinks.tables import VersionedTable
from fundloom.sources.landing import (
    FILE_METADATA_SCHEMA,
    filter_batch_files,
    describe_files,
    explode_records,
    classify_files,
)
from fundloom.sources.tables import read_codes
from fundloom.streaming.replay import run_available_now, replay
from fundloom.workspace import output_folder, staged

_KEYS = {
    "file_id": "bigint",
    "record_no": "int",
    "fund_pos": "int",
    "batch_date": "string",
}
_CONTENT_KEY = ["batch_date", "digest"]


def stream_landing_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the landed files and return the extract rows of each distinct, complete batch file.

    Invalid, unrecognized and duplicate files produce no rows; ``read_arrival_log`` lists them.
    """
    folder = output_folder(spark, "stream_landing_extract", output_dir)
    files = replay(spark, data_dir, folder, "landing_files")
    run_available_now(flatten_arrivals(files, read_codes(spark, data_dir), folder))
    return read_flattened_arrivals(spark, folder)


def flatten_arrivals(
    files: DataFrame, codes: DataFrame, folder: str, batches_per_compaction: int = 100
) -> DataStreamWriter:
    """Log every file and append extract rows, deduplicating files by batch date and content."""
    log = _arrival_log_table(files.sparkSession, folder)
    extract = _extract_table(files.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        file_metadata = describe_files(batch).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        valid_files = log.append(file_metadata, batch_id).filter(col("fault").isNull())
        originals = valid_files.groupBy(*_CONTENT_KEY).agg(
            F.min("file_id").alias("file_id")
        )
        seen_keys = (
            log.read()
            .filter(col("batch_id") < batch_id)
            .select(*_CONTENT_KEY)
            .distinct()
        )
        with staged(
            originals.join(seen_keys, _CONTENT_KEY, "left_anti").select("file_id")
        ) as new_ids:
            rows = build_extract_rows(explode_records(filter_batch_files(batch)), codes)
            rows = rows.join(broadcast_if_small(new_ids), "file_id", "left_semi")
            extract.append(rows.select(*_KEYS, *EXTRACT_LAYOUT.names), batch_id)
        for table in log, extract:
            table.file_away(
                zeroifnull(col("batch_date").cast("int")), batches_per_compaction
            )
            table.expire()

    return files.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def read_arrival_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return every received file with its ``status`` and, for duplicates, the ``copy_of`` id."""
    return classify_files(_arrival_log_table(spark, folder).read())


def read_flattened_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extract rows of all committed micro-batches.

    A duplicate may arrive before its original. Its rows are then reported under the original's id,
    so the result does not depend on arrival order.
    """
    duplicates = read_arrival_log(spark, folder).select("file_id", "copy_of").dropna()
    rows = (
        _extract_table(spark, folder)
        .read()
        .join(broadcast_if_small(duplicates), "file_id", "left")
    )
    return rows.withColumn("file_id", coalesce("copy_of", "file_id")).drop("copy_of")


def _arrival_log_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/files", f"{FILE_METADATA_SCHEMA}, batch_id bigint"
    )


def _extract_table(spark: SparkSession, folder: str) -> VersionedTable:
    key_schema = ", ".join(f"{name} {data_type}" for name, data_type in _KEYS.items())
    return VersionedTable(
        spark, f"{folder}/extract", f"{key_schema}, {EXTRACT_LAYOUT.schema}"
    )
