"""Read an input table as a stream, and run a streaming query over all available data."""

from __future__ import annotations

import json
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from fundloom.session import settings_changed
from fundloom.sources.tables import SCHEMAS, read_table, table_path
from fundloom.storage import Storage

_ARCHIVE_TABLE = "commission_events"
_ORIGINS_FILE = "_origins.json"


def read_arrivals(
    spark: SparkSession,
    source_path: str,
    files_per_batch: int,
    table: str = _ARCHIVE_TABLE,
) -> DataFrame:
    """Stream the Parquet files arriving at ``source_path``, using the input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", max(files_per_batch, 1)).parquet(
        source_path
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    table: str = _ARCHIVE_TABLE,
    num_batches: int = 3,
) -> DataFrame:
    """Stream an input table: its history in about ``num_batches`` micro-batches, then new files.

    The table is always streamed in place, but a file source cannot split a file across batches.
    The first run therefore copies any file with more than one batch's share of the rows (there are
    fewer than ``num_batches`` of them) into smaller files under ``folder``. From then on, the
    stream uses the rows of those copies instead of the originals.
    """
    df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    storage = Storage(spark, folder)
    split_dir = f"{folder}/cut"
    if not storage.exists(split_dir):
        with storage.temporary_folder(folder, "_draft") as staging_dir:
            large_file_paths = _split_large_files(
                df, f"{staging_dir}/rows", num_batches
            )
            storage.write_text(
                f"{staging_dir}/rows/{_ORIGINS_FILE}", json.dumps(large_file_paths)
            )
            storage.publish(f"{staging_dir}/rows", split_dir)
    was_split = col("_metadata.file_path").isin(
        json.loads(storage.read_text(f"{split_dir}/{_ORIGINS_FILE}"))
    )

    if not Storage(spark, path).is_folder(path):
        # A streaming file source accepts a directory or a glob, but not a single file path.
        path = f"{path[:-1]}[{path[-1]}]"
    source_stream = read_arrivals(
        spark, path, ceil(len(df.inputFiles()) / num_batches), table
    )
    split_stream = read_arrivals(
        spark, split_dir, ceil(len(storage.names_in(split_dir)) / num_batches), table
    )
    return (
        source_stream.filter(~was_split).select(*df.columns).unionByName(split_stream)
    )


def _split_large_files(df: DataFrame, output_path: str, num_batches: int) -> list[str]:
    source_file = col("_metadata.file_path")
    total_rows = df.count()
    large_files = (
        df.groupBy(source_file).count().filter(col("count") * num_batches > total_rows)
    )
    large_file_paths = [file_path for file_path, _ in large_files.collect()]
    rows_per_file = ceil(
        total_rows / (num_batches * df.sparkSession.sparkContext.defaultParallelism)
    )
    df.filter(source_file.isin(large_file_paths)).write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(output_path)
    return large_file_paths


def run_available_now(
    writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop.

    A new query gets ``state_partitions`` state stores, by default one per shuffle partition. The
    checkpoint fixes that number permanently, so size it for the stream's expected growth.
    """
    conf_overrides = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with settings_changed(writer._spark, conf_overrides):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
