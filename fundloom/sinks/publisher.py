"""Publish the extract one batch date at a time, so that an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count

from fundloom.model.extract import EXTRACT_LAYOUT, Layout
from fundloom.operators.versions import latest_per_key
from fundloom.sinks.delimited import read_extract, write_extract_folders
from fundloom.sinks.records import extract_records
from fundloom.sinks.tables import VersionedTable
from fundloom.storage import Storage
from fundloom.workspace import create_local_dataframe

IN_PROGRESS, COMPLETE, FAILED = "I", "C", "F"

_AUDIT_SCHEMA = "batch_date date, events_read bigint, status string, attempt int"


def count_by_date(archive: DataFrame) -> DataFrame:
    """Count events per ``batch_date`` as ``events_read``."""
    return archive.groupBy("batch_date").agg(count("*").alias("events_read"))


class ExtractPublisher:
    """Manages ``published/batch_date=...`` partitions and an ``audit`` table under one folder.

    Each Spark job writes multiple date partitions to a staging folder. They are then published
    one at a time by renaming, so the file system must support atomic directory renames, as HDFS
    and shared disks do. Each attempt determines the remaining work from persisted state alone.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = EXTRACT_LAYOUT
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._layout = layout
        self._storage = Storage(spark, folder)
        self._audit = VersionedTable(spark, f"{folder}/audit", _AUDIT_SCHEMA)

    def status(self) -> DataFrame:
        """Return the latest audit record for each batch date that has been started."""
        sequence = 2 * col("attempt") + (col("status") != IN_PROGRESS).cast("int")
        records = self._audit.read().withColumn("sequence", sequence)
        return latest_per_key(records, ["batch_date"], "sequence").drop("sequence")

    def published_rows(self) -> DataFrame:
        """Return the rows visible to downstream consumers, with their ``batch_date``."""
        published_path = f"{self._folder}/published"
        if not self._storage.names_in(published_path):
            return self._spark.createDataFrame(
                [], f"{self._layout.schema}, batch_date date"
            )
        df = read_extract(
            self._spark, published_path, self._layout.schema, header=False
        )
        return df.withColumn("batch_date", col("batch_date").cast("date"))

    def attempt(
        self,
        archive: DataFrame,
        codes: DataFrame,
        dates_per_job: int = 100,
        stop_before: Callable[[date], bool] = lambda _day: False,
        counts: DataFrame | None = None,
    ) -> None:
        """Publish all incomplete batch dates in chronological order.

        ``dates_per_job`` limits the work lost in a crash. ``stop_before`` is called before each
        date is published and stops the attempt by returning true, e.g. when the batch window has
        closed. Pass a precomputed ``count_by_date`` result as ``counts`` to avoid an archive scan.
        """
        counts = count_by_date(archive) if counts is None else counts
        # Safe to collect: both tables have one row per calendar day.
        audit_records = self.status().collect()
        date_counts = sorted(counts.collect())
        attempt_no = max((row.attempt for row in audit_records), default=0) + 1
        completed_dates = {
            row.batch_date for row in audit_records if row.status == COMPLETE
        }
        pending = [row for row in date_counts if row.batch_date not in completed_dates]
        for start in range(0, len(pending), dates_per_job):
            chunk = pending[start : start + dates_per_job]
            if not self._publish_wave(archive, codes, chunk, attempt_no, stop_before):
                return

    def _publish_wave(
        self,
        archive: DataFrame,
        codes: DataFrame,
        date_counts: Sequence[Row],
        attempt_no: int,
        stop_before: Callable[[date], bool],
    ) -> bool:
        self._record(date_counts, IN_PROGRESS, attempt_no)
        dates = [row.batch_date for row in date_counts]
        num_completed = 0
        try:
            with self._storage.temporary_folder(self._folder, "_draft") as staging_dir:
                staged_partitions = self._write_drafts(
                    archive, codes, dates, f"{staging_dir}/rows"
                )
                while num_completed < len(dates) and not stop_before(
                    dates[num_completed]
                ):
                    partition = _folder_name(dates[num_completed])
                    if partition in staged_partitions:
                        target_path = f"{self._folder}/published/{partition}"
                        self._storage.publish(
                            f"{staging_dir}/rows/{partition}", target_path
                        )
                    num_completed += 1
        except Exception:
            self._record(date_counts[num_completed:], FAILED, attempt_no)
            raise
        finally:
            self._record(date_counts[:num_completed], COMPLETE, attempt_no)
        return num_completed == len(dates)

    def _write_drafts(
        self, archive: DataFrame, codes: DataFrame, dates: list[date], folder: str
    ) -> set[str]:
        # A crash can occur between renaming a partition and writing its audit record.
        # Such a partition is already complete, so skip it.
        published_partitions = set(self._storage.names_in(f"{self._folder}/published"))
        unpublished_dates = [
            day for day in dates if _folder_name(day) not in published_partitions
        ]
        events = archive.filter(col("batch_date").isin(unpublished_dates))
        lines = extract_records(events, codes, ["batch_date", "event_id"], self._layout)
        rebalanced_df = lines.hint("rebalance", "batch_date")
        write_extract_folders(
            rebalanced_df, folder, "batch_date", ["event_id", "fund_pos"]
        )
        return set(self._storage.names_in(folder))

    def _record(self, date_counts: Sequence[Row], status: str, attempt_no: int) -> None:
        if records := [
            (row.batch_date, row.events_read, status, attempt_no) for row in date_counts
        ]:
            self._audit.append(
                create_local_dataframe(self._spark, records, _AUDIT_SCHEMA).coalesce(1)
            )


def _folder_name(day: date) -> str:
    return f"batch_date={day.isoformat()}"
