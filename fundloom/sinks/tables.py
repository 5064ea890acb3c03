"""Write-once Parquet tables and versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from fundloom.session import settings_changed
from fundloom.storage import Storage
from fundloom.workspace import staged

Resolver = Callable[[DataFrame], DataFrame]

# A task sorts its rows by partition unless the writer limit exceeds the number of files it needs.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(
    df: DataFrame,
    path: str,
    is_invalid: Column,
    raw_column: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write valid and invalid rows to separate partitions in one pass, and read both back.

    The partitions are ``quarantined=false`` and ``quarantined=true``. Only invalid rows retain
    ``raw_column``. With ``partition_by``, rows are first rebalanced on those columns, so each task
    writes few partitions and large partitions span many tasks. Without it, there is no shuffle
    or sort.
    """
    flagged_df = df.withColumns(
        {"quarantined": is_invalid, raw_column: when(is_invalid, col(raw_column))}
    )
    output_df = (
        flagged_df.hint("rebalance", *partition_by) if partition_by else flagged_df
    )
    with settings_changed(
        df.sparkSession, {} if partition_by else _CONCURRENT_WRITER_SETTINGS
    ):
        output_df.write.partitionBy("quarantined", *partition_by).parquet(path)
    return df.sparkSession.read.schema(flagged_df.schema).parquet(path)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: Sequence[str] = ()
    batch_id: int = -1


class VersionedTable:
    """A single-writer Parquet table with atomic commits, safe against interrupted writes.

    Each change writes new data folders, then a small manifest listing the new version's folders.
    Files are immutable, so readers of the previous version are unaffected. A write whose
    ``batch_id`` has already been committed is ignored, which makes streaming batch replays
    idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._storage = Storage(spark, path)

    def read(self, segments: range | None = None) -> DataFrame:
        """Read the current version, which is empty before the first commit.

        ``segments`` prunes the scan to those partitions. Appended folders are unpartitioned and
        are always read.
        """
        folders = self._current().folders
        if segments is not None:
            suffixes = tuple(f"/segment={segment_id}" for segment_id in segments)
            folders = [
                name for name in folders if "/" not in name or name.endswith(suffixes)
            ]
        return self._read(folders)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows and read them back."""
        base = self._current()
        folder = self._write(df)
        self._commit(base, [*base.folders, folder], batch_id)
        return self._read([folder])

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``df``, which may derive from the current version."""
        base = self._current()
        self._commit(base, [self._write(df)], batch_id)

    def merge(self, changes: DataFrame, resolve: Resolver, segment: Column) -> None:
        """Merge ``changes`` by applying ``resolve`` to the union of existing and incoming rows.

        ``segment`` is a numeric partition expression that depends only on a row's key and has at
        most a few thousand distinct values. Only the affected segments are read and rewritten.
        """
        base = self._current()
        if not base.folders:
            self._commit(base, self._write_segments(resolve(changes), segment))
            return
        with staged(changes) as incoming_df:
            segment_ids = incoming_df.select(segment).distinct().collect()
            suffixes = tuple(f"/segment={segment_id}" for (segment_id,) in segment_ids)
            # Appended folders are unpartitioned and may contain any key, so rewrite them too.
            unchanged = [
                name
                for name in base.folders
                if "/" in name and not name.endswith(suffixes)
            ]
            affected_df = self._read(sorted(set(base.folders) - set(unchanged)))
            rewritten = self._write_segments(
                resolve(affected_df.unionByName(incoming_df)), segment
            )
        self._commit(base, [*unchanged, *rewritten])

    def compact(self, resolve: Resolver, max_folders: int) -> None:
        """Apply ``resolve`` and rewrite the table if its folder count exceeds ``max_folders``."""
        if len(self._current().folders) > max_folders:
            self.replace(resolve(self.read()))

    def file_away(self, segment: Column, max_folders: int) -> None:
        """Partition appended folders by ``segment`` once their count exceeds ``max_folders``.

        Rows that are already partitioned are not rewritten.
        """
        base = self._current()
        appended = [name for name in base.folders if "/" not in name]
        if len(appended) > max_folders:
            partitioned = [name for name in base.folders if "/" in name]
            self._commit(
                base,
                [*partitioned, *self._write_segments(self._read(appended), segment)],
            )

    def expire(self, keep_versions: int = 3) -> list[str]:
        """Delete data written by this instance that no retained version references.

        Unreferenced data from earlier runs is kept; its paths are returned for its owner to delete.
        """
        manifests = self._storage.names_in(f"{self._path}/versions")[
            -max(keep_versions, 1) :
        ]
        referenced = {
            folder.split("/")[0]
            for name in manifests
            for folder in self._version(name).folders
        }
        existing = (
            name
            for name in self._storage.names_in(self._path)
            if name.startswith("data-")
        )
        unreferenced_paths = [
            f"{self._path}/{name}" for name in existing if name not in referenced
        ]
        return [
            path for path in unreferenced_paths if not self._storage.remove_own(path)
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        paths = [f"{self._path}/{folder}" for folder in folders]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        path = self._storage.new_path(self._path, "data")
        df.write.partitionBy(*partition_by).parquet(path)
        return path.rpartition("/")[2]

    def _write_segments(self, df: DataFrame, segment: Column) -> list[str]:
        # Rebalancing keeps a small segment in one file and spreads a large one over many tasks.
        rebalanced_df = df.withColumn("segment", segment).hint("rebalance", "segment")
        folder = self._write(rebalanced_df, "segment")
        return [
            f"{folder}/{name}"
            for name in self._storage.names_in(f"{self._path}/{folder}")
        ]

    def _current(self) -> _Version:
        manifests = self._storage.names_in(f"{self._path}/versions")
        return self._version(manifests[-1]) if manifests else _Version()

    def _version(self, name: str) -> _Version:
        return _Version(
            **json.loads(self._storage.read_text(f"{self._path}/versions/{name}"))
        )

    def _commit(
        self, base: _Version, folders: list[str], batch_id: int | None = None
    ) -> None:
        # Skip a replayed batch only at commit time, since the stream requires it to be consumed.
        if batch_id is not None and batch_id <= base.batch_id:
            return
        last_batch_id = base.batch_id if batch_id is None else batch_id
        version = _Version(base.number + 1, folders, last_batch_id)
        temp_path = f"{self._path}/versions/_{uuid4().hex}"
        self._storage.write_text(temp_path, json.dumps(asdict(version)))
        self._storage.publish(
            temp_path, f"{self._path}/versions/{version.number:010d}.json"
        )
