"""Test shared storage, versioned tables and resumable publishing."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, raise_error

from fundloom.model.extract import EXTRACT_LAYOUT
from fundloom.operators.versions import latest_per_key
from fundloom.sinks.publisher import ExtractPublisher
from fundloom.sinks.tables import VersionedTable
from fundloom.sources.tables import read_archive, read_codes
from fundloom.storage import Storage
from fundloom.workspace import shared_folder, stage, staged
from tests.support.compare import assert_rows_equal
from tests.support.extract_by_hand import build_extract_rows, files_in
from tests.support.odd_tables import BATCH_DATES


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path for path in stage(spark.range(3)).inputFiles()
    )
    paths_before = set(checkpoint_dir.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=yarn_context))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), "key int, version int")


def merge(
    spark, table, rows, resolve=lambda df: latest_per_key(df, ["key"], "version")
):
    changes_df = spark.createDataFrame(rows, "key int, version int")
    table.merge(changes_df, resolve, floor(col("key") / 10))


def test_merge_rewrites_only_affected_segments(spark, table):
    assert_rows_equal(table.read(), [])
    merge(spark, table, [(1, 1), (11, 1), (111, 1)])
    files_before = set(table.read().inputFiles())
    merge(spark, table, [(11, 2), (12, 1)])
    assert_rows_equal(table.read(), [(1, 1), (11, 2), (12, 1), (111, 1)])
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_failed_merge_preserves_previous_version(spark, table):
    merge(spark, table, [(1, 1), (11, 1)])
    with pytest.raises(Exception, match="disk full"):
        merge(
            spark,
            table,
            [(1, 2)],
            lambda df: df.filter(raise_error("disk full").isNull()),
        )
    assert_rows_equal(table.read(), [(1, 1), (11, 1)])


def test_append_skips_duplicate_batch_ids(spark, table):
    for batch_id in 0, 1, 1, 0:
        table.append(
            spark.createDataFrame([(batch_id, 1)], "key int, version int"), batch_id
        )
        table.compact(lambda df: df, max_folders=1)
    assert_rows_equal(table.read(), [(0, 1), (1, 1)])


def test_appended_data_is_partitioned_into_segments_once(spark, table):
    def append(*keys):
        table.append(
            spark.createDataFrame([(key, 1) for key in keys], "key int, version int")
        )
        table.file_away(floor(col("key") / 10), max_folders=1)

    append(1, 11)
    append(21)
    segment_files = set(table.read().inputFiles())
    append(12)
    append(22)
    append(2)
    assert segment_files < set(table.read().inputFiles())
    assert_rows_equal(table.read(range(1, 2)).select("key"), [(11,), (12,), (2,)])


def test_expire_deletes_only_data_written_by_current_run(spark, table, tmp_path):
    df = spark.createDataFrame([(1, 1)], "key int, version int")
    VersionedTable(spark, str(tmp_path), df.schema).replace(df)
    previous_run_paths = [str(path) for path in tmp_path.glob("data-*")]
    for _ in range(3):
        table.replace(df)
    assert table.expire(keep_versions=2) == previous_run_paths
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert_rows_equal(table.read(), [(1, 1)])


def test_cluster_requires_mount_visible_to_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    storage = Storage(spark, str(tmp_path))
    storage.require_shared(str(tmp_path))
    with pytest.raises(ValueError, match="all executors share"):
        storage.require_shared(f"{tmp_path}/elsewhere")


class PublishHarness:
    """Publish the edge-case archive with a new publisher per attempt, sharing only on-disk state."""

    NAMES = ("TRANS_SEQ_NUM", "FUND_NAME")
    DAYS = (*BATCH_DATES, date(2024, 3, 4))

    def __init__(self, spark, tables, folder):
        self.spark = spark
        self.tables = tables
        self.folder = folder

    def publisher(self):
        return ExtractPublisher(
            self.spark, str(self.folder), EXTRACT_LAYOUT.only(*self.NAMES)
        )

    def attempt(self, **options):
        archive_df = read_archive(self.spark, self.tables.folder, "batch_date")
        self.publisher().attempt(
            archive_df, read_codes(self.spark, self.tables.folder), **options
        )

    def assert_state(self, expected_statuses, visible_days):
        status_df = (
            self.publisher().status().selectExpr("batch_date", "status || attempt")
        )
        assert_rows_equal(status_df, zip(self.DAYS, expected_statuses.split()))
        expected = [
            (*(row[name] or None for name in self.NAMES), event.batch_date)
            for event, _, row in build_extract_rows(
                self.tables.events, self.tables.codes
            )
            if event.batch_date in self.DAYS[:visible_days]
        ]
        assert_rows_equal(self.publisher().published_rows(), expected)


def test_interrupted_publish_resumes_without_rewriting_files(spark, odd, tmp_path):
    harness = PublishHarness(spark, odd, tmp_path)
    harness.attempt(
        dates_per_job=3, stop_before=lambda batch_date: batch_date == BATCH_DATES[2]
    )
    harness.assert_state("C1 C1 I1", visible_days=2)
    first_attempt_files = files_in(tmp_path / "published")

    harness.attempt(dates_per_job=2)
    harness.assert_state("C1 C1 C2 C2 C2", visible_days=5)
    assert first_attempt_files.items() <= files_in(tmp_path / "published").items()

    files_before_rerun = files_in(tmp_path)
    harness.attempt()
    assert files_in(tmp_path) == files_before_rerun


def test_retry_after_crash_does_not_duplicate_published_date(
    spark, odd, tmp_path, monkeypatch
):
    harness = PublishHarness(spark, odd, tmp_path)
    original_publish = Storage.publish

    def publish_and_crash(storage, staging_path, target):
        original_publish(storage, staging_path, target)
        if target.endswith(str(BATCH_DATES[1])):
            raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Storage, "publish", publish_and_crash)
        harness.attempt()
    harness.assert_state("C1 F1 F1 F1 F1", visible_days=2)
    harness.attempt()
    harness.assert_state("C1 C2 C2 C2 C2", visible_days=5)
