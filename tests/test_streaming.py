"""Test streaming jobs against row-by-row reference calculations, with and without crash recovery."""

from __future__ import annotations

from datetime import datetime, timedelta
from hashlib import sha256
from shutil import copy

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundloom.sinks.tables import VersionedTable
from fundloom.sources.tables import read_codes
from fundloom.streaming import (
    arrivals,
    daily_totals,
    deliveries,
    policy_state,
    reject_rates,
    reversals,
)
from fundloom.streaming.replay import run_available_now, read_arrivals, replay
from tests.support.by_hand import add, group_by
from tests.support.compare import assert_rows_equal
from tests.support.extract_by_hand import build_extract_rows


def assert_distinct_deliveries(actual_df, tables):
    trx_events = [event for event in tables.events if event.trx]
    by_digest = group_by(
        trx_events, lambda event: sha256(event.payload.encode()).hexdigest()
    )
    expected = [
        (digest, e.trx, e.policy, e.trx_code) for digest, (e, *_) in by_digest.items()
    ]
    assert_rows_equal(actual_df.drop("event_id"), expected)
    for row in actual_df.collect():
        assert row.event_id in [
            event.event_id for event in by_digest[row.payload_sha256]
        ]


def totals_by_hand(tables):
    groups = group_by(tables.listed, lambda event: (event.processed, event.trx_code))
    return [
        (
            processed_date,
            code,
            len(events),
            sum(len(event.funds) for event in events),
            add(event.gross for event in events),
            max(event.batch_date for event in events),
        )
        for (processed_date, code), events in groups.items()
        if processed_date
    ]


def policies_by_hand(tables):
    def build_row(policy, events):
        latest = max(events, key=lambda event: (event.processed, event.event_id))
        date_range = min(event.processed for event in events), latest.processed
        details = (
            latest.code("Status"),
            latest.text("PlanCode"),
            latest.amount("FundBalance"),
        )
        return policy, len(events), *date_range, latest.event_id, *details

    valid_events = [
        event for event in tables.events if event.policy and event.processed
    ]
    return [
        build_row(*item)
        for item in group_by(valid_events, lambda event: event.policy).items()
    ]


def matches_by_hand(tables):
    valid_events = [
        event
        for event in tables.listed
        if event.policy and event.effective and event.gross
    ]
    return [
        (reversal.event_id, original.event_id, *key, original.gross)
        for key, events in group_by(
            valid_events, lambda e: (e.policy, e.trx_code, e.effective)
        ).items()
        for reversal in events
        for original in events
        if reversal.is_reversal
        and not original.is_reversal
        and reversal.gross == -original.gross
        if timedelta(0)
        <= reversal.received_at - original.received_at
        <= timedelta(hours=720)
    ]


def rejected(events, tables):
    return [
        event
        for event in events
        if event.outcome(tables.codes) not in ("kept", "skipped")
    ]


def rates_by_hand(tables):
    def build_row(date_hour, events):
        total = len(events)
        rejects = len(rejected(events, tables))
        return (
            *date_hour,
            total,
            rejects,
            rejects / total,
            total >= 5 and 10 * rejects > total,
        )

    by_hour = group_by(
        tables.deliveries, lambda e: (e.received_at.date(), e.received_at.hour)
    )
    return [build_row(*item) for item in by_hour.items()]


def test_replayed_deliveries(run, tables, tmp_path):
    assert_distinct_deliveries(
        run(deliveries.stream_distinct_deliveries, tmp_path), tables
    )
    assert len(list((tmp_path / "checkpoint/commits").glob("[0-9]"))) == 3


def test_replayed_totals_use_requested_state_partition_count(
    spark, tables, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "5000"})
    totals_df = daily_totals.stream_daily_code_totals(
        spark, tables.folder, str(tmp_path), 3
    )
    assert_rows_equal(totals_df, totals_by_hand(tables))
    assert len(list((tmp_path / "checkpoint/state/0").glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_replayed_policy_state(run, tables):
    assert_rows_equal(run(policy_state.stream_policy_state), policies_by_hand(tables))


def test_replayed_reversal_matches(run, tables):
    assert_rows_equal(run(reversals.stream_reversal_matches), matches_by_hand(tables))


def test_replayed_reject_rates(run, tables):
    assert_rows_equal(
        run(reject_rates.stream_hourly_reject_rates), rates_by_hand(tables)
    )


def arrivals_by_hand(tables):
    return [
        (file.file_id, event.record_no, position, file.batch_date, *row.values())
        for file in tables.files
        if file.status == "accepted"
        for event, position, row in build_extract_rows(file.records, tables.codes)
    ]


def test_redelivered_files_are_flattened_once(spark, run, tables, tmp_path):
    run(arrivals.stream_landing_extract, tmp_path)
    assert_rows_equal(
        run(arrivals.stream_landing_extract, tmp_path), arrivals_by_hand(tables)
    )
    log_df = arrivals.read_arrival_log(spark, str(tmp_path)).select(
        "file_id", "status", "copy_of"
    )
    assert_rows_equal(
        log_df, [(file.file_id, file.status, file.copy_of) for file in tables.files]
    )


def test_compaction_preserves_flattened_rows(spark, odd, tmp_path):
    file_stream = replay(spark, odd.folder, str(tmp_path), "landing_files")
    run_available_now(
        arrivals.flatten_arrivals(
            file_stream, read_codes(spark, odd.folder), str(tmp_path), 1
        )
    )
    assert_rows_equal(
        arrivals.read_flattened_arrivals(spark, str(tmp_path)), arrivals_by_hand(odd)
    )


@pytest.mark.parametrize(
    ("stream", "by_hand"),
    [
        (deliveries.stream_distinct_deliveries, None),
        (daily_totals.stream_daily_code_totals, totals_by_hand),
        (policy_state.stream_policy_state, policies_by_hand),
        (reversals.stream_reversal_matches, matches_by_hand),
        (reject_rates.stream_hourly_reject_rates, rates_by_hand),
        (arrivals.stream_landing_extract, arrivals_by_hand),
    ],
)
def test_resumed_stream_processes_all_new_source_files(
    spark, odd, settings, tmp_path, stream, by_hand
):
    settings({"spark.sql.shuffle.partitions": "2"})
    copy(f"{odd.folder}/fin_trans_val.parquet", tmp_path)
    for chunk_ids in [3], [0], [1, 2]:
        for name in "commission_events", "landing_files":
            table = pq.read_table(f"{odd.folder}/{name}.parquet")
            table_dir = tmp_path / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            for chunk_id in chunk_ids:
                chunk = table[
                    chunk_id * len(table) // 4 : (chunk_id + 1) * len(table) // 4
                ]
                pq.write_table(chunk, table_dir / f"{chunk_id}.parquet")
        actual_df = stream(spark, str(tmp_path), f"{tmp_path}/output")
    if by_hand:
        assert_rows_equal(actual_df, by_hand(odd))
    else:
        assert_distinct_deliveries(actual_df, odd)


@pytest.fixture
def feed(spark, odd, tmp_path, monkeypatch):
    """Provide a function that streams the edge-case archive in two runs and returns the output path.

    With ``crash``, the second run fails once immediately after its first table commit, so restarting
    from the checkpoint replays a partially committed micro-batch.
    """
    archive = pq.read_table(f"{odd.folder}/commission_events.parquet")
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    original_commit = VersionedTable._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise OSError("power cut")

    def run_with_restart(build_writer, crash=True):
        def run_query():
            run_available_now(
                build_writer(read_arrivals(spark, str(input_dir), 1), output_dir)
            )

        pq.write_table(archive[:200], input_dir / "first.parquet")
        run_query()
        pq.write_table(archive[200:], input_dir / "second.parquet")
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedTable, "_commit", commit_and_crash)
                run_query()
        run_query()
        return output_dir

    return run_with_restart


@pytest.fixture
def with_codes(spark, odd):
    codes = read_codes(spark, odd.folder)
    return lambda build, *args: lambda stream, output_dir: build(
        stream, codes, output_dir, *args
    )


def test_deduplication_state_persists_across_restart(spark, odd, feed):
    output_dir = feed(deliveries.emit_distinct_deliveries, crash=False)
    assert_distinct_deliveries(
        deliveries.read_distinct_deliveries(spark, output_dir), odd
    )


def test_totals_count_replayed_batch_once(spark, odd, feed, with_codes):
    output_dir = feed(with_codes(daily_totals.keep_daily_totals))
    assert_rows_equal(
        daily_totals.daily_totals_table(spark, output_dir).read(), totals_by_hand(odd)
    )


def test_policy_state_survives_crash_and_compaction(spark, odd, feed):
    output_dir = feed(
        lambda stream, path: policy_state.upsert_policy_state(stream, path, 1)
    )
    assert_rows_equal(
        policy_state.read_policy_state(spark, output_dir), policies_by_hand(odd)
    )


def test_reversal_matches_are_emitted_once_after_crash(spark, odd, feed, with_codes):
    output_dir = feed(with_codes(reversals.emit_reversal_matches, 0))
    assert matches_by_hand(odd)
    assert_rows_equal(
        reversals.reversal_matches_table(spark, output_dir).read(), matches_by_hand(odd)
    )


def test_rejects_are_counted_and_quarantined_once_after_crash(
    spark, odd, feed, with_codes
):
    output_dir = feed(with_codes(reject_rates.watch_reject_rates, 1))
    assert_rows_equal(
        reject_rates.reject_rates_table(spark, output_dir).read(), rates_by_hand(odd)
    )
    quarantine_df = (
        reject_rates.quarantine_table(spark, output_dir)
        .read()
        .select("event_id", "payload")
    )
    assert_rows_equal(
        quarantine_df, [(e.event_id, e.payload) for e in rejected(odd.deliveries, odd)]
    )
    assert all("/segment=" in path for path in quarantine_df.inputFiles())


def test_reversal_join_is_limited_to_adjacent_time_buckets(spark):
    start = datetime(2024, 1, 1, 23, 30)
    original_times = [start + timedelta(days=120 * i + i % 30) for i in range(60)]
    delays = [
        timedelta(hours=hours, seconds=s) for hours in (0, 720) for s in (-1, 0, 1)
    ]
    rows = [(ts, False) for ts in original_times]
    rows += [(ts + delay, True) for ts in original_times for delay in delays]
    events_df = spark.createDataFrame(
        [(event_id, *row) for event_id, row in enumerate(rows)],
        "event_id bigint, received_at timestamp_ntz, is_reversal boolean",
    ).selectExpr("*", *(f"'hot' AS {name}" for name in reversals._MATCH_KEY))
    assert reversals._join_candidate_pairs(events_df, events_df).count() <= 60 * len(
        delays
    )
    pairs_df = reversals._match_within_window(events_df, events_df).select(
        "original_event_id", "reversal_event_id"
    )
    assert_rows_equal(
        pairs_df, [(n, 60 + 6 * n + delay) for n in range(60) for delay in (1, 2, 3, 4)]
    )
