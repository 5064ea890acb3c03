"""Test the extract's data quality controls against row-by-row reference calculations."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import ceil

from fundloom.plans import audit, controls, landing
from tests.support.by_hand import (
    EMPTY_NODE,
    add,
    group_by,
    money,
    truncate_to_month,
    parse_strict_date,
    whole,
)
from tests.support.compare import assert_rows_equal
from tests.support.extract_by_hand import build_extract_rows

OUTCOMES = ["malformed", "no_code", "skipped", "no_funds", "incomplete", "kept"]
ERROR_FIELD_BY_OUTCOME = {
    "malformed": "payload",
    "no_code": "TrxTypeID",
    "no_funds": "FundAllocationDtl",
}


def test_rejects_report_every_invalid_field(spark, run, tables, tmp_path):
    expected, payloads = [], []
    for event in tables.deliveries:
        outcome = event.outcome(tables.codes)
        if outcome not in ("kept", "skipped"):
            errors = (
                event.faults
                if outcome == "incomplete"
                else {ERROR_FIELD_BY_OUTCOME[outcome]: outcome}
            )
            expected += [
                (event.event_id, *error, event.batch_date) for error in errors.items()
            ]
            payloads.append((event.event_id, event.payload))
    assert_rows_equal(run(controls.event_rejects, tmp_path), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows_equal(quarantine_df.select("event_id", "payload"), payloads)


def compute_control_totals(events, codes):
    counts = Counter(event.outcome(codes) for event in events)
    accepted_events = [event for event in events if event.outcome(codes) == "kept"]
    amounts = [
        fund.amount("Amount") for event in accepted_events for fund in event.funds
    ]
    accepted_totals = (
        len(amounts),
        add(event.gross for event in accepted_events),
        add(amounts),
    )
    return len(events), *(counts[outcome] for outcome in OUTCOMES), *accepted_totals


def test_batch_control_totals_account_for_every_event(run, tables):
    batches = group_by(tables.deliveries, lambda event: event.batch_date)
    expected = [
        (day, *compute_control_totals(events, tables.codes))
        for day, events in batches.items()
    ]
    assert_rows_equal(run(controls.batch_control_totals), expected)


def test_landing_control_totals_account_for_every_file_and_record(run, tables):
    expected = [
        (
            f.file_id,
            f.file_name,
            f.status,
            f.copy_of,
            *compute_control_totals(f.records, tables.codes),
        )
        for f in tables.files
    ]
    assert_rows_equal(run(landing.landing_control_totals), expected)


def test_code_coverage_includes_observed_and_listed_codes(run, tables):
    events_by_code = group_by(tables.events, lambda event: event.trx_code)

    def build_expected_row(code):
        events = events_by_code.get(code, [])
        source_systems = {
            r.src_sys for r in tables.rows("fin_trans_val") if r.fin_trans_cd == code
        }
        return (
            code,
            code in tables.codes,
            len(source_systems - {"ANU", None}),
            len(events),
            add(event.gross for event in events),
            max((event.batch_date for event in events), default=None),
        )

    assert_rows_equal(
        run(controls.code_table_coverage),
        map(build_expected_row, (set(events_by_code) | tables.codes) - {None}),
    )


def find_violated_rule(column, value):
    if column in (
        "POLICY_NUMBER",
        "TRANS_SEQ_NUM",
        "PLAN_CODE",
        "ISS_AGE",
        "PROC_YRMO",
    ):
        return value == "" and "blank"
    if column in (
        "POLICY_EFF_DT",
        "POLICY_ISS_DT",
        "TRANS_PROCESSED_DATE",
        "TRANS_EFFECTIVE_DATE",
    ):
        return not parse_strict_date(value) and "date"
    if column in ("GROS_AMT", "NET_AMT", "FUND_ALLOC_AMT"):
        return value != "" and money(value) is None and "amount"
    return (
        column == "FUND_NUMBER"
        and not (re.fullmatch("[0-9]{8}", value) and int(value))
        and "fund"
    )


def test_format_checks_report_invalid_values(run, tables):
    expected = [
        (event.event_id, position, column, rule, value)
        for event, position, row in build_extract_rows(tables.events, tables.codes)
        for column, value in row.items()
        if (rule := find_violated_rule(column, value))
    ]
    assert_rows_equal(run(controls.extract_format_checks), expected)


def test_detects_fund_detail_mismatches(run, tables):
    expected = []
    for e in tables.listed:
        amounts = [fund.amount("Amount") for fund in e.funds]
        net = e.amount("NetAmtApplied")
        difference = None if None in (*amounts, net) else sum(amounts) - net
        unmatched_count = sum(
            e.result_at(position) is EMPTY_NODE for position in range(len(e.funds))
        )
        if e.funds and (len(e.funds) != len(e.results) or difference != 0):
            expected.append(
                (e.event_id, len(e.funds), len(e.results), unmatched_count, difference)
            )
    assert_rows_equal(run(controls.fund_detail_mismatches), expected)


def test_distinguishes_duplicate_deliveries_from_corrections(run, tables):
    def build_expected_row(trx, events):
        first, last = events[0], events[-1]
        return (
            trx,
            len(events),
            len({event.payload for event in events}),
            first.event_id,
            last.event_id,
            (last.batch_date - first.batch_date).days,
            len(last.funds) - len(first.funds),
            None if None in (first.gross, last.gross) else last.gross - first.gross,
        )

    groups = group_by(tables.events, lambda event: event.trx).items()
    expected = [
        build_expected_row(trx, events)
        for trx, events in groups
        if trx and len(events) > 1
    ]
    assert_rows_equal(run(controls.redelivered_transactions), expected)


def test_detects_transaction_number_gaps(run, tables):
    events_by_trx_num = group_by(tables.events, lambda event: whole(event.trx, 18))
    first_seen = {
        n: min(e.batch_date for e in events) for n, events in events_by_trx_num.items()
    }
    expected = [
        (low + 1, high - 1, high - low - 1, first_seen[low], first_seen[high])
        for low, high in pairwise(sorted(set(events_by_trx_num) - {None}))
        if high - low > 1
    ]
    assert_rows_equal(run(controls.transaction_number_gaps), expected)


def test_audit_sample_selects_lowest_hashes_per_stratum(spark, run, tables, tmp_path):
    expected, payloads = [], []
    for key, events in group_by(
        tables.kept, lambda e: (truncate_to_month(e.batch_date), e.trx_code)
    ).items():
        ranked_events = sorted(
            events, key=lambda e: sha256(f"audit:{e.event_id}".encode()).hexdigest()
        )
        for rank, event in enumerate(ranked_events[: ceil(len(events) / 50)], 1):
            expected.append((event.event_id, *key, event.trx, rank, len(events)))
            payloads.append((event.event_id, event.payload))
    assert_rows_equal(run(audit.audit_sample_by_code, tmp_path), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sample").select("event_id", "payload"), payloads
    )
