"""Test policy history jobs against row-by-row reference implementations."""

from __future__ import annotations

from itertools import groupby, zip_longest

from fundloom.plans import policies
from tests.support.by_hand import add, group_by
from tests.support.compare import assert_rows_equal


def test_ledgers_have_running_and_trailing_totals(run, tables):
    entries = [
        (e.policy, e.effective, e.event_id, e.trx, net)
        for e in tables.transactions
        if e.policy and e.effective and (net := e.amount("NetAmtApplied")) is not None
    ]
    expected = []
    for ledger in group_by(sorted(entries), lambda entry: entry[0]).values():
        running_total, prev_day = 0, None
        for seq, (policy, day, _, trx, net) in enumerate(ledger, 1):
            running_total += net
            trailing_total = sum(
                entry[4] for entry in ledger if 0 <= (day - entry[1]).days < 30
            )
            gap_days = prev_day and (day - prev_day).days
            expected.append(
                (trx, policy, day, seq, net, running_total, trailing_total, gap_days)
            )
            prev_day = day
    assert_rows_equal(run(policies.policy_running_totals), expected)


def test_status_history_collapses_consecutive_identical_statuses(run, tables):
    valid_events = [
        e for e in tables.latest if e.policy and e.code("Status") and e.processed
    ]
    sorted_events = sorted(
        valid_events, key=lambda event: (event.processed, event.event_id)
    )
    expected = []
    for policy, events in group_by(sorted_events, lambda event: event.policy).items():
        periods = [
            (code, list(group))
            for code, group in groupby(events, lambda e: e.code("Status"))
        ]
        statuses = [None, *(status for status, _ in periods)]
        start_dates = [*(group[0].processed for _, group in periods), None]
        for i, (status, group) in enumerate(periods):
            expected.append(
                (
                    policy,
                    i + 1,
                    status,
                    statuses[i],
                    *start_dates[i : i + 2],
                    len(group),
                )
            )
    assert_rows_equal(run(policies.policy_status_history), expected)


def test_reversals_match_originals_one_to_one(run, tables):
    def get_match_key(e):
        return e.policy, e.trx_code, e.effective, -e.gross if e.is_reversal else e.gross

    valid_events = [
        e
        for e in tables.transactions
        if e.policy and e.effective and e.gross is not None
    ]
    expected = []
    for key, events in group_by(valid_events, get_match_key).items():
        by_reversal_flag = group_by(events, lambda event: event.is_reversal)
        for reversal, original in zip_longest(
            by_reversal_flag.get(True, []), by_reversal_flag.get(False, [])
        ):
            if reversal:
                lag_days = original and (reversal.batch_date - original.batch_date).days
                expected.append(
                    (reversal.trx, original and original.trx, *key, lag_days)
                )
    assert any(row[1] for row in expected)
    assert_rows_equal(run(policies.reversal_pairs), expected)


def test_cancellations_sum_premiums_in_lookback_window(run, tables):
    valid_events = [
        event for event in tables.transactions if event.policy and event.effective
    ]
    premiums = group_by(
        (e for e in valid_events if e.trx_code in ("PP", "1035EP")), lambda e: e.policy
    )

    def build_expected_row(event):
        policy_premiums = premiums.get(event.policy, [])
        recent_premiums = [
            p
            for p in policy_premiums
            if 0 <= (event.effective - p.effective).days <= 30
        ]
        return (
            event.trx,
            event.policy,
            event.effective,
            len(recent_premiums),
            add(p.gross for p in recent_premiums),
            add(p.first_cash.amount("CommissionWithheld") for p in recent_premiums),
            None if event.gross is None else -event.gross,
        )

    cancellations = [
        e for e in valid_events if e.trx_code == "FLC" and not e.is_reversal
    ]
    assert_rows_equal(
        run(policies.free_look_cancellations), map(build_expected_row, cancellations)
    )
