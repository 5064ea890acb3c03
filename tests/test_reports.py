"""Test financial reports against row-by-row reference calculations."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from fundloom.plans import reports
from tests.support.by_hand import add, group_by, truncate_to_month
from tests.support.compare import assert_rows_equal


def policies(events):
    return len({event.policy for event in events if event.policy})


def sum_amounts(events, tag="AmtProcessed"):
    return add(event.amount(tag) for event in events)


def test_daily_summary(run, tables):
    groups = group_by(tables.transactions, lambda e: (e.processed, e.reclassified[0]))
    expected = [
        (
            *key,
            len(events),
            sum(event.is_reversal for event in events),
            policies(events),
            sum_amounts(events),
            sum_amounts(events, "NetAmtApplied"),
        )
        for key, events in groups.items()
    ]
    assert_rows_equal(run(reports.daily_transaction_summary), expected)


def test_monthly_fund_flows(run, tables):
    groups = defaultdict(list)
    for event in tables.transactions:
        for position, fund in enumerate(event.funds if event.effective else []):
            amount_and_result = fund.amount("Amount") or 0, event.result_at(position)
            groups[fund.fund_number, truncate_to_month(event.effective)].append(
                amount_and_result
            )
    expected = []
    cumulative_net = defaultdict(Decimal)
    for fund, month in sorted(groups):
        amounts, results = zip(*groups[fund, month])
        cumulative_net[fund] += sum(amounts)
        flows = add(max(amount, 0) for amount in amounts), add(
            min(amount, 0) for amount in amounts
        )
        gain = sum_amounts(results, "GainLoss")
        fees = sum_amounts(results, "IndexFee")
        expected.append(
            (fund, month, len(amounts), *flows, gain, fees, cumulative_net[fund])
        )
    assert_rows_equal(run(reports.fund_monthly_flows), expected)


def test_commission_with_subtotals(run, tables):
    groups = defaultdict(list)
    for event in tables.transactions:
        state = event.code("IssueState") or ""
        plan = event.text("PlanCode") or ""
        if event.trx_code in ("PP", "1035EP"):
            for key in (
                ("plan", state, plan),
                ("state", state, None),
                ("total", None, None),
            ):
                groups[key].append(event)
    expected = []
    for key, events in groups.items():
        premium = sum_amounts(events)
        commission = sum_amounts(
            [event.first_cash for event in events], "CommissionWithheld"
        )
        rate = float(commission / premium) if premium else None
        expected.append((*key, len(events), premium, commission, rate))
    assert_rows_equal(run(reports.commission_withheld_rollup), expected)


def test_tax_withheld(run, tables):
    tax_tags = "TotalFederalWithholding", "TotalStateWithholding"

    def get_group_key(event):
        qualified = {None: "", "False": "N"}.get(event.text("Qualified"), "Y")
        return (
            event.processed.year,
            event.owner[1].code("AddressState") or "",
            qualified,
        )

    taxed_events = [
        e for e in tables.transactions if e.processed and any(map(e.amount, tax_tags))
    ]
    expected = [
        (
            *key,
            len(rows),
            policies(rows),
            -sum_amounts(rows),
            *(sum_amounts(rows, tag) for tag in tax_tags),
        )
        for key, rows in group_by(taxed_events, get_group_key).items()
    ]
    assert_rows_equal(run(reports.tax_withholding_by_state), expected)


def test_required_distributions(run, tables):
    withdrawals = [
        e
        for e in tables.transactions
        if e.trx_code in ("SYWD", "PWD") and e.policy and e.effective
    ]
    expected = []
    for key, events in group_by(
        withdrawals, lambda e: (e.policy, e.effective.year)
    ).items():
        rmd_events = [
            e for e in events if e.trx_code == "SYWD" and e.text("RequestType") == "RMD"
        ]
        rmd_dates = [event.effective for event in rmd_events if not event.is_reversal]
        paid_amounts = -sum_amounts(rmd_events), sum_amounts(rmd_events) - sum_amounts(
            events
        )
        if rmd_events:
            expected.append(
                (*key, len(rmd_dates), max(rmd_dates, default=None), *paid_amounts)
            )
    assert_rows_equal(run(reports.required_distributions_by_policy), expected)


def test_premium_mix(run, tables):
    premiums = [
        e
        for e in tables.transactions
        if e.trx_code in ("PP", "1035EP") and e.gross is not None and e.effective
    ]
    groups = group_by(
        premiums, lambda e: (e.text("PlanCode") or "", truncate_to_month(e.effective))
    )
    expected = []
    for (plan, month), events in groups.items():
        by_code = group_by(events, lambda event: event.reclassified[0])
        totals = [
            sum_amounts(by_code.get(code, []))
            for code in ("PP - TRUE - NEW MONEY", "PP", "1035EP")
        ]
        prev_events = groups.get((plan, truncate_to_month(month - timedelta(1))))
        expected.append(
            (
                plan,
                month,
                *totals,
                sum(totals),
                prev_events and sum(totals) - sum_amounts(prev_events),
            )
        )
    assert_rows_equal(run(reports.premium_mix_by_plan), expected)


def test_top_policies(run, tables):
    inflows = defaultdict(lambda: defaultdict(Decimal))
    for event in tables.transactions:
        for fund in event.funds:
            if event.policy and fund.code("Fund"):
                inflows[fund.fund_number][event.policy] += fund.amount("Amount") or 0
    expected = []
    for fund, by_policy in inflows.items():
        ranked = sorted((-net, policy) for policy, net in by_policy.items() if net > 0)
        total = sum(net for net, _ in ranked)
        for rank, (net, policy) in enumerate(ranked[:5], 1):
            expected.append((fund, rank, policy, -net, float(net / total)))
    assert_rows_equal(run(reports.top_policies_per_fund), expected)


def test_late_arrivals(run, tables):
    def build_row(batch_date, events):
        dated_events = [event for event in events if event.processed]
        return (
            batch_date,
            len(events),
            sum((event.received_at.date() - batch_date).days > 1 for event in events),
            sum(event.processed < batch_date for event in dated_events),
            sum(
                event.effective < event.processed
                for event in dated_events
                if event.effective
            ),
            max(
                ((batch_date - event.processed).days for event in dated_events),
                default=None,
            ),
            sum_amounts(
                event
                for event in dated_events
                if event.processed < truncate_to_month(batch_date)
            ),
        )

    batches = group_by(tables.listed, lambda event: event.batch_date)
    assert_rows_equal(
        run(reports.late_arrival_report), map(build_row, batches, batches.values())
    )
