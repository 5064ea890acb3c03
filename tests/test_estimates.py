"""Test approximate aggregations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from fundloom.plans import estimates
from tests.support.by_hand import group_by, truncate_to_month
from tests.support.compare import assert_rows_equal


def test_approx_policies_per_fund_is_within_tolerance(spark, run, tables, tmp_path):
    policies = defaultdict(list)
    for event in tables.listed:
        for fund in event.funds if event.policy else []:
            for period in f"{event.batch_date:%Y-%m}", f"{event.batch_date:%Y}", "all":
                policies[fund.fund_number, period].append(event.policy)

    def assert_close(estimates_df, period_filter):
        exact_counts = [
            (*key, len(values))
            for key, values in policies.items()
            if period_filter(key[1])
        ]
        assert_rows_equal(estimates_df.drop("policies"), exact_counts)
        for fund, period, _, estimate in estimates_df.collect():
            distinct_count = len(set(policies[fund, period]))
            assert abs(estimate - distinct_count) <= 0.03 * distinct_count

    assert_close(
        run(estimates.approx_policies_per_fund, tmp_path),
        lambda period: len(period) != 4,
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/sketches").selectExpr(
        "*", "left(period, 4) AS year"
    )
    assert_close(
        estimates.estimate_policies(sketches_df, "year"),
        lambda period: len(period) == 4,
    )


def test_approx_quantiles_are_within_rank_error_bound(run, tables):
    valid_events = [
        event
        for event in tables.listed
        if not event.is_reversal and event.gross is not None
    ]
    by_code = group_by(valid_events, lambda event: event.trx_code)
    rows = run(estimates.approx_amount_quantiles).collect()
    assert sorted(row.trx_code for row in rows) == sorted(by_code)
    for row in rows:
        amounts = sorted(abs(event.gross) for event in by_code[row.trx_code])
        assert (row.events, row.smallest, row.largest) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in (0.5, row.p50), (0.9, row.p90), (0.99, row.p99):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            rank_error = min(abs(rank - quantile * len(amounts)) for rank in ranks)
            assert rank_error <= 0.002 * len(amounts) + 1


def test_heavy_policies_are_exactly_those_above_frequency_threshold(run, tables):
    policy_events = [event for event in tables.events if event.policy]
    expected = [
        (month, policy, count, len(events))
        for month, events in group_by(
            policy_events, lambda event: truncate_to_month(event.batch_date)
        ).items()
        for policy, count in Counter(event.policy for event in events).items()
        if 100 * count > len(events)
    ]
    assert_rows_equal(run(estimates.heavy_policies), expected)
