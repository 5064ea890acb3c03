"""Test price and holdings valuation jobs against row-by-row reference implementations."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

from fundloom.plans import holdings, prices
from fundloom.sinks.tables import VersionedTable
from fundloom.sources.loads import split_into_loads
from fundloom.sources.tables import read_table
from tests.support.by_hand import (
    WHITESPACE,
    add,
    group_by,
    shape_and_day,
    parse_strict_date,
    whole,
)
from tests.support.compare import assert_rows_equal


def find_price_line_error(line):
    if line is None or len(line) != 87:
        return "bad_length"
    values = parse_strict_date(line[10:18]), whole(line[18:30], 12), whole(line[81:], 6)
    values_by_error = dict(zip(["bad_date", "bad_value", "bad_fund"], values))
    return next(
        (error for error, value in values_by_error.items() if value is None), None
    )


def parse_valid_price_lines(tables):
    return [
        SimpleNamespace(
            line_id=row.line_id,
            key=(row.line[:6], row.line[6:10], parse_strict_date(row.line[10:18])),
            value=Decimal(row.line[18:30]).scaleb(-9),
            name=row.line[30:81].rstrip(" "),
            fund=row.line[81:],
        )
        for row in tables.rows("unit_value_lines")
        if not find_price_line_error(row.line)
    ]


def group_price_ids_by_key(tables):
    ids = {}
    for row in tables.rows("unit_value_lookup"):
        account, sub_account, raw_date, price_id = vars(row).values()
        key = (
            account,
            sub_account,
            shape_and_day(raw_date and raw_date.strip(WHITESPACE))[1],
        )
        if None not in (*key, whole(price_id, 18)):
            ids.setdefault(key, set()).add(int(price_id))
    return ids


def build_price_histories(tables, key_fn):
    """Return each key's price history, sorted by date, keeping the last positive value per day."""
    groups = group_by(
        (line for line in parse_valid_price_lines(tables) if line.value), key_fn
    )
    return {
        key: sorted({line.key[2]: line.value for line in lines}.items())
        for key, lines in groups.items()
    }


def test_every_line_is_loaded_or_quarantined(spark, run, tables, tmp_path):
    ids = group_price_ids_by_key(tables)
    invalid_rows = [
        row
        for row in tables.rows("unit_value_lines")
        if find_price_line_error(row.line)
    ]
    expected = [
        (row.line_id, find_price_line_error(row.line), *[None] * 7)
        for row in invalid_rows
    ]
    for line in parse_valid_price_lines(tables):
        price_id = max(ids.get(line.key, []), default=None)
        status = "no_id" if price_id is None else "loaded"
        expected.append(
            (
                line.line_id,
                status,
                *line.key,
                line.value,
                line.name,
                line.fund,
                price_id,
            )
        )
    assert_rows_equal(run(prices.unit_value_load, tmp_path), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/unit_values/quarantined=true")
    assert_rows_equal(
        quarantine_df.select("line_id", "line"),
        [(row.line_id, row.line) for row in invalid_rows],
    )


def get_current_prices(tables):
    def build_expected_row(key, lines):
        is_restated = len({line.value for line in lines}) > 1
        return (
            *key,
            lines[-1].line_id,
            lines[-1].value,
            lines[-1].fund,
            lines[0].value,
            is_restated,
        )

    return [
        build_expected_row(*item)
        for item in group_by(
            parse_valid_price_lines(tables), lambda line: line.key
        ).items()
    ]


def test_upsert_keeps_latest_price_per_key(run, tables):
    assert_rows_equal(run(prices.unit_value_upsert), get_current_prices(tables))


def test_price_merge_is_idempotent_and_order_independent(spark, odd, tmp_path):
    table = VersionedTable(spark, str(tmp_path), prices.PRICE_TABLE_SCHEMA)
    lines_df = read_table(spark, odd.folder, "unit_value_lines")
    first, second, third = split_into_loads(lines_df, "delivered_on")
    for load in third, first, third, second, first:
        prices.merge_prices(table, load)
    assert_rows_equal(table.read().drop("first_line_id"), get_current_prices(odd))


def test_prices_and_ids_are_reconciled(run, tables):
    lines = group_by(parse_valid_price_lines(tables), lambda line: line.key)
    ids = group_price_ids_by_key(tables)
    expected = []
    for key in {*lines, *ids}:
        counts = len(lines.get(key, [])), len(ids.get(key, []))
        if key not in lines or counts[1] != 1:
            finding = (
                "no_id"
                if key not in ids
                else "many_ids" if key in lines else "no_price"
            )
            expected.append((*key, finding, *counts))
    assert_rows_equal(run(prices.unit_value_lookup_reconcile), expected)


def test_returns_and_drawdowns(run, tables):
    expected = []
    for series, history in build_price_histories(
        tables, lambda line: line.key[:2]
    ).items():
        peak = 0
        for (day, value), (prev_day, prev_value) in zip(
            history, [(None, None), *history]
        ):
            peak = max(peak, value)
            return_and_drawdown = prev_value and float(value / prev_value - 1), float(
                value / peak - 1
            )
            is_outlier = (
                prev_value is not None and abs(value - prev_value) > prev_value / 5
            )
            expected.append(
                (*series, day, value, prev_day, *return_and_drawdown, is_outlier)
            )
    assert_rows_equal(run(prices.unit_value_daily_returns), expected)


def get_price_as_of(history, as_of_date):
    return max(
        (price for price in history if as_of_date and price[0] <= as_of_date),
        default=(None, None),
    )


def test_prices_are_forward_filled_on_weekdays(run, tables):
    expected = []
    for series, history in build_price_histories(
        tables, lambda line: line.key[:2]
    ).items():
        for offset in range((history[-1][0] - history[0][0]).days + 1):
            day = history[0][0] + timedelta(offset)
            price_date, value = get_price_as_of(history, day)
            if day.weekday() < 5:
                expected.append(
                    (*series, day, price_date, value, (day - price_date).days)
                )
    assert_rows_equal(run(prices.unit_value_gap_fill), expected)


def iter_priced_allocations(tables):
    by_fund = build_price_histories(tables, lambda line: "00" + line.fund)
    for event in tables.transactions:
        for position, fund in enumerate(event.funds):
            history = by_fund.get(fund.fund_number, [])
            amount = fund.amount("Amount")
            price = get_price_as_of(history, event.effective)
            units = None
            if None not in (amount, price[1]):
                units = (amount / price[1]).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            yield SimpleNamespace(
                event=event,
                position=position,
                fund=fund.fund_number,
                amount=amount,
                price=price,
                units=units,
                history=history,
            )


def test_allocations_are_priced_as_of_effective_date(run, tables):
    def build_expected_row(alloc):
        keys = (
            alloc.event.trx,
            alloc.position,
            alloc.event.policy or None,
            alloc.event.trx_code,
            alloc.fund,
        )
        return *keys, alloc.event.effective, alloc.amount, *alloc.price, alloc.units

    assert_rows_equal(
        run(holdings.allocation_units_as_of),
        map(build_expected_row, iter_priced_allocations(tables)),
    )


def test_price_restatement_reports_unit_change_per_allocation(run, tables):
    newest_first = [
        line for line in reversed(parse_valid_price_lines(tables)) if line.value
    ]
    original_values = {
        ("00" + line.fund, line.key[2]): line.value for line in newest_first
    }
    expected = []
    for alloc in iter_priced_allocations(tables):
        day, value = alloc.price
        if (
            alloc.units is not None
            and (original := original_values[alloc.fund, day]) != value
        ):
            units = (alloc.amount / original).quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            )
            keys = (
                alloc.event.trx,
                alloc.position,
                alloc.event.policy or None,
                alloc.fund,
            )
            expected.append(
                (
                    *keys,
                    alloc.amount,
                    day,
                    original,
                    value,
                    units,
                    alloc.units,
                    alloc.units - units,
                )
            )
    assert expected
    assert_rows_equal(run(holdings.price_restatement_impact), expected)


def test_positions_are_valued_at_latest_price(run, tables):
    policy_allocations = [
        alloc for alloc in iter_priced_allocations(tables) if alloc.event.policy
    ]
    expected = []
    for key, rows in group_by(
        policy_allocations, lambda alloc: (alloc.event.policy, alloc.fund)
    ).items():
        units = [row.units for row in rows]
        day, value = get_price_as_of(rows[0].history, date.max)
        market_value = value and float(add(units) * value)
        expected.append(
            (*key, len(units), units.count(None), add(units), day, value, market_value)
        )
    assert_rows_equal(run(holdings.policy_fund_positions), expected)


def solve_growth_by_bisection(payments, closing_value):
    low, high = 0.0, 1.0
    while sum(amount * high**days for amount, days in payments) < closing_value:
        high *= 1.01
    for _ in range(80):
        mid = (low + high) / 2
        too_low = sum(amount * mid**days for amount, days in payments) < closing_value
        low, high = (mid, high) if too_low else (low, mid)
    return low


def test_money_weighted_return_matches_bisection(run, tables):
    end_date = date(2024, 3, 30)
    deposits = [
        alloc
        for alloc in iter_priced_allocations(tables)
        if alloc.event.trx_code in ("PP", "1035EP") and alloc.event.policy
        if alloc.units is not None
        and alloc.amount > 0
        and alloc.event.effective < end_date
    ]
    expected = []
    for policy, rows in group_by(deposits, lambda alloc: alloc.event.policy).items():
        closing_value = float(
            sum(
                r.amount
                / r.price[1]
                * get_price_as_of(r.history, end_date - timedelta(1))[1]
                for r in rows
            )
        )
        payments = [
            (float(row.amount), (end_date - row.event.effective).days) for row in rows
        ]
        total_paid = add(row.amount for row in rows)
        expected.append(
            (
                policy,
                len(rows),
                total_paid,
                closing_value,
                solve_growth_by_bisection(payments, closing_value),
            )
        )
    assert expected
    assert_rows_equal(run(holdings.policy_money_weighted_return), expected)
