"""Test the payee disbursement register against a row-by-row reference implementation."""

from __future__ import annotations

from fundloom.plans.payouts import payee_disbursement_register
from tests.support.by_hand import Tables
from tests.support.compare import assert_rows_equal
from tests.support.event_xml import event, payee
from tests.support.odd_tables import make_archive_rows, write_tables


def build_payout_register(tables):
    for e in tables.transactions:
        payees = e.items("payees")
        amounts = [
            e.amount("NetAmtApplied"),
            *(payee_node.amount("DisbAmt") for payee_node in payees),
        ]
        difference = None if None in amounts else sum(amounts)
        for position, payee_node in enumerate(payees):
            transaction = e.policy or None, e.trx_code, e.processed
            payment = payee_node.code("DestinationType"), *map(
                payee_node.amount, ["DisbAmt", "MailCharge"]
            )
            yield e.trx, position, *transaction, *payment, len(payees), difference


def test_register_has_one_row_per_transaction_payee(run, tables):
    assert_rows_equal(run(payee_disbursement_register), build_payout_register(tables))


def test_payments_balance_unless_an_amount_is_invalid(spark, tmp_path):
    events = [
        event(TrxNum="1", payees=[payee("1.00")] * 3),
        event(TrxNum="1", NetAmtApplied="-180.00", payees=[payee(), payee()]),
        event(
            TrxNum="2", PolicyNumber="", payees=[payee(), payee("1,250.00", None), {}]
        ),
    ]
    folder = write_tables(tmp_path, commission_events=make_archive_rows(events))
    register_df = payee_disbursement_register(spark, folder)
    assert_rows_equal(register_df, build_payout_register(Tables(folder)))
    assert_rows_equal(
        register_df.select("payees", "difference"), [(2, 0)] * 2 + [(3, None)] * 3
    )
