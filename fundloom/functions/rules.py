"""Business rules shared by the extract and the reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, isnan, lit, lower, struct, when, year

from fundloom.functions.amounts import read_number, shortest_spelling
from fundloom.functions.arrays import find_first_index
from fundloom.functions.once import let
from fundloom.functions.text import pad_left

# Transaction codes and their reporting groups.
PREMIUM = "PP"
EXCHANGE_PREMIUM = "1035EP"
SYSTEMATIC_WITHDRAWAL = "SYWD"
PARTIAL_WITHDRAWAL = "PWD"
SURRENDER = "FSUR"
FREE_LOOK_CANCELLATION = "FLC"
PREMIUMS = (PREMIUM, EXCHANGE_PREMIUM)
WITHDRAWALS = (SYSTEMATIC_WITHDRAWAL, PARTIAL_WITHDRAWAL, SURRENDER)
TRANSFERS = ("XFER", "RBAL")

# Codes and descriptions that the downstream system expects for the two reclassified types.
NEW_MONEY_CODE = "PP - TRUE - NEW MONEY"
NEW_MONEY_TEXT = "Premium - True - New Money"
REQUIRED_DISTRIBUTION_CODE = "SYWD-RDM"
REQUIRED_DISTRIBUTION_TEXT = "SYWD-RDM"

FUND_NUMBER_WIDTH = 8


def reclassify(
    trx_type: Column, payment_type: Column, tax_qualified: Column, request_type: Column
) -> Column:
    """Return the transaction type struct, reclassifying the two types that are reported separately.

    These are new money paid into a tax-qualified policy and required minimum distributions (RMDs).
    """
    code = trx_type["code"]
    is_new_money = (
        (code == PREMIUM)
        & (payment_type["text"] == "New Money")
        & (tax_qualified["text"] == "True")
    )
    is_rmd = (code == SYSTEMATIC_WITHDRAWAL) & (request_type["text"] == "RMD")
    return (
        when(is_new_money, _build_code_struct(NEW_MONEY_CODE, NEW_MONEY_TEXT))
        .when(
            is_rmd,
            _build_code_struct(REQUIRED_DISTRIBUTION_CODE, REQUIRED_DISTRIBUTION_TEXT),
        )
        .otherwise(trx_type)
    )


def decode(condition: Column, true_value: str, false_value: str) -> Column:
    """Return ``true_value`` if the condition is true, or ``false_value`` if it is false or null."""
    return when(condition, true_value).otherwise(false_value)


def is_reversal(reversal_date: Column) -> Column:
    """Check whether an event is a reversal, indicated by a valid reversal date."""
    return reversal_date["day"].isNotNull()


def reversal_code(reversal_date: Column) -> Column:
    """Return R for a reversal, else N. Unlike ``is_reversal``, exclude 1900 dates in any format."""
    return decode(year(reversal_date["day"]) != 1900, "R", "N")


def qualified_flag(qualified_text: Column) -> Column:
    """Return the tax-qualified flag: N for "False", Y for any other string, null for null."""
    return when(qualified_text == "False", "N").when(qualified_text.isNotNull(), "Y")


def fund_number(fund_code: Column) -> Column:
    """Left-pad the fund code with zeros, returning all zeros if it is null."""
    return pad_left(coalesce(fund_code, lit("")), FUND_NUMBER_WIDTH, "0")


def owner_position(role_types: Column) -> Column:
    """Return the index of the first owner role; null if absent or after a role with null text."""
    owner_index = find_first_index(
        role_types, lambda role: lower(role["text"]) == "owner"
    )
    first_null_index = find_first_index(role_types, lambda role: role["text"].isNull())
    return when(first_null_index < owner_index, None).otherwise(owner_index)


def owner_state(role_types: Column, states: Column) -> Column:
    """Return the coded state from the first owner's address, or null if there is none."""
    return get(states, owner_position(role_types))


def loss_part(number_text: Column) -> Column:
    """Return the normalized numeric string if the value is negative, else null."""
    return _normalize_number_if(number_text, lambda number: number < 0)


def profit_part(number_text: Column) -> Column:
    """Return the normalized numeric string if the value is non-negative, else null.

    NaN is excluded explicitly because Spark orders it above all numbers.
    """
    return _normalize_number_if(
        number_text, lambda number: (number >= 0) & ~isnan(number)
    )


def _normalize_number_if(
    number_text: Column, predicate: Callable[[Column], Column]
) -> Column:
    return let(
        read_number(number_text), lambda n: when(predicate(n), shortest_spelling(n))
    )


def _build_code_struct(code: str, text: str) -> Column:
    return struct(lit(code).alias("code"), lit(text).alias("text"))
