"""Validate events for the extract and record why any are excluded."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    transform,
    when,
)

from fundloom.functions.amounts import NUMBER_PATTERN, read_amount, sum_amounts, total
from fundloom.functions.dates import NULL_DATE_PREFIX
from fundloom.model.events import ALLOCATIONS, CODED, DATE, LEAVES, NUMBER, TEXT, Leaf
from fundloom.model.facts import GROSS, TRX_CODE
from fundloom.operators.code_filter import flag_listed_codes
from fundloom.operators.parsing import parse_events

# Validation outcomes, in order of precedence.
OUTCOMES = ("malformed", "no_code", "skipped", "no_funds", "incomplete", "kept")
REJECTED_OUTCOMES = ("malformed", "no_code", "no_funds", "incomplete")

# Tags that ``compute_control_totals`` needs in addition to the required leaves.
CONTROL_TAGS = ("Amount",)

_REQUIRED_LEAVES = [leaf for leaf in LEAVES.values() if leaf.required]

# Error reasons and their SQL conditions, by leaf kind. Only the first match is reported.
_LEAF_ERROR_CHECKS = {
    TEXT: {"missing": "{leaf} IS NULL"},
    CODED: {"missing": "{leaf}.text IS NULL"},
    DATE: {
        "missing": "{leaf}.text IS NULL",
        "bad_date": f"{{leaf}}.day IS NULL AND NOT startswith({{leaf}}.text, '{NULL_DATE_PREFIX}')",
    },
    NUMBER: {
        "missing": "{leaf} IS NULL",
        "bad_number": rf"{{leaf}} NOT RLIKE r'\A(?:{NUMBER_PATTERN})\z'",
    },
}

# The field to report for outcomes that are not tied to a single leaf.
_ERROR_FIELD_BY_OUTCOME = {
    "malformed": "payload",
    "no_code": "TrxTypeID",
    "no_funds": ALLOCATIONS,
}


def check_required_leaves(df: DataFrame, tags: Iterable[str] = ()) -> DataFrame:
    """Parse the required leaves and any extra tags; add ``trx_code`` and ``has_leaf_fault``."""
    required_tags = [leaf.tag for leaf in _REQUIRED_LEAVES]
    conditions = (
        _build_error_conditions(leaf, f"{{{leaf.tag}}}").values()
        for leaf in _REQUIRED_LEAVES
    )
    # Evaluate these checks in the parser. A filter on this many columns hangs Spark's constraint
    # propagation, and a later step makes the generated method too large for the JVM to compile.
    has_error = (
        f"array_position(array({', '.join(chain.from_iterable(conditions))}), true) > 0"
    )
    events = parse_events(
        df, [ALLOCATIONS, *required_tags, *tags], has_leaf_fault=has_error
    )
    return events.withColumn("trx_code", TRX_CODE.column())


def is_complete() -> Column:
    """Return whether a checked event has an allocation and all its required leaves are valid."""
    return (col(ALLOCATIONS) > 0) & ~col("has_leaf_fault")


def validate_events(
    df: DataFrame, codes: DataFrame, tags: Iterable[str] = ()
) -> DataFrame:
    """Validate each row's payload and add an ``outcome`` column."""
    outcome = (
        when(~col("well_formed"), "malformed")
        .when(col("trx_code").isNull(), "no_code")
        .when(~col("listed"), "skipped")
        .when(col(ALLOCATIONS) == 0, "no_funds")
        .when(~is_complete(), "incomplete")
        .otherwise("kept")
    )
    return flag_listed_codes(check_required_leaves(df, tags), codes).withColumn(
        "outcome", outcome
    )


def get_rejected_events(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the rejected events with their ``payload`` and ``faults`` (field and reason)."""
    outcome = col("outcome")
    errors = when(outcome == "incomplete", _collect_leaf_errors())
    for name, field in _ERROR_FIELD_BY_OUTCOME.items():
        error = struct(lit(field).alias("field"), lit(name).alias("reason"))
        errors = errors.when(outcome == name, array(error))
    return validated.filter(outcome.isin(*REJECTED_OUTCOMES)).select(
        *keep_cols, errors.alias("faults"), "payload"
    )


def compute_control_totals(validated: DataFrame, *keys: str) -> DataFrame:
    """Count events and outcomes per key, and total the fund rows and amounts of kept events.

    The events must have been validated with ``CONTROL_TAGS``.
    """
    outcome = col("outcome")
    is_kept = outcome == "kept"
    allocated = sum_amounts(array_compact(transform("Amount", read_amount)))
    return validated.groupBy(*keys).agg(
        count("*").alias("events_read"),
        *(count_if(outcome == name).alias(name) for name in OUTCOMES),
        F.sum(when(is_kept, col(ALLOCATIONS)).otherwise(0)).alias("fund_rows"),
        total(when(is_kept, GROSS.column())).alias("gross_total"),
        total(when(is_kept, allocated)).alias("allocated_total"),
    )


def _build_error_conditions(leaf: Leaf, column: str) -> dict[str, str]:
    value = f"get({column}, 0)" if leaf.repeats_in else column
    return {
        reason: template.format(leaf=value)
        for reason, template in _LEAF_ERROR_CHECKS[leaf.kind].items()
    }


def _collect_leaf_errors() -> Column:
    """Return the invalid required leaves and their reasons. Only needed for rejected events."""

    def build_case_sql(leaf: Leaf) -> str:
        cases = [
            f"WHEN {condition} THEN struct('{leaf.tag}' AS field, '{reason}' AS reason)"
            for reason, condition in _build_error_conditions(
                leaf, f"`{leaf.tag}`"
            ).items()
        ]
        return f"CASE {' '.join(cases)} END"

    return array_compact(
        expr(f"array({', '.join(map(build_case_sql, _REQUIRED_LEAVES))})")
    )
