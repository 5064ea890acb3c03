"""Money-weighted rate of return for a series of payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    element_at,
    exp,
    lit,
    log,
    sequence,
    struct,
    when,
)

_MAX_STEPS = 64
_TOLERANCE = 1e-14


def solve_daily_growth(payments: Column, closing_value: Column) -> Column:
    """Solve ``sum(amount * g ** days) = closing_value`` for the daily growth factor g > 0.

    ``payments`` is an array of structs with positive ``days`` and ``amount``, sorted by days.
    The log of the sum is increasing and convex in log g, so Newton's method converges from any
    initial estimate, typically in three or four iterations.
    """
    min_days = element_at(payments, 1)["days"]
    max_days = element_at(payments, -1)["days"]

    def build_state(rate: Column, step: Column) -> Column:
        return struct(rate.alias("rate"), step.alias("step"))

    def run_iteration(state: Column, _iteration: Column) -> Column:
        rate = state["rate"]
        # Subtract the largest exponent to avoid overflow (log-sum-exp trick).
        offset_days = when(rate > 0, max_days).otherwise(min_days)

        def accumulate_payment(acc: Column, payment: Column) -> Column:
            scaled_value = payment["amount"] * exp(
                rate * (payment["days"] - offset_days)
            )
            return array(acc[0] + scaled_value, acc[1] + scaled_value * payment["days"])

        def apply_newton_step(sums: Column) -> Column:
            step = (
                (log(sums[0] / closing_value) + rate * offset_days) * sums[0] / sums[1]
            )
            return build_state(rate - step, step)

        next_state = aggregate(
            payments, array(lit(0.0), lit(0.0)), accumulate_payment, apply_newton_step
        )
        return when(F.abs(state["step"]) > _TOLERANCE, next_state).otherwise(state)

    iterations = sequence(lit(1), lit(_MAX_STEPS))
    initial_state = build_state(lit(0.0), lit(1.0))
    return aggregate(
        iterations, initial_state, run_iteration, lambda state: exp(state["rate"])
    )
