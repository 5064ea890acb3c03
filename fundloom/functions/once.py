"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, call_function, explode, expr


def let(value: Column, body: Callable[[Column], Column] | str) -> Column:
    """Evaluate ``value`` once and bind it to the argument of a Python or SQL lambda.

    Spark has no built-in let expression, so this emulates one by aggregating an empty array.
    """
    if isinstance(body, str):
        noop_merge = expr("(start, item) -> start")
        return call_function("aggregate", array(), value, noop_merge, expr(body))
    return aggregate(array(), value, lambda acc, _item: acc, finish=body)


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap a value in a single-row generator for use in ``select`` or ``withColumn``.

    Spark inlines a regular column's expression into every filter and join that references it.
    Generator output cannot be inlined, so it is evaluated once at this point in the plan.
    """
    return explode(array(value))
