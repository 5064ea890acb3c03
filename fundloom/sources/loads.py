"""Split a table's history into consecutive loads for an incremental job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Default start dates of the second and third loads.
LOAD_STARTS = (date(2024, 1, 1), date(2024, 3, 1))


def split_into_loads(
    df: DataFrame, date_column: str, start_dates: Sequence[date] = LOAD_STARTS
) -> list[DataFrame]:
    """Split rows into consecutive loads, starting a new load on each of ``start_dates``."""
    row_date = col(date_column)
    loads, remaining = [], df
    for start_date in sorted(start_dates):
        loads.append(remaining.filter(row_date < start_date))
        remaining = df.filter(row_date >= start_date)
    return [*loads, remaining]
