"""Deduplicate versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version for each key.

    Partial aggregation means each task shuffles one row per key, regardless of key skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
