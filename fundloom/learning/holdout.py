"""Deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

HOLDOUT_LAST_DIGITS = ("0", "1", "2")


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets by the last digit of ``trx_num``."""
    is_holdout = substring("trx_num", -1, 1).isin(*HOLDOUT_LAST_DIGITS)
    return df.filter(~is_holdout), df.filter(is_holdout)
