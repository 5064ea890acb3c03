"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

# A DataFrame is broadcast only if it is within both limits.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
_MAX_SALTS = 1000


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limits; otherwise return it unchanged.

    Even a few rows can hold large strings or arrays, so their JSON size is checked as well. The
    check triggers a Spark job, so the plan of ``df`` should be a simple scan.
    """
    row_bytes = octet_length(to_json(struct("*")))
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return (
        broadcast(df)
        if row_count <= max_rows and (total_bytes or 0) <= max_bytes
        else df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with possibly skewed keys to a computed lookup that grows with the data.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows, and otherwise
    splits skewed partitions across tasks. AQE can only split a join whose inputs both come directly
    from a shuffle, which is not true of a lookup just aggregated by the same keys. Adding one bit
    of the key hash as an extra join key forces that shuffle, with negligible extra shuffle data.

    If AQE skew join handling is disabled, skewed keys are salted instead.
    """
    skew_join_enabled = all(
        df.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_SETTINGS
    )
    routing_key = (
        xxhash64(*join_keys) < 0 if skew_join_enabled else xxhash64(*join_keys)
    )
    df, lookup_df = df.withColumn("_route", routing_key), lookup_df.withColumn(
        "_route", routing_key
    )
    if not skew_join_enabled:
        df, lookup_df = _salt_skewed_keys(df, lookup_df)
    return df.join(lookup_df, [*join_keys, "_route"], how).drop("_route")


def _salt_skewed_keys(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys of ``df`` and replicate their lookup rows for every salt value.

    Detecting these keys (at most one per salt value) takes an extra pass over ``df``.
    """
    num_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    (skewed_keys,) = df.freqItems(["_route"], support=1 / num_salts).first()
    routing_key = col("_route")
    is_skewed = routing_key.isin(skewed_keys)
    row_salt = pmod(xxhash64(*df.columns), num_salts)
    all_salts = sequence(lit(0), lit(num_salts - 1))
    return (
        df.withColumn("_route", when(is_skewed, row_salt).otherwise(routing_key)),
        lookup_df.withColumn(
            "_route", explode(when(is_skewed, all_salts).otherwise(array(routing_key)))
        ),
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    join_key: str,
    date_column: str,
    history_date_column: str,
) -> DataFrame:
    """Join each row to the latest history record for its key on or before its date.

    ``history_df`` must have at most one record per key and date. Only the distinct key and date
    pairs of ``df`` are unioned with it, so each window partition holds at most two rows per
    calendar day, regardless of key skew. ``df`` is read twice.
    """
    history_columns = [name for name in history_df.columns if name != join_key]
    entries_df = history_df.select(
        join_key,
        col(history_date_column).alias(date_column),
        struct(*history_columns).alias("_entry"),
    )
    key_dates_df = df.select(join_key, date_column).dropna().distinct()
    running_window = (
        Window.partitionBy(join_key)
        .orderBy(date_column, col("_entry").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lookup_df = (
        entries_df.unionByName(key_dates_df, allowMissingColumns=True)
        .withColumn("_latest", last("_entry", ignorenulls=True).over(running_window))
        .filter(col("_entry").isNull())
        .select(join_key, date_column, "_latest.*")
    )
    return lookup_join(df, lookup_df, [join_key, date_column])
