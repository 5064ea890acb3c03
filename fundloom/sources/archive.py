"""Read the event archive as typed rows, loading only the leaves that the requested fields need.

To avoid reparsing the same events for multiple reports, run ``nested_event_table`` and set
``spark.fundloom.nestedEvents`` in the session to its ``events`` folder. These readers then verify
that the table was built from the same source events and scan only the required columns instead of
parsing the XML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from fundloom.model.fields import Field
from fundloom.operators.flatten import (
    flatten_events,
    flatten_listed_events,
    flatten_listed_funds,
    flatten_transaction_funds,
    flatten_transactions,
)
from fundloom.operators.parsing import NESTED_EVENT
from fundloom.sources.tables import read_archive, read_codes, read_table

NESTED_EVENTS_SETTING = "spark.fundloom.nestedEvents"


def read_events(spark: SparkSession, data_dir: str, *fields: Field) -> DataFrame:
    """Read all well-formed events with ``event_id``, ``batch_date`` and the requested fields."""
    return flatten_events(_read_deliveries(spark, data_dir, "batch_date"), fields)


def read_listed_events(spark: SparkSession, data_dir: str, *fields: Field) -> DataFrame:
    """Read events whose transaction code is in the code list.

    Returns the columns of ``read_events`` plus ``received_at`` and ``trx_code``.
    """
    events = _read_deliveries(spark, data_dir, "batch_date", "received_at")
    return flatten_listed_events(events, read_codes(spark, data_dir), fields)


def read_listed_funds(spark: SparkSession, data_dir: str, *fields: Field) -> DataFrame:
    """Read the fund allocations of events whose transaction code is in the code list.

    Returns ``event_id``, ``batch_date``, ``fund_pos`` and the requested fields.
    """
    events = _read_deliveries(spark, data_dir, "batch_date")
    return flatten_listed_funds(events, read_codes(spark, data_dir), fields)


def read_transactions(spark: SparkSession, data_dir: str, *fields: Field) -> DataFrame:
    """Read one row per transaction.

    Returns ``event_id``, ``batch_date``, ``trx_num``, ``trx_code`` and the requested fields.
    """
    events = _read_deliveries(spark, data_dir, "batch_date")
    return flatten_transactions(events, read_codes(spark, data_dir), fields)


def read_transaction_funds(
    spark: SparkSession, data_dir: str, *fields: Field
) -> DataFrame:
    """Read the fund allocations of each transaction.

    Returns ``trx_num``, ``trx_code``, ``fund_pos`` and the requested fields.
    """
    return flatten_transaction_funds(
        _read_deliveries(spark, data_dir), read_codes(spark, data_dir), fields
    )


def _read_deliveries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    if nested_path := spark.conf.get(NESTED_EVENTS_SETTING, None):
        nested_df = spark.read.parquet(nested_path)
        if _checksum(nested_df) != _checksum(
            read_table(spark, data_dir, "commission_events")
        ):
            raise ValueError(
                f"{nested_path} does not hold the events of {data_dir}; build it again"
            )
        return nested_df.filter("quarantined = 'false'").select(
            "event_id", *columns, NESTED_EVENT
        )
    return read_archive(spark, data_dir, *columns)


def _checksum(events: DataFrame) -> tuple[int, int | None]:
    """Return the row count and a hash of the event keys, without reading the XML payloads."""
    key_hash = xxhash64("event_id", col("batch_date").cast("date"), "received_at")
    return tuple(events.agg(count("*"), bit_xor(key_hash)).first())
