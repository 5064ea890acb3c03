"""Deterministic stratified sampling of extracted events for manual audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    lit,
    row_number,
    sha2,
    substring,
    trunc,
)

from fundloom.operators.code_filter import filter_by_codes
from fundloom.operators.joins import broadcast_if_small
from fundloom.operators.ordering import BLOCK, BlockedOrder
from fundloom.operators.screening import check_required_leaves, is_complete
from fundloom.sinks.tables import write_table
from fundloom.sources.tables import read_archive, read_codes, read_table
from fundloom.workspace import output_folder, stage

# The leading hex digits of the sampling hash split each stratum into 4096 uniform buckets.
_BUCKET_HEX_DIGITS = 3


def audit_sample_by_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, one_in: int = 50
) -> DataFrame:
    """Sample one in ``one_in`` kept events per month and code, with at least one per stratum.

    Events are selected in order of their hashed ID and written with their payloads.
    """
    complete_events = check_required_leaves(
        read_archive(spark, data_dir, "batch_date")
    ).filter(is_complete())
    population = filter_by_codes(complete_events, read_codes(spark, data_dir)).select(
        "event_id",
        trunc("batch_date", "month").alias("month"),
        "trx_code",
        col("TrxNum").alias("trx_num"),
    )
    sample = stage(
        _draw_stratified_sample(stage(population), ["month", "trx_code"], one_in)
    )
    with_payloads = _with_payloads(
        sample, read_table(spark, data_dir, "commission_events"), one_in
    )
    folder = output_folder(spark, "audit_sample_by_code", output_dir)
    return write_table(with_payloads, f"{folder}/sample").drop("payload")


def _sampling_hash() -> Column:
    return sha2(concat(lit("audit:"), col("event_id").cast("string")), 256)


def _hash_bucket() -> Column:
    return conv(substring(_sampling_hash(), 1, _BUCKET_HEX_DIGITS), 16, 10).cast("int")


def _draw_stratified_sample(
    population: DataFrame, strata: Sequence[str], one_in: int
) -> DataFrame:
    """Select the lowest hashes per stratum, using bucket counts to sort only the buckets needed."""
    order = BlockedOrder(strata, [BLOCK], ["lot"])
    with_counts = order.with_summaries(
        population.withColumns({"lot": _sampling_hash(), BLOCK: _hash_bucket()}),
        passed=order.before_block(count("*")),
        stratum_size=order.in_group(count("*")),
    )
    return (
        with_counts.filter(col("passed") * one_in < col("stratum_size"))
        .withColumn("draw", col("passed") + row_number().over(order.within_block))
        .filter((col("draw") - 1) * one_in < col("stratum_size"))
        .select(*population.columns, "draw", "stratum_size")
    )


def _with_payloads(sample: DataFrame, archive: DataFrame, one_in: int) -> DataFrame:
    """Join payloads to the sample without shuffling the whole archive.

    Nearly all sampled events fall in low hash buckets, which can be filtered during the scan.
    The few remaining events come from the smallest strata.
    """
    in_low_bucket = _hash_bucket() * one_in < 2 * 16**_BUCKET_HEX_DIGITS
    high_bucket_ids = broadcast_if_small(
        sample.filter(~in_low_bucket).select("event_id", lit(True).alias("drawn"))
    )
    candidates = archive.join(high_bucket_ids, "event_id", "left").filter(
        in_low_bucket | col("drawn")
    )
    return sample.join(candidates.select("event_id", "payload"), "event_id")
