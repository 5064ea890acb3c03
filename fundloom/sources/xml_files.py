"""Read event records from XML files of any size.

Spark's XML source reads each file in one task and drops everything after a malformed event. Reading
it as text with the event's end tag as the line separator makes the file splittable, limits each
task to one event at a time, and isolates malformed events. Block gzip files (``*.bgz``) are also
splittable; their tasks hold a batch of events at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)

from fundloom import block_gzip
from fundloom.functions.markup import (
    ends_with_root_tag,
    substring_from_start_tag,
    starts_with_root_tag,
)
from fundloom.model.events import DOCUMENT_TAG, EVENT_TAG
from fundloom.operators.joins import broadcast_if_small
from fundloom.session import settings_changed
from fundloom.sources.text_files import SPLIT_KEY, scan_fragments
from fundloom.storage import NO_CHECKSUM_OPTIONS
from fundloom.workspace import scratch_path, stage

_END_TAG = f"</{EVENT_TAG}>"
# Allowing more concurrent writers than a task needs avoids sorting its rows by partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class XmlScan:
    """The result of scanning XML files.

    ``records`` has ``file_name``, ``record_no`` (1-based, in file order), the ``cut_off`` truncation
    flag and the parsed columns. ``files`` has ``file_name`` and ``whole``, which is true if the file
    has both the opening and the closing root tag. Zero-byte files have no row in ``files``.
    """

    records: DataFrame
    files: DataFrame


def scan_xml_files(
    spark: SparkSession,
    path: str | Sequence[str],
    parse: Callable[[DataFrame], DataFrame],
    file_filter: Column | None = None,
) -> XmlScan:
    """Scan the UTF-8 files at ``path`` in one pass; files that fail ``file_filter`` are not opened.

    A split's first record number depends on all preceding splits, so the scan is staged in a
    scratch table. Only the output of ``parse`` for each ``payload`` is staged; ``parse`` must
    preserve every row and pass the other columns through. Truncation is also detected only after
    staging: a ``cut_off`` record reaches ``parse`` with an appended end tag, which is stripped
    again if ``payload`` is retained.
    """
    raw_fragments = _split_on_end_tags(spark, path, file_filter)
    parsed = parse(_to_fragments(raw_fragments))
    if "loose_end" in raw_fragments.columns:
        fragments = _stage_with_boundary_records(parsed, parse)
        summary_input = fragments.filter(~col("inner_record"))
    else:
        fragments = summary_input = stage(_flatten_fragments(parsed))
    splits = stage(_describe_splits(summary_input))

    fragment_id = col("piece_id")
    skipped_count = size(
        F.filter("recordless_pieces", lambda other_id: other_id < fragment_id)
    )
    record_no = (
        col("records_before") + (fragment_id - col("first_piece") - skipped_count) + 1
    )
    is_truncated = fragment_id.eqNullSafe(col("cut_off_piece"))
    records = fragments.filter("has_record").join(
        broadcast_if_small(splits), [*SPLIT_KEY, "file_name"]
    )
    if "payload" in parsed.columns:
        raw_payload = left("payload", length("payload") - len(_END_TAG))
        records = records.withColumn(
            "payload", coalesce(when(is_truncated, raw_payload), "payload")
        )
    return XmlScan(
        records.select(
            "file_name",
            record_no.alias("record_no"),
            is_truncated.alias("cut_off"),
            *parsed.drop("piece").columns,
        ),
        splits.groupBy("file_name").agg(
            (F.max("opened") & F.max("closed")).alias("whole")
        ),
    )


def _split_on_end_tags(
    spark: SparkSession, path: str | Sequence[str], file_filter: Column | None
) -> DataFrame:
    """Split files into fragments on the event end tag. ``file_size`` is null for block gzip."""
    predicate = lit(True) if file_filter is None else file_filter
    fragments = scan_fragments(spark, path, _END_TAG).filter(predicate)
    if not any(block_gzip.SUFFIX in name for name in fragments.inputFiles()):
        return fragments
    block_start = block_gzip.BLOCK_START.decode(block_gzip.ENCODING)
    blocks = scan_fragments(
        spark, path, block_start, encoding=block_gzip.ENCODING
    ).filter(predicate)
    is_block_gzip = col("file_name").endswith(block_gzip.SUFFIX)
    decompressed = block_gzip.cut_blocks(blocks.filter(is_block_gzip), _END_TAG)
    return decompressed.unionByName(
        fragments.filter(~is_block_gzip), allowMissingColumns=True
    )


def _to_fragments(df: DataFrame) -> DataFrame:
    """Build each fragment's ``payload`` and ``piece`` metadata, with consecutive ids per split."""
    value = col("value")
    payload = concat(substring_from_start_tag(value, EVENT_TAG), lit(_END_TAG))
    metadata = struct(
        *df.drop("file_modification_time", "value").columns,
        "piece_id",
        (octet_length(value) + len(_END_TAG)).alias("piece_bytes"),
        col("payload").isNotNull().alias("has_record"),
        starts_with_root_tag(value, DOCUMENT_TAG).alias("opens"),
        ends_with_root_tag(value, DOCUMENT_TAG).alias("closes"),
    )
    numbered = df.withColumns(
        {"piece_id": monotonically_increasing_id(), "payload": payload}
    )
    return numbered.select(metadata.alias("piece"), "payload")


def _flatten_fragments(parsed: DataFrame) -> DataFrame:
    return parsed.select("*", "piece.*").drop("piece")


def _stage_with_boundary_records(
    parsed: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage the fragments, then append the records reassembled across split boundaries.

    Nearly every fragment is an ``inner_record``, lying between the partial fragments at either end
    of a block gzip split. These get their own partition so that reads of the few remaining
    fragments can prune them.
    """
    spark = parsed.sparkSession
    staging_path = scratch_path(spark)

    def append_to_staging(df: DataFrame, is_inner_record: Column) -> DataFrame:
        df = _flatten_fragments(df).withColumn("inner_record", is_inner_record)
        with settings_changed(spark, _CONCURRENT_WRITER_SETTINGS):
            writer = df.write.options(**NO_CHECKSUM_OPTIONS).partitionBy("inner_record")
            writer.parquet(staging_path, mode="append")
        return spark.read.schema(df.schema).parquet(staging_path)

    fragments = append_to_staging(parsed, col("has_record") & col("file_size").isNull())
    boundary_fragments = block_gzip.join_ends(
        fragments.filter(~col("inner_record")), _END_TAG
    )
    boundary_fragments = boundary_fragments.withColumn(
        "file_size", lit(None).cast("long")
    )
    return append_to_staging(parse(_to_fragments(boundary_fragments)), lit(False))


def _describe_splits(fragments: DataFrame) -> DataFrame:
    """Return one summary row per split, used to number records and check file completeness.

    Inner records may be omitted from the input, as their count follows from the surrounding ids.
    """
    fragment_count = F.max("piece_id") - F.min("piece_id") + 1
    splits = fragments.groupBy(*SPLIT_KEY, "file_name", "file_size").agg(
        F.min("piece_id").alias("first_piece"),
        F.max("piece_id").alias("last_piece"),
        min_by("opens", "piece_id").alias("opens"),
        max_by("closes", "piece_id").alias("closes"),
        (fragment_count - count_if(~col("has_record"))).alias("records"),
        F.sum("piece_bytes").alias("split_bytes"),
        collect_list(when(~col("has_record"), col("piece_id"))).alias(
            "recordless_pieces"
        ),
    )
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each fragment's size includes an end tag, so the total exceeds the file size only if the last
    # fragment lacks one. The last fragment of a block gzip file never has one.
    running_bytes = coalesce(F.sum("split_bytes").over(preceding), lit(0)) + col(
        "split_bytes"
    )
    # A split with only partial fragments cannot be the last: its bytes count in a boundary fragment.
    eligible_start = when(col("split_bytes").isNotNull(), col("split_start"))
    is_last = col("split_start") == F.max(eligible_start).over(
        Window.partitionBy("file_path")
    )
    lacks_end_tag = is_last & (
        col("file_size").isNull() | (running_bytes > col("file_size"))
    )
    return splits.select(
        *SPLIT_KEY,
        "file_name",
        "first_piece",
        "recordless_pieces",
        coalesce(F.sum("records").over(preceding), lit(0)).alias("records_before"),
        when(lacks_end_tag, col("last_piece")).alias("cut_off_piece"),
        ((col("split_start") == 0) & col("opens")).alias("opened"),
        (lacks_end_tag & col("closes")).alias("closed"),
    )
