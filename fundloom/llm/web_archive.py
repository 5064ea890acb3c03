"""Archive web pages as WARC files with payload deduplication."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from fundloom.llm.frames import scratch_tables, materialize
from fundloom.llm.warc_source import read_warc, write_warc
from fundloom.operators.joins import broadcast_if_small, lookup_join

# The WARC 1.1 profile URI for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``), passing options to ``write_warc``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id becomes a response record and the rest become revisit records that refer to it. A null
    ``html`` is written as an empty payload. The header for a null URL or id is omitted, and a page
    without an id is always a response. Duplicate rows each get a record with the same type and id.
    Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", sha2("payload", 256))
    originals_df = (
        payloads_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .filter(col("first") < col("last"))
        .drop("last")
    )
    is_revisit = col("first") < col("page_id")
    http_header = format_string(_HTTP_HEAD, length("payload")).cast("binary")
    fetched_at_utc = (fetched_at or datetime.now()).astimezone(timezone.utc)
    with scratch_tables(pages.sparkSession) as materialize_temp:
        records_df = lookup_join(
            payloads_df, broadcast_if_small(materialize_temp(originals_df)), ["digest"]
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id(col("page_id")).alias("record_id"),
            lit(f"{fetched_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            col("url").alias("target_uri"),
            concat(lit("sha256:"), "digest").alias("payload_digest"),
            when(is_revisit, _record_id(col("first"))).alias("refers_to"),
            when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
            lit("application/http; msgtype=response").alias("content_type"),
            "page_id",
            when(is_revisit, http_header)
            .otherwise(concat(http_header, "payload"))
            .alias("block"),
        )
        write_warc(records_df, folder, **options)


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build a per-record index using only the files written by ``archive_pages``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-256), ``record_type``,
    ``refers_to`` (for a revisit, the page id of the original response) and ``url``. Size and digest
    are computed from the stored payload. A revisit takes them from the original response; they are
    null if that response is missing.
    """
    base_schema = "page_id long, target_uri string, record_type string"
    raw_responses_df = read_warc(
        spark,
        folder,
        f"{base_schema}, record_id string, payload binary",
        "record_type = 'response'",
    )
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    responses_df = materialize(
        raw_responses_df.withColumns(payload_stats).drop("payload")
    )
    originals_df = responses_df.select(
        "record_id", col("page_id").alias("original"), *payload_stats
    )
    revisits_df = read_warc(
        spark, folder, f"{base_schema}, refers_to string", "record_type = 'revisit'"
    )
    resolved_df = lookup_join(
        revisits_df.withColumnRenamed("refers_to", "record_id"),
        originals_df.distinct(),
        ["record_id"],
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        *payload_stats,
        "record_type",
        col("original").alias("refers_to"),
        col("target_uri").alias("url"),
    )


def _record_id(page_id: Column) -> Column:
    """Derive a name-based UUID from the page id and digest, so a revisit can refer to its response."""
    md5_hex = md5(concat_ws(" ", page_id.cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
