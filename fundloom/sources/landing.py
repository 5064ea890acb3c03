"""Landed XML documents, stored as rows of ``file_id``, ``file_name`` and ``file_content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sha2,
    struct,
    when,
)

from fundloom.functions.markup import (
    ends_with_root_tag,
    inspect_document,
    starts_with_root_tag,
    split_records,
)
from fundloom.functions.once import with_optimizer_barrier
from fundloom.functions.text import WHITE_SPACE, matches_fully, non_empty
from fundloom.model.events import DOCUMENT_TAG, EVENT_TAG
from fundloom.operators.joins import lookup_join

# Batch file name format: optional letters, an underscore, the batch date, then any suffix.
BATCH_NAME_PATTERN = r"\A[a-zA-Z]*_([0-9]{8})"

ACCEPTED = "accepted"
FILE_METADATA_SCHEMA = (
    "file_id bigint, file_name string, batch_date string, digest string, fault string"
)


def extract_batch_date(file_name: Column) -> Column:
    """Extract the eight-digit batch date from a file name, or null if it does not match."""
    return non_empty(regexp_extract(file_name, BATCH_NAME_PATTERN, 1))


def filter_batch_files(files: DataFrame) -> DataFrame:
    """Keep files that match the batch name pattern and add their ``batch_date``."""
    dated_files = files.withColumn("batch_date", extract_batch_date(col("file_name")))
    return dated_files.filter(col("batch_date").isNotNull())


def select_file_per_batch(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` to process and the number of ``candidates`` per ``batch_date``.

    Selects the first file by name, breaking ties by latest arrival.
    """
    sort_key = struct("file_name", bitwise_not("file_id"))
    return (
        filter_batch_files(files)
        .groupBy("batch_date")
        .agg(
            min_by("file_id", sort_key).alias("file_id"), count("*").alias("candidates")
        )
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's ``batch_date``, content ``digest`` and first validation ``fault``.

    The fault is ``stray`` (not a batch file name), ``empty``, ``foreign`` (missing the opening root
    tag) or ``cut_off`` (missing the closing root tag). The body is validated per record, not here.
    """
    batch_date = extract_batch_date(col("file_name"))
    content = coalesce("file_content", lit(""))
    fault = (
        when(batch_date.isNull(), "stray")
        .when(matches_fully(content, f"[{WHITE_SPACE}]*+"), "empty")
        .when(~starts_with_root_tag(content, DOCUMENT_TAG), "foreign")
        .when(~ends_with_root_tag(content, DOCUMENT_TAG), "cut_off")
    )
    metadata_columns = {
        "batch_date": batch_date,
        "digest": sha2(content, 256),
        "fault": fault,
    }
    return files.withColumns(metadata_columns).select(
        "file_id", "file_name", *metadata_columns
    )


def classify_files(file_metadata: DataFrame) -> DataFrame:
    """Assign each file a ``status``: its fault if any, otherwise ``resent`` or ``accepted``.

    A resent file duplicates one with a lower id and the same batch date, given in ``copy_of``.
    """
    dedup_key = ["batch_date", "digest"]
    valid_files = file_metadata.filter(col("fault").isNull())
    originals = valid_files.groupBy(*dedup_key).agg(F.min("file_id").alias("first_id"))
    copy_of = nullif("first_id", "file_id")
    status = coalesce("fault", when(copy_of.isNull(), ACCEPTED).otherwise("resent"))
    return lookup_join(file_metadata, originals, dedup_key).select(
        "file_id",
        "file_name",
        "batch_date",
        status.alias("status"),
        copy_of.alias("copy_of"),
    )


def with_document(files: DataFrame) -> DataFrame:
    """Add a ``document`` struct of the ``root`` tag and event ``children``; null if malformed."""
    document = inspect_document(col("file_content"), DOCUMENT_TAG, EVENT_TAG)
    return files.withColumn("document", with_optimizer_barrier(document))


def explode_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode ``file_content`` into one row per record, with 1-based ``record_no`` and ``payload``.

    With ``keep_empty_files``, a file without records yields one row in which both are null.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    records = explode(split_records(col("file_content"), EVENT_TAG))
    other_columns = [name for name in files.columns if name != "file_content"]
    return files.select(
        *other_columns, records.alias("record_no", "payload")
    ).withColumn("record_no", col("record_no") + 1)
