"""Landing folder jobs: file selection, record indexing, health checks and control totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    regexp_count,
    sha2,
    when,
)

from fundloom.functions.dates import parse_yyyymmdd
from fundloom.functions.text import WHITE_SPACE, matches_fully
from fundloom.model import facts
from fundloom.model.events import DOCUMENT_TAG, EVENT_TAG
from fundloom.model.fields import Field, get_source_tags
from fundloom.operators.joins import lookup_join
from fundloom.operators.parsing import parse_events
from fundloom.operators.screening import (
    CONTROL_TAGS,
    compute_control_totals,
    validate_events,
)
from fundloom.sinks.tables import write_with_quarantine
from fundloom.sources.landing import (
    extract_batch_date,
    describe_files,
    explode_records,
    classify_files,
    select_file_per_batch,
    with_document,
)
from fundloom.sources.tables import read_codes, read_landing_files, read_table
from fundloom.sources.xml_files import scan_xml_files
from fundloom.workspace import output_folder, stage


def xml_event_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index every landed record in document order and quarantine malformed records."""
    fields = [
        facts.RAW_TRX_NUM,
        facts.RAW_POLICY_NUMBER,
        facts.TRX_CODE,
        facts.ALLOCATIONS,
        facts.RESULTS,
        facts.ROLES,
    ]
    files = read_landing_files(spark, data_dir).select("file_id", "file_content")
    records = _index_records(explode_records(files), fields)
    path = f"{output_folder(spark, 'xml_event_scan', output_dir)}/records"
    stored = write_with_quarantine(records, path, ~col("well_formed"), "payload")
    return stored.drop("payload", "quarantined")


def index_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Index the records in a folder that holds one XML file, of any size, per batch date."""
    batch_date = parse_yyyymmdd(extract_batch_date(col("file_name")))
    fields = [facts.RAW_TRX_NUM, facts.ALLOCATIONS]
    scan = scan_xml_files(
        spark, folder, lambda records: _index_records(records, fields).drop("payload")
    )
    well_formed = col("well_formed") & ~col("cut_off")
    return scan.records.select(
        batch_date.alias("batch_date"),
        "record_no",
        well_formed.alias("well_formed"),
        *(when(well_formed, col(field.name)).alias(field.name) for field in fields),
    )


def _index_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``well_formed`` and the given fields, which are null for malformed records."""
    well_formed = col("well_formed")
    field_cols = [
        when(well_formed, field.column()).alias(field.name) for field in fields
    ]
    return parse_events(records, get_source_tags(fields)).select(
        *records.columns, well_formed, *field_cols
    )


def landing_file_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the landed file selected for each batch date and link duplicates to their original."""
    files = stage(
        read_table(spark, data_dir, "landing_files").select(
            "file_id",
            "file_name",
            extract_batch_date(col("file_name")).alias("batch_date"),
            sha2("file_content", 256).alias("digest"),
        )
    )
    selected = select_file_per_batch(files).withColumnRenamed("file_id", "picked_id")
    duplicates = (
        files.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("file_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return lookup_join(
        lookup_join(files, selected, ["batch_date"]), duplicates, ["digest"]
    ).select(
        "file_id",
        "file_name",
        "batch_date",
        col("file_id").eqNullSafe(col("picked_id")).alias("picked"),
        coalesce("candidates", lit(0)).alias("candidates"),
        nullif("original_id", "file_id").alias("copy_of"),
    )


def landing_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed document and compare its record count with its event tag count.

    Tags are matched case-insensitively. A mismatch means the file has events the extract misses.
    """
    content = coalesce("file_content", lit(""))
    document_error = (
        when(matches_fully(content, f"[{WHITE_SPACE}]*+"), "empty")
        .when(col("document").isNull(), "malformed")
        .when(col("document.root") != DOCUMENT_TAG, "other_root")
    )
    event_tag_count = regexp_count(content, lit(f"<(?i:{EVENT_TAG})[>/{WHITE_SPACE}]"))
    files = with_document(read_landing_files(spark, data_dir)).select(
        "file_id",
        document_error.alias("fault"),
        event_tag_count.cast("bigint").alias("event_tags"),
        "file_content",
    )
    counts_per_file = (
        parse_events(explode_records(files, keep_empty_files=True), [])
        .groupBy("file_id", "fault", "event_tags")
        .agg(
            count("record_no").alias("records"), count_if("well_formed").alias("events")
        )
    )
    record_count = col("records")
    return counts_per_file.select(
        "file_id",
        coalesce("fault", when(record_count == 0, "no_events").otherwise("ok")).alias(
            "status"
        ),
        record_count,
        (record_count - col("events")).alias("malformed_records"),
        "event_tags",
        (record_count == col("event_tags")).alias("counts_agree"),
    )


def landing_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's status and its record counts by outcome.

    Only the kept records of an ``accepted`` file are delivered; see ``classify_files`` for the
    other statuses. A file without records has zero counts.
    """
    files = classify_files(
        stage(describe_files(read_table(spark, data_dir, "landing_files")))
    )
    records = explode_records(read_landing_files(spark, data_dir))
    validated = validate_events(records, read_codes(spark, data_dir), CONTROL_TAGS)
    totals = compute_control_totals(validated, "file_id")
    count_cols = totals.drop("file_id").columns
    return (
        files.drop("batch_date").join(totals, "file_id", "left").fillna(0, count_cols)
    )
