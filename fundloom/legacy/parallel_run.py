"""Parallel-run jobs that reproduce the legacy output and report its incorrect values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    first,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from fundloom.functions.rules import owner_state
from fundloom.legacy.layout import HAS_SEVERAL_FUNDS, LEGACY_EXTRACT, MULTI_FUND_DEFECTS
from fundloom.legacy.misreading import apply_legacy_parsing_bugs
from fundloom.model.events import DOCUMENT_TAG
from fundloom.model.extract import EXTRACT_LAYOUT
from fundloom.model.fields import field
from fundloom.operators.flatten import build_extract_rows
from fundloom.sinks.delimited import (
    DELIMITER,
    extract_file_name,
    header_line,
    record_line,
    write_extract_files,
)
from fundloom.sources.landing import (
    filter_batch_files,
    explode_records,
    select_file_per_batch,
    with_document,
)
from fundloom.sources.tables import (
    read_archive,
    read_codes,
    read_landing_files,
    read_table,
)
from fundloom.workspace import output_folder, stage

_OWNER_COLUMNS = ("RESDNT_ST", "RESDNT_ST_DESC")


def legacy_extract_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each incorrect legacy cell in multi-fund events."""
    column_names = [defect.name for defect in MULTI_FUND_DEFECTS]
    old_fields = [defect.named(f"old_{defect.name}") for defect in MULTI_FUND_DEFECTS]
    layout = EXTRACT_LAYOUT.only(*column_names).plus(*old_fields, HAS_SEVERAL_FUNDS)
    extract_df = build_extract_rows(
        read_archive(spark, data_dir), read_codes(spark, data_dir), layout
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(f"old_{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in column_names
    ]
    return (
        extract_df.filter(HAS_SEVERAL_FUNDS.name)
        .select("event_id", "fund_pos", inline(array(*comparisons)))
        .filter(col("old_value") != col("new_value"))
    )


def legacy_identical_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the legacy extract lines for each landed batch file, with the header as line 0.

    Also writes the lines of the file selected for each batch date, so the output directory can
    be compared byte for byte with the legacy output.

    In addition to its cell-level defects, the legacy extract produced no file for a document that
    was malformed anywhere or had only one event. It also inferred a file's columns from the first
    row: owner columns missing from that row were omitted, and a later row with them failed the run.
    """
    files_df = with_document(filter_batch_files(read_landing_files(spark, data_dir)))
    valid_files_df = files_df.filter(
        (col("document.root") == DOCUMENT_TAG) & (col("document.children") > 1)
    ).select(
        "file_id",
        extract_file_name(col("batch_date")).alias("output_name"),
        "file_content",
    )
    records = apply_legacy_parsing_bugs(explode_records(valid_files_df))
    owner_count_field = field(
        "owner_columns", "RoleType", "AddressState", rule=_count_owner_columns
    )
    extract_df = build_extract_rows(
        records, read_codes(spark, data_dir), LEGACY_EXTRACT.plus(owner_count_field)
    )

    # Each window partition is bounded by one document, which already fit in a single value.
    ordered_window = Window.partitionBy("file_id").orderBy("record_no", "fund_pos")
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    width = col("width")
    completed_df = extract_df.withColumns(
        {
            "line_no": row_number().over(ordered_window).cast("bigint"),
            "width": first("owner_columns").over(file_window),
            "widest": F.max("owner_columns").over(file_window),
        }
    ).filter(col("widest") <= width)

    record = struct("line_no", _render_legacy_line(record_line, width).alias("line"))
    header = struct(
        lit(0).alias("line_no"), _render_legacy_line(header_line, width).alias("line")
    )
    with_header = when(col("line_no") == 1, array(header, record)).otherwise(
        array(record)
    )
    lines_df = stage(completed_df.select("file_id", "output_name", inline(with_header)))
    selected_files_df = select_file_per_batch(
        read_table(spark, data_dir, "landing_files")
    )
    write_extract_files(
        lines_df.join(selected_files_df, "file_id", "left_semi"),
        output_folder(spark, "legacy_identical_extract", output_dir),
        col("output_name"),
        ["line_no"],
    )
    return lines_df


def _count_owner_columns(role_types: Column, states: Column) -> Column:
    """Count the owner columns present in a legacy row."""
    state = owner_state(role_types, states)
    return size(array_compact(array(state["code"], state["text"])))


def _render_legacy_line(
    render: Callable[[Sequence[str]], Column], num_owner_cols: Column
) -> Column:
    """Render a record or header line with only the first ``num_owner_cols`` owner columns."""
    names = EXTRACT_LAYOUT.names
    start = names.index(_OWNER_COLUMNS[0])
    owner_cols = [
        when(num_owner_cols > i, render([name]))
        for i, name in enumerate(_OWNER_COLUMNS)
    ]
    trailing_names = names[start + len(_OWNER_COLUMNS) :]
    return concat_ws(
        DELIMITER, render(names[:start]), *owner_cols, render(trailing_names)
    )
