"""Nightly job that converts XML files in a landing directory into the daily delimited extract."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from fundloom.model.extract import EXTRACT_LAYOUT, Layout
from fundloom.operators.flatten import get_fund_row_tags
from fundloom.operators.joins import broadcast_if_small
from fundloom.operators.overrides import correct_events
from fundloom.operators.screening import (
    CONTROL_TAGS,
    REJECTED_OUTCOMES,
    compute_control_totals,
    get_rejected_events,
    validate_events,
)
from fundloom.sinks.delimited import FILE_NAME, header_line, write_extract_files
from fundloom.sinks.named_files import is_written
from fundloom.sinks.records import manifest_totals, render_records
from fundloom.sinks.tables import write_table
from fundloom.sources.parameters import BATCH_DATE, RunParameters
from fundloom.sources.text_files import ensure_readable_path
from fundloom.sources.xml_files import XmlScan, scan_xml_files
from fundloom.storage import Storage
from fundloom.workspace import create_local_dataframe, stage

_RECORD_KEY = ["file_name", "record_no"]


@dataclass(frozen=True)
class ExtractSettings:
    """Configuration shared by all nightly runs.

    ``name_pattern`` is a regex matched against the start of each input file name. In both it and
    ``output_name``, ``{batch_date}`` is replaced with the run's date. Unless ``all_files`` is set,
    a run reads only the first match by name. With ``deliver_empty``, a date with no kept events
    produces a header-only file. ``in_parts`` forces ordered part files and a manifest on any
    storage backend.
    """

    landing_dir: str
    output_dir: str
    name_pattern: str = "[a-zA-Z]*_{batch_date}"
    all_files: bool = False
    output_name: str = FILE_NAME
    layout: Layout = EXTRACT_LAYOUT
    deliver_empty: bool = True
    in_parts: bool = False


@dataclass(frozen=True)
class ControlTables:
    """Persisted control tables: run outcomes, landed file statuses and per-file totals."""

    runs: DataFrame
    files: DataFrame
    totals: DataFrame


@dataclass
class _Run:
    """State of a single run. ``status`` is None while the run is in progress."""

    batch_date: str
    src_sys: str
    output_name: str
    picked: list[str]
    passed_over: list[str]
    broken: list[str] = field(default_factory=list)
    status: str | None = None


def run_extract(
    spark: SparkSession,
    settings: ExtractSettings,
    parameters: RunParameters,
    code_table: DataFrame,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Call ``run_extracts`` for one run and return its control totals. Raise if it is rejected."""
    controls = run_extracts(spark, settings, [parameters], code_table, corrections)
    run = controls.runs.first()
    if run.status == "already_delivered":
        raise FileExistsError(f"{run.output_name} has already been delivered")
    if run.status == "no_file":
        raise FileNotFoundError(
            f"no file in {settings.landing_dir} is of {run.batch_date}"
        )
    if run.status == "bad_file":
        raise ValueError(
            f"{', '.join(run.broken)} is cut off or not an extract document"
        )
    return controls.totals


def run_extracts(
    spark: SparkSession,
    settings: ExtractSettings,
    requests: Sequence[RunParameters],
    code_table: DataFrame,
    corrections: DataFrame | None = None,
) -> ControlTables:
    """Write the extract files for multiple batch dates in a single scan.

    Each run ends as ``already_delivered``, ``no_file``, ``bad_file`` (a selected file lacks the
    opening or closing root tag), ``no_rows`` or ``done``. A rejected run does not block the others,
    records only its outcome, and can be retried once its file is resent. A malformed event does
    not affect other events.

    ``totals`` and ``rejects`` are written to a new directory under ``controls`` before the extract
    files, and ``manifest``, ``files`` and ``runs`` after them. Manual ``corrections`` apply to the
    extract files but not to the totals, which reflect the source data.
    """
    landed = Storage(spark, settings.landing_dir).files_in(settings.landing_dir)
    runs = [_plan_run(spark, settings, request, landed) for request in requests]
    if len({run.output_name for run in runs}) < len(runs):
        raise ValueError("two runs would write the same file")
    scan = _scan_and_validate(
        spark, settings, [run for run in runs if not run.status], code_table
    )
    complete_files = _values(scan.files.filter("whole"), "file_name")
    for run in (run for run in runs if not run.status):
        run.broken = sorted(set(run.picked) - complete_files)
        run.status = "bad_file" if run.broken else None
    active_runs = [run for run in runs if not run.status]

    first_date = min((run.batch_date for run in runs), default="none")
    controls_dir = f"{settings.output_dir}/controls/{first_date}-{uuid4().hex}"
    events = scan.records.filter(
        col("output_name").isin([run.output_name for run in active_runs])
    )
    totals = write_table(
        compute_control_totals(events, "file_name"), f"{controls_dir}/totals"
    )
    write_table(get_rejected_events(events, *_RECORD_KEY), f"{controls_dir}/rejects")

    valid_events = events.filter(col("outcome") == "kept")
    layout = settings.layout
    if corrections is not None:
        valid_events, layout = correct_events(valid_events, corrections, layout)
    records = stage(render_records(valid_events, ["output_name", *_RECORD_KEY], layout))
    non_empty_outputs = _values(records, "output_name")
    for run in active_runs:
        run.status = "done" if run.output_name in non_empty_outputs else "no_rows"
    output_names = [
        run.output_name
        for run in active_runs
        if run.status == "done" or settings.deliver_empty
    ]
    write_table(
        _write_extract_files(records, output_names, layout, settings),
        f"{controls_dir}/manifest",
    )

    files = write_table(
        _build_file_outcomes(spark, settings, runs, landed), f"{controls_dir}/files"
    )
    schema = "batch_date string, src_sys string, status string, output_name string"
    outcomes = [
        (r.batch_date, r.src_sys, r.status, r.output_name, r.broken) for r in runs
    ]
    outcomes = create_local_dataframe(
        spark, outcomes, f"{schema}, broken array<string>"
    )
    return ControlTables(write_table(outcomes, f"{controls_dir}/runs"), files, totals)


def _plan_run(
    spark: SparkSession,
    settings: ExtractSettings,
    request: RunParameters,
    landed: list[str],
) -> _Run:
    file_names = _find_matching_files(settings, request.batch_date, landed)
    limit = len(file_names) if settings.all_files else 1
    output_name = settings.output_name.replace("{batch_date}", request.batch_date)
    run = _Run(
        request.batch_date,
        request.src_sys,
        output_name,
        file_names[:limit],
        file_names[limit:],
    )
    if is_written(
        Storage(spark, settings.output_dir), f"{settings.output_dir}/{output_name}"
    ):
        run.status = "already_delivered"
    elif not file_names:
        run.status = "no_file"
    return run


def _find_matching_files(
    settings: ExtractSettings, batch_date: str, landed: list[str]
) -> list[str]:
    pattern = re.compile(settings.name_pattern.replace("{batch_date}", batch_date))
    return list(filter(pattern.match, landed))


def _scan_and_validate(
    spark: SparkSession,
    settings: ExtractSettings,
    runs: list[_Run],
    code_table: DataFrame,
) -> XmlScan:
    """Scan the selected files and validate their events. Only rejected events retain their XML."""
    selected_files = [
        (name, run.src_sys, run.output_name) for run in runs for name in run.picked
    ]
    run_lookup = create_local_dataframe(
        spark, selected_files, "picked string, src_sys string, output_name string"
    )
    codes = stage(
        code_table.filter(col("src_sys").isin([run.src_sys for run in runs])).select(
            col("src_sys").alias("src_sys"), col("fin_trans_cd").alias("trx_code")
        )
    )

    def validate(df: DataFrame) -> DataFrame:
        df = df.join(
            broadcast_if_small(run_lookup), col("piece.file_name") == col("picked")
        )
        tags = [*CONTROL_TAGS, *get_fund_row_tags(settings.layout.fields)]
        rejected_payload = when(col("outcome").isin(*REJECTED_OUTCOMES), col("payload"))
        return validate_events(df, codes, tags).withColumn("payload", rejected_payload)

    paths = [
        ensure_readable_path(spark, settings.landing_dir, name)
        for name, *_ in selected_files
    ]
    return scan_xml_files(spark, paths, validate)


def _write_extract_files(
    records: DataFrame,
    output_names: list[str],
    layout: Layout,
    settings: ExtractSettings,
) -> DataFrame:
    """Write the given extract files and return their manifest."""
    files = create_local_dataframe(
        records.sparkSession, [(name,) for name in output_names], "output_name string"
    )
    lines = records.unionByName(files, allowMissingColumns=True)
    write_extract_files(
        lines.withColumn("line", coalesce("line", header_line(layout.names))),
        settings.output_dir,
        col("output_name"),
        [*_RECORD_KEY, "fund_pos"],
        settings.in_parts,
    )
    return lines.groupBy(col("output_name").alias("file_name")).agg(
        *manifest_totals(layout)
    )


def _build_file_outcomes(
    spark: SparkSession, settings: ExtractSettings, runs: list[_Run], landed: list[str]
) -> DataFrame:
    """Return the status of each file that matches a run's batch date or matches no date at all.

    Selected files inherit the status of their run.
    """
    unmatched_files = set(landed) - set(
        _find_matching_files(settings, BATCH_DATE, landed)
    )
    rows = [(name, None, "stray") for name in sorted(unmatched_files)]
    for run in runs:
        rows += [(name, run.batch_date, run.status) for name in run.picked]
        rows += [(name, run.batch_date, "passed_over") for name in run.passed_over]
    return create_local_dataframe(
        spark, rows, "file_name string, batch_date string, status string"
    )


def _values(df: DataFrame, name_col: str) -> set[str]:
    """Collect the distinct values of a file name column.

    Safe to collect: there is at most one value per selected file, and the driver already holds
    the directory listing.
    """
    return {name for (name,) in df.select(name_col).distinct().collect()}
