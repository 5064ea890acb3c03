"""Test landing zone jobs against row-by-row reference implementations."""

from __future__ import annotations

import re

from fundloom.plans import landing
from tests.support.by_hand import WHITESPACE, group_by
from tests.support.compare import assert_rows_equal


def test_scan_indexes_records_and_quarantines_malformed_xml(
    spark, run, tables, tmp_path
):
    expected, expected_quarantine = [], []
    for file in tables.files:
        for e in file.records:
            counts = len(e.funds), len(e.results), len(e.items("roles"))
            values = (
                (e.trx, e.policy, e.trx_code, *counts) if e.well_formed else [None] * 6
            )
            expected.append((file.file_id, e.record_no, e.well_formed, *values))
            if not e.well_formed:
                expected_quarantine.append((file.file_id, e.record_no, e.payload))
    assert_rows_equal(run(landing.xml_event_scan, tmp_path), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/records/quarantined=true")
    assert_rows_equal(
        quarantine_df.select("file_id", "record_no", "payload"), expected_quarantine
    )


def test_one_file_is_selected_per_batch_date(run, tables):
    by_date = group_by(tables.files, lambda file: file.batch_date)
    by_content = group_by(tables.files, lambda file: file.file_content)

    def build_expected_row(file):
        original = by_content[file.file_content][0]
        return (
            file.file_id,
            file.file_name,
            file.batch_date,
            tables.picked(file.batch_date) is file,
            len(by_date[file.batch_date]) if file.batch_date else 0,
            None if original is file or file.file_content is None else original.file_id,
        )

    assert_rows_equal(
        run(landing.landing_file_pick), map(build_expected_row, tables.files)
    )


def test_file_health_validates_documents_and_reconciles_counts(run, tables):
    def build_expected_row(file):
        content = file.file_content or ""
        if file.root is None:
            status = "malformed" if content.strip(WHITESPACE) else "empty"
        elif file.root.tag != "CommissionExtract":
            status = "other_root"
        else:
            status = "ok" if file.records else "no_events"
        tag_count = len(
            re.findall(
                f"<commissionableevent[>/{WHITESPACE}]", content, re.I | re.ASCII
            )
        )
        malformed_count = sum(not record.well_formed for record in file.records)
        return (
            file.file_id,
            status,
            len(file.records),
            malformed_count,
            tag_count,
            tag_count == len(file.records),
        )

    assert_rows_equal(
        run(landing.landing_file_health), map(build_expected_row, tables.files)
    )
