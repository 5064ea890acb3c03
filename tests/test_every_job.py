"""Test that every job handles empty input and has scalable physical plans."""

from __future__ import annotations

import re

import pytest

from fundloom.cli import find_jobs
from fundloom.operators.flatten import build_extract_rows
from fundloom.sources.tables import read_codes, read_table
from tests.support.compare import get_physical_plan
from tests.support.odd_tables import write_tables

# These jobs validate whole documents, or filter events by code, before fully parsing the events.
JOBS_PARSING_TWICE = {
    "landing_file_health",
    "legacy_identical_extract",
    "newly_listed_code_backfill",
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), fin_trans_val=[])


@pytest.mark.parametrize("name", find_jobs())
def test_job_handles_empty_input_and_has_scalable_plans(
    spark, empty_tables, written, name
):
    conf_before = spark.conf.getAll
    result_df = find_jobs()[name](spark, empty_tables)
    for _, plan in [*written, (result_df, get_physical_plan(result_df))]:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
        assert plan.count("from_xml(") <= (2 if name in JOBS_PARSING_TWICE else 1)
    assert result_df.collect() == []
    assert spark.conf.getAll == conf_before


def test_extract_avoids_shuffle_and_pushes_down_filters(spark, odd):
    archive_df = read_table(spark, odd.folder, "commission_events")
    extract_df = build_extract_rows(archive_df, read_codes(spark, odd.folder)).drop(
        "received_at"
    )
    plan = get_physical_plan(extract_df.filter("batch_date = DATE '2024-01-01'"))
    assert not re.search(r"\bExchange", plan)
    assert "EqualTo(batch_date,2024-01-01)" in plan
    assert "received_at" not in plan


@pytest.mark.parametrize("name", ["nested_event_table"])
def test_large_archive_is_parsed_before_shuffle(spark, odd, settings, written, name):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    find_jobs()[name](spark, odd.folder)
    parsing_plans = [plan for _, plan in written if "from_xml(" in plan]
    assert parsing_plans
    for plan in parsing_plans:
        downstream, _, upstream = plan.partition("from_xml(")
        assert re.search(r"\bExchange", downstream)
        assert not re.search(r"\bExchange", upstream.partition("FileScan")[0])
