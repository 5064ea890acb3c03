"""End-to-end tests for the nightly extract and other CLI commands, using files on disk."""

from __future__ import annotations

import json
from zlib import crc32

import pytest
from pyspark.sql import DataFrameReader

from fundloom import cli
from fundloom.plans import daily_run
from fundloom.sources.code_table import read_jdbc_code_table
from tests.support.by_hand import parse_records
from tests.support.compare import assert_rows_equal
from tests.support.event_xml import document, event, fund
from tests.support.extract_by_hand import build_extract_rows, render_extract_file

FIRST = document(
    event(TrxNum="9", funds=[fund("2"), fund("1", name="A | B")]),
    event(PlanCode="A & B"),
    event(TrxTypeID=("LOAN", "Loan")),
    event(TrxNum="3", IssueAge=None),
    event(TrxNum="2980"),
)
SECOND = document(event(TrxNum="4"))


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)


@pytest.fixture
def extract(odd, tmp_path):
    """Provide a function that runs the extract command and returns its output directory."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = {
        "A_20240102.xml": FIRST,
        "B_2024010209.txt": SECOND,
        "A_20240103.xml": document(),
    }
    for name, content in {**files, "A_20240104.xml": "Export failed."}.items():
        (landing_dir / name).write_text(content)

    def run_extract(
        batch_date, *options, codes=f"--code-table={odd.folder}/fin_trans_val.parquet"
    ):
        (tmp_path / "params").write_text(
            json.dumps({"batch_date": batch_date, "src_sys": "ANU"})
        )
        path_args = [
            f"--{name}={tmp_path / name}" for name in ("params", "landing", "output")
        ]
        cli.main(["extract", *path_args, codes, *options])
        return tmp_path / "output"

    return run_extract


def build_expected_file(*documents, codes=("PP",)):
    return render_extract_file(
        row
        for text in documents
        for _, _, row in build_extract_rows(parse_records(text), codes)
    )


def test_extracts_first_matching_file_and_writes_controls(spark, extract):
    output = extract(20240102)
    assert (output / "TRX_EXTMD_20240102.txt").read_bytes() == build_expected_file(
        FIRST
    )
    totals_df = spark.read.parquet(f"{output}/controls/*/totals")
    assert_rows_equal(totals_df, [("A_20240102.xml", 5, 1, 0, 1, 0, 1, 2, 3, 200, 300)])
    rejects_df = spark.read.parquet(f"{output}/controls/*/rejects").select(
        "record_no", "faults"
    )
    assert_rows_equal(
        rejects_df, [(2, [("payload", "malformed")]), (4, [("IssueAge", "missing")])]
    )
    files_df = spark.read.parquet(f"{output}/controls/*/files").drop("batch_date")
    assert_rows_equal(
        files_df, [("A_20240102.xml", "done"), ("B_2024010209.txt", "passed_over")]
    )


@pytest.mark.parametrize(("batch_date", "events"), [("20240102", 2), ("20240103", 0)])
def test_manifest_matches_output_file(spark, extract, batch_date, events):
    output = extract(batch_date)
    name = f"TRX_EXTMD_{batch_date}.txt"
    content = (output / name).read_bytes()
    _header, *records = content.splitlines()
    expected = name, events, len(records), len(content), sum(map(crc32, records))
    assert_rows_equal(spark.read.parquet(f"{output}/controls/*/manifest"), [expected])


def test_corrections_apply_to_all_fund_rows_of_transaction(spark, extract, tmp_path):
    corrections = [
        (1, "9", "PLAN_CODE", "OLD"),
        (2, "9", "PLAN_CODE", "A|B"),
        (3, "9", "ST", None),
        (4, "9", "NET_AMT", "1.00"),
        (5, "2980", "ISS_AGE", "50"),
        (6, "3", "ISS_AGE", "50"),
    ]
    schema = (
        "override_id bigint, trx_num string, target_column string, new_value string"
    )
    spark.createDataFrame(corrections, schema).write.parquet(f"{tmp_path}/corrections")
    output = extract("20240102", f"--corrections={tmp_path}/corrections")
    overrides = {"9": {"PLAN_CODE": "A|B", "ST": ""}, "2980": {"ISS_AGE": "50"}}
    rows = [
        row | overrides[event.trx]
        for event, _, row in build_extract_rows(parse_records(FIRST), ["PP"])
    ]
    assert (output / "TRX_EXTMD_20240102.txt").read_bytes() == render_extract_file(rows)


def test_extracts_all_matching_files_across_multiple_splits(extract, settings):
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    output = extract("20240102", "--all-files", "--output-name=all_{batch_date}.txt")
    assert (output / "all_20240102.txt").read_bytes() == build_expected_file(
        FIRST, SECOND
    )


def test_empty_batch_writes_header_only_and_rejects_rerun(extract):
    assert (
        extract("20240103") / "TRX_EXTMD_20240103.txt"
    ).read_bytes() == build_expected_file()
    with pytest.raises(FileExistsError, match="already been delivered"):
        extract("20240103")


@pytest.mark.parametrize(
    ("batch_date", "error", "message"),
    [
        ("20240104", ValueError, "not an extract document"),
        ("20240105", FileNotFoundError, "no file"),
        ("2024-01-02", ValueError, "yyyyMMdd"),
        (None, ValueError, "JSON object"),
    ],
)
def test_invalid_or_missing_input_raises_error(
    extract, tmp_path, batch_date, error, message
):
    with pytest.raises(error, match=message):
        extract(batch_date)
    assert not list(tmp_path.glob("output/*.txt"))


# These documents are deliberately invalid.
@pytest.mark.parametrize(
    "broken",
    [FIRST.rpartition("</")[0], FIRST[:-900], FIRST.replace("Extract", "Archive")],
    ids=["cut between events", "cut inside an event", "another root"],
)
def test_invalid_document_is_rejected_until_redelivered(
    spark, extract, tmp_path, broken
):
    landing_file = tmp_path / "landing/_20240108 [1].xml"
    landing_file.write_text(broken)
    with pytest.raises(ValueError, match="cut off or not an extract document"):
        extract("20240108")
    assert not list(tmp_path.glob("output/*.*"))
    landing_file.write_text(FIRST)
    assert (
        extract("20240108") / "TRX_EXTMD_20240108.txt"
    ).read_bytes() == build_expected_file(FIRST)
    runs_df = spark.read.parquet(f"{tmp_path}/output/controls/*/runs").select(
        "status", "broken"
    )
    assert_rows_equal(runs_df, [("bad_file", [landing_file.name]), ("done", [])])


def test_failed_write_produces_no_manifest(extract, tmp_path, monkeypatch):
    monkeypatch.setattr(daily_run, "write_extract_files", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        extract("20240102")
    assert {path.name for path in tmp_path.glob("output/controls/*/*")} == {
        "totals",
        "rejects",
    }


def test_reloads_multipart_extract_without_standing_overrides(spark, extract, tmp_path):
    output = extract("20240102", "--in-parts", "--no-standing-overrides")
    assert [path.name for path in output.glob("TRX*")] == [
        "TRX_EXTMD_20240102.txt.manifest.json"
    ]
    cli.main(["reload", str(output), f"--output={tmp_path}/table"])
    reloaded_df = spark.read.parquet(f"{tmp_path}/table").select(
        "line_no", "TRANS_SEQ_NUM", "ISS_AGE"
    )
    assert_rows_equal(reloaded_df, [(1, "9", "47"), (2, "9", "47"), (3, "2980", "47")])


def test_reads_code_table_over_jdbc(spark, extract, tmp_path, monkeypatch):
    jdbc_calls = []

    def fake_jdbc(_reader, url, table, properties):
        jdbc_calls.append((url, table, properties))
        return spark.createDataFrame(
            [("LOAN", "ANU"), ("PP", "LIF")], ["FIN_TRANS_CD", "SRC_SYS"]
        )

    # Dummy connection details; no database is contacted.
    connection = {"url": "jdbc:example:codes", "schema": "ods", "user": "nobody"}
    (tmp_path / "connection").write_text(json.dumps(connection))
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    output = extract("20240102", codes=f"--code-database={tmp_path / 'connection'}")
    assert jdbc_calls == [
        ("jdbc:example:codes", "ods.FIN_TRANS_VAL", {"user": "nobody"})
    ]
    assert (output / "TRX_EXTMD_20240102.txt").read_bytes() == build_expected_file(
        FIRST, codes=["LOAN"]
    )


def test_rejects_sql_injection_in_schema_name(spark):
    with pytest.raises(ValueError, match="schema name"):
        read_jdbc_code_table(spark, "jdbc:example:codes", "ods; DROP TABLE x")


def test_jobs_are_listed_and_run_by_name(spark, odd, tmp_path, capsys):
    cli.main(["list"])
    assert "manager_lookup_load" in capsys.readouterr().out
    cli.main(["run", "manager_lookup_load", odd.folder, f"--output={tmp_path}"])
    manager_rows = spark.read.parquet(f"{tmp_path}/managers").collect()
    assert manager_rows
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), manager_rows)
