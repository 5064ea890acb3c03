"""Test reading files across input splits and writing named files from multiple tasks."""

from __future__ import annotations

import gzip
import json
import os
from datetime import date
from pathlib import Path

import pytest

from fundloom.plans.landing import index_extract_files
from fundloom.sources.managers import reconcile_deliveries, parse_manager_lines
from fundloom.sources.prices import get_series_prices, get_valid_price_ids
from fundloom.sources.text_files import read_lines, read_price_id_file, scan_fragments
from fundloom.sources.xml_files import scan_xml_files
from tests.support.by_hand import END_TAG, find_framing_error, parse_records
from tests.support.compare import assert_rows_equal
from tests.support.event_xml import document, event
from tests.support.extract_by_hand import files_in
from tests.support.odd_tables import make_price_line


@pytest.mark.parametrize("split_bytes", [9_973, 2**27])
def test_record_order_is_preserved_across_splits(
    spark, odd, settings, tmp_path, split_bytes
):
    contents = {
        f"{file.file_id} a+é.xml": file.file_content or "" for file in odd.files
    }
    contents["ends at a tag.xml"] = event() * 9
    contents["ends before a tag.xml"] = (event() * 9).removesuffix(END_TAG)
    contents["stray tags.xml"] = "\ufeff" + document(*[event(), END_TAG, END_TAG] * 9)
    contents["closed and empty.xml"] = "<CommissionExtract/>\n"
    contents["an event too many.xml"] = document(event()) + END_TAG
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    contents["packed.xml.gz"] = document(event(), event())
    (tmp_path / "packed.xml.gz").write_bytes(
        gzip.compress(contents["packed.xml.gz"].encode())
    )

    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    expected = [
        (name, record.record_no, record.payload)
        for name, content in contents.items()
        for record in parse_records(content)
    ]
    scan = scan_xml_files(spark, str(tmp_path), lambda records_df: records_df)
    assert_rows_equal(scan.records.drop("cut_off"), expected)
    expected_files = [
        (name, not find_framing_error(content))
        for name, content in contents.items()
        if content
    ]
    assert_rows_equal(scan.files, expected_files)


def test_files_are_indexed_without_copying_xml_payloads(spark, tmp_path, written):
    (tmp_path / "A_20240102.xml").write_text(
        document(event(TrxNum="7"), event(PlanCode="&"))
    )
    (tmp_path / "A_20240103.xml").write_text(event() + event().removesuffix(END_TAG))
    expected = [
        (date(2024, 1, 2), 1, True, "7", 1),
        (date(2024, 1, 2), 2, False, None, None),
        (date(2024, 1, 3), 1, True, "1", 1),
        (date(2024, 1, 3), 2, False, None, None),
    ]
    assert_rows_equal(index_extract_files(spark, str(tmp_path)), expected)
    assert not any("TrxNum>" in str(df.collect()) for df, _ in written)


def test_line_ids_are_ordered_by_file_mtime_and_position(spark, settings, tmp_path):
    entries = [f'c{i},"Doe, Sam",{i}' for i in range(500)]
    files = {
        "prices b.txt": [make_price_line("20240102", 10**9)],
        "prices a.txt": [make_price_line("20240102", 2 * 10**9)],
        "Desk.csv": ["OPNCd,PrsnNm,PrtfMgrIdCd", *entries, "1/8/2024,Desk.csv,501"],
    }
    for day_offset, (name, lines) in enumerate(files.items()):
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
        os.utime(tmp_path / name, (0, day_offset * 86_400 + 60))
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    assert scan_fragments(spark, str(tmp_path)).rdd.getNumPartitions() > 5

    lines = read_lines(spark, str(tmp_path))
    assert [row.line for row in lines.orderBy("line_id").collect()] == sum(
        files.values(), []
    )
    assert_rows_equal(get_series_prices(lines).select("unit_value"), [(2,)])
    balanced_df = reconcile_deliveries(parse_manager_lines(lines)).filter(
        "status = 'balanced'"
    )
    assert_rows_equal(
        balanced_df.select("delivered_on", "entries"), [(date(1970, 1, 3), 500)]
    )


def test_price_ids_preserve_leading_zeros(spark, tmp_path):
    header = "unit_vlu_sa1_cde,unit_vlu_sa2_cde,unit_vlu_perf_dte,unit_vlu_id"
    (tmp_path / "ids.csv").write_text(
        f"{header}\nABC001,0007,2024-01-31,15\nABC001,,x,16\n"
    )
    price_ids_df = get_valid_price_ids(read_price_id_file(spark, str(tmp_path)))
    assert_rows_equal(price_ids_df, [("ABC001", "0007", date(2024, 1, 31), 15)])


def parts_of(path):
    manifest = json.loads(path.with_name(f"{path.name}.manifest.json").read_text())
    parts = [(path.parent / part["path"]).read_bytes() for part in manifest["parts"]]
    assert list(map(len, parts)) == [part["bytes"] for part in manifest["parts"]]
    return parts


def test_small_files_are_coalesced(spark, settings, tmp_path):
    for i in range(200):
        (tmp_path / f"{i}.txt").write_text("line\n")
    settings({"spark.sql.files.minPartitionNum": "1"})
    lines_df = read_lines(spark, str(tmp_path))
    assert_rows_equal(lines_df.select("line_no", "line"), [(1, "line")] * 200)
    assert len(lines_df.inputFiles()) == 2
