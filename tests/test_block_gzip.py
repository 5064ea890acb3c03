"""Test that block gzip (BGZF) files yield the same records as plain files for any split size."""

from __future__ import annotations

import gzip
import re
import struct
import zlib

import pytest
from pyspark.sql.functions import col, spark_partition_id
from fundloom.sources.xml_files import scan_xml_files
from tests.support.by_hand import END_TAG, find_framing_error, parse_records
from tests.support.compare import assert_rows_equal
from tests.support.event_xml import document, event


def block(data):
    body = zlib.compress(data)[2:-4] + struct.pack("<II", zlib.crc32(data), len(data))
    return (
        struct.pack(
            "<4BI2BH2s2H", 31, 139, 8, 4, 0, 0, 255, 6, b"BC", 2, len(body) + 17
        )
        + body
    )


def compress_in_blocks(text, block_bytes):
    data = text.encode()
    return b"".join(
        block(data[i : i + block_bytes]) for i in range(0, len(data), block_bytes)
    ) + block(b"")


@pytest.mark.parametrize(
    "block_bytes, split_bytes", [(7, 1_999), (1_001, 4_999), (65_280, 2**27)]
)
def test_scan_handles_arbitrary_block_and_split_boundaries(
    spark, settings, tmp_path, block_bytes, split_bytes
):
    # The malformed documents are synthetic test data.
    contents = {
        "many.xml.bgz": document(
            *(event(TrxNum=str(n), PlanCode="é€" * n) for n in range(12))
        ),
        "ends at a tag.xml.bgz": event() * 2,
        "ends before a tag.xml.bgz": (event() * 2).removesuffix(END_TAG),
        "stray tags.xml.bgz": "\ufeff" + document(*[event(), END_TAG, END_TAG] * 2),
        "closed and empty.xml.bgz": "<CommissionExtract/>\n",
        "nothing.xml.bgz": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(compress_in_blocks(content, block_bytes))
    contents["plain.xml"] = document(event(), event())
    (tmp_path / "plain.xml").write_bytes(contents["plain.xml"].encode())

    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    expected = [
        (name, record.record_no, not record.payload.endswith(END_TAG), record.payload)
        for name, content in contents.items()
        for record in parse_records(content)
    ]
    scan = scan_xml_files(spark, str(tmp_path), lambda df: df)
    assert_rows_equal(scan.records, expected)
    assert_rows_equal(
        scan.files,
        [(name, not find_framing_error(text)) for name, text in contents.items()],
    )


def test_single_file_is_split_across_partitions(spark, settings, tmp_path):
    (tmp_path / "a.xml.bgz").write_bytes(
        compress_in_blocks(document(*[event()] * 600), 65_280)
    )
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    partition_id = spark_partition_id()
    scan = scan_xml_files(
        spark, str(tmp_path), lambda df: df.withColumn("task", partition_id)
    )
    partition_counts = dict(scan.records.groupBy("task").count().collect()).values()
    assert sum(partition_counts) == 600 and max(partition_counts) < 200


def test_scan_decompresses_once_and_prunes_inner_records_when_counting(
    spark, written, tmp_path
):
    (tmp_path / "a.xml.bgz").write_bytes(
        compress_in_blocks(document(*[event()] * 50), 65_280)
    )
    scan = scan_xml_files(spark, str(tmp_path), lambda df: df)
    assert_rows_equal(
        scan.records.select("record_no"), [(number,) for number in range(1, 51)]
    )
    first_plan, *later_plans = (plan for _, plan in written)
    assert first_plan.count("MapInArrow") == 1
    for plan in later_plans:
        assert "FileScan text" not in plan
        assert re.search(r"PartitionFilters: \[[^]]*NOT inner_record", plan)


def test_scan_is_empty_when_filter_matches_no_files(spark, tmp_path):
    (tmp_path / "a.xml.bgz").write_bytes(compress_in_blocks(document(event()), 500))
    scan = scan_xml_files(spark, str(tmp_path), lambda df: df, col("file_name") == "b")
    assert scan.records.isEmpty() and scan.files.isEmpty()


def test_truncated_block_raises_error(spark, tmp_path):
    # The file is deliberately truncated for this test.
    (tmp_path / "a.xml.bgz").write_bytes(
        compress_in_blocks(document(event()), 500)[:-40]
    )
    with pytest.raises(Exception, match="EOFError"):
        scan_xml_files(spark, str(tmp_path), lambda df: df)
