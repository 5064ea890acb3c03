"""Tests for WARC round trips, file splitting, filter pushdown, and third-party archives."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from fundloom.llm.warc_format import encode_record, records
from fundloom.llm.warc_source import WarcReader, read_warc
from fundloom.llm.web_archive import read_archive_index, archive_pages
from tests.llm.corpus import collect_row_counts, with_conflicting_columns
from tests.support.compare import get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"
# Status line and headers for the synthetic chunked HTTP responses.
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
SCAN_SCHEMA = (
    StructType()
    .add("record_type", StringType())
    .add("page_id", LongType())
    .add("payload", BinaryType())
)


def make_record(kind, block, compress=False, **extra_headers):
    return encode_record({"WARC-Type": kind, **extra_headers}, block, compress)


def scan_warc(path, *filters, schema=SCAN_SCHEMA):
    reader = WarcReader(str(path), schema, 1 << 20)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_compressed_record_is_valid_gzip():
    assert gzip.decompress(make_record("resource", b"abc", compress=True)) == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_third_party_records_are_read_or_skipped(pack):
    random_bytes = random.Random(0).randbytes(700_000)
    folded_header_record = (
        b"WARC/1.0\r\nwarc-type:x\r\nX-Note: a\r\n\tb\r\ncontent-length: 0"
        + b"\r\n" * 4
    )
    data = b"".join(
        map(
            pack,
            [
                make_record("metadata", random_bytes),
                folded_header_record,
                make_record("resource", random_bytes),
            ],
        )
    )
    actual = [
        (
            record.headers.get("x-note"),
            record.headers["warc-type"] == "resource" and record.payload(),
        )
        for record in records(io.BytesIO(data), 0, len(data))
    ]
    assert actual == [(None, False), ("a b", False), (None, random_bytes)]


@pytest.mark.parametrize(
    "data",
    [
        make_record("resource", b"x" * 99)[:-20],
        make_record("resource", b"x" * 99, compress=True)[:-5],
        gzip.compress(make_record("resource", b"x") * 2),
        b"<html>\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: -37\r\n\r\n",
    ],
    ids=[
        "cut off",
        "member cut off",
        "one member for all",
        "no archive",
        "length leads back",
    ],
)
def test_corrupt_files_raise(tmp_path, data):
    (tmp_path / "a.warc").write_bytes(data)
    with pytest.raises(ValueError, match="a.warc"):
        scan_warc(tmp_path)


def test_payload_checksum_mismatch_raises(tmp_path):
    # Flip one bit. Random bytes are stored uncompressed, so only the checksum detects the change.
    corrupted = bytearray(
        make_record("resource", random.Random(0).randbytes(50_000), compress=True)
    )
    corrupted[40_000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(corrupted)
    with pytest.raises(ValueError, match="a.warc.gz: the record at byte 0 is damaged"):
        scan_warc(tmp_path)


@pytest.mark.parametrize(
    ("message", "body"),
    [
        (
            CHUNKED_HTTP_HEADER + b"2\r\nab\r\nA;x=1\r\n\r\n0\r\n\r\ncde\r\n0\r\n\r\n",
            b"ab\r\n0\r\n\r\ncde",
        ),
        (CHUNKED_HTTP_HEADER + b"2\r\nab\r\n9\r\ncut", b"abcut"),
        (CHUNKED_HTTP_HEADER + b"<p>already joined", b"<p>already joined"),
        (
            b"HTTP/1.1 200 OK\r\n\r\n2\r\n" + CHUNKED_HTTP_HEADER,
            b"2\r\n" + CHUNKED_HTTP_HEADER,
        ),
        (b"HTTP/1.0 200 OK\n\na\r\n\r\nb", b"a\r\n\r\nb"),
        (b"HTTP/1.1 304 Not Modified\r\n", b""),
    ],
)
def test_http_payload_is_message_body(tmp_path, message, body):
    headers = {"Content-Type": "application/http; msgtype=response"}
    (tmp_path / "a.warc").write_bytes(make_record("response", message, **headers))
    assert scan_warc(tmp_path) == [("response", None, body)]


def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    # Corrupt the middle of this record so that decompressing it fails.
    corrupted = bytearray(
        make_record("metadata", random.Random(0).randbytes(50_000), compress=True)
    )
    corrupted[20_000:40_000] = bytes(20_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + make_record("resource", b"ok", compress=True)
    )
    resource_filter = datasource.EqualTo(("record_type",), "resource")
    assert scan_warc(tmp_path, resource_filter) == [("resource", None, b"ok")]
    assert scan_warc(tmp_path, schema=SCAN_SCHEMA[:1]) == [("metadata",), ("resource",)]
    with pytest.raises(Exception, match="decompressing"):
        scan_warc(tmp_path)


def test_pushed_filters_use_sql_null_semantics_for_missing_headers(tmp_path):
    data = [
        make_record("resource", b"", **{"Page-Id": page_id})
        for page_id in (9, 10, None)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(data))
    less_than_filter = datasource.LessThan(("page_id",), 10)
    for predicate, expected in (
        (less_than_filter, [9]),
        (datasource.Not(less_than_filter), [10]),
        (datasource.IsNull(("page_id",)), [None]),
        (datasource.In(("page_id",), (10, 11)), [10]),
        (datasource.StringStartsWith(("record_type",), "res"), [9, 10, None]),
    ):
        assert [row[1] for row in scan_warc(tmp_path / "a.warc", predicate)] == expected
    payload_filters = [datasource.IsNull(("payload",))]
    assert (
        WarcReader(str(tmp_path), SCAN_SCHEMA, 1).pushFilters(payload_filters)
        == payload_filters
    )


@pytest.fixture(scope="module")
def pages():
    """Return synthetic pages, including one whose content is itself a WARC archive."""
    rng = random.Random(11)
    nested_record = make_record("response", b"inner").decode()
    htmls = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        nested_record * 3,
        "\r\n\r\n" * 40,
        "long " * 200_000,
    ]
    htmls = htmls * 2 + [
        rng.choice(["hot " * 50, rng.randbytes(300).hex()]) for _ in range(200)
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    edge_case_rows = [
        (900, None, "a"),
        (901, "http://a\r\nWARC-Type: x", "b"),
        (None, "", "é" * 50),
    ]
    return [*rows, rows[3], rows[10], *edge_case_rows]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA)
    ).coalesce(2)
    archive_pages(pages_df, str(archive_dir), file_bytes=30_000, split_bytes=2_000)
    return archive_dir


def test_pages_round_trip_as_response_and_revisit_records(spark, pages, archive):
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id is not None and first_id < page_id
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert collect_row_counts(
        read_archive_index(spark, str(archive)).drop("url")
    ) == Counter(expected)
    assert not list(archive.glob("_*"))


def test_files_are_splittable_and_dataframe_is_reusable_across_queries(
    spark, pages, archive
):
    records_df = read_warc(spark, str(archive), partition_bytes=12_000)
    assert records_df.rdd.getNumPartitions() > len(list(archive.glob("*.warc.gz"))) > 2
    (escaped_row,) = records_df.filter("target_uri like 'http://a%'").collect()
    assert (escaped_row.target_uri, escaped_row.payload) == (
        "http://a%0D%0AWARC-Type: x",
        b"b",
    )
    assert escaped_row.headers["page-id"] == "901"
    assert len(
        {tuple(row) for row in records_df.select("file", "offset").collect()}
    ) == len(pages)


def test_header_filters_are_pushed_down(spark, archive):
    records_df = read_warc(
        spark, str(archive), "record_type string", "record_type = 'revisit'"
    )
    assert {record_type for (record_type,) in records_df.collect()} == {"revisit"}
    assert not re.search("Filter .*record_type", get_physical_plan(records_df))


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(Exception, match="already has archives"):
        archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(archive))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/new")
    assert read_archive_index(spark, f"{tmp_path}/new").collect() == []
