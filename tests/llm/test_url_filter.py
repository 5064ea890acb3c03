"""Tests for URL classification by rule and blocklist, including an undersized Bloom filter."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, format_string, lit

from fundloom.llm.url_filter import UrlRule, canonical_url, classify_urls
from tests.llm.corpus import collect_row_counts, with_conflicting_columns
from tests.support.compare import get_physical_plan

# All URLs in this file are synthetic.
RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"))


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_url_variants_normalize_to_same_canonical_url(spark):
    expected = {
        "https://WWW.Example.com:443/A/?utm_source=x&b=2&a=1#top": "example.com/A?a=1&b=2",
        "http://user@example.com./A?a=1&&ref=y&b=2": "example.com/A?a=1&b=2",
        "http://example.com:8080?reference=1": "example.com:8080?reference=1",
        "http://m.www.example.com/": "m.www.example.com",
        "file:///etc": None,
        "example.com/A": None,
        None: None,
    }
    actual_df = create_urls_df(spark, expected).select("url", canonical_url(col("url")))
    assert dict(actual_df.collect()) == expected


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://planet/\nÄ", "planet", "/\nÄ", None, "allow"),
        ("a://Ä.org/b://c.net/", "Ä.org", "/b://c.net/", None, "allow"),
        ("https://www.bad.org/1/#top", "www.bad.org", "/1/", None, "block"),
        ("https://www.bad.org/1/#top", "www.bad.org", "/1/", None, "block"),
        (
            f"https://bad.org/1{'0' * 99_999}",
            "bad.org",
            f"/1{'0' * 99_999}",
            None,
            "allow",
        ),
        ("bad.org/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = ["http://bad.org/1", "http://bad.org/1/", None, "", expected[0][0]]
    urls_df = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected])
    ).withColumn("Verdict", lit(1))
    classified_df = classify_urls(
        urls_df, with_conflicting_columns(create_urls_df(spark, blocklist)), RULES
    )
    actual_df = classified_df.select(
        "url", "host", "path", "rule", "verdict", "canonical", "block"
    )
    assert collect_row_counts(actual_df) == Counter(
        (*row, "mine", "mine") for row in expected
    )


@pytest.mark.parametrize(
    ("max_blocks", "false_hits"), [(1000, range(60)), (1, range(3000, 4001))]
)
def test_false_positives_are_bounded_and_never_blocked(spark, max_blocks, false_hits):
    pages_df = spark.range(5000).withColumn(
        "url", format_string("http://a.org/%d", "id")
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id < 1000"), max_blocks=max_blocks
    )
    rows = classified_df.collect()
    assert sorted(row.id for row in rows) == list(range(5000))
    assert all(
        (row.verdict == "block") == row.listed == (row.id < 1000) for row in rows
    )
    assert sum(row.possible_hit for row in rows) - 1000 in false_hits
    assert "Python" not in get_physical_plan(
        classified_df
    ) and "SortMergeJoin" not in get_physical_plan(classified_df)


def test_handles_empty_blocklist_and_empty_input(spark):
    single_url_df = create_urls_df(spark, ["http://a.org/"])
    empty_df = create_urls_df(spark, [])
    assert [
        row.verdict for row in classify_urls(single_url_df, empty_df).collect()
    ] == ["allow"]
    assert classify_urls(empty_df, single_url_df, RULES).collect() == []
