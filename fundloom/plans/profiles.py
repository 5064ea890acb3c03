"""Data profiling of the source feed, over all well-formed events regardless of the code list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    min_by,
    struct,
    when,
)

from fundloom.functions.dates import classify_date_format
from fundloom.model.events import (
    CODED,
    DATE,
    LEAVES,
    get_leaf_tags,
    get_leaf_tags_by_type,
)
from fundloom.model.facts import TRX_CODE
from fundloom.operators.parsing import parse_events
from fundloom.operators.paths import profile_paths
from fundloom.sinks.tables import write_table
from fundloom.sources.tables import read_archive
from fundloom.workspace import output_folder


def xml_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every XML element path in the archive with its frequency and first-seen date."""
    return profile_paths(read_archive(spark, data_dir, "batch_date"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, blank and filled values of each non-repeating leaf per transaction code."""
    tags = get_leaf_tags(None)

    def count_leaf_values(tag: str) -> Column:
        text_path = f"{tag}.text" if LEAVES[tag].kind in (CODED, DATE) else tag
        present_count = count(tag if LEAVES[tag].kind is CODED else text_path)
        return struct(lit(tag), present_count, count_if(col(text_path) != ""))

    present_count = col("present")
    filled_count = col("filled")
    return (
        parse_events(read_archive(spark, data_dir), tags)
        .groupBy(TRX_CODE.column().alias("trx_code"))
        .agg(
            count("*").alias("events"),
            array(*map(count_leaf_values, tags)).alias("counts"),
        )
        .filter(col("trx_code").isNotNull())
        .select(
            "trx_code", "events", inline("counts").alias("leaf", "present", "filled")
        )
        .select(
            "trx_code",
            "leaf",
            (col("events") - present_count).alias("absent"),
            (present_count - filled_count).alias("blank"),
            filled_count,
        )
    )


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and date ranges per date leaf and format, including unparseable ones."""
    tags = get_leaf_tags_by_type(DATE)
    return (
        parse_events(read_archive(spark, data_dir), tags)
        .filter("well_formed")
        .unpivot([], tags, "leaf", "value")
        .groupBy("leaf", classify_date_format(col("value")).alias("shape"))
        .agg(
            count("*").alias("events"),
            F.min("value.day").alias("earliest"),
            F.max("value.day").alias("latest"),
        )
    )


def coded_value_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a lookup table of codes and their most frequent descriptions from the events."""
    tags = get_leaf_tags_by_type(CODED)
    description_counts = (
        parse_events(read_archive(spark, data_dir), tags)
        .withColumns({tag: array(tag) for tag in tags if not LEAVES[tag].repeats_in})
        .unpivot([], tags, "leaf", "values")
        .select("leaf", inline_outer("values"))
        .filter(col("code").isNotNull())
        .groupBy("leaf", "code", "text")
        .agg(count("*").alias("times"))
    )
    text_frequency = when(col("text").isNotNull(), col("times")).otherwise(0)
    dictionary = description_counts.groupBy("leaf", "code").agg(
        F.sum("times").alias("occurrences"),
        count("text").alias("texts"),
        min_by("text", struct(-text_frequency, "text")).alias("usual_text"),
        F.max(text_frequency).alias("usual_count"),
    )
    folder = output_folder(spark, "coded_value_dictionary", output_dir)
    return write_table(dictionary, f"{folder}/dictionary")
