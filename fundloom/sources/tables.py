"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.sources.code_table import codes_of

# Source system of both event feeds, as named in the code table.
SOURCE_SYSTEM = "ANU"

# Timestamps are in UTC and stored without a time zone.
SCHEMAS = {
    "commission_events": (
        "event_id bigint, batch_date date, received_at timestamp_ntz, payload string"
    ),
    "landing_files": (
        "file_id bigint, file_name string, landed_at timestamp_ntz, file_content string"
    ),
    "fin_trans_val": "fin_trans_cd string, src_sys string",
    "job_runs": "run_id bigint, submitted_at timestamp_ntz, params string",
    "column_overrides": (
        "override_id bigint, trx_num string, target_column string, new_value string"
    ),
    "unit_value_lines": "line_id bigint, delivered_on date, line string",
    "unit_value_lookup": (
        "unit_vlu_sa1_cde string, unit_vlu_sa2_cde string,"
        " unit_vlu_perf_dte string, unit_vlu_id string"
    ),
    "manager_lines": "line_id bigint, file_name string, delivered_on date, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_archive(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the archive's ``event_id``, given columns and ``payload``, partitioned for parsing."""
    archive = read_table(spark, data_dir, "commission_events")
    return spread(
        archive.select("event_id", *columns, "payload"), "event_id", tasks_per_core=0.5
    )


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed documents for parsing. Sizes are so skewed that a task per core is too few."""
    return spread(
        read_table(spark, data_dir, "landing_files"), "file_id", tasks_per_core=1
    )


def read_codes(
    spark: SparkSession, data_dir: str, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Read the transaction codes to extract for a source system."""
    return codes_of(read_table(spark, data_dir, "fin_trans_val"), source_system)


def spread(df: DataFrame, unique_key: str, tasks_per_core: float) -> DataFrame:
    """Repartition a small scan by ``unique_key`` so that parsing does not leave cores idle.

    A scan with more than ``tasks_per_core`` partitions per core is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > tasks_per_core * cores:
        return df
    return df.repartition(cores, unique_key)
