"""Test that scratch tables have few files and a layout that is safe for task retries."""

from __future__ import annotations

from pyspark.sql.functions import input_file_name, spark_partition_id

from fundloom.llm.frames import materialize


def test_materialize_merges_partitions_without_splitting_them(spark, settings):
    num_files = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(100 * num_files)})
    df = spark.range(0, 300 * num_files, 1, 3 * num_files).withColumn(
        "task", spark_partition_id()
    )
    rows = materialize(df).withColumn("file", input_file_name()).collect()
    assert sorted(row.id for row in rows) == list(range(300 * num_files))
    assert len({row.file for row in rows}) == num_files
    assert len({(row.task, row.file) for row in rows}) == 3 * num_files
