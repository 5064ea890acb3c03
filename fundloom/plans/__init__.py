"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
also write files or tables accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
