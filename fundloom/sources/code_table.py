"""Read the database table of transaction codes to extract for each source system."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

CODE_TABLE = "FIN_TRANS_VAL"


def read_jdbc_code_table(
    spark: SparkSession,
    url: str,
    schema: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the code table from a database schema. Spark pushes down the ``codes_of`` predicate.

    ``properties`` are JDBC connection properties, such as user and password.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_$#]*", schema):
        raise ValueError(f"not a schema name: {schema!r}")
    df = spark.read.jdbc(
        url, f"{schema}.{CODE_TABLE}", properties=dict(properties or {})
    )
    return df.toDF(*(name.lower() for name in df.columns))


def codes_of(code_table: DataFrame, *source_systems: str) -> DataFrame:
    """Return the codes listed for any of the given source systems, as ``trx_code``.

    System names are passed as literals and never interpolated into SQL.
    """
    is_listed = col("src_sys").isin(*source_systems) & col("fin_trans_cd").isNotNull()
    return code_table.filter(is_listed).select(col("fin_trans_cd").alias("trx_code"))
