"""Run parameters: a JSON object with ``batch_date`` as yyyyMMdd and ``src_sys``."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    when,
)

from fundloom.functions.text import matches_fully
from fundloom.storage import Storage

BATCH_DATE = "[0-9]{8}"
_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}


@dataclass(frozen=True)
class RunParameters:
    """Parameters for a single extract run."""

    batch_date: str
    src_sys: str

    def __post_init__(self) -> None:
        if not re.fullmatch(BATCH_DATE, self.batch_date):
            raise ValueError(f"batch_date must be yyyyMMdd, not {self.batch_date!r}")


def read_parameter_file(spark: SparkSession, path: str) -> RunParameters:
    """Read run parameters from a JSON file. Raises ValueError if they are invalid."""
    content = json.loads(Storage(spark, path).read_text(path))
    if not isinstance(content, dict) or None in (
        content.get("batch_date"),
        content.get("src_sys"),
    ):
        raise ValueError(f"{path} must hold a JSON object with batch_date and src_sys")
    return RunParameters(str(content["batch_date"]), str(content["src_sys"]))


def with_parameters(runs: DataFrame) -> DataFrame:
    """Replace each run's ``params`` JSON with ``batch_date``, ``src_sys`` and a ``usable`` flag."""
    schema = "batch_date string, src_sys string, _corrupt string"
    parsed = from_json("params", schema, _STRICT_JSON)
    # from_json ignores trailing content, so parse the object as an array element to detect it.
    is_single_value = json_array_length(concat(lit("["), "params", lit(", 0]"))) == 2
    values = when(
        is_single_value & parsed["_corrupt"].isNull(), parsed.dropFields("_corrupt")
    )
    is_valid = matches_fully(col("batch_date"), BATCH_DATE) & col("src_sys").isNotNull()
    return (
        runs.withColumn("params", values)
        .select("*", "params.*")
        .drop("params")
        .withColumn("usable", coalesce(is_valid, lit(False)))
    )
