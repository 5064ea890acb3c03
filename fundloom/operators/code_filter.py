"""Filter events against the allowlist of transaction codes to extract.

Both DataFrames hold the raw code in ``trx_code``. Codes must match exactly; null and duplicate
allowlist rows have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, lit, regexp_extract, split, when

from fundloom.functions.once import let, with_optimizer_barrier
from fundloom.functions.text import non_empty
from fundloom.model.facts import TRX_CODE
from fundloom.operators.joins import broadcast_if_small
from fundloom.operators.parsing import PAYLOAD


def filter_by_codes(events_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Return events with an allowlisted code, using every column of ``codes_df`` as a join key."""
    listed_df = events_df.join(
        broadcast_if_small(codes_df), codes_df.columns, "left_semi"
    )
    return listed_df.select(*events_df.columns)


def prefilter_payloads_by_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Drop rows whose ``payload`` unambiguously has an unlisted code, without parsing the XML.

    A payload is unambiguous if the code's tag occurs only as a single element in canonical form,
    so it cannot have any other code. All other payloads are kept for the parser to resolve.
    """
    (tag,) = TRX_CODE.tags

    def extract_code(segments: Column) -> Column:
        code = regexp_extract(get(segments, 1), r'\A code="([\w.-]+)">[^<]*</\z', 1)
        return when(array_size(segments) == 3, non_empty(code))

    with_code_df = df.withColumn(
        "trx_code", with_optimizer_barrier(let(split(PAYLOAD, tag), extract_code))
    )
    is_candidate = col("listed") | col("trx_code").isNull()
    return (
        flag_listed_codes(with_code_df, codes_df.select("trx_code"))
        .filter(is_candidate)
        .select(*df.columns)
    )


def flag_listed_codes(events_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add a boolean ``listed`` column indicating whether each event's code is allowlisted."""
    flags_df = broadcast_if_small(codes_df.distinct().withColumn("listed", lit(True)))
    return events_df.join(flags_df, codes_df.columns, "left").select(
        *events_df.columns, col("listed").isNotNull().alias("listed")
    )
