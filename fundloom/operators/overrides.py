"""Apply a table of manual corrections to extract values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    max_by,
    size,
    when,
)

from fundloom.model.extract import CORRECTABLE_COLUMNS, Layout
from fundloom.model.fields import field
from fundloom.operators.joins import lookup_join


def apply_corrections(
    df: DataFrame,
    corrections_df: DataFrame,
    columns: Sequence[str],
    key: str = "TRANS_SEQ_NUM",
) -> DataFrame:
    """Correct values in ``columns`` and add ``overridden``, the number replaced in each row.

    A correction has ``override_id``, ``trx_num``, ``target_column`` and ``new_value``. The highest
    id per transaction and column takes precedence, and a null value becomes an empty string.
    Corrections are aggregated to one row per transaction first, so the row count is preserved.
    """
    target_column = col("target_column")
    patch_columns = {name: f"_new_{name}" for name in columns}
    new_value = coalesce("new_value", lit(""))
    latest_corrections_df = (
        corrections_df.filter((col("trx_num") != "") & target_column.isin(*columns))
        .groupBy(col("trx_num").alias(key))
        .agg(
            *(
                max_by(
                    new_value, when(target_column == name, col("override_id"))
                ).alias(patch)
                for name, patch in patch_columns.items()
            )
        )
    )
    override_count = size(array_compact(array(*patch_columns.values())))
    return (
        lookup_join(df, latest_corrections_df, [key])
        .withColumns(
            {name: coalesce(patch, name) for name, patch in patch_columns.items()}
        )
        .select(*df.columns, override_count.alias("overridden"))
    )


def correct_events(
    events_df: DataFrame, corrections_df: DataFrame, layout: Layout
) -> tuple[DataFrame, Layout]:
    """Correct parsed events and return them with a layout that reads the corrected columns.

    Correcting before the explode to fund rows means each event is joined only once.
    """
    columns = [name for name in CORRECTABLE_COLUMNS if name in layout.names]
    if not columns:
        return events_df, layout
    uncorrected_df = events_df.withColumns(
        {name: layout[name].column() for name in columns}
    )
    corrected_df = apply_corrections(
        uncorrected_df, corrections_df, columns, key="TrxNum"
    )
    return corrected_df, layout.replacing(*(field(name, name) for name in columns))
