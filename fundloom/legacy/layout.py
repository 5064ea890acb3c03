"""Extract layout that reproduces the legacy defects in multi-fund events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from fundloom.model.events import ALLOCATIONS
from fundloom.model.extract import EXTRACT_LAYOUT, BASE_LAYOUT
from fundloom.model.fields import Field, constant_field, conditional_field, field


def _legacy_text_field(name: str) -> Field:
    def format_legacy_text(text: Column) -> Column:
        return when(text == "", "None").otherwise(text)

    return Field(name, BASE_LAYOUT[name].sources, format_legacy_text, default="")


# Legacy values of these columns for events with more than one allocation.
MULTI_FUND_DEFECTS = (
    # An override intended for a single transaction was applied to all of them.
    constant_field("PROC_YRMO", ""),
    constant_field("POLICY_ISS_DT", "2023122"),
    # The override for this column was never applied.
    BASE_LAYOUT["ISS_AGE"],
    *map(
        _legacy_text_field,
        (
            "FUND_ALLOC_AMT",
            "FUND_GAIN",
            "FUND_LOSS",
            "FUND_AMOUNT",
            "FUND_ADMIN_FEE",
            "FUND_AMT_SURR",
            "FUND_NET_PREM",
            "FUND_SURR_PEN",
        ),
    ),
)

HAS_SEVERAL_FUNDS = field(
    "has_several_funds", ALLOCATIONS, rule=lambda count: count > 1
)

LEGACY_EXTRACT = EXTRACT_LAYOUT.replacing(
    *(
        conditional_field(HAS_SEVERAL_FUNDS, defect, EXTRACT_LAYOUT[defect.name])
        for defect in MULTI_FUND_DEFECTS
    )
)
