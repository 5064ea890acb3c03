"""Flatten event XML to one row per event, transaction or fund allocation.

Each function takes a DataFrame with a ``payload`` column, parses only the leaves that the given
fields need, and passes the other columns through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    lit,
    posexplode,
    transform,
    when,
)

from fundloom.functions.arrays import can_zip_by_position
from fundloom.model.events import ALLOCATIONS, LEAVES, RESULTS
from fundloom.model.extract import EXTRACT_LAYOUT, Layout
from fundloom.model.facts import TRX_CODE, TRX_NUM
from fundloom.model.fields import FUND_LEAVES, Field, to_columns, get_source_tags
from fundloom.operators.code_filter import filter_by_codes
from fundloom.operators.parsing import NESTED_EVENT, PAYLOAD, parse_events
from fundloom.operators.screening import check_required_leaves, is_complete
from fundloom.operators.versions import latest_per_key


def flatten_events(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per well-formed event."""
    events_df = parse_events(df, get_source_tags(fields)).filter("well_formed")
    return events_df.select(*_get_passthrough_columns(df), *to_columns(fields))


def flatten_listed_events(
    df: DataFrame, codes_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return one row per event with an allowlisted code, adding the code as ``trx_code``."""
    return filter_by_codes(flatten_events(df, [TRX_CODE, *fields]), codes_df)


def flatten_transactions(
    df: DataFrame, codes_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return the latest event (by ``event_id``) per ``trx_num``, if its code is allowlisted."""
    events_df = flatten_events(df, [TRX_NUM, TRX_CODE, *fields])
    return _filter_latest_listed(events_df, codes_df)


def flatten_listed_funds(
    df: DataFrame, codes_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return one row per allocation of each allowlisted event, including incomplete events."""
    events_df = parse_events(df, [*TRX_CODE.tags, *get_fund_row_tags(fields)])
    listed_df = filter_by_codes(
        events_df.withColumn("trx_code", TRX_CODE.column()), codes_df
    )
    return explode_funds(listed_df, fields, _get_passthrough_columns(df))


def flatten_transaction_funds(
    df: DataFrame, codes_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return one row per allocation of each transaction, with ``trx_num`` and ``trx_code``."""
    tags = get_fund_row_tags(fields)
    events_df = parse_events(df, [*get_source_tags([TRX_NUM, TRX_CODE]), *tags]).select(
        *_get_passthrough_columns(df), *to_columns([TRX_NUM, TRX_CODE]), *tags
    )
    passthrough_columns = [*_get_passthrough_columns(df), "trx_num", "trx_code"]
    return explode_funds(
        _filter_latest_listed(events_df, codes_df), fields, passthrough_columns
    )


def parse_complete_events(df: DataFrame, layout: Layout = EXTRACT_LAYOUT) -> DataFrame:
    """Parse events for a layout and return the complete ones with their raw ``trx_code``."""
    return check_required_leaves(df, get_fund_row_tags(layout.fields)).filter(
        is_complete()
    )


def parse_accepted_events(
    df: DataFrame, codes_df: DataFrame, layout: Layout = EXTRACT_LAYOUT
) -> DataFrame:
    """Parse events for a layout and return the complete ones that have an allowlisted code."""
    return filter_by_codes(parse_complete_events(df, layout), codes_df)


def build_extract_rows(
    df: DataFrame, codes_df: DataFrame, layout: Layout = EXTRACT_LAYOUT
) -> DataFrame:
    """Build the extract, with one row per allocation of each complete, allowlisted event.

    Payloads are parsed once, with no shuffle.
    """
    return explode_funds(
        parse_accepted_events(df, codes_df, layout),
        layout.fields,
        _get_passthrough_columns(df),
    )


def get_fund_row_tags(fields: Sequence[Field]) -> list[str]:
    """Return the tags that must be parsed for ``explode_funds``."""
    tags = get_source_tags(fields)
    count_tags = [LEAVES[tag].repeats_in for tag in tags if tag in FUND_LEAVES]
    return list(dict.fromkeys([*tags, ALLOCATIONS, *count_tags]))


def explode_funds(
    events_df: DataFrame, fields: Sequence[Field], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode parsed events into one row per allocation.

    The output contains ``passthrough_columns``, ``fund_pos`` and the fields. Allocations and
    results are paired by position, never by fund, and only if the event has exactly one of each
    or several of each.
    """
    # Compute event-level fields before the explode so they are evaluated once per event.
    event_aliases = {f.name: f"_{f.name}" for f in fields if f.per_event}
    events_df = events_df.withColumns(
        {event_aliases[f.name]: f.column() for f in fields if f.name in event_aliases}
    )

    fund_tags = [tag for tag in get_source_tags(fields) if tag in FUND_LEAVES]
    funds_df = (
        events_df.select(
            "*",
            posexplode(_zip_allocations_with_results(fund_tags)).alias(
                "fund_pos", "_fund"
            ),
        )
        .drop(*fund_tags)
        .select("*", "_fund.*")
    )
    columns = [
        event_aliases[f.name] if f.name in event_aliases else f.column() for f in fields
    ]
    names = [f.name for f in fields]
    return funds_df.select(*passthrough_columns, "fund_pos", *columns).toDF(
        *passthrough_columns, "fund_pos", *names
    )


def map_funds(
    fields: Sequence[Field], build_element: Callable[[Mapping[str, Column]], Column]
) -> Column:
    """Return an array with one element for each row that ``explode_funds`` would produce.

    ``build_element`` receives each allocation's field values, keyed by field name.
    """

    def transform_fund(fund: Column) -> Column:
        def resolve_source(source: str) -> Column:
            tag, _, subfield = source.partition(".")
            if tag not in FUND_LEAVES:
                return col(source)
            return fund[tag][subfield] if subfield else fund[tag]

        return build_element({f.name: f.column(resolve_source) for f in fields})

    fund_tags = [tag for tag in get_source_tags(fields) if tag in FUND_LEAVES]
    return transform(_zip_allocations_with_results(fund_tags), transform_fund)


def _zip_allocations_with_results(fund_tags: Sequence[str]) -> Column:
    """Return an array of structs holding the leaves of each allocation and its paired result."""
    allocation_count = col(ALLOCATIONS)
    paired_count = when(
        can_zip_by_position(allocation_count, col(RESULTS)), allocation_count
    ).otherwise(0)
    leaf_arrays = [
        (
            F.slice(tag, 1, paired_count).alias(tag)
            if LEAVES[tag].repeats_in == RESULTS
            else tag
        )
        for tag in fund_tags
    ]
    # The first array sets the length even if no allocation leaves are selected.
    return arrays_zip(array_repeat(lit(0), allocation_count), *leaf_arrays)


def _get_passthrough_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (PAYLOAD, NESTED_EVENT)]


def _filter_latest_listed(events_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    keyed_df = events_df.filter(col("trx_num").isNotNull())
    return filter_by_codes(latest_per_key(keyed_df, ["trx_num"], "event_id"), codes_df)
