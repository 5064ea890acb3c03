"""Parse event XML into one column per leaf element."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, struct, transform, when

from fundloom.functions.dates import read_date
from fundloom.functions.once import let, with_optimizer_barrier
from fundloom.model.events import DATE, LEAVES, REPEATING, EventProjection
from fundloom.parsing.general import parse_with_xml_parser
from fundloom.parsing.regular import parse_with_regex

# Each row holds its event as raw XML or, if previously parsed and stored, as a struct.
PAYLOAD, NESTED_EVENT = "payload", "nested_event"


def with_nested_event(df: DataFrame) -> DataFrame:
    """Add ``nested_event``, a struct of all documented leaves, or null for a malformed payload."""
    return df.withColumn(
        NESTED_EVENT, with_optimizer_barrier(_parse_payload(EventProjection.of(LEAVES)))
    )


def parse_events(df: DataFrame, tags: Iterable[str], **derived_exprs: str) -> DataFrame:
    """Parse the ``payload`` column, adding ``well_formed`` and one column named after each tag.

    A missing leaf yields null. Otherwise the value depends on the element type:

    * plain leaf: its text, with whitespace trimmed;
    * coded leaf: a struct of ``code`` and ``text``, with null text if it is empty or has no code;
    * date leaf: a struct of ``text`` and ``day`` (if missing, ``text`` is null, not the struct);
    * leaf under a repeating element: a non-null array of such values, one per occurrence;
    * repeating element: its occurrence count.

    All leaves of a malformed event are treated as missing. Only the given tags are converted, but
    the whole payload is always validated. If ``df`` has ``nested_event``, that is read instead.

    ``derived_exprs`` maps extra column names to SQL expressions evaluated in the same step, in
    which ``{Tag}`` is a placeholder for that tag's value.
    """
    tags = list(dict.fromkeys(tags))
    projection = EventProjection.of(tags)
    if NESTED_EVENT in df.columns:
        df = _prune_nested_events(df, projection)
        event = col(NESTED_EVENT)
    else:
        event = _parse_payload(projection)
    date_tags = [tag for tag in projection.singles if LEAVES[tag].kind is DATE]

    def with_parsed_dates(values: Column) -> Column:
        struct_fields = [values.alias("values")]
        if date_tags:
            date_strings = array(*(values[tag] for tag in date_tags))
            struct_fields.append(transform(date_strings, read_date).alias("dates"))
        return struct(*struct_fields)

    sql_by_tag = {tag: _column_sql(tag, date_tags) for tag in tags}
    column_exprs = ["event.values IS NOT NULL AS well_formed"]
    column_exprs += [f"{sql} AS `{tag}`" for tag, sql in sql_by_tag.items()]
    column_exprs += [
        f"{sql.format_map(sql_by_tag)} AS `{name}`"
        for name, sql in derived_exprs.items()
    ]
    parsed_struct = let(
        let(event, with_parsed_dates), f"event -> struct({', '.join(column_exprs)})"
    )
    # Predicates cannot be pushed down into a generator, so filters never repeat the parsing.
    return df.select("*", inline(array(parsed_struct)))


def _parse_payload(projection: EventProjection) -> Column:
    payload = col(PAYLOAD)
    return coalesce(
        parse_with_regex(payload, projection),
        parse_with_xml_parser(payload, projection),
    )


def _prune_nested_events(df: DataFrame, projection: EventProjection) -> DataFrame:
    """Prune ``nested_event`` to the projected fields so Spark reads only those from storage."""
    event = col(NESTED_EVENT)
    struct_fields = [
        event[tag].alias(tag) for tag in (*projection.singles, *projection.lists)
    ]
    return df.withColumn(NESTED_EVENT, when(event.isNotNull(), struct(*struct_fields)))


def _column_sql(tag: str, date_tags: Sequence[str]) -> str:
    if tag in date_tags:
        return f"event.dates[{date_tags.index(tag)}]"
    if tag in REPEATING:
        return f"coalesce(array_size(event.values.`{tag}`), 0)"
    if repeating_tag := LEAVES[tag].repeats_in:
        return f"coalesce(event.values.`{repeating_tag}`.`{tag}`, array())"
    return f"event.values.`{tag}`"
