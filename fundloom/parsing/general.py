"""Parse any well-formed event using ``from_xml`` with a schema pruned to the selected paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from fundloom.functions.markup import (
    ATTRIBUTE_PREFIX,
    TEXT_FIELD,
    build_element_schema,
    parse_element,
)
from fundloom.functions.once import let
from fundloom.functions.text import WHITE_SPACE
from fundloom.model.events import (
    CODED,
    EVENT_TAG,
    LEAVES,
    REPEATING,
    Leaf,
    EventProjection,
    get_path,
)

_CODE_FIELD = f"{ATTRIBUTE_PREFIX}code"


def parse_with_xml_parser(payload: Column, projection: EventProjection) -> Column:
    """Return a struct of the projected values, or null if the payload is not a well-formed event."""
    leaf_tags = [
        *projection.singles,
        *(tag for tags in projection.lists.values() for tag in tags),
    ]
    paths = [
        (TEXT_FIELD,),
        *((*get_path(tag), TEXT_FIELD) for tag in [*leaf_tags, *projection.lists]),
        *(
            (*get_path(tag), _CODE_FIELD)
            for tag in leaf_tags
            if LEAVES[tag].kind is CODED
        ),
    ]
    event = parse_element(payload, EVENT_TAG, build_element_schema(paths, REPEATING))

    field_exprs = _values_sql(projection.singles, "event", depth=0)
    for tag, tags in projection.lists.items():
        values = ", ".join(_values_sql(tags, "item", depth=len(get_path(tag))))
        items = f"transform({_element_sql('event', get_path(tag))}, item -> struct({values}))"
        field_exprs.append(f"coalesce({items}, array()) AS `{tag}`")
    return let(
        event, f"event -> if(event IS NULL, NULL, struct({', '.join(field_exprs)}))"
    )


def _element_sql(ancestor: str, path: Sequence[str]) -> str:
    return ancestor + "".join(f".`{tag}`" for tag in path)


def _values_sql(tags: Sequence[str], ancestor: str, depth: int) -> list[str]:
    """Build SQL to read each leaf from an ancestor ``depth`` levels below the event root."""

    def build_value_sql(leaf: Leaf) -> str:
        element = _element_sql(ancestor, leaf.path[depth:])
        # Null if the element contains only whitespace.
        text = f"btrim(array_join({element}.`{TEXT_FIELD}`, ''), {WHITE_SPACE!r})"
        code = f"{element}.`{_CODE_FIELD}`"
        coded_value = (
            f"struct({code} AS code, if({code} IS NULL, NULL, {text}) AS text)"
        )
        value = coded_value if leaf.kind is CODED else f"coalesce({text}, '')"
        return f"if({element} IS NULL, NULL, {value})"

    return [f"{build_value_sql(LEAVES[tag])} AS `{tag}`" for tag in tags]
