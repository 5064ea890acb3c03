"""Regex fast path for parsing events in the source's usual format.

Parsing dominates the runtime of every job, and ``from_xml`` spends several microseconds on each of
an event's 100+ elements. However, nearly all events are *regular*: they nest the documented
elements in the usual order and have no comments, CDATA or unexpected attributes. A single anchored
regex, generated from the declared leaves, verifies this structure (which implies well-formedness)
and captures the values in the same pass. Events that do not match fall back to ``from_xml``, so
a change in the source's formatting can affect performance but not correctness.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import array_join, regexp_replace, split, when

from fundloom.functions.once import let
from fundloom.model.events import (
    CODED,
    EVENT_TAG,
    LEAVES,
    REPEATING,
    Leaf,
    EventProjection,
    get_path,
)

# Delimit captured values and list items with characters that are illegal in XML.
_VALUE_END, _ITEM_START = "\x01", "\x02"

_SPACE = r"[ \t\r\n]"
_PLAIN = r"[ -\x{D7FF}&&[^<>&]]*"
_TEXT = f"{_PLAIN}(?:&amp;{_PLAIN})*+"
_CHECKED_TEXT = "[^<]*"
_CODE = r"[\w .-]*"


def parse_with_regex(payload: Column, projection: EventProjection) -> Column:
    """Return a struct of the projected values, or null if the payload is not a regular event."""
    pattern = _element_pattern((), [*projection.singles, *projection.lists], _TEXT)
    groups = [*_get_group_names(projection.singles), *projection.lists]
    field_exprs = _values_sql(projection.singles, "parts")
    for tag, leaf_tags in projection.lists.items():
        field_exprs.append(
            f"{_items_sql(tag, leaf_tags, f'parts[{groups.index(tag)}]')} AS `{tag}`"
        )

    def build_struct(captured: Column) -> Column:
        decoded = when(
            captured.contains("&"), array_join(split(captured, "&amp;"), "&")
        )
        parts = split(decoded.otherwise(captured), _VALUE_END)
        return let(parts, f"parts -> struct({', '.join(field_exprs)})")

    def parse_xml(xml: Column) -> Column:
        anchored_pattern = rf"\A{_SPACE}*{pattern}{_SPACE}*\z"
        replaced = regexp_replace(
            xml, anchored_pattern, _build_replacement(pattern, groups)
        )
        return let(
            replaced, lambda captured: when(captured != xml, build_struct(captured))
        )

    minified = regexp_replace(payload, f">{_SPACE}+<", "><")
    return let(
        when(payload.startswith(f"<{EVENT_TAG}><"), payload).otherwise(minified),
        parse_xml,
    )


def _element_pattern(
    path: tuple[str, ...], capture_tags: Collection[str], text_pattern: str
) -> str:
    """Build a regex for an element: leaves in any order, then other children in declared order."""
    depth = len(path)
    descendants = [leaf for leaf in LEAVES.values() if leaf.path[:depth] == path]
    children = [
        child for child, _ in groupby(descendants, key=lambda leaf: leaf.path[depth])
    ]

    content = ""
    if leaves := [
        _leaf_pattern(LEAVES[tag], capture_tags, text_pattern)
        for tag in children
        if tag in LEAVES
    ]:
        content = f"(?:<(?:{'|'.join([*leaves, _undocumented_leaf_pattern(children, text_pattern)])}))*+"
    for child in children:
        if child in REPEATING:
            repeated = f"(?:{_element_pattern((*path, child), (), text_pattern)})*+"
            content += _capture(child, repeated) if child in capture_tags else repeated
        elif child not in LEAVES:
            element = _element_pattern((*path, child), capture_tags, text_pattern)
            content += element if len(children) == 1 else f"(?:{element})?+"
    tag = path[-1] if path else EVENT_TAG
    return f"<{tag}>{content}</{tag}>"


def _leaf_pattern(leaf: Leaf, capture_tags: Collection[str], text_pattern: str) -> str:
    """Build a regex for a leaf element, excluding its opening ``<``.

    Captures include the leading ``>`` or quote to distinguish empty values from missing ones.
    """
    code_pattern = f'"{_CODE}'
    text_pattern = f">{text_pattern}"
    if leaf.tag in capture_tags:
        code_pattern = _capture(f"codeOf{leaf.tag}", code_pattern)
        text_pattern = _capture(leaf.tag, text_pattern)
    attribute = f' code={code_pattern}"' if leaf.kind is CODED else ""
    return f"{leaf.tag}{attribute}{text_pattern}</{leaf.tag}>"


def _undocumented_leaf_pattern(siblings: Sequence[str], text_pattern: str) -> str:
    group_name = f"beside{siblings[0]}"
    tag = f"(?!/|(?:{'|'.join(siblings)})[ >]){_capture(group_name, '[A-Za-z][A-Za-z0-9]*')}"
    return rf'{tag}(?: code="{_CODE}")?>{text_pattern}</\k<{group_name}>>'


def _capture(name: str, pattern: str) -> str:
    return f"(?<{name}>{pattern})"


def _get_group_names(tags: Sequence[str]) -> list[str]:
    return [*tags, *(f"codeOf{tag}" for tag in tags if LEAVES[tag].kind is CODED)]


def _build_replacement(pattern: str, groups: Sequence[str]) -> str:
    """Build a replacement string that emits the captured groups as delimited values.

    Groups are referenced by number because the JVM would look up names again for every row.
    """
    names = re.findall(r"\(\?<(\w+)>", pattern)
    return _VALUE_END.join(f"${names.index(name) + 1}" for name in groups) + _VALUE_END


def _values_sql(tags: Sequence[str], parts: str) -> list[str]:
    """Build SQL to read each leaf from the array of captured groups."""
    group_sql = {
        name: f"{parts}[{position}]"
        for position, name in enumerate(_get_group_names(tags))
    }

    def build_value_sql(tag: str) -> str:
        text = f"trim(substr({group_sql[tag]}, 2))"
        if LEAVES[tag].kind is not CODED:
            return text
        code = f"substr({group_sql[f'codeOf{tag}']}, 2)"
        return f"struct({code} AS code, if(rtrim({group_sql[tag]}) = '>', NULL, {text}) AS text)"

    return [
        f"if({group_sql[tag]} = '', NULL, {build_value_sql(tag)}) AS `{tag}`"
        for tag in tags
    ]


def _items_sql(tag: str, leaf_tags: Sequence[str], items_xml: str) -> str:
    """Build SQL to parse all occurrences of a repeating element into an array of structs."""
    pattern = _element_pattern(get_path(tag), leaf_tags, _CHECKED_TEXT)
    replacement = _ITEM_START + _build_replacement(pattern, _get_group_names(leaf_tags))
    items = f"split(regexp_replace({items_xml}, r'{pattern}', '{replacement}'), '{_ITEM_START}')"
    parts = f"transform(array_remove({items}, ''), item -> split(item, '{_VALUE_END}'))"
    return f"transform({parts}, item -> struct({', '.join(_values_sql(leaf_tags, 'item'))}))"
