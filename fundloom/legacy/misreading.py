"""Rewrite irregular events as regular ones that match how the legacy extract misparsed them.

The legacy extract represented an element as a string, as a dict if it had attributes or children,
or as a list if it was repeated, and never checked which type it had received.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree.ElementTree import Element, SubElement, TreeBuilder, tostring
from xml.parsers import expat

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, pandas_udf, when

from fundloom.functions.once import with_optimizer_barrier
from fundloom.model.events import ALLOCATIONS, CODED, LEAVES, REPEATING, EventProjection
from fundloom.parsing.regular import parse_with_regex

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PLAIN_PATHS = {leaf.path for leaf in LEAVES.values() if leaf.kind is not CODED}
_DOCUMENTED_PATHS = {
    leaf.path[:depth]
    for leaf in LEAVES.values()
    for depth in range(1, len(leaf.path) + 1)
}


# Matches an end tag, any number of other leaf elements, then a start tag with the same name.
_REPEATED_LEAF = (
    rf"</(?!(?:{'|'.join(REPEATING)})>)(\w++)>\s*+"
    r"(?:<(?!\1[ >])\w[^>]*+>[^<]*+</\w++>\s*+)*+<\1[ >]"
)


def apply_legacy_parsing_bugs(records: DataFrame) -> DataFrame:
    """Apply the legacy parsing bugs to each ``payload``, leaving malformed events unchanged.

    The UDF receives only suspect payloads, and null for all others. This needs a single pass,
    whereas a separate branch for suspect records would read and validate every document twice.
    """
    rewrite_udf = pandas_udf(
        lambda payloads: payloads.map(_rewrite_payload, na_action="ignore"), "string"
    )
    flagged_df = records.withColumn(
        "suspect", with_optimizer_barrier(payload_if_suspect(col("payload")))
    )
    return flagged_df.withColumn(
        "payload", coalesce(rewrite_udf("suspect"), "payload")
    ).drop("suspect")


def payload_if_suspect(payload: Column) -> Column:
    """Return the payload if it could be misparsed (irregular or with a repeated leaf), else null."""
    is_irregular = parse_with_regex(payload, EventProjection.of([])).isNull()
    return when(is_irregular | payload.rlike(_REPEATED_LEAF), payload)


def _rewrite_payload(payload: str) -> str | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(payload, True)
    except expat.ExpatError:
        return None
    event = builder.close()
    replacements = list(_find_misparsed_elements(event, ()))
    for parent, elements, texts in replacements:
        for element in elements:
            parent.remove(element)
        for text in texts:
            SubElement(parent, elements[0].tag).text = text
    return (
        tostring(event, encoding="unicode").replace("\r", "&#13;")
        if replacements
        else None
    )


def _find_misparsed_elements(
    parent: Element, parent_path: tuple[str, ...]
) -> Iterator[tuple[Element, list[Element], list[str]]]:
    """Yield (parent, misparsed children, replacement element texts) tuples."""
    for tag, elements in _group_children_by_tag(parent).items():
        path = (*parent_path, tag)
        if path not in _DOCUMENTED_PATHS:
            continue
        if path in _PLAIN_PATHS:
            # Dicts and lists were written to the file as their Python repr.
            if len(elements) > 1 or len(elements[0]) or elements[0].attrib:
                yield parent, elements, [str(_to_legacy_value(elements))]
        elif len(elements) > 1 and tag not in REPEATING:
            # Fields nested under an unexpected list were treated as missing.
            yield parent, elements, []
        elif (
            tag == ALLOCATIONS
            and len(elements) == 1
            and len(_to_legacy_value(elements) or "") != 1
        ):
            # A single allocation was treated as a list, giving one empty allocation per entry.
            yield parent, elements, [""] * len(_to_legacy_value(elements) or "")
        else:
            for element in elements:
                yield from _find_misparsed_elements(element, path)


def _to_legacy_value(elements: list[Element]) -> str | dict | list | None:
    if len(elements) > 1:
        return [_to_legacy_value([element]) for element in elements]
    (element,) = elements
    text = "".join(
        [element.text or "", *(child.tail or "" for child in element)]
    ).strip()
    entries = {f"@{name}": value for name, value in element.items()}
    entries.update(
        (tag, _to_legacy_value(children))
        for tag, children in _group_children_by_tag(element).items()
    )
    if entries and text:
        entries["#text"] = text
    return entries or text or None


def _group_children_by_tag(parent: Element) -> dict[str, list[Element]]:
    children: dict[str, list[Element]] = {}
    for child in parent:
        children.setdefault(child.tag, []).append(child)
    return children
