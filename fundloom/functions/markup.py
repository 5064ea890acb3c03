"""Strict XML parsing built on ``from_xml``.

By default, ``from_xml`` accepts any root element, ignores content after the root's end tag and
matches names case-insensitively. These functions add strict handling for all three cases.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    concat,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from fundloom.functions.arrays import only_item
from fundloom.functions.once import let

# Field names for an element's text and attributes. No XML tag can start with these characters.
TEXT_FIELD = "#text"
ATTRIBUTE_PREFIX = "@"
_CORRUPT_FIELD = "#corrupt"
_OTHERS_FIELD = "#others"

_XML_OPTIONS = {
    "valueTag": TEXT_FIELD,
    "attributePrefix": ATTRIBUTE_PREFIX,
    "columnNameOfCorruptRecord": _CORRUPT_FIELD,
    "wildcardColName": _OTHERS_FIELD,
    # Whitespace is significant in attribute values.
    "ignoreSurroundingSpaces": "false",
}

# Wrapping the input in an extra element forces the parser to consume all of it.
_ENVELOPE_TAG = "fundloom.envelope"

_QUOTED = r"""(?:"[^"<]*+"|'[^'<]*+')"""
_COMMENT_OR_CDATA = r"<!--.*?-->|<!\[CDATA\[.*?]]>"
_XML_MISC = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"
_DECLARATION = (
    rf"<\?xml\s+version\s*=\s*{_QUOTED}(?:\s+encoding\s*=\s*{_QUOTED})?"
    rf"(?:\s+standalone\s*=\s*{_QUOTED})?\s*\?>"
)
_DOCUMENT_TYPE = r"<!DOCTYPE\s[^\[>]*+(?:\[.*?]\s*)?>"
_PROLOG = rf"(?s)\A\x{{FEFF}}?{_XML_MISC}(?:{_DOCUMENT_TYPE}{_XML_MISC})?"
_WELL_FORMED_COMMENT = (
    r"<!--(?:[^-\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]++|-(?!-))*+-->"
)


def build_element_schema(
    paths: Iterable[tuple[str, ...]], repeating: Collection[str]
) -> StructType:
    """Build a schema for only the given paths, each ending in an attribute or the text field.

    Text is read as an array of fragments because comments or child elements can split it.
    """
    fields = []
    for name, group in groupby(sorted(set(paths)), key=lambda path: path[0]):
        if name == TEXT_FIELD:
            data_type = ArrayType(StringType())
        elif name.startswith(ATTRIBUTE_PREFIX):
            data_type = StringType()
        else:
            child_schema = build_element_schema([path[1:] for path in group], repeating)
            data_type = ArrayType(child_schema) if name in repeating else child_schema
        fields.append(StructField(name, data_type))
    return StructType(fields)


def is_enclosed_by_tag(xml: Column, tag: str) -> Column:
    """Check whether the XML opens and closes with ``tag``, ignoring surrounding whitespace."""
    last_tag = substring_index(xml, "<", -1)
    is_closed = last_tag.rlike(
        rf"\A(?:/{tag}\s*|{tag}(?:\s(?:{_QUOTED}|[^/>])*+)?/)>\s*\z"
    )
    return is_closed & xml.rlike(rf"\A\s*+<{tag}[\s/>]")


def starts_with_root_tag(text: Column, root: str) -> Column:
    """Check whether the text starts with a ``root`` start tag after an optional XML prolog."""
    return text.rlike(rf"{_PROLOG}<{root}[\s/>]")


def ends_with_root_tag(text: Column, root: str) -> Column:
    """Check for a final ``root`` end tag or a self-closing root, ignoring comments."""
    has_valid_suffix = substring_index(text, f"</{root}", -1).rlike(
        rf"(?s)\A\s*+>{_XML_MISC}\z"
    )
    self_closing_pattern = (
        rf"{_PROLOG}<{root}(?:\s(?:{_QUOTED}|[^/>])*+)?/>{_XML_MISC}\z"
    )
    return when(text.contains(f"</{root}"), has_valid_suffix).otherwise(
        text.rlike(self_closing_pattern)
    )


def parse_element(xml: Column, tag: str, schema: StructType) -> Column:
    """Parse exactly one well-formed ``tag`` element, returning null for any other input."""

    def extract_single_element(parsed: Column) -> Column:
        return when(parsed[_CORRUPT_FIELD].isNull(), only_item(parsed[tag]))

    envelope_schema = (
        StructType().add(tag, ArrayType(schema)).add(_CORRUPT_FIELD, StringType())
    )
    field_names = set(_iter_field_names(schema))
    masked_xml = let(
        _preserve_whitespace_between_comments(xml),
        lambda text: _mask_case_mismatched_names(text, field_names),
    )
    return let(
        _parse_enveloped(
            when(is_enclosed_by_tag(xml, tag), masked_xml), envelope_schema
        ),
        extract_single_element,
    )


def inspect_document(xml: Column, root: str, child: str) -> Column:
    """Return a struct of the document's ``root`` tag and ``children`` count; null if malformed.

    ``children`` counts the ``child`` elements directly under the expected ``root``.
    """
    prolog = rf"(?s)\A\x{{FEFF}}?(?:{_DECLARATION})?({_XML_MISC})(?:{_DOCUMENT_TYPE})?"
    body = regexp_replace(xml, prolog, "$1")
    root_tag = regexp_extract(xml, rf"{prolog}{_XML_MISC}<([^\s/>]+)", 2)
    envelope_schema = (
        build_element_schema(
            [(root, child, TEXT_FIELD), (TEXT_FIELD,)], repeating=(root, child)
        )
        .add(_OTHERS_FIELD, ArrayType(StringType()))
        .add(_CORRUPT_FIELD, StringType())
    )

    def build_summary(parsed: Column) -> Column:
        is_well_formed = (
            parsed[_CORRUPT_FIELD].isNull()
            & parsed[TEXT_FIELD].isNull()
            & (_count(parsed[root]) + _count(parsed[_OTHERS_FIELD]) == 1)
        )
        child_count = _count(get(parsed[root], 0)[child])
        return when(
            is_well_formed,
            struct(root_tag.alias("root"), child_count.alias("children")),
        )

    masked_xml = let(
        body, lambda text: _mask_case_mismatched_names(text, {root, child})
    )
    return let(_parse_enveloped(masked_xml, envelope_schema), build_summary)


def substring_from_start_tag(text: Column, tag: str) -> Column:
    """Return the text from the first non-self-closing ``tag`` start tag onward; null if absent."""
    start_tag_pattern = rf"<{tag}(?=(?:\s(?:{_QUOTED}|[^>])*+)?(?<!/)>)"
    return concat(lit(f"<{tag}"), get(split(text, start_tag_pattern, 2), 1))


def split_records(xml: Column, tag: str) -> Column:
    """Split XML into records, each from a ``tag`` start tag to the next end tag or end of input.

    All other markup is ignored, so a malformed record cannot corrupt adjacent records.
    """
    end_tag = f"</{tag}>"

    def extract_records(fragments: Column) -> Column:
        def build_record(fragment: Column, index: Column) -> Column:
            suffix = when(index < size(fragments) - 1, end_tag).otherwise("")
            return concat(substring_from_start_tag(fragment, tag), suffix)

        return array_compact(transform(fragments, build_record))

    return let(split(xml, end_tag), extract_records)


def _parse_enveloped(xml: Column, envelope_schema: StructType) -> Column:
    wrapped_xml = concat(lit(f"<{_ENVELOPE_TAG}>"), xml, lit(f"</{_ENVELOPE_TAG}>"))
    return from_xml(wrapped_xml, envelope_schema, _XML_OPTIONS)


def _count(items: Column) -> Column:
    return coalesce(array_size(items), lit(0))


def _preserve_whitespace_between_comments(xml: Column) -> Column:
    """Keep only the first of consecutive comments; ``from_xml`` drops whitespace between them."""
    comment_pattern = rf"(?s)({_COMMENT_OR_CDATA}|<\?.*?\?>)|\G(?<=>)(\s++)(?:{_WELL_FORMED_COMMENT})++"
    cleaned_xml = regexp_replace(xml, comment_pattern, "$1$2")
    return when(xml.contains("<!--"), cleaned_xml).otherwise(xml)


def _mask_case_mismatched_names(xml: Column, field_names: set[str]) -> Column:
    """Mask tags and attributes that differ from a field only in case by repeating their name."""
    tag_pattern = _build_trie_regex(
        name for name in field_names if not name.startswith(("#", ATTRIBUTE_PREFIX))
    )
    attributes = [
        name[1:] for name in sorted(field_names) if name.startswith(ATTRIBUTE_PREFIX)
    ]
    tag_mismatch_pattern = rf"(?!{tag_pattern}[\s/>])(?i:{tag_pattern})(?=[\s/>])"
    mismatch_patterns = [
        rf"(?<=<|</){tag_mismatch_pattern}",
        *(
            rf"(?<=\s)(?!{name})(?i:{name})(?=\s*=\s*{_QUOTED}[^<]*>)"
            for name in attributes
        ),
    ]
    masked_xml = regexp_replace(
        xml, rf"(?s)({_COMMENT_OR_CDATA})|({'|'.join(mismatch_patterns)})", "$1$2$2"
    )

    # Fast path: this cheaper check lets almost all rows skip the replacement.
    may_have_mismatch = xml.rlike(f"<(?!/){tag_mismatch_pattern}")
    if attributes:
        tokens = transform(
            split(xml, "="), lambda fragment: substring_index(fragment, " ", -1)
        )
        may_have_mismatch |= (
            size(F.filter(tokens, lambda token: ~token.isin(attributes))) > 1
        )
    return when(may_have_mismatch, masked_xml).otherwise(xml)


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words, testing each common prefix only once."""
    branches = [
        (
            re.escape(first_char) + _build_trie_regex(word[1:] for word in group)
            if first_char
            else ""
        )
        for first_char, group in groupby(sorted(words), key=lambda word: word[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _iter_field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field.name
            yield from _iter_field_names(field.dataType)
