"""Test feed profiling jobs against row-by-row reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict

from fundloom.plans import profiles
from tests.support.by_hand import (
    CODED,
    CODED_LIST_FIELDS,
    DATE_TAGS,
    group_by,
    shape_and_day,
)
from tests.support.compare import assert_rows_equal
from tests.support.event_xml import SCALAR_PATHS


def walk_elements(element, parent_path=""):
    yield parent_path + element.tag, element
    for child in element:
        yield from walk_elements(child, f"{parent_path}{element.tag}/")


def test_every_path_is_profiled(run, tables):
    stats_by_path = defaultdict(list)
    for event in tables.events:
        for path, items in group_by(
            walk_elements(event.element), lambda item: item[0]
        ).items():
            num_coded = sum("code" in element.attrib for _, element in items)
            stats_by_path[path].append((len(items), num_coded, event.batch_date))
    expected = []
    for path, event_stats in stats_by_path.items():
        counts, num_coded, batch_dates = zip(*event_stats)
        expected.append(
            (
                path,
                sum(counts),
                len(counts),
                max(counts),
                sum(num_coded),
                min(batch_dates),
                max(batch_dates),
            )
        )
    assert_rows_equal(run(profiles.xml_path_profile), expected)


def test_completeness_counts_missing_blank_and_populated_fields(run, tables):
    expected = []
    events_with_code = [event for event in tables.events if event.trx_code is not None]
    for code, events in group_by(
        events_with_code, lambda event: event.trx_code
    ).items():
        for tag in SCALAR_PATHS:
            missing = sum(not event.has(tag) for event in events)
            populated = sum(bool(event.text(tag)) for event in events)
            expected.append(
                (code, tag, missing, len(events) - missing - populated, populated)
            )
    assert len(SCALAR_PATHS) == 37
    assert_rows_equal(run(profiles.field_completeness), expected)


def test_date_formats_are_counted(run, tables):
    dates_by_format = defaultdict(list)
    for event in tables.events:
        for tag in DATE_TAGS:
            date_format, parsed_date = shape_and_day(event.text(tag))
            dates_by_format[tag, date_format].append(parsed_date)
    expected = [
        (*key, len(dates), dates[0] and min(dates), dates[0] and max(dates))
        for key, dates in dates_by_format.items()
    ]
    assert_rows_equal(run(profiles.date_format_census), expected)


def test_dictionary_uses_most_common_description_per_code(run, tables):
    description_counts = defaultdict(Counter)
    for event in tables.events:
        for tag in CODED:
            for node in (
                event.items(CODED_LIST_FIELDS[tag])
                if tag in CODED_LIST_FIELDS
                else [event]
            ):
                if node.code(tag) is not None:
                    description_counts[tag, node.code(tag)][node.text(tag)] += 1
    expected = []
    for key, counts in description_counts.items():
        non_empty_counts = [(text, count) for text, count in counts.items() if text]
        most_common = min(
            non_empty_counts, key=lambda item: (-item[1], item[0]), default=(None, 0)
        )
        expected.append((*key, counts.total(), len(non_empty_counts), *most_common))
    assert_rows_equal(run(profiles.coded_value_dictionary), expected)
