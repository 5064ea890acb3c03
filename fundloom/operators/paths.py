"""Profile the element paths in event XML, including undocumented ones.

``from_xml`` only reads fields in its schema, so this is the only scan that parses XML in Python.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundloom.functions.markup import is_enclosed_by_tag
from fundloom.model.events import EVENT_TAG

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_SCHEMA = (
    "path string, per_event bigint, with_code bigint, events bigint,"
    " first_batch date, last_batch date"
)


def profile_paths(df: DataFrame) -> DataFrame:
    """Return counts and first and last batch dates per element path in well-formed payloads."""
    candidates = df.filter(is_enclosed_by_tag(col("payload"), EVENT_TAG)).select(
        "batch_date", "payload"
    )
    return (
        candidates.mapInArrow(_aggregate_path_counts, _PARTIAL_SCHEMA)
        .groupBy("path")
        .agg(
            F.sum(col("per_event") * col("events")).alias("occurrences"),
            F.sum("events").alias("events"),
            F.max("per_event").alias("max_per_event"),
            F.sum(col("with_code") * col("events")).alias("with_code"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
    )


def _aggregate_path_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to a few rows per path to reduce shuffle size."""
    for batch in batches:
        dates_by_counts = defaultdict(list)
        for batch_date, payload in zip(
            batch["batch_date"].to_pylist(), batch["payload"].to_pylist()
        ):
            for counts in _count_paths(payload):
                dates_by_counts[counts].append(batch_date)
        summary = [
            {
                "path": path,
                "per_event": per_event,
                "with_code": with_code,
                "events": len(batch_dates),
                "first_batch": min(batch_dates),
                "last_batch": max(batch_dates),
            }
            for (path, per_event, with_code), batch_dates in dates_by_counts.items()
        ]
        if summary:
            yield pa.RecordBatch.from_pylist(summary)


def _count_paths(payload: str) -> list[tuple[str, int, int]]:
    """Return (path, element count, count with a code attribute) tuples, or [] if malformed."""
    path_stack = [""]
    element_paths = []
    coded_paths = []

    def on_start_element(tag: str, attributes: dict[str, str]) -> None:
        path = f"{path_stack[-1]}/{tag}"
        path_stack.append(path)
        element_paths.append(path)
        if "code" in attributes:
            coded_paths.append(path)

    parser = expat.ParserCreate()
    parser.StartElementHandler = on_start_element
    parser.EndElementHandler = lambda _tag: path_stack.pop()
    try:
        parser.Parse(payload, True)
    except expat.ExpatError:
        return []
    coded_counts = Counter(coded_paths)
    return [
        (path[1:], count, coded_counts.get(path, 0))
        for path, count in Counter(element_paths).items()
    ]
