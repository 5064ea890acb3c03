"""Tests for source mixing against a sequential earliest-deadline-first (EDF) schedule."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from fundloom.llm import mixing
from fundloom.llm.mixing import (
    EdfScheduler,
    compute_downsampling_weights,
    mix_sources,
    schedule_sources,
)
from tests.llm.corpus import (
    SCHEMA,
    collect_row_counts,
    documents,
    edge_case_texts,
    with_conflicting_columns,
)


def reference_schedule(shares, num_slots):
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = Counter()
    for slot in range(num_slots):
        deadline, source, release = min(
            (
                ceil((block_counts[source] + 1) / weight),
                source,
                floor(block_counts[source] / weight),
            )
            for source, weight in enumerate(weights)
            if floor(block_counts[source] / weight) <= slot
        )
        yield slot, source, block_counts[source], release, deadline
        block_counts[source] += 1
        assert all(
            abs(block_counts[i] - weight * (slot + 1)) < 1
            for i, weight in enumerate(weights)
        )


@pytest.mark.parametrize("seed", range(40))
def test_segmented_schedule_matches_sequential_schedule(seed, monkeypatch):
    monkeypatch.setattr(mixing, "SEGMENT_SLOTS", 16)
    rng = random.Random(seed)
    shares = tuple(
        rng.choice([1, 1, 2, 3, 7, 40, 10**seed % 997]) for _ in range(seed % 9 + 1)
    )
    step = rng.randrange(1, 12)
    actual = [
        row
        for n in range(15)
        for row in EdfScheduler(shares).run(n * step, (n + 1) * step)
    ]
    assert actual == list(reference_schedule(shares, 15 * step))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    sources = ["hot"] * 6 + ["a", "a", "b", "unwanted"]
    rows = [
        (n, "x" * rng.randrange(90), "en", rng.choice(sources), 0) for n in range(900)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).union(documents(spark, edge_case_texts()))
    )


def test_blocks_follow_schedule_until_a_source_is_exhausted(docs):
    weights = {"": 0.1, "a": 0.3, "b": 0.2, "hot": 0.4, "absent": 5}
    rows = schedule_sources(docs, weights, block_chars=200, segment_slots=13).collect()
    assert len(rows) == docs.count() and {row.lot for row in rows} == {"mine"}

    sizes, end_offsets = Counter(), Counter()
    for row in rows:
        sizes[row.source or "", row.source_offset] += max(len(row.text or ""), 1)
    for (source, offset), size in sorted(sizes.items()):
        assert offset == end_offsets[source]
        end_offsets[source] += size

    sources = ["", "a", "b", "hot"]
    num_slots = ceil(end_offsets["b"] / 200) * 5
    schedule = {
        (sources[n], k): (t, *rest)
        for t, n, k, *rest in reference_schedule([1, 3, 2, 4], num_slots)
    }
    for row in rows:
        assert row.block == row.source_offset // 200
        assert row.target_weight == weights.get(row.source or "", 0)
        expected = schedule.get((row.source or "", row.block), (None,) * 3)
        assert (row.slot, row.release, row.deadline) == expected


def test_mix_returns_rows_in_schedule_order_regardless_of_partitioning(docs):
    base_df = docs.select("doc_id", "text", "source")
    scheduled_df = schedule_sources(base_df.coalesce(1), block_chars=200).dropna(
        subset="slot"
    )
    expected = scheduled_df.orderBy("slot", "source_offset").collect()
    mixed_df = mix_sources(docs, block_chars=200)
    actual = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes and Counter(
        map(tuple, actual)
    ) <= collect_row_counts(docs)
    assert [row.doc_id for row in actual] == [row.doc_id for row in expected]


def test_downsampling_weights_reduce_only_large_sources():
    block_counts = {"hot": 400, "a": 50, "b": 30, "c": 19, "d": 1}
    assert compute_downsampling_weights(block_counts) == {**block_counts, "hot": 200}


def test_empty_input_returns_no_rows(spark):
    assert schedule_sources(documents(spark, [])).collect() == []
