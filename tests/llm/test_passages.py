"""Tests for passage deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from fundloom.llm.passages import (
    PassageDedupConfig,
    find_passage_occurrences,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    documents,
    mutate_words,
    edge_case_texts,
    random_words,
    with_conflicting_columns,
    split_words,
)


def windows(text, length):
    words = split_words(text)
    return (
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    )


def build_window_index(pairs, length):
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in pairs:
        for window in windows(text, length) if doc_id is not None else ():
            doc_ids_by_window[window].add(doc_id)
    return doc_ids_by_window


def brute_force_deduplicate(pairs, length):
    doc_ids_by_window = build_window_index(pairs, length)
    for doc_id, text in pairs:
        removed_positions, words = set(), split_words(text)
        for start, window in enumerate(windows(text, length)):
            if doc_id is not None and min(doc_ids_by_window[window]) < doc_id:
                removed_positions.update(range(start, start + length))
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), retained_words, frozenset(
            removed_positions
        )


def outcome(row):
    removed_positions = frozenset(
        start + offset for start, length in row.removed for offset in range(length)
    )
    return (
        row.doc_id,
        row.n_words,
        row.n_removed,
        tuple(split_words(row.text)),
        removed_positions,
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    passages = [random_words(rng, length) for length in (49, 50, 51, 80, 300)]
    texts = []
    for _ in range(150):
        passage = rng.choice(passages)
        variant = rng.choice(
            [
                passage,
                passage,
                passage[rng.randrange(20) :],
                mutate_words(rng, passage, 1),
            ]
        )
        words = (
            random_words(rng, rng.randrange(30), 3)
            + variant * rng.choice([1, 1, 2])
            + random_words(rng, 9, 3)
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return [*enumerate(texts), *edge_case_texts()]


@pytest.mark.parametrize(
    "repeats",
    [PassageDedupConfig(), PassageDedupConfig(shard_bytes=500, anchor_bytes=1500)],
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, corpus, repeats):
    rows = remove_repeated_passages(
        with_conflicting_columns(documents(spark, corpus)), repeats
    ).collect()
    assert Counter(map(outcome, rows)) == Counter(brute_force_deduplicate(corpus, 50))
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(corpus)
    assert {(row.row, row.start, row.spans, row.cut) for row in rows} == {("mine",) * 4}


def test_occurrences_cover_all_shared_windows_in_repetitive_texts(spark):
    rng = random.Random(3)
    pairs = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40), 2)))
        for doc_id in range(40)
    ]
    doc_ids_by_window = build_window_index(pairs, 8)
    expected = [
        (doc_id, start, min(doc_ids_by_window[window]))
        for doc_id, text in pairs
        for start, window in enumerate(windows(text, 8))
        if len(doc_ids_by_window[window]) > 1
    ]
    occurrences = find_passage_occurrences(
        documents(spark, pairs), PassageDedupConfig(8, 300, 1000)
    ).collect()
    actual = {
        (doc_id, start + i, first_id)
        for doc_id, start, n_words, first_id in occurrences
        for i in range(n_words - 7)
    }
    assert actual == set(expected)


def test_periodic_text_yields_one_row_per_span_not_per_window(spark):
    docs = documents(spark, [(doc_id, "to fro " * 500) for doc_id in range(3)])
    assert find_passage_occurrences(docs).count() == 3 * 20


def test_preserves_whitespace_around_removed_passage(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\ta\nb  c\ny\n"), (3, "a b c")])
    deduped_df = remove_repeated_passages(docs, PassageDedupConfig(3)).select(
        "doc_id", "text"
    )
    assert dict(deduped_df.collect()) == {1: "a b c", 2: " x\ty\n", 3: ""}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_duplicate_materializes_one_row_per_span_regardless_of_match_count(spark):
    words = [f"w{number}" for number in range(99)]
    pairs = [(start, " ".join(words[start : start + 50])) for start in range(0, 50, 2)]
    pairs += [(doc_id, " ".join(words)) for doc_id in range(100, 140)]
    deduped_df = remove_repeated_passages(documents(spark, pairs))
    assert Counter(map(outcome, deduped_df.collect())) == Counter(
        brute_force_deduplicate(pairs, 50)
    )
    assert spark.read.parquet(*deduped_df.inputFiles()).count() < 25 + 40 * 10


def test_duplicates_with_skewed_anchor_do_not_materialize_a_row_per_window(spark):
    pairs = [
        (doc_id, f"a{doc_id} " + "to fro " * 500 + f"z{doc_id}") for doc_id in range(30)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, pairs), PassageDedupConfig(anchor_bytes=1500)
    )
    assert Counter(map(outcome, deduped_df.collect())) == Counter(
        brute_force_deduplicate(pairs, 50)
    )
    assert spark.read.parquet(*deduped_df.inputFiles()).count() <= 30 * 22


def test_anchor_skew_handling_does_not_change_occurrences(spark, corpus):
    periodic_pairs = [
        (900 + n, f"a{n} " + "ha " * 170 + "to fro " * (60 + n)) for n in range(4)
    ]
    docs = documents(spark, [*corpus, *periodic_pairs])
    skew_handled_df = find_passage_occurrences(docs, PassageDedupConfig(anchor_bytes=0))
    assert Counter(skew_handled_df.collect()) == Counter(
        find_passage_occurrences(docs).collect()
    )
