"""Test digests against a per-window reference calculation, and their similarity on edited texts."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundloom.llm import fingerprints
from fundloom.llm.fingerprints import (
    POPULARITY_WINDOWS,
    ENTROPY_CLASSES,
    FILTER_FEATURES,
    FINE_WINDOW_BYTES,
    MIN_POPULARITY_SCORE,
    WINDOW_BYTES,
    compare_texts,
    fingerprint,
    fit_entropy_ranks,
    digest_similarity,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    random_words,
    with_conflicting_columns,
)


def entropy(window):
    bits = -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )
    return bits / math.log2(WINDOW_BYTES) * (ENTROPY_CLASSES - 1)


def test_entropies_and_selected_features_match_reference():
    rng = random.Random(5)
    texts = [
        "",
        "short",
        "x" * 90,
        *(" ".join(random_words(rng, count)) for count in (7, 12, 200)),
    ]
    entropy_ranks = np.random.default_rng(0).permutation(ENTROPY_CLASSES)
    windows = fingerprints._EntropyWindows(pa.array(texts))
    expected = []
    for text, start in zip(texts, windows.bounds):
        data = text.encode().ljust(WINDOW_BYTES, b"\0")
        count = len(data) - WINDOW_BYTES + 1
        classes = windows.classes[start : start + count]
        exact_entropies = [entropy(data[i : i + WINDOW_BYTES]) for i in range(count)]
        assert classes + 0.5 == pytest.approx(exact_entropies, abs=0.501)
        popularity = Counter(
            min(
                range(max(end - POPULARITY_WINDOWS, 0), min(end, count)),
                key=entropy_ranks[classes].item,
            )
            for end in range(1, count + POPULARITY_WINDOWS)
        )
        expected += [
            start + pos
            for pos, score in sorted(popularity.items())
            if score >= MIN_POPULARITY_SCORE
        ]
    assert fingerprints._select_features(windows, entropy_ranks).tolist() == expected


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(6)
    text, other_text = (" ".join(random_words(rng, 3000)) for _ in range(2))
    third = len(text) // 3
    variants = {
        "same": text,
        "end replaced": text[:-third] + other_text[:third],
        "start inserted": other_text[:third] + text,
        "unrelated": other_text,
        "tiny": "w1 w2",
    }
    rows = [(name, text, variant) for name, variant in variants.items()]
    rows = spark.createDataFrame(rows, "name string, text string, edit string")
    entropy_ranks = fit_entropy_ranks(rows)
    text_digest = fingerprint("text", entropy_ranks)
    edit_digest = fingerprint("edit", entropy_ranks)
    actual = rows.select(
        "name",
        digest_similarity(text_digest, edit_digest),
        digest_similarity(edit_digest, text_digest),
    ).collect()
    assert all(forward == pytest.approx(reverse) for _, forward, reverse in actual)
    similarity = {name: forward for name, forward, _ in actual}
    compared_df = compare_texts(with_conflicting_columns(rows), ["edit"], entropy_ranks)
    assert dict(compared_df.select("name", "near_edit").collect()) == similarity
    assert similarity["same"] == 1
    assert (
        0.5 < similarity["end replaced"] < 0.8
        and 0.3 < similarity["start inserted"] < 0.9
    )
    assert similarity["unrelated"] < 0.05 and similarity["tiny"] < 0.05


def test_edge_case_digests_depend_only_on_text(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_texts()))
    entropy_ranks = fit_entropy_ranks(docs)
    digest = fingerprint("text", entropy_ranks)
    rows = docs.select(
        "text",
        digest,
        digest_similarity(digest, digest),
        digest_similarity(digest, "lang"),
    ).collect()
    assert len(rows) == len(edge_case_texts())
    for text, actual, self_similarity, null_similarity in rows:
        (expected,) = fingerprints._compute_digests(
            pa.array([text or ""]), entropy_ranks
        ).to_pylist()
        assert (actual, self_similarity, null_similarity) == (expected, 1, None)


def fingerprint_similarity(text, other_text):
    digests = fingerprints._compute_digests(
        pa.array([text, other_text]), np.arange(ENTROPY_CLASSES)
    )
    return fingerprints._score_digest_pair(*digests.to_pylist())


@pytest.mark.parametrize("size", [9, 20, 47, 100, 160])
def test_short_text_remains_similar_after_edits(size):
    rng = random.Random(size)
    text, other_text = (
        "".join(rng.choices(string.ascii_lowercase + " ", k=size)) for _ in range(2)
    )
    for start in (0, size // 2, size - size // 5):
        edited_text = text[:start] + other_text[: size // 5] + text[start + size // 5 :]
        assert 0.25 < fingerprint_similarity(text, edited_text) < 1
    assert fingerprint_similarity(text, other_text) < 0.05


def test_similarity_is_stable_across_short_text_boundary():
    text = " ".join(random_words(random.Random(7), 60))
    max_short_length = FILTER_FEATURES + FINE_WINDOW_BYTES - 1
    pair = text[:max_short_length], text[: max_short_length + 1]
    assert [
        len(filters) for filters in fingerprints._build_fine_filters(pa.array(pair))
    ] == [1, 0]
    assert fingerprint_similarity(*pair) > 0.8


def test_most_frequent_entropy_class_ranks_last(spark):
    assert (
        fit_entropy_ranks(documents(spark, [(1, "ab" * 99)]))[200]
        == ENTROPY_CLASSES - 1
    )


def test_empty_table_ranks_by_descending_entropy(spark):
    empty_df = documents(spark, [])
    entropy_ranks = fit_entropy_ranks(empty_df)
    assert entropy_ranks.tolist() == list(reversed(range(ENTROPY_CLASSES)))
    assert empty_df.select(fingerprint("text", entropy_ranks)).collect() == []
