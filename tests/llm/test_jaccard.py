"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fundloom.llm import jaccard
from fundloom.llm.arrays import lengths_to_offsets
from fundloom.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from fundloom.llm.signature_tree import SignatureTree, link_sets, find_similar_nodes
from tests.llm.corpus import (
    ascii_lower,
    collect_row_counts,
    documents,
    mutate_words,
    edge_case_texts,
    random_words,
    with_conflicting_columns,
    split_words,
)


def meets_jaccard_threshold(a, b, threshold):
    return bool(a and b) and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))


def propagate_min_labels(labels, edges):
    labels = list(labels)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(pairs, shingle_size, threshold):
    ids, texts = zip(*(pair for pair in pairs if pair[0] is not None))
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(ascii_lower(text)) for text in texts)
    ]
    index_pairs = list(combinations(range(len(ids)), 2))
    edges = [
        (a, b)
        for a, b in index_pairs
        if meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], Fraction(str(threshold))
        )
    ]
    roots = propagate_min_labels(
        ids, edges + [(a, b) for a, b in index_pairs if ids[a] == ids[b]]
    )
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (ids[row], len(shingle_sets[row]), roots[row], degrees[row])
        for row in range(len(ids))
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    boilerplate, template, chain = (
        random_words(rng, 60),
        random_words(rng, 150),
        random_words(rng, 120),
    )
    texts = [mutate_words(rng, template, rng.randrange(5)) for _ in range(90)]
    texts += [
        boilerplate + random_words(rng, rng.choice([0, 3, 6, 9, 40])) for _ in range(60)
    ]
    texts += [chain := mutate_words(rng, chain, 1) for _ in range(25)]
    for base in (random_words(rng, rng.randrange(1, 200)) for _ in range(40)):
        texts += [
            mutate_words(rng, base, num_edits)
            for num_edits in range(rng.randrange(1, 5))
        ]
    sentences = [random_words(rng, rng.randrange(8, 40)) for _ in range(7)]
    texts += [sum(rng.sample(sentences, rng.randrange(3, 7)), []) for _ in range(60)]
    # Pairs exactly at the thresholds: 17/20 shared 4-word shingles and 16/20 5-word shingles.
    texts += [
        (base := random_words(rng, 23)),
        base[:20],
        (base := random_words(rng, 24)),
        base[:20],
    ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *edge_case_texts()]


@pytest.mark.parametrize("seed", range(30))
def test_traversal_finds_and_counts_all_edges(seed):
    rng = random.Random(seed)
    base_sets = [set(rng.sample(range(300), rng.randrange(3, 90))) for _ in range(3)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(300), rng.choice([0, 0, 1, 2])))
        for _ in range(rng.randrange(2, 90))
    ]
    sizes = np.array(list(map(len, sets)))
    weights = np.array([rng.randrange(1, 4) for _ in sets])
    is_right_side = np.arange(len(sets)) >= (
        rng.randrange(1, len(sets)) if seed % 2 else len(sets)
    )
    threshold = Fraction(rng.choice([50, 85, 95, 100]), 100)
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
        and (is_right_side[a] != is_right_side[b]) == is_right_side.any()
    ]
    tokens = np.array([token for token_set in sets for token in token_set])
    roots, weighted_degrees = link_sets(
        tokens, lengths_to_offsets(sizes), sizes, weights, is_right_side, threshold
    )
    assert roots.tolist() == propagate_min_labels(range(len(sets)), edges)
    adjacency = [
        [a + b - row for a, b in edges if row in (a, b)] for row in range(len(sets))
    ]
    assert weighted_degrees.tolist() == [
        weights[neighbors].sum() for neighbors in adjacency
    ]


def test_dissimilar_trees_are_pruned_and_similar_trees_accepted_at_root():
    bitmaps = np.repeat(np.array([[0xFF], [0xFF00]], np.uint64), 64, axis=0)
    sizes = np.full(128, 8)
    tree_a, tree_b = (
        SignatureTree(np.arange(64) + start, bitmaps, sizes, sizes) for start in (0, 64)
    )
    assert [
        (height, len(nodes))
        for height, nodes, _ in find_similar_nodes(tree_a, tree_b, Fraction(4, 5))
    ] == [(3, 0)]
    assert [
        (height, len(nodes))
        for height, nodes, _ in find_similar_nodes(tree_a, tree_a, Fraction(4, 5))
    ] == [(3, 1)]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85, tile_sets=16), SimilarityConfig(2, 0.3)]
)
def test_components_and_degrees_match_brute_force(spark, corpus, similarity):
    actual = jaccard_join(
        with_conflicting_columns(documents(spark, corpus)), similarity
    )
    expected = brute_force_clusters(
        corpus, similarity.shingle_words, similarity.threshold
    )
    assert collect_row_counts(actual) == Counter(expected)


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark, corpus):
    docs = with_conflicting_columns(documents(spark, corpus))
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(tile_sets=16))
    assert deduplicated_df.dtypes == docs.dtypes
    row_counts = collect_row_counts(deduplicated_df)
    assert row_counts <= collect_row_counts(docs)
    expected = {root for _, _, root, _ in brute_force_clusters(corpus, 5, 0.8)}
    assert sorted(row[0] for row in row_counts.elements()) == sorted(expected)


def test_large_near_duplicate_cluster_avoids_pairwise_tile_comparison(
    spark, monkeypatch
):
    rng, traversal_row_counts = random.Random(0), []
    base = random_words(rng, 300)
    texts = [list(base) for _ in range(600)]
    for words in texts[:-1]:
        for pos in rng.sample(range(300), rng.randrange(1, 14)):
            words[pos] = f"x{rng.random()}"
    pairs = list(enumerate(map(" ".join, texts)))
    original_traverse = jaccard._traverse
    monkeypatch.setattr(
        jaccard,
        "_traverse",
        lambda *args: traversal_row_counts.append(args[0].count())
        or original_traverse(*args),
    )
    actual = jaccard_join(
        documents(spark, pairs), SimilarityConfig(4, 0.85, tile_sets=10), False
    )
    assert collect_row_counts(actual) == Counter(
        row[:3] for row in brute_force_clusters(pairs, 4, 0.85)
    )
    assert sum(traversal_row_counts) < 2 * len(texts)


def test_empty_table_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
