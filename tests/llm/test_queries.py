"""Tests for the columns that queries derive from operator output, using edge-case tables."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundloom.llm import queries
from fundloom.llm.tokenizing import default_tokenizer_path
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    mutate_words,
    edge_case_texts,
    random_words,
)
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_language_model import tokenize
from tests.llm.test_passages import brute_force_deduplicate


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    mixed_whitespace_texts = {
        n: "\r\n  ".join(random_words(rng, 30)) + " \t" for n in range(30)
    }
    return {
        doc_id: text for doc_id, text in edge_case_texts() if doc_id is not None
    } | mixed_whitespace_texts


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, texts.items()).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_similar_documents_reports_link_counts(spark, tmp_path):
    rng = random.Random(3)
    base_words = random_words(rng, 150)
    near_duplicates = [
        mutate_words(rng, base_words, rng.randrange(4)) for _ in range(20)
    ]
    pairs = list(
        enumerate(
            map(
                " ".join,
                [base_words, base_words, *near_duplicates, random_words(rng, 40), []],
            )
        )
    )
    documents(spark, pairs).write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = queries.similar_documents(spark, str(tmp_path))
    assert actual_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_row_counts(actual_df) == Counter(
        brute_force_clusters(pairs, 4, 0.85)
    )


def test_retained_words_are_hashed_with_normalized_whitespace(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, n_removed, retained_words, _ in brute_force_deduplicate(
            texts.items(), 50
        )
    ]
    assert collect_row_counts(queries.passage_removals(spark, folder)) == Counter(
        expected
    )


def test_language_model_training_excludes_held_out_documents(spark, folder, texts):
    held_out_ids = {doc_id for doc_id in texts if crc32(b"%d" % doc_id) % 10 == 0}
    train_tokens = sum(
        len(tokenize(texts[doc_id])) for doc_id in texts.keys() - held_out_ids
    )
    actual_df = queries.language_model_scores(spark, folder).select(
        "doc_id", "held_out", "train_tokens"
    )
    assert held_out_ids
    assert collect_row_counts(actual_df) == Counter(
        (doc_id, doc_id in held_out_ids, train_tokens) for doc_id in texts
    )


def test_piece_checksums_match_token_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts.items()
    }
    rows = queries.packed_pieces(spark, folder).collect()
    assert all(
        row.ids_crc32 == crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
