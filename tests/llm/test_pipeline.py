"""Tests that the pipeline stages remove injected defects and leave clean documents unchanged."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from fundloom.llm.frames import materialize
from fundloom.llm.queries import quality_scores
from tests.conftest import get_data_dir
from tests.llm.corpus import (
    SCHEMA,
    documents,
    edge_case_texts,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def labels(folder):
    rows = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in rows}


@pytest.fixture(scope="module")
def clean(folder, labels):
    """Return high-quality, medium-length texts with no word 10-grams in common."""
    texts, seen_ngrams = [], set()
    for row in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        words = split_words(row["text"])
        ngrams = {tuple(words[start : start + 10]) for start in range(len(words) - 9)}
        if (
            labels.get(row["doc_id"]) == 1
            and 200 < len(words) < 900
            and not ngrams & seen_ngrams
        ):
            texts.append(row["text"])
            seen_ngrams |= ngrams
    return texts[:60]


@pytest.fixture(scope="module")
def outputs(spark, folder, clean):
    # Synthetic defects: an exact duplicate, a near-duplicate, a shared passage, and
    # low-quality text of a kind covered by the labels.
    injected_texts = {
        100: clean[0],
        101: clean[1] + " one more",
        102: clean[-1] + "\n" + " ".join(split_words(clean[2])[:60]),
        103: "### ".join(split_words(clean[3])),
    }
    rows = [
        (doc_id, text, "en", "hot" if doc_id % 5 else f"src{doc_id % 3}", len(text))
        for doc_id, text in [*enumerate(clean[:-1]), *injected_texts.items()]
    ]
    edge_case_df = documents(spark, edge_case_texts()).withColumn(
        "source", when(col("n_chars") > 9999, "hot")
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).union(edge_case_df)
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        results[name] = docs.collect()
    return results


def texts_by_doc_id(rows):
    return {row.doc_id: row.text for row in rows if row.doc_id in range(1000)}


def test_removes_low_quality_documents_then_duplicates(outputs, clean):
    original_ids = set(range(len(clean) - 1))
    assert set(texts_by_doc_id(outputs["quality_classifier"])) == original_ids | {
        100,
        101,
        102,
    }
    assert set(texts_by_doc_id(outputs["ngram_jaccard_join"])) == original_ids | {102}


def test_removes_only_later_occurrence_of_shared_passage(outputs, clean):
    rows = outputs["substring_dedup"]
    assert texts_by_doc_id(rows) == {
        **dict(enumerate(clean[:-1])),
        102: clean[-1] + "\n",
    }
    assert all(
        row.n_chars == len(row.text or "") and row.n_words == "mine" for row in rows
    )


def test_downsamples_only_dominant_source(outputs):
    before, after = (
        Counter(row.source for row in outputs[name] if row.source)
        for name in ("substring_dedup", "source_mixing")
    )
    assert set(before - after) == {"hot"}


def test_packs_all_mixed_documents(outputs):
    first_pieces = [row for row in outputs["packing"] if row.start == 0]
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        row.doc_id for row in outputs["source_mixing"]
    )
    assert sum(row.length for row in outputs["packing"]) == sum(
        row.doc_tokens for row in first_pieces
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_quality_classifier_predicts_held_out_labels(spark, folder, labels):
    rows = quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.95 * len(
        eval_rows
    )
