"""Tests for the rule ensemble quality classifier, evaluated on held-out documents."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col

from fundloom.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_quality,
    score_quality,
    extract_text_features,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    edge_case_texts,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(4)
    rows = []
    for doc_id in range(600):
        words = random_words(rng, rng.randrange(20, 200))
        is_clean = rng.random() < 0.7
        rows.append(
            (
                doc_id,
                " ".join(words) if is_clean else rng.choice(TEXT_CORRUPTIONS)(words),
                int(is_clean),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in labelled] + edge_case_texts())
    )
    train_labels = [(doc_id, label) for doc_id, _, label in labelled[:400]]
    edge_case_labels = [
        (None, 1),
        (9000, 0),
        (9001, None),
        (9013, 1),
        (9013, 1),
        (9014, 7),
        (123456, 0),
    ]
    return fit_rule_ensemble(
        docs, labels(spark, train_labels + edge_case_labels), max_examples=350, trees=8
    )


def test_small_ensemble_classifies_held_out_documents(spark, labelled, model):
    docs = documents(spark, [row[:2] for row in labelled[400:]])
    scores = dict(score_quality(docs, model).select("doc_id", "score").collect())
    assert (
        sum((scores[doc_id] >= 0.5) == label for doc_id, _, label in labelled[400:])
        >= 196
    )
    assert 0 < len(model.rules) <= 30


def test_score_is_sigmoid_of_summed_rule_weights_for_edge_case_texts(spark, model):
    docs = with_conflicting_columns(documents(spark, edge_case_texts()))
    rows = (
        score_quality(docs, model)
        .select("score", extract_text_features("text"))
        .collect()
    )
    assert len(rows) == len(edge_case_texts())
    for score, features in rows:
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.rules
            if all(
                (features[condition.statistic] > condition.limit) == condition.above
                for condition in rule
            )
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_extracts_features_from_short_null_and_empty_texts(spark):
    docs = documents(spark, [(1, "Ab Ab 12 #"), (2, None), (3, "")])
    features = dict(docs.select("doc_id", extract_text_features("text")).collect())
    assert (
        features[1].upper_share,
        features[1].digit_share,
        features[1].symbol_share,
    ) == (0.2, 0.2, 0.1)
    assert (features[1].doubled_word_share, features[1].distinct_word_share) == (
        0.25,
        0.75,
    )
    assert features[1].letterless_word_share == 0.5
    assert features[2] == features[3] and set(features[2]) == {0}


def test_filter_returns_rows_unchanged_without_shuffle(spark, tmp_path):
    with_conflicting_columns(documents(spark, edge_case_texts())).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    filtered_df = filter_by_quality(
        docs, RuleEnsemble(-3, (((Condition("log_words", True, 0),), 6),)), 0.5
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs.filter(col("text").rlike(r"\S"))
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_empty_training_set_yields_zero_intercept_and_no_rules(spark):
    empty_df = documents(spark, [])
    model = fit_rule_ensemble(empty_df, labels(spark, []))
    assert model == RuleEnsemble(0.0)
    assert score_quality(empty_df, model).collect() == []
