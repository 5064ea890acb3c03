"""Text quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on features of labelled texts. Each root-to-node path becomes a rule, a
lasso logistic regression selects a small subset, and the selected rules are compiled into one
column expression. Scoring a corpus is then a single scan with no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    xxhash64,
)

from fundloom.functions.once import let
from fundloom.llm.arrays import run_start_mask, owners, segment_sums, iter_text_slices
from fundloom.llm.frames import Materializer, nest_row, scratch_tables, unnest_row
from fundloom.llm.words import TokenizedTexts

# Byte classes. Unlisted ASCII bytes are classed as "symbol" and all other bytes as "non_ascii".
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".",
    "pause": ",;:'\"()-",
    "outcry": "!?",
    "line_break": "\n",
    "blank": " \t\v\f\r",
}
_BYTE_CLASS_NAMES = [*_BYTE_CLASSES, "symbol", "non_ascii"]

FEATURE_NAMES = (
    *(f"{name}_share" for name in _BYTE_CLASS_NAMES),
    "log_words",
    "log_word_bytes",
    "short_word_share",
    "letterless_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "distinct_phrase_share",
)

_TREE_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    """A comparison (``>`` or ``<=``) of a feature against a threshold with three decimal places."""

    statistic: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.3f}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, features: Column) -> Column:
        """Build the probability expression over the struct from ``extract_text_features``."""
        terms = (
            f" + if({_rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.rules
        )
        log_odds = let(features, f"text -> {float(self.intercept)!r}D{''.join(terms)}")
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def extract_text_features(text: Column | str) -> Column:
    """Compute a ``FEATURE_NAMES`` struct on the full text, to 2 decimals. Null counts as empty."""
    return arrow_udf(
        _compute_feature_structs, ", ".join(f"{name} double" for name in FEATURE_NAMES)
    )(text)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    trees: int = 24,
    max_depth: int = 4,
    reg_param: float = 0.002,
) -> RuleEnsemble:
    """Fit a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``label`` 0 or 1).

    Samples at most ``max_examples`` labelled ids by hash. Rows with a null id or an invalid label
    are ignored. Duplicate ids are reduced to their minimum label and features. Unless both classes
    are present, the model has no rules and predicts the smoothed label mean.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        features_df = (
            docs.select("doc_id", "text")
            .join(
                broadcast(_sample_labels(labels, max_examples, materializer)), "doc_id"
            )
            .groupBy("doc_id", "label")
            .agg(F.min(extract_text_features("text")).alias("statistics"))
        )
        examples = materializer(features_df)
        n_examples, n_positive = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        rules = (
            _fit_tree_rules(examples, trees, max_depth)
            if 0 < n_positive < n_examples
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_examples - n_positive + 1))
            )
        rule_matches = let(
            col("statistics"), f"text -> array({', '.join(map(_rule_to_sql, rules))})"
        )
        pattern_counts = materializer(
            examples.withColumn("values", rule_matches)
            .groupBy("values", "label")
            .count()
        )
        lasso = LogisticRegression(
            elasticNetParam=1.0,
            regParam=reg_param,
            maxIter=60,
            tol=1e-5,
            weightCol="count",
        )
        model = lasso.fit(_prepare_training_data(pattern_counts))
    weighted_rules = [
        (rule, float(weight))
        for rule, weight in zip(rules, model.coefficients)
        if weight
    ]
    return RuleEnsemble(
        model.intercept, tuple(sorted(weighted_rules, key=lambda x: -abs(x[1])))
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column between 0 and 1, overwriting any existing column with that name.

    The score depends only on ``text``, so duplicate rows score the same. Null text counts as empty.
    """
    nested_df = nest_row(docs, extract_text_features("text").alias("statistics"))
    return unnest_row(nested_df, score=model.probability(col("statistics")))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    nested_df = nest_row(docs, extract_text_features("text").alias("statistics"))
    return unnest_row(
        nested_df.filter(model.probability(col("statistics")) >= threshold)
    )


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(f"text.{condition}D" for condition in rule)


def _sample_labels(
    labels: DataFrame, size: int, materializer: Materializer
) -> DataFrame:
    """Sample the valid labels with the lowest id hashes, sorting only about ``2 * size`` rows."""
    valid_labels = materializer(
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("double").alias("label"))
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        valid_labels.filter(sample_key * valid_labels.count() <= 2 * size)
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )


def _prepare_training_data(examples: DataFrame) -> DataFrame:
    """Vectorize the bounded sample in one sorted partition so partitioning can't affect the fit."""
    sorted_df = examples.coalesce(1).sortWithinPartitions("values", "label")
    return sorted_df.withColumn(
        "features", array_to_vector(col("values").cast("array<double>"))
    )


def _fit_tree_rules(examples: DataFrame, trees: int, max_depth: int) -> list[Rule]:
    values = array(*(f"statistics.{name}" for name in FEATURE_NAMES))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, maxBins=128, minInstancesPerNode=2, seed=1
    ).fit(_prepare_training_data(examples.select("label", values.alias("values"))))
    return sorted(
        {
            rule
            for tree in forest.trees
            for rule in _parse_tree_paths(tree.toDebugString)
        }
    )


def _parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield a rule for each root-to-node path in a printed tree, dropping redundant conditions."""
    path: dict[int, Condition] = {}
    for indent, feature_index, operator, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        feature_name = FEATURE_NAMES[int(feature_index)]
        path[len(indent)] = Condition(
            feature_name, operator == ">", round(float(threshold), 3)
        )
        tightest = {
            (condition.statistic, condition.above): condition
            for condition in path.values()
        }
        yield tuple(sorted(tightest.values()))


def _compute_feature_structs(texts: pa.Array) -> pa.Array:
    values = np.concatenate(
        [
            _compute_feature_matrix(TokenizedTexts(texts[chunk]))
            for chunk in iter_text_slices(texts)
        ]
    )
    return pa.StructArray.from_arrays(list(np.round(values, 2).T), FEATURE_NAMES)


def _compute_feature_matrix(words: TokenizedTexts) -> np.ndarray:
    """Return a matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    class_lookup = np.repeat(
        [_BYTE_CLASS_NAMES.index("symbol"), _BYTE_CLASS_NAMES.index("non_ascii")], 128
    ).astype(np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values()):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[words.data]
    classes_per_text = (
        classes[:-1] for classes in np.split(byte_classes, words.byte_bounds[1:-1])
    )
    class_counts = np.array(
        [
            np.bincount(classes, minlength=len(_BYTE_CLASS_NAMES))
            for classes in classes_per_text
        ]
    )

    is_letter = np.isin(
        byte_classes,
        [_BYTE_CLASS_NAMES.index(name) for name in ("lower", "upper", "non_ascii")],
    )
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            np.log10(1 + words.counts),
            np.log10(1 + segment_sums(lengths, words.bounds) / n_words),
            segment_sums(lengths <= 3, words.bounds) / n_words,
            segment_sums(~np.logical_or.reduceat(is_letter, words.starts), words.bounds)
            / n_words,
            segment_sums(
                ~run_start_mask(words.hashes, owners(words.bounds)), words.bounds
            )
            / n_words,
            np.diff(words.shingle_sets(1)[1]) / n_words,
            np.diff(words.shingle_sets(3)[1]) / np.maximum(words.counts - 2, 1),
        ]
    )
