"""Test the language model against a dictionary-based reference model and on held-out text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product
from math import log10

import numpy as np
import pytest

from fundloom.llm import language_model
from fundloom.llm.arrays import composite_sort_key
from fundloom.llm.elias_fano import EliasFano, encode
from fundloom.llm.language_model import (
    LanguageModelConfig,
    score_texts,
    train_language_model,
)
from fundloom.llm.ngram_trie import (
    LOG_UNIT,
    Trie,
    build_trie,
    map_arrays,
    save_arrays,
    trigram_keys,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    ("count", "universe"), [(1, 1), (1, 10**9), (900, 50), (3000, 10**12)]
)
def test_elias_fano_round_trips_values_and_finds_successors(count, universe):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, universe, count) // rng.integers(1, 1000, count))
    words = encode(values)
    sequence = EliasFano(words)
    assert sequence[np.arange(count)].tolist() == values.tolist()
    assert 64 * len(words) <= 600 + count * (4 + max(np.log2(universe / count), 0))

    targets = np.concatenate([values, values + 1, rng.integers(0, 2 * universe, 500)])
    starts, ends = np.sort(rng.integers(0, count + 1, (2, len(targets))), axis=0)
    expected = np.clip(np.searchsorted(values, targets), starts, ends)
    assert sequence.successor(targets, starts, ends).tolist() == expected.tolist()


@pytest.mark.parametrize("tokens", [0, 3000])
def test_memory_mapped_trie_probabilities_sum_to_one_per_context(tmp_path, tokens):
    token_ids = np.minimum(np.random.default_rng(0).zipf(1.5, tokens), 29)
    unigrams = np.append(0, np.full(30, 1 / 30))
    trigram_counts = np.unique(
        trigram_keys(token_ids[:-2], token_ids[1:-1], token_ids[2:]), return_counts=True
    )
    save_arrays(f"{tmp_path}/trie", build_trie(*trigram_counts, unigrams, 0.75, 2))
    arrays = map_arrays(f"file://{tmp_path}/trie")
    assert not any(array.flags.owndata for array in arrays.values() if len(array))
    all_trigrams = trigram_keys(*(np.indices((30, 30, 30)) + 1)).ravel()
    probabilities = 10 ** (
        Trie(arrays, unigrams).log_probabilities(all_trigrams) * LOG_UNIT
    )
    assert probabilities.reshape(900, 30).sum(axis=1) == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize("bits", [3, 30, 63])
def test_composite_sort_key_preserves_row_order_at_any_bit_width(bits):
    rng = np.random.default_rng(bits)
    rows = rng.choice(rng.integers(-(1 << bits), 1 << bits, 9), (2000, 3))
    ranks = np.unique(rows, axis=0, return_inverse=True)[1].ravel()
    assert (
        np.unique(composite_sort_key(*rows.T), return_inverse=True)[1].tolist()
        == ranks.tolist()
    )


def tokenize(text):
    return [*split_words(ascii_lower(text)), "the end"]


class ReferenceLanguageModel:
    """Reference implementation of the trigram model, without sharding, tries or quantization."""

    def __init__(self, texts):
        self.counts = Counter(token for text in texts for token in tokenize(text))
        self.total = self.counts.total() + 0.1 * (len(self.counts) + 1)
        self.rare = (
            1.1 * sum(count == 1 for count in self.counts.values()) + 0.1
        ) / self.total
        self.after = defaultdict(Counter)
        for prev2, prev1, word in (
            trigram for text in texts for trigram in self.trigrams(text)
        ):
            self.after[prev1][word] += not self.after[prev2, prev1][word]
            self.after[prev2, prev1][word] += 1

    def trigrams(self, text):
        tokens = [
            token if self.counts[token] > 1 else "a rare word"
            for token in tokenize(text)
        ]
        return zip(["the start"] * 2 + tokens, ["the start"] + tokens, tokens)

    def alone(self, word):
        return (
            self.rare
            if word == "a rare word"
            else (self.counts[word] + 0.1) / self.total
        )

    def smoothed(self, context, word, lower_order_prob, min_count):
        next_counts = self.after[context]
        discounted = {
            token: count - 0.9
            for token, count in next_counts.items()
            if count >= min_count
        }
        return lower_order_prob + (
            discounted.get(word, 0) - sum(discounted.values()) * lower_order_prob
        ) / (next_counts.total() or 1)

    def gain(self, text):
        for prev2, prev1, word in self.trigrams(text):
            bigram_prob = self.smoothed(prev1, word, self.alone(word), 1)
            yield log10(
                self.smoothed((prev2, prev1), word, bigram_prob, 2) / self.alone(word)
            )


def generate_markov_texts(seed, count):
    """Generate Markov chain texts in which each word largely determines the next."""
    rng = random.Random(seed)
    for _ in range(count):
        state, words = 0, []
        for _ in range(rng.randrange(20, 80)):
            state = (state * 7 + rng.choice([1, 1, 1, 2])) % 61
            words.append(
                f"W{state}" if rng.random() < 0.95 else f"r{rng.randrange(2000)}"
            )
        yield " ".join(words)


def test_scores_match_reference_model(spark, tmp_path):
    edge_cases = [(doc_id, text and text[:6000]) for doc_id, text in edge_case_texts()]
    train_docs = [*enumerate(generate_markov_texts(0, 150)), *edge_cases]
    eval_docs = [
        *enumerate(generate_markov_texts(1, 30)),
        *train_docs[:30],
        *edge_case_texts(),
    ]
    train_language_model(
        with_conflicting_columns(documents(spark, train_docs)), f"{tmp_path}/model"
    )
    rows = score_texts(
        with_conflicting_columns(documents(spark, eval_docs)).selectExpr(
            "*", "text as copy"
        ),
        f"{tmp_path}/model",
    ).collect()
    assert Counter((row.doc_id, row.copy) for row in rows) == Counter(eval_docs)

    reference = ReferenceLanguageModel([text for _, text in train_docs])
    for row in rows:
        tokens = tokenize(row.copy)
        num_known = sum(reference.counts[token] > 0 for token in tokens)
        assert (row.n_tokens, row.n_known, row.ids) == (len(tokens), num_known, "mine")
        assert row.train_tokens == reference.counts.total()
        base_score = sum(log10(reference.alone(token)) for token in tokens)
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert row.score == pytest.approx(
            base_score + sum(reference.gain(row.copy)), abs=0.01 * len(tokens)
        )


def test_predicts_held_out_text_with_many_shards_and_small_vocabulary(spark, tmp_path):
    train_texts = list(generate_markov_texts(0, 300))
    held_out = list(generate_markov_texts(1, 40))
    config = LanguageModelConfig(vocabulary_size=55, shard_tokens=400)
    train_language_model(
        documents(spark, enumerate(train_texts)), f"{tmp_path}/model", config
    )
    assert spark.read.parquet(f"{tmp_path}/model/shards").count() > 30
    rows = score_texts(
        documents(spark, enumerate(held_out)), f"{tmp_path}/model"
    ).collect()
    reference = ReferenceLanguageModel(train_texts)
    for row in rows:
        base_score = sum(
            log10(reference.alone(token)) for token in tokenize(held_out[row.doc_id])
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
    assert (
        0.5 * sum(row.base_score for row in rows) < sum(row.score for row in rows) < 0
    )


def max_error_per_token(spark, folder, train_texts, eval_texts, config):
    train_language_model(documents(spark, enumerate(train_texts)), folder, config)
    rows = score_texts(documents(spark, enumerate(eval_texts)), folder).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(eval_texts)))
    reference = ReferenceLanguageModel(train_texts)
    errors = []
    for row in rows:
        tokens = tokenize(eval_texts[row.doc_id])
        base_score = sum(log10(reference.alone(token)) for token in tokens)
        assert row.n_known == sum(reference.counts[token] > 0 for token in tokens)
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        errors.append(
            abs(row.score - base_score - sum(reference.gain(eval_texts[row.doc_id])))
            / len(tokens)
        )
    return max(errors)


@pytest.mark.parametrize("shard_tokens", [40, 400])
def test_words_split_across_shards_keep_global_statistics(
    spark, tmp_path, shard_tokens
):
    rng = random.Random(2)
    train_texts = list(generate_markov_texts(0, 150))
    shuffled_texts = [
        " ".join(rng.sample(text.split(), 20)) for text in train_texts[:30]
    ]
    eval_texts = [*train_texts[:30], *generate_markov_texts(1, 30), *shuffled_texts]
    config = LanguageModelConfig(shard_tokens=shard_tokens)
    assert (
        max_error_per_token(spark, f"{tmp_path}/model", train_texts, eval_texts, config)
        < 0.01
    )


def test_words_outside_vocabulary_file_keep_their_ngrams(spark, tmp_path):
    train_texts = list(generate_markov_texts(0, 150))
    eval_texts = [*train_texts[:30], *generate_markov_texts(1, 30), "", None]
    config = LanguageModelConfig(vocabulary_size=5, shard_tokens=100)
    assert (
        max_error_per_token(spark, f"{tmp_path}/model", train_texts, eval_texts, config)
        < 0.01
    )


def test_scores_are_independent_of_vocabulary_size_for_any_word_order(spark, tmp_path):
    all_sequences = [
        " ".join(words) for n in range(1, 7) for words in product("abc", repeat=n)
    ]
    train_docs = [*enumerate(all_sequences), (-1, "a " * 3000), *edge_case_texts()]
    eval_docs = [
        *train_docs,
        *enumerate(text.replace("c", "new") for text in all_sequences),
    ]

    def train_and_score(vocabulary_size):
        model_dir = f"{tmp_path}/{vocabulary_size}"
        config = LanguageModelConfig(vocabulary_size=vocabulary_size, shard_tokens=4000)
        train_language_model(documents(spark, train_docs), model_dir, config)
        return score_texts(
            documents(spark, eval_docs).selectExpr("*", "hash(text) AS copy"), model_dir
        )

    assert_rows_equal(
        train_and_score(vocabulary_size=1),
        collect_rows(train_and_score(vocabulary_size=10_000)),
    )


def test_full_texts_are_never_shuffled(spark, settings, written, tmp_path, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.createDataFrame(
        list(enumerate(generate_markov_texts(0, 20))), "doc_id long, text string"
    )
    train_language_model(
        docs, f"{tmp_path}/model", LanguageModelConfig(vocabulary_size=55)
    )
    score_texts(docs, f"{tmp_path}/model")
    for df, _ in written:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not re.search(
        r"\b(text|ids)#", " ".join(exchange_inputs)
    )


def test_only_shards_of_split_words_require_second_shuffle(
    spark, tmp_path, monkeypatch
):
    original_write_shards = language_model._write_shards
    first_pass_shards = []

    def spy_write_shards(*args):
        first_pass_shards.extend(tmp_path.glob("model/shard-*"))
        original_write_shards(*args)

    monkeypatch.setattr(language_model, "_write_shards", spy_write_shards)
    texts = [*generate_markov_texts(0, 150), None, "", ""]
    config = LanguageModelConfig(shard_tokens=200)
    assert max_error_per_token(spark, f"{tmp_path}/model", texts, texts, config) < 0.01

    num_shards = len(list(tmp_path.glob("model/shard-*")))
    assert num_shards / 2 < len(first_pass_shards) < num_shards
    tries = [
        map_arrays(f"{tmp_path}/model/shard-{shard}") for shard in range(num_shards)
    ]
    expected_sizes = [
        (
            shard,
            len(trie["probability_codes"]),
            sum(array.nbytes for array in trie.values()),
        )
        for shard, trie in enumerate(tries)
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/model/shards"), expected_sizes)


def test_predicts_next_word_with_over_a_million_distinct_words(spark, tmp_path):
    words_expr = "transform(sequence(1, 1000), n -> concat('w', id % 1100 * 1000 + n))"
    docs = spark.range(2200).selectExpr("id", f"array_join({words_expr}, ' ') as text")
    train_language_model(docs, f"{tmp_path}/model")
    rows = score_texts(docs.filter("id < 50"), f"{tmp_path}/model").collect()

    word_prob, eos_prob = (
        count / (2200 * 1001 + 0.1 * 1_100_002) for count in (2.1, 2200.1)
    )
    first_score, inner_score, eos_score = (
        log10(
            0.55 / num_successors + 0.45 * (0.1 / num_successors + 0.9 * unigram_prob)
        )
        for num_successors, unigram_prob in [
            (1100, word_prob),
            (1, word_prob),
            (1, eos_prob),
        ]
    )
    assert [row.score for row in rows] == pytest.approx(
        [first_score + 999 * inner_score + eos_score] * 50, abs=0.5
    )


def test_training_and_scoring_handle_empty_tables(spark, tmp_path):
    train_language_model(documents(spark, []), f"{tmp_path}/model")
    assert score_texts(documents(spark, []), f"{tmp_path}/model").collect() == []
    text_only_df = documents(spark, [(1, "a b")]).select("text")
    (row,) = score_texts(text_only_df, f"{tmp_path}/model").collect()
    assert tuple(row) == (3, 0, 0, 0.0, 0.0, 1.0)
