"""Tests that packing preserves all token IDs and produces full, cost-balanced sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fundloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_pool,
    pack_documents,
)
from fundloom.llm.tokenizing import Encoder, default_tokenizer_path
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan

TEXT_FRAGMENTS = [
    *"ab1é日🙂.'  \n\t\u00a0\u0085\u2003\u3000\x1c\x00",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, 1)
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)
    ]
    for batch in ([None, ""], texts[:2000], [*texts[2000:], None]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def brute_force_pack(sizes, config):
    """Reference implementation of ``pack_pool`` that scans every sequence for each piece."""
    capacity = config.capacity
    num_sequences = -(-sum(sizes) // capacity)
    free_space = [capacity] * num_sequences
    costs = [0.0] * num_sequences
    pieces = [
        (-min(capacity, size - start), row, start)
        for row, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    while pieces:
        neg_length, row, start = pieces.pop(pieces.index(min(pieces)))
        length = min(-neg_length, max(free_space))
        target = min(
            (n for n in range(num_sequences) if free_space[n] >= length),
            key=costs.__getitem__,
        )
        if length < -neg_length:
            pieces.append((neg_length + length, row, start + length))
        yield row, start, length, target, capacity - free_space[target]
        free_space[target] -= length
        costs[target] += config.cost(length)


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    config = PackingConfig(capacity=64, break_even_tokens=64)
    sizes = [int(rng.lognormvariate(3, 1)) + 1 for _ in range(rng.randrange(1, 150))]
    assert sorted(pack_pool(sizes, config)) == sorted(brute_force_pack(sizes, config))


def test_packing_balances_costs_better_than_concatenation():
    rng = random.Random(0)
    config = PackingConfig(break_even_tokens=512)
    sizes = [min(int(rng.lognormvariate(5, 1)) + 1, 900) for _ in range(3000)]
    packed_costs = Counter()
    for _, _, length, sequence, _ in pack_pool(sizes, config):
        packed_costs[sequence] += config.cost(length)
    boundaries = np.union1d(np.cumsum(sizes), np.arange(0, sum(sizes), 2048))
    concat_costs = np.bincount(
        boundaries[:-1] // 2048, config.cost(np.diff(boundaries))
    )[:-1]
    assert pstdev(packed_costs.values()) < concat_costs.std() / 3


def test_pieces_and_sequences_preserve_all_token_ids(spark):
    rng = random.Random(10)
    pairs = [
        (n, " ".join(random_words(rng, rng.randrange(400)))) for n in range(200)
    ] + edge_case_texts()
    docs = with_conflicting_columns(documents(spark, pairs, partitions=2))
    pieces_df = pack_documents(
        docs, PackingConfig(512, pool_sequences=100), order=["doc_id", "text"]
    )
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(bytes)
    for doc_id, text in pairs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        actual.update(
            (row.doc_id, row.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, row.start)
        )
        assert (4 * row.offset, row.length) == (
            len(sequences[row.sequence_id]),
            len(ids),
        )
        sequences[row.sequence_id] += row.ids
    assert actual == expected
    assert max(map(len, sequences.values())) == 4 * 512
    assert expected.total() > 0.99 * 512 * len(sequences)
    assert (
        dict(assemble_sequences(pieces_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    pieces_df = pack_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert pieces_df.collect() == [] and "Exchange" not in get_physical_plan(pieces_df)
