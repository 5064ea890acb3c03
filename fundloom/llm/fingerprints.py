"""Similarity digests from statistically improbable features (Roussev, 2010).

Each byte window is ranked by how rare its entropy is in the corpus. The best-ranked window in each
run of consecutive windows gains a popularity point, and windows with a high enough score become
the text's features. An edit only affects nearby features. Features are inserted in order into a
chain of small Bloom filters, and digests are compared by their bit overlap in excess of chance.

Short texts have so few features that a single edit can change them all. Their digests therefore
include a second, *fine* filter of all byte n-grams, which is used to compare short texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from fundloom.llm.arrays import (
    lengths_to_offsets,
    mix,
    popcount,
    owners,
    concat_ranges,
    find_run_offsets,
    sliding_minimum,
    iter_text_batches,
    iter_text_slices,
)
from fundloom.llm.frames import nest_row_except, unnest_row
from fundloom.llm.words import sliding_uint64, concat_text_bytes

WINDOW_BYTES = 32
POPULARITY_WINDOWS = 32
MIN_POPULARITY_SCORE = 8
ENTROPY_CLASSES = 1001
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
FINE_WINDOW_BYTES = 4

# Small enough for a chunk to stay in the CPU cache across repeated passes.
_CHUNK_BYTES = 128 << 10
_TEXT_PADDING_BYTES = WINDOW_BYTES + POPULARITY_WINDOWS
_NO_WINDOW = ENTROPY_CLASSES
_POSITION_BITS = 40


def fit_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by frequency across all windows of ``text``, with 0 for the rarest.

    Ties go to the higher entropy, so an empty corpus ranks by entropy alone. Digests are only
    comparable if they were computed with the same ranks.
    """

    def count_entropy_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for chunk_slice in iter_text_slices(batch["text"], _CHUNK_BYTES):
                counts += np.bincount(
                    _EntropyWindows(batch["text"][chunk_slice]).classes,
                    minlength=len(counts),
                )
        observed = np.flatnonzero(counts[:ENTROPY_CLASSES])
        yield pa.record_batch({"entropy": observed, "windows": counts[observed]})

    counts = np.zeros(ENTROPY_CLASSES, np.int64)
    counts_df = docs.select("text").mapInArrow(
        count_entropy_classes, "entropy long, windows long"
    )
    for entropy, window_count in counts_df.groupBy("entropy").sum("windows").collect():
        counts[entropy] = window_count
    return np.argsort(np.lexsort((-np.arange(ENTROPY_CLASSES), counts)))


def fingerprint(text: Column | str, entropy_ranks: np.ndarray) -> Column:
    """Compute a text's Base64 digest, with one 256-byte filter for every few kilobytes.

    If the text's fine windows fit in one filter, that filter is appended after a colon. Identical
    texts have identical digests. Null is treated as empty. A text shorter than one window is
    zero-padded to the window size.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        return _compute_digests(texts, entropy_ranks)

    return arrow_udf(compute_digests, "string")(text)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Score digest similarity: 1 if identical, about 0 if unrelated, null if either is null.

    Each filter is scored against its best match in the other chain. The result is the mean over
    the filters of both chains, weighted by their set-bit counts, so it is symmetric.
    If both digests have a fine filter, those are compared instead.
    """
    return arrow_udf(_compare_digests, "double")(left, right)


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], entropy_ranks: np.ndarray
) -> DataFrame:
    """Fingerprint ``text`` and compare it with each of ``other_cols`` in a single pass.

    Replaces the text columns with ``fingerprint`` plus ``<name>_fingerprint`` and the similarity
    ``near_<name>`` for each of ``other_cols``. Keeps all rows and any other non-conflicting columns.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_batches(batches):
            digests, *other_digests = (
                _compute_digests(chunk[name], entropy_ranks)
                for name in ("text", *other_cols)
            )
            scores = map(partial(_compare_digests, digests), other_digests)
            yield pa.record_batch(
                [chunk["row"], digests, *other_digests, *scores],
                ["row", *added_schema.names],
            )

    digest_fields = [
        "fingerprint string",
        *(f"{name}_fingerprint string" for name in other_cols),
    ]
    added_schema = StructType.fromDDL(
        ", ".join([*digest_fields, *(f"near_{name} double" for name in other_cols)])
    )
    df = nest_row_except(df, "text", *other_cols)
    scored_df = df.mapInArrow(
        compare_batches, StructType([df.schema["row"], *added_schema])
    )
    return unnest_row(scored_df, **{name: col(name) for name in added_schema.names})


def _compute_digests(texts: pa.Array, entropy_ranks: np.ndarray) -> pa.Array:
    digests = [
        b":".join(base64.b64encode(part) for part in parts if len(part))
        for chunk_slice in iter_text_slices(texts, _CHUNK_BYTES)
        for parts in zip(
            _build_filter_chains(texts[chunk_slice], entropy_ranks),
            _build_fine_filters(texts[chunk_slice]),
        )
    ]
    return pa.array(digests, pa.string())


def _compare_digests(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    pairs = zip(ours.to_pylist(), theirs.to_pylist())
    return pa.array(
        [_score_digest_pair(a, b) if a and b else None for a, b in pairs], pa.float64()
    )


class _EntropyWindows:
    """Per-window entropy classes for texts padded so that feature selection never spans two."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = concat_text_bytes(texts, bytes(_TEXT_PADDING_BYTES))
        self.data = np.concatenate([np.zeros(_TEXT_PADDING_BYTES, np.uint8), data])
        self.bounds = offsets + _TEXT_PADDING_BYTES
        self.classes = _compute_entropy_classes(self.data)
        ends = (
            np.maximum(
                self.bounds[1:] - _TEXT_PADDING_BYTES - WINDOW_BYTES, self.bounds[:-1]
            )
            + 1
        )
        self.classes[:_TEXT_PADDING_BYTES] = self.classes[
            concat_ranges(ends, self.bounds[1:] - ends)
        ] = _NO_WINDOW


def _compute_entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute the entropy class of each sliding window. The first window must be all zeros.

    Sliding a window by one byte changes the sum of ``c * log2(c)`` over its byte counts by an amount
    that depends only on how often the outgoing and incoming bytes occur in the rest of the window.
    """
    matches_ahead, matches_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += matches
        matches_behind[distance:] += matches
    counts = np.arange(WINDOW_BYTES + 1)
    weights = counts * np.log2(np.maximum(counts, 1))
    steps = np.diff(
        np.rint(weights / weights[-1] * ((ENTROPY_CLASSES - 1) << 16))
    ).astype(np.int32)
    deltas = steps.take(matches_ahead[:-WINDOW_BYTES]) - steps.take(
        matches_behind[WINDOW_BYTES:]
    )
    entropy = np.zeros(len(data), np.int32)
    np.cumsum(deltas, out=entropy[1 : len(deltas) + 1])
    return entropy >> 16


def _select_features(windows: _EntropyWindows, entropy_ranks: np.ndarray) -> np.ndarray:
    """Return window positions that meet the popularity threshold. A text's best always does."""
    ranks = np.append(entropy_ranks, ENTROPY_CLASSES).astype(np.int64) << _POSITION_BITS
    candidates = ranks.take(windows.classes) | np.arange(len(windows.classes))
    minima = sliding_minimum(candidates, POPULARITY_WINDOWS)
    run_offsets = find_run_offsets(minima)
    positions = minima[
        run_offsets[:-1][np.diff(run_offsets) >= MIN_POPULARITY_SCORE]
    ] & ((1 << _POSITION_BITS) - 1)
    return positions[windows.classes[positions] != _NO_WINDOW]


def _build_filter_chains(
    texts: pa.Array, entropy_ranks: np.ndarray
) -> list[np.ndarray]:
    """Build a Bloom filter chain from each text's selected features."""
    windows = _EntropyWindows(texts)
    positions = _select_features(windows, entropy_ranks)
    uint64_words = sliding_uint64(windows.data)
    hashes = np.full(len(positions), WINDOW_BYTES, np.uint64)
    for offset in range(0, WINDOW_BYTES, 8):
        hashes = mix(hashes + uint64_words[positions + offset])
    return _hashes_to_bloom_filters(hashes, np.searchsorted(positions, windows.bounds))


def _build_fine_filters(texts: pa.Array) -> list[np.ndarray]:
    """Build one Bloom filter of all fine windows per text, or none if they exceed its capacity."""
    data, offsets = concat_text_bytes(texts, bytes(FINE_WINDOW_BYTES))
    sizes = np.diff(offsets) - FINE_WINDOW_BYTES
    counts = np.maximum(sizes - FINE_WINDOW_BYTES, 0) + 1
    counts[counts > FILTER_FEATURES] = 0
    positions = concat_ranges(offsets[:-1], counts)
    packed = np.ones(len(positions), np.uint64)
    for offset in range(FINE_WINDOW_BYTES):
        packed = packed << np.uint64(8) | data[positions + offset]
    return _hashes_to_bloom_filters(mix(packed), lengths_to_offsets(counts))


def _hashes_to_bloom_filters(
    hashes: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Deduplicate each text's hashes and insert them in order into bit-packed Bloom filters."""
    text_ids = owners(offsets)
    first_indices = np.sort(
        np.unique(hashes + text_ids.astype(np.uint64), return_index=True)[1]
    )
    hashes = hashes[first_indices]
    text_ids = text_ids[first_indices]

    counts = np.bincount(text_ids, minlength=len(offsets) - 1)
    chain_offsets = lengths_to_offsets(-(-counts // FILTER_FEATURES))
    filter_ids = (
        chain_offsets[text_ids]
        + (np.arange(len(text_ids)) - lengths_to_offsets(counts)[text_ids])
        // FILTER_FEATURES
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(FEATURE_BITS):
        hashes, bit = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_ids, bit] = True
    return np.split(np.packbits(bits, axis=1), chain_offsets[1:-1])


def _score_digest_pair(left: str, right: str) -> float:
    *_, finest_common_parts = zip(left.split(":"), right.split(":"))
    left_filters, right_filters = (
        np.frombuffer(base64.b64decode(part), np.uint64).reshape(-1, FILTER_BITS // 64)
        for part in finest_common_parts
    )
    left_counts = popcount(left_filters)
    right_counts = popcount(right_filters)
    left_best = np.zeros(len(left_filters))
    right_best = np.zeros(len(right_filters))
    for i, (left_filter, bit_count) in enumerate(zip(left_filters, left_counts)):
        max_overlap = np.minimum(bit_count, right_counts)
        expected_overlap = bit_count * right_counts / FILTER_BITS
        cutoff = np.minimum(
            expected_overlap + 2 * np.sqrt(expected_overlap), max_overlap - 0.5
        )
        scores = np.maximum(
            (popcount(left_filter & right_filters) - cutoff) / (max_overlap - cutoff), 0
        )
        left_best[i] = (scores * max_overlap).max()
        np.maximum(right_best, scores * max_overlap, out=right_best)
    return (left_best.sum() + right_best.sum()) / (
        left_counts.sum() + right_counts.sum()
    )
