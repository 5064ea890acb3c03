"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The three levels are the previous word, the word before that, and the next word. Bigrams are stored
under ``NO_WORD`` on the second level. Each level holds pointers to each parent's children and the
children's word ids, made monotonic by adding the last value stored for the preceding parent.
Probabilities use interpolated Kneser-Ney smoothing and, like the backoff weights, are quantised to
one byte each. A context whose n-grams are all in other shards gets a single ``NO_WORD`` placeholder
child so that its backoff weight can be stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa

from fundloom.llm.arrays import (
    to_list_array,
    run_start_mask,
    composite_sort_key,
    owners,
    find_run_offsets,
    segment_sums,
)
from fundloom.llm.elias_fano import EliasFano, encode
from fundloom.llm.files import created_whole, map_or_read_file

NO_WORD = 0
# Log probabilities are integer multiples of this unit, so their sums are order-independent.
LOG_UNIT = 2.0**-12

_LEVELS = ("previous", "older", "next")
_KEY_DTYPE = np.dtype([(level, np.int64) for level in _LEVELS])
_QUANTISATION_BINS = 256


class WordLookup(Protocol):
    """Array-like, vectorised lookup of values by word id."""

    def __getitem__(self, ids: np.ndarray, /) -> np.ndarray: ...


def trigram_keys(
    older: np.ndarray | int, previous: np.ndarray, words: np.ndarray | int
) -> np.ndarray:
    """Build a structured array of trigram keys that sort in trie order."""
    keys = np.empty(previous.shape, _KEY_DTYPE)
    keys["previous"], keys["older"], keys["next"] = previous, older, words
    return keys


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct trigram keys and the inverse indices that rebuild ``keys``."""
    sort_key = composite_sort_key(*(keys[level] for level in _LEVELS))
    order = np.argsort(sort_key)
    is_run_start = run_start_mask(sort_key[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return keys.take(order[is_run_start]), inverse


def to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / LOG_UNIT).astype(np.int64)


def save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to a single-row Arrow file."""
    batch = pa.record_batch(
        {name: to_list_array(array, [0, len(array)]) for name, array in arrays.items()}
    )
    with created_whole(path) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays`` as views of the memory-mapped file."""
    batch = pa.ipc.open_file(map_or_read_file(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


class NgramCounts:
    """N-gram counts from sorted distinct trigrams: all bigrams, then the unpruned trigrams.

    Bigrams use continuation counts (the number of distinct preceding words). ``tallies`` has three
    rows that can be summed across shards: each context's total count, the total count of its
    retained n-grams, and the number of retained n-grams.
    """

    def __init__(
        self, trigrams: np.ndarray, counts: np.ndarray, min_count: int
    ) -> None:
        bigrams, bigram_indices = distinct(_to_bigram_keys(trigrams))
        self.bigrams = len(bigrams)
        self.shorter = bigram_indices[counts >= min_count]
        keep_mask = np.append(np.ones(len(bigrams), bool), counts >= min_count)
        counts = np.append(np.bincount(bigram_indices), counts)
        previous, older, words = (
            np.append(bigrams[level], trigrams[level]) for level in _LEVELS
        )
        offsets = find_run_offsets(previous, older)
        self.contexts = trigram_keys(
            older[offsets[:-1]], previous[offsets[:-1]], NO_WORD
        )
        self.tallies = np.stack(
            [
                segment_sums(values, offsets)
                for values in (counts, counts * keep_mask, keep_mask)
            ]
        )
        self.owners = owners(offsets)[keep_mask]
        self.words = words[keep_mask]
        self.counts = counts[keep_mask]


def build_trie(
    trigrams: np.ndarray,
    counts: np.ndarray,
    unigrams: WordLookup,
    discount: float,
    min_count: int,
    shared: tuple[np.ndarray, np.ndarray] | None = None,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from sorted distinct trigram keys and unigram probabilities.

    Trigrams seen fewer than ``min_count`` times are pruned, and all their probability mass backs
    off to the bigrams. ``shared`` holds the contexts that span shards and their global tallies.
    """
    ngrams = NgramCounts(trigrams, counts, min_count)
    shared_contexts, shared_stats = shared or (
        ngrams.contexts[:0],
        ngrams.tallies[:, :0],
    )
    contexts, inverse = distinct(np.concatenate([ngrams.contexts, shared_contexts]))
    context_stats = np.zeros((len(ngrams.tallies), len(contexts)), np.int64)
    context_stats[:, inverse[: len(ngrams.contexts)]] = ngrams.tallies
    context_stats[:, inverse[len(ngrams.contexts) :]] = shared_stats
    total, retained_total, num_retained = context_stats
    backoffs = (total - retained_total + discount * num_retained) / total

    context_ids = inverse[ngrams.owners]
    probabilities = (ngrams.counts - discount) / total[context_ids]
    bigram_rows = slice(ngrams.bigrams)
    trigram_rows = slice(ngrams.bigrams, None)
    probabilities[bigram_rows] += (
        backoffs[context_ids[bigram_rows]] * unigrams[ngrams.words[bigram_rows]]
    )
    probabilities[trigram_rows] += (
        backoffs[context_ids[trigram_rows]] * probabilities[ngrams.shorter]
    )

    empty_contexts = np.flatnonzero(
        (num_retained > 0)
        & (np.bincount(context_ids, minlength=len(num_retained)) == 0)
    )
    context_ids = np.append(context_ids, empty_contexts)
    words = np.append(ngrams.words, np.full(len(empty_contexts), NO_WORD))
    probabilities = np.append(
        probabilities, np.full(len(empty_contexts), probabilities.min(initial=1))
    )
    order = np.argsort(context_ids, kind="stable")
    arrays = {
        **_quantise_probabilities("probability", probabilities[order]),
        **_quantise_probabilities("backoff", backoffs[num_retained > 0]),
    }
    path = [
        *(column[context_ids[order]] for column in _to_level_columns(contexts)[:-1]),
        words[order],
    ]
    for level in reversed(_LEVELS):
        ids, pointers = path[-1], find_run_offsets(*path[:-1])
        last_ids = ids[pointers[1:] - 1]
        arrays[f"{level}_pointers"] = encode(pointers)
        arrays[f"{level}_ids"] = encode(
            ids + (np.cumsum(last_ids) - last_ids)[owners(pointers)]
        )
        path = [column[pointers[:-1]] for column in path[:-1]]
    return arrays


class Trie:
    """Probability and backoff lookups over the arrays returned by ``build_trie``."""

    def __init__(self, arrays: Mapping[str, np.ndarray], unigrams: WordLookup) -> None:
        self._arrays, self._unigrams = arrays, unigrams
        self._levels = [
            (EliasFano(arrays[f"{level}_pointers"]), EliasFano(arrays[f"{level}_ids"]))
            for level in _LEVELS
        ]

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the conditional log10 probability of each trigram's last word, in ``LOG_UNIT``."""
        trigrams, inverse = distinct(trigrams)
        bigrams, bigram_indices = distinct(_to_bigram_keys(trigrams))
        bigram_log_probs = self._backed_off(
            bigrams, to_log_units(self._unigrams[bigrams["next"]])
        )
        return self._backed_off(trigrams, bigram_log_probs[bigram_indices])[inverse]

    def log_backoffs(self, older: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Return each context's log10 backoff weight in ``LOG_UNIT``, or 0 if not in this shard."""
        contexts, inverse = distinct(trigram_keys(older, previous, NO_WORD))
        nodes = self._path(_to_level_columns(contexts)[:-1])[-1]
        log_weights = np.zeros(len(nodes), np.int64)
        log_weights[nodes >= 0] = self._decoded("backoff", nodes[nodes >= 0])
        return log_weights[inverse]

    def _backed_off(self, keys: np.ndarray, fallback: np.ndarray) -> np.ndarray:
        *_, contexts, nodes = self._path(_to_level_columns(keys))
        fallback[contexts >= 0] += self._decoded("backoff", contexts[contexts >= 0])
        fallback[nodes >= 0] = self._decoded("probability", nodes[nodes >= 0])
        return fallback

    def _decoded(self, name: str, nodes: np.ndarray) -> np.ndarray:
        return self._arrays[f"{name}_values"][self._arrays[f"{name}_codes"][nodes]]

    def _path(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """Return the node indices of sorted keys at each level from the root; -1 if missing."""
        words, depth = columns[-1], len(columns) - 1
        if depth == 0:
            return [np.full(len(words), 0 if len(self._levels[0][1]) else -1)]
        prefix_offsets = find_run_offsets(*columns[:-1])
        ancestors = self._path([column[prefix_offsets[:-1]] for column in columns[:-1]])
        pointers, ids = self._levels[depth - 1]
        has_parent = ancestors[-1] >= 0
        parents = ancestors[-1][has_parent]
        starts = pointers[parents]
        ends = pointers[parents + 1]
        bases = np.where(starts > 0, ids[np.maximum(starts - 1, 0)], 0)

        prefix_ids = owners(prefix_offsets)
        query_rows = np.flatnonzero(has_parent[prefix_ids])
        parent_indices = (np.cumsum(has_parent) - 1)[prefix_ids[query_rows]]
        targets = bases[parent_indices] + words[query_rows]
        ends = ends[parent_indices]
        candidates = np.minimum(
            ids.successor(targets, starts[parent_indices], ends), ends - 1
        )
        nodes = np.full(len(words), -1)
        nodes[query_rows] = np.where(ids[candidates] == targets, candidates, -1)
        return [*(level[prefix_ids] for level in ancestors), nodes]


def _to_bigram_keys(trigrams: np.ndarray) -> np.ndarray:
    return trigram_keys(NO_WORD, trigrams["previous"], trigrams["next"])


def _to_level_columns(keys: np.ndarray) -> list[np.ndarray]:
    """Split keys into a constant root column followed by one column per trie level."""
    return [np.zeros(len(keys), np.int8), *(keys[level] for level in _LEVELS)]


def _quantise_probabilities(
    name: str, probabilities: np.ndarray
) -> dict[str, np.ndarray]:
    """Quantise to one-byte codes using equal-width log bins; each decodes to its bin's mean."""
    log_probs = to_log_units(probabilities)
    codes = log_probs * (_QUANTISATION_BINS - 1) // min(log_probs.min(initial=0), -1)
    bin_means = np.bincount(codes, log_probs, _QUANTISATION_BINS) / np.maximum(
        np.bincount(codes, minlength=_QUANTISATION_BINS), 1
    )
    values = np.rint(bin_means).astype(np.int64)
    return {f"{name}_codes": codes.astype(np.uint8), f"{name}_values": values}
