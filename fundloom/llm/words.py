"""Vectorised tokenization of texts into words and n-grams, as offsets and 64-bit hashes.

A word is a maximal sequence of characters other than space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fundloom.llm.arrays import lengths_to_offsets, mix, owners, concat_ranges

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Longer words are hashed individually instead of in vectorised eight-byte chunks.
_LONG_WORD_BYTES = 64


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and their offsets.

    Nulls are treated as empty strings.
    """
    binary_type = pa.large_binary()
    terminator = pa.scalar(terminator, binary_type)
    empty = pa.scalar(b"", binary_type)
    joined = pc.binary_join_element_wise(
        texts.cast(binary_type).fill_null(empty), terminator, empty
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``length`` hashes, in log(length) passes."""
    if length == 1 or len(hashes) < length:
        return hashes[: max(len(hashes) - length + 1, 0)]
    half = length // 2
    half_hashes = rolling_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_MULTIPLIER, half, 1 << 64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_MULTIPLIER) + hashes[length - 1 :]
        if length % 2
        else combined
    )


class TokenizedTexts:
    """A text column split into words, indexed consecutively across texts. Nulls have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains the words from ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive), and its bytes start at ``byte_bounds[t]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        self.data, self.byte_bounds = concat_text_bytes(
            pc.ascii_lower(texts) if lower else texts, b" "
        )
        in_word = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        lengths = self.ends - self.starts
        chunks = sliding_uint64(self.data)
        first_chunks = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix(
            first_chunks + lengths.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_chunks = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix(hashes[pending] + next_chunks)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``length``-word window in a text, and per-text offsets."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def shingle_sets(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct ``length``-word shingle hashes, and per-text offsets.

        A text with fewer than ``length`` words yields a single shingle of all its words, or none if
        it has no words.
        """
        padding = length - 1
        text_starts = self.bounds[:-1] + padding * np.arange(len(self.counts))
        padded = np.zeros(self.bounds[-1] + padding * len(self.counts), np.uint64)
        padded[concat_ranges(text_starts, self.counts)] = self.hashes
        counts = np.maximum(self.counts - padding, self.counts > 0)
        shingles = mix(
            rolling_hashes(padded, length)[concat_ranges(text_starts, counts)]
        ).view(np.int64)
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_mask = np.ones(len(shingles), bool)
        distinct_mask[1:] = shingles[1:] != shingles[:-1]
        distinct_mask[offsets[:-1][counts > 0]] = True
        distinct_counts = np.bincount(
            owners(offsets)[distinct_mask], minlength=len(counts)
        )
        return shingles[distinct_mask], lengths_to_offsets(distinct_counts)
