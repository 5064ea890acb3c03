"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from fundloom.llm.arrays import lengths_to_offsets
from fundloom.llm.words import concat_text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limit of the word-to-ids cache, in bytes of distinct words.
_MEMORY_BYTES = 6 << 20
_WORDS_PER_CALL = 512


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts exactly as the tokenizer does without special tokens, then appends an end id.

    A byte-level BPE token never spans a visible character and a following space. Texts are split
    at those boundaries and each distinct word is encoded once, which is several times faster.
    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(tokenizer.model, models.BPE)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.content.isascii()
                and " " not in token.content
                and not token.lstrip | token.rstrip
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        if self._by_word:
            # Disable the BPE cache: it would never be hit, and its memory outlives the tokenizer.
            tokenizer.model._resize_cache(0)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ids and text offsets, with an end id after each text. Null counts as empty."""
        ids, bounds = (
            self._encode_words(texts) if self._by_word else self._encode_texts(texts)
        )
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text or "") for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = concat_text_bytes(texts)
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        prev_byte = data[spaces - 1]
        lead_byte = data[spaces - 2]
        # Characters known to be visible: printable ASCII and two-byte characters from U+00C0 up.
        follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[follows_visible]] = is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_misses = [word for word in distinct_words if word not in self._known]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        encoded = pa.array(
            [self._known[word] for word in distinct_words], pa.large_binary()
        )
        ids, word_bounds = concat_text_bytes(encoded.take(words.indices))
        return ids.view("<u4"), word_bounds[np.searchsorted(split_offsets, bounds)] // 4

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode(errors="replace") for word in words]
        # The tokenizer is faster on long texts, so concatenate words wherever it will re-split them.
        split_indices = [
            i
            for i, (prev_word, word) in enumerate(pairwise(texts), 1)
            if word[0] != " " or prev_word[-1] == " " or not prev_word[-1].isprintable()
        ]
        chunks = [
            "".join(texts[start:end])
            for start, end in pairwise([0, *split_indices, len(texts)])
        ]
        ids = np.array(self._ids(chunks, is_pretokenized=True), "<u4")
        word_bounds = lengths_to_offsets([len(text.encode()) for text in texts])
        bounds = 4 * np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_bounds
        )
        packed = ids.tobytes()
        self._known.update(
            zip(words, (packed[a:b] for a, b in pairwise(bounds.tolist())))
        )
        self._known_bytes += word_bounds[-1]

    def _ids(self, text: str | list[str], **options: bool) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False, **options
        )[0].ids
