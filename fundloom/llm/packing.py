"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention masked between documents, a piece of ``n`` tokens costs ``n`` for the linear layers
plus a multiple of ``n ** 2`` for attention. Pieces are processed longest first, and each is
assigned to the lowest-cost sequence with enough remaining capacity, to avoid straggling workers.

Each task packs consecutive rows of its partition in pools of bounded size. This avoids a shuffle,
tokenises each text only once, and preserves the input's mixing order across pools.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from fundloom.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    iter_chunk_slices,
    release_memory,
    iter_text_batches,
)
from fundloom.llm.files import map_or_read_file
from fundloom.llm.tokenizing import Encoder, default_tokenizer_path

_PIECE_COLUMNS = ["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset"]

# Document ids, token counts and concatenated token ids for a run of consecutive documents.
_Pool = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id and cost model settings.

    Attention costs as much as the linear layers for a piece of ``break_even_tokens``, which is
    about six times the model's hidden size. Every pool except a task's last has at least
    ``pool_sequences`` sequences.
    """

    capacity: int = 2048
    end_id: int = 1
    break_even_tokens: int = 6144
    pool_sequences: int = 2048

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length + length * length / self.break_even_tokens


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and pack each token into exactly one sequence.

    Returns one row per piece with ``doc_id``, ``doc_tokens``, ``start`` (token offset within the
    document), ``length``, ``sequence_id`` (unique but not consecutive), ``offset`` (contiguous from
    0 within the sequence), ``cost`` and ``ids`` (little-endian unsigned 32-bit integers). Each pool
    uses the fewest sequences possible, so its total padding is less than one sequence. A document
    is split only if it exceeds the sequence length or no sequence has enough remaining capacity.

    Null or empty text produces only the end-of-document token. Every row is packed, including
    duplicates and rows with a null id, and other columns are ignored. Ties are broken by row and
    sequence order. Row order after a shuffle is nondeterministic, so pass sort columns in ``order``
    to get the same result on task retries.
    """
    tokenizer_json = (
        map_or_read_file(tokenizer_path or default_tokenizer_path())
        .to_pybytes()
        .decode()
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        yield from _iter_piece_batches(
            _iter_token_pools(batches, tokenizer_json, config), config
        )
        release_memory()

    sorted_df = docs.sortWithinPartitions(*order) if order else docs
    schema = ", ".join(
        [*(f"{name} long" for name in _PIECE_COLUMNS), "cost double, ids binary"]
    )
    return sorted_df.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``lengths``, total ``cost`` and combined ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["length"].alias("lengths"),
        F.sum("cost").alias("cost"),
        token_ids.alias("ids"),
    )


def pack_pool(
    doc_lengths: list[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Pack one pool and return ``(row, start, length, sequence, offset)`` for each piece."""
    capacity = config.capacity
    pieces = sorted(
        (-min(capacity, doc_length - start), row, start)
        for row, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length, capacity)
    )
    # Piece lengths never increase, so a sequence stays in the deferred heap until a piece fits.
    cost_heap = [
        (0.0, sequence, capacity)
        for sequence in range(-(-sum(doc_lengths) // capacity))
    ]
    deferred_heap: list[tuple[int, float, int]] = []
    assignments = []
    while pieces:
        neg_size, row, start = heapq.heappop(pieces)
        length = -neg_size
        while deferred_heap and (-deferred_heap[0][0] >= length or not cost_heap):
            neg_size, cost, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_size))
        cost, sequence, remaining = heapq.heappop(cost_heap)
        if remaining < length:
            heapq.heappush(pieces, (remaining - length, row, start + remaining))
            length = remaining
        assignments.append((row, start, length, sequence, capacity - remaining))
        if remaining > length:
            heapq.heappush(
                deferred_heap,
                (length - remaining, cost + config.cost(length), sequence),
            )
    return sorted(assignments, key=lambda piece: piece[3:])


def _iter_piece_batches(
    pools: Iterator[_Pool], config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = TaskContext.get().partitionId() << 32
    for doc_ids, doc_lengths, token_ids in pools:
        pieces, doc_offsets = np.array(
            pack_pool(doc_lengths.tolist(), config)
        ), lengths_to_offsets(doc_lengths)
        for chunk_slice in iter_chunk_slices(
            pieces[:, 2] * token_ids.itemsize, CHUNK_BYTES
        ):
            rows, start, length, sequence, offset = pieces[chunk_slice].T
            token_bytes = [
                token_ids[i : i + n].tobytes()
                for i, n in zip(doc_offsets[rows] + start, length)
            ]
            position_columns = [start, length, base_sequence_id + sequence, offset]
            yield pa.record_batch(
                [
                    doc_ids.take(rows),
                    doc_lengths[rows],
                    *position_columns,
                    config.cost(length),
                    token_bytes,
                ],
                [*_PIECE_COLUMNS, "cost", "ids"],
            )
        base_sequence_id += -(-len(token_ids) // config.capacity)
        del token_ids
        release_memory()


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, config: PackingConfig
) -> Iterator[_Pool]:
    def flush_pool() -> _Pool:
        doc_ids, doc_lengths, token_ids = zip(*pool)
        pool.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(doc_lengths),
            np.concatenate(token_ids),
        )

    encoder, pool = None, []
    pool_tokens = config.pool_sequences * config.capacity
    for chunk in iter_text_batches(batches, min(pool_tokens, CHUNK_BYTES)):
        encoder = encoder or Encoder(tokenizer_json, config.end_id)
        token_ids, doc_offsets = encoder.encode(chunk["text"])
        pool.append((chunk["doc_id"], np.diff(doc_offsets), token_ids))
        if sum(len(token_ids) for *_, token_ids in pool) >= pool_tokens:
            yield flush_pool()
    if pool:
        yield flush_pool()
