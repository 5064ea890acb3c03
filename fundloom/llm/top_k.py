"""Exact top-k inner product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Each block of rows stores every quantised dimension, minus its minimum, as one bitmap per bit
position. A query is scored against all rows in a block by summing these slices with bitwise
operations, 64 rows per word. The top k rows are then selected by scanning from the most significant
slice down, without decoding the scores of the other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fundloom.llm.arrays import run_start_mask, from_list_array, popcount, owners
from fundloom.llm.frames import materialize

_QUERY_BATCH_SIZE = 8


def quantise_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Returns ``vec_id`` and ``vector``. Rows with a null id, a null vector, or a null or non-finite
    component are dropped.
    """

    def is_finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))

    valid_df = vectors.filter(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    quantised = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_df.select(col("vec_id").cast("long"), quantised.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Build a bit-sliced index, one row per block, from the output of ``quantise_vectors``.

    Each block holds its ``ids`` in ascending order, the minimum of each dimension in ``bases``, and
    ``depth`` bit slices per dimension in ``slices``. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    schema = "block long, ids array<long>, bases array<long>, depth int, slices binary"
    return materialize(
        _partition_into_blocks(vectors, block_rows)[0].mapInArrow(
            _bit_slice_blocks, schema
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_queries: int = 256,
) -> DataFrame:
    """Find up to ``k`` highest inner products for each query from ``quantise_vectors``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id.
    With ``exclude_self``, the row with the query's own id is excluded. Queries are deduplicated by
    id. Raises an error if the scores could overflow 62 bits.

    Every query block is paired with every index block in a shuffle join, so neither side is
    broadcast.
    """
    query_df, num_query_blocks = _partition_into_blocks(queries, block_queries)
    last_block = index.agg(F.max("block")).first()[0] or 0
    join_keys = ["block", "query_block"]
    query_df = query_df.withColumnRenamed("block", "query_block").withColumn(
        "block", _explode_range(last_block)
    )
    index_df = index.withColumn("query_block", _explode_range(num_query_blocks - 1))
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates_df = (
        index_df.repartition(num_partitions, *join_keys)
        .join(query_df.repartition(num_partitions, *join_keys), join_keys)
        .mapInArrow(
            partial(_search_blocks, k=k, exclude_self=exclude_self),
            "query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _explode_range(last: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(last).cast("long")))


def _partition_into_blocks(
    vectors: DataFrame, block_rows: int
) -> tuple[DataFrame, int]:
    """Hash-partition vectors into blocks of about ``block_rows`` rows.

    Returns the blocks and an upper bound on their count.
    """
    num_blocks = max(-(-vectors.count() // block_rows), 1)
    block = pmod(xxhash64("vec_id"), lit(num_blocks)).alias("block")
    members = sort_array(collect_set(struct("vec_id", "vector"))).alias("members")
    return vectors.groupBy(block).agg(members), num_blocks


def _block_to_matrix(
    members: pa.StructArray, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct ids and their vectors, truncated or zero-padded to equal width."""
    ids = members.field("vec_id").to_numpy()
    values, offsets = from_list_array(members.field("vector"))
    matrix = np.zeros((len(ids), max(np.diff(offsets).max(), width or 1)), np.int64)
    row_indices = owners(offsets)
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = values
    return ids[run_start_mask(ids)], matrix[run_start_mask(ids), :width]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _bit_slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, members in zip(batch["block"].to_pylist(), batch["members"]):
            ids, matrix = _block_to_matrix(members.values)
            bases = matrix.min(axis=0)
            deltas = (matrix - bases).view(np.uint64).T
            depth = max(int(deltas.max()).bit_length(), 1)
            slices = np.stack([_pack_bits(deltas >> bit & 1) for bit in range(depth)])
            yield pa.record_batch(
                [
                    [block],
                    [ids],
                    [bases],
                    pa.array([depth], pa.int32()),
                    [slices.tobytes()],
                ],
                ["block", "ids", "bases", "depth", "slices"],
            )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        ids = pair["ids"].values.to_numpy()
        bases = pair["bases"].values.to_numpy()
        depth = pair["depth"].as_py()
        slices = np.frombuffer(pair["slices"].as_py(), np.uint64).reshape(
            depth, len(bases), -1
        )
        query_ids, queries = _block_to_matrix(pair["members"].values, len(bases))
        score_bounds = np.abs(queries.astype(float)) @ (
            np.abs(bases.astype(float)) + 2.0**depth
        )
        if score_bounds.max() >= 2**62:
            raise OverflowError(
                "the scores may not fit into 62 bits; choose a smaller scale"
            )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_ids, weights = (
                x[start : start + _QUERY_BATCH_SIZE] for x in (query_ids, queries)
            )
            totals = _weighted_sums(slices, weights)
            candidates = _pack_bits((ids != batch_ids[:, None]) | (not exclude_self))
            query_idx, row_idx = np.nonzero(_top_k_mask(totals, candidates, k))
            score_bits = (
                totals[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
                & 1
            )
            score_offsets = weights @ bases + np.minimum(weights, 0).sum(axis=1) * (
                (1 << depth) - 1
            )
            scores = (1 << np.arange(len(totals))) @ score_bits.astype(
                np.int64
            ) + score_offsets[query_idx]
            yield pa.record_batch(
                {
                    "query_id": batch_ids[query_idx],
                    "vec_id": ids[row_idx],
                    "score": scores,
                }
            )


def _weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute bit-sliced weighted sums, shaped (bit, query, word), up to a per-query constant.

    A negative weight uses the dimension's bitwise complement. Multiplication is shift-and-add: for
    each weight bit, most significant first, the running sum is doubled and the dimensions whose
    weight has that bit set are added.
    """
    depth, width, num_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((depth, 1, num_words), np.uint64)], axis=1
    )
    zero_idx = 2 * width
    operand_idx = np.arange(width) + width * (weights < 0)
    magnitudes = np.abs(weights)
    sum_depth = (int(magnitudes.sum(axis=1).max()) << depth).bit_length()
    totals = np.zeros((0, len(weights), num_words), np.uint64)
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        selected = np.sort(
            np.where(magnitudes >> bit & 1, operand_idx, zero_idx), axis=1
        )
        terms = operands.take(
            selected[:, : max((selected < zero_idx).sum(axis=1).max(), 1)].T, axis=1
        )
        while terms.shape[1] > 1:
            if terms.shape[1] % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
            terms = _add_bit_sliced(*np.split(terms, 2, axis=1))
        doubled = np.concatenate(
            [np.zeros((1, len(weights), num_words), np.uint64), totals]
        )
        totals = _add_bit_sliced(doubled, terms[:, 0])[:sum_depth]
    return totals


def _add_bit_sliced(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers, least significant slice first, using ripple-carry addition."""
    left, right = sorted((left, right), key=len, reverse=True)
    total = np.zeros((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    for bit, left_slice in enumerate(left):
        half_sum = left_slice ^ right[bit] if bit < len(right) else left_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        if bit < len(right):
            carry |= left_slice & right[bit]
    return total


def _top_k_mask(totals: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the top ``k`` rows for each query.

    Slices are scanned from the most significant down. ``selected`` holds the rows known to be in
    the top ``k``, and ``tied`` those still tied at the cutoff. Rows still tied after the last slice
    have equal scores and are taken in row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in totals[::-1]:
        tentative = selected | (tied & bit_slice)
        exceeds_k = (popcount(tentative) > k)[:, None]
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
        selected = np.where(exceeds_k, selected, tentative)
    tie_mask = _unpack_bits(tied)
    return _unpack_bits(selected) | (
        tie_mask & (np.cumsum(tie_mask, axis=1) <= (k - popcount(selected))[:, None])
    )
