"""Pack integer tuples into compressed binary blocks to reduce per-row shuffle overhead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from fundloom.llm.arrays import composite_sort_key, find_run_offsets, segment_sums

PACKED_BLOCK_SCHEMA = "address long, parcel binary"

# Approximate number of tuples a task decompresses at a time.
_TUPLES_PER_CHUNK = 1 << 19


def pack_columns(shuffle_keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack columns into one row per shuffle key, split into byte planes for better compression."""
    downcast_keys = shuffle_keys.astype(np.min_scalar_type(shuffle_keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    shuffle_keys = shuffle_keys[order]
    planes = np.empty((len(columns), 8, len(order)), np.uint8)
    for column_planes, column in zip(planes, columns):
        column_planes[:] = (
            column[order].astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
        )
    offsets = find_run_offsets(shuffle_keys)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(planes[..., start:end].copy())
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {"address": shuffle_keys[offsets[:-1]], "parcel": pa.array(blocks, pa.binary())}
    )


def unpack_chunks(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield bounded ``(shuffle_key, columns)`` chunks from consecutive blocks with the same key."""

    def flush_buffer() -> tuple[int, np.ndarray]:
        columns = np.empty((num_columns, num_tuples, 8), np.uint8)
        np.concatenate(buffer, axis=2, out=columns.transpose(0, 2, 1))
        buffer.clear()
        return current_key, columns.view("<i8")[..., 0]

    decompressor, current_key, buffer, num_tuples = (
        zstandard.ZstdDecompressor(),
        None,
        [],
        0,
    )
    for batch in batches:
        for shuffle_key, block in zip(batch["address"].to_pylist(), batch["parcel"]):
            if buffer and (
                shuffle_key != current_key or num_tuples >= _TUPLES_PER_CHUNK
            ):
                yield flush_buffer()
                num_tuples = 0
            if block.is_valid:
                payload = np.frombuffer(
                    decompressor.decompress(block.as_buffer()), np.uint8
                )
                buffer.append(payload.reshape(num_columns, 8, -1))
                current_key, num_tuples = shuffle_key, num_tuples + buffer[-1].shape[2]
    if buffer:
        yield flush_buffer()


def unpack_all(batches: Iterable[pa.RecordBatch], num_columns: int) -> np.ndarray:
    """Unpack all blocks and concatenate their columns into a single array."""
    chunks = [columns for _, columns in unpack_chunks(batches, num_columns)]
    return np.concatenate([np.zeros((num_columns, 0), np.int64), *chunks], axis=1)


def sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum the last column grouped by the others; return keys and sums in ascending key order."""
    *keys, values = columns
    sort_key = composite_sort_key(*keys)
    order = np.argsort(sort_key)
    offsets = find_run_offsets(sort_key[order])
    first_indices = order[offsets[:-1]]
    return [*(key[first_indices] for key in keys), segment_sums(values[order], offsets)]


def totals(batches: Iterable[pa.RecordBatch], num_columns: int) -> list[np.ndarray]:
    """Apply ``sum_by_key`` incrementally to packed blocks; memory grows only with distinct keys."""
    columns = [np.zeros(0, np.int64)] * num_columns
    for _, chunk in unpack_chunks(batches, num_columns):
        columns = sum_by_key(*map(np.append, columns, chunk))
    return columns
