"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into blocks with a fixed character
count. The mix has one block per time slot. Block ``k`` (zero-based) of a source with weight ``w``
has release time ``floor(k / w)`` and deadline ``ceil((k + 1) / w)``, and each slot is assigned the
released block with the earliest deadline. After any ``t`` slots, a source's block count differs
from ``w * t`` by less than one. The scheduler state can be computed directly for any slot, so tasks
schedule segments of the timeline independently, with the same result as a sequential run.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    shiftright,
    xxhash64,
)

from fundloom.llm.frames import nest_row, materialize, unnest_row
from fundloom.operators.joins import lookup_join
from fundloom.operators.ordering import BlockedOrder

# Capped because per-source metadata is collected on the driver and sent to every task.
MAX_SOURCES = 100_000
SEGMENT_SLOTS = 1 << 18


@dataclass(frozen=True)
class EdfScheduler:
    """Earliest-deadline-first scheduler for positive integer shares; source order breaks ties."""

    shares: tuple[int, ...]

    @cached_property
    def total(self) -> int:
        return sum(self.shares)

    def release(self, source: int, block: int) -> int:
        return block * self.total // self.shares[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.total // self.shares[source])

    def run(self, start: int, end: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(slot, source, block, release, deadline)`` for each slot in ``[start, end)``."""
        block_counts = self._served_before(start)
        pending = sorted(
            (self.release(*entry), entry[0]) for entry in enumerate(block_counts)
        )
        ready: list[tuple[int, int, int]] = []
        for slot in range(start, end):
            while pending and pending[0][0] <= slot:
                release, source = heapq.heappop(pending)
                heapq.heappush(
                    ready,
                    (self.deadline(source, block_counts[source]), source, release),
                )
            deadline, source, release = heapq.heappop(ready)
            yield slot, source, block_counts[source], release, deadline
            block_counts[source] += 1
            heapq.heappush(
                pending, (self.release(source, block_counts[source]), source)
            )

    def _served_before(self, slot: int) -> list[int]:
        """Return the number of blocks scheduled for each source before ``slot``.

        All blocks due by then have been scheduled. The remaining slots go to each source's next
        block in deadline order, with each block taking the first free slot at or after its release.
        """
        block_counts = [share * slot // self.total for share in self.shares]
        next_blocks = sorted(
            (self.deadline(source, block), source, self.release(source, block))
            for source, block in enumerate(block_counts)
        )
        free_slots = self._free_slots(
            block_counts, min(release for *_, release in next_blocks), slot
        )
        for _, source, release in next_blocks:
            if (index := bisect_left(free_slots, release)) < len(free_slots):
                del free_slots[index]
                block_counts[source] += 1
        return block_counts

    def _free_slots(self, block_counts: list[int], start: int, end: int) -> list[int]:
        """Return the idle slots in ``[start, end)`` when sources are capped at ``block_counts``.

        Assumes there are no idle slots before ``start``.
        """
        free_slots: list[int] = []
        for low in range(start, end, SEGMENT_SLOTS):
            high = min(low + SEGMENT_SLOTS, end)
            arrivals = np.zeros(high - low, np.int64)
            for share, count in zip(self.shares, block_counts):
                first, last = (
                    min(-(-share * slot // self.total), count) for slot in (low, high)
                )
                quotient, remainder = divmod(first * self.total, share)
                arrivals[0] += first
                arrivals[
                    quotient
                    - low
                    + (remainder + np.arange(last - first) * self.total) // share
                ] += 1
            slack = np.arange(low + 1, high + 1) - np.cumsum(arrivals)
            idle_counts = np.maximum.accumulate(np.append(len(free_slots), slack))
            free_slots += (low + np.flatnonzero(np.diff(idle_counts))).tolist()
        return free_slots


def compute_downsampling_weights(
    block_counts: Mapping[str, int], exponent: float = 0.5
) -> dict[str, int]:
    """Compute weights that downsample larger-than-average sources and keep the rest in full.

    A source of ``x > 1`` times the mean size gets a weight of ``x ** exponent`` times the mean.
    """
    mean_size = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        source: min(size, math.ceil(mean_size * (size / mean_size) ** exponent))
        for source, size in block_counts.items()
    }


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_chars: int = 16_384,
    seed: int = 0,
    segment_slots: int = SEGMENT_SLOTS,
) -> DataFrame:
    """Assign each document (``doc_id``, ``text``, ``source``) a position in the mix.

    Adds ``target_weight``, ``source_offset`` (character offset within the source), ``block`` (the
    block the document starts in) and that block's ``release``, ``deadline`` and ``slot``,
    overwriting existing columns with those names. Sources are never upsampled: the mix ends when
    one has too few blocks to meet its weight. Unscheduled blocks have nulls in the last three
    columns.

    ``weights`` need not sum to 1 and default to ``compute_downsampling_weights``. Sources without
    a positive weight are not scheduled, and weights for absent sources are ignored. A null source
    is treated as "". Null or empty text counts as one character. Rows with the same source and id
    (including a null id) are scheduled together, and all count towards the source's size.
    """
    scheduled_df = _assign_slots(docs, weights, block_chars, seed, segment_slots)
    added_columns = (
        "target_weight",
        "source_offset",
        "block",
        "release",
        "deadline",
        "slot",
    )
    return unnest_row(scheduled_df, **{name: col(name) for name in added_columns})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_chars: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``schedule_sources`` assigns a slot, unchanged and in schedule order."""
    scheduled_df = _assign_slots(docs, weights, block_chars, seed, SEGMENT_SLOTS)
    return unnest_row(
        scheduled_df.filter(col("slot").isNotNull()).orderBy("slot", "source_offset")
    )


def _assign_slots(
    docs: DataFrame,
    weights: Mapping[str, float] | None,
    block_chars: int,
    seed: int,
    segment_slots: int,
) -> DataFrame:
    source = coalesce(col("source").cast("string"), lit("")).alias("source")
    keyed_df = nest_row(docs, source, xxhash64(lit(seed), "doc_id").alias("lot"))
    char_count = F.sum(greatest(length("row.text"), lit(1))).alias("chars")
    units = materialize(keyed_df.groupBy("source", "lot").agg(char_count))

    source_sizes = (
        units.groupBy("source").agg(F.sum("chars")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    block_counts = {
        name: -(-size // block_chars) for name, size in sorted(source_sizes)
    }
    shares = _to_integer_shares(
        compute_downsampling_weights(block_counts) if weights is None else weights,
        block_counts,
    )
    total = sum(shares.values())
    fractions = pa.array(
        [shares.get(name, 0) / (total or 1) for name in block_counts], pa.float64()
    )
    weights_table = pa.table(
        {
            "source": pa.array(list(block_counts), pa.string()),
            "target_weight": fractions,
        }
    )
    slots = min(
        (block_counts[name] * total // share for name, share in shares.items()),
        default=0,
    )

    spark = docs.sparkSession
    assignments_df = (
        _add_source_offsets(units)
        .withColumn("block", expr(f"source_offset div {block_chars}"))
        .join(broadcast(spark.createDataFrame(weights_table)), "source")
        .join(
            _build_schedule(spark, shares, slots, segment_slots),
            ["source", "block"],
            "left",
        )
    )
    return lookup_join(keyed_df, assignments_df, ["source", "lot"], "inner")


def _to_integer_shares(
    weights: Mapping[str, float], block_counts: Mapping[str, int]
) -> dict[str, int]:
    """Scale present sources' positive weights to integers, accurate to 12 digits of their sum."""
    active_weights = {
        name: weights[name] for name in block_counts if weights.get(name, 0) > 0
    }
    scale = 10 ** (12 - math.ceil(math.log10(sum(active_weights.values()) or 1)))
    return {
        name: max(round(weight * scale), 1) for name, weight in active_weights.items()
    }


def _add_source_offsets(units: DataFrame) -> DataFrame:
    """Compute character offsets within each source, ordered by the ``lot`` hash.

    The running sum is partitioned into ranges by the leading bits of the hash.
    """
    num_partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = units.withColumn(
        "range", shiftright("lot", 62 - num_partitions.bit_length())
    )
    order = BlockedOrder(["source"], ["range"], ["lot"])
    running_total = col("before") + F.sum("chars").over(order.block_so_far)
    return order.with_summaries(
        bucketed_df, before=order.before_block(F.sum("chars"))
    ).select("source", "lot", (running_total - col("chars")).alias("source_offset"))


def _build_schedule(
    spark: SparkSession, shares: Mapping[str, int], slots: int, segment_slots: int
) -> DataFrame:
    scheduler = EdfScheduler(tuple(shares.values()))
    source_names = pa.array(list(shares), pa.string())

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            rows = list(scheduler.run(start, min(start + segment_slots, slots)))
            slot, source, *block_columns = np.array(rows, np.int64).T
            columns = [slot, source_names.take(source), *block_columns]
            yield pa.record_batch(
                columns, ["slot", "source", "block", "release", "deadline"]
            )

    segment_starts_df = spark.range(
        0, slots, segment_slots, max(-(-slots // segment_slots), 1)
    )
    return segment_starts_df.mapInArrow(
        schedule_segments,
        "slot long, source string, block long, release long, deadline long",
    )
