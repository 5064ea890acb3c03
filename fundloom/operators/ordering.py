"""Window calculations for groups that may be too large for one task.

A window partitioned by policy or batch date sorts the whole group in one task. This module splits
each group into consecutive blocks instead. One window runs within each block, in parallel. Another
runs over one summary row per block to propagate counts, sums or last values across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, row_number

BLOCK = "block"

# Computing more boundaries than this would need an unnecessarily large quantile sketch.
_MAX_BLOCKS = 8192


def with_range_block(df: DataFrame, column: str) -> DataFrame:
    """Add ``block``, which buckets a numeric column into ascending ranges with similar row counts.

    The boundaries are values of the column, computed eagerly in one scan, so retried tasks assign
    the same blocks. Only the first block can be empty.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(
        2 * max(shuffle_partitions, spark.sparkContext.defaultParallelism), _MAX_BLOCKS
    )
    quantiles = [i / num_blocks for i in range(1, num_blocks)]
    boundaries = sorted(
        set(df.approxQuantile(column, quantiles, 0.25 / num_blocks))
    ) or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketed_df = Bucketizer(splits=splits, inputCol=column, outputCol=BLOCK).transform(
        df
    )
    return bucketed_df.withColumn(BLOCK, col(BLOCK).cast("int"))


@dataclass(frozen=True)
class BlockedOrder:
    """Window specs for rows grouped by ``keys`` and ordered by ``blocks``, then ``order``.

    All of these columns must be non-null.
    """

    keys: Sequence[str]
    blocks: Sequence[str]
    order: Sequence[str]

    @property
    def within_block(self) -> WindowSpec:
        """Ordered window over the rows of a block."""
        return Window.partitionBy(*self.keys, *self.blocks).orderBy(*self.order)

    @property
    def block_so_far(self) -> WindowSpec:
        """Running window from the start of a block through the current row."""
        return self.within_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def across_blocks(self) -> WindowSpec:
        """Ordered window over a group's block summaries."""
        return Window.partitionBy(*self.keys).orderBy(*self.blocks)

    def before_block(self, block_total: Column) -> Column:
        """Return a summary column that sums an aggregate over the group's preceding blocks."""
        preceding_window = self.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(block_total).over(preceding_window), lit(0))

    def in_group(self, block_total: Column) -> Column:
        """Return a summary column that sums an aggregate over all of the group's blocks."""
        return F.sum(block_total).over(Window.partitionBy(*self.keys))

    def with_summaries(self, df: DataFrame, **summaries: Column) -> DataFrame:
        """Join each row to its block's summary columns. ``df`` is read twice."""
        block_keys = [*self.keys, *self.blocks]
        agg_exprs = [summary.alias(name) for name, summary in summaries.items()]
        return df.join(df.groupBy(*block_keys).agg(*agg_exprs), block_keys)

    def numbered(
        self, df: DataFrame, output_column: str, **summaries: Column
    ) -> DataFrame:
        """Add a 1-based bigint row number within each group, plus any extra summary columns."""
        return (
            self.with_summaries(
                df, _rows_before=self.before_block(count("*")), **summaries
            )
            .withColumn(
                output_column,
                col("_rows_before") + row_number().over(self.within_block),
            )
            .drop("_rows_before")
        )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Compute ``row_number`` for groups of any size.

    The first ``order_by`` column must be numeric and have high cardinality.
    """
    blocked_df = with_range_block(df, order_by[0])
    return (
        BlockedOrder(keys, [BLOCK], order_by)
        .numbered(blocked_df, output_column)
        .drop(BLOCK)
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute ``lag`` of a unique numeric column, in ascending order, for groups of any size."""
    order = BlockedOrder(keys, [BLOCK], [column])
    previous_block_max = lag(F.max(column)).over(order.across_blocks)
    return (
        order.with_summaries(
            with_range_block(df, column), _last_before=previous_block_max
        )
        .withColumn(
            output_column,
            coalesce(lag(column).over(order.within_block), "_last_before"),
        )
        .select(*df.columns, output_column)
    )
