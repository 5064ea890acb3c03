"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from fundloom.session import settings_changed
from fundloom.workspace import stage, staged

# Composite key that distinguishes documents with the same ID but different text.
DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]

# A struct needs at least one field.
_PLACEHOLDER_COLUMN = "_fundloom_filler"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Compact a scratch table if its file count could exceed its input's by more than this factor.
_MAX_FRAGMENTATION = 5

Materializer = Callable[[DataFrame], DataFrame]


def document_key() -> list[Column]:
    """Derive the ``DOCUMENT_KEY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    return [col("doc_id").cast("long"), F.hash("text").alias("variant")]


def nest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(struct("*").alias("row"), *columns)


def nest_row_except(df: DataFrame, *names: str) -> DataFrame:
    """Like ``nest_row``, but move the named columns out of ``row`` instead of copying them."""
    row_struct = struct("*", lit(0).alias(_PLACEHOLDER_COLUMN)).dropFields(*names)
    return df.select(row_struct.alias("row"), *names)


def unnest_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_cols``, replacing columns with the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name != _PLACEHOLDER_COLUMN
    ]
    row_cols = {name.lower(): col("row")[name].alias(name) for name in names}
    new_cols = {name: column.alias(name) for name, column in extra_cols.items()}
    return df.select(*{**row_cols, **new_cols}.values())


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, have Spark delete each query's shuffle files when the query ends."""
    return settings_changed(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small session-wide Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def materialize(df: DataFrame) -> DataFrame:
    """Stage ``df`` in the shared directory for the application's lifetime. Row order may change."""
    with shuffle_file_cleanup(df.sparkSession):
        return stage(_compact_partitions(df))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that stages DataFrames in the shared directory until the block exits."""
    with shuffle_file_cleanup(spark), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(_compact_partitions(df)))


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Merge partitions to avoid small files when the session is sized for far more data.

    Computation keeps its full parallelism; only the write is compacted. Each input partition goes
    to a single file. Redistributing individual rows could drop or duplicate some if a task retried
    after executor loss numbered them differently or produced sums that differ in the last bit.
    """
    spark = df.sparkSession
    num_files = max(len(df.inputFiles()), spark.sparkContext.defaultParallelism)
    is_fragmented = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_FRAGMENTATION * num_files
    )
    return df.repartitionById(num_files, spark_partition_id()) if is_fragmented else df
