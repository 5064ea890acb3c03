"""Read raw price files, price id files and manager lists from a directory.

The readers return the input tables' columns, so the same load logic works on files and tables.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    shiftleft,
    unix_date,
    unix_seconds,
    url_decode,
    zeroifnull,
)

from fundloom.operators.joins import broadcast_if_small
from fundloom.session import RECOMMENDED_SETTINGS, settings_changed
from fundloom.sources.tables import SCHEMAS
from fundloom.storage import Storage
from fundloom.workspace import scratch_path, stage

SPLIT_KEY = ["file_path", "split_start"]

# Low bits of a line id that hold its position within the day; the high bits hold the day.
_LINES_PER_DAY_BITS = 40
_SECONDS_PER_DAY = 24 * 60 * 60
_OPEN_COST = "spark.sql.files.openCostInBytes"


def from_uri(name: Column | str) -> Column:
    """Decode a URI-encoded name reported by Spark, preserving literal plus signs."""
    return url_decode(regexp_replace(name, r"\+", "%2B"))


def ensure_readable_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a glob-escaped path that makes ``scan_fragments`` read exactly this file.

    Spark skips names that start with ``_`` unless they contain ``=``, so such files are copied.
    """
    path = f"{folder}/{name}"
    if name.startswith("_"):
        source_path = path
        path = f"{scratch_path(spark)}/{name}="
        Storage(spark, folder).copy(source_path, path)
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scan_fragments(
    spark: SparkSession,
    path: str | Sequence[str],
    separator: str | None = None,
    **options: str,
) -> DataFrame:
    """Read each ``value`` between separators (newlines by default) with file and split metadata."""
    reader = spark.read.options(**options)
    return reader.text(path, lineSep=separator, recursiveFileLookup=True).select(
        "_metadata.file_path",
        from_uri(regexp_replace("_metadata.file_name", r"\A(_.*)=\z", "$1")).alias(
            "file_name"
        ),
        "_metadata.file_size",
        "_metadata.file_modification_time",
        col("_metadata.file_block_start").alias("split_start"),
        "value",
    )


def read_lines(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Recursively read every ``line`` of the files at ``path``, with the input tables' columns.

    ``delivered_on`` comes from the parent directory name (yyyy-MM-dd), falling back to the file's
    UTC modification date. ``line_no`` is the 1-based line number within a file. ``line_id``
    increases within each file and from older to newer files. Files that fail ``file_filter``, a
    predicate on ``file_path``, ``file_name`` or ``delivered_on``, are not opened.
    """
    path_date = regexp_extract("file_path", r"/(\d{4}-\d\d-\d\d)/[^/]*\z", 1).try_cast(
        "date"
    )
    epoch_day = floor(unix_seconds("file_modification_time") / _SECONDS_PER_DAY)
    delivered_on = coalesce(path_date, date_from_unix_date(epoch_day.cast("int")))
    lines = scan_fragments(spark, path).withColumn("delivered_on", delivered_on)
    if file_filter is not None:
        lines = lines.filter(file_filter)
    # Spark's default file open cost is 4 MB, which starts a task for every 32 small files.
    open_cost = spark.conf.get(_OPEN_COST, RECOMMENDED_SETTINGS[_OPEN_COST])
    with settings_changed(spark, {_OPEN_COST: open_cost}):
        lines = stage(lines.withColumn("piece_id", monotonically_increasing_id()))

    # These windows process only one row per input split.
    def compute_offset(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy("file_modification_time", *SPLIT_KEY)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum(count("*")).over(preceding)) - F.min("piece_id")

    day_base_id = shiftleft(
        unix_date("delivered_on").cast("bigint"), _LINES_PER_DAY_BITS
    )
    splits = lines.groupBy("delivered_on", "file_modification_time", *SPLIT_KEY).agg(
        (day_base_id + compute_offset("delivered_on")).alias("id_shift"),
        (1 + compute_offset("file_path")).alias("number_shift"),
    )
    offsets = stage(splits.select(*SPLIT_KEY, "id_shift", "number_shift"))
    return lines.join(broadcast_if_small(offsets), SPLIT_KEY).select(
        (col("piece_id") + col("id_shift")).alias("line_id"),
        "file_name",
        "delivered_on",
        col("value").alias("line"),
        "file_path",
        (col("piece_id") + col("number_shift")).alias("line_no"),
    )


def read_price_id_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a price id CSV file with all columns as strings. A header mismatch is an error."""
    return spark.read.csv(
        path,
        schema=SCHEMAS["unit_value_lookup"],
        header=True,
        enforceSchema=False,
        escape='"',
    )
