"""Storage locations for intermediate tables and default job output.

Everything is stored under the directory configured in ``spark.checkpoint.dir``, so all executors
can access it and no data is lost when an executor fails.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.storage import NO_CHECKSUM_OPTIONS, Storage

_SCRATCH_PREFIX = "fundloom-scratch"
_scratch_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, create one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundloom-"))
    return sc.getCheckpointDir()


def output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir``, or a new path named after the job. It outlives the application."""
    if output_dir is not None:
        return output_dir.rstrip("/")
    return f"{shared_folder(spark)}/fundloom-output/{job_name}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    shared_dir = shared_folder(spark)
    scratch_dirs = _scratch_folders.setdefault(spark.sparkContext, {})
    if shared_dir not in scratch_dirs:
        storage = Storage(spark, shared_dir)
        scratch_dir = storage.folder_until_exit(shared_dir, _SCRATCH_PREFIX)
        storage.require_shared(scratch_dir)
        scratch_dirs[shared_dir] = scratch_dir
    return f"{scratch_dirs[shared_dir]}/{uuid4().hex}"


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local relation. Unlike a list-backed DataFrame, it needs no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame to a scratch table, for plans that read it more than once.

    Spark would otherwise reparse the XML for every branch. Unlike a cache, the table survives
    executor loss, and each branch reads only the columns it needs. For long text columns, use a
    stronger ``compression`` codec than the session default.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession), compression)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the table when the ``with`` block exits, for streaming jobs."""
    shared_dir = shared_folder(rows.sparkSession)
    with Storage(rows.sparkSession, shared_dir).temporary_folder(
        shared_dir, _SCRATCH_PREFIX
    ) as scratch_dir:
        yield _write_and_read_back(rows, f"{scratch_dir}/rows")


def _write_and_read_back(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.options(**NO_CHECKSUM_OPTIONS).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
