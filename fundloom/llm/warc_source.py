"""The ``warc`` Python data source for reading and writing web archives.

Columns map to WARC headers, except for ``headers`` (a map of all headers), ``payload``, ``file``
and ``offset``. A column not listed in ``HEADERS`` maps to the header of the same name, with
underscores replaced by hyphens. A scan decodes a payload only if the read schema includes that
column and the record's headers match the pushed-down filters.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from fundloom.llm.files import resolve_filesystem
from fundloom.llm.warc_format import WarcRecord, encode_record, records

# Maps column names to standard WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
DEFAULT_SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + (
    ", content_length long, headers map<string, string>, payload binary, file string, offset long"
)

# A file is split only at the record offsets listed in its sidecar file, one per line. Scanning for
# record boundaries would give false matches inside a payload that is itself an archive.
SPLITS_SUFFIX = ".splits"

_NON_HEADER_COLUMNS = ("headers", "payload", "file", "offset")
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = DEFAULT_SCHEMA,
    where: Column | str | None = None,
    partition_bytes: int = 32 << 20,
) -> DataFrame:
    """Read records from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Header predicates in ``where`` are pushed down to the scan; as a side effect, this function
    enables filter pushdown for Python data sources on the session. Missing headers are null. A
    directory with no archives yields no rows; a missing path or corrupt file raises an error.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partition_bytes", partition_bytes)
    )
    df = reader.load(path) if where is None else reader.load(path).where(where)
    # Spark 4.1 applies the most recently pushed filters to every scan of a loaded source. This
    # filter acts as a pushdown barrier, so the result can safely be reused across queries.
    return df.where(spark_partition_id() >= 0)


def write_warc(df: DataFrame, folder: str, **options: object) -> None:
    """Write one WARC record per row to a directory that contains no archives yet.

    ``block`` is the record's content (empty if null), and every other column is a header (omitted
    if null). Options are ``compress``, ``file_bytes`` and ``split_bytes``. Files are staged and
    committed only after all tasks succeed, so failed or retried tasks leave no orphaned archives.
    """
    df.sparkSession.dataSource.register(WarcDataSource)
    df.write.format("warc").options(**options).mode("append").save(folder)


def header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", 32 << 20))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        filesystem, folder = resolve_filesystem(self.options["path"])
        filesystem.create_dir(folder)
        if any(_is_archive(path) for path in _list_visible_files(filesystem, folder)):
            raise FileExistsError(f"{self.options['path']} already has archives")
        return WarcWriter(
            self.options["path"],
            self.options.get("compress", "true").lower() == "true",
            int(self.options.get("file_bytes", 1 << 30)),
            int(self.options.get("split_bytes", 4 << 20)),
        )


class WarcReader(datasource.DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int) -> None:
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._numbers = {field.name for field in schema if field.dataType == LongType()}
        self._headers = {
            name: header_name(name).lower()
            for name in schema.names
            if name not in _NON_HEADER_COLUMNS
        }
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            predicate for predicate in filters if self._understands(predicate)
        ]
        return [predicate for predicate in filters if not self._understands(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Split large files at their sidecar offsets and pack small byte ranges into partitions."""
        filesystem, root = resolve_filesystem(self._path)
        sizes = _list_visible_files(filesystem, root)
        partition_ranges, current_bytes = [[]], 0
        for path in filter(_is_archive, sizes):
            offsets = []
            if path + SPLITS_SUFFIX in sizes and sizes[path] > self._partition_bytes:
                with filesystem.open_input_file(path + SPLITS_SUFFIX) as splits_file:
                    offsets = list(map(int, splits_file.read().split()))
            for start, end in pairwise(sorted({0, *offsets, sizes[path]})):
                if (
                    current_bytes
                    and current_bytes + end - start > self._partition_bytes
                ):
                    partition_ranges.append([])
                    current_bytes = 0
                partition_ranges[-1].append((path, start, end))
                current_bytes += end - start
        return [datasource.InputPartition(ranges) for ranges in partition_ranges]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(*file_range) for file_range in partition.value
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict[str, object]]:
        with resolve_filesystem(self._path)[0].open_input_file(path) as source:
            try:
                for record in records(source, start, end):
                    if all(
                        self._holds(predicate, record) for predicate in self._filters
                    ):
                        yield {
                            name: self._value(name, record, path)
                            for name in self._schema.names
                        }
            except ValueError as exc:
                raise ValueError(f"{path}: {exc}") from exc

    def _value(self, column: str, record: WarcRecord, path: str) -> object:
        if column in self._headers:
            return self._header(column, record)
        if column == "payload":
            return record.payload()
        return {"headers": record.headers, "file": path, "offset": record.offset}[
            column
        ]

    def _header(self, column: str, record: WarcRecord) -> str | int | None:
        value = record.headers.get(self._headers[column])
        return int(value) if value is not None and column in self._numbers else value

    def _understands(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._understands(predicate.child)
        if isinstance(predicate, datasource.In) and None in predicate.value:
            return False
        is_supported = type(predicate) in (
            *_FILTER_OPERATORS,
            datasource.IsNull,
            datasource.IsNotNull,
        )
        return (
            is_supported
            and len(predicate.attribute) == 1
            and predicate.attribute[0] in self._headers
        )

    def _holds(self, predicate: datasource.Filter, record: WarcRecord) -> bool | None:
        """Evaluate a predicate with SQL three-valued logic, returning None for unknown."""
        if isinstance(predicate, datasource.Not):
            return {True: False, False: True}.get(self._holds(predicate.child, record))
        value = self._header(predicate.attribute[0], record)
        if type(predicate) in _FILTER_OPERATORS:
            return (
                None
                if value is None
                else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
            )
        return (value is None) == isinstance(predicate, datasource.IsNull)


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The files written by a task, as (staging path, final path) pairs."""

    moves: list[tuple[str, str]]


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(
        self, path: str, compress: bool, file_bytes: int, split_bytes: int
    ) -> None:
        self._path, self._compress = path, compress
        self._file_bytes = file_bytes
        self._split_bytes = split_bytes
        self._folder = resolve_filesystem(path)[1].rstrip("/")
        self._drafts = f"{self._folder}/_drafts-{uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem = resolve_filesystem(self._path)[0]
        encoded = self._encode(batches)
        moves = []
        partition_id = TaskContext.get().partitionId()
        suffix = ".warc.gz" if self._compress else ".warc"
        for file_idx, first_record in enumerate(encoded):
            filesystem.create_dir(self._drafts)
            staging_path, offsets = f"{self._drafts}/{uuid4().hex}", [0]
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as sink:
                for record in chain([first_record], encoded):
                    if sink.tell() - offsets[-1] >= self._split_bytes:
                        offsets.append(sink.tell())
                    sink.write(record)
                    if sink.tell() >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                staging_path + SPLITS_SUFFIX, compression=None
            ) as sink:
                sink.write("".join(f"{offset}\n" for offset in offsets).encode())
            final_path = f"{self._folder}/part-{partition_id:05}-{file_idx:03}{suffix}"
            moves += [
                (staging_path + SPLITS_SUFFIX, final_path + SPLITS_SUFFIX),
                (staging_path, final_path),
            ]
        return WarcCommitMessage(moves)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem = resolve_filesystem(self._path)[0]
        for staging_path, final_path in chain.from_iterable(
            message.moves for message in messages
        ):
            filesystem.move(staging_path, final_path)
        self.abort(messages)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem = resolve_filesystem(self._path)[0]
        if filesystem.get_file_info(self._drafts).type == fs.FileType.Directory:
            filesystem.delete_dir(self._drafts)

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            headers = batch.drop_columns(["block"])
            headers = headers.rename_columns(
                [header_name(name) for name in headers.schema.names]
            )
            for fields, block in zip(headers.to_pylist(), batch["block"]):
                yield encode_record(fields, block.as_py() or b"", self._compress)


def _is_archive(path: str) -> bool:
    return path.endswith((".warc", ".warc.gz"))


def _list_visible_files(filesystem: fs.FileSystem, root: str) -> dict[str, int]:
    """Map paths to sizes for a file and its sidecar, or all non-hidden files under a directory."""
    root_info = filesystem.get_file_info(root)
    if root_info.is_file:
        file_infos = [root_info, filesystem.get_file_info(root + SPLITS_SUFFIX)]
    else:
        hidden_pattern = re.compile(re.escape(root.rstrip("/")) + ".*/[_.]")
        file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        file_infos = [
            info for info in file_infos if not hidden_pattern.match(info.path)
        ]
    return dict(sorted((info.path, info.size) for info in file_infos if info.is_file))
