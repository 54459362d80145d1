"""A Spark data source for directories of WARC files, on any file system supported by PyArrow."""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricemart.llm.frames import rows_to_batches, limit_arrow_batch_size
from pricemart.llm.warc.records import Record, encode_record, gzip_member, read_records
from pricemart.sources.files import Folder

RECORD_SCHEMA = (
    "file string, record_type string, record_id string, target_uri string, date string,"
    " refers_to string, payload_digest string, content_type string, content_length long,"
    " headers map<string, string>, http_status int, http_headers map<string, string>,"
    " payload binary"
)
# Other columns map to the header of the same name, with underscores replaced by hyphens.
COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
SUFFIXES = (".warc", ".warc.gz")
FILE_BYTES = 128 * 2**20
BUFFER_BYTES = 2**18

COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str = "true",
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or recursively from a directory.

    Filters on the record type and other headers are pushed down and evaluated before a block is
    read. Blocks are decoded only as far as ``schema`` requires. ``payload`` is the stored body of
    an HTTP message, or the whole block otherwise. Missing headers are null, a directory without
    archives returns no rows, and a corrupt file raises an error.
    """
    _register_data_source(spark)
    reader = spark.read.format(WarcSource.name()).schema(schema)
    reader = reader.option("min_partitions", spark.sparkContext.defaultParallelism)
    # Spark 4.1 keeps one set of pushed filters per load, so filters from one downstream query
    # would leak into all others. The final, always-true predicate acts as a pushdown barrier.
    return (
        reader.load(_resolve_uri(spark, path))
        .where(where)
        .where(F.spark_partition_id() >= 0)
    )


def write_warc(
    records: DataFrame, path: str, gzip_level: int = 3, file_bytes: int = FILE_BYTES
) -> None:
    """Append rows of ``headers`` (a map) and ``block`` as WARC files of about ``file_bytes``.

    Level 0 disables compression. Null headers are omitted, and a null block is written as empty.
    Files become visible only after all tasks finish, so task retries create no duplicates.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    df = limit_arrow_batch_size(records).select(
        "headers", F.col("block").cast("binary")
    )
    writer = df.write.format(WarcSource.name()).mode("append")
    writer.save(_resolve_uri(spark, path), gzip_level=gzip_level, file_bytes=file_bytes)


def _resolve_uri(spark: SparkSession, path: str) -> str:
    return quote(Folder(spark, path).uri(), safe=":/@")


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark looks up Python data sources in the thread's active session, which a new thread lacks.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    """Data source for the ``warc`` format. See :func:`read_warc` and :func:`write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"], schema, int(self.options.get("min_partitions", 1))
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives can only be appended to")
        level = self.options.get("gzip_level", 3)
        size = self.options.get("file_bytes", FILE_BYTES)
        return WarcWriter(self.options["path"], int(level), int(size))


class WarcReader(datasource.DataSourceReader):
    """Reads files without splitting them, since payload content can look like a record boundary."""

    def __init__(self, uri: str, schema: StructType, min_partitions: int):
        self.uri = uri
        self.schema = to_arrow_schema(schema)
        self.min_partitions = min_partitions
        self.tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        """Push down header filters and yield the unsupported filters for Spark to evaluate."""
        for condition in filters:
            if predicate := _build_header_predicate(condition):
                self.tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack the files, largest first, into input partitions of similar size."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        archives = [filesystem.get_file_info(root)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(SUFFIXES)
            ]
        target_bytes = min(
            FILE_BYTES, sum(entry.size for entry in archives) / self.min_partitions
        )
        groups, group_bytes = [[]], 0
        for entry in sorted(archives, key=lambda entry: (-entry.size, entry.path)):
            if groups[-1] and group_bytes + entry.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(entry.path)
            group_bytes += entry.size
        return [datasource.InputPartition(paths) for paths in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Read the partition's records that match the pushed filters."""
        return rows_to_batches(
            chain.from_iterable(map(self._rows, partition.value)), self.schema
        )

    def _rows(self, path: str) -> Iterator[tuple]:
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        columns = self.schema.names
        header_cols = [
            (name, COLUMN_TO_HEADER.get(name, name.replace("_", "-").lower()), dtype)
            for name, dtype in zip(columns, self.schema.types)
            if name not in BLOCK_COLUMNS
        ]
        with io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES) as file:
            for record in read_records(file):
                row = {
                    name: _get_header_value(record, header, dtype)
                    for name, header, dtype in header_cols
                }
                row |= {"file": path, "headers": record.headers}
                if all(predicate(row) for predicate in self.tests):
                    if BLOCK_COLUMNS.intersection(columns):
                        row["http_status"], row["http_headers"] = (
                            record.read_http_head()
                        )
                    if "payload" in columns:
                        row["payload"] = record.read_rest()
                    yield tuple(row[name] for name in columns)


def _get_header_value(
    record: Record, name: str, dtype: pa.DataType
) -> str | int | None:
    value = record.headers.get(name)
    return int(value) if value is not None and pa.types.is_integer(dtype) else value


def _build_header_predicate(
    condition: datasource.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a row predicate using SQL three-valued logic, or None if unsupported."""
    if isinstance(condition, datasource.Not):
        inner = _build_header_predicate(condition.child)
        return inner and (
            lambda row: None if (result := inner(row)) is None else not result
        )
    name, *nested = condition.attribute
    if nested or name in BLOCK_COLUMNS:
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        expect_null = isinstance(condition, datasource.IsNull)
        return lambda row: (row[name] is None) == expect_null
    if isinstance(condition, datasource.EqualNullSafe):
        return lambda row: row[name] == condition.value
    compare = COMPARISONS.get(type(condition))
    return compare and (
        lambda row: None if row[name] is None else compare(row[name], condition.value)
    )


@dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    """A task's staged files, which readers ignore until the commit adds their extension."""

    paths: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Streams each task's records to its own WARC files."""

    uri: str
    gzip_level: int
    file_bytes: int

    def write(self, iterator: Iterable[pa.RecordBatch]) -> WrittenFiles:
        """Write one task's records, rolling over to a new file on reaching ``file_bytes``."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        records, paths = self._encoded(iterator), []
        for first_record in records:
            filesystem.create_dir(root)
            paths.append(f"{root}/{uuid.uuid4().hex}")
            with filesystem.open_output_stream(paths[-1], None, BUFFER_BYTES) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles]) -> None:
        """Publish the staged files from each task's successful attempt."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(root)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path + SUFFIXES[self.gzip_level > 0])

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Delete the staged files reported by this write's tasks."""
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)

    def _encoded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for headers, block in zip(batch["headers"], batch["block"]):
                record = encode_record(headers.as_py() or [], block.as_py() or b"")
                yield (
                    gzip_member(record, self.gzip_level) if self.gzip_level else record
                )
