"""Parquet-backed tables that support appends and updates from one writer at a time."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pricemart.sources.files import Folder
from pricemart.sources.literals import create_empty_dataframe
from pricemart.spreading import estimate_task_count

Transform = Callable[[DataFrame], DataFrame]

# Spark's readers skip names that start with an underscore.
PENDING_DIR = "_pending"
APPLIED_DIR = "_applied"
EMPTIED_DIR = "_emptied"
REPLACED_DIR = "_replaced"
READY_MARKER = "_READY"
PUBLISHED_MARKER = "_PUBLISHED"

FILES_BEFORE_FOLDING = 32


class IncompleteRewriteError(RuntimeError):
    """Raised on read when a partition rewrite is being committed or was interrupted mid-commit."""


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: an integer partition column and the expression that derives it."""

    column: str
    value: Column

    @classmethod
    def by_day(cls, date_id: Column) -> "Partitioning":
        """Partition by a yyyyMMdd date key. Null dates go to partition 0."""
        return cls("day_id", F.coalesce(date_id, F.lit(0)))

    @classmethod
    def by_month(cls, date_id: Column) -> "Partitioning":
        """Partition by the month (yyyyMM) of a yyyyMMdd date key. Null dates go to partition 0."""
        return cls("month_id", F.coalesce((date_id / 100).cast("int"), F.lit(0)))

    @classmethod
    def by_hash(cls, key: str, buckets: int) -> "Partitioning":
        """Partition into a fixed number of hash buckets, for tables without a time dimension."""
        return cls(
            f"bucket_of_{buckets}", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        )


class Table:
    """A Parquet table with a declared schema. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self.schema).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(df, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, "overwrite")

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert only the rows whose key isn't in the table yet, making the write idempotent."""
        if not self.folder.exists():
            return self.append(df)
        # Stage first: an empty append would still create a file on every micro-batch.
        pending_dir = self.folder.child(f"{PENDING_DIR}/{uuid.uuid4().hex}")
        self._conform(null_safe_anti_join(df, self.read(), keys)).write.parquet(
            pending_dir.path
        )
        if not self.spark.read.schema(self.schema).parquet(pending_dir.path).isEmpty():
            for name in pending_dir.names():
                if name.endswith(".parquet"):
                    pending_dir.move_entry(name, self.folder)
        pending_dir.discard()

    def _scan(self, schema: StructType) -> DataFrame:
        if not self.folder.exists():
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return df.selectExpr(*casts)

    def _write(self, df: DataFrame, mode: str) -> None:
        self._conform(df).write.mode(mode).parquet(self.path)


class BatchTable(Table):
    """An append-only table partitioned by micro-batch ID."""

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch, unless a previous attempt has already committed it."""
        batch_dir = self.folder.child(f"batch_id={batch_id}")
        if not batch_dir.has(READY_MARKER):
            self._conform(df).write.mode("overwrite").parquet(batch_dir.path)
            batch_dir.add_marker(READY_MARKER)


class PartitionedTable(Table):
    """A table whose partition rewrites are all-or-nothing, even if the job is killed.

    A rewrite is written once to a staging directory and committed by rename. If the commit is
    interrupted, reads fail until the next writer completes it. Like Spark's own file commits,
    this requires a file system with atomic renames. Existing rows are never deleted: superseded
    partitions are moved to ``_replaced``, to be expired by the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        super().__init__(spark, path, schema)
        self.partitioning = partitioning
        self._column = partitioning.column
        self._stored_schema = StructType(
            [*self.schema, StructField(self._column, IntegerType())]
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the files of any others."""
        if self._unfinished():
            raise IncompleteRewriteError(
                f"{self.path} is incomplete until its job has run again"
            )
        if partitions is None:
            return super().read()
        paths = [
            self._path_of(partition)
            for partition in self.partitions() & set(partitions)
        ]
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def partitions(self) -> set[int]:
        """Return the existing partition values."""
        return self._partitions_in(self.folder)

    def file_count(self, partition: int) -> int:
        """Return the number of data files in a partition."""
        return len(self.folder.child(self._name_of(partition)).names())

    def file_sizes(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) per ``partition``."""
        if not self.partitions():
            return create_empty_dataframe(
                self.spark, StructType.fromDDL("partition int, files long, bytes long")
            )
        files_df = self.spark.read.format("binaryFile").load(self.path)
        return files_df.groupBy(F.col(self._column).alias("partition")).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``df``, at most one per day or bucket."""
        return {
            row[0] for row in df.select(self.partitioning.value).distinct().collect()
        }

    def insert_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Iterable[int] | None = None,
        num_tasks: int | None = None,
    ) -> None:
        """Insert the rows whose key isn't in the table yet. Equal keys must share a partition.

        Spark sizes write tasks by compressed bytes, so one task may sort millions of narrow rows.
        Set ``num_tasks`` to range-partition the write by key instead; there must be no hot keys.
        """
        self.recover()
        if partitions is None and self.folder.exists():
            partitions = self.partitions_of(df)
        if not num_tasks:
            return self.append(null_safe_anti_join(df, self.read(partitions), keys))
        self._writer(
            _exclude_replaced_rows(self._conform(df), self.read(partitions), keys),
            lambda output_df: output_df.repartitionByRange(
                num_tasks, self._column, *keys
            ),
        ).parquet(self.path, mode="append")

    def upsert(
        self, df: DataFrame, keys: Sequence[str], partitions: set[int] | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, which must be in ``partitions``."""
        self.rewrite(
            self.partitions_of(df) if partitions is None else partitions,
            lambda existing_df: _exclude_replaced_rows(
                existing_df, df, keys
            ).unionByName(self._conform(df)),
        )

    def merge(
        self,
        df: DataFrame,
        combine: Transform,
        partitions: set[int] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the existing and new rows."""
        self.rewrite(
            self.partitions_of(df) if partitions is None else partitions,
            lambda existing_df: combine(existing_df.unionByName(self._conform(df))),
            batch_id=batch_id,
        )

    def rewrite(
        self,
        partitions: set[int],
        transform: Transform,
        *,
        batch_id: int | None = None,
        arrange: Transform | None = None,
        check: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Rewrite ``partitions`` with ``transform``, whose output must stay in those partitions.

        A rewrite with a ``batch_id`` is applied at most once, so it can increment running totals.
        ``arrange`` can repartition the rows into one task per output file. ``check`` validates the
        old and new rows before the commit, and aborts the rewrite by raising.
        """
        self.recover()
        rewrite_id = uuid.uuid4().hex if batch_id is None else f"batch-{batch_id}"
        if not partitions or self.folder.has(f"{APPLIED_DIR}/{rewrite_id}"):
            return
        existing_df = self.read(partitions)
        pending_dir = self.folder.child(
            f"{PENDING_DIR}/{rewrite_id}.{uuid.uuid4().hex}"
        )
        try:
            self._writer(transform(existing_df), arrange).parquet(pending_dir.path)
            if check:
                check(existing_df, self._read_pending(pending_dir))
            self._note_emptied(pending_dir, partitions)
        except Exception:
            pending_dir.discard()
            raise
        pending_dir.add_marker(READY_MARKER)
        self._publish(pending_dir)
        pending_dir.discard()

    def recover(self) -> None:
        """Complete any rewrite that was interrupted mid-commit."""
        for pending_dir in self._unfinished():
            self._publish(pending_dir)

    def _unfinished(self) -> list[Folder]:
        pending_root = self.folder.child(PENDING_DIR)
        ready_dirs = (
            folder
            for folder in map(pending_root.child, pending_root.names())
            if folder.has(READY_MARKER)
        )
        return [folder for folder in ready_dirs if not folder.has(PUBLISHED_MARKER)]

    def _note_emptied(self, pending_dir: Folder, partitions: set[int]) -> None:
        staged = self._partitions_in(pending_dir)
        if unexpected := staged - partitions:
            raise ValueError(
                f"rewritten rows of {self.path} fall into other partitions: {unexpected}"
            )
        for partition in (partitions & self.partitions()) - staged:
            pending_dir.child(f"{EMPTIED_DIR}/{self._name_of(partition)}").create()

    def _publish(self, pending_dir: Folder) -> None:
        """Commit a staged rewrite. Safe to retry, as committed partitions leave ``pending_dir``."""
        attempt_id = pending_dir.path.rpartition("/")[2]
        staged = self._partitions_in(pending_dir)
        replaced_dir = self.folder.child(f"{REPLACED_DIR}/{attempt_id}")
        emptied = self._partitions_in(pending_dir.child(EMPTIED_DIR))
        if superseded := (staged | emptied) & self.partitions():
            replaced_dir.create()
        for partition in superseded:
            self.folder.move_entry(self._name_of(partition), replaced_dir)
        for partition in staged:
            pending_dir.move_entry(self._name_of(partition), self.folder)
        rewrite_id = attempt_id.partition(".")[0]
        if rewrite_id.startswith("batch-"):
            self.folder.add_marker(f"{APPLIED_DIR}/{rewrite_id}")
        pending_dir.add_marker(PUBLISHED_MARKER)

    def _read_pending(self, pending_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(pending_dir.path)

    def _write(self, df: DataFrame, mode: str) -> None:
        self.recover()
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, mode=mode
        )

    def _writer(
        self, df: DataFrame, arrange: Transform | None = None
    ) -> DataFrameWriter:
        self._require_stored_columns()
        output_df = self._conform(df).withColumn(self._column, self.partitioning.value)
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        repartitioned_df = (
            arrange(output_df) if arrange else output_df.hint("rebalance", self._column)
        )
        return repartitioned_df.write.partitionBy(self._column)

    def _require_stored_columns(self) -> None:
        """A job that declares other columns than are stored would lose values in a rewrite."""
        if partitions := self.partitions():
            latest_partition_df = self.spark.read.parquet(
                self._path_of(max(partitions))
            )
            if mismatched := set(latest_partition_df.columns) ^ set(self.schema.names):
                raise ValueError(
                    f"{self.path} was written with other columns: {sorted(mismatched)}"
                )

    def _name_of(self, partition: int) -> str:
        return f"{self._column}={partition}"

    def _path_of(self, partition: int) -> str:
        return f"{self.path}/{self._name_of(partition)}"

    def _partitions_in(self, folder: Folder) -> set[int]:
        parts = [name.split("=") for name in folder.names() if "=" in name]
        if unexpected := {column for column, _ in parts} - {self._column}:
            raise ValueError(
                f"{folder.path} is divided by {unexpected.pop()}, not {self._column}"
            )
        return {int(value) for _, value in parts}


class KeyedTable:
    """A merge-on-read table of a stream's running values, for keys without a time dimension.

    Each batch only appends one row per changed key, and ``combine`` reduces each key to one row on
    read. To keep reads cheap, buckets with many files are compacted with the same function.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Transform,
        buckets: int,
    ):
        self.keys, self.combine = keys, combine
        partitioning = Partitioning.by_hash(keys[-1], buckets)
        self.changes = PartitionedTable(
            spark, path, f"{schema}, batch_id bigint", partitioning
        )

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Return one row per key, optionally limited to the given buckets."""
        return self.combine(self.changes.read(buckets).drop("batch_id"))

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append one row per changed key. Replaying the latest batch adds only missing rows."""
        buckets = self.changes.partitions_of(df)
        is_current_batch = F.col("batch_id").eqNullSafe(batch_id)

        def compact(existing_df: DataFrame) -> DataFrame:
            compacted_df = self.combine(
                existing_df.filter(~is_current_batch).drop("batch_id")
            )
            return compacted_df.unionByName(
                existing_df.filter(is_current_batch), allowMissingColumns=True
            )

        buckets_to_compact = {
            bucket
            for bucket in buckets
            if self.changes.file_count(bucket) >= FILES_BEFORE_FOLDING
        }
        self.changes.rewrite(buckets_to_compact, compact)
        missing_df = null_safe_anti_join(
            df, self.changes.read(buckets).filter(is_current_batch), self.keys
        )
        self.changes.append(missing_df.withColumn("batch_id", F.lit(batch_id)))


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key isn't in ``right_df``, treating nulls as equal."""
    right_keys_df = right_df.selectExpr(*[f"{key} AS taken_{key}" for key in keys])
    join_condition = " AND ".join(f"{key} <=> taken_{key}" for key in keys)
    return left_df.join(right_keys_df, F.expr(join_condition), "left_anti")


def _exclude_replaced_rows(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`null_safe_anti_join`, but size the shuffle for both inputs if both are large."""
    task_counts = estimate_task_count(left_df), estimate_task_count(right_df)
    if not all(task_counts):
        return null_safe_anti_join(left_df, right_df, keys)
    # Struct equality treats null fields as equal and, unlike <=>, lets the join reuse this shuffle.
    join_key = F.struct(
        *[F.col(name).cast(left_df.schema[name].dataType).alias(name) for name in keys]
    )
    keyed_left_df, keyed_right_df = (
        df.withColumn("_key", join_key).repartition(sum(task_counts), "_key")
        for df in (left_df, right_df)
    )
    unmatched_df = keyed_left_df.drop(*keys).join(
        keyed_right_df.select("_key"), "_key", "left_anti"
    )
    return unmatched_df.select("*", "_key.*").select(left_df.columns)
