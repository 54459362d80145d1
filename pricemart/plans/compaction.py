"""Compact the small files that repeated appends leave in a partitioned table."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.sources.literals import create_dataframe
from pricemart.sources.tables import PartitionedTable

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """Raised when compacted and original row counts differ. No files were replaced."""


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the partitions that have more files than their size requires.

    New files are staged and their row counts validated before they replace the old ones, so an
    interruption at any point loses no data. Returns each partition's file count before and after.
    """
    table.recover()
    partition_stats = table.file_sizes().collect()
    target_file_counts = {
        stats.partition: target_count
        for stats in partition_stats
        if (target_count := math.ceil(stats.bytes / target_bytes)) < stats.files
    }
    table.rewrite(
        set(target_file_counts),
        lambda df: df,
        arrange=lambda df: _deal_to_files(table, df, target_file_counts),
        check=lambda old, new: _validate_row_counts(table, old, new),
    )
    file_counts = [(stats.partition, stats.files) for stats in partition_stats]
    before = create_dataframe(
        table.spark, file_counts, "partition int, files_before bigint"
    )
    after = table.file_sizes().select("partition", F.col("files").alias("files_after"))
    return before.join(after, "partition")


def _deal_to_files(
    table: PartitionedTable, df: DataFrame, file_counts: dict[int, int]
) -> DataFrame:
    """Repartition into one task per output file.

    The hash is salted with the input Spark partition id to avoid skew from duplicate rows.
    """
    task_offsets = accumulate(file_counts.values(), initial=0)
    layout = create_dataframe(
        table.spark,
        zip(file_counts, file_counts.values(), task_offsets),
        "_partition int, _files int, _first_task int",
    )
    file_no = F.pmod(F.hash(F.spark_partition_id(), *df.columns), "_files")
    return (
        df.join(F.broadcast(layout), table.partitioning.value == F.col("_partition"))
        .select(*df.columns, (F.col("_first_task") + file_no).alias("_task"))
        .repartitionById(sum(file_counts.values()), "_task")
        .drop("_task")
    )


def _validate_row_counts(
    table: PartitionedTable, old: DataFrame, new: DataFrame
) -> None:
    partition = table.partitioning.value.alias("partition")
    signed_rows = old.select(partition, F.lit(-1).alias("sign")).union(
        new.select(partition, F.lit(1))
    )
    count_diffs = signed_rows.groupBy("partition").agg(F.sum("sign").alias("rows"))
    if mismatch := count_diffs.filter(F.col("rows") != 0).first():
        raise CompactionError(
            f"partition {mismatch.partition} would change by {mismatch.rows} rows"
        )
