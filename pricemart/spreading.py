"""Repartitioning and skew helpers that scale the task count with the input size.

Spark sizes tasks by compressed bytes, but a price row takes far more space in a hash table or
sort buffer than in Parquet. Most keys are unique, so partial aggregation holds nearly all of a
task's input in memory. These helpers repartition the rows first; they never change a result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.workspace import materialize

# About 600,000 staged price rows.
SOURCE_BYTES_PER_TASK = 4 * 2**20
MAX_TASKS = 2**16
HOT_KEY_ROWS, HOT_KEY_DRAWS = 2**21, 100
# About a tenth of the rows in one task.
CROWDED_KEY_ROWS = 2**16
# Spark reports a size above this threshold for sources without size statistics.
UNKNOWN_BYTES = 2**56


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large DataFrame for windows over ``keys``. Group sizes must be bounded."""
    num_tasks = estimate_task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large DataFrame for an aggregation whose grouping keys include ``keys``.

    Groups may be any size. This usually replaces the aggregation's own shuffle. If sampling finds
    a hot key, its rows stay split across tasks and are pre-aggregated before a second shuffle.
    """
    if not (num_tasks := estimate_task_count(df)):
        return df
    if _has_hot_key(df, keys):
        return df.repartition(num_tasks, *keys, F.spark_partition_id())
    return df.repartition(num_tasks, *keys)


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Range-partition by ``keys``, so grouping by them and writing need no further shuffle.

    Adjacent keys stay together, so the output also compresses better than with hash partitioning.
    Return None if the input is small or has a hot key, which range partitioning can't split.
    """
    num_tasks = estimate_task_count(df)
    return (
        df.repartitionByRange(num_tasks, *keys)
        if num_tasks and not _has_hot_key(df, keys)
        else None
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (skewed, remaining) rows, sampling to find keys too large for a window.

    Only the ``MAX_TASKS`` most frequent keys are broadcast: no other key can exceed a task's size.
    """
    sample_df = df.select(*keys).sample(HOT_KEY_DRAWS / CROWDED_KEY_ROWS, seed=0)
    key_counts_df = sample_df.groupBy(*keys).agg(F.count("*").alias("_draws"))
    top_keys_df = key_counts_df.filter(F.col("_draws") >= HOT_KEY_DRAWS).orderBy(
        F.desc("_draws")
    )
    # Materialize so that both outputs use the same sample, however often they are evaluated.
    skewed_keys_df = F.broadcast(
        materialize(top_keys_df.limit(MAX_TASKS).select(*keys), "crowded-keys")
    )
    return df.join(skewed_keys_df, [*keys], "left_semi"), df.join(
        skewed_keys_df, [*keys], "left_anti"
    )


def force_repartition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`spread`, but repartition small inputs too.

    Later steps on a superset of ``keys`` can then reuse the shuffle.
    """
    return spread(df, keys) if estimate_task_count(df) else df.repartition(*keys)


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count from the source size, or return None if one per core is enough."""
    spark = df.sparkSession
    num_tasks = (
        0
        if df.isStreaming
        else math.ceil(_estimate_source_bytes(df) / SOURCE_BYTES_PER_TASK)
    )
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(
        min(num_tasks, MAX_TASKS), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def _has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    sample_df = df.select(*keys).sample(HOT_KEY_DRAWS / HOT_KEY_ROWS, seed=0)
    key_counts_df = sample_df.groupBy(*keys).agg(F.count("*").alias("_draws"))
    return not key_counts_df.filter(F.col("_draws") >= HOT_KEY_DRAWS).isEmpty()


def _estimate_source_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the source tables or micro-batches without triggering a Spark job."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    ]
    return sum(size for size in sizes if size < UNKNOWN_BYTES)
