"""Skew-resistant row selection and numbering that avoids sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.spreading import repartition_for_grouping, estimate_task_count
from pricemart.workspace import materialize

RUN_BLOCK_BITS = 10
RUN_BLOCKS = 2**RUN_BLOCK_BITS


def keep_max_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Keep the row with the highest ``rank`` per key. Tied rows must be exact duplicates.

    With a numeric rank and no non-key string columns this is a hash aggregation, about twice as
    fast as :func:`keep_top_n_per_key`. Partial aggregation prevents skew from hot keys.
    """
    return keep_max_per_key_prepartitioned(
        repartition_for_grouping(df, keys), keys, rank
    )


def keep_max_per_key_prepartitioned(
    df: DataFrame, keys: Sequence[str], rank: Column
) -> DataFrame:
    """Like :func:`keep_max_per_key`, for input that is already partitioned by ``keys``."""
    value_columns = [name for name in df.columns if name not in keys]
    agg_exprs = [F.expr(f"max_by({name}, _rank) AS {name}") for name in value_columns]
    return df.withColumn("_rank", rank).groupBy(*keys).agg(*agg_exprs)


def keep_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Keep the first ``n`` rows per key, numbered from 1 in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so hot keys don't cause skew.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, which numbers all rows consecutively from 1 in the given order.

    Rows are range-partitioned and numbered in parallel, then each partition is offset by the row
    count of those before it. The input partition id acts as a salt to split large groups of ties.
    """
    partitioned_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_position"),
        ),
        "numbered-rows",
    )
    partition_sizes_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_position").alias("first")
    )
    preceding_row_count = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets_df = partition_sizes_df.select(
        "_range", (preceding_row_count - F.col("first") + 1).alias("_shift")
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        (F.col("_position") + F.col("_shift")).alias(output_column), *df.columns
    )


def with_run_block(df: DataFrame, keys: Sequence[str], runs_df: DataFrame) -> DataFrame:
    """Add ``block``, one of ``RUN_BLOCKS`` quantile buckets of the run ids in ``runs_df``.

    One price can be reported by any number of runs. Processing each block separately and then
    combining the results spreads such a hot key across tasks. The repartition is explicit because
    Spark would otherwise reuse an earlier partitioning by the key alone.
    """
    # Collect the boundaries as a literal, as approximate quantiles can vary when recomputed.
    probabilities = ", ".join(f"{block / RUN_BLOCKS}D" for block in range(RUN_BLOCKS))
    quantiles = F.expr(
        f"percentile_approx(run_id, array({probabilities}), {4 * RUN_BLOCKS})"
    )
    boundaries = F.from_json(
        F.lit(str(runs_df.agg(quantiles).first()[0] or [])), "array<bigint>"
    )

    def bisect(low: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, low + step) < F.col("run_id"), low + step
        ).otherwise(low)

    steps = F.lit([2**bit for bit in reversed(range(RUN_BLOCK_BITS))])
    block = F.aggregate(steps, F.lit(0), bisect)
    with_block_df = df.withColumn("block", block)
    if num_partitions := estimate_task_count(df):
        return with_block_df.repartition(num_partitions, *keys, "block")
    return with_block_df.repartition(*keys, "block")
