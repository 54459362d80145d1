"""Uniform shuffling into shards of exact sizes, using a hypergeometric communication matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008): sample how many rows each
sender sends to each receiver, permute each sender's rows, exchange them, and permute again. A
sender is a fixed range of rows in a file, so routing is deterministic across task retries and file
splits. Each shard is divided into receivers, which are ranges of consecutive slots roughly the size
of an input partition.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.arrays import counts_to_offsets
from pricemart.llm.frames import temp_column_name
from pricemart.workspace import materialize

ROWS_PER_SENDER = 2**17


def shuffle_into_shards(
    documents: DataFrame, shards: int = 16, seed: int = 0, from_files: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it, uniformly at random.

    Shard sizes differ by at most one row. The input is materialized first unless ``from_files`` is
    set, in which case it must contain all rows of its source Parquet files. The result is
    deterministic for the same files and seed.

    Null ids and null, empty or long texts get no special handling, and each duplicate row gets its
    own slot. With fewer rows than shards, the last shards are empty; empty input returns no rows.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1 or seed < 0:
        raise ValueError("shards must be positive, and seed must not be negative")
    df = documents if from_files else materialize(documents, "unsharded")
    spark = df.sparkSession
    metadata = df.metadataColumn("_metadata")
    sender_offsets, sender_sizes, total_bytes = _collect_sender_stats(df, metadata)
    receivers_per_shard = (
        total_bytes // (shards * spark._jconf.filesMaxPartitionBytes()) + 1
    )
    receiver_sizes = _split_evenly(
        _split_evenly(sender_sizes.sum(), shards), receivers_per_shard
    )
    slot_offsets = np.cumsum(receiver_sizes, axis=1) - receiver_sizes
    routing_plan = spark.sparkContext.broadcast(
        (sender_offsets, sender_sizes, receiver_sizes.ravel(), slot_offsets.ravel())
    )

    @F.arrow_udf("receiver int, first_slot long, number long")
    def route(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sender_offsets, sender_sizes, receiver_sizes, slot_offsets = routing_plan.value

        @lru_cache(maxsize=2)
        def assign_receivers(sender: int) -> np.ndarray:
            receiver_ids = np.repeat(
                np.arange(len(receiver_sizes)),
                sample_contingency_row(sender_sizes, receiver_sizes, sender, seed),
            )
            return np.random.default_rng([seed, sender, sender + 1]).permutation(
                receiver_ids
            )

        for path_hashes, row_indices in batches:
            blocks, positions = np.divmod(row_indices.to_numpy(), ROWS_PER_SENDER)
            senders = blocks + [
                sender_offsets[path_hash] for path_hash in path_hashes.to_pylist()
            ]
            receivers = np.empty(len(senders), np.int32)
            for sender in np.unique(senders).tolist():
                mask = senders == sender
                receivers[mask] = assign_receivers(sender)[positions[mask]]
            fields = (
                receivers,
                slot_offsets[receivers],
                senders * ROWS_PER_SENDER + positions,
            )
            yield pa.StructArray.from_arrays(
                fields, ["receiver", "first_slot", "number"]
            )

    route_col = temp_column_name()
    receiver_col = temp_column_name()
    repartitioned = (
        df.withColumn(
            route_col, route(F.xxhash64(metadata["file_path"]), metadata["row_index"])
        )
        .withColumn(receiver_col, F.col(route_col)["receiver"])
        .repartitionById(receiver_sizes.size, receiver_col)
    )
    row_id = F.col(route_col)["number"]
    shuffle_window = Window.partitionBy(receiver_col).orderBy(
        F.xxhash64(F.lit(seed), row_id), row_id
    )
    return repartitioned.withColumns(
        {
            "shard": F.floor(F.col(receiver_col) / receivers_per_shard).cast("int"),
            "slot": F.col(route_col)["first_slot"]
            + F.row_number().over(shuffle_window)
            - 1,
        }
    ).drop(route_col, receiver_col)


def _collect_sender_stats(
    df: DataFrame, metadata: Column
) -> tuple[dict[int, int], np.ndarray, int]:
    """Return each file's first sender (keyed by path hash), rows per sender, and total bytes."""
    path = metadata["file_path"]
    by_file = df.groupBy(path, F.xxhash64(path), metadata["file_size"])
    file_stats = by_file.agg(F.count("*"), F.max(metadata["row_index"])).collect()
    sender_offsets = {}
    sender_sizes = []
    total_bytes = 0
    for _, path_hash, file_size, n_rows, last_index in sorted(file_stats):
        if n_rows != last_index + 1:
            raise ValueError(
                "the rows aren't those of whole files; leave from_files unset"
            )
        sender_offsets[path_hash] = len(sender_sizes)
        sender_sizes += [
            min(remaining, ROWS_PER_SENDER)
            for remaining in range(n_rows, 0, -ROWS_PER_SENDER)
        ]
        total_bytes += file_size
    return sender_offsets, np.array(sender_sizes, int), total_bytes


def sample_contingency_row(
    row_sums: np.ndarray, col_sums: np.ndarray, sender: int, seed: int
) -> np.ndarray:
    """Sample one sender's row of a random contingency table with the given row and column sums.

    The sender range is bisected repeatedly, and each split of the receivers' capacities is seeded
    by the range being divided. All tasks therefore agree on the table without materializing it.
    """
    offsets = counts_to_offsets(row_sums)
    low, high, capacities = 0, len(row_sums), col_sums
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = sample_hypergeometric(
            rng, capacities, offsets[middle] - offsets[low]
        )
        if sender < middle:
            high, capacities = middle, lower_counts
        else:
            low = middle
            capacities = capacities - lower_counts
    return capacities


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the number drawn per category.

    NumPy's sampler is limited to a billion items. This one adds or removes items by binomial draws
    until the sample size is exact. Each step treats all items equally, so all subsets are equally
    likely.
    """
    sampled = np.zeros_like(counts)
    while deficit := n_draws - sampled.sum():
        pool = counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def _split_evenly(totals: np.ndarray, n_parts: int) -> np.ndarray:
    """Split each total into ``n_parts`` integers differing by at most one, on a new last axis."""
    return (np.asarray(totals)[..., None] + np.arange(n_parts)[::-1]) // n_parts
