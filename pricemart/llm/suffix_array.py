"""Generalized suffix array and longest common prefix (LCP) array over sequences of symbols.

The input has one row per position: a ``sequence`` key, which also orders the sequences, the offset
``at`` within it, and a ``symbol``. A symbol that occurs only once can't be part of a repeat, so it
is dropped and terminates the preceding *run* of positions. A suffix extends to the end of its run.

A suffix's ``rank`` is the number of smaller suffixes. Equal suffixes share a rank, so frequent
repeats are handled by aggregation. A finished suffix keeps its rank while longer ones are sorted.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.workspace import materialize

END = -1
SYMBOL_BLOCK_BITS = 12
RANKS_PER_BLOCK, BLOCKS_PER_MERGE = 2**12, 2**10

INTERVAL_SCHEMA = pa.schema(
    [
        ("rank", pa.int64()),
        ("lcp", pa.int64()),
        ("settled", pa.bool_()),
        ("row", pa.int64()),
    ]
)


@dataclass(frozen=True)
class SuffixArray:
    """The DataFrames that make up a suffix array.

    ``symbols`` stores each position's symbol id as ``rank``. ``positions`` stores its final rank
    and the span at which that rank was ``split`` from the previous one. ``suffixes`` has one row
    per rank, with its count (``copies``) and ``first`` occurrence. All ranks are below ``size``.
    """

    symbols: DataFrame
    positions: DataFrame
    suffixes: DataFrame
    size: int


def build_suffix_array(positions: DataFrame) -> SuffixArray:
    """Sort the suffixes by prefix doubling (Manber and Myers, 1993).

    Each iteration pairs the rank of the first ``span`` symbols with the rank ``span`` positions
    ahead, doubling the sorted prefix length. Runs shorter than the span skip later iterations, and
    the loop stops when no rank is split.
    """
    counts = positions.groupBy("symbol").count().filter("count > 1")
    block = F.shiftright(F.xxhash64("symbol"), 64 - SYMBOL_BLOCK_BITS)
    ids = materialize(
        _with_prefix_sum(materialize(counts, "symbols"), [], block, "symbol"), "ids"
    )
    size = ids.agg(F.sum("count")).first()[0] or 0
    df = _with_run_bounds(
        positions.join(ids.select("symbol", F.col("before").alias("rank")), "symbol")
    )

    steps, finished, span = [], [], 1
    while True:
        lead_rank = F.lead("rank", span).over(
            Window.partitionBy("sequence").orderBy("at")
        )
        second_rank = F.when(F.col("remaining") > span, lead_rank).otherwise(END)
        steps.append(materialize(df.withColumn("second", second_rank), "doubling"))
        active = steps[-1].filter(F.col("run_length") >= span)
        pairs = (
            active.filter(F.col("remaining") >= span).groupBy("rank", "second").count()
        )
        block = F.floor(F.col("second") / (math.isqrt(size) + 1))
        rank_offsets = _with_prefix_sum(pairs, ["rank"], block, "second").filter(
            "before > 0"
        )
        rank_offsets = materialize(
            rank_offsets.select("rank", "second", "before"), "moves"
        )
        if rank_offsets.isEmpty():
            break
        finished.append(steps[-1].filter(F.col("run_length") < span))
        updates = {
            "rank": F.col("rank") + F.coalesce("before", F.lit(0)),
            "split": F.when(F.isnotnull("before"), span).otherwise(F.col("split")),
        }
        df = (
            active.join(rank_offsets, ["rank", "second"], "left")
            .withColumns(updates)
            .drop("before")
        )
        span *= 2

    ranked = reduce(DataFrame.unionByName, finished, steps[-1])
    suffixes = ranked.groupBy("rank", "split").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("sequence", "at", "index", "remaining")).alias("first"),
    )
    return SuffixArray(steps[0], ranked, materialize(suffixes, "suffixes"), size)


def _with_prefix_sum(
    counts: DataFrame, group_cols: list[str], block: Column, order_col: str
) -> DataFrame:
    """Add ``before``, each group's exclusive prefix sum of ``count`` by block, then ``order_col``.

    Summing within blocks and then across blocks avoids one window partition for a large group.
    """

    def prefix_sum(*partition_cols: str, by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(by)
        ) - F.col("count")

    df = counts.withColumn("block", block)
    totals = df.groupBy(*group_cols, "block").agg(F.sum("count").alias("count"))
    offsets = totals.select(
        *group_cols, "block", prefix_sum(*group_cols, by="block").alias("start")
    )
    joined = df.join(offsets, [*group_cols, "block"])
    return joined.withColumn(
        "before", F.col("start") + prefix_sum(*group_cols, "block", by=order_col)
    )


def _with_run_bounds(df: DataFrame) -> DataFrame:
    """Add each position's 1-based ``index`` in its sequence, and its run's bounds."""
    sequence_window = Window.partitionBy("sequence").orderBy("at")
    run_window = Window.partitionBy("sequence", F.col("at") - F.col("index"))
    return df.withColumn("index", F.row_number().over(sequence_window)).select(
        "sequence",
        "at",
        "index",
        "rank",
        F.lit(0).alias("split"),
        (F.max("at").over(run_window) - F.col("at") + 1).alias("remaining"),
        F.count("*").over(run_window).alias("run_length"),
    )


def compute_lcp(array: SuffixArray) -> DataFrame:
    """Return each ``rank``'s common prefix length (``lcp``) with the preceding suffix, if any.

    Adjacent suffixes split at a given span have an LCP in ``[span, 2 * span)``. If the suffixes one
    position later are also adjacent, the LCP is exactly one more than theirs. Only the last pair
    of such a chain is therefore compared, for O(n log n) symbol comparisons in total.
    """
    previous = array.suffixes.select(
        (F.col("rank") + F.col("copies")).alias("rank"), F.col("first").alias("other")
    )
    adjacent_pairs = array.suffixes.filter("split > 0").join(previous, "rank")
    alignment_keys = {
        "own_sequence": F.col("first.sequence"),
        "other_sequence": F.col("other.sequence"),
        "shift": F.col("first.at") - F.col("other.at"),
    }
    chain_id = F.col("first.at") - F.row_number().over(
        Window.partitionBy(*alignment_keys).orderBy("first.at")
    )
    chains = (
        adjacent_pairs.withColumns(alignment_keys)
        .withColumn("chain", chain_id)
        .groupBy(*alignment_keys, "chain")
        .agg(
            F.collect_list(F.struct("rank", "first.at")).alias("members"),
            F.max(F.struct(F.col("first").alias("own"), "other", "split")).alias(
                "last"
            ),
        )
    )
    ordered_symbols = F.sort_array(F.collect_list(F.struct("index", "rank")))["rank"]
    sequences = array.symbols.groupBy("sequence").agg(ordered_symbols)
    min_lcp = F.col("last.split")
    compare_length = (
        F.least(2 * min_lcp, "last.own.remaining", "last.other.remaining") - min_lcp
    )
    for side in ("own", "other"):
        chains = chains.join(
            sequences.toDF(f"{side}_sequence", side), f"{side}_sequence"
        )
        chains = chains.withColumn(
            side, F.slice(side, F.col(f"last.{side}.index") + min_lcp, compare_length)
        )
    matches = F.array_append(F.zip_with("own", "other", lambda x, y: x == y), False)
    end = F.col("last.own.at") + min_lcp + F.array_position(matches, False) - 1
    members = chains.select(end.alias("end"), "members").select(
        "end", F.inline("members")
    )
    return members.select("rank", (F.col("end") - F.col("at")).alias("lcp"))


def longest_earlier_repeats(
    array: SuffixArray, ranks_per_block: int = RANKS_PER_BLOCK
) -> DataFrame:
    """Return the ``length`` of the longest earlier match for each position that has one.

    All suffixes in an LCP interval share a prefix, so every occurrence but the earliest is a
    duplicate. Each block of the array is resolved locally, and the few suffixes whose intervals
    cross a block boundary are deferred to progressively larger blocks.
    """
    pending = array.suffixes.join(compute_lcp(array), "rank", "left").select(
        "rank",
        F.coalesce("lcp", F.lit(0)).alias("lcp"),
        F.lit(False).alias("settled"),
        "first",
    )
    resolved, block_size = [], ranks_per_block
    while True:
        is_final_pass = block_size >= array.size

        def resolve_block(block: pa.Table) -> pa.Table:
            return _resolve_repeat_lengths(
                block.sort_by("rank"), 0 if is_final_pass else math.inf
            )

        blocks = pending.groupBy(F.floor(F.col("rank") / block_size))
        schema = pending.schema.toNullable()
        result = materialize(blocks.applyInArrow(resolve_block, schema), "intervals")
        resolved.append(result.filter("settled").select("rank", "lcp"))
        if is_final_pass:
            break
        pending = result.filter("NOT settled")
        block_size = block_size * BLOCKS_PER_MERGE

    lengths = array.suffixes.join(reduce(DataFrame.union, resolved), "rank", "left")
    lengths = materialize(lengths.select("rank", "first", "lcp"), "repeats")
    is_first = (F.col("first.sequence") == F.col("sequence")) & (
        F.col("first.at") == F.col("at")
    )
    length = F.when(is_first, F.col("lcp")).otherwise(F.col("remaining"))
    repeats = array.positions.join(lengths, "rank").select(
        "sequence", "at", length.alias("length")
    )
    return repeats.filter("length > 0")


@dataclass
class _Suffix:
    row: int
    rank: int
    lcp: int
    lateness: tuple


def _resolve_repeat_lengths(block: pa.Table, boundary_lcp: float) -> pa.Table:
    """Resolve each suffix whose longest neighbouring LCP is with an earlier-occurring suffix.

    For a resolved suffix, ``lcp`` becomes its repeat length. For an unresolved suffix, it becomes
    the LCP with the previous unresolved suffix.
    """
    ranks = block["rank"].to_pylist()
    lcps = block["lcp"].to_pylist()
    position_keys = map(_sort_key, block["first"].to_pylist())
    suffixes = map(_Suffix, range(len(block)), ranks, lcps, position_keys)
    stack, rows = [], []
    for suffix, next_lcp in zip(suffixes, [*lcps[1:], boundary_lcp]):
        stack.append(suffix)
        while len(stack) > 1:
            lower, upper = stack[-2:]
            pair_lcp = upper.lcp
            if upper.lateness > lower.lateness and next_lcp <= pair_lcp:
                duplicate = stack.pop()
            elif lower.lateness > upper.lateness and lower.lcp <= pair_lcp:
                duplicate, upper.lcp = stack.pop(-2), lower.lcp
            else:
                break
            if pair_lcp:
                rows.append(vars(duplicate) | {"lcp": pair_lcp, "settled": True})
    rows += [vars(suffix) | {"settled": False} for suffix in stack]
    table = pa.Table.from_pylist(rows, INTERVAL_SCHEMA)
    return table.append_column("first", block["first"].take(table["row"])).drop_columns(
        "row"
    )


def _sort_key(value) -> tuple:
    """Return a key that sorts values and nested structs like Spark: field by field, nulls first."""
    if isinstance(value, dict):
        return tuple(map(_sort_key, value.values()))
    return () if value is None else (value,)
