"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.workspace import materialize

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
ROW_BITS = 33
MAX_BLOOM_FILTER_WORDS = 2**22
BATCH_BYTES, ROW_BYTES = 4 * 2**20, 1024
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Build an (id, text hash) key, as ids may be null or reused. Exact duplicates share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def deduplicate_and_join(
    df: DataFrame, materialized_df: DataFrame, join_key: str
) -> DataFrame:
    """Deduplicate both sides on ``join_key`` and join them, shuffling ``df`` only once."""
    # Materialized structs are read back with nullable fields. Cast first, because a cast in the
    # join would trigger a second shuffle.
    aligned_df = df.withColumn(
        join_key, F.col(join_key).cast(materialized_df.schema[join_key].dataType)
    )
    return aligned_df.dropDuplicates([join_key]).join(
        materialized_df.dropDuplicates([join_key]), join_key
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_expr)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on its first column, adding the others as struct ``output_col``.

    The struct is null for unmatched rows. Materialize ``lookup_df`` first if keys may be skewed:
    adaptive query execution can split a skewed join with a table, but not one with an aggregation.
    """
    temp_key_col = temp_column_name()
    key_col, *value_cols = lookup_df.columns
    struct_df = lookup_df.select(
        F.col(key_col).alias(temp_key_col), F.struct(*value_cols).alias(output_col)
    )
    return (
        df.withColumn(temp_key_col, join_key)
        .join(struct_df, temp_key_col, "left")
        .drop(temp_key_col)
    )


def with_sparse_rank(df: DataFrame, sort_cols: list[str], output_col: str) -> DataFrame:
    """Sort the rows, add an increasing rank with gaps between partitions, and materialize."""
    return materialize(
        df.orderBy(*sort_cols).withColumn(output_col, F.monotonically_increasing_id()),
        output_col,
    )


def with_contiguous_index(df: DataFrame, rank_col: str, output_col: str) -> DataFrame:
    """Add a contiguous 0-based index to the output of :func:`with_sparse_rank`.

    Only the per-partition row counts are moved to a single partition.
    """
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    ranked_df = df.withColumn(partition_col, F.shiftright(rank_col, ROW_BITS))
    preceding_rows = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    offsets = (
        ranked_df.groupBy(partition_col)
        .count()
        .select(partition_col, preceding_rows.alias(offset_col))
    )
    row_index = F.col(offset_col) + F.col(rank_col) % 2**ROW_BITS
    return (
        ranked_df.join(F.broadcast(offsets), partition_col)
        .withColumn(output_col, row_index)
        .drop(partition_col, offset_col)
    )


def bloom_might_contain(key: Column, keys_df: DataFrame) -> Column:
    """Test whether ``key`` is in the single-column ``keys_df``. False positives are possible.

    Uses a Bloom filter of at most 32 MB to prune most non-matching rows before a join's shuffle.
    """
    n_words = min(keys_df.count() // 2 + 1, MAX_BLOOM_FILTER_WORDS)

    def hash_to_bit(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(64 * n_words))

    nonzero_words = (
        keys_df.select(hash_to_bit(keys_df[0]).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = keys_df.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def is_bit_set(bit_indices: pa.Array) -> pa.Array:
        word_index, bit_offset = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array((broadcast_bitmap.value[word_index] >> bit_offset) & 1 == 1)

    return is_bit_set(hash_to_bit(key))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which is costly at Spark's default batch size.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of Arrow record batches as dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of roughly ``BATCH_BYTES``, by estimated row size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
