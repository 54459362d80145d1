"""Approximate nearest neighbour search by inner product over learned partitions.

Vectors are rows of ``vec_id`` and ``embedding``. Each is assigned to its highest-scoring partition.
A query probes several of its highest-scoring partitions, whose vectors are then ranked exactly.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricemart.llm.arrays import expand_counts, counts_to_offsets
from pricemart.llm.frames import rows_to_batches
from pricemart.llm.routing import fit_router, partition_scores
from pricemart.sources.literals import create_empty_dataframe
from pricemart.workspace import materialize

SAMPLE_PER_PARTITION = 32
VECTORS_PER_TILE, QUERIES_PER_TILE = 2048, 1024
CALIBRATION_QUERIES = 256

NEIGHBOURS = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
SHORTLISTS = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``vectors`` with their ``partition``, the ``router``, and partition sizes."""

    vectors: DataFrame
    router: np.ndarray
    sizes: np.ndarray

    def accepts(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries whose dimension matches the index."""
        return _filter_valid_vectors(queries).where(
            F.size("embedding") == len(self.router) - 1
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    :func:`calibrate` chooses how many partitions to probe for the target ``recall``. Scores are
    exact double-precision inner products, with ties broken by the smaller id. Results exclude the
    query's own id, and include all other vectors if there are at most ``k``.

    Rows with a null id are dropped, as are vectors that are null, empty, zero, non-finite or not of
    the most common dimension. Duplicate rows count once, and an id with multiple vectors appears
    once with its highest score. Other columns are ignored, and empty input returns no rows.
    """
    index = build_index(vectors)
    if index is None:
        return create_empty_dataframe(
            vectors.sparkSession, from_arrow_schema(NEIGHBOURS)
        )
    n_probes, _ = calibrate(index, queries, k, recall)
    return search(index, queries, k, n_probes)


def build_index(
    vectors: DataFrame, sample_size: int = 8192, seed: int = 0
) -> VectorIndex | None:
    """Index all valid vectors of the most common dimension, or return None if there are none.

    The router is trained on at most ``sample_size`` vectors. The partition count grows with the
    square root of the vector count and is limited by the size of the sample.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    if not (most_common := dimension_counts.orderBy(F.desc("count"), "length").first()):
        return None
    indexable = valid_vectors.where(F.size("embedding") == most_common.length)
    _, sample = _sample(indexable, sample_size)
    n_partitions = (
        min(math.isqrt(most_common["count"]) // 3, len(sample) // SAMPLE_PER_PARTITION)
        + 1
    )
    router = fit_router(sample, n_partitions, seed)

    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            partition_scores(router, _to_matrix(embeddings)).argmax(axis=1), pa.int32()
        )

    indexed = materialize(
        indexable.distinct().withColumn("partition", assign_partition("embedding")),
        "index",
    )
    counts_by_partition = dict(indexed.groupBy("partition").count().collect())
    return VectorIndex(
        indexed,
        router,
        np.array(
            [counts_by_partition.get(partition, 0) for partition in range(n_partitions)]
        ),
    )


def calibrate(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> tuple[int, float]:
    """Return the minimum probe count that reaches ``recall``, and the recall measured with it.

    Ground truth is computed by brute force for at most 256 queries, at the cost of one index scan.
    """
    valid_queries = index.accepts(queries)
    if valid_queries.isEmpty():
        return 1, 1.0
    ids, sample = _sample(valid_queries, CALIBRATION_QUERIES)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _local_top_k(ids, sample, *_unpack_vectors(batch), k)

    ground_truth = _merge_top_k(index.vectors.mapInArrow(score_batches, SHORTLISTS), k)
    neighbour_partitions = index.vectors.join(
        F.broadcast(ground_truth), "vec_id"
    ).select("query_id", "vec_id", "partition")
    probe_order = np.argsort(
        -partition_scores(index.router, sample), axis=1, kind="stable"
    )
    probe_ranks = dict(zip(ids.tolist(), np.argsort(probe_order, axis=1) + 1))
    required_probes = [
        probe_ranks[query_id][partition]
        for query_id, _, partition in neighbour_partitions.distinct().collect()
    ] or [1]
    n_probes = int(np.quantile(required_probes, recall, method="higher"))
    return n_probes, float(np.mean(np.array(required_probes) <= n_probes))


def search(index: VectorIndex, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
    """Return the top ``k`` vectors from each query's ``n_probes`` highest-scoring partitions.

    More partitions are probed if those contain too few vectors. Each partition's vectors and
    queries are split into blocks, so a task holds at most one pair of blocks regardless of skew.
    """
    router, sizes = index.router, index.sizes

    @F.arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        probe_order = np.argsort(
            -partition_scores(router, _to_matrix(embeddings)), axis=1, kind="stable"
        )
        candidates_before = np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order]
        probe_mask = ((np.arange(len(sizes)) < n_probes) | (candidates_before <= k)) & (
            sizes[probe_order] > 0
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(probe_mask.sum(axis=1)),
            probe_order[probe_mask].astype("i4"),
        )

    routes = materialize(
        index.accepts(queries).withColumn("route", route_queries("embedding")), "routes"
    )
    probes = routes.withColumn("partition", F.explode("route")).drop("route")
    counts_by_partition = dict(probes.groupBy("partition").count().collect())
    query_counts = np.array(
        [counts_by_partition.get(partition, 0) for partition in range(len(sizes))]
    )
    block_counts = {
        "row": -(-query_counts // QUERIES_PER_TILE),
        "column": -(-sizes // VECTORS_PER_TILE),
    }
    block_count_exprs = {
        axis: F.get(F.lit(counts), F.col("partition"))
        for axis, counts in block_counts.items()
    }

    def group_by_tile(df: DataFrame, hash_axis: str, replication_axis: str):
        active = df.where(block_count_exprs[replication_axis] > 0)
        bucketed = active.withColumn(
            hash_axis, F.pmod(F.xxhash64("vec_id"), block_count_exprs[hash_axis])
        )
        replicated = bucketed.withColumn(
            replication_axis,
            F.explode(F.sequence(F.lit(0), block_count_exprs[replication_axis] - 1)),
        )
        return replicated.groupBy("partition", "row", "column")

    def score_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _local_top_k(
                    *_unpack_vectors(query_block), *_unpack_vectors(vector_block), k
                )
            ]
        )

    tiles = group_by_tile(probes, "row", "column").cogroup(
        group_by_tile(index.vectors, "column", "row")
    )
    return _merge_top_k(tiles.applyInArrow(score_tile, SHORTLISTS), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    projected = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return projected.where(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _sample(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``size`` rows by hash. Only the hashes are sorted to find the cutoff."""
    sample_hash = F.xxhash64("vec_id", F.lit(size))
    cutoff = (
        vectors.select(sample_hash.alias("lot"))
        .orderBy("lot")
        .limit(size)
        .agg(F.max("lot"))
        .first()[0]
    )
    return _unpack_vectors(
        vectors.where(sample_hash <= cutoff)
        .orderBy(sample_hash, "embedding")
        .limit(size)
        .toArrow()
    )


def _unpack_vectors(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), _to_matrix(batch["embedding"])


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))


def _local_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` among the given vectors.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. Candidates
    in or near the top ``k`` are therefore rescored component by component.
    """
    query_idx, vector_idx, scores = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    if len(queries) and len(vectors):
        non_self_mask = query_ids[:, None] != ids
        approx_scores = np.where(non_self_mask, queries @ vectors.T, -np.inf)
        effective_k = min(k, len(ids))
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        cutoff = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - tolerance
        )
        query_idx, vector_idx = np.nonzero(
            non_self_mask & (approx_scores >= cutoff[:, None])
        )
        scores = sum(
            query_component[query_idx] * vector_component[vector_idx]
            for query_component, vector_component in zip(queries.T, vectors.T)
        )
    candidate_counts = np.bincount(query_idx, minlength=len(query_ids))
    top_k_idx = np.lexsort((ids[vector_idx], -scores, query_idx))[
        expand_counts(candidate_counts)[1] < k
    ]
    offsets = counts_to_offsets(np.minimum(candidate_counts, k))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[top_k_idx])
        for values in (ids[vector_idx], scores)
    ]
    return pa.record_batch([query_ids, *list_arrays], ["query_id", "ids", "scores"])


def _merge_top_k(shortlists: DataFrame, k: int) -> DataFrame:
    """Merge each query's shortlists in one streaming pass, keeping only the running top ``k``."""

    def iter_shortlists(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, list, list]]:
        for batch in batches:
            ids, scores = (
                batch[name].flatten().to_numpy().tolist() for name in ("ids", "scores")
            )
            offsets = counts_to_offsets(batch["ids"].value_lengths()).tolist()
            for query_id, start, end in zip(
                batch["query_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield query_id, ids[start:end], scores[start:end]

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for query_id, query_shortlists in groupby(
            iter_shortlists(batches), itemgetter(0)
        ):
            top_k = {}
            for _, ids, scores in query_shortlists:
                for vec_id, score in zip(ids, scores):
                    top_k[vec_id] = max(score, top_k.get(vec_id, score))
                top_k = dict(
                    sorted(top_k.items(), key=lambda item: (-item[1], item[0]))[:k]
                )
            yield from (
                (query_id, rank, *item) for rank, item in enumerate(top_k.items(), 1)
            )

    sorted_shortlists = shortlists.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return sorted_shortlists.mapInArrow(
        lambda batches: rows_to_batches(merge(batches), NEIGHBOURS),
        from_arrow_schema(NEIGHBOURS),
    )
