"""Tests approximate nearest neighbour search against a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricemart.llm import neighbours, routing
from pricemart.llm.neighbours import build_index, calibrate, nearest_neighbours, search


def vectors(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = dict.fromkeys(
        ["partition", "route", "row", "score"], F.lit("extra")
    )
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 16))[rng.integers(0, 40, count)]
    points += 0.4 * rng.normal(size=points.shape)
    return (points * rng.uniform(0.7, 1.4, (count, 1))).astype(np.float32).astype(float)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(1000)
    knn_graph = routing.build_knn_graph(points)
    edges = np.column_stack(
        [np.repeat(np.arange(1000), knn_graph.shape[1]), knn_graph.ravel()]
    )
    partition_ids = routing.partition_graph(points, edges, 7, np.random.default_rng(0))
    assert np.ptp(np.bincount(partition_ids)) <= 2
    assert (partition_ids[edges[:, 0]] == partition_ids[edges[:, 1]]).mean() > 0.7


def test_recall_with_few_probes_generalises_beyond_calibration_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "VECTORS_PER_TILE", 100)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 100)
    points = generate_clustered_vectors(3000)
    vectors_df = vectors(spark, enumerate(points))
    queries = vectors_df.where("vec_id < 1000")
    index = build_index(vectors_df, sample_size=1500)
    probes, recall = calibrate(index, queries, 10, 0.95)
    assert (
        index.sizes.sum() == 3000 and recall >= 0.95 and probes < len(index.sizes) / 3
    )
    scores = points[:1000] @ points.T
    np.fill_diagonal(scores, -np.inf)
    result = (
        search(index, queries, 10, probes).toPandas().sort_values(["query_id", "rank"])
    )
    assert result["rank"].tolist() == [*range(1, 11)] * 1000
    np.testing.assert_allclose(
        result.score, scores[result.query_id, result.vec_id], rtol=1e-12
    )
    top_k_scores = result.score.to_numpy().reshape(1000, 10)
    assert (np.diff(top_k_scores) <= 0).all()
    assert (top_k_scores >= np.sort(scores)[:, [-10]] - 1e-9).mean() >= 0.9


def test_breaks_ties_by_smallest_id(spark):
    points = generate_clustered_vectors(300)
    points[::2] = 3 * points[0]
    vectors_df = vectors(spark, enumerate(points))
    result = (
        nearest_neighbours(vectors_df, vectors_df.where("vec_id = 4"), k=4)
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in result] == [0, 2, 6, 8]


def test_ignores_invalid_and_duplicate_vectors(spark):
    valid_rows = [(1, [1, 0]), (2, [-1, 1]), (2, [-1, 1]), (3, [2, 2])]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    vectors_df = vectors(
        spark, [*valid_rows, *enumerate(invalid_embeddings, 4), (None, [9, 9])]
    )
    assert sorted(nearest_neighbours(vectors_df, vectors_df).collect()) == [
        (1, 1, 3, 2),
        (1, 2, 2, -1),
        (2, 1, 3, 0),
        (2, 2, 1, -1),
        (3, 1, 1, 2),
        (3, 2, 2, 0),
    ]


@pytest.mark.parametrize("stored, asked", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, stored, asked):
    vectors_df = vectors(spark, [(1, [1, 2])])
    assert (
        nearest_neighbours(vectors_df.limit(stored), vectors_df.limit(asked)).collect()
        == []
    )
