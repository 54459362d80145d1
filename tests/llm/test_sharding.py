"""Tests for exact shard sizes and the distribution of the underlying contingency table."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemart.llm.sharding import (
    sample_hypergeometric,
    sample_contingency_row,
    shuffle_into_shards,
)
from pricemart.workspace import materialize
from tests.llm.support import documents, has_extra_columns
from tests.support import collect_rows, override_spark_conf


def test_shuffle_of_skewed_files_is_uniform_and_independent_of_input_splits(
    spark, monkeypatch
):
    monkeypatch.setattr("pricemart.llm.sharding.ROWS_PER_SENDER", 2000)
    skewed_df = spark.range(0, 5000, numPartitions=1).union(
        spark.range(5000, 9001, numPartitions=9)
    )
    input_df = materialize(skewed_df, "uneven")

    def run_shuffle(seed, open_cost):
        split_conf = {"maxPartitionBytes": "4k", "openCostInBytes": open_cost}
        with override_spark_conf(
            spark,
            {f"spark.sql.files.{name}": size for name, size in split_conf.items()},
        ):
            return collect_rows(shuffle_into_shards(input_df, 3, seed, from_files=True))

    assignments = run_shuffle(0, "1")
    assert assignments == run_shuffle(0, "1m") != run_shuffle(1, "1")
    with pytest.raises(ValueError, match="whole files"):
        shuffle_into_shards(input_df.filter("id > 5"), from_files=True)
    ids, shards, slots = np.array(sorted(assignments)).T
    assert ids.tolist() == list(range(9001))
    for shard, size in enumerate([3001, 3000, 3000]):
        assert sorted(slots[shards == shard]) == list(range(size))
    lagged_pairs = [(slots[1:], slots[:-1]), (shards[1:], shards[:-1])]
    for x, y in [(ids, shards), (ids, slots), *lagged_pairs]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.04


def test_assigns_shard_and_slot_to_edge_case_rows(spark):
    rows = [(1, "same"), (1, "same"), (None, None), (2, ""), (3, "long " * 500_000)]
    sharded_df = shuffle_into_shards(
        documents(spark, rows).withColumn("slot", F.lit("old"))
    )
    assert collect_rows(sharded_df, "doc_id", "text") == Counter(
        rows
    ) and has_extra_columns(sharded_df)
    assert collect_rows(sharded_df, "shard", "slot") == Counter(
        (shard, 0) for shard in range(5)
    )


def test_empty_input_produces_no_shards(spark):
    assert shuffle_into_shards(documents(spark, [])).collect() == []


def test_contingency_rows_sampled_per_sender_match_marginals():
    row_totals = np.array([7, 0, 10**11, 12, 5 * 10**10])
    column_totals = np.array([10**11, 5 * 10**10 + 19, 0])
    matrix = np.array(
        [
            sample_contingency_row(row_totals, column_totals, sender, 3)
            for sender in range(len(row_totals))
        ]
    )
    assert matrix.min() == 0
    assert (matrix.sum(axis=1) == row_totals).all() and (
        matrix.sum(axis=0) == column_totals
    ).all()


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    group_sizes = np.array([2, 3, 5])
    outcome_counts = Counter(
        tuple(sample_hypergeometric(rng, group_sizes, 4).tolist()) for _ in range(4000)
    )
    for outcome, count in outcome_counts.items():
        expected_probability = np.prod(list(map(comb, group_sizes, outcome))) / comb(
            10, 4
        )
        assert count / 4000 == pytest.approx(expected_probability, abs=0.02)
