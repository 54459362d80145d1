"""Tests for word hashing, row indexing, Bloom filtering and connected components."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricemart.llm.components import connected_components, find_min_reachable_nodes
from pricemart.llm.frames import (
    bloom_might_contain,
    with_sparse_rank,
    with_contiguous_index,
)
from pricemart.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests import support


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb \t\n\0.é\x85\U0001f336", max_size=40), max_size=6)
)
def test_tokens_match_regex_and_hash_by_content(texts):
    for alphabet, pattern in [
        (NON_SPACE, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ]:
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        words = Words(pa.array(texts, pa.string()), alphabet)
        assert list(map(words.spelled, words.first, words.first[1:])) == expected
        tokens = sum(expected, [])
        hashes = words.hashes().tolist()
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(Words(pa.array(variants), NON_SPACE).hashes())) == 100


def test_index_is_contiguous_across_partitions(spark):
    with support.override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = with_sparse_rank(spark.range(500), ["id"], "order")
    assert len(ranked.inputFiles()) > 1
    assert support.collect_values(
        with_contiguous_index(ranked, "order", "place"), "place", "id"
    ) == [*range(500)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matches = (
        spark.range(5000)
        .filter(bloom_might_contain(F.col("id"), spark.range(0, 5000, 10)))
        .collect()
    )
    assert {row.id for row in matches} >= set(range(0, 5000, 10)) and len(matches) < 800


def test_components_of_path_and_star_graphs(spark):
    nodes = Random(1).sample(range(400), 400)
    edges = [*zip(nodes[:30], nodes[1:31]), *((nodes[31], node) for node in nodes[32:])]
    expected = {frozenset(nodes[:31]), frozenset(nodes[31:])}
    roots = find_min_reachable_nodes(*np.array(edges).T, 400)
    assert all(
        set(roots[list(component)]) == {min(component)} for component in expected
    )
    with support.override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        labels = connected_components(
            support.make_df(spark, "left bigint, right bigint", edges), 3
        )
    components = labels.groupBy("label").agg(F.collect_list("node")).collect()
    assert {frozenset(members) for _, members in components} == expected


@pytest.mark.parametrize("edges_per_task", [40, 1000])
def test_components_are_merged_across_partitions(spark, edges_per_task):
    # Two path graphs, one of even and one of odd nodes, with edges scattered across partitions.
    ids = spark.range(120, numPartitions=4)
    edges = ids.selectExpr("id * 7 % 120 AS left", "left + 2 AS right")
    labels = connected_components(edges, edges_per_task).collect()
    assert sorted(row.node for row in labels) == list(range(122))
    assert len({(row.node % 2, row.label) for row in labels}) == 2
    assert len({row.label for row in labels}) == 2
