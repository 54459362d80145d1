"""Tests for source mixing: target sizes, guaranteed copies and Pareto sampling."""

from collections import Counter, defaultdict
from random import Random

import pytest

from pricemart.llm.mixing import mix_sources, plan_mix
from tests.llm.support import DOCUMENTS_SCHEMA, documents, has_extra_columns
from tests.support import make_df, collect_rows

SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(6)
    sources = ["B"] * 900 + ["a"] * 300 + ["b"] * 5 + ["é"] * 200 + [None] * 150
    rows = [
        (n, "w\t " * int(rng.lognormvariate(3.5, 0.8)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "a"),
        (-2, "", "\U0001f336"),
        (None, "w", "a"),
        (-3, "w " * 20_000, "B"),
    ]
    return documents(spark, [*rows, *edge_cases, rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def plan(corpus):
    return plan_mix(corpus, [1, 2, 3])


def test_sources_reach_capped_targets(plan):
    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    weights, capped_targets = {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        "\U0001f336": 2,
        None: 3,
    }, {}
    for _ in weights:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        size_per_weight = (
            sum(sizes.values()) - sum(capped_targets.values())
        ) / uncapped_weight
        capped_targets = {
            s: 3 * size
            for s, size in sizes.items()
            if size_per_weight * weights[s] > 3 * size
        }
    assert set(capped_targets) == {"b", "\U0001f336", None}
    for source, rows in by_source.items():
        target = capped_targets.get(source, size_per_weight * weights[source])
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.02)
        guaranteed_copies = target // max(sizes[source], 1)
        assert {row.copies for row in rows} <= {
            guaranteed_copies,
            min(guaranteed_copies + 1, 3),
        }


def test_mix_matches_plan_regardless_of_partitioning(corpus, plan, capsys):
    expected = Counter(
        (row.doc_id,) for row in plan.collect() for _ in range(row.copies)
    )
    mixed = mix_sources(corpus.repartition(5), [1, 2, 3])
    assert collect_rows(mixed, "doc_id") == expected
    assert mixed.columns == corpus.columns and has_extra_columns(mixed)
    mixed.explain()
    assert "Python" not in capsys.readouterr().out


def test_sample_has_fixed_size_and_weighted_inclusion_probabilities(spark):
    rows = [(n, "w " * (64, 88)[n % 2], "named") for n in range(8000)] + [
        (-1, "", "other")
    ]
    weights = make_df(spark, "source string, weight double", [("named", 1.0)])
    mix_plan = plan_mix(documents(spark, rows, SCHEMA), weights, share=0.25)
    sampled = collect_rows(mix_plan.filter("copies = 1"), "size")
    assert sampled.total() == 2000
    assert sampled[88,] / sampled[64,] == pytest.approx(88 / 64, rel=0.12)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, [], SCHEMA), [1]).collect() == []
