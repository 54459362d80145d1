"""Tests the factorisation machine against its definition, and the classifier on held-out texts."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from pricemart.llm import factorization
from pricemart.llm.factorization import SparseRows
from pricemart.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_low_quality_text,
    has_extra_columns,
    generate_prose,
)
from tests.support import make_df, collect_values

SCHEMA = f"{DOCUMENTS_SCHEMA}, kind string, links int"
LABELS = "doc_id bigint, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(4, 9))
    values = rng.normal(size=7)
    rows = SparseRows(np.array([1, 6]), np.array([3, 0, 1, 3, 4, 7, 8]), values)
    terms = parameters[:, rows.features] * values
    pairwise_sum = sum(
        terms[1:, a] @ terms[1:, b] for a, b in combinations(range(1, 7), 2)
    )
    expected = [terms[0, 0], terms[0, 1:].sum() + pairwise_sum]
    assert factorization.log_odds(parameters, rows) == pytest.approx(expected)


def test_feature_interactions_learn_xor():
    pairs = np.random.default_rng(2).integers(0, 2, (400, 2))
    rows = SparseRows(np.full(400, 2), (pairs + [0, 2]).ravel(), np.ones(800))
    xor_labels = pairs[:, 0] != pairs[:, 1]
    parameters = factorization.fit(
        rows, xor_labels.astype(float), features=4, rank=4, seed=0
    )
    assert ((factorization.log_odds(parameters, rows) > 0) == xor_labels).all()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(7)
    generators = [
        generate_low_quality_text,
        generate_prose,
        generate_prose,
        generate_prose,
    ]
    rows = [
        (n, generators[n % 4](rng, rng.randrange(30, 300)), "page", n % 7)
        for n in range(400)
    ]
    edge_cases = [
        (400, None, None, None),
        (401, "", None, None),
        (402, generate_prose(rng, 200_000), "page", -1),
    ]
    return documents(spark, [*rows, *edge_cases, rows[1], (None, *rows[1][1:])], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, int(n % 4 > 0)) for n in range(250)]
    return make_df(
        spark, LABELS, [*rows, rows[0], (None, 1), (300, None), (999, 0), (400, 0)]
    )


def test_classifies_held_out_texts_and_scores_edge_cases(corpus, labels):
    model = train_quality_model(corpus, labels, ["kind", "links"])
    scored = score_quality(corpus.withColumn("score", corpus.text), model)
    scores = dict(scored["doc_id", "score"].collect())
    assert all((scores[n] >= 0.5) == (n % 4 > 0) for n in range(250, 400))
    assert all(0 <= score <= 1 for score in scores.values()) and has_extra_columns(
        scored
    )
    assert (
        scores[400] == scores[401] and scores[None] == scores[1] and scores[402] > 0.5
    )
    filtered = filter_by_quality(corpus, model)
    assert filtered.schema == corpus.schema and filtered.count() == 303
    assert score_quality(corpus.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "bound", [{"max_examples": 20}, {"max_entries": 2000}], ids=str
)
def test_training_sample_size_is_bounded(corpus, labels, monkeypatch, bound):
    monkeypatch.setattr(
        factorization,
        "fit",
        lambda _, targets, num_features, *__: np.full(
            num_features, len(targets), float
        ),
    )
    assert 10 < train_quality_model(corpus, labels, **bound).parameters.max() <= 25


def test_scores_default_to_one_half_without_labels(corpus, labels):
    model = train_quality_model(corpus, labels.limit(0))
    assert set(collect_values(score_quality(corpus, model), "score", "doc_id")) == {0.5}
