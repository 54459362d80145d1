"""Tests for the Jaccard join, validated against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pricemart.llm.similarity import families, skip_index
from pricemart.llm.similarity.join import drop_near_duplicates, jaccard_join
from pricemart.llm.similarity.shingles import ShingledCorpus
from pricemart.llm.similarity.skip_index import JaccardBounds
from tests.llm.support import (
    documents,
    has_extra_columns,
    generate_prose,
    generate_words,
)
from tests.support import collect_rows


def brute_force_clusters(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            link_counts.update([a, b])
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (rows[i][0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i in range(len(rows))
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(4)

    def apply_random_edits(tokens, num_edits):
        tokens = list(tokens)
        for _ in range(num_edits):
            start = rng.randrange(len(tokens))
            tokens[start : start + rng.randrange(2)] = generate_words(
                rng, rng.randrange(3)
            )
        return tokens

    base_doc = generate_words(rng, 90)
    shared_prefix = generate_words(rng, 50)
    long_doc = generate_words(rng, 20_000)
    texts = [apply_random_edits(base_doc, rng.randrange(4)) for _ in range(120)]
    texts += [shared_prefix + generate_words(rng, rng.randrange(40)) for _ in range(40)]
    texts += [long_doc[start : start + 100] for start in range(0, 160, 4)]
    texts += [
        generate_words(rng, rng.randrange(1, 25), vocabulary=3) for _ in range(80)
    ]
    # Sets of 20, 17 and 16 four-word shingles: similarity exactly at and just below the threshold.
    unique_tokens = [f"n{i}" for i in range(23)]
    texts += [
        long_doc,
        apply_random_edits(long_doc, 150),
        unique_tokens,
        unique_tokens[:20],
        unique_tokens[4:],
    ]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "One  two",
        "one\tTWO",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [*rows, rows[0], (None, texts[1]), (None, "alone"), (rows[2][0], texts[170])]


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (2, 0.5)])
def test_components_and_link_counts_match_brute_force(
    spark, corpus, monkeypatch, width, threshold
):
    monkeypatch.setattr(families, "MEMBERS_PER_BLOCK", 16)
    monkeypatch.setattr(skip_index, "POSTINGS_PER_STRIPE", 4)
    monkeypatch.setattr(skip_index, "POSTINGS_PER_BUCKET", 2000)
    result_df = jaccard_join(documents(spark, corpus).repartition(3), width, threshold)
    assert collect_rows(result_df) == brute_force_clusters(corpus, width, threshold)


def test_links_near_duplicate_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(families, "_tile_links", None)
    text = generate_prose(Random(1), 300)
    near_duplicates_df = documents(
        spark, [(n, f"{text} visitor {n}") for n in range(3000)]
    )
    assert collect_rows(
        jaccard_join(near_duplicates_df), "component_id", "n_links"
    ) == {(0, 2999): 3000}


def test_edited_copies_produce_fewer_candidates_than_documents(spark):
    rng = Random(6)
    base_doc = generate_words(rng, 150)

    def make_edited_copy(doc_id):
        return " ".join(
            f"{word}x{doc_id}" if rng.random() < 0.02 else word for word in base_doc
        )

    shingled_corpus = ShingledCorpus(
        documents(spark, [(n, make_edited_copy(n)) for n in range(2000)]), 5
    )
    profiles_df = (
        shingled_corpus.profiles()
        .dropDuplicates(["key"])
        .selectExpr("*", "1L AS copies")
    )
    members_df = families.build_families(shingled_corpus, profiles_df)
    assert (
        skip_index.find_candidate_families(
            shingled_corpus, members_df, JaccardBounds(Fraction("0.8"))
        ).count()
        < 200
    )


def test_deduplication_keeps_one_row_per_component(spark, corpus):
    text = generate_prose(Random(1), 200)
    other_text = generate_prose(Random(2), 200)
    expected_rows = [
        (2003, text + " more"),
        (2008, other_text),
        (2009, None),
        (2010, ""),
        (2011, ""),
    ]
    duplicate_rows = [
        (2003, text + " more"),
        (2005, text),
        (None, text),
        (2007, text.upper()),
    ]
    unique_id_rows = corpus[:-4]
    representative_ids = {
        component_id
        for _, _, component_id, _ in brute_force_clusters(unique_id_rows, 5, 0.8)
    }
    result_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows + unique_id_rows)
    )
    expected_rows += [row for row in unique_id_rows if row[0] in representative_ids]
    assert collect_rows(result_df, "doc_id", "text") == Counter(
        expected_rows
    ) and has_extra_columns(result_df)


def test_empty_input_produces_no_components(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
@pytest.mark.parametrize("stripes", [1, 3])
def test_skip_index_prunes_most_pairs_without_false_negatives(threshold, stripes):
    rng = Random(5)
    bounds = JaccardBounds(Fraction(threshold))
    bases = [rng.sample(range(300), rng.randrange(1, 60)) for _ in range(25)]
    shingle_sets = [
        sorted({*base[: rng.randint(len(base) // 2 + 1, 70)]}) for base in bases * 6
    ]
    prefixes = [
        np.array(shingles[: bounds.prefix(len(shingles))], np.uint64).tobytes()
        for shingles in shingle_sets
    ]
    batch = {
        "prefix": prefixes,
        "size": list(map(len, shingle_sets)),
        "family": np.arange(len(shingle_sets)),
    }
    (postings,) = skip_index._build_postings([pa.record_batch(batch)], bounds)
    striped_postings = skip_index._stripe_hot_postings(
        postings, np.arange(40), np.full(40, stripes)
    )
    match_counts, required_matches = Counter(), {}
    for match_batch in skip_index.probe_posting_lists(
        np.concatenate(list(striped_postings)), bounds
    ):
        for left, right, count, min_matches in zip(*match_batch.to_pydict().values()):
            match_counts[left, right] += count
            required_matches[left, right] = min_matches
    candidates = {
        pair for pair in match_counts if match_counts[pair] >= required_matches[pair]
    }
    all_pairs = list(combinations(range(len(shingle_sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if len({*shingle_sets[a]} & {*shingle_sets[b]})
        >= bounds.threshold * len({*shingle_sets[a], *shingle_sets[b]})
    }
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and len(candidates) < len(all_pairs) / 3
    )
