"""Tests decontamination against a brute-force n-gram search."""

import re
from collections import Counter
from random import Random

import pytest

from pricemart.llm import decontamination
from pricemart.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from pricemart.llm.words import ngram_hashes
from tests.llm.support import documents, has_extra_columns, generate_prose
from tests.support import make_df, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
# Synthetic test data.
QUESTION = "Which of the seven rivers of Zéland flows north for most of its course?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION[9:]),
    (3, "Tiny item"),
    (4, "?!"),
    (5, None),
]
BENCHMARK_ITEMS += [(None, "nameless riddle here")]
DOCUMENT_ROWS = [
    (
        1,
        f"Ünïcode first. {QUESTION.replace(' ', ' -- ').replace('north', 'NORTH')} Then more.",
    ),
    (2, QUESTION.upper()),
    (3, " ".join(QUESTION.split()[:9])),
    (4, "a tiny\nitem, tiny item and a nameless riddle here: tiny"),
    (4, "a tiny\nitem, tiny item and a nameless riddle here: tiny"),
    (5, "item"),
    (None, f"{generate_prose(Random(1), 100_000)} {QUESTION}"),
    (7, None),
    (8, ""),
]


def brute_force_contamination(text):
    def tokenize(raw_text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, matched_ids - {None})))


def assert_matches_brute_force(result):
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]))
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENT_ROWS
    )


@pytest.fixture
def items(spark):
    return make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)


@pytest.mark.parametrize("limit", [2**20, 300], ids=["one broadcast", "several passes"])
def test_contamination_matches_brute_force(spark, items, limit):
    input_df = documents(spark, DOCUMENT_ROWS)
    result = find_contamination(
        input_df.withColumn("n_hit", input_df.text), items, 10, limit
    )
    assert_matches_brute_force(result)
    assert has_extra_columns(result)


def test_hash_collisions_do_not_cause_false_positives(spark, items, monkeypatch):
    monkeypatch.setattr(
        decontamination, "ngram_hashes", lambda *args: ngram_hashes(*args) % 64
    )
    assert_matches_brute_force(
        find_contamination(documents(spark, DOCUMENT_ROWS), items)
    )


def test_span_removal_uses_code_point_offsets(spark, items):
    texts = dict(
        cut_contaminated_spans(documents(spark, DOCUMENT_ROWS), items)[
            "doc_id", "text"
        ].collect()
    )
    assert texts[1] == "Ünïcode first. ? Then more." and texts[4] == "a  and a : tiny"
    assert (texts[5], texts[7], texts[8]) == ("item", None, "")


def test_drops_contaminated_documents_without_shuffle(spark, items, capsys):
    input_df = documents(spark, DOCUMENT_ROWS)
    clean_df = drop_contaminated(input_df, items)
    assert clean_df.schema == input_df.schema
    assert collect_rows(clean_df, "doc_id") == Counter([(2,), (3,), (5,), (7,), (8,)])
    clean_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_handles_empty_benchmark_or_corpus(spark, items):
    assert drop_contaminated(
        documents(spark, DOCUMENT_ROWS), items.limit(0)
    ).count() == len(DOCUMENT_ROWS)
    assert find_contamination(documents(spark, []), items).collect() == []
