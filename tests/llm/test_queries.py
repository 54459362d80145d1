"""End-to-end tests for the corpus queries and pipeline."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricemart.llm import queries
from pricemart.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_low_quality_text,
    generate_prose,
)
from tests.llm.test_personal_data import find_reference_seeds
from tests.support import make_arrow_table, assert_matches_sql, collect_rows

SCHEMA = f"{DOCUMENTS_SCHEMA}, source string, n_chars bigint"


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "archived_pages", "similar_documents"]
)
def test_query_matches_reference_sql(spark, small_tables, name):
    result = getattr(queries, name)(spark, small_tables)
    assert_matches_sql(result, getattr(queries, f"{name.upper()}_SQL"), small_tables)


def test_nearest_vectors_meets_recall_target(spark, medium_tables):
    embeddings = pq.read_table(f"{medium_tables}/embeddings.parquet").to_pydict()
    ids = np.array(embeddings["vec_id"])
    points = np.array(embeddings["embedding"])
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    nearest = zip(ids.tolist(), ids[np.argsort(-scores)[:, :20]].tolist())
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in nearest
        if query_id % 20 == 0
        for vec_id in vec_ids
    }
    actual = collect_rows(
        queries.nearest_vectors(spark, medium_tables), "query_id", "vec_id"
    )
    assert actual.total() == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_predicts_quality_for_held_out_documents(spark, medium_tables):
    labels = queries.read_table(spark, medium_tables, "labels")
    rows = queries.quality_scores(spark, medium_tables).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions)


def test_pii_spans_are_ordered_by_kind_and_position(spark, small_tables):
    docs = queries.read_table(spark, small_tables, "documents")
    for row in (
        queries.personal_data_spans(spark, small_tables).join(docs, "doc_id").collect()
    ):
        seeds = list(find_reference_seeds(row.text))
        assert row.spans.startswith(
            ",".join(":".join(map(str, seed)) for seed in seeds)
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(seeds)


def write_auxiliary_tables(folder, labels, items):
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        folder / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", items),
        folder / "benchmark.parquet",
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(9)
    item_text = generate_prose(rng, 30)
    clean = {n: generate_prose(rng, 150) for n in range(60)}
    low_quality = {n: generate_low_quality_text(rng, 150) for n in range(100, 130)} | {
        130: None,
        131: "",
    }
    duplicates = {200: clean[0], 201: f"{clean[1]} Aaa.", None: clean[2]}
    contaminated = {
        300: f"{generate_prose(rng, 100)} {item_text}",
        301: f"{generate_prose(rng, 50_000)} {item_text}",
    }
    texts = [*(clean | low_quality | duplicates | contaminated).items(), (3, clean[3])]
    rows = [
        (n, text, ["a", "b", None][(n or 0) % 3], text and len(text) or None)
        for n, text in texts
    ]
    write_auxiliary_tables(
        tmp_path, [(n, int(n in clean)) for n in clean | low_quality], [(1, item_text)]
    )

    docs, ids_by_stage = documents(spark, rows, SCHEMA), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["quality"] == Counter([*clean, *duplicates, *contaminated, 3])
    assert ids_by_stage["near_duplicates"] == Counter([*clean, *contaminated])
    assert ids_by_stage["decontamination"] == Counter(list(clean))
    assert collect_rows(docs, "source") == {("a",): 10, ("b",): 20, (None,): 30}
    assert (
        ids_by_stage["sharding"] == ids_by_stage["mixing"]
        and len(collect_rows(docs, "shard", "slot")) == 60
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_auxiliary_tables(tmp_path, [], [])
    pq.write_table(make_arrow_table(SCHEMA, []), tmp_path / "documents.parquet")
    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert shards.columns[-2:] == ["shard", "slot"] and shards.collect() == []
