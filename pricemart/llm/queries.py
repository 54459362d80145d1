"""Corpus operators configured with production settings, run on a directory of Parquet tables.

Where a result can be expressed in SQL, a constant next to the function holds the equivalent DuckDB
query for use in tests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.decontamination import find_contamination
from pricemart.llm.line_dedup import drop_repeated_lines
from pricemart.llm.mixing import plan_mix
from pricemart.llm.neighbours import nearest_neighbours
from pricemart.llm.personal_data import LEARNED_KIND, SEED_RULES, find_personal_data
from pricemart.llm.quality import QualityModel, score_quality, train_quality_model
from pricemart.llm.sharding import shuffle_into_shards
from pricemart.llm.similarity.join import jaccard_join
from pricemart.llm.warc.pages import read_archive_inventory, archive_pages
from pricemart.sources.files import Folder
from pricemart.workspace import make_unique_path

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16
HELD_OUT = "crc32(cast(doc_id AS string)) % 3 = 1"
LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed spans."""
    deduped = drop_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn(
        "removed", _format_spans(F.col("removed"), "start", "end")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark matches and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id::TEXT AS item,
           regexp_extract_all({LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE doc_id IS NULL AND n > 0),
words AS (
    SELECT doc_id, item, len(words) AS total, unnest(words) AS word, unnest(range(total)) AS place
    FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, item, n ORDER BY place ROWS BETWEEN 0 PRECEDING AND n - 1 FOLLOWING
    ) AS phrase
    FROM words, lengths WHERE doc_id IS NOT NULL OR n = least(total, 10)
    QUALIFY place + n <= total),
hits AS (
    SELECT d.doc_id, b.item, unnest(range(d.place, d.place + d.n)) AS place
    FROM windows d JOIN windows b USING (phrase) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a web archive in the shared directory and return its inventory."""
    archive_path = make_unique_path(spark, "archive")
    archive_pages(read_table(spark, sf_dir, "pages"), archive_path)
    Folder(spark, archive_path).discard_at_exit()
    return read_archive_inventory(spark, archive_path)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS response
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(response = page_id, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the words to sample from each document for a mix the same size as the corpus."""
    return plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts by kind, a digest of the seed-rule spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_RULES),
        F.sha2(
            _format_spans(filter_spans(*SEED_RULES), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        count_spans(LEARNED_KIND),
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards balanced by row count and add a checksum of each text."""
    sharded = shuffle_into_shards(
        read_table(spark, sf_dir, "documents"), SHARDS, from_files=True
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_join(read_table(spark, sf_dir, "documents"), width=4, threshold=0.85)


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 3, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1:i + 4], ' '))) AS shingles
    FROM texts),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM members a JOIN members b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(origin) FROM reached WHERE doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sets.doc_id) AS n_links
FROM sets
"""


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the production model without held-out labels, using only text length as metadata."""
    metadata_cols = [name for name in documents.columns if name == "n_chars"]
    return train_quality_model(
        documents, labels.filter(f"NOT {HELD_OUT}"), metadata_cols
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    documents = read_table(spark, sf_dir, "documents")
    model = quality_model(documents, read_table(spark, sf_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between the fields of each span."""
    texts = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(texts, ",")
