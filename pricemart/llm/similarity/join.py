"""Clustering and deduplication of near-duplicate documents."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.components import connected_components
from pricemart.llm.frames import (
    document_key,
    limit_arrow_batch_size,
    deduplicate_and_join,
    temp_column_name,
)
from pricemart.llm.similarity.families import derive_links, build_families
from pricemart.llm.similarity.shingles import ShingledCorpus
from pricemart.llm.similarity.skip_index import JaccardBounds, find_candidate_families
from pricemart.workspace import materialize


def jaccard_join(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each set holds a text's distinct
    n-grams of ``width`` words, compared by 64-bit hash; a shorter text forms a single shingle. For
    each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows it links to). Other input columns are
    ignored.

    A null or blank text has an empty set and no links. Rows with the same id are separate
    documents, so duplicate rows link to each other. Rows with a null id are linked as usual but
    ignored when choosing the component id. The threshold is inclusive. Empty input returns no rows.
    """
    return _link_documents(documents, width, threshold, count_links=True).select(
        F.col("document.doc_id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of :func:`jaccard_join`.

    All columns are preserved. Texts without words have no links and are therefore kept. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    join_key = temp_column_name()
    representatives = _link_documents(
        documents, width, threshold, count_links=False
    ).filter("document = first")
    representatives = materialize(
        representatives.select(F.col("document").alias(join_key)), "kept"
    )
    return deduplicate_and_join(
        documents.withColumn(join_key, document_key()), representatives, join_key
    ).drop(join_key)


def _link_documents(
    documents: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's ``document``, ``size``, ``n_links`` and its component's ``first`` document."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    corpus = ShingledCorpus(limit_arrow_batch_size(documents), width)
    bounds = JaccardBounds(Fraction(threshold).limit_denominator(10**6))
    min_document = F.min_by(
        "document", F.struct(F.isnull("document.doc_id"), "document")
    )

    profiles = materialize(corpus.profiles(), "profiles")
    distinct_sets = (
        profiles.filter("size > 0")
        .groupBy("key", "size", "bands")
        .agg(min_document.alias("document"), F.count("*").alias("copies"))
    )
    members = build_families(corpus, materialize(distinct_sets, "sets"))
    candidates = materialize(
        find_candidate_families(corpus, members, bounds), "candidates"
    )
    links = materialize(
        derive_links(corpus, members, candidates, bounds, count_links), "links"
    )

    edges = links.filter("key != root").select("key", "root").toDF("left", "right")
    labelled = materialize(
        members.join(connected_components(edges).toDF("key", "label"), "key", "left")
        .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .select(
            "key",
            "document",
            F.coalesce("label", "key").alias("label"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "labelled",
    )
    representatives = materialize(
        labelled.groupBy("label").agg(min_document.alias("first")), "firsts"
    )
    return profiles.join(
        labelled.drop("document").join(representatives, "label"), "key", "left"
    ).select(
        "document",
        "size",
        F.coalesce("first", "document").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
