"""Document shingle sets. They are larger than the source texts, so they are never materialized."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.arrays import mix64, is_group_start
from pricemart.llm.frames import document_key, bloom_might_contain, deduplicate_and_join
from pricemart.llm.words import NON_SPACE, ngram_hashes, tokenize_in_slices
from pricemart.workspace import materialize

BANDS, HASHES_PER_BAND = 6, 3
PERMUTATIONS = mix64(
    np.arange(1, BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)
) | np.uint64(1)
SHINGLE_BYTES = 8


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``width`` words forms a single shingle.
    """
    for words in tokenize_in_slices(texts, NON_SPACE):
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, width)
        for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
            if n_words >= width:
                doc_shingles = np.sort(shingles[start : start + n_words - width + 1])
                yield doc_shingles[is_group_start(doc_shingles)]
            else:
                yield ngram_hashes(hashes[start : start + n_words], max(n_words, 1))


@dataclass(frozen=True)
class ShingledCorpus:
    """A corpus that represents each document as a set of ``width``-word shingles."""

    documents: DataFrame
    width: int

    def texts(self) -> DataFrame:
        """Return the ``document`` key and ``text`` of each row."""
        return self.documents.select(document_key().alias("document"), "text")

    def profiles(self) -> DataFrame:
        """Return each ``document`` with its set's 128-bit ``key``, ``size`` and MinHash ``bands``."""
        width = self.width

        @F.arrow_udf("key binary, size long, bands array<long>")
        def profile(texts: pa.Array) -> pa.Array:
            keys, sizes = [], []
            signatures = np.zeros((len(texts), len(PERMUTATIONS)), np.uint64)
            for row, shingles in enumerate(shingle_sets(texts, width)):
                keys.append(hashlib.blake2b(shingles, digest_size=16).digest())
                sizes.append(len(shingles))
                signatures[row] = np.outer(PERMUTATIONS, shingles).min(
                    axis=1, initial=2**64 - 1
                )
            bands = (
                mix64(signatures)
                .reshape(-1, HASHES_PER_BAND)
                .sum(axis=1)
                .view(np.int64)
            )
            row_bands = pa.ListArray.from_arrays(
                BANDS * np.arange(len(texts) + 1), bands
            )
            return pa.StructArray.from_arrays(
                [keys, sizes, row_bands], ["key", "size", "bands"]
            )

        profiled = self.texts().select("document", profile("text").alias("set"))
        return profiled.select("document", "set.*")

    def with_texts(self, df: DataFrame) -> DataFrame:
        """Join ``text`` onto ``df`` and materialize the result. ``document`` must be unique in ``df``."""
        requested = materialize(df, "wanted")
        candidates = self.texts().filter(
            bloom_might_contain(F.col("document"), requested.select("document"))
        )
        return materialize(
            deduplicate_and_join(candidates, requested, "document"), "texts"
        )

    def difference(self, left_col: str, right_col: str) -> Column:
        """Return two texts' packed symmetric difference (``shingles``) and Jaccard ``distance``."""
        width = self.width

        @F.arrow_udf("shingles binary, distance double")
        def compute_difference(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            packed, distances = [], []
            for left, right in zip(
                shingle_sets(left_texts, width), shingle_sets(right_texts, width)
            ):
                diff = np.setxor1d(left, right, assume_unique=True)
                packed.append(diff.tobytes())
                distances.append(2 * len(diff) / (len(left) + len(right) + len(diff)))
            return pa.StructArray.from_arrays(
                [packed, distances], ["shingles", "distance"]
            )

        # Mark as nondeterministic so that a distance filter isn't pushed down, running the UDF twice.
        return compute_difference.asNondeterministic()(left_col, right_col)
