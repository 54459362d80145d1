"""Skip index for finding candidate pairs of similar families, with no false negatives.

Under a global shingle ordering, the prefixes of two similar sets must share several shingles. An
inverted index maps each shingle to the prefixes containing it. Posting lists are split into blocks
by set size and sorted by the shingle's position in its set. A probe scans only blocks that pass the
length filter, and stops at the first position that leaves too few shingles for the minimum overlap.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_counts,
    mix64,
    slice_by_budget,
    is_group_start,
)
from pricemart.llm.similarity.shingles import (
    SHINGLE_BYTES,
    ShingledCorpus,
    shingle_sets,
)
from pricemart.workspace import materialize

SKETCH_BITS, SKETCH_PIECES = 20, 32
POSTINGS_PER_BUCKET = 2**19
POSTINGS_PER_STRIPE = 2**10
STRIPED_LISTS = 2**18
PAIRS_AT_ONCE = 2**19

# Role bit flags: a posting is on the probe side, the index side, or both.
PROBE, LISTED = 1, 2
POSTING = np.dtype(
    [
        ("shingle", "<u8"),
        ("position", "<i4"),
        ("role", "u1"),
        ("size", "<i4"),
        ("family", "<i8"),
    ]
)


@dataclass(frozen=True)
class JaccardBounds:
    """Size, overlap and prefix bounds for a Jaccard threshold, computed in exact arithmetic."""

    threshold: Fraction

    def smallest_partner(self, size):
        """Return the minimum size of a set that can match a set of ``size``."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def overlap(self, size, other_size):
        """Return the minimum number of shingles two sets must share to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def witnesses(self, size):
        """Return the number of prefix matches required when the smaller set has ``size``.

        A single match is often a coincidence.
        """
        return np.minimum(3 + size // 128, self.smallest_partner(size))

    def prefix(self, size):
        """Return the prefix length covering the required matches with any similar set."""
        return size - self.smallest_partner(size) + self.witnesses(size)

    def listed_prefix(self, size):
        """Return the prefix length covering the required matches with sets at least as large."""
        return size - self.overlap(size, size) + self.witnesses(size)


def find_candidate_families(
    corpus: ShingledCorpus, members: DataFrame, bounds: JaccardBounds
) -> DataFrame:
    """Return candidate pairs (``left``, ``right``) of hashed family keys, covering all matches."""
    hashed_members = members.select(
        "document", "size", F.xxhash64("family").alias("family")
    )
    member_prefixes = (
        _extract_prefixes(corpus, bounds)
        .join(hashed_members, "document")
        .drop("document")
    )
    prefixes = materialize(member_prefixes, "prefixes")
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    num_buckets = int(bounds.prefix(total_shingles)) // POSTINGS_PER_BUCKET + 1
    stripes = members.sparkSession.sparkContext.broadcast(
        _stripe_counts(prefixes, bounds)
    )

    def partition_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in _build_postings(batches, bounds):
            for striped in _stripe_hot_postings(postings, *stripes.value):
                bucket = (striped["shingle"] % np.uint64(num_buckets)).view(np.int64)
                order = np.argsort(bucket, kind="stable")
                starts = np.flatnonzero(is_group_start(bucket[order]))
                packed = [
                    chunk.tobytes() for chunk in np.split(striped[order], starts[1:])
                ]
                yield pa.record_batch(
                    {"bucket": bucket[order[starts]], "postings": packed}
                )

    def probe_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = b"".join(
            chunk for batch in batches for chunk in batch["postings"].to_pylist()
        )
        yield from probe_posting_lists(np.frombuffer(packed, POSTING), bounds)

    return (
        prefixes.mapInArrow(partition_postings, "bucket long, postings binary")
        .groupBy("bucket")
        .applyInArrow(probe_bucket, "left long, right long, found long, needed long")
        .groupBy("left", "right")
        .agg((F.sum("found") >= F.min("needed")).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def probe_posting_lists(
    postings: np.ndarray, bounds: JaccardBounds
) -> Iterator[pa.RecordBatch]:
    """Probe complete posting lists, yielding matches ``found`` and ``needed`` per family pair."""
    postings = _merge_postings(postings[_is_shared(postings["shingle"])])
    probes, index = (postings[postings["role"] & role > 0] for role in (PROBE, LISTED))
    index = index[np.lexsort((index["position"], index["size"], index["shingle"]))]
    is_block_start = is_group_start(index["shingle"], index["size"])
    blocks = index[is_block_start]
    block_starts = np.flatnonzero(is_block_start)
    entry_keys = (np.cumsum(is_block_start) - 1) << 32 | index["position"]

    shingles = postings["shingle"][is_group_start(postings["shingle"])]
    block_keys = np.searchsorted(shingles, blocks["shingle"]) << 32 | blocks["size"]
    list_keys = np.searchsorted(shingles, probes["shingle"]) << 32
    sizes = probes["size"].astype(int)
    first_block = np.searchsorted(
        block_keys, list_keys | bounds.smallest_partner(sizes)
    )
    block_counts = np.searchsorted(block_keys, list_keys | sizes, "right") - first_block

    for probe_slice in slice_by_budget(block_counts, PAIRS_AT_ONCE):
        probe_idx, offset = expand_counts(block_counts[probe_slice])
        probe_idx += probe_slice.start
        block_idx = first_block[probe_idx] + offset
        block_sizes = blocks["size"][block_idx].astype(int)
        needed = bounds.witnesses(block_sizes)
        remaining_overlap = bounds.overlap(sizes[probe_idx], block_sizes) - needed
        scan_ends = np.searchsorted(
            entry_keys, (block_idx << 32) + block_sizes - remaining_overlap
        )
        position_mask = (
            probes["position"][probe_idx] < sizes[probe_idx] - remaining_overlap
        )
        entry_counts = (scan_ends - block_starts[block_idx]) * position_mask
        for scan_slice in slice_by_budget(entry_counts, PAIRS_AT_ONCE):
            scan_idx, offset = expand_counts(entry_counts[scan_slice])
            scan_idx += scan_slice.start
            candidates = index["family"][block_starts[block_idx[scan_idx]] + offset]
            yield _count_pair_matches(
                probes["family"][probe_idx[scan_idx]], candidates, needed[scan_idx]
            )


def _count_pair_matches(
    families: np.ndarray, candidates: np.ndarray, needed: np.ndarray
) -> pa.RecordBatch:
    left = np.minimum(families, candidates)
    right = np.maximum(families, candidates)
    cross_family = np.flatnonzero(left != right)
    order = cross_family[
        np.lexsort((needed[cross_family], right[cross_family], left[cross_family]))
    ]
    starts = np.flatnonzero(is_group_start(left[order], right[order]))
    first = order[starts]
    found = np.diff(starts, append=len(order))
    return pa.record_batch(
        {
            "left": left[first],
            "right": right[first],
            "found": found,
            "needed": needed[first],
        }
    )


def _build_frequency_sketch(corpus: ShingledCorpus) -> np.ndarray:
    """Count the corpus's shingles in a fixed-size sketch, bucketed by their leading bits."""
    width = corpus.width

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2**SKETCH_BITS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                np.add.at(counters, _sketch_bucket(shingles), np.uint32(1))
        if counters.any():
            shards = [shard.tobytes() for shard in np.split(counters, SKETCH_PIECES)]
            yield pa.record_batch({"piece": np.arange(SKETCH_PIECES), "cells": shards})

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**SKETCH_BITS // SKETCH_PIECES, np.int64)
        for batch in batches:
            for counters in batch["cells"]:
                total += np.frombuffer(counters.as_buffer(), np.uint32)
        yield pa.record_batch({"piece": [key[0].as_py()], "cells": [total.tobytes()]})

    schema = "piece long, cells binary"
    partial_counts = corpus.texts().select("text").mapInArrow(count_shingles, schema)
    shards = sorted(
        partial_counts.groupBy("piece").applyInArrow(merge_counts, schema).collect()
    )
    return np.frombuffer(b"".join(shard.cells for shard in shards), np.int64)


def _sketch_bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).view(np.int64)


def _extract_prefixes(corpus: ShingledCorpus, bounds: JaccardBounds) -> DataFrame:
    """Return each document's rarest shingles. Sketch errors affect performance, not recall."""
    width = corpus.width
    sketch = corpus.documents.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(corpus)
    )

    @F.arrow_udf("binary")
    def extract_prefix(texts: pa.Array) -> pa.Array:
        packed = []
        for shingles in shingle_sets(texts, width):
            rarest_first = np.argsort(
                sketch.value[_sketch_bucket(shingles)], kind="stable"
            )
            packed.append(
                shingles[rarest_first[: bounds.prefix(len(shingles))]].tobytes()
            )
        return pa.array(packed, pa.binary())

    return corpus.texts().select("document", extract_prefix("text").alias("prefix"))


def _build_postings(
    batches: Iterable[pa.RecordBatch], bounds: JaccardBounds
) -> Iterator[np.ndarray]:
    """Expand prefixes into postings, deduplicating each family's postings within a chunk."""
    for batch in batches:
        for rows in slice_by_budget(
            bounds.prefix(batch["size"].to_numpy()), POSTINGS_PER_BUCKET
        ):
            sizes, prefixes = (
                batch["size"][rows].to_numpy(),
                batch["prefix"][rows].to_pylist(),
            )
            row_idx, position = expand_counts(
                np.array([len(prefix) // SHINGLE_BYTES for prefix in prefixes])
            )
            postings = np.empty(len(row_idx), POSTING)
            postings["shingle"] = np.frombuffer(b"".join(prefixes), np.uint64)
            postings["position"], postings["size"] = position, sizes[row_idx]
            postings["family"] = batch["family"][rows].to_numpy()[row_idx]
            postings["role"] = PROBE + LISTED * (
                position < bounds.listed_prefix(sizes)[row_idx]
            )
            shared = _is_shared(postings["shingle"])
            yield np.concatenate([postings[~shared], _merge_postings(postings[shared])])


def _is_shared(shingles: np.ndarray) -> np.ndarray:
    order = np.argsort(shingles)
    duplicate_idx = np.flatnonzero(~is_group_start(shingles[order]))
    shared = np.zeros(len(shingles), bool)
    shared[order[duplicate_idx]] = shared[order[duplicate_idx - 1]] = True
    return shared


def _merge_postings(postings: np.ndarray) -> np.ndarray:
    """Sort by shingle and keep the earliest position per (shingle, size, family, role)."""
    dedup_keys = ["role", "family", "size", "shingle"]
    postings = postings[
        np.lexsort([postings[field] for field in ["position", *dedup_keys]])
    ]
    return postings[is_group_start(*(postings[field] for field in dedup_keys))]


def _stripe_counts(
    prefixes: DataFrame, bounds: JaccardBounds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles with the longest posting lists, and each one's stripe count.

    Only shingles repeated within a batch are counted; the rest add at most one posting per batch.
    Posting lists omitted here are probed without striping, which gives the same result.
    """

    def count_repeated_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in _build_postings(batches, bounds):
            shingles, counts = np.unique(
                postings["shingle"].view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles[counts > 1], "entries": counts[counts > 1]}
            )

    hot_lists = (
        prefixes.mapInArrow(count_repeated_shingles, "shingle long, entries long")
        .groupBy("shingle")
        .agg(F.ceil(F.sum("entries") / POSTINGS_PER_STRIPE).alias("stripes"))
        .filter("stripes > 1")
        .orderBy(F.desc("stripes"), "shingle")
        .limit(STRIPED_LISTS)
        .toArrow()
        .sort_by("shingle")
    )
    return hot_lists["shingle"].to_numpy(), hot_lists["stripes"].to_numpy()


def _stripe_hot_postings(
    postings: np.ndarray, hot_keys: np.ndarray, stripes: np.ndarray
) -> Iterator[np.ndarray]:
    """Salt each hot posting list into a grid of short lists, covering each probe-entry pair once."""
    is_hot = np.isin(postings["shingle"].view(np.int64), hot_keys)
    if not is_hot.all():
        yield postings[~is_hot]
    for role in (PROBE, LISTED):
        entries = postings[is_hot & (postings["role"] & role > 0)]
        num_stripes = stripes[
            np.searchsorted(hot_keys, entries["shingle"].view(np.int64))
        ]
        for entry_slice in slice_by_budget(num_stripes, POSTINGS_PER_BUCKET):
            entry_idx, replica = expand_counts(num_stripes[entry_slice])
            replicated = entries[entry_slice][entry_idx]
            stripe = replicated["family"] % num_stripes[entry_slice][entry_idx]
            salt = stripe << 32 | replica if role == PROBE else replica << 32 | stripe
            replicated["shingle"] = mix64(
                replicated["shingle"] + salt.view(np.uint64) * GOLDEN_RATIO_64
            )
            replicated["role"] = role
            yield replicated
