"""Detect and remove benchmark contamination in training documents using n-gram overlap."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricemart.llm.frames import temp_column_name, with_struct_fields
from pricemart.llm.words import ALPHANUMERIC, Words, ngram_hashes, tokenize_in_slices
from pricemart.workspace import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 * 2**20
# Broadcast overhead per n-gram, excluding its text and item id.
WINDOW_OVERHEAD_BYTES = 24
SIEVE_BITS = 22

SPAN = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(SPAN)),
    ]
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find ``window``-word n-grams shared with benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` is a single n-gram. Adds ``n_words``, ``n_hit`` (the number of words in
    matching n-grams), ``items`` (the matching item ids, as sorted strings) and ``spans`` (the
    ranges of matched words, as code point and word offsets with exclusive ends).

    The n-grams are broadcast as a hash set and each match is verified word by word, so documents
    are never shuffled. A benchmark larger than ``max_broadcast_bytes`` takes multiple passes.

    Null and blank texts have no words in either input. Duplicate documents get identical results
    and duplicate items count once. Items with a null id still match but are omitted from ``items``.
    An empty benchmark matches nothing. Output columns overwrite input columns of the same name.
    """
    scanned_df, findings_col = _scan_documents(
        documents, benchmark, window, max_broadcast_bytes
    )
    n_hit = F.aggregate(
        F.col(findings_col)["spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return with_struct_fields(
        scanned_df, F.col(findings_col).withField("n_hit", n_hit)
    ).drop(findings_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and return the rest unchanged."""
    scanned_df, findings_col = _scan_documents(
        documents, benchmark, window, MAX_BROADCAST_BYTES
    )
    return scanned_df.where(F.size(F.col(findings_col)["spans"]) == 0).drop(
        findings_col
    )


def cut_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, keeping all documents."""

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = []
        for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            starts = [0, *(span["end"] for span in spans)]
            ends = [*(span["start"] for span in spans), None]
            cleaned.append(
                text and "".join(text[start:end] for start, end in zip(starts, ends))
            )
        return pa.array(cleaned, pa.string())

    scanned_df, findings_col = _scan_documents(
        documents, benchmark, window, MAX_BROADCAST_BYTES
    )
    return scanned_df.withColumn(
        "text", remove_spans("text", F.col(findings_col)["spans"])
    ).drop(findings_col)


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of findings and return the DataFrame and that column's name."""
    if window < 1:
        raise ValueError("window must be positive")
    ngrams = _build_benchmark_ngrams(benchmark, window)
    ngram_bytes = (
        F.octet_length(F.concat_ws("", "phrase", "item_id")) + WINDOW_OVERHEAD_BYTES
    )
    n_passes = (
        ngrams.agg(F.sum(ngram_bytes)).first()[0] or 0
    ) // max_broadcast_bytes + 1
    findings_col = temp_column_name()
    scanned_df = documents.withColumn(
        findings_col, F.lit(None).cast(from_arrow_type(FINDINGS))
    )
    for pass_index in range(n_passes):
        if pass_index:
            scanned_df = materialize(scanned_df, "scanned")
        bucket_df = ngrams.where(
            F.pmod(F.xxhash64("phrase", "item_id"), F.lit(n_passes)) == pass_index
        )
        scanned_df = scanned_df.withColumn(
            findings_col, _scan(bucket_df, F.col("text"), F.col(findings_col))
        )
    return scanned_df, findings_col


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams as a normalized ``phrase``, ``length`` and ``hash``."""

    def generate_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_ids = iter(batch["item_id"])
            for words in tokenize_in_slices(batch["text"], ALPHANUMERIC):
                word_hashes = words.hashes()
                for n_words, offset, item_id in zip(
                    words.counts.tolist(), words.first, item_ids
                ):
                    if length := min(n_words, window):
                        tokens, n_ngrams = (
                            words.spelled(offset, offset + n_words),
                            n_words - length + 1,
                        )
                        phrases = [
                            b" ".join(tokens[i : i + length]) for i in range(n_ngrams)
                        ]
                        hashes = ngram_hashes(
                            word_hashes[offset : offset + n_words], length
                        ).view(np.int64)
                        yield pa.record_batch(
                            [
                                pa.repeat(item_id, n_ngrams),
                                phrases,
                                pa.repeat(length, n_ngrams),
                                hashes,
                            ],
                            ["item_id", "phrase", "length", "hash"],
                        )

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    ngrams = items.mapInArrow(
        generate_ngrams, "item_id string, phrase binary, length long, hash long"
    )
    return ngrams.distinct()


def _scan(ngrams: DataFrame, text: Column, previous_findings: Column) -> Column:
    """Match text against a broadcast-sized set of n-grams and merge with ``previous_findings``."""
    distinct_ngrams = ngrams.groupBy("hash", "length", "phrase").agg(
        F.collect_set("item_id").alias("items")
    )
    ngram_table = distinct_ngrams.toArrow().sort_by("hash").combine_chunks()
    lengths = ngram_table["length"].unique().to_pylist()
    prefilter = np.zeros(2**SIEVE_BITS, bool)
    prefilter[ngram_table["hash"].to_numpy() >> (64 - SIEVE_BITS)] = True
    broadcast_lookup = ngrams.sparkSession.sparkContext.broadcast(
        (ngram_table, prefilter)
    )

    @F.arrow_udf(from_arrow_type(FINDINGS))
    def scan_batch(texts: pa.Array, previous_batch: pa.Array) -> pa.Array:
        findings = []
        previous_iter = iter(previous_batch.to_pylist())
        for words in tokenize_in_slices(texts, ALPHANUMERIC):
            matches = _find_verified_matches(words, lengths, *broadcast_lookup.value)
            for row, n_words in enumerate(words.counts.tolist()):
                ranges, item_ids = matches.get(row, ([], set()))
                if previous := next(previous_iter):
                    ranges += [
                        (span["first_word"], span["end_word"])
                        for span in previous["spans"]
                    ]
                    item_ids.update(previous["items"])
                spans = _merge_ranges_to_spans(words, row, ranges) if ranges else []
                findings.append(
                    {"n_words": n_words, "items": sorted(item_ids), "spans": spans}
                )
        return pa.array(findings, FINDINGS)

    return scan_batch(text, previous_findings)


def _find_verified_matches(
    words: Words, lengths: list[int], ngram_table: pa.Table, prefilter: np.ndarray
) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
    """Return the matched word ranges and benchmark item ids for each row that has a match."""
    benchmark_hashes = ngram_table["hash"].to_numpy()
    word_hashes = words.hashes()
    ranges_by_row, entries_by_row = {}, {}
    for length in lengths:
        hashes = ngram_hashes(word_hashes, length).view(np.int64)
        starts = np.flatnonzero(prefilter[hashes >> (64 - SIEVE_BITS)])
        low, high = (
            np.searchsorted(benchmark_hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        rows = np.searchsorted(words.first, starts, "right") - 1
        is_candidate = (low < high) & (starts + length <= words.first[rows + 1])
        candidates = np.column_stack(
            [rows, starts, starts - words.first[rows], low, high]
        )
        for row, start, word_offset, *entry_bounds in candidates[is_candidate].tolist():
            phrase = b" ".join(words.spelled(start, start + length))
            for entry in range(*entry_bounds):
                if ngram_table["phrase"][entry].as_py() == phrase:
                    ranges_by_row.setdefault(row, []).append(
                        (word_offset, word_offset + length)
                    )
                    entries_by_row.setdefault(row, set()).add(entry)
    return {
        row: (
            ranges_by_row[row],
            {
                item_id
                for entry in entries
                for item_id in ngram_table["items"][entry].as_py()
            },
        )
        for row, entries in entries_by_row.items()
    }


def _merge_ranges_to_spans(
    words: Words, row: int, ranges: list[tuple[int, int]]
) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent word ranges and compute their code point offsets."""
    merged = []
    for first_word, end_word in sorted(ranges):
        if merged and first_word <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end_word)
        else:
            merged.append([first_word, end_word])
    spans = []
    byte_offset = words.text_starts[row]
    char_offset = 0
    for first_word, end_word in merged:
        start_byte = words.starts[words.first[row] + first_word]
        end_byte = words.ends[words.first[row] + end_word - 1]
        start_char = char_offset + len(
            words.lowered[byte_offset:start_byte].decode(errors="replace")
        )
        byte_offset = end_byte
        char_offset = start_char + len(
            words.lowered[start_byte:end_byte].decode(errors="replace")
        )
        spans.append((start_char, char_offset, first_word, end_word))
    return spans
