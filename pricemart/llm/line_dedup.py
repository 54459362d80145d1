"""Line-level deduplication: remove repeated line sequences within and across documents."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricemart.llm.frames import (
    left_join_as_struct,
    document_key,
    limit_arrow_batch_size,
    temp_column_name,
    with_struct_fields,
)
from pricemart.llm.suffix_array import build_suffix_array, longest_earlier_repeats
from pricemart.workspace import materialize

LINE_RANGE_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
DEDUP_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_lines", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(LINE_RANGE_TYPE)),
    ]
)


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 40
) -> DataFrame:
    """Remove from ``text`` every line sequence that also starts earlier in the corpus.

    A sequence must have at least ``min_lines`` lines and ``min_chars`` characters in total, so a
    short line is removed only as part of a longer duplicate passage. Occurrences are ordered by
    ``doc_id``, then line number. Lines are split on line feeds and compared by 128-bit hash.

    All rows are retained. Adds ``n_lines``, ``n_removed`` and ``removed`` (the removed line ranges,
    zero-based and end-exclusive), replacing any input columns with those names.

    Null text stays null and has zero lines; empty text has one. A text with all its lines removed
    becomes empty. Null ids sort last, and texts with the same id are ordered by hash. Rows with the
    same id and text are treated as one document and get the same result. Empty input returns no
    rows.
    """
    sequence_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), document_key().alias("document")
    )
    hashed = documents.select(
        sequence_key.alias("sequence"),
        F.transform(F.split("text", "\n"), _line_hash).alias("lines"),
    )
    deduplicated = materialize(hashed.dropDuplicates(["sequence"]), "lines")
    positions = deduplicated.select(
        "sequence", F.posexplode("lines").alias("at", "symbol")
    )
    repeats = (
        longest_earlier_repeats(build_suffix_array(positions))
        .where(F.col("length") >= min_lines)
        .groupBy("sequence")
        .agg(
            F.sort_array(
                F.collect_list(F.array("at", F.col("at") + F.col("length")))
            ).alias("runs")
        )
    )

    @F.arrow_udf(from_arrow_type(DEDUP_RESULT_TYPE))
    def remove_repeats(texts: pa.Array, line_ranges: pa.Array) -> pa.Array:
        rows = (
            _remove_line_ranges(text.as_py(), ranges.as_py() or [], min_chars)
            for text, ranges in zip(texts, line_ranges)
        )
        return pa.array(rows, DEDUP_RESULT_TYPE)

    repeats_col = temp_column_name()
    joined = left_join_as_struct(
        limit_arrow_batch_size(documents),
        sequence_key,
        materialize(repeats, "copies"),
        repeats_col,
    )
    return with_struct_fields(
        joined, remove_repeats("text", F.col(repeats_col)["runs"])
    ).drop(repeats_col)


def _line_hash(line: Column) -> Column:
    return F.struct(
        F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
    )


def _remove_line_ranges(
    text: str | None, ranges: list[list[int]], min_chars: int
) -> tuple:
    """Remove ranges of at least ``min_chars`` characters. Ranges must be sorted and may overlap."""
    if text is None:
        return None, 0, 0, []
    lines = text.split("\n")
    cumulative_chars = [0, *accumulate(map(len, lines))]
    removed = []
    for start, end in ranges:
        if cumulative_chars[end] - cumulative_chars[start] >= min_chars:
            if removed and start <= removed[-1][1]:
                start, previous_end = removed.pop()
                end = max(end, previous_end)
            removed.append((start, end))
    retained_lines, cursor = [], 0
    for start, end in [*removed, (len(lines), None)]:
        retained_lines += lines[cursor:start]
        cursor = end
    return (
        "\n".join(retained_lines),
        len(lines),
        len(lines) - len(retained_lines),
        removed,
    )
