"""Detect personal data (PII) with Snowball-style bootstrapping (Agichtein and Gravano, 2000).

Strict rules match the *seeds*: email and IP addresses, card and phone numbers. Their surrounding
words form context *patterns*. A pattern is trusted if the identifiers it matches are personal data,
and an identifier is classified as personal data if a trusted pattern matches it. These steps repeat
until no new identifiers are found.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricemart.llm.frames import (
    left_join_as_struct,
    document_key,
    limit_arrow_batch_size,
    temp_column_name,
)
from pricemart.workspace import materialize


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Regex and validator for each seed kind. A match counts only if its capture group matched.
# An optional group lets a failed candidate consume its characters, which keeps the search linear.
SEED_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9]((?:[ -]?[0-9]++)+)"), _is_card),
    "phone": (re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"), _is_phone),
}
LEARNED_KIND = "identifier"
KINDS = [*SEED_RULES, LEARNED_KIND]

TRIGGER = re.compile("[0-9@]")
TOKEN_WITH_TRIGGER = re.compile(
    r"(?<![\w@.%+/-])[A-Za-z_.%+/-]*+[0-9@][\w@.%+/-]*+", re.ASCII
)
MIN_IDENTIFIER_CHARS, MIN_IDENTIFIER_DIGITS = 6, 4
CONTEXT_TOKEN = re.compile(r"\w+|\S")
CONTEXT_CHARS = 80
# Context window of each pattern, as (tokens before, tokens after) the identifier.
PATTERN_SHAPES = [(1, 0), (2, 0), (3, 0), (1, 1), (0, 1), (0, 2)]
# Smoothing pseudocounts of non-personal identifiers, added to each pattern and to the corpus.
# Both matter only when there are few observations.
PATTERN_PRIOR, CORPUS_PRIOR = 2, 100

MENTIONS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("value", pa.string()),
            ("patterns", pa.list_(pa.string())),
        ]
    )
)
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def find_personal_data(documents: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each personal data match.

    Offsets are in code points, and spans follow the order of :data:`KINDS`. Seeds are the leftmost
    non-overlapping matches of each kind that pass validation, and are always included. Learned
    spans have kind ``identifier``. They are tokens with an @ or several digits that overlap no
    seed, and every occurrence is reported.

    Null and empty texts have no spans, and null ids are allowed. Duplicate rows get identical spans
    and add no evidence. Empty input returns no rows, and an existing ``spans`` column is replaced.
    """
    annotated, spans_col = _with_spans(documents, min_confidence)
    return annotated.withColumn("spans", F.col(spans_col)).drop(spans_col)


def redact_personal_data(
    documents: DataFrame, min_confidence: float = 0.6
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a tag such as ``[email]``."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    annotated, spans_col = _with_spans(documents, min_confidence)
    return annotated.withColumn("text", redact("text", spans_col)).drop(spans_col)


def _redact_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return text and "".join([*parts, text[cursor:]])


def _with_spans(documents: DataFrame, min_confidence: float) -> tuple[DataFrame, str]:
    @F.arrow_udf(from_arrow_type(MENTIONS_TYPE))
    def find_mentions(texts: pa.Array) -> pa.Array:
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, TRIGGER.pattern), texts, None
        )
        return pa.array(
            [list(_extract_mentions(text.as_py() or "")) for text in candidate_texts],
            MENTIONS_TYPE,
        )

    texts = limit_arrow_batch_size(documents)
    mentions_by_row = texts.select(
        document_key().alias("document"), find_mentions("text").alias("all")
    )
    # Use an outer generator so Spark does not evaluate the UDF a second time just to filter.
    mentions = materialize(
        mentions_by_row.select("document", F.inline_outer("all")).dropna(), "mentions"
    )
    span = F.struct(
        F.array_position(F.lit(KINDS), F.col("kind")).alias("order"),
        F.struct("kind", "start", "end").alias("span"),
    )
    spans_by_document = (
        mentions.join(bootstrap_identifiers(mentions, min_confidence), "value")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(span))["span"].alias("spans"))
    )
    spans_col = temp_column_name()
    joined = left_join_as_struct(
        documents, document_key(), materialize(spans_by_document, "spans"), spans_col
    )
    return (
        joined.withColumn(
            spans_col, F.coalesce(F.col(spans_col)["spans"], F.array().cast(SPANS_TYPE))
        ),
        spans_col,
    )


def bootstrap_identifiers(mentions: DataFrame, min_confidence: float) -> DataFrame:
    """Score the pattern-instance graph and return the personal identifiers (``value``, ``belief``).

    A pattern's confidence is the mean belief of its instances, rescaled so that the corpus base
    rate maps to 0. Seeds have belief 1, and other instances take the confidence of their best
    trusted pattern. Edges are deduplicated, so repeated sentences count once.
    """
    is_seed = F.col("kind") != LEARNED_KIND
    instances = mentions.groupBy("value").agg(
        F.max(is_seed.cast("double")).alias("belief")
    )
    instances = materialize(instances, "instances")
    personal_count, total_count = instances.agg(
        F.count_if(F.col("belief") > 0), F.count("*")
    ).first()
    base_rate = personal_count / (total_count + CORPUS_PRIOR)

    def compute_confidence(belief_sum: Column) -> Column:
        return (belief_sum / (F.col("instances") + PATTERN_PRIOR) - base_rate) / (
            1 - base_rate
        )

    edges = mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    edges = materialize(edges, "graph")
    pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    candidate_patterns = materialize(
        pattern_counts.where(compute_confidence(F.col("instances")) >= min_confidence),
        "patterns",
    )
    edges = materialize(edges.join(candidate_patterns, "pattern"), "graph")

    beliefs = instances.where("belief > 0")
    while True:
        support = edges.join(beliefs, "value").groupBy("pattern", "instances")
        scored_patterns = support.agg(
            compute_confidence(F.sum("belief")).alias("belief")
        )
        trusted_patterns = materialize(
            scored_patterns.where(F.col("belief") >= min_confidence), "trusted"
        )
        propagated = (
            edges.join(trusted_patterns, "pattern")
            .select("value", "belief")
            .union(beliefs)
        )
        beliefs = materialize(
            propagated.groupBy("value").agg(F.max("belief").alias("belief")), "beliefs"
        )
        personal_count, previous_count = beliefs.count(), personal_count
        if personal_count == previous_count:
            return beliefs


def _extract_mentions(text: str) -> Iterator[tuple]:
    """Yield seeds and candidate identifiers. Mentions and their patterns never span lines."""
    offset = 0
    for line in text.split("\n"):
        if TRIGGER.search(line):
            for kind, start, end in _find_line_spans(line):
                patterns = _extract_context_patterns(line, start, end)
                yield kind, offset + start, offset + end, line[
                    start:end
                ].lower(), patterns
        offset += len(line) + 1


def _find_line_spans(line: str) -> Iterator[tuple[str, int, int]]:
    seed_mask = bytearray(len(line))
    for kind, (regex, is_valid) in SEED_RULES.items():
        for match in regex.finditer(line):
            if match[1] and is_valid(match[0]):
                seed_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield kind, *match.span()
    for match in TOKEN_WITH_TRIGGER.finditer(line):
        token = match[0].rstrip("._%+/-")
        start = match.start()
        end = match.start() + len(token)
        is_candidate = (
            "@" in token or len(_extract_digits(token)) >= MIN_IDENTIFIER_DIGITS
        )
        if (
            is_candidate
            and len(token) >= MIN_IDENTIFIER_CHARS
            and not any(seed_mask[start:end])
        ):
            yield LEARNED_KIND, start, end


def _extract_context_patterns(line: str, start: int, end: int) -> list[str]:
    """Return the span's context windows that contain a word, with a tab as the span placeholder."""
    before = CONTEXT_TOKEN.findall(line[max(start - CONTEXT_CHARS, 0) : start].lower())
    after = CONTEXT_TOKEN.findall(line[end : end + CONTEXT_CHARS].lower())
    contexts = (
        [*before[len(before) - left :], "\t", *after[:right]]
        for left, right in PATTERN_SHAPES
        if left <= len(before) and right <= len(after)
    )
    return [" ".join(tokens) for tokens in contexts if any(map(str.isalpha, tokens))]
