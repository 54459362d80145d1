"""Format conversations as training text that is verified to round-trip to the same turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricemart.llm.frames import rows_to_batches, limit_arrow_batch_size, iter_rows
from pricemart.workspace import materialize

ESCAPE = "\\"
TRAINED_ROLE = "assistant"
NAMED_ROLES = ("system", "user", "assistant", "tool")
ROLE_LABEL_PATTERN = re.compile(
    rf"(?:({'|'.join(map(str.title, NAMED_ROLES))})|\[([\w.~%/-]*)\]): "
)

FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("section", pa.int64()),
        ("piece", pa.int64()),
        ("text", pa.string()),
        (
            "loss_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
        ("n_escaped", pa.int64()),
    ]
)
SUMMARY_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


class Turn(NamedTuple):
    """A parsed turn. ``[start, end)`` is the span of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class GrammarError(ValueError):
    """Raised when text is not a valid sequence of complete turns."""


class ChatGrammar:
    """Renders and parses newline-terminated turns of the form ``<opener><Role>: <text><closer>``.

    Roles outside ``NAMED_ROLES`` are percent-encoded in brackets. In the text, a backslash escapes
    a following backslash or the first character of a delimiter; any other backslash is literal.
    """

    def __init__(self, opener: str = "### ", closer: str = "</turn>"):
        if not opener or not closer or ESCAPE in opener + closer:
            raise ValueError("markers must not be empty or hold a backslash")
        self.opener, self.closer = opener, closer
        special_chars = f"[{re.escape(ESCAPE + opener[0] + closer[0])}]"
        delimiter = f"{re.escape(closer)}|{re.escape(opener)}"
        backslash = re.escape(ESCAPE)
        self._escaped = re.compile(f"{backslash}({special_chars})")
        self._token = re.compile(f"{backslash}{special_chars}|({delimiter})")
        # Backslash insertion points, ordered from no escaping to a level that always works.
        escape_patterns = [
            "(?!)",
            f"(?={delimiter})",
            f"(?={delimiter}|{backslash})",
            f"(?={special_chars})",
        ]
        self._levels = [re.compile(pattern) for pattern in escape_patterns]

    def parse(self, rendered: str) -> list[Turn]:
        """Parse turns from left to right without backtracking."""
        turns, position = [], 0
        while position < len(rendered):
            label = ROLE_LABEL_PATTERN.match(rendered, position + len(self.opener))
            if not (label and rendered.startswith(self.opener, position)):
                raise GrammarError(f"no turn starts at {position}")
            delimiters = (
                token
                for token in self._token.finditer(rendered, label.end())
                if token[1]
            )
            end_match = next(delimiters, None)
            if not (
                end_match and rendered.startswith(f"{self.closer}\n", end_match.start())
            ):
                raise GrammarError(f"the turn at {position} isn't closed")
            role = label[1].lower() if label[1] else unquote(label[2])
            text = self.unescape(rendered[label.end() : end_match.start()])
            turns.append(Turn(role, text, label.end(), end_match.start()))
            position = end_match.end() + 1
        return turns

    def unescape(self, content: str) -> str:
        """Remove escape characters from a turn's content."""
        return self._escaped.sub(r"\1", content)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[Turn]]:
        """Render (role, text) pairs, verify the round trip and return the text and parsed turns."""
        rendered = "".join(self._render_turn(role, text) for role, text in turns)
        parsed = self.parse(rendered)
        if [turn[:2] for turn in parsed] != turns:
            raise GrammarError(
                "the markers make neighbouring turns run into each other"
            )
        return rendered, parsed

    def _render_turn(self, role: str, text: str) -> str:
        """Render a turn with the lowest escaping level that round-trips through the parser."""
        label = role.title() if role in NAMED_ROLES else f"[{quote(role)}]"
        for pattern in self._levels:
            rendered = f"{self.opener}{label}: {ESCAPE.join(pattern.split(text))}{self.closer}\n"
            try:
                if [turn[:2] for turn in self.parse(rendered)] == [(role, text)]:
                    return rendered
            except GrammarError:
                continue
        raise GrammarError("no escaping keeps this text apart from the markers")


def format_conversations(
    turns: DataFrame, grammar: ChatGrammar | None = None, max_turns: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping only where needed.

    Each conversation produces one row with its ``text``, ``loss_spans`` (code point offsets of the
    assistant texts) and ``n_escaped`` (the number of escaped turns). Conversations longer than
    ``max_turns`` have ``whole`` set to false and produce one row per ``section`` of ``max_turns``
    turn numbers, rendered in parallel. If duplicate turn numbers push a section over the limit, it
    is split further by ``piece``. Concatenate by ``section`` and ``piece`` to get the full text.

    Null texts and roles become empty strings, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, and ties are broken by role and text. Duplicate rows
    are kept as repeated turns. Other columns are ignored, and empty input produces no rows.
    """
    grammar = grammar or ChatGrammar()

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(iter_rows(batches), itemgetter("conv_id", "section")):
            pairs = map(itemgetter("role", "text"), rows)
            for piece, chunk in enumerate(
                iter(lambda: list(islice(pairs, max_turns)), [])
            ):
                text, parsed = grammar.render(chunk)
                spans = [
                    (turn.start, turn.end)
                    for turn in parsed
                    if turn.role == TRAINED_ROLE
                ]
                n_escaped = sum(
                    turn.end - turn.start != len(turn.text) for turn in parsed
                )
                yield *key, piece, text, spans, n_escaped

    normalized_df = limit_arrow_batch_size(turns).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_counts = normalized_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_conv_ids = materialize(
        turn_counts.where(F.col("count") > max_turns), "long-conversations"
    )

    def format_subset(whole: bool) -> DataFrame:
        subset_df = normalized_df.join(
            long_conv_ids,
            F.expr("conv_id <=> long_id"),
            "left_anti" if whole else "left_semi",
        )
        section = F.expr("0L" if whole else f"cast(turn AS long) div {max_turns}")
        subset_df = subset_df.select(
            "conv_id", section.alias("section"), "turn", "role", "text"
        )
        sort_cols = map(F.asc_nulls_last, subset_df.columns)
        sorted_df = subset_df.repartition("conv_id", "section").sortWithinPartitions(
            *sort_cols
        )
        return sorted_df.mapInArrow(
            lambda batches: rows_to_batches(
                render_partition(batches), FORMATTED_SCHEMA
            ),
            from_arrow_schema(FORMATTED_SCHEMA),
        ).withColumn("whole", F.lit(whole))

    return format_subset(whole=True).union(format_subset(whole=False))


def audit_formatted(
    formatted_df: DataFrame, grammar: ChatGrammar | None = None
) -> DataFrame:
    """Compute checksums of :func:`format_conversations` output to reconcile with its source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Unsplit conversations need no
    shuffle. Partial SHA-256 digests can't be merged, so the rows of a split conversation are
    streamed through a single task in constant memory.
    """
    grammar = grammar or ChatGrammar()

    def summarize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, pieces in groupby(iter_rows(batches), itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for text, spans in map(itemgetter("text", "loss_spans"), pieces):
                turns = grammar.parse(text)
                loss_text = "".join(
                    grammar.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def summarize(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: rows_to_batches(
                summarize_partition(batches), SUMMARY_SCHEMA
            ),
            from_arrow_schema(SUMMARY_SCHEMA),
        )

    sort_cols = map(F.asc_nulls_last, ["conv_id", "section", "piece"])
    split_df = (
        formatted_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions(*sort_cols)
    )
    return summarize(formatted_df.where("whole")).union(summarize(split_df))
