"""A quality classifier over hashed words, structure statistics and metadata."""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pricemart.llm import factorization
from pricemart.llm.arrays import counts_to_offsets, is_group_start
from pricemart.llm.factorization import SparseRows
from pricemart.llm.frames import document_key, limit_arrow_batch_size
from pricemart.llm.words import NON_SPACE, Words, tokenize_in_slices
from pricemart.workspace import materialize

WORD_BITS, METADATA_FEATURES = 16, 2**10
# Kinds of characters whose share of a text's bytes describes it.
CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~[]",
    " \t",
    "\n",
]
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in kind for kind in CHARACTER_CLASSES] for byte in range(256)], int
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 7
# Features are numbered: words, metadata values, statistics, and a constant.
STATISTICS_OFFSET = 2**WORD_BITS + METADATA_FEATURES
NUM_FEATURES = STATISTICS_OFFSET + NUM_STATISTICS + 1
SMALLEST_SPREAD, LARGEST_DEVIATION = 0.05, 6


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine, with the ``centre`` and ``spread`` that scale its statistics."""

    parameters: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = 16_384,
    max_entries: int = 8_000_000,
    seed: int = 0,
) -> QualityModel:
    """Learn ``labels`` (``doc_id``, ``quality`` of 0 or 1) from texts and ``metadata`` columns.

    Training sees a random sample of at most ``max_examples`` labelled documents, with at most
    ``max_entries`` word features in all. One task fits the model to those features. Numeric
    metadata counts by order of magnitude and other metadata by value, null being a value.

    Labels with a null are ignored, and several labels of one id are averaged. Rows equal in id and
    text are one example. Without any example, the model scores every document 0.5.
    """
    lottery = F.xxhash64(F.lit(seed), "doc_id")
    sampled = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(lottery, "doc_id")
        .limit(max_examples)
    )

    @F.arrow_udf("words array<int>, weights array<float>, statistics array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_extract_text_features(texts)))

    rows = documents.select(
        "doc_id", "text", _metadata_features(documents, metadata).alias("extra")
    )
    described = rows.join(F.broadcast(sampled), "doc_id").select(
        F.struct(lottery.alias("lot"), document_key().alias("document")).alias("key"),
        F.struct("label", "extra", describe("text").alias("text")).alias("example"),
    )
    examples = materialize(
        described.groupBy("key").agg(F.min("example").alias("example")), "examples"
    )
    sizes = examples.select("key", F.size("example.text.words").alias("entries"))
    within_budget = (
        sizes.orderBy("key")
        .limit(max_examples)
        .withColumn("entries", F.sum("entries").over(Window.orderBy("key")))
        .filter(F.col("entries") <= max_entries)
        .select("key", F.row_number().over(Window.orderBy("key")).alias("number"))
    )

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample := list(batches):
            fitted = _fit(pa.Table.from_batches(sample).sort_by("number"), rank, seed)
            yield pa.record_batch(
                {"fitted": [[numbers.tobytes() for numbers in fitted]]}
            )

    chosen = examples.join(F.broadcast(within_budget), "key").select(
        "number", "example.*"
    )
    parameters = np.zeros(NUM_FEATURES)
    centre = np.zeros(NUM_STATISTICS)
    spread = np.ones(NUM_STATISTICS)
    for (fitted,) in (
        chosen.repartition(1).mapInArrow(fit, "fitted array<binary>").collect()
    ):
        parameters, centre, spread = map(np.frombuffer, fitted)
    return QualityModel(
        parameters.reshape(-1, NUM_FEATURES), centre, spread, tuple(metadata)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the whole text is to be labelled 1.

    A null text is scored as an empty one. Equal texts with equal metadata get equal scores, an
    empty table gives no rows, and an input column called ``score`` is replaced.
    """
    return documents.withColumn("score", _score(documents, model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows, unchanged, to which :func:`score_quality` gives ``threshold`` or more."""
    return limit_arrow_batch_size(documents).filter(
        _score(documents, model) >= threshold
    )


def _fit(
    examples: pa.Table, rank: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    described = examples["text"].combine_chunks()
    statistics = (
        described.field("statistics").flatten().to_numpy().reshape(-1, NUM_STATISTICS)
    )
    centre = statistics.mean(axis=0)
    spread = np.maximum(statistics.std(axis=0), SMALLEST_SPREAD)
    rows = _build_sparse_rows(
        described, examples["extra"].combine_chunks(), centre, spread
    )
    labels = examples["label"].to_numpy()
    return factorization.fit(rows, labels, NUM_FEATURES, rank, seed), centre, spread


def _score(documents: DataFrame, model: QualityModel) -> Column:
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((model.parameters, model.centre, model.spread))

    @F.arrow_udf("double")
    def score(texts: pa.Array, extra: pa.Array) -> pa.Array:
        parameters, centre, spread = shared.value
        logits = []
        for described in _extract_text_features(texts):
            rows = _build_sparse_rows(
                described, extra.slice(len(logits), len(described)), centre, spread
            )
            logits.extend(factorization.log_odds(parameters, rows))
        return pa.array(factorization.probability(np.array(logits)))

    return score("text", _metadata_features(documents, model.metadata))


def _metadata_features(documents: DataFrame, names: Sequence[str]) -> Column:
    """One feature number for each metadata column."""
    features = []
    for name in names:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        features.append(
            2**WORD_BITS + F.pmod(F.hash(F.lit(name), value), F.lit(METADATA_FEATURES))
        )
    return F.array(*features).cast("array<int>")


def _extract_text_features(texts: pa.Array) -> Iterator[pa.StructArray]:
    """Per text: its distinct hashed ``words``, their ``weights`` of unit length, ``statistics``."""
    for words in tokenize_in_slices(texts, NON_SPACE):
        hashes = words.hashes()
        owners = np.repeat(np.arange(len(words.texts)), words.counts)
        keys = np.sort(
            owners << WORD_BITS | (hashes >> np.uint64(64 - WORD_BITS)).view(np.int64)
        )
        firsts = np.flatnonzero(is_group_start(keys))
        rows = keys[firsts] >> WORD_BITS
        features = keys[firsts] & (2**WORD_BITS - 1)
        shares = np.diff(firsts, append=len(keys)) / words.counts[rows]
        stutters = owners[~is_group_start(hashes, owners)]
        statistics = _compute_text_statistics(words, rows, shares, stutters)
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(statistics)))
        yield pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
                pa.ListArray.from_arrays(offsets, np.sqrt(shares).astype(np.float32)),
                pa.ListArray.from_arrays(
                    NUM_STATISTICS * np.arange(len(offsets)), statistics.ravel()
                ),
            ],
            ["words", "weights", "statistics"],
        )


def _compute_text_statistics(
    words: Words, rows: np.ndarray, shares: np.ndarray, stutters: np.ndarray
) -> np.ndarray:
    """The structure of each text, in figures that level off as a text gets longer.

    ``rows`` and ``shares`` give the text of each distinct word and its share of that text's words;
    ``stutters`` gives the text of each word that repeats the one before it.
    """
    count = len(words.texts)
    n_words = np.maximum(words.counts, 1)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in words.texts]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    lines = [text.split(b"\n") for text in words.texts]
    return np.column_stack(
        [
            np.sqrt(histograms @ BYTE_CLASS_MATRIX / n_bytes[:, None]),
            1 / np.sqrt(n_words),
            np.log(n_bytes / n_words),
            np.log1p(np.bincount(rows, minlength=count)) / np.log1p(n_words),
            np.sqrt(np.bincount(rows, shares**2, count)),
            np.bincount(stutters, minlength=count) / n_words,
            [1 - len(set(own)) / len(own) for own in lines],
            [
                sum(line.endswith((b".", b"!", b"?")) for line in own) / len(own)
                for own in lines
            ],
        ]
    )


def _build_sparse_rows(
    described: pa.StructArray,
    extra: pa.ListArray,
    centre: np.ndarray,
    spread: np.ndarray,
) -> SparseRows:
    """The model's input: after each text's words come its metadata, statistics and a constant."""
    count = len(described)
    words = described.field("words")
    statistics = described.field("statistics").flatten().to_numpy().reshape(count, -1)
    scaled = np.clip(
        (statistics - centre) / spread, -LARGEST_DEVIATION, LARGEST_DEVIATION
    )
    metadata = extra.flatten().to_numpy().reshape(count, -1)
    features = np.hstack(
        [metadata, np.tile(np.arange(STATISTICS_OFFSET, NUM_FEATURES), (count, 1))]
    )
    values = np.hstack([np.ones(metadata.shape), scaled, np.ones((count, 1))])
    word_counts = words.value_lengths().to_numpy()
    row_ends = np.repeat(np.cumsum(word_counts), features.shape[1])
    return SparseRows(
        word_counts + features.shape[1],
        np.insert(words.flatten().to_numpy(), row_ends, features.ravel()),
        np.insert(
            described.field("weights").flatten().to_numpy(), row_ends, values.ravel()
        ),
    )
