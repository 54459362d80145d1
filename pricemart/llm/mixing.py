"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions.

A source whose target is 2.4 times its size gives two certain copies of every document, and a
sample for the remaining 0.4. That sample is drawn within classes of similar length, so that a
fixed number of documents also brings nearly the right number of words, and long and short
documents keep their shares. Within a class, a document's chance is proportional to its words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.frames import (
    left_join_as_struct,
    with_sparse_rank,
    temp_column_name,
    with_contiguous_index,
)
from pricemart.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CLASSES_PER_DOUBLING = 2
DRAW_BITS = 52

Weights = DataFrame | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document (``doc_id``, ``source``, ``text``) enters the mix.

    ``weights`` is a table of ``source`` and ``weight``, in which a missing source weighs 0, or
    numbers that are dealt in turn to the sources in code point order, null last. The sources
    divide ``share`` of all words by weight. No target exceeds ``max_copies`` times its source; the
    excess goes to the other sources by weight.

    Every row gives ``doc_id``, ``size`` (its words), ``source_size``, ``target``, ``taken`` (words
    with repeats), ``copies`` and ``source``. Other input columns are ignored. The result depends
    only on the rows and the seed. A null source is a source of its own. A null or blank text has
    size 0 and gets only the certain copies. Rows equal in id, source and text tie, and are sampled
    together. An empty table gives no rows.
    """
    drawn = _materialize_draws(documents, seed)
    decided = left_join_as_struct(
        drawn,
        _stratum(F.col("own")),
        _build_strata(drawn, weights, share, max_copies),
        "stratum",
    )
    copies = _copy_count(F.col("own"), F.col("stratum"))
    return decided.select(
        "doc_id",
        "own.size",
        "stratum.source_size",
        "stratum.target",
        (copies * F.col("own.size")).alias("taken"),
        copies.alias("copies"),
        "own.source",
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix of :func:`plan_mix`: every row, unchanged, as often as it is taken.

    Each row is decided by comparing it with its stratum's threshold, so texts aren't sorted.
    """
    own = temp_column_name()
    stratum = temp_column_name()
    copy = temp_column_name()
    strata = _build_strata(
        _materialize_draws(documents, seed), weights, share, max_copies
    )
    decided = left_join_as_struct(
        documents.withColumn(own, _sampling_attributes(seed)),
        _stratum(F.col(own)),
        strata,
        stratum,
    )
    copies = F.array_repeat(F.lit(True), _copy_count(F.col(own), F.col(stratum)))
    return decided.withColumn(copy, F.explode(copies)).drop(own, stratum, copy)


def _sampling_attributes(seed: int) -> Column:
    """A row's source and size, and a uniform number strictly between 0 and 1."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS
    )
    return F.struct(
        "source", size.alias("size"), ((bits + 0.5) / 2**DRAW_BITS).alias("uniform")
    )


def _materialize_draws(documents: DataFrame, seed: int) -> DataFrame:
    return materialize(
        documents.select("doc_id", _sampling_attributes(seed).alias("own")), "drawn"
    )


def _stratum(own: Column) -> Column:
    length_class = F.ceil(CLASSES_PER_DOUBLING * F.log2(own["size"] + 1))
    return F.struct(own["source"].alias("source"), length_class.alias("length_class"))


def _pareto_rank(own: Column, stratum: Column) -> Column:
    """The random odds divided by the inclusion odds. A chance of 1 ranks first."""
    chance = F.least(
        F.try_divide(stratum["sample"] * own["size"], stratum["words"]), F.lit(1.0)
    )
    return F.try_divide(own["uniform"] * (1 - chance), (1 - own["uniform"]) * chance)


def _copy_count(own: Column, stratum: Column) -> Column:
    sampled = F.when(_pareto_rank(own, stratum) <= stratum["last_rank"], 1).otherwise(0)
    return (stratum["certain"] + sampled).cast("int")


def _build_strata(
    drawn: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Store for each stratum its certain copies, its sample size and the last rank sampled."""
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and max_copies must be positive")
    classes = drawn.groupBy(_stratum(F.col("own")).alias("key")).agg(
        F.count("*").alias("rows"), F.sum("own.size").alias("words")
    )
    sources = classes.groupBy("key.source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("key", "rows", "words")), asc=False).alias(
            "classes"
        ),
    )
    targets = _with_targets(_with_weights(sources, weights), share, max_copies)
    strata = materialize(_compute_sample_sizes(targets), "strata")

    own, stratum = F.col("own"), F.col("stratum")
    contenders = left_join_as_struct(drawn, _stratum(own), strata, "stratum").filter(
        stratum["sample"] > 0
    )
    ranks = contenders.select(
        _stratum(own).alias("key"),
        _pareto_rank(own, stratum).alias("last_rank"),
        "stratum.sample",
    )
    # One range-partitioned order for all strata spreads a large source over many tasks.
    placed = with_contiguous_index(
        with_sparse_rank(ranks, ["key", "last_rank"], "order"), "order", "place"
    )
    last = placed.groupBy("key").agg(
        F.min(F.col("place") + F.col("sample") - 1).alias("place")
    )
    thresholds = placed.join(last.select("place"), "place").select("key", "last_rank")
    return materialize(strata.join(thresholds, "key", "left"), "thresholds")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        given = weights.groupBy(F.col("source").alias("named")).agg(
            F.sum("weight").alias("weight")
        )
        matched = sources.join(
            given, F.col("source").eqNullSafe(F.col("named")), "left"
        )
        return materialize(
            matched.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
        )
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")
    in_order = with_sparse_rank(
        sources.withColumn("last", F.isnull("source")), ["last", "source"], "order"
    )
    turn = (F.col("place") % len(weights)).cast("int")
    dealt = F.get(F.lit([float(weight) for weight in weights]), turn)
    return with_contiguous_index(in_order, "order", "place").withColumn("weight", dealt)


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Raise the words per unit of weight until the sources below their caps absorb the rest."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_full = cap <= level * weight
        rest = F.sum("source_size") * share - F.sum(F.when(is_full, cap).otherwise(0))
        raised = sources.agg(
            F.try_divide(rest, F.sum(F.when(~is_full, weight)))
        ).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = raised


def _compute_sample_sizes(sources: DataFrame) -> DataFrame:
    """One row per stratum. What rounding leaves over in a class passes to the next shorter one."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumns(
        {"certain": F.floor(rate), "fraction": rate - F.floor(rate)}
    )

    def allot(done: Column, own: Column) -> Column:
        due = done["owed"] + F.col("fraction") * own["words"]
        mean_size = own["words"] / own["rows"]
        nearest = F.round(F.try_divide(due, mean_size)).cast("long")
        sample = F.least(F.greatest(nearest, F.lit(0)), own["rows"])
        samples = F.array_append(done["samples"], sample)
        return F.struct(
            (due - sample * mean_size).alias("owed"), samples.alias("samples")
        )

    nothing = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("samples")
    )
    allotted = sources.withColumn(
        "sample", F.aggregate("classes", nothing, allot)["samples"]
    )
    return allotted.select(
        F.inline(F.arrays_zip("classes", "sample")), "source_size", "target", "certain"
    ).select(
        "classes.key", "classes.words", "sample", "source_size", "target", "certain"
    )
