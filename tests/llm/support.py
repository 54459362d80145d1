"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that operators use internally.
CONFLICTING_COLUMNS = "key size count rank order place own stratum document sequence value label a.b".split()


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame from ``rows``, adding columns that could collide with internal ones."""
    return make_df(spark, schema, rows).select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def has_extra_columns(df):
    """Return whether every row preserves the extra columns added by :func:`documents`."""
    return set(df.select([f"`{name}`" for name in CONFLICTING_COLUMNS]).collect()) == {
        tuple(CONFLICTING_COLUMNS)
    }


def generate_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate alphabetic words with a heavily skewed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(count))
    return [
        f"{word_id:03}".translate(str.maketrans("0123456789", "aeioulmnrs"))
        for word_id in word_ids
    ]


def generate_prose(rng: Random, count: int) -> str:
    """Generate sentences with ``count`` words in total."""
    words = generate_words(rng, count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def generate_low_quality_text(rng: Random, count: int) -> str:
    """Generate text that is all caps, menu-like, symbol-heavy or a single repeated word."""
    words = generate_words(rng, count)
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            "### ".join(words),
            f"{words[0]} " * count,
        ]
    )
