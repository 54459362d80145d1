"""Parse retail price ceilings and compare prices against them."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally with dots as thousands separators.
CEILING_PATTERN = r"\A(?:[0-9]++|[0-9]{1,3}(?:[.][0-9]{3})++)\z"


def legacy_ceiling_price(text: Column) -> Column:
    """Parse a ceiling by stripping all dots, even decimal points: ``21.4`` becomes 214."""
    return F.replace(text, F.lit("."), F.lit("")).try_cast("int")


def ceiling_price(text: Column) -> Column:
    """Parse ``21.400`` or ``21400`` as 21400. Return null for ambiguous or malformed values."""
    return F.when(text.rlike(CEILING_PATTERN), legacy_ceiling_price(text))


def disparity_pct(price: Column, ceiling: Column) -> Column:
    """Return the percentage above the ceiling, rounded half away from zero to two decimals.

    Rounding uses integer arithmetic because floating-point error would round some ties incorrectly.
    """
    divisor = ceiling.cast("bigint")
    diff = price - divisor
    basis_points = F.call_function("div", F.abs(diff) * 20000 + divisor, divisor * 2)
    return F.when(
        ceiling > 0, F.when(diff < 0, -basis_points).otherwise(basis_points) / 100
    )


def exceeds_ceiling(price: Column, ceiling: Column, threshold_pct: float) -> Column:
    """Check if the price is over ``threshold_pct`` percent above the ceiling, using exact math."""
    max_ratio = 1 + Fraction(threshold_pct).limit_denominator(10**6) / 100
    return (
        price.cast("bigint") * max_ratio.denominator
        > ceiling.cast("bigint") * max_ratio.numerator
    )
