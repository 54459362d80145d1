"""Feature expressions over price series, shared by several models."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from pricemart.operators.current import series_window
from pricemart.operators.series import MAX_DAILY_FACTOR

# A log price difference above this threshold is treated as a data entry error.
SPIKE_THRESHOLD = math.log(MAX_DAILY_FACTOR)


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def median_of_three(value: Column, offsets: tuple[int, int]) -> Column:
    """Return the median of the current value and the values at two row offsets.

    Use negative offsets to avoid look-ahead.
    """
    a, b = (
        F.coalesce(F.lead(value, offset).over(series_window()), value)
        for offset in offsets
    )
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), value))


def despike(log_price: Column, offsets: tuple[int, int]) -> Column:
    """Replace outlier log prices with their :func:`median_of_three`."""
    median = median_of_three(log_price, offsets)
    return F.when(F.abs(log_price - median) > SPIKE_THRESHOLD, median).otherwise(
        log_price
    )


def trailing_mean(value: Column, window_size: int) -> Column:
    """Average the non-null values in the last ``window_size`` rows, including the current row.

    Spark recomputes a sliding frame for every row. Subtracting two expanding frames makes the
    cost independent of the window size.
    """
    cumulative_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    lagged_window = series_window().rowsBetween(Window.unboundedPreceding, -window_size)
    total = F.sum(value).over(cumulative_window) - F.coalesce(
        F.sum(value).over(lagged_window), F.lit(0)
    )
    return F.try_divide(
        total,
        F.count(value).over(cumulative_window) - F.count(value).over(lagged_window),
    )
