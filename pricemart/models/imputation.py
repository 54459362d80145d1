"""Imputation of missing province prices.

Median polish decomposes each log price into a commodity-day level and a province offset; medians
make both robust to data entry errors. A missing log price is imputed as that day's level plus the
province's offset, interpolated between its nearest observations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.models.features import SPIKE_THRESHOLD
from pricemart.operators.current import (
    COMMODITY_DAY_KEY,
    PRICE_KEY,
    SERIES_KEY,
    series_window,
)
from pricemart.spreading import spread
from pricemart.workspace import materialize


def impute_prices(prices: DataFrame) -> DataFrame:
    """Impute each series' missing prices on days when other provinces reported the commodity.

    ``prices`` must be positive province prices, one per key. ``day_median`` is a naive baseline.
    """
    decomposed = materialize(_median_polish(prices), "polished-prices")
    daily_levels = decomposed.select(
        "commodity_id", "day_no", "price_date", "day_median", "level"
    ).distinct()
    return (
        _generate_missing_days(decomposed)
        .join(daily_levels, ["commodity_id", "day_no"])
        .select(
            "commodity_id",
            "price_date",
            "area_id",
            "day_median",
            F.exp(F.col("level") + F.col("offset")).alias("estimated_price"),
        )
    )


def backtest_imputation(prices: DataFrame, holdout_interval: int = 10) -> DataFrame:
    """Run :func:`impute_prices` with some prices held out, and join them as ``hidden_price``."""
    is_held_out = (
        F.dayofmonth("price_date") + F.col("area_id") % holdout_interval
    ) % holdout_interval == 0
    holdout = prices.filter(is_held_out).select(
        *PRICE_KEY, F.col("avg_price").alias("hidden_price")
    )
    joined = impute_prices(prices.filter(~is_held_out)).join(holdout, PRICE_KEY, "left")
    return joined.select(
        "commodity_id",
        "price_date",
        "area_id",
        "hidden_price",
        "day_median",
        "estimated_price",
    )


def _median_polish(prices: DataFrame) -> DataFrame:
    # All windows reuse a single shuffle by commodity.
    date_window = Window.partitionBy("commodity_id").orderBy("price_date")
    by_day = Window.partitionBy(*reversed(COMMODITY_DAY_KEY))
    by_series = Window.partitionBy(*SERIES_KEY)
    log_price = F.ln("avg_price")
    median_offset = F.col("usual_offset")
    offset = log_price - F.col("level")
    return (
        spread(prices, ["commodity_id"])
        .withColumn("day_no", F.dense_rank().over(date_window))
        .withColumn(
            "last_day_no", F.max("day_no").over(Window.partitionBy("commodity_id"))
        )
        .withColumn("day_median", F.median("avg_price").over(by_day))
        .withColumn(
            "usual_offset", F.median(log_price - F.ln("day_median")).over(by_series)
        )
        .withColumn("level", F.median(log_price - median_offset).over(by_day))
        .withColumn(
            "offset",
            F.when(
                F.abs(offset - median_offset) > SPIKE_THRESHOLD, median_offset
            ).otherwise(offset),
        )
        .select(*PRICE_KEY, "day_no", "last_day_no", "day_median", "level", "offset")
    )


def _generate_missing_days(decomposed: DataFrame) -> DataFrame:
    """Generate a row with an interpolated offset for each missing day in a series.

    Each observation fills the gap after it; the first in a series also fills the gap before it.
    """
    window = series_window()
    day_no = F.col("day_no")
    offset = F.col("offset")
    next_day_no = F.lead(day_no).over(window)
    slope = (F.lead(offset).over(window) - offset) / (next_day_no - day_no)
    intervals = spread(decomposed, SERIES_KEY).withColumns(
        {
            "first": F.when(F.lag(day_no).over(window).isNull(), 1).otherwise(day_no),
            "last": F.coalesce(next_day_no - 1, "last_day_no"),
            "slope": F.coalesce(slope, F.lit(0.0)),
        }
    )
    days_elapsed = F.greatest(F.col("missing") - day_no, F.lit(0))
    return (
        intervals.filter(F.col("first") < F.col("last"))
        .withColumn("missing", F.explode(F.sequence("first", "last")))
        .filter(F.col("missing") != day_no)
        .select(
            *SERIES_KEY,
            F.col("missing").alias("day_no"),
            (offset + F.col("slope") * days_elapsed).alias("offset"),
        )
    )
