"""Change point detection for persistent shifts in the level or volatility of a price series.

Each day is tested using four blocks of observations: two before it and two from that day onward.
A shift is persistent if both later blocks lie above or below both earlier ones, which excludes
spikes and brief excursions. Among neighbouring candidates, the sharpest change is reported.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.models.features import despike, median_of_three, trailing_mean
from pricemart.operators.current import (
    SERIES_KEY,
    series_window,
    filter_positive_prices,
)

# Added to every volatility so that the first small change in a flat series isn't flagged as a shift.
VOLATILITY_FLOOR = 0.001


def detect_regime_shifts(
    current: DataFrame,
    block_rows: int = 14,
    min_level_pct: float = 5,
    min_level_deviations: float = 4,
    min_volatility_factor: float = 2.5,
) -> DataFrame:
    """Return one row per series, ``shift_date`` and ``shift_kind`` (level or volatility).

    A level must shift by ``min_level_pct`` percent and by ``min_level_deviations`` within-block
    standard deviations, which excludes steady trends. Volatility, the typical absolute daily
    return, must change by ``min_volatility_factor``. ``strength`` is the ratio of the shift to its
    threshold. A shift is detected only once two blocks of ``block_rows`` observations have
    followed it.
    """
    block_stats = _with_block_stats(filter_positive_prices(current), block_rows)
    variances = [
        F.col(f"square_{block}") - F.col(f"level_{block}") ** 2 for block in range(4)
    ]
    pooled_stddev = F.sqrt(F.abs(sum(variances) / 4))
    level_threshold = F.greatest(
        min_level_deviations * pooled_stddev, F.lit(math.log1p(min_level_pct / 100))
    )
    levels = [F.col(f"level_{block}") for block in range(4)]
    volatilities = [
        F.ln(F.col(f"volatility_{block}") + VOLATILITY_FLOOR) for block in range(4)
    ]
    tests = F.array(
        _shift_test("level", levels, level_threshold),
        _shift_test("volatility", volatilities, F.lit(math.log(min_volatility_factor))),
    )
    candidates = block_stats.select("*", F.inline(tests)).filter(F.col("strength") >= 1)
    return _keep_local_maxima(candidates, block_rows).select(
        *SERIES_KEY,
        F.col("price_date").alias("shift_date"),
        "shift_kind",
        "direction",
        F.exp("level_1").alias("price_before"),
        F.exp("level_2").alias("price_after"),
        F.col("volatility_1").alias("volatility_before"),
        F.col("volatility_2").alias("volatility_after"),
        "strength",
    )


def _keep_local_maxima(candidates: DataFrame, radius: int) -> DataFrame:
    window = (
        Window.partitionBy(*SERIES_KEY, "shift_kind")
        .orderBy("row_no")
        .rangeBetween(-radius, radius)
    )
    peak_row_no = F.max_by("row_no", F.struct("sharpness", -F.col("row_no"))).over(
        window
    )
    return candidates.withColumn("best", peak_row_no).filter(
        F.col("row_no") == F.col("best")
    )


def _with_block_stats(prices: DataFrame, block_rows: int) -> DataFrame:
    """Add ``level_n``, ``square_n`` and ``volatility_n`` for blocks 0 to 3.

    Block 2 starts at the current row. Absolute returns are smoothed with a rolling median so that
    an isolated jump doesn't count as volatility.
    """
    window = series_window()
    log_price = F.col("log_price")
    measures = {"level": log_price, "square": log_price**2, "volatility": F.col("move")}
    rolling_stats = (
        prices.withColumn("log_price", despike(F.ln("avg_price"), (-1, 1)))
        .withColumn("row_no", F.row_number().over(window))
        .withColumn("move", F.abs(log_price - F.lag(log_price).over(window)))
        .withColumn("move", median_of_three(F.col("move"), (-1, 1)))
        .withColumns(
            {name: trailing_mean(value, block_rows) for name, value in measures.items()}
        )
    )
    block_columns = {
        f"{measure}_{block}": F.lead(measure, (block - 1) * block_rows - 1).over(window)
        for measure in measures
        for block in range(4)
    }
    has_all_blocks = (F.col("row_no") > 2 * block_rows) & F.col("level_3").isNotNull()
    return rolling_stats.withColumns(block_columns).filter(has_all_blocks)


def _shift_test(kind: str, blocks: list[Column], threshold: Column) -> Column:
    before, after = blocks[:2], blocks[2:]
    rise = F.least(*after) - F.greatest(*before)
    fall = F.least(*before) - F.greatest(*after)
    return F.struct(
        F.lit(kind).alias("shift_kind"),
        F.when(rise > 0, "up").otherwise("down").alias("direction"),
        (F.greatest(rise, fall) / threshold).alias("strength"),
        F.abs(after[0] - before[-1]).alias("sharpness"),
    )
