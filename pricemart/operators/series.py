"""Time series reports on prices. ``current`` is the output of ``current_prices``."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.dates import month_start
from pricemart.operators.areas import province_prices
from pricemart.operators.current import (
    SERIES_KEY,
    days_since_previous,
    series_range_window,
    series_window,
    filter_positive_prices,
)
from pricemart.operators.star import dim_commodity
from pricemart.spreading import spread

# A price that more than doubles or halves day over day is treated as a data entry error.
MAX_DAILY_FACTOR = 2


def compute_price_changes(current: DataFrame) -> DataFrame:
    """Compute percent changes from the previous observation and exactly 7 and 30 days earlier."""
    date_window = series_range_window()
    price = F.col("avg_price")

    def pct_change_from(base_price: Column) -> Column:
        return 100.0 * (price - base_price) / base_price

    def price_days_ago(days: int) -> Column:
        return F.max(price).over(date_window.rangeBetween(-days, -days))

    previous_price = F.lag(price).over(date_window)
    return filter_positive_prices(current).select(
        *SERIES_KEY,
        "price_date",
        price,
        F.lag("price_date").over(date_window).alias("previous_date"),
        previous_price.alias("previous_price"),
        pct_change_from(previous_price).alias("change_pct"),
        pct_change_from(price_days_ago(7)).alias("change_7d_pct"),
        pct_change_from(price_days_ago(30)).alias("change_30d_pct"),
    )


def compute_moving_price_stats(current: DataFrame) -> DataFrame:
    """Compute the rolling 7-day mean and 30-day mean, range and volatility, in calendar days."""
    window_7d = series_range_window().rangeBetween(-6, 0)
    window_30d = series_range_window().rangeBetween(-29, 0)
    return filter_positive_prices(current).select(
        *SERIES_KEY,
        "price_date",
        F.avg("avg_price").over(window_7d).alias("mean_7d"),
        F.avg("avg_price").over(window_30d).alias("mean_30d"),
        F.count("*").over(window_30d).alias("count_30d"),
        F.min("avg_price").over(window_30d).alias("low_30d"),
        F.max("avg_price").over(window_30d).alias("high_30d"),
        F.stddev_samp("avg_price").over(window_30d).alias("stddev_30d"),
    )


def fill_price_gaps(current: DataFrame) -> DataFrame:
    """Resample each series to daily rows with forward-filled and linearly interpolated prices."""
    window = series_window()
    price = F.col("avg_price")
    days_to_next = F.datediff(F.lead("price_date").over(window), "price_date")
    intervals = filter_positive_prices(current).withColumns(
        {
            "days": F.coalesce(days_to_next, F.lit(1)),
            "rise": F.coalesce(F.lead(price).over(window), price).cast("double")
            - price,
        }
    )
    days = intervals.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    return days.select(
        *SERIES_KEY,
        F.date_add("price_date", "age_days").alias("price_date"),
        price.alias("carried_price"),
        "age_days",
        (price + F.col("rise") * F.col("age_days") / F.col("days")).alias(
            "interpolated_price"
        ),
    )


def smooth_prices(current: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Smooth each series exponentially and compare each price with the previous smoothed value.

    The recurrence ``s = alpha * price + decay * s`` becomes a running sum once each price is
    divided by ``decay`` to the power of its position. Positions restart in blocks short enough to
    keep the scaled values finite. Each block carries over the sum of the previous one; anything
    older has by then decayed by a factor of 1e-150, far below double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(-150 / math.log10(decay))
    window = series_window()
    price = F.col("avg_price")
    row_index = F.col("row_index")
    block_window = Window.partitionBy("commodity_id", "area_id", "lap").orderBy(
        "price_date"
    )
    position = row_index % block_size
    scaled = F.when(row_index == 0, price).otherwise(alpha * price) / F.pow(
        decay, position
    )
    running_sum = F.sum(scaled).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    block_total = F.when(position == block_size - 1, F.col("within_lap"))
    carryover = F.last(block_total, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed = F.col("within_lap") + F.coalesce(
        carryover * F.pow(decay, position + 1), F.lit(0.0)
    )
    return (
        spread(filter_positive_prices(current), SERIES_KEY)
        .withColumn("row_index", F.row_number().over(window) - 1)
        .withColumn("lap", row_index - position)
        .withColumn("within_lap", running_sum * F.pow(decay, position))
        .select(*SERIES_KEY, "price_date", price, smoothed.alias("smoothed_price"))
        .withColumn("surprise_ratio", price / F.lag("smoothed_price").over(window))
    )


def with_daily_log_return(prices: DataFrame) -> DataFrame:
    """Add ``move``, the log return of a positive price relative to the previous calendar day.

    It is null after a missing day and for jumps beyond ``MAX_DAILY_FACTOR``.
    """
    ratio = F.col("avg_price") / F.lag("avg_price").over(series_window())
    is_plausible = ratio.between(1 / MAX_DAILY_FACTOR, MAX_DAILY_FACTOR)
    return prices.withColumn(
        "move", F.when((days_since_previous() == 1) & is_plausible, F.ln(ratio))
    )


def compute_sector_price_index(
    current: DataFrame, provinces: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Compute a chained daily price index per sector, with base 100.

    Only series priced on two consecutive days contribute, so the index doesn't jump when an
    expensive commodity or province starts or stops reporting.
    """
    sectors = dim_commodity(commodities).dropna(subset="sector_name")
    daily_returns = (
        with_daily_log_return(province_prices(current, provinces))
        .dropna(subset="move")
        .join(sectors, "commodity_id")
        .groupBy("sector_name", "price_date")
        .agg(F.count("*").alias("link_count"), F.avg("move").alias("move"))
    )
    cumulative_window = Window.partitionBy("sector_name").orderBy("price_date")
    return daily_returns.select(
        "sector_name",
        "price_date",
        "link_count",
        F.exp("move").alias("day_ratio"),
        (100 * F.exp(F.sum("move").over(cumulative_window))).alias("index_value"),
    )


def compute_weekday_price_profile(
    current: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Compute the median ratio of price to its centred 7-day mean, per commodity and weekday."""
    window_7d = series_range_window().rangeBetween(-3, 3)
    ratio = F.col("avg_price") / F.avg("avg_price").over(window_7d)
    return (
        province_prices(current, provinces)
        .withColumn("ratio", F.when(F.count("*").over(window_7d) == 7, ratio))
        .dropna(subset="ratio")
        .groupBy("commodity_id", F.dayofweek("price_date").alias("day_of_week"))
        .agg(F.count("*").alias("row_count"), F.median("ratio").alias("price_factor"))
    )


def aggregate_monthly_prices(current: DataFrame) -> DataFrame:
    """Compute the open, close, low, high and mean price per series and month."""
    monthly_groups = filter_positive_prices(current).groupBy(
        *SERIES_KEY, month_start("price_date").alias("month_start")
    )
    return monthly_groups.agg(
        F.count("*").alias("day_count"),
        F.min_by("avg_price", "price_date").alias("open_price"),
        F.max_by("avg_price", "price_date").alias("close_price"),
        F.min("avg_price").alias("low_price"),
        F.max("avg_price").alias("high_price"),
        F.avg("avg_price").alias("mean_price"),
    )


def with_growth_ratios(monthly_prices: DataFrame) -> DataFrame:
    """Add the month-over-month and year-over-year ratios of the monthly mean price."""
    month_no = F.year("month_start") * 12 + F.month("month_start")
    month_window = Window.partitionBy(*SERIES_KEY).orderBy(month_no)

    def growth_ratio(months: int) -> Column:
        return F.col("mean_price") / F.max("mean_price").over(
            month_window.rangeBetween(-months, -months)
        )

    return monthly_prices.withColumns(
        {"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)}
    )
