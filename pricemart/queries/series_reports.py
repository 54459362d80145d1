"""Reports on price time series."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators import series
from pricemart.queries.common import (
    CURRENT_PRICES_CTE,
    LOG_RETURNS_CTE,
    SERIES_WINDOW,
    read_current_prices,
    table,
)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentage changes from the previous observation and from 7 and 30 days earlier."""
    return series.compute_price_changes(read_current_prices(spark, folder))


PRICE_CHANGES_SQL = f"""
WITH {CURRENT_PRICES_CTE},
lagged AS (
    SELECT area_id, commodity_id, price_date, avg_price,
           lag(price_date) OVER series AS previous_date,
           lag(avg_price) OVER series AS previous_price
    FROM priced WINDOW {SERIES_WINDOW})
SELECT t.*, 100 * (t.avg_price / previous_price - 1) AS change_pct,
       100 * (t.avg_price / w.avg_price - 1) AS change_7d_pct,
       100 * (t.avg_price / m.avg_price - 1) AS change_30d_pct
FROM lagged t
LEFT JOIN priced w ON w.area_id = t.area_id AND w.commodity_id = t.commodity_id
    AND w.price_date = t.price_date - 7
LEFT JOIN priced m ON m.area_id = t.area_id AND m.commodity_id = t.commodity_id
    AND m.price_date = t.price_date - 30
"""


def moving_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages, ranges and volatility for each series."""
    return series.compute_moving_price_stats(read_current_prices(spark, folder))


MOVING_PRICE_STATS_SQL = f"""
WITH {CURRENT_PRICES_CTE}
SELECT area_id, commodity_id, price_date, avg(avg_price) OVER days_7 AS mean_7d,
       avg(avg_price) OVER days_30 AS mean_30d, count(*) OVER days_30 AS count_30d,
       min(avg_price) OVER days_30 AS low_30d, max(avg_price) OVER days_30 AS high_30d,
       stddev_samp(avg_price) OVER days_30 AS stddev_30d
FROM priced
WINDOW {SERIES_WINDOW}, days_7 AS (series RANGE INTERVAL 6 DAY PRECEDING),
       days_30 AS (series RANGE INTERVAL 29 DAY PRECEDING)
"""


def fill_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing days in each series with forward-filled and linearly interpolated prices."""
    return series.fill_price_gaps(read_current_prices(spark, folder))


FILL_PRICE_GAPS_SQL = f"""
WITH {CURRENT_PRICES_CTE},
days AS (
    SELECT area_id, commodity_id,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE
               AS price_date
    FROM priced GROUP BY area_id, commodity_id)
SELECT d.*, b.avg_price AS carried_price, (d.price_date - b.price_date)::INT AS age_days,
       b.avg_price + (a.avg_price - b.avg_price) / greatest(a.price_date - b.price_date, 1)
           * age_days AS interpolated_price
FROM days d
ASOF JOIN priced b
    ON b.area_id = d.area_id AND b.commodity_id = d.commodity_id AND d.price_date >= b.price_date
ASOF JOIN priced a
    ON a.area_id = d.area_id AND a.commodity_id = d.commodity_id AND d.price_date <= a.price_date
"""


def smooth_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply exponential smoothing and compare each price to the previous smoothed value."""
    return series.smooth_prices(read_current_prices(spark, folder))


SMOOTH_PRICES_SQL = f"""
WITH {CURRENT_PRICES_CTE},
histories AS (
    SELECT *, list(avg_price::DOUBLE) OVER series AS history FROM priced WINDOW {SERIES_WINDOW}),
smoothed AS (
    SELECT area_id, commodity_id, price_date, avg_price,
           list_reduce(history, lambda level, price: 0.3 * price + 0.7 * level) AS smoothed_price
    FROM histories)
SELECT *, avg_price / lag(smoothed_price) OVER series AS surprise_ratio
FROM smoothed WINDOW {SERIES_WINDOW}
"""


def weekday_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute detrended day-of-week seasonality factors for each commodity."""
    return series.compute_weekday_price_profile(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


WEEKDAY_PRICE_PROFILE_SQL = f"""
WITH {CURRENT_PRICES_CTE},
ratios AS (
    SELECT commodity_id, price_date, avg_price / avg(avg_price) OVER around AS ratio
    FROM provincial
    WINDOW {SERIES_WINDOW},
           around AS (series RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING)
    QUALIFY count(*) OVER around = 7)
SELECT commodity_id, (dayofweek(price_date) + 1)::INT AS day_of_week, count(*) AS row_count,
       median(ratio) AS price_factor
FROM ratios GROUP BY ALL
"""


def sector_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained daily price index per sector."""
    provinces_df = table(spark, folder, "provinces")
    commodities_df = table(spark, folder, "commodities")
    return series.compute_sector_price_index(
        read_current_prices(spark, folder), provinces_df, commodities_df
    )


SECTOR_PRICE_INDEX_SQL = f"""
WITH {LOG_RETURNS_CTE},
days AS (
    SELECT sector_name, price_date, count(*) AS link_count, exp(avg(move)) AS day_ratio
    FROM moves JOIN (SELECT DISTINCT * FROM commodities) USING (commodity_id)
    WHERE sector_name IS NOT NULL GROUP BY ALL)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY sector_name ORDER BY price_date)
    AS index_value
FROM days
"""
