"""Reports on individual market quotes."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators import clipping, quotes
from pricemart.queries.common import CURRENT_PRICES_CTE, read_current_prices, table

QUOTES_CTE = "quotes AS (SELECT DISTINCT * FROM market_quotes WHERE price > 0 AND price_date NOTNULL)"


def geometric_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the geometric mean of quotes per province, commodity and day."""
    return quotes.geometric_mean_price(table(spark, folder, "market_quotes"))


GEOMETRIC_MEAN_PRICE_SQL = f"""
WITH {QUOTES_CTE}
SELECT price_date, area_id, commodity_id, count(*) AS quote_count,
       count(DISTINCT market_id) AS market_count, min(price) AS low_price, max(price) AS high_price,
       exp(avg(ln(price))) AS geometric_mean
FROM quotes WHERE area_id IS NOT NULL AND commodity_id IS NOT NULL GROUP BY ALL
"""


def reconcile_quotes_with_published(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile published province prices with same-day market quotes."""
    quotes_df = table(spark, folder, "market_quotes")
    provinces_df = table(spark, folder, "provinces")
    return quotes.reconcile_with_published(
        quotes_df, read_current_prices(spark, folder), provinces_df
    )


RECONCILE_QUOTES_WITH_PUBLISHED_SQL = f"""
WITH {CURRENT_PRICES_CTE},
quoted AS (FROM ({GEOMETRIC_MEAN_PRICE_SQL}) SEMI JOIN provinces USING (area_id))
SELECT area_id, commodity_id, count(avg_price / geometric_mean) AS days_both,
       count(*) FILTER (avg_price IS NULL) AS days_quotes_only,
       count(*) FILTER (quote_count IS NULL) AS days_published_only,
       count(*) FILTER (avg_price < low_price OR avg_price > high_price) AS days_outside,
       avg(avg_price / geometric_mean) AS mean_ratio
FROM provincial FULL JOIN quoted USING (price_date, area_id, commodity_id) GROUP BY ALL
"""


def market_ceiling_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Count quotes above the ceiling in effect on the quote date, per market and month."""
    quotes_df = table(spark, folder, "market_quotes")
    return quotes.market_ceiling_compliance(
        quotes_df, read_current_prices(spark, folder)
    )


MARKET_CEILING_COMPLIANCE_SQL = f"""
WITH {CURRENT_PRICES_CTE}, {QUOTES_CTE}
SELECT market_id, date_trunc('month', price_date)::DATE AS month_start, count(*) AS quote_count,
       count(ceiling_price) AS judged_quotes,
       count(*) FILTER (price > ceiling_price) AS over_ceiling,
       count(*) FILTER (price > ceiling_price * 1.05) AS over_threshold
FROM quotes ASOF LEFT JOIN (FROM latest WHERE ceiling_price > 0)
    USING (area_id, commodity_id, price_date)
WHERE market_id IS NOT NULL GROUP BY ALL
"""


def approx_quote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price quantiles for each commodity, per month and overall."""
    return quotes.quote_quantiles(table(spark, folder, "market_quotes"))


def approx_reporting_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of markets quoting each commodity in the trailing 30 days."""
    return quotes.estimate_reporting_markets(table(spark, folder, "market_quotes"))


def sample_quotes_for_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible random sample of 20 quotes per province and month."""
    return quotes.sample_for_inspection(table(spark, folder, "market_quotes"))


def clipped_quote_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly mean market prices after iteratively removing outliers until none remain."""
    return clipping.clipped_quote_means(table(spark, folder, "market_quotes"))
