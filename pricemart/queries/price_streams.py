"""Queries that run each streaming price job over all available input."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.queries.common import (
    CEILING_EXPR,
    CURRENT_PRICES_CTE,
    OBSERVATIONS_CTE,
    STATUS_ID_EXPR,
    create_warehouse,
)
from pricemart.sources.inputs import InputReader
from pricemart.streaming.prices import FeedLoader, QuoteBreachJob, StatusAlertJob
from pricemart.workspace import make_unique_path


def stream_feed_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert prices from a stream of feed responses into the fact table."""
    job = FeedLoader(create_warehouse(spark))
    return job.run(InputReader(spark, folder).stream("price_payloads"))


STREAM_FEED_TO_WAREHOUSE_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT price_date, area_id, commodity_id, payload_id, avg_price, {CEILING_EXPR} AS ceiling_price,
       {STATUS_ID_EXPR} AS status_id
FROM aligned
WHERE price_level_id = 3
  AND price_date IS NOT NULL AND area_id IS NOT NULL AND commodity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY price_date, area_id, commodity_id
    ORDER BY fetched_at DESC, payload_id DESC,
        list_position(['province', 'zone', 'nation'], area_level), item_no) = 1
"""


def stream_status_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever newly staged prices change the status of a series."""
    job = StatusAlertJob(spark, make_unique_path(spark, "alerts"))
    return job.run(InputReader(spark, folder).stream("staged_prices"))


STREAM_STATUS_ALERTS_SQL = f"""
WITH {CURRENT_PRICES_CTE},
ratings AS (
    FROM keyed WHERE status_id > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, area_id, commodity_id ORDER BY line_no) = 1),
timely AS (
    FROM ratings
    QUALIFY price_date = max(price_date) OVER (PARTITION BY area_id, commodity_id ORDER BY run_id))
SELECT area_id, commodity_id, run_id, price_date, avg_price,
       lag(status, 1, 'Aman') OVER (PARTITION BY area_id, commodity_id ORDER BY run_id)
           AS old_status,
       status AS new_status
FROM timely QUALIFY old_status <> new_status
"""


def stream_quote_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Join the quote and ceiling streams and return quotes that exceed the ceiling."""
    reader = InputReader(spark, folder)
    job = QuoteBreachJob(spark, make_unique_path(spark, "breaches"))
    return job.run(reader.stream("market_quotes"), reader.stream("staged_prices"))


STREAM_QUOTE_BREACHES_SQL = f"""
WITH {CURRENT_PRICES_CTE},
ceilings AS (
    FROM keyed WHERE ceiling_price > 0 QUALIFY row_number() OVER (
        PARTITION BY price_date, area_id, commodity_id ORDER BY run_id, line_no) = 1)
SELECT DISTINCT quote_id, price_date, area_id, commodity_id, market_id, price, ceiling_price,
       if(price <= ceiling_price * 1.05, 'Waspada', 'Intervensi') AS status
FROM market_quotes JOIN ceilings USING (price_date, area_id, commodity_id)
WHERE price > ceiling_price
"""
