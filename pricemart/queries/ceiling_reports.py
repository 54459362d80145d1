"""Reports on price ceilings and their breaches."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators import ceilings
from pricemart.queries.common import (
    AREAS_CTE,
    CURRENT_PRICES_CTE,
    SERIES_WINDOW,
    read_current_prices,
    table,
)


def ceiling_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices flagged as above the ceiling, by day, area and commodity."""
    provinces = table(spark, folder, "provinces")
    commodities = table(spark, folder, "commodities")
    return ceilings.ceiling_breaches(
        read_current_prices(spark, folder), provinces, commodities
    )


CEILING_BREACHES_SQL = f"""
WITH {CURRENT_PRICES_CTE}, {AREAS_CTE}
SELECT price_date, area_id, commodity_id, area_name, commodity_name, status, avg_price,
       ceiling_price, avg_price::BIGINT - ceiling_price AS excess
FROM latest LEFT JOIN areas USING (area_id)
LEFT JOIN (SELECT DISTINCT * FROM commodities) USING (commodity_id)
WHERE color IN ('yellow', 'red')
"""


def breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return periods of consecutive days on which a price was flagged as above its ceiling."""
    return ceilings.breach_episodes(read_current_prices(spark, folder))


BREACH_EPISODES_SQL = f"""
WITH {CURRENT_PRICES_CTE},
breaches AS (
    SELECT *, price_date - (row_number() OVER series)::INT AS spell
    FROM latest WHERE color IN ('yellow', 'red') WINDOW {SERIES_WINDOW}),
episodes AS (
    SELECT area_id, commodity_id, min(price_date) AS start_date, max(price_date) AS end_date,
           count(*) AS day_count, count(*) FILTER (color = 'red') AS red_days,
           max(avg_price) AS peak_price,
           first(price_date ORDER BY avg_price DESC, price_date) FILTER (avg_price IS NOT NULL)
               AS peak_date
    FROM breaches GROUP BY area_id, commodity_id, spell)
SELECT e.*, n.color IS NOT DISTINCT FROM 'green' AS recovered
FROM episodes e LEFT JOIN latest n
    ON n.area_id = e.area_id AND n.commodity_id = e.commodity_id AND n.price_date = e.end_date + 1
"""


def ceiling_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective date ranges of each ceiling price."""
    return ceilings.ceiling_history(read_current_prices(spark, folder))


CEILING_HISTORY_SQL = f"""
WITH {CURRENT_PRICES_CTE},
marked AS (
    SELECT *, ceiling_price IS DISTINCT FROM lag(ceiling_price) OVER series AS changed
    FROM latest WHERE ceiling_price > 0 WINDOW {SERIES_WINDOW}),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER series AS period FROM marked WINDOW {SERIES_WINDOW}),
periods AS (
    SELECT area_id, commodity_id, period, ceiling_price, min(price_date) AS price_date,
           count(*) AS day_count
    FROM numbered GROUP BY ALL)
SELECT area_id, commodity_id, price_date AS valid_from, lead(price_date) OVER series AS valid_to,
       ceiling_price, lag(ceiling_price) OVER series AS previous_ceiling, day_count
FROM periods WINDOW {SERIES_WINDOW}
"""


def ceiling_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare prices and breaches in the two weeks before and after each ceiling change."""
    return ceilings.ceiling_change_impact(read_current_prices(spark, folder))


CEILING_CHANGE_IMPACT_SQL = f"""
WITH {CURRENT_PRICES_CTE},
kept AS (SELECT *, avg_price > ceiling_price AS breach FROM priced WHERE ceiling_price > 0),
changes AS (
    SELECT area_id, commodity_id, price_date AS change_date,
           lag(ceiling_price) OVER series AS old_ceiling, ceiling_price AS new_ceiling
    FROM kept WINDOW {SERIES_WINDOW} QUALIFY old_ceiling <> new_ceiling),
nearby AS (
    SELECT *, price_date < change_date AS earlier
    FROM changes JOIN kept USING (area_id, commodity_id)
    WHERE price_date - change_date BETWEEN -14 AND 13)
SELECT area_id, commodity_id, change_date, old_ceiling, new_ceiling,
       count(*) FILTER (earlier) AS days_before, count(*) FILTER (NOT earlier) AS days_after,
       avg(avg_price) FILTER (earlier) AS mean_before,
       avg(avg_price) FILTER (NOT earlier) AS mean_after,
       count(*) FILTER (earlier AND breach) AS breaches_before,
       count(*) FILTER (NOT earlier AND breach) AS breaches_after
FROM nearby GROUP BY ALL
"""


def top_disparity_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five provinces furthest above the ceiling, per commodity and day."""
    provinces = table(spark, folder, "provinces")
    return ceilings.top_disparity_provinces(
        read_current_prices(spark, folder), provinces
    )


TOP_DISPARITY_PROVINCES_SQL = f"""
WITH {CURRENT_PRICES_CTE}
SELECT price_date, commodity_id,
       (row_number() OVER (PARTITION BY price_date, commodity_id
           ORDER BY avg_price / ceiling_price DESC, area_id))::INT AS rank_no,
       area_id, avg_price, ceiling_price, avg_price / ceiling_price AS price_ratio
FROM provincial WHERE ceiling_price > 0 AND avg_price > ceiling_price QUALIFY rank_no <= 5
"""


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count day-over-day province status transitions for each commodity."""
    return ceilings.status_transitions(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


STATUS_TRANSITIONS_SQL = f"""
WITH {CURRENT_PRICES_CTE}
SELECT commodity_id, y.status_id AS from_status_id, t.status_id AS to_status_id,
       count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY commodity_id, y.status_id) AS share
FROM latest t JOIN latest y USING (area_id, commodity_id) SEMI JOIN provinces USING (area_id)
WHERE y.price_date = t.price_date - 1
GROUP BY commodity_id, y.status_id, t.status_id
"""


def status_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count statuses by month, sector and province, with all subtotals."""
    provinces = table(spark, folder, "provinces")
    commodities = table(spark, folder, "commodities")
    return ceilings.status_cube(
        read_current_prices(spark, folder), provinces, commodities
    )


STATUS_CUBE_SQL = f"""
WITH {CURRENT_PRICES_CTE},
rated AS (
    SELECT *, date_trunc('month', price_date)::DATE AS month_start
    FROM latest SEMI JOIN provinces USING (area_id)
    LEFT JOIN (SELECT DISTINCT * FROM commodities) USING (commodity_id))
SELECT grouping(month_start, sector_name, area_id)::INT AS rolled_up, month_start, sector_name,
       area_id, count(*) AS fact_rows, count(*) FILTER (status_id = 1) AS safe_rows,
       count(*) FILTER (status_id = 2) AS alert_rows,
       count(*) FILTER (status_id = 3) AS intervene_rows,
       count(*) FILTER (status_id = 0) AS unknown_rows,
       count(DISTINCT commodity_id) AS commodity_count
FROM rated GROUP BY CUBE (month_start, sector_name, area_id) HAVING fact_rows > 0
"""
