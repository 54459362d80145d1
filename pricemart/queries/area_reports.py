"""Reports that compare prices across areas."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators import areas
from pricemart.queries.common import CURRENT_PRICES_CTE, read_current_prices, table


def rollup_area_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up province prices to zone and national level and compare with published averages."""
    provinces = table(spark, folder, "provinces")
    zones = table(spark, folder, "province_zones")
    return areas.rollup_area_prices(
        read_current_prices(spark, folder), provinces, zones
    )


ROLLUP_AREA_PRICES_SQL = f"""
WITH {CURRENT_PRICES_CTE},
members AS (
    SELECT price_date, commodity_id, 1006::BIGINT AS area_id, avg_price FROM provincial
    UNION ALL SELECT price_date, commodity_id, 1006 + zone_no, avg_price
        FROM provincial JOIN province_zones USING (area_id) WHERE zone_no > 0),
means AS (
    SELECT price_date, commodity_id, area_id, count(*) AS province_count,
           (sum(avg_price) // count(*))::INT AS mean_price
    FROM members GROUP BY ALL)
SELECT means.*, avg_price AS published_price, avg_price::BIGINT - mean_price AS difference
FROM means LEFT JOIN latest USING (price_date, commodity_id, area_id)
"""


def latest_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commodity's latest national and zone prices, with their age in days."""
    return areas.latest_price_board(read_current_prices(spark, folder))


LATEST_PRICE_BOARD_SQL = f"""
WITH {CURRENT_PRICES_CTE},
nations AS (
    FROM priced WHERE area_id = 1006
    QUALIFY price_date = max(price_date) OVER (PARTITION BY commodity_id))
SELECT n.commodity_id, n.price_date, n.avg_price AS national_price, n.ceiling_price, n.status_id,
       arg_max(z.avg_price, z.price_date) FILTER (z.area_id = 1007) AS zone1_price,
       arg_max(z.avg_price, z.price_date) FILTER (z.area_id = 1008) AS zone2_price,
       arg_max(z.avg_price, z.price_date) FILTER (z.area_id = 1009) AS zone3_price,
       ((SELECT max(price_date) FROM priced) - n.price_date)::INT AS age_days
FROM nations n JOIN priced z ON z.commodity_id = n.commodity_id AND z.price_date <= n.price_date
GROUP BY 1, 2, 3, 4, 5
"""


def price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price dispersion across provinces for each commodity and day."""
    return areas.price_dispersion(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


PRICE_DISPERSION_SQL = f"""
WITH {CURRENT_PRICES_CTE}
SELECT price_date, commodity_id, count(*) AS province_count, min(avg_price) AS low_price,
       max(avg_price) AS high_price, first(area_id ORDER BY avg_price, area_id) AS cheapest_area_id,
       first(area_id ORDER BY avg_price DESC, area_id) AS dearest_area_id,
       quantile_cont(avg_price, 0.25) AS lower_quartile, median(avg_price) AS median_price,
       quantile_cont(avg_price, 0.75) AS upper_quartile,
       stddev_samp(avg_price) / avg(avg_price) AS variation
FROM provincial GROUP BY ALL
"""


def producer_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly average prices in producing and non-producing provinces."""
    return areas.producer_price_gap(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


PRODUCER_PRICE_GAP_SQL = f"""
WITH {CURRENT_PRICES_CTE}
SELECT commodity_id, date_trunc('week', price_date)::DATE AS week_start,
       count(*) FILTER (is_producer = 'y') AS producer_rows,
       count(*) FILTER (is_producer = 'n') AS consumer_rows,
       avg(avg_price) FILTER (is_producer = 'y') AS producer_price,
       avg(avg_price) FILTER (is_producer = 'n') AS consumer_price,
       consumer_price / producer_price AS price_ratio
FROM provincial WHERE is_producer IN ('y', 'n') GROUP BY 1, 2
"""


def province_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each province's monthly price premium relative to the national price."""
    return areas.province_price_premium(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


PROVINCE_PRICE_PREMIUM_SQL = f"""
WITH {CURRENT_PRICES_CTE}
SELECT p.area_id, date_trunc('month', price_date)::DATE AS month_start, count(*) AS pair_count,
       count(DISTINCT commodity_id) AS commodity_count,
       count(*) FILTER (p.avg_price > n.avg_price) AS dearer_pairs,
       exp(avg(ln(p.avg_price / n.avg_price))) AS price_ratio
FROM provincial p JOIN priced n USING (price_date, commodity_id) WHERE n.area_id = 1006
GROUP BY ALL
"""


def supply_sources_for_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cheapest producing province that could supply each one in intervention status."""
    provinces = table(spark, folder, "provinces")
    zones = table(spark, folder, "province_zones")
    return areas.supply_sources(read_current_prices(spark, folder), provinces, zones)


SUPPLY_SOURCES_FOR_BREACHES_SQL = f"""
WITH {CURRENT_PRICES_CTE}, zoned AS (FROM provincial LEFT JOIN province_zones USING (area_id))
SELECT price_date, commodity_id, n.area_id, n.avg_price, s.area_id AS source_area_id,
       s.avg_price AS source_price, (s.zone_no = n.zone_no) IS TRUE AS same_zone,
       n.avg_price - s.avg_price AS price_gap
FROM (FROM zoned WHERE color = 'red') n
LEFT JOIN (FROM zoned WHERE color = 'green' AND is_producer = 'y') s
    USING (price_date, commodity_id)
QUALIFY row_number() OVER (PARTITION BY price_date, commodity_id, n.area_id
    ORDER BY same_zone DESC, s.avg_price, s.area_id) = 1
"""
