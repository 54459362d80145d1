"""Data quality checks and repairs for staged prices."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators import areas, audits, repairs, revisions
from pricemart.plans import screening
from pricemart.queries.common import (
    AREAS_CTE,
    CLEANED_CTE,
    CURRENT_PRICES_CTE,
    read_current_prices,
    read_staged_extracts,
    table,
)
from pricemart.workspace import make_unique_path


def price_disparity(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each price's disparity from its ceiling and compare it to the published value."""
    return audits.check_disparity(table(spark, folder, "staged_prices"))


PRICE_DISPARITY_SQL = f"""
WITH {CLEANED_CTE}
SELECT DISTINCT run_id, line_no, avg_price, ceiling_price,
       round(10000 * (avg_price::BIGINT - ceiling_price) / nullif(ceiling_price, 0)) / 100
           AS computed_pct,
       disparity_pct AS published_pct, abs(computed_pct - disparity_pct) < 0.015 AS agrees
FROM cleaned
"""


def classify_price(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each price's status from the legend's rule and compare it to the published colour."""
    return audits.check_ratings(table(spark, folder, "staged_prices"))


CLASSIFY_PRICE_SQL = f"""
WITH {CLEANED_CTE}
SELECT DISTINCT run_id, line_no, avg_price, ceiling_price,
       CASE WHEN avg_price IS NULL OR coalesce(ceiling_price, 0) = 0 THEN 'tidak diketahui'
            WHEN avg_price <= ceiling_price THEN 'Aman'
            WHEN avg_price <= ceiling_price * 1.05 THEN 'Waspada'
            ELSE 'Intervensi' END AS computed_status,
       status AS published_status, computed_status = status AS agrees
FROM cleaned
"""


def audit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report the null and duplicate keys that a plain append would write."""
    extracts = read_staged_extracts(spark, folder)
    return audits.audit_keys(extracts.prices, extracts.provinces, extracts.commodities)


AUDIT_KEYS_SQL = f"""
WITH {AREAS_CTE},
counted AS (
    SELECT 'fact_daily_price' AS table_name, price_date, area_id, commodity_id,
           price_date IS NULL OR area_id IS NULL OR commodity_id IS NULL AS has_null,
           count(*) AS row_count, count(DISTINCT run_id) AS run_count,
           count(DISTINCT (run_id, line_no)) > count(DISTINCT run_id) AS clash_in_run
    FROM staged_prices GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'dim_area' AS table_name, area_id, area_id IS NULL AS has_null, count(*) AS row_count
    FROM (FROM provinces UNION ALL BY NAME FROM aggregates) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'dim_commodity' AS table_name, commodity_id, commodity_id IS NULL AS has_null,
           count(*) AS row_count
    FROM commodities GROUP BY ALL)
SELECT table_name, price_date, area_id, commodity_id,
       if(has_null, 'null_key', 'duplicate') AS problem, row_count, run_count, clash_in_run
FROM counted WHERE has_null OR row_count > 1
"""


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity by reporting staged values with no matching dimension row."""
    extracts = read_staged_extracts(spark, folder)
    return audits.audit_references(
        extracts.prices, extracts.provinces, extracts.commodities
    )


AUDIT_REFERENCES_SQL = f"""
WITH {CLEANED_CTE}, {AREAS_CTE},
offences(dimension, missing_value, run_id) AS (
    SELECT 'date', NULL::TEXT, run_id FROM cleaned WHERE price_date IS NULL
    UNION ALL SELECT 'area', area_id::TEXT, run_id FROM cleaned ANTI JOIN areas USING (area_id)
    UNION ALL SELECT 'commodity', commodity_id::TEXT, run_id
        FROM cleaned ANTI JOIN commodities USING (commodity_id)
    UNION ALL SELECT 'status', color, run_id FROM cleaned WHERE status_id = 0)
SELECT dimension, missing_value, count(*) AS fact_rows, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id
FROM offences GROUP BY ALL
"""


def run_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every run, store those that pass and quarantine the others."""
    staged_df = table(spark, folder, "staged_prices")
    return screening.screen_runs(staged_df, make_unique_path(spark, "screening"))


RUN_QUALITY_GATE_SQL = f"""
WITH {CLEANED_CTE},
lines AS (
    SELECT *, price_date IS NULL OR area_id IS NULL OR commodity_id IS NULL AS null_key,
           (avg_price > 0) IS NOT TRUE AS bad_price, count(*) AS copies
    FROM cleaned GROUP BY ALL)
SELECT run_id, count(*) AS line_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (null_key) AS null_keys, count(*) FILTER (bad_price) AS bad_prices,
       count(*) FILTER (coalesce(ceiling_price, 0) = 0) AS bad_ceilings,
       count(*) FILTER (status_id = 0) AS unknown_colors,
       3 * count(*) FILTER (null_key OR bad_price) <= count(*) AS passed
FROM lines GROUP BY run_id
"""


def repair_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return all staged rows, remapping zones stored under province IDs to their zone IDs."""
    repaired_df = repairs.repair_zone_ids(
        table(spark, folder, "staged_prices").select(
            "run_id", "line_no", "price_date", "area_id", "commodity_id", "avg_price"
        )
    )
    return repaired_df.select(
        "run_id",
        "line_no",
        "price_date",
        "area_id",
        "original_area_id",
        "commodity_id",
        "avg_price",
        "repaired",
    )


REPAIR_ZONE_IDS_SQL = """
WITH lines AS (
    SELECT *, max(line_no) OVER run - line_no AS from_end,
           first(area_id) OVER (run ORDER BY line_no DESC) IS NOT DISTINCT FROM 1006
               AND count(*) FILTER (area_id BETWEEN 1007 AND 1009) OVER run = 0 AS misfiled
    FROM (SELECT DISTINCT * FROM staged_prices) WINDOW run AS (PARTITION BY run_id)),
judged AS (SELECT *, misfiled AND from_end BETWEEN 1 AND 3 AS repaired FROM lines)
SELECT run_id, line_no, price_date, if(repaired, 1010 - from_end, area_id) AS area_id,
       area_id AS original_area_id, commodity_id, avg_price, repaired
FROM judged
"""


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices that were revised by later runs."""
    return revisions.find_price_revisions(table(spark, folder, "staged_prices"))


PRICE_REVISIONS_SQL = f"""
WITH {CURRENT_PRICES_CTE},
versions AS (
    FROM keyed QUALIFY row_number() OVER (
        PARTITION BY price_date, area_id, commodity_id, run_id ORDER BY line_no) = 1),
marked AS (
    SELECT *, row_number() OVER runs > 1 AND avg_price IS DISTINCT FROM lag(avg_price) OVER runs
        AS revised
    FROM versions WINDOW runs AS (PARTITION BY price_date, area_id, commodity_id ORDER BY run_id))
SELECT price_date, area_id, commodity_id, count(*) AS version_count,
       count(*) FILTER (revised) AS revision_count,
       first(avg_price ORDER BY run_id) AS first_price,
       last(avg_price ORDER BY run_id) AS last_price,
       max(run_id) FILTER (revised) AS revised_run_id,
       (arg_max(staged_at::DATE - price_date, run_id) FILTER (revised))::INT AS delay_days
FROM marked GROUP BY price_date, area_id, commodity_id HAVING revision_count > 0
"""


def price_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the delay from price date to first and last staging, per commodity."""
    return revisions.compute_arrival_delays(table(spark, folder, "staged_prices"))


PRICE_ARRIVAL_DELAYS_SQL = f"""
WITH {CURRENT_PRICES_CTE},
arrivals AS (
    SELECT commodity_id, min(staged_at)::DATE - price_date AS wait,
           max(staged_at)::DATE - price_date AS touch
    FROM keyed GROUP BY price_date, area_id, commodity_id)
SELECT commodity_id, count(*) AS price_count, count_if(wait <= 0) / count(*) AS known_after_0d,
       count_if(wait <= 1) / count(*) AS known_after_1d,
       count_if(wait <= 7) / count(*) AS known_after_7d,
       count_if(wait <= 30) / count(*) AS known_after_30d,
       max(wait)::INT AS longest_wait_days, max(touch)::INT AS last_touch_days
FROM arrivals GROUP BY commodity_id
"""


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find province prices that are outliers relative to other provinces on the same day."""
    return areas.price_outliers(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


PRICE_OUTLIERS_SQL = f"""
WITH {CURRENT_PRICES_CTE},
centred AS (
    SELECT *, median(avg_price) OVER one_day AS median_price FROM provincial
    WINDOW one_day AS (PARTITION BY price_date, commodity_id) QUALIFY count(*) OVER one_day >= 5)
SELECT price_date, commodity_id, area_id, avg_price, median_price,
       median(abs(avg_price - median_price)) OVER (PARTITION BY price_date, commodity_id)
           AS median_deviation,
       if(avg_price > median_price, 'high', 'low') AS direction
FROM centred QUALIFY abs(avg_price - median_price) > 5 * median_deviation
"""


def reporting_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported days with expected days for each province and commodity."""
    return areas.reporting_coverage(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


REPORTING_COVERAGE_SQL = f"""
WITH {CURRENT_PRICES_CTE},
expected AS (
    SELECT commodity_id, price_date, unnest((SELECT list(area_id) FROM provinces)) AS area_id
    FROM (SELECT DISTINCT commodity_id, price_date FROM provincial)),
days AS (
    SELECT area_id, commodity_id, price_date, avg_price, count(avg_price) OVER (
        PARTITION BY area_id, commodity_id ORDER BY price_date) AS reports_so_far
    FROM expected LEFT JOIN provincial USING (area_id, commodity_id, price_date)),
gaps AS (
    SELECT *, count(*) FILTER (avg_price IS NULL) OVER (
        PARTITION BY area_id, commodity_id, reports_so_far) AS gap
    FROM days)
SELECT area_id, commodity_id, count(*) AS expected_days, count(avg_price) AS reported_days,
       max(gap) AS longest_gap, max(price_date) FILTER (avg_price IS NOT NULL) AS last_reported
FROM gaps GROUP BY ALL
"""
