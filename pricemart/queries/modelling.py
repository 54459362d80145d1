"""Statistical models of the current prices."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.models import clustering, comovement, imputation, price_levels, regimes
from pricemart.operators.areas import province_prices
from pricemart.plans import outlooks
from pricemart.queries.common import LOG_RETURNS_CTE, read_current_prices, table
from pricemart.workspace import make_unique_path

CORRELATIONS_CTE = f"""{LOG_RETURNS_CTE},
correlations AS (
    SELECT commodity_id, a.area_id AS area_a, b.area_id AS area_b, count(*) AS shared_days,
           CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move)
               THEN corr(a.move, b.move) END AS correlation
    FROM moves a JOIN moves b USING (commodity_id, price_date) WHERE a.area_id < b.area_id
    GROUP BY ALL HAVING shared_days >= 14)"""


def province_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of daily log returns for each province pair and commodity."""
    provinces_df = table(spark, folder, "provinces")
    return comovement.province_correlations(
        read_current_prices(spark, folder), provinces_df
    )


PROVINCE_PRICE_CORRELATION_SQL = f"WITH {CORRELATIONS_CTE} FROM correlations"


def price_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find market regions as connected components of the province correlation graph."""
    return comovement.price_regions(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


PRICE_REGIONS_SQL = f"""
WITH RECURSIVE {CORRELATIONS_CTE},
links AS (
    SELECT commodity_id, unnest([area_a, area_b]) AS reached, unnest([area_b, area_a]) AS neighbour
    FROM correlations WHERE correlation >= 0.75),
reach(commodity_id, area_id, reached) AS (
    SELECT commodity_id, area_id, area_id FROM provincial
    UNION
    SELECT commodity_id, area_id, neighbour FROM reach JOIN links USING (commodity_id, reached))
SELECT commodity_id, area_id, min(reached) AS region_id, count(*) AS region_size
FROM reach GROUP BY ALL
"""


def price_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the strength and speed of price pass-through from producer provinces to others."""
    return comovement.price_pass_through(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )


def province_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each province's overall price level, adjusting for commodity and date coverage."""
    provinces_df = table(spark, folder, "provinces")
    return price_levels.province_price_levels(
        read_current_prices(spark, folder), provinces_df
    )


def forecast_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Store next week's forecasts and return the latest week's forecasts with actual prices."""
    return outlooks.publish_price_outlook(
        read_current_prices(spark, folder), make_unique_path(spark, "outlooks")
    )


def predict_intervention(spark: SparkSession, folder: str) -> DataFrame:
    """Store week-ahead intervention probabilities and return those for the last observed week."""
    provinces_df = table(spark, folder, "provinces")
    output_path = make_unique_path(spark, "outlooks")
    return outlooks.publish_intervention_outlook(
        read_current_prices(spark, folder), provinces_df, output_path
    )


def impute_missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing province prices, along with a 10% holdout for backtesting."""
    prices_df = province_prices(
        read_current_prices(spark, folder), table(spark, folder, "provinces")
    )
    return imputation.backtest_imputation(prices_df)


def cluster_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Group province series into five clusters by price history relative to the ceiling."""
    provinces_df = table(spark, folder, "provinces")
    return clustering.cluster_price_series(
        read_current_prices(spark, folder), provinces_df
    )


def detect_price_regime_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect change points where a series shifts persistently in level or volatility."""
    return regimes.detect_regime_shifts(read_current_prices(spark, folder))
