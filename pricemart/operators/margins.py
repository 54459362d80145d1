"""Markups along the supply chain: retail prices compared with the feed's other price levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from pricemart.functions.parsing import strict_cast, with_json_object
from pricemart.operators.current import PRICE_KEY, has_key, filter_positive_prices
from pricemart.operators.ordering import keep_top_n_per_key
from pricemart.operators.payloads import RETAIL_LEVEL

PROVINCE_PRICES_SCHEMA = """data array<struct<
    date string, province_id string, commodity_id string, rata_rata_geometrik string>>"""


def prices_by_level(payloads_df: DataFrame) -> DataFrame:
    """Return the latest valid province price for each price level, day, area and commodity.

    A price is included even if the zone or national data in its response can't be loaded.
    """
    parsed_df = with_json_object(
        payloads_df, "response", F.col("body"), PROVINCE_PRICES_SCHEMA
    )
    metadata_columns = ["price_level_id", "fetched_at", "payload_id"]
    prices_df = parsed_df.select(
        *metadata_columns, F.posexplode("response.data").alias("index", "item")
    ).select(
        *metadata_columns,
        "index",
        strict_cast(F.col("item.date"), DateType()).alias("price_date"),
        F.col("item.province_id").try_cast("bigint").alias("area_id"),
        F.col("item.commodity_id").try_cast("bigint").alias("commodity_id"),
        F.col("item.rata_rata_geometrik").try_cast("int").alias("avg_price"),
    )
    valid_df = filter_positive_prices(prices_df.filter(has_key()))
    newest_first = [F.desc("fetched_at"), F.desc("payload_id"), "index"]
    return keep_top_n_per_key(valid_df, ["price_level_id", *PRICE_KEY], newest_first)


def trade_margins(prices_df: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Compare each non-retail price from :func:`prices_by_level` with its as-of retail price.

    Levels are reported on different days, so the retail price may be up to ``max_age_days`` old.
    One window covers all levels of a series, which avoids a range join on dates.
    """
    is_retail = F.col("price_level_id") == RETAIL_LEVEL
    as_of_window = Window.partitionBy("commodity_id", "area_id").orderBy("price_date")
    latest_retail = F.last(
        F.when(is_retail, F.struct("price_date", "avg_price")), ignorenulls=True
    )
    recent_retail = F.when(
        F.datediff("price_date", "retail.price_date") <= max_age_days, F.col("retail")
    )
    return (
        prices_df.withColumn("retail", latest_retail.over(as_of_window))
        .filter(~is_retail)
        .select(
            "price_level_id",
            "commodity_id",
            "area_id",
            "price_date",
            F.col("avg_price").alias("level_price"),
            recent_retail["price_date"].alias("retail_date"),
            recent_retail["avg_price"].alias("retail_price"),
            (recent_retail["avg_price"] / F.col("avg_price")).alias("margin_ratio"),
        )
    )
