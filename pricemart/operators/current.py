"""The current price for each day, area and commodity, which is the input to most reports.

Extracts are rerun and revised, so the number of staged rows per key is unbounded. Current rows are
deduplicated: a series has at most one row per calendar day, and a commodity-day at most one per
area. These two bounds keep the reports' window partitions and groups small at any scale.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricemart.functions.ceilings import ceiling_price
from pricemart.functions.status import status_from_color
from pricemart.operators.ordering import keep_max_per_key

PRICE_KEY = ["price_date", "area_id", "commodity_id"]
SERIES_KEY = ["area_id", "commodity_id"]
COMMODITY_DAY_KEY = ["price_date", "commodity_id"]
STAGED_LINE_KEY = ["run_id", "line_no"]


def has_key() -> Column:
    """Return a condition that is true when all ``PRICE_KEY`` columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in PRICE_KEY))


def with_ceiling_and_status(prices_df: DataFrame) -> DataFrame:
    """Replace ``ceiling_text`` and ``color`` with ``ceiling_price`` and ``status_id``."""
    return prices_df.withColumns(
        {
            "ceiling_price": ceiling_price(F.col("ceiling_text")),
            "status_id": status_from_color(F.col("color")),
        }
    ).drop("ceiling_text", "color")


def run_precedence(latest: bool = True) -> Column:
    """Build a sort key that is highest for the first line of the latest (or earliest) run.

    Packing the run id and line number into one decimal allows hash aggregation instead of a sort.
    """
    run_order = F.col("run_id") if latest else F.bitwise_not("run_id")
    return run_order.cast("decimal(19, 0)") * 2**32 - F.col("line_no")


def current_prices(staged_df: DataFrame) -> DataFrame:
    """Deduplicate by day, area and commodity, keeping each key's first line in its latest run.

    The whole row is kept, including any null values. Rows with an incomplete key are dropped.
    """
    valid_df = with_ceiling_and_status(staged_df.filter(has_key()))
    return keep_max_per_key(valid_df, PRICE_KEY, run_precedence())


def filter_positive_prices(prices_df: DataFrame) -> DataFrame:
    """Keep rows with a positive ``avg_price``."""
    return prices_df.filter(F.col("avg_price") > 0)


def filter_to_provinces(df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Keep rows for listed provinces. Including zone and national rows would double count."""
    return df.join(provinces_df.select("area_id"), "area_id", "left_semi")


def series_window() -> WindowSpec:
    """Return a window partitioned by commodity and area, ordered by date."""
    return Window.partitionBy("commodity_id", "area_id").orderBy("price_date")


def series_range_window() -> WindowSpec:
    """Return a variant of :func:`series_window` for range frames measured in calendar days."""
    return series_window().orderBy(F.unix_date("price_date"))


def days_since_previous() -> Column:
    """Return the calendar days since the previous row in the series, or null for the first row."""
    return F.datediff("price_date", F.lag("price_date").over(series_window()))
