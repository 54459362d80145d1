"""An incrementally refreshed monthly price summary for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import date_from_key, date_key, month_start
from pricemart.operators.current import has_key
from pricemart.operators.series import aggregate_monthly_prices, with_growth_ratios
from pricemart.plans.incremental import merge_prices
from pricemart.sources.tables import PartitionedTable, Partitioning
from pricemart.sources.warehouse import ParquetWarehouse

SUMMARY_SCHEMA = (
    "area_id bigint, commodity_id bigint, month_start date, day_count bigint, open_price int, "
    "close_price int, low_price int, high_price int, mean_price double, month_ratio double, "
    "year_ratio double"
)


def get_summary_table(warehouse: ParquetWarehouse) -> PartitionedTable:
    """Return the summary table, which has one row per area, commodity and month."""
    by_month = Partitioning.by_month(date_key("month_start"))
    return PartitionedTable(
        warehouse.spark, warehouse.path("monthly_summary"), SUMMARY_SCHEMA, by_month
    )


def refresh_summary(staged: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Merge a batch into the fact table, then refresh the affected summary partitions.

    A revision can lower a maximum, so months in the batch are re-aggregated from the fact table.
    Partitions one and twelve months later keep their aggregates and only get new growth ratios.
    """
    merge_prices(staged, warehouse)
    summary = get_summary_table(warehouse)
    summary.recover()
    batch_months = staged.filter(has_key()).select(
        month_start("price_date").alias("month_start")
    )
    changed = summary.partitions_of(batch_months)
    affected = changed | (_shift_months(changed, 1, 12) & summary.partitions())
    unchanged_rows = summary.read(
        (affected | _shift_months(affected, -1, -12)) - changed
    )
    prices = warehouse.fact_of_months(changed).withColumn(
        "price_date", date_from_key(F.col("date_id"))
    )
    refreshed = with_growth_ratios(
        aggregate_monthly_prices(prices).unionByName(unchanged_rows, True)
    )
    summary.rewrite(
        affected, lambda _: refreshed.filter(summary.partitioning.value.isin(affected))
    )


def _shift_months(months: set[int], *offsets: int) -> set[int]:
    """Return every yyyyMM value in ``months`` shifted by each of the month ``offsets``."""
    ordinals = {
        month // 100 * 12 + month % 100 - 1 + offset
        for month in months
        for offset in offsets
    }
    return {ordinal // 12 * 100 + ordinal % 12 + 1 for ordinal in ordinals}
