"""Repair extracts whose zone rows carry price setting ids instead of zone ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.areas import NATION_ID, ZONE_IDS, zone_area_id
from pricemart.spreading import repartition_for_grouping
from pricemart.workspace import materialize


def find_mislabelled_runs(prices: DataFrame) -> DataFrame:
    """Return runs that have no zone ids and end with the national row, with its line number."""
    runs = prices.groupBy("run_id").agg(
        F.max("line_no").cast("bigint").alias("nation_line"),
        F.max_by("area_id", "line_no").alias("last_area"),
        F.count_if(F.col("area_id").isin(*ZONE_IDS)).alias("zone_rows"),
    )
    is_mislabelled = (F.col("last_area") == NATION_ID) & (F.col("zone_rows") == 0)
    return runs.filter(is_mislabelled).select("run_id", "nation_line")


def repair_zone_ids(prices: DataFrame) -> DataFrame:
    """Deduplicate rows and correct the zone ids of mislabelled runs.

    The zone rows are the three lines before the national row. Adds ``original_area_id`` and
    ``repaired``. A repaired run has zone ids, so a second repair leaves its area ids unchanged.
    """
    mislabelled_runs = materialize(find_mislabelled_runs(prices), "misfiled-runs")
    zone_no = F.col("line_no") - F.col("nation_line") + len(ZONE_IDS) + 1
    is_zone = F.coalesce(zone_no.between(1, len(ZONE_IDS)), F.lit(False))
    repair_columns = {
        "original_area_id": F.col("area_id"),
        "area_id": F.when(is_zone, zone_area_id(zone_no)).otherwise(F.col("area_id")),
        "repaired": is_zone,
    }
    deduplicated = repartition_for_grouping(prices, ["run_id"]).distinct()
    return (
        deduplicated.join(mislabelled_runs, "run_id", "left")
        .withColumns(repair_columns)
        .drop("nation_line")
    )
