"""Provision a new warehouse by creating its tables and loading validated dimensions."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.areas import is_aggregate_area
from pricemart.operators.star import (
    build_star,
    get_rejected_members,
    text_length_violation,
)
from pricemart.plans.quarantine import Quarantine
from pricemart.schemas import DIMENSION_KEYS, WAREHOUSE_SCHEMAS, Extracts
from pricemart.sources.catalog import WarehouseCatalog
from pricemart.workspace import run_concurrently


def provision_warehouse(
    extracts: Extracts, catalog: WarehouseCatalog, recreate: bool = False
) -> DataFrame:
    """Create the five tables, load the dimensions and return each table's key and row counts.

    Members that exceed a text length limit are rejected rather than truncated. Provinces with a
    reserved ID are also rejected. Rejected members are quarantined. No fact rows are loaded.
    """
    warehouse = catalog.warehouse
    catalog.create_tables(recreate)
    candidates = _build_candidate_members(extracts)
    rejected = reduce(
        DataFrame.unionByName,
        [get_rejected_members(name, members) for name, members in candidates.items()],
    )
    quarantine = Quarantine(warehouse.spark, warehouse.location)
    run_concurrently(
        warehouse.spark,
        partial(quarantine.add, "refused_members", rejected),
        *[
            partial(
                warehouse.add_members, name, members.filter(F.col("reason").isNull())
            )
            for name, members in candidates.items()
        ],
    )
    return _build_table_inventory(catalog, quarantine.read("refused_members"))


def _build_candidate_members(extracts: Extracts) -> dict[str, DataFrame]:
    """Return each dimension's members, with ``reason`` set on those that fail validation."""
    star = build_star(extracts)._asdict()
    candidates = {
        name: star[name].withColumn("reason", text_length_violation(star[name]))
        for name in DIMENSION_KEYS
    }
    reserved = extracts.provinces.filter(is_aggregate_area(F.col("area_id")))
    candidates["dim_area"] = candidates["dim_area"].unionByName(
        reserved.withColumn("reason", F.lit("area_id is reserved")),
        allowMissingColumns=True,
    )
    return candidates


def _build_table_inventory(catalog: WarehouseCatalog, rejected: DataFrame) -> DataFrame:
    table_stats = [
        catalog.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(DIMENSION_KEYS.get(name)).cast("string").alias("key_column"),
            F.count("*").alias("stored_rows"),
        )
        for name in WAREHOUSE_SCHEMAS
    ]
    reject_counts = rejected.groupBy("table_name").agg(
        F.count("*").alias("refused_rows")
    )
    inventory = reduce(DataFrame.unionByName, table_stats).join(
        reject_counts, "table_name", "left"
    )
    return inventory.fillna({"refused_rows": 0})
