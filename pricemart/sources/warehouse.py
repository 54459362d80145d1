"""Storage for the five star schema tables: Parquet in this module, or a database in ``jdbc``."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.schemas import DIMENSION_KEYS, FACT_TABLE, WAREHOUSE_SCHEMAS, Star
from pricemart.sources.tables import PartitionedTable, Partitioning, Table

# Table and column names used by legacy warehouses and their dashboards.
LEGACY_TABLES = {
    "dim_date": "dim_date",
    "dim_commodity": "dim_komoditas",
    "dim_area": "dim_provinsi",
    "dim_status": "dim_status",
    "fact_daily_price": "fact_harga_harian",
}
LEGACY_COLUMNS = {
    "date_id": "id_date",
    "price_date": "date",
    "commodity_id": "id_komoditas",
    "commodity_name": "komoditas",
    "sector_name": "nama_sektor",
    "area_id": "id_provinsi",
    "area_name": "nama_provinsi",
    "is_producer": "is_produsen",
    "is_province": "is_provinsi",
    "status_id": "id_status",
    "status_description": "deskripsi_status",
    "avg_price": "harga_rata_rata",
    "ceiling_price": "het",
    "disparity_pct": "disparitas_het",
}


class Warehouse(Protocol):
    """The interface that a load target must implement."""

    def read(self, name: str) -> DataFrame:
        """Read a star schema table."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a star schema table, creating it if it doesn't exist."""

    def add_members(self, name: str, members_df: DataFrame) -> None:
        """Like :meth:`append` for a dimension, but skip members whose key already exists."""


def read_star(warehouse: Warehouse) -> Star:
    """Read all five star schema tables."""
    return Star(*map(warehouse.read, Star._fields))


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse with one Parquet directory per table under ``location``.

    The fact table is partitioned by ``period``, and updates rewrite whole partitions. Use monthly
    partitions if daily ones would produce small files, or if the warehouse is only bulk loaded.
    """

    spark: SparkSession
    location: str
    period: Literal["month", "day"] = "day"

    def read(self, name: str) -> DataFrame:
        """Read a star schema table."""
        return self.table(name).read()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a star schema table."""
        self.table(name).append(df)

    def add_members(self, name: str, members_df: DataFrame) -> None:
        """Insert the members whose key isn't in the dimension yet."""
        self.table(name).insert_missing(members_df, [DIMENSION_KEYS[name]])

    def table(self, name: str) -> Table:
        """Return the star schema table called ``name``."""
        if name == FACT_TABLE:
            return self.fact()
        return Table(self.spark, self.path(name), WAREHOUSE_SCHEMAS[name])

    def fact(self, lineage: Mapping[str, str] | None = None) -> PartitionedTable:
        """Return the fact table. ``lineage`` maps additional lineage columns to their types."""
        partition_by = (
            Partitioning.by_day if self.period == "day" else Partitioning.by_month
        )
        lineage_fields = [
            f"{name} {data_type}" for name, data_type in (lineage or {}).items()
        ]
        schema = ", ".join([WAREHOUSE_SCHEMAS[FACT_TABLE], *lineage_fields])
        return PartitionedTable(
            self.spark, self.path(FACT_TABLE), schema, partition_by(F.col("date_id"))
        )

    def stored_lineage(self) -> dict[str, str]:
        """Return the lineage columns found in any fact file, for jobs that must preserve them."""
        fact_table = self.fact()
        if not fact_table.partitions():
            return {}
        fact_df = self.spark.read.option("mergeSchema", True).parquet(fact_table.path)
        return dict(
            fact_df.drop(
                *fact_table.schema.names, fact_table.partitioning.column
            ).dtypes
        )

    def fact_of_months(self, months: set[int]) -> DataFrame:
        """Read the fact rows for the given yyyyMM months, pruning all other partitions."""
        fact_table = self.fact()
        if self.period == "day":
            return fact_table.read(
                {day for day in fact_table.partitions() if day // 100 in months}
            )
        return fact_table.read(months)

    def path(self, name: str) -> str:
        """Return the path of the table called ``name``."""
        return f"{self.location}/{name}"
