"""Register a Parquet warehouse in the Spark catalog for SQL users and dashboards."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from pricemart.schemas import MAX_TEXT_LENGTHS, WAREHOUSE_SCHEMAS
from pricemart.sources.literals import create_empty_dataframe
from pricemart.sources.tables import PartitionedTable
from pricemart.sources.warehouse import ParquetWarehouse


@dataclass(frozen=True)
class WarehouseCatalog:
    """Exposes the ``warehouse`` tables under the catalog schema named by ``schema``."""

    warehouse: ParquetWarehouse
    schema: str = "staging"

    def create_tables(self, recreate: bool = False) -> None:
        """Create the schema and the five tables if they do not exist.

        Existing tables and their data are kept unless ``recreate`` is set, which recreates them
        empty. Call this again after other jobs add fact partitions so the catalog discovers them.
        """
        spark = self.warehouse.spark
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)} "
            f"LOCATION {_quote_literal(self.warehouse.location)}"
        )
        for name in WAREHOUSE_SCHEMAS:
            table = self.warehouse.table(name)
            if recreate:
                spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
                table.overwrite(create_empty_dataframe(spark, table.schema))
            table.folder.create()
            is_partitioned = isinstance(table, PartitionedTable)
            partition_clause = (
                f"PARTITIONED BY ({table.partitioning.column} INT)"
                if is_partitioned
                else ""
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._qualified(name)} "
                f"({', '.join(map(_column_definition, table.schema))}) "
                f"USING parquet {partition_clause} LOCATION {_quote_literal(table.folder.uri())}"
            )
            if is_partitioned:
                spark.catalog.recoverPartitions(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        """Refresh and read a registered table."""
        spark = self.warehouse.spark
        spark.catalog.refreshTable(self._qualified(name))
        return spark.table(self._qualified(name)).select(
            self.warehouse.table(name).schema.names
        )

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.schema)}.{name}"


def _column_definition(field: StructField) -> str:
    max_length = MAX_TEXT_LENGTHS.get(field.name)
    return f"{field.name} {f'VARCHAR({max_length})' if max_length else field.dataType.simpleString()}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
