"""Read input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricemart.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class InputReader:
    """Reads the input tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path of the table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first, including files added later."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
