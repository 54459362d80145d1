"""Read and write CSV extracts. Columns are mapped by position, so header names are ignored.

Fields are read as strings and then cast strictly, because Spark's built-in parsing would accept
``2024`` as a date and ``NaN`` as a number. A field that fails the cast becomes null, and the
rest of the row is preserved.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricemart.functions.parsing import strict_cast, evaluate_once
from pricemart.schemas import (
    COMMODITIES_SCHEMA,
    PRICE_EXTRACT_SCHEMA,
    PROVINCES_SCHEMA,
    STATUS_LEGEND_SCHEMA,
    Extracts,
)
from pricemart.sources.files import Folder

EXTRACT_SCHEMAS = {
    "prices": PRICE_EXTRACT_SCHEMA,
    "provinces": PROVINCES_SCHEMA,
    "commodities": COMMODITIES_SCHEMA,
    "status_legend": STATUS_LEGEND_SCHEMA,
}

# Quotes are escaped by doubling (RFC 4180), and leading and trailing whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Marker file for a directory whose CSVs have balanced quotes and are safe to read as multiline.
WELL_QUOTED = "_WELL_QUOTED"
# Multiline CSV files aren't splittable, so cap each at the input size of a single task.
ROWS_PER_FILE = 2_000_000


def write_extract(df: DataFrame, staging_dir: str, name: str) -> None:
    """Overwrite the extract ``name`` in the staging directory, with a header in each file."""
    columns = StructType.fromDDL(EXTRACT_SCHEMAS[name]).names
    writer = df.select(columns).write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **DIALECT
    )
    writer.csv(f"{staging_dir}/{name}", mode="overwrite", header=True)
    Folder(df.sparkSession, f"{staging_dir}/{name}").add_marker(WELL_QUOTED)


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of them recursively. Each file must have a header.

    With ``multiline``, quoted fields may contain line breaks, but files are not splittable.
    """
    target_schema = StructType.fromDDL(schema)
    reader = spark.read.schema(_to_string_schema(target_schema)).options(
        recursiveFileLookup=True, **DIALECT
    )
    raw_df = reader.csv(path, header=True, multiLine=multiline)
    return raw_df.select(
        [_cast_field(F.col(field.name), field) for field in target_schema]
    )


def read_extracts(
    spark: SparkSession, staging_dir: str, file_names: Mapping[str, str] | None = None
) -> Extracts:
    """Read the four staged extracts, each by its own name unless ``file_names`` overrides it.

    Multiline fields are supported, except in price files written by other tools. Those are parsed
    as one record per line, so an unbalanced quote corrupts one line and not the rest of the file.
    """

    def read_extract(name: str) -> DataFrame:
        path = f"{staging_dir}/{(file_names or {}).get(name, name)}"
        multiline = name != "prices" or Folder(spark, path).has(WELL_QUOTED)
        return read_csv(spark, path, EXTRACT_SCHEMAS[name], multiline)

    return Extracts(*map(read_extract, Extracts._fields))


def parse_price_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numbered CSV lines, adding the seven price columns and an ``is_malformed`` flag.

    Headers (line 1 of each file) and blank lines are skipped. A line is malformed if it doesn't
    have exactly seven fields, or if a non-empty field fails its cast.
    """
    schema = StructType.fromDDL(PRICE_EXTRACT_SCHEMA)
    parsed_csv = F.from_csv(
        "line_text",
        f"{_to_string_schema(schema)}, misfit string",
        {"columnNameOfCorruptRecord": "misfit", **DIALECT},
    )
    raw_fields = F.col("texts")
    typed_columns = {
        field.name: _cast_field(raw_fields[field.name], field) for field in schema
    }
    cast_failures = [
        raw_fields[name].isNotNull() & F.col(name).isNull() for name in schema.names
    ]
    return (
        lines_df.filter((F.col("line_no") > 1) & (F.trim("line_text") != ""))
        .withColumn("texts", evaluate_once(parsed_csv))
        .withColumns(typed_columns)
        .withColumn(
            "is_malformed",
            reduce(lambda a, b: a | b, cast_failures, raw_fields["misfit"].isNotNull()),
        )
        .drop("texts")
    )


def _to_string_schema(schema: StructType) -> str:
    return ", ".join(f"{name} string" for name in schema.names)


def _cast_field(raw_value: Column, field: StructField) -> Column:
    return strict_cast(raw_value, field.dataType).alias(field.name)
