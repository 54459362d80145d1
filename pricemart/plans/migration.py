"""Migrate a warehouse populated by multiple legacy loads to the standard rules.

Each legacy load numbers its dates from 1, so a date key is only unique within its load. The export
must therefore add a load ID column to the fact table and date dimension, and a column to the fact
table that orders the rows within a load. The other three dimensions are exported unchanged.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import date_key
from pricemart.functions.status import UNKNOWN
from pricemart.operators.current import STAGED_LINE_KEY
from pricemart.operators.listings import ENDPOINT_COLUMNS
from pricemart.operators.ordering import keep_top_n_per_key
from pricemart.operators.repairs import repair_zone_ids
from pricemart.operators.star import dim_area, dim_commodity, dim_date, dim_status
from pricemart.plans.star_load import write_star
from pricemart.schemas import FACT_TABLE, Star
from pricemart.sources.warehouse import LEGACY_COLUMNS, ParquetWarehouse
from pricemart.workspace import materialize

MIGRATED_LINEAGE = {
    "run_id": "bigint",
    "line_no": "int",
    "original_date_id": "int",
    "original_area_id": "bigint",
}


class AmbiguousDateKeyError(ValueError):
    """Raised when a load maps one key to multiple dates, so its fact dates can't be resolved."""


def normalize_exported_star(
    tables: Mapping[str, DataFrame],
    load_column: str = "load_id",
    order_column: str = "row_no",
) -> Star:
    """Rename the columns of the five exported tables to the names the migration expects."""
    lineage_renames = {
        "dim_date": {load_column: "run_id"},
        FACT_TABLE: {load_column: "run_id", order_column: "line_no"},
    }
    for name, columns in lineage_renames.items():
        if missing := [
            column for column in columns if column not in tables[name].columns
        ]:
            raise ValueError(
                f"the exported {name} has no column {missing[0]}; as date keys restart in every "
                "load, the export must tell each row's load and each fact row's place in it"
            )
    renames = {legacy: name for name, legacy in LEGACY_COLUMNS.items()}
    return Star(
        *[
            tables[name].withColumnsRenamed(renames | lineage_renames.get(name, {}))
            for name in Star._fields
        ]
    )


def migrate_warehouse(legacy: Star, target: ParquetWarehouse) -> DataFrame:
    """Load the converted star schema into ``target`` and return the facts with old and new keys.

    The legacy warehouse is not modified, and a rerun inserts only missing rows.
    """
    fact = target.fact(MIGRATED_LINEAGE)
    write_fact = partial(fact.insert_missing, keys=STAGED_LINE_KEY)
    write_star(convert_star(legacy), target.add_members, write_fact)
    return fact.read()


def convert_star(legacy: Star) -> Star:
    """Convert a legacy star schema to the standard rules.

    Derives date keys from calendar dates, repairs zone IDs, fills null statuses with the unknown
    key and matches each status to its description.

    The latest version of a dimension member can't be identified, so the most frequent is kept.
    Ceiling prices are unchanged because the warehouse lacks the raw text they were parsed from.
    """
    date_mapping = _build_date_key_mapping(legacy.dim_date)
    fact = (
        repair_zone_ids(legacy.fact_daily_price)
        .join(date_mapping, ["run_id", "date_id"], "left")
        .withColumnRenamed("date_id", "original_date_id")
        .withColumn("date_id", date_key("price_date"))
        .fillna({"status_id": UNKNOWN})
    )
    legend = legacy.dim_status.withColumn(
        "label", F.substring_index("status_description", ":", 1)
    )
    return Star(
        dim_date(date_mapping),
        dim_commodity(
            _get_most_frequent_version(
                legacy.dim_commodity, *ENDPOINT_COLUMNS["commodities"]
            )
        ),
        dim_area(
            _get_most_frequent_version(legacy.dim_area, *ENDPOINT_COLUMNS["provinces"])
        ),
        dim_status(_get_most_frequent_version(legend, "label", "status_description")),
        fact,
    )


def _build_date_key_mapping(legacy_dates: DataFrame) -> DataFrame:
    date_mapping = materialize(
        legacy_dates.groupBy("run_id", "date_id").agg(
            F.min("price_date").alias("price_date"),
            F.max("price_date").alias("other_date"),
        ),
        "legacy-date-keys",
    )
    if conflict := date_mapping.filter(
        F.col("price_date") != F.col("other_date")
    ).first():
        raise AmbiguousDateKeyError(
            f"load {conflict.run_id} uses date key {conflict.date_id} for two dates"
        )
    return date_mapping.drop("other_date")


def _get_most_frequent_version(
    members: DataFrame, key: str, *attributes: str
) -> DataFrame:
    versions = members.dropna(subset=key).groupBy(key, *attributes).count()
    return keep_top_n_per_key(
        versions, [key], [F.desc("count"), *map(F.asc_nulls_last, attributes)]
    )
