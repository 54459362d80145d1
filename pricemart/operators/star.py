"""Build the star schema: a daily price fact with date, commodity, area and status dimensions.

The builders follow one of two sets of rules. The standard rules give stable, unique keys. The
legacy rules reproduce older warehouses, including their bugs: date keys restart at 1 in every
load, all dots are stripped from ceiling prices, unknown colours have no status key, descriptions
are assigned to statuses alphabetically, and the nation and zones are flagged with the text "None".
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.functions.areas import AGGREGATE_AREAS, is_aggregate_area
from pricemart.functions.ceilings import ceiling_price, legacy_ceiling_price
from pricemart.functions.dates import date_key
from pricemart.functions.status import (
    COLORS,
    LABELS,
    UNKNOWN,
    status_from_color,
    status_label,
)
from pricemart.operators.current import (
    PRICE_KEY,
    STAGED_LINE_KEY,
    with_ceiling_and_status,
)
from pricemart.operators.ordering import with_global_row_number
from pricemart.schemas import PROVINCES_SCHEMA, MAX_TEXT_LENGTHS, Extracts, Star
from pricemart.sources.literals import create_dataframe
from pricemart.workspace import materialize

FACT_KEY = ["date_id", "area_id", "commodity_id"]
FACT_COLUMNS = [
    "area_id",
    "commodity_id",
    "avg_price",
    "ceiling_price",
    "disparity_pct",
    "date_id",
    "status_id",
]
LEGACY_NULL_FLAG = "None"


def build_star(extracts: Extracts, lineage: Collection[str] = ()) -> Star:
    """Build the standard star schema. ``lineage`` lists price columns to keep in the fact table."""
    return Star(
        dim_date(extracts.prices),
        dim_commodity(extracts.commodities),
        dim_area(extracts.provinces),
        dim_status(extracts.status_legend),
        fact_daily_price(extracts.prices, lineage),
    )


def build_legacy_star(extracts: Extracts) -> Star:
    """Build the legacy star schema, without validation or deduplication."""
    dates = materialize(legacy_dim_date(extracts.prices), "legacy-dates")
    return Star(
        dates,
        extracts.commodities,
        build_listed_areas(extracts.provinces, aggregate_flag=LEGACY_NULL_FLAG),
        legacy_dim_status(extracts.status_legend),
        legacy_fact(extracts.prices, dates),
    )


def clean_prices(prices: DataFrame) -> DataFrame:
    """Parse ceiling prices as integers and map colours to status labels. No rows are dropped."""
    return prices.select(
        *PRICE_KEY,
        "avg_price",
        ceiling_price(F.col("ceiling_text")).alias("ceiling_price"),
        "disparity_pct",
        status_label(status_from_color(F.col("color"))).alias("status"),
    )


def dim_date(prices: DataFrame) -> DataFrame:
    """Return one row per observed date, keyed by yyyyMMdd. Day of week starts at 1 (Sunday)."""
    days = prices.select("price_date").dropna().distinct()
    return _build_calendar(days, date_key("price_date"))


def legacy_dim_date(prices: DataFrame) -> DataFrame:
    """Build the date dimension with sequential keys from 1; a null date, if any, gets key 1."""
    days = prices.select("price_date").distinct()
    return _build_calendar(days, F.dense_rank().over(Window.orderBy("price_date")))


def build_dim_date_with_legacy_key(prices: DataFrame) -> DataFrame:
    """Build :func:`dim_date` with the legacy key added as ``date_rank``."""
    legacy = legacy_dim_date(prices).dropna(subset="price_date")
    return legacy.withColumn("date_rank", F.col("date_id")).withColumn(
        "date_id", date_key("price_date")
    )


def _build_calendar(days: DataFrame, key: Column) -> DataFrame:
    return days.select(
        key.alias("date_id"),
        "price_date",
        F.month("price_date").alias("month"),
        F.dayofmonth("price_date").alias("day_of_month"),
        F.dayofweek("price_date").alias("day_of_week"),
    )


def dim_commodity(commodities: DataFrame) -> DataFrame:
    """Deduplicate commodities. The source has exact duplicates but no conflicting rows per id."""
    return commodities.select(
        "commodity_id", "commodity_name", "sector_name"
    ).distinct()


def dim_area(provinces: DataFrame) -> DataFrame:
    """Return one row per province, nation and zone id, dropping provinces with a reserved id."""
    valid_provinces = provinces.filter(~is_aggregate_area(F.col("area_id")))
    return _with_aggregate_areas(
        valid_provinces, None, is_aggregate_area(F.col("area_id"))
    )


def build_listed_areas(
    provinces: DataFrame, aggregate_flag: str | None = None
) -> DataFrame:
    """Return all listed provinces plus the nation and zones, identifying aggregates by name."""
    has_aggregate_name = F.col("area_name").isin(*AGGREGATE_AREAS.values())
    return _with_aggregate_areas(provinces, aggregate_flag, has_aggregate_name)


def _with_aggregate_areas(
    provinces: DataFrame, producer_flag: str | None, is_aggregate: Column
) -> DataFrame:
    members = [
        (area_id, name, producer_flag) for area_id, name in AGGREGATE_AREAS.items()
    ]
    aggregates = create_dataframe(provinces.sparkSession, members, PROVINCES_SCHEMA)
    areas = provinces.select(aggregates.columns).unionByName(aggregates)
    return areas.withColumn("is_province", F.when(is_aggregate, "n").otherwise("y"))


def dim_status(
    legend: DataFrame, described_ids: Collection[int] = COLORS.keys()
) -> DataFrame:
    """Build the status dimension with all four statuses.

    Each status in ``described_ids`` gets the alphabetically first legend text with its label.
    """
    text = F.col("status_description")
    descriptions = (
        legend.filter(text.contains(":"))
        .groupBy(F.substring_index(text, ":", 1).alias("status"))
        .agg(F.min(text).alias("status_description"))
        .filter(
            F.col("status").isin([LABELS[status_id] for status_id in described_ids])
        )
    )
    labels = _build_status_labels(legend.sparkSession)
    return labels.join(F.broadcast(descriptions), "status", "left").select(
        "status_id", "status", "status_description"
    )


def legacy_dim_status(legend: DataFrame) -> DataFrame:
    """Assign the first three legend texts, in alphabetical order, to statuses 1 to 3.

    Statuses are numbered by severity, so the alert and intervention descriptions are swapped.
    """
    first_texts = legend.orderBy("status_description").limit(len(COLORS))
    position = F.row_number().over(Window.orderBy("status_description"))
    numbered = first_texts.select(position.alias("status_id"), "status_description")
    return _build_status_labels(legend.sparkSession).join(numbered, "status_id")


def build_dim_status_with_legacy_description(legend: DataFrame) -> DataFrame:
    """Build :func:`dim_status` with the legacy description added as ``original_description``."""
    legacy = legacy_dim_status(legend).select(
        "status_id", F.col("status_description").alias("original_description")
    )
    return dim_status(legend).join(legacy, "status_id", "left")


def _build_status_labels(spark: SparkSession) -> DataFrame:
    return create_dataframe(spark, LABELS.items(), "status_id int, status string")


def fact_daily_price(prices: DataFrame, lineage: Collection[str] = ()) -> DataFrame:
    """Build one fact row per observation, deriving date and status keys with no join or shuffle."""
    keyed = with_ceiling_and_status(prices).withColumn(
        "date_id", date_key("price_date")
    )
    return keyed.select(*FACT_COLUMNS, *lineage)


def legacy_fact(prices: DataFrame, dates: DataFrame) -> DataFrame:
    """Build one fact row per observation, with date keys from :func:`legacy_dim_date`."""
    # Broadcast explicitly: there is at most one row per day, which Spark can't infer from the
    # size of the prices table.
    date_keys = F.broadcast(dates.select("price_date", "date_id"))
    measures = {
        "ceiling_price": legacy_ceiling_price(F.col("ceiling_text")),
        "status_id": F.nullif(status_from_color(F.col("color")), F.lit(UNKNOWN)),
    }
    return (
        prices.withColumns(measures)
        .join(date_keys, "price_date", "left")
        .select(FACT_COLUMNS)
    )


def build_fact_with_surrogate_key(staged: DataFrame) -> DataFrame:
    """Build the fact table with a gapless ``fact_id`` in staging order, stable across runs."""
    numbered = with_global_row_number(
        staged.drop("staged_at"), STAGED_LINE_KEY, "fact_id"
    )
    return fact_daily_price(numbered, ["fact_id"]).select("fact_id", *FACT_COLUMNS)


def denormalize_star(star: Star) -> DataFrame:
    """Join the fact table to all four dimensions. Unmatched keys give null attributes.

    The date dimension is bounded by the calendar and there are only four statuses, so both are
    broadcast. Areas and commodities are left to Spark, which broadcasts them only while small.
    """
    return (
        star.fact_daily_price.join(star.dim_commodity, "commodity_id", "left")
        .join(star.dim_area, "area_id", "left")
        .join(F.broadcast(star.dim_date), "date_id", "left")
        .join(F.broadcast(star.dim_status), "status_id", "left")
        .select(
            "price_date",
            "month",
            "day_of_week",
            "area_id",
            "area_name",
            "is_province",
            "is_producer",
            "commodity_id",
            "commodity_name",
            "sector_name",
            "avg_price",
            "ceiling_price",
            "status",
            "status_description",
        )
    )


def text_length_violation(members: DataFrame) -> Column:
    """Return an error message for the first column over its warehouse length limit, or null."""
    violations = [
        F.when(F.length(name) > limit, f"{name} is longer than {limit}")
        for name, limit in MAX_TEXT_LENGTHS.items()
        if name in members.columns
    ]
    return F.coalesce(*violations, F.lit(None).cast("string"))


def get_rejected_members(table_name: str, members: DataFrame) -> DataFrame:
    """Return the dimension members with a rejection ``reason``, in the quarantine schema."""
    member_json = F.to_json(F.struct(*members.drop("reason").columns))
    rejected = members.filter(F.col("reason").isNotNull())
    return rejected.select(
        F.lit(table_name).alias("table_name"), member_json.alias("member"), "reason"
    )
