"""Build price feed requests and find the days that need a backfill."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.dates import parse_request_date, request_date
from pricemart.functions.parsing import with_json_object
from pricemart.operators.payloads import RETAIL_LEVEL, at_level


def build_price_requests(
    commodities: DataFrame,
    start_date: date | None,
    end_date: date | None,
    price_level: int = RETAIL_LEVEL,
) -> DataFrame:
    """Build one request per commodity and day, or none if the date range is empty or unknown."""
    start = F.lit(start_date).cast("date")
    end = F.lit(end_date).cast("date")
    days = F.explode(F.when(start <= end, F.sequence(start, end))).alias("day")
    return (
        commodities.select("commodity_id")
        .distinct()
        .repartition(commodities.sparkSession.sparkContext.defaultParallelism)
        .select("commodity_id", days)
        .select(
            F.lit(price_level).alias("price_level_id"),
            "commodity_id",
            request_date("day").alias("period_date"),
        )
    )


def get_requested_date_range(payloads: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest valid dates among the stored requests."""
    day = parse_request_date(F.col("period_date"))
    start_date, end_date = payloads.agg(F.min(day), F.max(day)).first()
    return start_date, end_date


def build_backfill_requests(
    payloads: DataFrame, price_level: int = RETAIL_LEVEL
) -> DataFrame:
    """Build requests for days with no response containing prices, with their attempt counts.

    A commodity is expected daily from its first request to the last request for any commodity.
    Each attempted day is exploded into the unattempted days after it, avoiding a calendar join.
    """
    dated_payloads = (
        at_level(payloads, price_level)
        .withColumn("day", parse_request_date(F.col("period_date")))
        .dropna(subset="day")
    )
    parsed = with_json_object(
        dated_payloads, "json", F.col("body"), "data array<struct<date string>>"
    )
    attempted_days = parsed.groupBy("commodity_id", "day").agg(
        F.count("*").alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.count_if(F.array_size("json.data") > 0).alias("successes"),
    )
    next_attempted_day = F.lead("day").over(
        Window.partitionBy("commodity_id").orderBy("day")
    )
    end_date = dated_payloads.agg(F.max("day")).scalar()
    was_attempted = F.col("price_date") == F.col("day")
    return (
        attempted_days.withColumn(
            "until", F.coalesce(F.date_sub(next_attempted_day, 1), end_date)
        )
        .withColumn("price_date", F.explode(F.sequence("day", "until")))
        .filter(~was_attempted | (F.col("successes") == 0))
        .select(
            F.lit(price_level).alias("price_level_id"),
            "commodity_id",
            "price_date",
            request_date("price_date").alias("period_date"),
            F.when(was_attempted, F.col("attempts")).otherwise(0).alias("attempts"),
            F.when(was_attempted, F.col("last_attempt_at")).alias("last_attempt_at"),
        )
    )


def find_missing_days(
    prices: DataFrame,
    commodities: DataFrame | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return the missing (``commodity_id``, ``price_date``) pairs after each commodity's first day.

    The search ends at ``end_date``, which defaults to the latest date of any commodity.
    ``start_date`` and ``commodities`` are optional filters. Each day with prices is exploded into
    the gap that follows it.
    """
    days = prices.select("commodity_id", "price_date").dropna()
    end = F.lit(end_date) if end_date else days.agg(F.max("price_date")).scalar()
    if commodities is not None:
        days = days.join(commodities, "commodity_id", "left_semi")
    next_date = F.lead("price_date").over(
        Window.partitionBy("commodity_id").orderBy("price_date")
    )
    gaps = days.distinct().select(
        "commodity_id",
        F.greatest(F.date_add("price_date", 1), F.lit(start_date)).alias("first"),
        F.least(F.date_sub(next_date, 1), end).alias("last"),
    )
    gap_days = F.explode(F.sequence("first", "last")).alias("price_date")
    return gaps.filter("first <= last").select("commodity_id", gap_days)
