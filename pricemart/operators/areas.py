"""Reports that compare areas with each other. ``current_df`` is the output of ``current_prices``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.areas import AGGREGATE_AREAS, NATION_ID, ZONE_IDS, zone_area_id
from pricemart.functions.dates import month_start, week_start
from pricemart.functions.status import INTERVENE, SAFE
from pricemart.operators.current import (
    COMMODITY_DAY_KEY,
    SERIES_KEY,
    filter_to_provinces,
    filter_positive_prices,
)
from pricemart.workspace import materialize


def province_prices(current_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Return the positive prices of listed provinces."""
    return filter_positive_prices(filter_to_provinces(current_df, provinces_df))


def rollup_area_prices(
    current_df: DataFrame, provinces_df: DataFrame, province_zones_df: DataFrame
) -> DataFrame:
    """Roll province prices up to zone and national means and compare with published averages.

    To aggregate in one pass, each row is unpivoted to up to three areas: it counts as a province
    price for its zone and the nation, and as the published price for its own area.
    """
    zone_id = F.when(F.col("zone_no") > 0, zone_area_id(F.col("zone_no")))
    hierarchy_df = provinces_df.join(province_zones_df, "area_id", "left").select(
        "area_id",
        F.lit(NATION_ID).cast("bigint").alias("nation_id"),
        zone_id.alias("zone_id"),
    )
    unpivoted_df = current_df.join(hierarchy_df, "area_id", "left").unpivot(
        [*COMMODITY_DAY_KEY, "avg_price"],
        ["area_id", "zone_id", "nation_id"],
        "role",
        "target_id",
    )
    price = F.col("avg_price")
    is_own_area = F.col("role") == "area_id"
    province_price = F.when(~is_own_area & (price > 0), price)
    totals_df = (
        unpivoted_df.filter(F.col("target_id") >= NATION_ID)
        .groupBy(*COMMODITY_DAY_KEY, F.col("target_id").alias("area_id"))
        .agg(
            F.count(province_price).alias("province_count"),
            F.sum(province_price).alias("price_sum"),
            F.max(F.when(is_own_area, price)).alias("published_price"),
        )
    )
    mean_price = F.expr("price_sum div province_count")
    return totals_df.filter(F.col("province_count") > 0).select(
        *COMMODITY_DAY_KEY,
        "area_id",
        "province_count",
        mean_price.cast("int").alias("mean_price"),
        "published_price",
        (F.col("published_price") - mean_price).alias("difference"),
    )


def latest_price_board(current_df: DataFrame) -> DataFrame:
    """Return each commodity's latest national price, its age, and zone prices as of that date."""

    def get_latest_value(column: str, area_id: int) -> Column:
        return F.max_by(
            column, F.when(F.col("area_id") == area_id, F.col("price_date"))
        )

    prices_df = filter_positive_prices(current_df)
    is_national = F.col("area_id") == NATION_ID
    national_date = F.max(F.when(is_national, F.col("price_date")))
    board_df = materialize(
        prices_df.filter(F.col("area_id").isin(*AGGREGATE_AREAS))
        .withColumn(
            "national_day", national_date.over(Window.partitionBy("commodity_id"))
        )
        .filter(F.col("price_date") <= F.col("national_day"))
        .groupBy("commodity_id")
        .agg(
            F.max("price_date").alias("price_date"),
            get_latest_value("avg_price", NATION_ID).alias("national_price"),
            get_latest_value("ceiling_price", NATION_ID).alias("ceiling_price"),
            get_latest_value("status_id", NATION_ID).alias("status_id"),
            *[
                get_latest_value("avg_price", zone_id).alias(f"zone{zone_no}_price")
                for zone_no, zone_id in enumerate(ZONE_IDS, 1)
            ],
        ),
        "price-board",
    )
    # The overall latest date can't precede the national one, so older rows need no deduplication.
    latest_national_date = F.lit(board_df.agg(F.max("price_date")).first()[0])
    recent_df = prices_df.filter(F.col("price_date") >= latest_national_date)
    latest_date = recent_df.agg(F.max("price_date")).scalar()
    return board_df.withColumn("age_days", F.datediff(latest_date, "price_date"))


def price_dispersion(current_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Compute price dispersion statistics across provinces for each commodity and day."""
    price = F.col("avg_price")
    area_id = F.col("area_id")
    quartiles = F.percentile(price, [0.25, 0.5, 0.75])
    # Partial aggregation can't shrink exact percentile buffers, and raw rows shuffle faster.
    daily_groups = (
        province_prices(current_df, provinces_df)
        .repartition(*COMMODITY_DAY_KEY)
        .groupBy(*COMMODITY_DAY_KEY)
    )
    return daily_groups.agg(
        F.count("*").alias("province_count"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        F.min_by(area_id, F.struct(price, area_id)).alias("cheapest_area_id"),
        F.min_by(area_id, F.struct(-price, area_id)).alias("dearest_area_id"),
        quartiles[0].alias("lower_quartile"),
        quartiles[1].alias("median_price"),
        quartiles[2].alias("upper_quartile"),
        (F.stddev_samp(price) / F.avg(price)).alias("variation"),
    )


def price_outliers(
    current_df: DataFrame,
    provinces_df: DataFrame,
    mad_threshold: float = 5,
    min_provinces: int = 5,
) -> DataFrame:
    """Find outlier province prices using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the median for its commodity and day.
    """
    day_window = Window.partitionBy(*COMMODITY_DAY_KEY)
    abs_deviation = F.abs(F.col("avg_price") - F.col("median_price"))
    direction = F.when(F.col("avg_price") > F.col("median_price"), "high").otherwise(
        "low"
    )
    return (
        province_prices(current_df, provinces_df)
        .select(
            *COMMODITY_DAY_KEY,
            "area_id",
            "avg_price",
            F.median("avg_price").over(day_window).alias("median_price"),
            F.count("*").over(day_window).alias("provinces"),
        )
        .filter(F.col("provinces") >= min_provinces)
        .withColumn("median_deviation", F.median(abs_deviation).over(day_window))
        .filter(abs_deviation > mad_threshold * F.col("median_deviation"))
        .withColumn("direction", direction)
        .drop("provinces")
    )


def with_producer_flag(df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Add the boolean ``produces``, keeping only provinces flagged exactly ``y`` or ``n``."""
    flag = F.col("is_producer")
    flags_df = provinces_df.filter(flag.isin("y", "n")).select(
        "area_id", (flag == "y").alias("produces")
    )
    return df.join(flags_df, "area_id")


def producer_price_gap(current_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Compute weekly mean prices in producer and consumer provinces, and their ratio."""
    is_producer = F.col("produces")
    price = F.col("avg_price")
    weekly_df = (
        with_producer_flag(filter_positive_prices(current_df), provinces_df)
        .groupBy("commodity_id", week_start("price_date").alias("week_start"))
        .agg(
            F.count_if(is_producer).alias("producer_rows"),
            F.count_if(~is_producer).alias("consumer_rows"),
            F.avg(F.when(is_producer, price)).alias("producer_price"),
            F.avg(F.when(~is_producer, price)).alias("consumer_price"),
        )
    )
    return weekly_df.withColumn(
        "price_ratio", F.col("consumer_price") / F.col("producer_price")
    )


def supply_sources(
    current_df: DataFrame, provinces_df: DataFrame, province_zones_df: DataFrame
) -> DataFrame:
    """Find the cheapest supply source for each province rated for intervention.

    A source is a producer province rated safe for that commodity and day; same-zone sources take
    priority. Ties go to the lower area id. ``price_gap`` is the break-even shipping cost.
    """
    province_lookup_df = provinces_df.select("area_id", "is_producer").join(
        province_zones_df, "area_id", "left"
    )
    needs_intervention = F.col("status_id") == INTERVENE
    can_supply = (F.col("status_id") == SAFE) & (F.col("is_producer") == "y")
    cheapest_source = F.min(F.when(can_supply, F.struct("avg_price", "area_id")))
    cheapest_in_zone = cheapest_source.over(
        Window.partitionBy(*COMMODITY_DAY_KEY, "zone_no")
    )
    source = F.coalesce("in_zone", "anywhere")
    return (
        filter_positive_prices(current_df)
        .join(province_lookup_df, "area_id")
        .filter(needs_intervention | can_supply)
        .withColumn(
            "anywhere", cheapest_source.over(Window.partitionBy(*COMMODITY_DAY_KEY))
        )
        .withColumn("in_zone", F.when(F.col("zone_no").isNotNull(), cheapest_in_zone))
        .filter(needs_intervention)
        .select(
            *COMMODITY_DAY_KEY,
            "area_id",
            "avg_price",
            source["area_id"].alias("source_area_id"),
            source["avg_price"].alias("source_price"),
            F.col("in_zone").isNotNull().alias("same_zone"),
            (F.col("avg_price") - source["avg_price"]).alias("price_gap"),
        )
    )


def province_price_premium(current_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Compute each province's monthly premium over national prices across all commodities."""
    national_df = filter_positive_prices(
        current_df.filter(F.col("area_id") == NATION_ID)
    ).select(*COMMODITY_DAY_KEY, F.col("avg_price").alias("national_price"))
    price = F.col("avg_price")
    national_price = F.col("national_price")
    return (
        province_prices(current_df, provinces_df)
        .join(national_df, COMMODITY_DAY_KEY)
        .groupBy("area_id", month_start("price_date").alias("month_start"))
        .agg(
            F.count("*").alias("pair_count"),
            F.count_distinct("commodity_id").alias("commodity_count"),
            F.count_if(price > national_price).alias("dearer_pairs"),
            F.exp(F.avg(F.ln(price / national_price))).alias("price_ratio"),
        )
    )


def reporting_coverage(current_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Compute expected days, reported days and the longest gap per province and commodity.

    A commodity's expected days are those on which any province reported it.
    """
    commodity_window = Window.partitionBy("commodity_id").orderBy("price_date")
    series_window = Window.partitionBy("commodity_id", "area_id").orderBy("day_no")
    reported_df = materialize(
        province_prices(current_df, provinces_df)
        .withColumn("day_no", F.dense_rank().over(commodity_window).cast("bigint"))
        .withColumn(
            "gap", F.col("day_no") - F.lag("day_no", default=0).over(series_window) - 1
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("day_no").alias("last_day_no"),
            F.count("*").alias("reported_days"),
            F.max("gap").alias("gap"),
            F.max("price_date").alias("last_reported"),
        ),
        "reported-series",
    )
    expected_df = reported_df.groupBy("commodity_id").agg(
        F.max("last_day_no").alias("expected_days")
    )
    all_series_df = expected_df.crossJoin(provinces_df.select("area_id"))
    return (
        all_series_df.join(reported_df, SERIES_KEY, "left")
        .fillna(0, ["last_day_no", "reported_days"])
        .select(
            *SERIES_KEY,
            "expected_days",
            "reported_days",
            F.greatest("gap", F.col("expected_days") - F.col("last_day_no")).alias(
                "longest_gap"
            ),
            "last_reported",
        )
    )
