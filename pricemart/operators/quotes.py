"""Reports on individual market quotes. Group sizes are unbounded, so all reports aggregate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.ceilings import exceeds_ceiling
from pricemart.functions.dates import month_start
from pricemart.functions.status import ALERT_THRESHOLD_PCT
from pricemart.operators.areas import province_prices
from pricemart.operators.ceilings import ceiling_history
from pricemart.operators.current import PRICE_KEY, SERIES_KEY, filter_to_provinces
from pricemart.operators.ordering import keep_top_n_per_key
from pricemart.workspace import materialize

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches with 2**14 registers have a relative error of about 0.8 percent.
SKETCH_SIZE_LOG2 = 14


def deduplicate_quotes(quotes_df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop quotes with a null id or required column, then deduplicate by ``quote_id``."""
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ["quote_id", *required_columns])
    )
    return quotes_df.filter(is_complete).dropDuplicates(["quote_id"])


def priced_quotes(quotes_df: DataFrame, *required_columns: str) -> DataFrame:
    """Keep quotes with a positive price, then apply :func:`deduplicate_quotes`."""
    return deduplicate_quotes(quotes_df.filter(F.col("price") > 0), *required_columns)


def geometric_mean_price(quotes_df: DataFrame) -> DataFrame:
    """Compute the geometric mean and range of quoted prices per day, province and commodity."""
    daily_groups = priced_quotes(quotes_df, *PRICE_KEY).groupBy(*PRICE_KEY)
    return daily_groups.agg(
        F.count("*").alias("quote_count"),
        F.count_distinct("market_id").alias("market_count"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.exp(F.avg(F.ln("price"))).alias("geometric_mean"),
    )


def reconcile_with_published(
    quotes_df: DataFrame, current_df: DataFrame, provinces_df: DataFrame
) -> DataFrame:
    """Reconcile published prices against same-day quotes for each province and commodity."""
    quote_stats_df = geometric_mean_price(filter_to_provinces(quotes_df, provinces_df))
    joined_df = province_prices(current_df, provinces_df).join(
        quote_stats_df, PRICE_KEY, "full"
    )
    price = F.col("avg_price")
    is_published = price.isNotNull()
    is_quoted = F.col("low_price").isNotNull()
    return joined_df.groupBy(*SERIES_KEY).agg(
        F.count_if(is_published & is_quoted).alias("days_both"),
        F.count_if(~is_published).alias("days_quotes_only"),
        F.count_if(~is_quoted).alias("days_published_only"),
        F.count_if(~price.between(F.col("low_price"), F.col("high_price"))).alias(
            "days_outside"
        ),
        F.avg(price / F.col("geometric_mean")).alias("mean_ratio"),
    )


def with_effective_ceiling(quotes_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Add the ``ceiling_price`` last published for each quote's series on or before its date.

    Ceilings rarely change, so this as-of join matches quotes to a few periods per series. A window
    over quotes and daily prices together would send all rows of a hot series to one task.
    """
    periods_df = ceiling_history(current_df).select(
        F.col("area_id").alias("ceiling_area_id"),
        F.col("commodity_id").alias("ceiling_commodity_id"),
        "valid_from",
        "valid_to",
        "ceiling_price",
    )
    price_date = F.col("price_date")
    join_condition = (
        (F.col("area_id") == F.col("ceiling_area_id"))
        & (F.col("commodity_id") == F.col("ceiling_commodity_id"))
        & (F.col("valid_from") <= price_date)
        & (F.col("valid_to").isNull() | (price_date < F.col("valid_to")))
    )
    joined_df = quotes_df.join(
        materialize(periods_df, "ceiling-periods"), join_condition, "left"
    )
    return joined_df.select(*quotes_df.columns, "ceiling_price")


def market_ceiling_compliance(
    quotes_df: DataFrame,
    current_df: DataFrame,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Count the quotes above their effective ceiling for each market and month."""
    with_ceiling_df = with_effective_ceiling(
        priced_quotes(quotes_df, "market_id", "price_date"), current_df
    )
    price = F.col("price")
    ceiling = F.col("ceiling_price")
    return with_ceiling_df.groupBy(
        "market_id", month_start("price_date").alias("month_start")
    ).agg(
        F.count("*").alias("quote_count"),
        F.count(ceiling).alias("judged_quotes"),
        F.count_if(price > ceiling).alias("over_ceiling"),
        F.count_if(exceeds_ceiling(price, ceiling, threshold_pct)).alias(
            "over_threshold"
        ),
    )


def quote_quantiles(quotes_df: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 prices for each commodity, per month and overall.

    The overall row has a null ``month_start``.
    """
    with_month_df = priced_quotes(quotes_df, "commodity_id", "price_date").withColumn(
        "month_start", month_start("price_date")
    )
    groups = with_month_df.groupingSets(
        [["commodity_id", "month_start"], ["commodity_id"]],
        "commodity_id",
        "month_start",
    )
    quantiles = F.percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return groups.agg(
        F.count("*").alias("quote_count"),
        quantiles[0].alias("p10"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p90"),
    )


def estimate_reporting_markets(
    quotes_df: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate how many distinct markets quoted each commodity in the trailing ``window_days``.

    Each day's markets are reduced to a HyperLogLog sketch, and the window merges only sketches.
    """
    daily_df = (
        deduplicate_quotes(quotes_df, "commodity_id", "price_date", "market_id")
        .groupBy("commodity_id", "price_date")
        .agg(
            F.count("*").alias("quotes"),
            F.hll_sketch_agg("market_id", SKETCH_SIZE_LOG2).alias("markets"),
        )
    )
    commodity_window = Window.partitionBy("commodity_id").orderBy(
        F.unix_date("price_date")
    )
    trailing_window = commodity_window.rangeBetween(1 - window_days, 0)
    return daily_df.select(
        "commodity_id",
        "price_date",
        F.sum("quotes").over(trailing_window).alias("quote_count"),
        F.hll_sketch_estimate(F.hll_union_agg("markets").over(trailing_window)).alias(
            "market_estimate"
        ),
    )


def sample_for_inspection(
    quotes_df: DataFrame, samples_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random sample of quotes stratified by province and month, with sampling weights.

    Quotes are ordered by a seeded hash of their id, so the same seed gives the same sample
    regardless of row order, partitioning or task retries.
    """
    stratum_key = ["area_id", "month_start"]
    month = month_start("price_date").alias("month_start")
    population_df = deduplicate_quotes(quotes_df, "area_id", "price_date").select(
        "quote_id", "area_id", month, "commodity_id", "price"
    )
    sampling_hash = F.xxhash64(F.lit(seed), "quote_id")
    sample_df = keep_top_n_per_key(
        population_df, stratum_key, [sampling_hash, "quote_id"], samples_per_stratum
    )
    stratum_sizes_df = population_df.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    stratum_size = F.col("stratum_size")
    weight = stratum_size / F.least(stratum_size, F.lit(samples_per_stratum))
    return sample_df.join(stratum_sizes_df, stratum_key).select(
        *population_df.columns, stratum_size, weight.alias("weight")
    )
