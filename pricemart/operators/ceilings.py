"""Reports on ceilings and their breaches. ``current_df`` is the output of ``current_prices``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.dates import month_start
from pricemart.functions.status import ALERT, INTERVENE, SAFE, UNKNOWN, status_label
from pricemart.operators.current import (
    COMMODITY_DAY_KEY,
    PRICE_KEY,
    SERIES_KEY,
    days_since_previous,
    filter_to_provinces,
    series_range_window,
    series_window,
    filter_positive_prices,
)
from pricemart.operators.ordering import keep_top_n_per_key
from pricemart.operators.star import dim_area, dim_commodity


def ceiling_breaches(
    current_df: DataFrame, provinces_df: DataFrame, commodities_df: DataFrame
) -> DataFrame:
    """Return the prices that the feed rates above their ceiling, with area and commodity names.

    This uses the published status. Where that is stale, ``excess`` can be zero or negative.
    """
    return (
        current_df.filter(_is_breach())
        .join(dim_commodity(commodities_df), "commodity_id", "left")
        .join(dim_area(provinces_df), "area_id", "left")
        .select(
            *PRICE_KEY,
            "area_name",
            "commodity_name",
            status_label(F.col("status_id")).alias("status"),
            "avg_price",
            "ceiling_price",
            (F.col("avg_price").cast("bigint") - F.col("ceiling_price")).alias(
                "excess"
            ),
        )
    )


def _is_breach() -> Column:
    return F.col("status_id").isin(ALERT, INTERVENE)


def _filter_positive_ceilings(current_df: DataFrame) -> DataFrame:
    return current_df.filter(F.col("ceiling_price") > 0)


def breach_episodes(current_df: DataFrame) -> DataFrame:
    """Group consecutive days rated above the ceiling into episodes. A missing day ends one."""
    window = series_window()
    is_safe_next_day = (
        F.lead("price_date").over(window) == F.date_add("price_date", 1)
    ) & (F.lead("status_id").over(window) == SAFE)
    breaches_df = current_df.withColumn("safe_tomorrow", is_safe_next_day).filter(
        _is_breach()
    )
    # Gaps and islands: the date minus the row number is constant within an episode.
    episode_id = F.unix_date("price_date") - F.row_number().over(window)
    earliest_peak_sort_key = F.col("avg_price").cast("bigint") * 2**31 - F.unix_date(
        "price_date"
    )
    return (
        breaches_df.withColumn("spell", episode_id)
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.count_if(F.col("status_id") == INTERVENE).alias("red_days"),
            F.max("avg_price").alias("peak_price"),
            F.max_by("price_date", earliest_peak_sort_key).alias("peak_date"),
            (F.count_if("safe_tomorrow") > 0).alias("recovered"),
        )
        .drop("spell")
    )


def ceiling_history(current_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of ceilings. ``valid_to`` is the next period's start date."""
    window = series_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_df = _filter_positive_ceilings(current_df).withColumns(
        {
            "previous_ceiling": F.lag("ceiling_price").over(window),
            "day_no": F.row_number().over(window),
            "series_days": F.count("*").over(unbounded_window),
        }
    )
    next_start = F.coalesce(F.lead("day_no").over(window), F.col("series_days") + 1)
    return daily_df.filter(~F.equal_null("ceiling_price", "previous_ceiling")).select(
        *SERIES_KEY,
        F.col("price_date").alias("valid_from"),
        F.lead("price_date").over(window).alias("valid_to"),
        "ceiling_price",
        "previous_ceiling",
        (next_start - F.col("day_no")).alias("day_count"),
    )


def ceiling_change_impact(current_df: DataFrame, window_days: int = 14) -> DataFrame:
    """Compare prices and breaches in the ``window_days`` before and after each ceiling change.

    The change date belongs to the "after" period.
    """
    window = series_range_window()
    frame_bounds = {"before": (-window_days, -1), "after": (0, window_days - 1)}
    measures = {
        "days": F.count("*"),
        "mean": F.avg("avg_price"),
        "breaches": F.count_if(F.col("avg_price") > F.col("ceiling_price")),
    }
    comparison_df = _filter_positive_ceilings(
        filter_positive_prices(current_df)
    ).select(
        *SERIES_KEY,
        F.col("price_date").alias("change_date"),
        F.lag("ceiling_price").over(window).alias("old_ceiling"),
        F.col("ceiling_price").alias("new_ceiling"),
        *[
            measure.over(window.rangeBetween(*bounds)).alias(f"{name}_{period}")
            for name, measure in measures.items()
            for period, bounds in frame_bounds.items()
        ],
    )
    return comparison_df.filter(F.col("old_ceiling") != F.col("new_ceiling"))


def top_disparity_provinces(
    current_df: DataFrame, provinces_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` provinces above the ceiling per commodity and day, by price ratio."""
    price = F.col("avg_price")
    ceiling = F.col("ceiling_price")
    above_ceiling_df = _filter_positive_ceilings(
        filter_to_provinces(current_df, provinces_df)
    ).filter(price > ceiling)
    ranked_df = keep_top_n_per_key(
        above_ceiling_df.withColumn("price_ratio", price / ceiling),
        COMMODITY_DAY_KEY,
        [F.desc("price_ratio"), "area_id"],
        n,
    )
    return ranked_df.select(
        *COMMODITY_DAY_KEY,
        "rank_no",
        "area_id",
        "avg_price",
        "ceiling_price",
        "price_ratio",
    )


def status_transitions(current_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Count province status transitions between consecutive calendar days, per commodity."""
    previous_status = F.when(
        days_since_previous() == 1, F.lag("status_id").over(series_window())
    )
    counts_df = (
        filter_to_provinces(current_df, provinces_df)
        .withColumn("from_status_id", previous_status)
        .dropna(subset="from_status_id")
        .groupBy(
            "commodity_id", "from_status_id", F.col("status_id").alias("to_status_id")
        )
        .agg(F.count("*").alias("transition_count"))
    )
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("commodity_id", "from_status_id")
    )
    return counts_df.withColumn("share", F.col("transition_count") / from_status_total)


def status_cube(
    current_df: DataFrame, provinces_df: DataFrame, commodities_df: DataFrame
) -> DataFrame:
    """Count statuses by month, sector and province, with all subtotals.

    ``rolled_up`` is the grouping id bitmask: 4 for month, 2 for sector and 1 for province. Daily
    rows are pre-aggregated, so the cube's eightfold expansion applies only to monthly rows.
    """
    status_by_column = {
        "safe_rows": SAFE,
        "alert_rows": ALERT,
        "intervene_rows": INTERVENE,
        "unknown_rows": UNKNOWN,
    }
    status_id = F.col("status_id")
    monthly_df = (
        filter_to_provinces(current_df, provinces_df)
        .groupBy(month_start("price_date").alias("month_start"), *SERIES_KEY)
        .agg(
            F.count("*").alias("fact_rows"),
            *[
                F.count_if(status_id == status).alias(name)
                for name, status in status_by_column.items()
            ],
        )
    )
    dimensions = ["month_start", "sector_name", "area_id"]
    cube_df = (
        monthly_df.join(dim_commodity(commodities_df), "commodity_id", "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in ["fact_rows", *status_by_column]],
            F.count_distinct("commodity_id").alias("commodity_count"),
        )
    )
    return cube_df.select(
        "rolled_up", *dimensions, "fact_rows", *status_by_column, "commodity_count"
    )
