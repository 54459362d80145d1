"""Weekly market prices with data entry errors removed by iterative sigma clipping.

Quotes are first aggregated into a price histogram. Each iteration is then one aggregation over the
weeks that haven't converged, so no task holds a whole week. Bounds use exact integer arithmetic:
nine equal quotes put a tenth at exactly three sigma, where floating-point comparison is unreliable.
"""

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import week_start
from pricemart.operators.quotes import priced_quotes
from pricemart.workspace import materialize

WEEK_KEY = ["commodity_id", "week_start"]
RESULT_COLUMNS = ["quote_count", "kept_count", "round_count", "mean_price"]
CLIP_SIGMAS = 3


def clipped_quote_means(quotes_df: DataFrame) -> DataFrame:
    """Compute each commodity's weekly mean price after iterative three-sigma clipping."""
    histogram_df = materialize(
        priced_quotes(quotes_df, "commodity_id", "price_date")
        .groupBy("commodity_id", week_start("price_date").alias("week_start"), "price")
        .agg(F.count("*").alias("quotes")),
        "price-histogram",
    )
    return reduce(DataFrame.unionByName, _clip_until_converged(histogram_df))


def compute_clip_bounds(count: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the min and max integers within ``CLIP_SIGMAS`` standard deviations of the mean."""
    scaled_half_width = math.isqrt(CLIP_SIGMAS**2 * (count * sum_squares - total**2))
    return -((scaled_half_width - total) // count), (total + scaled_half_width) // count


def _clip_until_converged(histogram_df: DataFrame) -> list[DataFrame]:
    """Clip iteratively, returning one DataFrame per iteration with the weeks that converged."""

    @F.pandas_udf("low bigint, high bigint")
    def clip_bounds_udf(
        count: pd.Series, total: pd.Series, sum_squares: pd.Series
    ) -> pd.DataFrame:
        bounds = [
            compute_clip_bounds(*map(int, stats))
            for stats in zip(count, total, sum_squares)
        ]
        return pd.DataFrame(bounds, columns=["low", "high"])

    price = F.col("price")
    lower_bound = F.col("kept.low")
    upper_bound = F.col("kept.high")
    weighted_price = F.col("quotes").cast("decimal(16, 0)") * price
    has_converged = (lower_bound <= F.col("lowest")) & (F.col("highest") <= upper_bound)
    remaining_df = histogram_df.withColumn("n", F.lit(None).cast("bigint"))
    converged_dfs = []
    while True:
        stats_df = remaining_df.groupBy(*WEEK_KEY).agg(
            F.coalesce(F.max("n"), F.sum("quotes")).alias("quote_count"),
            F.sum("quotes").alias("kept_count"),
            F.sum(weighted_price).alias("total"),
            F.sum(weighted_price * price).alias("squares"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
        )
        derived_columns = {
            "kept": clip_bounds_udf("kept_count", "total", "squares"),
            "round_count": F.lit(len(converged_dfs)),
            "mean_price": F.col("total").cast("double") / F.col("kept_count"),
        }
        iteration_df = materialize(
            stats_df.withColumns(derived_columns), "clipping-pass"
        )
        converged_dfs.append(
            iteration_df.where(has_converged).select(*WEEK_KEY, *RESULT_COLUMNS)
        )
        unconverged_df = iteration_df.where(~has_converged).select(
            *WEEK_KEY,
            F.col("quote_count").alias("n"),
            F.greatest(lower_bound, "lowest").alias("low"),
            F.least(upper_bound, "highest").alias("high"),
        )
        if unconverged_df.isEmpty():
            return converged_dfs
        remaining_df = histogram_df.join(unconverged_df, WEEK_KEY).where(
            "price BETWEEN low AND high"
        )
