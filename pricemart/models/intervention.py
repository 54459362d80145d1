"""Predict the probability that a province's price is rated for intervention a week later.

The model is a frequency table keyed by current rating, current gap to the price ceiling and the
series' baseline gap. Sparse cells are smoothed towards their coarser parent cell. Training is one
aggregation, and the table has at most a few thousand rows regardless of training set size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.status import INTERVENE, UNKNOWN, status_color
from pricemart.models.features import clamp, trailing_mean
from pricemart.operators.current import (
    SERIES_KEY,
    filter_to_provinces,
    series_range_window,
)
from pricemart.workspace import materialize

LEAD_DAYS = 7
BASELINE_GAP_ROWS = 56
MAX_GAP_PCT = 25

# Ordered coarse to fine. Each cell uses its parent's estimate as a prior of weight PRIOR_EXAMPLES.
FEATURE_COLUMNS = ["status_id", "gap_band", "usual_gap_band"]
PRIOR_EXAMPLES = 30


class InterventionModel:
    """Model trained on the rated province rows of ``current`` that are rated again a week later."""

    def __init__(self, current: DataFrame, provinces: DataFrame):
        rated_prices = filter_to_provinces(current, provinces).filter(
            F.col("status_id") != UNKNOWN
        )
        self._rows = materialize(_with_features(rated_prices), "intervention-examples")
        self._examples = self._rows.filter(F.col("turned_red").isNotNull())

    def backtest(self) -> DataFrame:
        """Score the last week of labelled examples with a model trained on the earlier ones."""
        is_held_out = F.datediff(_latest_day(self._examples), "price_date") < LEAD_DAYS
        return _score(
            self._examples.filter(is_held_out), self._examples.filter(~is_held_out)
        )

    def outlook(self) -> DataFrame:
        """Score the latest day's unlabelled rows with a model trained on all examples."""
        latest_df = self._rows.filter(F.col("price_date") == _latest_day(self._rows))
        return _score(latest_df, self._examples).drop("turned_red")


def _latest_day(df: DataFrame) -> Column:
    return F.lit(df.agg(F.max("price_date")).first()[0]).cast("date")


def _with_features(rated_prices: DataFrame) -> DataFrame:
    gap = clamp(F.col("disparity_pct"), MAX_GAP_PCT)
    baseline_gap = trailing_mean(gap, BASELINE_GAP_ROWS)
    future_status = F.max("status_id").over(
        series_range_window().rangeBetween(LEAD_DAYS, LEAD_DAYS)
    )
    # Null (unpublished) gaps go into a sentinel band outside the normal range.
    null_band = F.lit(MAX_GAP_PCT + 1)
    return rated_prices.select(
        *SERIES_KEY,
        "price_date",
        "status_id",
        F.coalesce(F.floor(gap), null_band).alias("gap_band"),
        F.coalesce(F.floor(baseline_gap / 2), null_band).alias("usual_gap_band"),
        (future_status == INTERVENE).alias("turned_red"),
    )


def _score(df: DataFrame, train_df: DataFrame) -> DataFrame:
    agg_exprs = [F.count("*").alias("seen"), F.count_if("turned_red").alias("red")]
    cells = materialize(
        train_df.groupBy(*FEATURE_COLUMNS).agg(*agg_exprs), "intervention-cells"
    )
    df = df.withColumn("probability", F.lit(0.5))
    for depth in range(1, len(FEATURE_COLUMNS) + 1):
        keys = FEATURE_COLUMNS[:depth]
        prior_weight = 2 if depth == 1 else PRIOR_EXAMPLES
        counts = cells.groupBy(*keys).agg(
            F.sum("seen").alias("seen"), F.sum("red").alias("red")
        )
        smoothed = (F.col("red") + prior_weight * F.col("probability")) / (
            F.col("seen") + prior_weight
        )
        df = (
            df.join(F.broadcast(counts), keys, "left")
            .withColumn("probability", F.coalesce(smoothed, "probability"))
            .drop("seen", "red")
        )
    color = status_color(F.col("status_id")).alias("color")
    return df.select(*SERIES_KEY, "price_date", color, "turned_red", "probability")
