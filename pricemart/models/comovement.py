"""Co-movement of daily log returns across provinces."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.operators.areas import province_prices, with_producer_flag
from pricemart.operators.current import filter_positive_prices
from pricemart.operators.series import with_daily_log_return

PAIR_KEY = ["commodity_id", "area_a", "area_b"]
PAIR_SUM_COLUMNS = ["days", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]
MIN_SHARED_DAYS = 14

# Variance below this fraction of the mean square is rounding error, so values count as constant.
EPSILON = 1e-12


def province_correlations(
    current: DataFrame, provinces: DataFrame, min_shared_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Correlate the returns of each province pair over their shared days, per commodity."""
    is_pair = F.col("area_a") < F.col("area_b")
    has_min_overlap = F.col("shared_days") >= min_shared_days
    return _compute_correlations(current, provinces).filter(is_pair & has_min_overlap)


def _compute_correlations(current: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute correlations for province pairs that share a day, plus every self-pair.

    To avoid a self-join, each commodity-year is pivoted to a matrix of at most 366 days by
    provinces. Four matrix products give all pairwise sums, which Spark aggregates across years.
    """
    returns = with_daily_log_return(province_prices(current, provinces)).select(
        "commodity_id",
        F.year("price_date").alias("year"),
        F.dayofyear("price_date").alias("day"),
        "area_id",
        "move",
    )
    schema = [f"{name} bigint" for name in PAIR_KEY] + [
        f"{name} double" for name in PAIR_SUM_COLUMNS
    ]
    yearly_sums = returns.groupBy("commodity_id", "year").applyInArrow(
        _compute_pair_sums, ", ".join(schema)
    )
    sums = yearly_sums.groupBy(*PAIR_KEY).agg(
        *[F.sum(name).alias(name) for name in PAIR_SUM_COLUMNS]
    )

    def scaled_cov(x: str, y: str) -> Column:
        return F.col("days") * F.col(f"sum_{x}{y}") - F.col(f"sum_{x}") * F.col(
            f"sum_{y}"
        )

    def has_variance(x: str) -> Column:
        return scaled_cov(x, x) > EPSILON * F.col("days") * F.col(f"sum_{x}{x}")

    pearson = scaled_cov("a", "b") / F.sqrt(scaled_cov("a", "a") * scaled_cov("b", "b"))
    return sums.select(
        *PAIR_KEY,
        F.col("days").cast("bigint").alias("shared_days"),
        F.when(has_variance("a") & has_variance("b"), pearson).alias("correlation"),
    )


def _compute_pair_sums(year: pa.Table) -> pa.Table:
    areas, area_idx = np.unique(year["area_id"].to_numpy(), return_inverse=True)
    days, day_idx = np.unique(year["day"].to_numpy(), return_inverse=True)
    returns = np.full((len(days), len(areas)), np.nan)
    returns[day_idx, area_idx] = year["move"].to_numpy()
    present = np.isfinite(returns).astype(float)
    returns = np.nan_to_num(returns)
    shared_days = present.T @ present
    sums = returns.T @ present
    squares = (returns**2).T @ present
    a, b = np.nonzero(np.triu(shared_days + np.eye(len(areas))))
    commodity_ids = np.full(len(a), year["commodity_id"][0].as_py())
    totals = [shared_days[a, b], sums[a, b], sums[b, a], squares[a, b], squares[b, a]]
    products = (returns.T @ returns)[a, b]
    return pa.table(
        [commodity_ids, areas[a], areas[b], *totals, products],
        PAIR_KEY + PAIR_SUM_COLUMNS,
    )


def price_regions(
    current: DataFrame,
    provinces: DataFrame,
    min_correlation: float = 0.75,
    min_shared_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Find the connected components of strongly correlated provinces for each commodity.

    A region's ID is its lowest area ID. A commodity's graph has one node per province regardless
    of data volume, so a single task can compute its components.
    """
    is_edge = (F.col("shared_days") >= min_shared_days) & (
        F.col("correlation") >= min_correlation
    )
    links = _compute_correlations(current, provinces).filter(
        is_edge | (F.col("area_a") == F.col("area_b"))
    )
    schema = "commodity_id bigint, area_id bigint, region_id bigint, region_size bigint"
    return (
        links.select(PAIR_KEY)
        .groupBy("commodity_id")
        .applyInArrow(_label_components, schema)
    )


def _label_components(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["area_a"].to_numpy(), links["area_b"].to_numpy()])
    areas, (a, b) = np.unique(endpoints, return_inverse=True)
    labels = np.arange(len(areas))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
    return pa.table(
        {
            "commodity_id": np.full(len(areas), links["commodity_id"][0].as_py()),
            "area_id": areas,
            "region_id": areas[labels],
            "region_size": np.bincount(labels)[labels],
        }
    )


def price_pass_through(
    current: DataFrame, provinces: DataFrame, min_days: int = 10
) -> DataFrame:
    """Estimate price pass-through from producing to consuming provinces for each commodity.

    The mean consumer return is regressed on the mean producer return for the same day and the
    previous day. The fit is null where it has no unique solution.
    """
    returns = with_daily_log_return(
        with_producer_flag(filter_positive_prices(current), provinces)
    )
    daily_returns = returns.groupBy("commodity_id", "price_date").agg(
        F.avg(F.when(~F.col("produces"), F.col("move"))).alias("consumer"),
        F.avg(F.when(F.col("produces"), F.col("move"))).alias("today"),
    )
    date_window = Window.partitionBy("commodity_id").orderBy(F.unix_date("price_date"))
    observations = daily_returns.withColumn(
        "before", F.max("today").over(date_window.rangeBetween(-1, -1))
    ).dropna()

    def has_variance(name: str) -> Column:
        return F.var_pop(name) > EPSILON * F.avg(F.col(name) ** 2)

    var_today = F.var_pop("today")
    var_lag = F.var_pop("before")
    cov_today_lag = F.covar_pop("today", "before")
    cov_y_today = F.covar_pop("consumer", "today")
    cov_y_lag = F.covar_pop("consumer", "before")
    determinant = var_today * var_lag - cov_today_lag**2
    is_full_rank = (
        has_variance("today")
        & has_variance("before")
        & (determinant > EPSILON * var_today * var_lag)
    )
    divisor = F.when(is_full_rank, determinant)
    same_day = (cov_y_today * var_lag - cov_y_lag * cov_today_lag) / divisor
    next_day = (cov_y_lag * var_today - cov_y_today * cov_today_lag) / divisor
    intercept = (
        F.avg("consumer") - same_day * F.avg("today") - next_day * F.avg("before")
    )
    r_squared = F.try_divide(
        same_day * cov_y_today + next_day * cov_y_lag, F.var_pop("consumer")
    )
    fits = observations.groupBy("commodity_id").agg(
        F.count("*").alias("day_count"),
        intercept.alias("intercept"),
        same_day.alias("same_day"),
        next_day.alias("next_day"),
        F.when(has_variance("consumer"), r_squared).alias("r_squared"),
    )
    return fits.filter(F.col("day_count") >= min_days)
