"""Price forecasts for the coming week.

A log price is modelled as its commodity's weekday effect plus a level that reverts to its trailing
means. Reversion rates are fitted with one small regression per horizon, pooled across all series.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.models.features import SPIKE_THRESHOLD, clamp, despike, trailing_mean
from pricemart.operators.current import (
    PRICE_KEY,
    SERIES_KEY,
    days_since_previous,
    series_window,
    filter_positive_prices,
)
from pricemart.operators.ordering import keep_top_n_per_key
from pricemart.workspace import materialize

HORIZON_DAYS = 7
ACTIVE_DAYS = 14
MEAN_ROWS = (7, 28, 91)

# Log price changes are clamped to this limit so data entry errors and shocks don't skew the fit.
MAX_CHANGE = 0.15
# Regularization: with little history, these shrink the model towards a last-price forecast.
WEEKDAY_PRIOR_WEEKS = 4
RIDGE = 0.05


class PriceForecaster:
    """Forecast prices from any origin date in ``current``, without using data after that date."""

    def __init__(self, current: DataFrame):
        self._history = materialize(
            _history(filter_positive_prices(current)), "forecast-history"
        )
        self.latest_day: date = (
            self._history.agg(F.max("price_date")).first()[0] or date.today()
        )

    def outlook(self) -> DataFrame:
        """Forecast the week after the latest price date."""
        return self.forecast(self.latest_day)

    def backtest(self) -> DataFrame:
        """Forecast the latest week from earlier data and join ``actual_price`` for comparison."""
        origin = self.latest_day - timedelta(HORIZON_DAYS)
        actuals = self._history.filter(F.col("price_date") > origin).select(
            *SERIES_KEY,
            F.col("price_date").alias("forecast_date"),
            F.col("avg_price").alias("actual_price"),
        )
        joined = self.forecast(origin).join(
            actuals, [*SERIES_KEY, "forecast_date"], "left"
        )
        return joined.select(
            *SERIES_KEY, "forecast_date", "last_price", "actual_price", "forecast_price"
        )

    def forecast(self, origin: date) -> DataFrame:
        """Forecast the week after ``origin`` for series priced in the ``ACTIVE_DAYS`` up to it."""
        history = self._history.filter(F.col("price_date") <= origin)
        weekday_effects = materialize(
            _estimate_weekday_effects(history), "weekday-effects"
        )
        examples = history.join(weekday_effects, "commodity_id").select(
            "*", F.inline("later")
        )
        reversion_rates = _fit_pulls(examples.filter(F.col("target_date") <= origin))
        recent_prices = history.filter(
            F.col("price_date") > origin - timedelta(ACTIVE_DAYS)
        )
        forecast_dates = F.sequence(
            F.date_add(F.lit(origin), 1), F.date_add(F.lit(origin), HORIZON_DAYS)
        )
        days_ahead = F.least(
            F.datediff("forecast_date", "price_date"), F.lit(HORIZON_DAYS)
        )
        drift = sum(
            F.element_at(F.lit(rates_by_horizon), days_ahead) * gap
            for rates_by_horizon, gap in zip(
                reversion_rates.T.tolist(), _trailing_mean_gaps()
            )
        )
        return (
            _get_forecast_origins(recent_prices)
            .join(weekday_effects, "commodity_id")
            .withColumn("forecast_date", F.explode(forecast_dates))
            .select(
                *SERIES_KEY,
                "forecast_date",
                F.col("avg_price").alias("last_price"),
                F.exp(
                    _deseasonalized_level() + drift + _weekday_effect("forecast_date")
                ).alias("forecast_price"),
            )
        )


def _history(prices: DataFrame) -> DataFrame:
    """Build backward-looking features and the training targets (``later``) for each price."""
    window = series_window()
    log_price = F.col("log_price")
    target = F.struct(
        F.col("price_date").alias("target_date"), log_price.alias("target")
    )
    targets = F.array(
        *[F.lead(target, offset + 1).over(window) for offset in range(HORIZON_DAYS)]
    )
    log_return = F.when(
        days_since_previous() == 1, log_price - F.lag(log_price).over(window)
    )
    return prices.withColumn("log_price", despike(F.ln("avg_price"), (-1, -2))).select(
        *PRICE_KEY,
        "avg_price",
        log_price,
        clamp(log_return, MAX_CHANGE).alias("move"),
        *[trailing_mean(log_price, size).alias(f"mean_{size}") for size in MEAN_ROWS],
        targets.alias("later"),
    )


def _get_forecast_origins(recent_prices: DataFrame) -> DataFrame:
    """Return the latest row per series, preferring rows that are not data entry errors.

    ``avg_price`` is always the last reported price, even if that price is an outlier.
    """
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "is_sound": F.abs(F.col("log_price") - F.ln("avg_price")) < SPIKE_THRESHOLD,
        "avg_price": F.last("avg_price").over(full_window),
    }
    return keep_top_n_per_key(
        recent_prices.withColumns(columns),
        SERIES_KEY,
        [F.desc("is_sound"), F.desc("price_date")],
    )


def _estimate_weekday_effects(history: DataFrame) -> DataFrame:
    """Estimate each commodity's ``weekdays`` array of seven log price effects, Monday first."""
    mean_returns = [
        F.coalesce(
            F.avg(F.when(F.weekday("price_date") == day, F.col("move"))), F.lit(0.0)
        )
        for day in range(7)
    ]
    weeks = F.datediff(F.max("price_date"), F.min("price_date")) / 7
    commodity_stats = history.groupBy("commodity_id").agg(
        F.array(*mean_returns).alias("moves"),
        (weeks / (weeks + WEEKDAY_PRIOR_WEEKS)).alias("trust"),
    )
    # Cumulative sum of the mean weekday returns, detrended and then centred on zero.
    effects_sql = """transform(sequence(0, 6), day -> trust * aggregate(
        sequence(0, 6), 0D, (effect, back) -> effect + moves[pmod(day - back, 7)] * (3 - back) / 7
    ))"""
    return commodity_stats.select("commodity_id", F.expr(effects_sql).alias("weekdays"))


def _weekday_effect(day: str) -> Column:
    return F.get("weekdays", F.weekday(day))


def _deseasonalized_level() -> Column:
    return F.col("log_price") - _weekday_effect("price_date")


def _trailing_mean_gaps() -> list[Column]:
    return [
        clamp(F.col(f"mean_{size}") - _deseasonalized_level(), MAX_CHANGE)
        for size in MEAN_ROWS
    ]


def _fit_pulls(examples: DataFrame) -> np.ndarray:
    """Fit reversion rates per horizon: the fraction of the gap to each trailing mean that closes."""
    change = clamp(
        F.col("target") - _weekday_effect("target_date") - _deseasonalized_level(),
        MAX_CHANGE,
    )
    num_features = len(MEAN_ROWS)
    train_df = examples.select(
        F.datediff("target_date", "price_date").alias("days_ahead"),
        *[
            value.alias(f"x{index}")
            for index, value in enumerate([*_trailing_mean_gaps(), change])
        ],
    )
    products = [
        F.expr(f"sum(x{i} * x{j})")
        for i in range(num_features)
        for j in range(num_features + 1)
    ]
    by_horizon = train_df.filter(F.col("days_ahead") <= HORIZON_DAYS).groupBy(
        "days_ahead"
    )
    reversion_rates = np.zeros((HORIZON_DAYS, num_features))
    for days_ahead, *sums in by_horizon.agg(*products).collect():
        normal_equations = np.reshape(sums, (num_features, num_features + 1))
        regularized_gram = normal_equations[:, :-1] + RIDGE * np.eye(num_features)
        reversion_rates[days_ahead - 1] = np.linalg.solve(
            regularized_gram, normal_equations[:, -1]
        )
    return reversion_rates
