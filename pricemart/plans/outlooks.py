"""Publish model forecasts for the coming week and backtest their accuracy."""

from pyspark.sql import DataFrame

from pricemart.models.forecast import PriceForecaster
from pricemart.models.intervention import InterventionModel
from pricemart.workspace import run_concurrently


def publish_price_outlook(prices: DataFrame, location: str) -> DataFrame:
    """Overwrite ``price_outlook`` with next week's forecasts and return last week's backtest."""
    return _publish(PriceForecaster(prices), prices, f"{location}/price_outlook")


def publish_intervention_outlook(
    prices: DataFrame, provinces: DataFrame, location: str
) -> DataFrame:
    """Replace ``intervention_outlook`` by the latest day's chances; returns the backtest."""
    model = InterventionModel(prices, provinces)
    return _publish(model, prices, f"{location}/intervention_outlook")


def _publish(
    model: PriceForecaster | InterventionModel, prices: DataFrame, path: str
) -> DataFrame:
    backtest, _ = run_concurrently(
        prices.sparkSession,
        model.backtest,
        lambda: model.outlook().write.parquet(path, mode="overwrite"),
    )
    return backtest
