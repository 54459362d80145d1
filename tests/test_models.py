"""Test models against reference implementations, injected effects and held-out synthetic prices."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemart.models import clustering, forecast
from pricemart.models.forecast import PriceForecaster
from pricemart.models.imputation import impute_prices
from pricemart.models.intervention import InterventionModel
from pricemart.operators.current import filter_positive_prices
from pricemart.operators.series import smooth_prices
from pricemart.plans.outlooks import publish_intervention_outlook, publish_price_outlook
from pricemart.queries import modelling
from pricemart.queries.common import (
    CURRENT_PRICES_CTE,
    SERIES_WINDOW,
    read_current_prices,
    table,
)
from tests.support import (
    assert_matches_sql,
    day,
    make_df,
    collect_rows,
    run_sql,
    collect_values,
    write_series,
)


@pytest.fixture
def rng():
    return np.random.default_rng(5)


@pytest.fixture(params=["odd_tables", "medium_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables_of(tmp_path_factory):
    return lambda *args: write_series(tmp_path_factory.mktemp("series"), *args)


def build_price_path(log_returns, start=1_000_000):
    return start * np.exp(np.cumsum(log_returns))


def median_relative_error(df, estimate_col, actual_col):
    return df.agg(F.median(F.abs(F.col(estimate_col) / F.col(actual_col) - 1))).first()[
        0
    ]


def all_finite_and_positive(df, column):
    values = df.toArrow()[column].to_numpy()
    return np.isfinite(values).all() and (values > 0).all()


@pytest.mark.parametrize("weight", [0.3, 0.99])
def test_smoothing_matches_ewma_recurrence_on_long_series(
    spark, tables_of, rng, weight
):
    prices = rng.choice([1, 20_000, 21_000, 2**31 - 1], 3000, p=[0.1, 0.4, 0.49, 0.01])
    expected = [float(prices[0])]
    for price in prices[1:]:
        expected.append(weight * price + (1 - weight) * expected[-1])
    smoothed = smooth_prices(read_current_prices(spark, tables_of({1: prices})), weight)
    assert collect_values(smoothed, "smoothed_price", "price_date") == pytest.approx(
        expected, rel=1e-12
    )


def test_regions_are_connected_components(spark, tables_of, rng):
    factor_x, factor_y, independent_returns = rng.normal(0, 0.01, (3, 400))
    chain = {
        area: build_price_path(np.cos(angle) * factor_x + np.sin(angle) * factor_y)
        for area, angle in zip([5, 2, 4, 3], np.radians([0, 30, 60, 90]))
    }
    tables = tables_of(
        chain | {1: build_price_path(independent_returns), 6: [500] * 400, 7: [500]}
    )
    regions = modelling.price_regions(spark, tables)
    assert collect_values(regions, "region_id", "area_id") == [1, 2, 2, 2, 2, 6, 7]
    assert collect_values(regions, "region_size", "area_id") == [1, 4, 4, 4, 4, 1, 1]


def test_correlation_is_null_for_constant_returns(spark, tables_of, rng):
    tables = tables_of(
        {1: 2 ** np.arange(25), 2: build_price_path(rng.normal(0, 0.01, 25))}
    )
    result = modelling.province_price_correlation(spark, tables)
    assert collect_rows(result) == {(7, 1, 2, 24, None): 1}


def test_pass_through_matches_least_squares_fit(spark, tables_of, rng):
    shocks = rng.normal(0, 0.02, 60)
    producer = build_price_path(shocks).round()
    consumer = build_price_path(
        0.5 * shocks + 0.3 * np.roll(shocks, 1) + rng.normal(0.001, 0.004, 60)
    ).round()
    x = np.diff(np.log(producer))
    y = np.diff(np.log(consumer))[1:]
    fit, (rss,), *_ = np.linalg.lstsq(np.column_stack([np.ones(58), x[1:], x[:-1]]), y)
    tables = tables_of({1: producer, 2: consumer}, [1])
    (result,) = modelling.price_pass_through(spark, tables).collect()
    assert list(result) == pytest.approx([7, 58, *fit, 1 - rss / (y.var() * 58)])


@pytest.mark.parametrize(
    "producer, consumer, fit",
    [
        ([500] * 20, range(500, 520), (None,) * 4),
        (2 ** np.arange(20), range(500, 520), (None,) * 4),
        ([500, 600] * 10, range(500, 520), (None,) * 4),
        ([500, 600, 570, 410] * 5, [500] * 20, (0, 0, 0, None)),
    ],
    ids=["flat", "steady growth", "mirror image of yesterday", "flat consumers"],
)
def test_pass_through_without_enough_variation(
    spark, tables_of, producer, consumer, fit
):
    tables = tables_of({1: producer, 2: consumer}, [1])
    result = modelling.price_pass_through(spark, tables)
    assert collect_rows(result) == {(7, 18, *fit): 1}


def test_price_levels_match_fixed_effects_regression(spark, tables_of, rng):
    connected_sets = {
        (1, 2, 3, 4): range(30),
        (5, 6): range(30, 40),
        (7,): range(40, 43),
    }
    series = {
        area: [
            rng.integers(500, 900) if n in days and rng.random() < 0.8 else None
            for n in range(43)
        ]
        for areas, days in connected_sets.items()
        for area in areas
    }
    observations = [
        (a, n, p) for a, prices in series.items() for n, p in enumerate(prices) if p
    ]
    areas, days, prices = map(np.array, zip(*observations))
    design = np.hstack([np.eye(8)[areas], np.eye(43)[days]])
    effects = np.linalg.lstsq(design, np.log(prices))[0]
    centred = [
        effects[a] - effects[list(group)].mean()
        for group in connected_sets
        for a in group
    ]
    result = modelling.province_price_levels(spark, tables_of(series))
    assert collect_values(result, "price_level", "area_id") == pytest.approx(
        np.exp(centred), rel=1e-9
    )
    assert (
        collect_values(result, "row_count", "area_id")
        == np.bincount(areas)[1:].tolist()
    )


def test_backtest_covers_every_active_series(spark, folder, location):
    backtest = publish_price_outlook(read_current_prices(spark, folder), location)
    sql = f"""
        WITH {CURRENT_PRICES_CTE}, dated AS (SELECT *, max(price_date) OVER () - 7 AS cutoff FROM priced),
        active AS (
            SELECT area_id, commodity_id, cutoff + unnest(range(1, 8))::INT AS price_date,
                   arg_max(avg_price, dated.price_date) AS last_price
            FROM dated WHERE cutoff - dated.price_date BETWEEN 0 AND 13 GROUP BY 1, 2, cutoff)
        SELECT area_id, commodity_id, price_date AS forecast_date, last_price,
               avg_price AS actual_price
        FROM active LEFT JOIN priced USING (area_id, commodity_id, price_date)"""
    assert_matches_sql(backtest.drop("forecast_price"), sql, folder)
    outlook = spark.read.parquet(f"{location}/price_outlook")
    assert min(collect_rows(outlook, "forecast_date")) > max(
        collect_rows(backtest, "forecast_date")
    )
    assert all_finite_and_positive(
        backtest, "forecast_price"
    ) and all_finite_and_positive(outlook, "forecast_price")


def test_forecasts_beat_naive_baseline(spark, medium_tables):
    backtest = modelling.forecast_prices(spark, medium_tables)
    naive_error = median_relative_error(backtest, "last_price", "actual_price")
    assert (
        median_relative_error(backtest, "forecast_price", "actual_price") < naive_error
    )


def test_forecasts_learn_weekly_seasonality_despite_outlier(spark, tables_of, rng):
    seasonal_prices = 20_000 * np.tile([1, 1.02, 1.05, 1.08, 1.04, 0.98, 0.95], 30)
    series = {
        area: seasonal_prices * rng.normal(1, 0.002, len(seasonal_prices))
        for area in range(1, 5)
    }
    series[1][-8] *= 10
    backtest = modelling.forecast_prices(spark, tables_of(series)).toPandas()
    np.testing.assert_allclose(
        backtest.forecast_price, backtest.actual_price, rtol=0.025
    )


def test_forecasts_ignore_data_after_origin(spark, tables_of, rng):
    history = {
        area: list(build_price_path(rng.normal(0, 0.01, 50))) for area in range(1, 6)
    }
    with_future = {
        area: prices + [2 * prices[-1], 1, 5] for area, prices in history.items()
    }

    def run_forecast(series):
        result = PriceForecaster(
            read_current_prices(spark, tables_of(series))
        ).forecast(day(49))
        return collect_values(result, "forecast_price", ["area_id", "forecast_date"])

    expected = run_forecast(history)
    assert len(expected) == 35 and run_forecast(with_future) == pytest.approx(
        expected, rel=1e-12
    )


def test_forecaster_trains_on_all_date_pairs_within_a_week(
    spark, tables_of, monkeypatch
):
    pairs = Counter()
    original_fit = forecast._fit_pulls

    def fit_spy(examples):
        pairs.update(collect_rows(examples, "price_date", "target_date"))
        return original_fit(examples)

    monkeypatch.setattr(forecast, "_fit_pulls", fit_spy)
    PriceForecaster(
        read_current_prices(spark, tables_of({1: range(500, 520)}))
    ).forecast(day(15))
    assert pairs == Counter(
        (day(a), day(b)) for b in range(16) for a in range(max(b - 7, 0), b)
    )


TRAINING_EXAMPLES_CTE = f"""{CURRENT_PRICES_CTE},
rated AS (FROM latest SEMI JOIN provinces USING (area_id) WHERE status_id > 0),
examples AS (
    SELECT area_id, commodity_id, t.price_date, t.color, later.color = 'red' AS turned_red,
           t.price_date > max(t.price_date) OVER () - 7 AS held_out
    FROM rated t JOIN rated later USING (area_id, commodity_id)
    WHERE later.price_date = t.price_date + 7)"""


def test_intervention_backtest_scores_last_week_of_examples(spark, folder, location):
    provinces = table(spark, folder, "provinces")
    backtest = publish_intervention_outlook(
        read_current_prices(spark, folder), provinces, location
    )
    sql = f"WITH {TRAINING_EXAMPLES_CTE} SELECT * EXCLUDE held_out FROM examples WHERE held_out"
    assert_matches_sql(backtest.drop("probability"), sql, folder)
    outlook = spark.read.parquet(f"{location}/intervention_outlook")
    assert len(collect_rows(outlook, "price_date")) == 1
    assert all(
        0 < row.probability < 1 for row in backtest.collect() + outlook.collect()
    )


def test_intervention_probabilities_beat_color_only_baseline(spark, medium_tables):
    backtest = modelling.predict_intervention(spark, medium_tables).toPandas()
    sql = f"WITH {TRAINING_EXAMPLES_CTE} SELECT color, avg(turned_red::INT) FROM examples WHERE NOT held_out"
    red_rate_by_color = dict(
        zip(*run_sql(f"{sql} GROUP BY 1", medium_tables).to_pydict().values())
    )
    baseline_error = (
        (backtest.color.map(red_rate_by_color) - backtest.turned_red) ** 2
    ).mean()
    assert (
        (backtest.probability - backtest.turned_red) ** 2
    ).mean() < 0.95 * baseline_error


def test_held_out_labels_do_not_leak_into_model(spark, odd_tables):
    def collect_predictions(prices):
        backtest = InterventionModel(
            prices, table(spark, odd_tables, "provinces")
        ).backtest()
        return collect_rows(backtest.drop("turned_red"))

    prices = read_current_prices(spark, odd_tables)
    is_outcome = (
        F.datediff(F.lit(max(collect_rows(prices, "price_date"))[0]), "price_date") < 7
    )
    modified_status = F.when(is_outcome & (prices.status_id > 0), 3).otherwise(
        prices.status_id
    )
    assert collect_predictions(
        prices.withColumn("status_id", modified_status)
    ) == collect_predictions(prices)


def test_imputation_fills_exactly_the_missing_prices(spark, folder):
    sql = f"""
        WITH {CURRENT_PRICES_CTE}, visible AS (FROM provincial WHERE (day(price_date) + area_id) % 10 <> 0),
        days AS (
            SELECT commodity_id, price_date, median(avg_price) AS day_median
            FROM visible GROUP BY ALL)
        SELECT commodity_id, price_date, area_id, avg_price AS hidden_price, day_median
        FROM days JOIN (SELECT DISTINCT commodity_id, area_id FROM visible) USING (commodity_id)
        ANTI JOIN visible USING (commodity_id, price_date, area_id)
        LEFT JOIN provincial USING (commodity_id, price_date, area_id)"""
    estimates = modelling.impute_missing_prices(spark, folder)
    assert_matches_sql(estimates.drop("estimated_price"), sql, folder)
    assert all_finite_and_positive(estimates, "estimated_price")


def test_imputation_halves_daily_median_baseline_error(spark, medium_tables):
    estimates = modelling.impute_missing_prices(spark, medium_tables)
    baseline_error = median_relative_error(estimates, "day_median", "hidden_price")
    assert (
        median_relative_error(estimates, "estimated_price", "hidden_price")
        < baseline_error / 2
    )


def test_imputation_is_robust_to_outlier(spark, tables_of):
    levels = np.array([1000, 1100, 1200, 1300, 1400, 1500, 1600])
    outlier_series = [None, 2200, 24_000, None, 2800, 3000, None]
    prices = read_current_prices(
        spark, tables_of({1: levels, 2: levels, 3: levels, 4: outlier_series})
    )
    result = collect_values(
        impute_prices(filter_positive_prices(prices)), "estimated_price", "price_date"
    )
    assert result == pytest.approx([2000, 2600, 3200])


def best_k_means_cost(points, rng, num_clusters=5):
    costs = []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(100):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


def test_clustering_converges_near_reference_cost(spark, folder, rng):
    result = modelling.cluster_price_series(spark, folder).toPandas()
    points = result[clustering.SHARE_COLUMNS].to_numpy()
    labels = result.cluster_no.to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert ((points - centroids[labels]) ** 2).sum() <= 1.3 * best_k_means_cost(
        points, rng
    )


@pytest.mark.parametrize("distinct", [0, 1, 5, 6])
def test_rare_distinct_points_form_up_to_k_clusters(spark, distinct):
    points = [(n / 1e6, 0.5) for n in range(distinct) for _ in range(1 if n else 1000)]
    result = clustering.with_clusters(
        make_df(spark, "x double, y double", points), ["x", "y"], 5, 0
    )
    assert set(collect_values(result, "cluster_no", "x")) == set(
        range(1, min(distinct, 5) + 1)
    )


def test_rating_features_compute_color_and_switch_shares(spark, odd_tables):
    sql = f"""
        WITH {CURRENT_PRICES_CTE}, rated AS (
            SELECT *, color <> lag(color) OVER series AS switched
            FROM latest SEMI JOIN provinces USING (area_id) WHERE status_id > 0
            WINDOW {SERIES_WINDOW})
        SELECT area_id, commodity_id, avg((color = 'yellow')::INT) AS alert_share,
               avg((color = 'red')::INT) AS intervene_share, avg(switched::INT) AS switch_share
        FROM rated GROUP BY ALL HAVING count(*) >= 7"""
    provinces = table(spark, odd_tables, "provinces")
    features = clustering.compute_rating_features(
        read_current_prices(spark, odd_tables), provinces
    )
    assert_matches_sql(features, sql, odd_tables)


def test_regime_detection_flags_only_persistent_shifts(spark, tables_of, rng):
    days = np.arange(200)

    def make_series(level=1.0, noise=0.005):
        return 20_000 * level * np.exp(rng.normal(0, 1, len(days)) * noise)

    prices = {
        1: make_series(level=np.where(days < 80, 1, 1.2)),
        2: make_series(level=np.where(days < 120, 1, 0.85)),
        3: make_series(noise=np.where(days < 100, 0.003, 0.04)),
        4: make_series(level=np.where(days == 90, 10, 1)),
        5: make_series(level=np.where((days >= 90) & (days < 96), 1.3, 1)),
        6: make_series(level=np.exp(days * 0.001)),
        7: [20_000] * 200,
        8: [20_000, 40_000],
    }
    result = modelling.detect_price_regime_shifts(spark, tables_of(prices))
    assert collect_rows(result, "area_id", "shift_kind", "direction") == Counter(
        [(1, "level", "up"), (2, "level", "down"), (3, "volatility", "up")]
    )
    rise_date, fall_date, volatility_date = collect_values(
        result, "shift_date", "area_id"
    )
    assert (rise_date, fall_date) == (day(80), day(120)) and abs(
        (volatility_date - day(100)).days
    ) <= 5
