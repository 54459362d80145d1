"""Test sketches, sampling and sigma clipping against brute-force results on synthetic quotes."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random
from statistics import mean, pvariance

import pytest

from pricemart.operators.clipping import clipped_quote_means
from pricemart.operators.quotes import sample_for_inspection
from pricemart.queries import market_reports
from pricemart.queries.common import table
from tests.support import NOON, add_input_file, day, make_df, collect_rows


@pytest.fixture(scope="module")
def distinct():
    rng = Random(3)

    def maybe_null(value):
        return value if rng.random() < 0.98 else None

    def generate_price():
        factor = rng.choices([1, 10, 0.1, 0, -1, 50_000], [950, 20, 20, 4, 4, 2])[0]
        return int(rng.gauss(20_000, 900) * factor)

    return [
        {
            "quote_id": quote_id,
            "price_date": maybe_null(day(rng.randrange(62))),
            "area_id": maybe_null(rng.randrange(25)),
            "commodity_id": maybe_null(rng.choices([1, 2, 3], [90, 9, 1])[0]),
            "market_id": maybe_null(rng.randrange(4000)),
            "price": maybe_null(generate_price()),
            "received_at": NOON,
        }
        for quote_id in range(12_000)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, distinct):
    folder = str(tmp_path_factory.mktemp("quotes"))
    add_input_file(folder, "market_quotes", distinct)
    add_input_file(folder, "market_quotes", distinct[:500])
    return folder


@pytest.fixture
def quotes(spark, folder):
    return table(spark, folder, "market_quotes")


def month_start(on):
    return on.replace(day=1)


def group_quotes(distinct, required_columns, key_fn):
    groups = defaultdict(list)
    for quote in distinct:
        if all(quote[name] is not None for name in required_columns):
            groups[key_fn(quote)].append(quote)
    return groups


def group_prices_by_period(distinct, period_fn):
    priced_quotes = [quote for quote in distinct if (quote["price"] or 0) > 0]
    required_columns = ["commodity_id", "price_date"]
    groups = group_quotes(
        priced_quotes,
        required_columns,
        lambda q: (q["commodity_id"], period_fn(q["price_date"])),
    )
    return {
        key: sorted(quote["price"] for quote in group) for key, group in groups.items()
    }


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, folder, distinct
):
    expected = group_prices_by_period(distinct, month_start) | group_prices_by_period(
        distinct, lambda on: None
    )
    result = market_reports.approx_quote_quantiles(spark, folder)
    for commodity_id, month, count, *estimates in result.collect():
        prices = expected.pop((commodity_id, month))
        assert count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.1, 0.5, 0.9], estimates):
            ranks = [rank for rank, price in enumerate(prices, 1) if price == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )
    assert not expected


def test_approx_market_counts_are_within_five_percent(spark, folder, distinct):
    required_columns = ["commodity_id", "price_date", "market_id"]
    daily_quotes = group_quotes(
        distinct,
        required_columns,
        lambda quote: (quote["commodity_id"], quote["price_date"]),
    )
    result = market_reports.approx_reporting_markets(spark, folder).collect()
    assert Counter(row[:2] for row in result) == Counter(list(daily_quotes))
    for commodity_id, price_date, count, estimate in result:
        window_quotes = [
            quote
            for lag in range(30)
            for quote in daily_quotes[commodity_id, price_date - timedelta(lag)]
        ]
        market_count = len({quote["market_id"] for quote in window_quotes})
        assert count == len(window_quotes) and abs(estimate - market_count) <= max(
            2, 0.05 * market_count
        )


def test_sample_covers_every_stratum_without_bias(spark, folder, distinct):
    strata = group_quotes(
        distinct,
        ["area_id", "price_date"],
        lambda q: (q["area_id"], month_start(q["price_date"])),
    )
    sample = market_reports.sample_quotes_for_inspection(spark, folder).collect()
    assert len({row.quote_id for row in sample}) == len(sample)
    sample_sizes = Counter((row.area_id, row.month_start) for row in sample)
    assert sample_sizes == {key: min(20, len(group)) for key, group in strata.items()}
    positions = []
    for row in sample:
        ids = [quote["quote_id"] for quote in strata[row.area_id, row.month_start]]
        assert (row.stratum_size, row.weight) == (
            len(ids),
            len(ids) / min(20, len(ids)),
        )
        positions.append((ids.index(row.quote_id) + 0.5) / len(ids))
    assert abs(mean(positions) - 0.5) < 1.5 / len(sample) ** 0.5


def test_sample_depends_on_seed_not_row_order_or_partitioning(quotes):
    sample = collect_rows(sample_for_inspection(quotes))
    assert (
        collect_rows(sample_for_inspection(quotes.orderBy("price").repartition(5)))
        == sample
    )
    assert collect_rows(sample_for_inspection(quotes, seed=1)) != sample


def reference_sigma_clip(prices):
    inliers, iterations = list(map(Fraction, prices)), 0
    while True:
        mean_price, variance = mean(inliers), pvariance(inliers)
        remaining = [
            price for price in inliers if (price - mean_price) ** 2 <= 9 * variance
        ]
        if len(remaining) == len(inliers):
            return (
                len(prices),
                len(inliers),
                iterations,
                pytest.approx(float(mean_price)),
            )
        inliers, iterations = remaining, iterations + 1


def test_sigma_clipping_matches_reference(spark, folder, distinct):
    weekly_prices = group_prices_by_period(
        distinct, lambda on: on - timedelta(on.weekday())
    )
    result = market_reports.clipped_quote_means(spark, folder).collect()
    assert (
        len(result) == len(weekly_prices) and max(row.round_count for row in result) > 2
    )
    assert {row[:2]: row[2:] for row in result} == {
        key: reference_sigma_clip(prices) for key, prices in weekly_prices.items()
    }


def test_sigma_clipping_keeps_quote_at_exactly_three_sigma(spark):
    prices = (
        [(1, 2**31 - 1)] + [(1, 7)] * 9 + [(2, 2**31 - 1)] + [(2, 7)] * 10 + [(3, 5)]
    )
    rows = [
        (n, day(0), 1, commodity_id, 1, price, NOON)
        for n, (commodity_id, price) in enumerate(prices)
    ]
    result = clipped_quote_means(make_df(spark, "market_quotes", rows))
    assert collect_rows(result, "quote_count", "kept_count") == Counter(
        [(10, 10), (11, 10), (1, 1)]
    )
