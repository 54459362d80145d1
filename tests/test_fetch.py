"""Tests for fetching from the feed, using fake connections with no network access."""

import io
import json
import uuid
from collections import Counter
from itertools import count
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from pricemart.operators.requests import build_backfill_requests, build_price_requests
from pricemart.plans import fetch
from pricemart.plans.fetch import fetch_listings, fetch_prices
from pricemart.queries.common import table
from pricemart.sources.feed import HttpConnection
from tests.support import day, make_df, collect_rows

URLS = {
    "prices": "https://feed.invalid/prices",
    "provinces": "https://feed.invalid/list?search=",
}


@pytest.fixture
def calls(tmp_path):
    """Create the directory where the fake connection logs one file per call."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def connection(calls):
    def fake_connection(endpoint, parameters):
        call = {"task": TaskContext.get().taskAttemptId(), **parameters}
        Path(calls, uuid.uuid4().hex).write_text(json.dumps(call))
        match parameters.get("komoditas_id"):
            case 2:
                raise FileNotFoundError
            case 3:
                raise ConnectionResetError
            case 4:
                return None
        return json.dumps({"data": [parameters], "endpoint": endpoint})

    return fake_connection


def read_logged_calls(calls):
    return [json.loads(file.read_text()) for file in calls.iterdir()]


def make_requests(spark, commodity_ids, num_days):
    commodities_df = make_df(
        spark, "commodities", [(commodity_id,) for commodity_id in commodity_ids]
    )
    return build_price_requests(commodities_df, day(0), day(num_days - 1))


def test_every_request_is_stored_with_its_outcome(spark, connection, location):
    payloads_df = fetch_prices(
        make_requests(spark, [1, 1, 2, 3, 4], 1), connection, location
    )
    assert collect_rows(payloads_df, "commodity_id", "outcome") == Counter(
        [(1, "fetched"), (2, "not_found"), (3, "failed"), (4, "failed")]
    )
    (request_params,) = json.loads(payloads_df.dropna(subset="body").first().body)[
        "data"
    ]
    assert request_params == {
        "level_harga_id": 3,
        "komoditas_id": 1,
        "period_date": "01/01/2024",
    }


def test_restart_skips_stored_requests(spark, connection, calls, location):
    fetch_prices(
        make_requests(spark, [1, 3], 2), connection, location, requests_per_commit=2
    )
    for _ in range(2):
        payloads_df = fetch_prices(
            make_requests(spark, [1, 3], 3), connection, location
        )
    assert (
        len(read_logged_calls(calls))
        == payloads_df.count()
        == len(collect_rows(payloads_df, "payload_id"))
        == 6
    )


@pytest.mark.parametrize("seconds_per_wave, waves", [(1, 3), (60, 8)])
def test_batch_size_grows_only_when_feed_is_fast(
    spark, connection, calls, location, monkeypatch, seconds_per_wave, waves
):
    monkeypatch.setattr(
        fetch, "monotonic", count(step=seconds_per_wave).__next__, raising=False
    )
    requests_df = make_requests(spark, range(10, 90), 1)
    payloads_df = fetch_prices(
        requests_df, connection, location, max_concurrency=1, requests_per_commit=10
    )
    assert len({call["task"] for call in read_logged_calls(calls)}) == waves
    assert (
        len(read_logged_calls(calls))
        == payloads_df.count()
        == len(collect_rows(payloads_df, "commodity_id"))
        == 80
    )


def test_task_count_respects_max_concurrency(spark, connection, calls, location):
    fetch_prices(
        make_requests(spark, range(10, 30), 5), connection, location, max_concurrency=2
    )
    assert len({call["task"] for call in read_logged_calls(calls)}) == 2


def test_backfill_refetches_only_missing_prices(spark, connection, calls, location):
    fetch_prices(make_requests(spark, [1, 3], 2), connection, location)
    backfill_requests_df = build_backfill_requests(
        table(spark, location, "price_payloads")
    )
    fetch_prices(backfill_requests_df, connection, location, repeat=True)
    assert Counter(call["komoditas_id"] for call in read_logged_calls(calls)) == {
        1: 2,
        3: 4,
    }


def test_empty_date_range_produces_no_requests(spark, connection, location):
    assert fetch_prices(make_requests(spark, [1], 0), connection, location).isEmpty()


def test_stores_province_and_commodity_listings(spark, connection, location):
    fetch_listings(spark, connection, location)
    payload_rows = table(spark, location, "metadata_payloads").collect()
    assert {row.endpoint: json.loads(row.body)["endpoint"] for row in payload_rows} == {
        "provinces": "provinces",
        "commodities": "commodities",
    }


def make_http_connection(*responses):
    """Return a connection that replays the given bodies or status codes in order, and its URL log."""
    requested_urls = []

    def opener(url, timeout):
        response = responses[len(requested_urls)]
        requested_urls.append(url)
        if isinstance(response, int):
            raise HTTPError(url, response, "", {}, None)
        return io.BytesIO(response)

    return HttpConnection(URLS, backoff_seconds=0, opener=opener), requested_urls


def test_http_retries_throttling_and_server_errors():
    connection, requested_urls = make_http_connection(429, 503, b"{}")
    assert connection("prices", {"period_date": "01/02/2024"}) == "{}"
    assert (
        requested_urls == ["https://feed.invalid/prices?period_date=01%2F02%2F2024"] * 3
    )


@pytest.mark.parametrize(
    "status, error, attempts",
    [(404, FileNotFoundError, 1), (403, HTTPError, 1), (500, HTTPError, 3)],
)
def test_http_raises_on_non_retryable_status_or_exhausted_retries(
    status, error, attempts
):
    connection, requested_urls = make_http_connection(*[status] * 5)
    with pytest.raises(error):
        connection("provinces", {})
    assert requested_urls == [URLS["provinces"]] * attempts
