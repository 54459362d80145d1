"""Tests for column expressions on typical and edge-case values, using synthetic data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from pricemart.functions import ceilings, dates, parsing, status
from tests.support import make_df

INT_MAX = 2**31 - 1


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``{input value or tuple: expected}``."""

    def assert_cases(column_fn, input_types, cases):
        columns = [f"c{index}" for index in range(len(input_types))]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, input_types)
        )
        input_df = make_df(
            spark, schema, [case if len(input_types) > 1 else (case,) for case in cases]
        )
        results = (
            input_df.select(column_fn(*map(F.col, columns))).toArrow()[0].to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_ceiling_price_parses_only_plain_or_grouped_digits(check):
    valid_cases = {"21.400": 21400, "21400": 21400, "1.250.000": 1250000, "0": 0}
    invalid_inputs = [
        "21400.0",
        "21.4",
        "-",
        "",
        None,
        "21.400,50",
        "9.999.999.999",
        " 1",
        "1\n",
        "٢",
    ]
    check(
        ceilings.ceiling_price, ["string"], valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_ceiling_price_returns_null_for_very_long_input(check):
    check(ceilings.ceiling_price, ["string"], {"1" + ".000" * 50_000: None})


def test_legacy_ceiling_price_strips_all_dots(check):
    cases = {
        "21.4": 214,
        "21400.0": 214000,
        " 21.400 ": 21400,
        "-5": -5,
        "-": None,
        "1,5": None,
    }
    check(ceilings.legacy_ceiling_price, ["string"], cases)


def test_disparity_rounds_half_away_from_zero(check):
    cases = {
        (20001, 20000): 0.01,
        (19999, 20000): -0.01,
        (20029, 20000): 0.15,
        (0, 20000): -100.0,
        (INT_MAX, 1): 100.0 * (INT_MAX - 1),
        (-INT_MAX, INT_MAX): -200.0,
        (5, 0): None,
        (None, 5): None,
    }
    check(ceilings.disparity_pct, ["int", "int"], cases)


def test_classify_price_upper_bounds_are_inclusive(check):
    cases = {
        (20000, 20000): status.SAFE,
        (20001, 20000): status.ALERT,
        (21000, 20000): status.ALERT,
        (21001, 20000): status.INTERVENE,
        (INT_MAX, INT_MAX - 1): status.ALERT,
        (5, 0): status.UNKNOWN,
        (None, 5): status.UNKNOWN,
        (5, None): status.UNKNOWN,
    }
    check(status.classify_price, ["int", "int"], cases)


def test_classify_price_applies_fractional_threshold_exactly(check):
    cases = {(1001, 1000): status.ALERT, (1002, 1000): status.INTERVENE}
    check(
        lambda price, ceiling: status.classify_price(price, ceiling, 0.1),
        ["int", "int"],
        cases,
    )


def test_status_from_color_requires_exact_match(check):
    cases = {
        "green": 1,
        "yellow": 2,
        "red": 3,
        "GREEN": 0,
        "red ": 0,
        "grey": 0,
        None: 0,
    }
    check(status.status_from_color, ["string"], cases)


def test_iso_dates_must_be_valid_and_zero_padded(check):
    invalid_inputs = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29T00:00",
        "29/02/2024",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    check(dates.parse_iso_date, ["string"], cases)


def test_request_dates_are_day_first(check):
    cases = {
        "01/02/2024": date(2024, 2, 1),
        "31/02/2024": None,
        "1/2/2024": None,
        "2024": None,
    }
    check(dates.parse_request_date, ["string"], cases)
    check(dates.request_date, ["date"], {date(2024, 2, 1): "01/02/2024"})


def test_date_keys_round_trip(check):
    keys_by_date = {date(2024, 2, 29): 20240229, date(999, 12, 31): 9991231, None: None}
    check(dates.date_key, ["date"], keys_by_date)
    check(
        dates.date_from_key,
        ["int"],
        {key: date_value for date_value, key in keys_by_date.items()},
    )


def test_utc_conversions_ignore_session_time_zone_dst_gap(check):
    times = {1710037800: datetime(2024, 3, 10, 2, 30), 4102444800: datetime(2100, 1, 1)}
    check(dates.utc_time, ["bigint"], times)
    check(
        dates.epoch_seconds, ["timestamp_ntz"], {time: ts for ts, time in times.items()}
    )


def test_strict_cast_accepts_only_valid_numbers(check):
    integer_cases = {
        "3": 3,
        "-3": -3,
        "3.0": None,
        "3e0": None,
        "2147483648": None,
        "": None,
    }
    check(
        lambda text: parsing.strict_cast(text, IntegerType()), ["string"], integer_cases
    )
    double_cases = {
        "-4.25": -4.25,
        "5": 5.0,
        "1.0E2": 100.0,
        "NaN": None,
        "1d": None,
        "n/a": None,
    }
    check(
        lambda text: parsing.strict_cast(text, DoubleType()), ["string"], double_cases
    )
