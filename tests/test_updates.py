"""Tests that incremental updates are idempotent and independent of how the input is batched."""

from collections import Counter
from datetime import date

import pytest

from pricemart.functions.dates import date_from_key
from pricemart.plans.dimensions import DimensionStore
from pricemart.plans.incremental import merge_prices, restate_days, split_by_run
from pricemart.plans.monthly_summary import refresh_summary, get_summary_table
from pricemart.queries.common import table
from pricemart.queries.feed import UPSERT_DIMENSIONS_SQL
from pricemart.schemas import FACT_TABLE, RUN_LINEAGE
from pricemart.sources.warehouse import ParquetWarehouse
from tests.support import (
    assert_matches_sql,
    list_data_files,
    day,
    make_staged_line,
    collect_rows,
    make_staged_df,
)


@pytest.fixture
def warehouse(spark, location):
    return ParquetWarehouse(spark, location, period="month")


@pytest.fixture
def history(spark, odd_tables):
    return table(spark, odd_tables, "staged_prices")


def test_split_by_run_keeps_runs_intact_and_ordered(history):
    batches = [
        collect_rows(batch_df, "run_id") for batch_df in split_by_run(history, 4)
    ]
    assert sum(batches, Counter()) == collect_rows(history, "run_id")
    assert len(batches) == 4 and all(
        max(a) < min(b) for a, b in zip(batches, batches[1:])
    )


@pytest.mark.parametrize("apply", [merge_prices, restate_days])
def test_update_rewrites_only_partitions_with_newer_rows(spark, location, apply):
    warehouse = ParquetWarehouse(spark, location)
    lines = [make_staged_line(5, n, price_date=day(n)) for n in (0, 1)]
    apply(make_staged_df(spark, lines), warehouse)
    files_before = list_data_files(location)
    apply(make_staged_df(spark, lines), warehouse)
    assert list_data_files(location) == files_before
    apply(
        make_staged_df(
            spark, [make_staged_line(4), make_staged_line(6, price_date=day(1))]
        ),
        warehouse,
    )
    assert {file.parent.name for file in list_data_files(location) ^ files_before} == {
        "day_id=20240102"
    }
    assert collect_rows(warehouse.fact(RUN_LINEAGE).read(), "run_id") == {
        (5,): 1,
        (6,): 1,
    }


def test_restating_drops_unlisted_areas_but_keeps_other_commodities(spark, warehouse):
    initial_lines = [
        make_staged_line(1, 2),
        make_staged_line(1, 3, area_id=2),
        make_staged_line(2, 2, area_id=2, commodity_id=8),
    ]
    restate_days(make_staged_df(spark, initial_lines), warehouse)
    restate_days(
        make_staged_df(spark, [make_staged_line(3, avg_price=None)]), warehouse
    )
    assert collect_rows(
        warehouse.read(FACT_TABLE), "area_id", "commodity_id", "avg_price"
    ) == Counter([(1, 7, None), (2, 8, 19000)])


def test_price_revision_updates_ratios_of_later_months(spark, location):
    warehouse = ParquetWarehouse(spark, location, period="day")
    dec_2022 = date(2022, 12, 1)
    jan_2023 = date(2023, 1, 1)
    dec_2023 = date(2023, 12, 1)

    def refresh_and_collect_ratios(*lines):
        refresh_summary(make_staged_df(spark, lines), warehouse)
        summary_df = get_summary_table(warehouse).read()
        return set(collect_rows(summary_df, "month_start", "month_ratio", "year_ratio"))

    refresh_and_collect_ratios(
        *[
            make_staged_line(dt.month, price_date=dt, avg_price=100)
            for dt in (jan_2023, dec_2023)
        ]
    )
    assert refresh_and_collect_ratios(
        make_staged_line(5, price_date=dec_2022, avg_price=50)
    ) == {
        (dec_2022, None, None),
        (jan_2023, 2.0, None),
        (dec_2023, None, 2.0),
    }
    ratios_after_retraction = refresh_and_collect_ratios(
        make_staged_line(6, price_date=dec_2022, avg_price=None)
    )
    assert ratios_after_retraction == {(jan_2023, None, None), (dec_2023, None, None)}


def test_dimension_merge_is_order_independent_and_idempotent(
    spark, odd_tables, location
):
    store = DimensionStore(spark, location, buckets=2)
    store.seed(
        table(spark, odd_tables, "provinces"), table(spark, odd_tables, "commodities")
    )
    listings_df = table(spark, odd_tables, "metadata_payloads")
    store.merge(listings_df.filter("listing_id >= 30"))
    store.merge(listings_df.filter("listing_id < 30"))
    expected_sql = (
        f"SELECT * REPLACE ('unchanged' AS change_kind) FROM ({UPSERT_DIMENSIONS_SQL})"
    )
    assert_matches_sql(store.merge(listings_df), expected_sql, odd_tables)
