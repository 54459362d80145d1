"""Tests for input validation, file compaction and legacy warehouse migration, using synthetic data."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pricemart.functions.dates import date_key
from pricemart.operators.repairs import repair_zone_ids
from pricemart.operators.star import build_legacy_star
from pricemart.plans import compaction
from pricemart.plans.screening import screen_price_lines, screen_runs
from pricemart.queries.common import table
from pricemart.schemas import STAGED_PRICES_SCHEMA, Extracts, Star
from pricemart.sources.tables import PartitionedTable, Partitioning
from pricemart.sources.warehouse import LEGACY_COLUMNS
from tests.support import (
    day,
    make_df,
    make_staged_line,
    collect_rows,
    make_staged_df,
    collect_values,
)


def test_repair_zone_ids_is_idempotent(spark, odd_tables):
    repaired_df = repair_zone_ids(table(spark, odd_tables, "staged_prices"))
    assert not repaired_df.filter("repaired").isEmpty()
    assert (
        repair_zone_ids(repaired_df)
        .filter("repaired OR NOT area_id <=> original_area_id")
        .isEmpty()
    )


@pytest.fixture
def fragmented(spark, odd_tables, location):
    monthly_partitioning = Partitioning.by_month(date_key("price_date"))
    prices_table = PartitionedTable(
        spark, location, STAGED_PRICES_SCHEMA, monthly_partitioning
    )
    for _ in range(5):
        prices_table.append(table(spark, odd_tables, "staged_prices"))
    return prices_table


def test_compaction_keeps_every_row_in_one_file_per_month(fragmented):
    expected_rows = collect_rows(fragmented.read())
    assert set(
        collect_rows(compaction.compact(fragmented), "files_before", "files_after")
    ) == {(5, 1)}
    assert collect_rows(fragmented.read()) == expected_rows
    compacted_files = set(fragmented.read().inputFiles())
    compaction.compact(fragmented)
    assert set(fragmented.read().inputFiles()) == compacted_files


def test_compaction_splits_large_partition_into_multiple_files(fragmented):
    expected_rows = collect_rows(fragmented.read())
    largest = fragmented.file_sizes().orderBy(F.desc("bytes")).first()
    file_counts_df = compaction.compact(fragmented, target_bytes=largest.bytes // 3 + 1)
    assert file_counts_df.filter(
        F.col("partition") == largest.partition
    ).first().files_after in (2, 3)
    assert collect_rows(fragmented.read()) == expected_rows


def test_compaction_aborts_and_keeps_original_files_on_row_loss(
    fragmented, monkeypatch
):
    original_files = set(fragmented.read().inputFiles())
    monkeypatch.setattr(
        compaction, "_deal_to_files", lambda table, df, files: df.distinct()
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented)
    fragmented.recover()
    assert set(fragmented.read().inputFiles()) == original_files


@pytest.fixture
def legacy_export(spark):
    """Build three single-day loads with legacy column names. Each price equals its row number."""

    def build_load(run_id, commodity_name):
        lines = [
            make_staged_line(
                price_date=day(run_id), area_id=area, avg_price=line_no, color=color
            )
            for line_no, (area, color) in enumerate(
                [(25, "grey"), (25, "red"), (26, "red"), (27, "red"), (1006, "yellow")]
            )
        ]
        extracts = Extracts(
            make_staged_df(spark, lines),
            make_df(spark, "provinces", [(25, "Uplands", "y")]),
            make_df(spark, "commodities", [(7, commodity_name, "Staples")]),
            make_df(
                spark,
                "status_legend",
                [("Aman: a",), ("Waspada: w",), ("Intervensi: i",)],
            ),
        )
        star = build_legacy_star(extracts)
        load_columns = {"load": F.lit(run_id), "row": F.col("avg_price")}
        dim_date_df = star.dim_date.withColumn("load", load_columns["load"])
        return star._replace(
            dim_date=dim_date_df,
            fact_daily_price=star.fact_daily_price.withColumns(load_columns),
        )

    loads_by_table = zip(
        Star._fields,
        build_load(1, "Changed once"),
        build_load(2, "New"),
        build_load(3, "New"),
    )
    return {
        table_name: reduce(DataFrame.union, load_dfs).withColumnsRenamed(LEGACY_COLUMNS)
        for table_name, *load_dfs in loads_by_table
    }
