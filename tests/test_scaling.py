"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricemart import spreading
from pricemart.operators.current import current_prices
from pricemart.operators.ordering import (
    with_run_block,
    keep_top_n_per_key,
    with_global_row_number,
)
from pricemart.operators.quotes import with_effective_ceiling
from pricemart.operators.revisions import track_status_changes, find_price_revisions
from pricemart.operators.star import build_legacy_star, build_star, denormalize_star
from pricemart.queries.common import read_current_prices, read_staged_extracts, table
from pricemart.workspace import make_unique_path, materialize, get_shared_folder
from tests.support import (
    day,
    make_staged_line,
    collect_rows,
    override_spark_conf,
    make_staged_df,
    collect_values,
    measure_row_metrics,
)

# Disable broadcast joins and lower the AQE thresholds so even tiny partitions can count as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_current_prices_use_partial_hash_aggregation_before_shuffle(
    spark, odd_tables, plan_of
):
    prices = (
        read_current_prices(spark, odd_tables)
        .filter("commodity_id = 7")
        .select("avg_price")
    )
    assert plan_of(prices).count("Exchange") == 1
    plan = plan_of(prices, "formatted")
    assert "partial_max_by" in plan and "Sort" not in plan
    assert "EqualTo(commodity_id,7)" in plan and "ceiling_text" not in plan


def test_current_prices_rank_boundary_run_ids_and_line_numbers(spark):
    lines = [
        make_staged_line(-(2**63), 1, avg_price=1),
        make_staged_line(2**63 - 1, 2**31 - 1, avg_price=2),
        make_staged_line(2**63 - 1, -(2**31), avg_price=3),
    ]
    assert collect_rows(current_prices(make_staged_df(spark, lines)), "avg_price") == {
        (3,): 1
    }


def test_top_n_per_key_applies_group_limit_before_shuffle(spark, odd_tables, plan_of):
    quotes = table(spark, odd_tables, "market_quotes")
    _, before_shuffle = plan_of(
        keep_top_n_per_key(quotes, ["area_id"], ["price"], 20)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_legacy_star_scans_prices_only_for_fact_table(spark, odd_tables):
    star = build_legacy_star(read_staged_extracts(spark, odd_tables))
    assert not any("staged_prices" in file for file in star.dim_date.inputFiles())
    assert set(star.dim_date.inputFiles()) <= set(star.fact_daily_price.inputFiles())


def test_hot_commodity_uses_skew_join_when_dimensions_are_not_broadcast(
    spark, odd_tables, plan_of
):
    with override_spark_conf(spark, LOW_SKEW_THRESHOLD_CONF):
        view = denormalize_star(build_star(read_staged_extracts(spark, odd_tables)))
        view.collect()
        assert "SortMergeJoin(skew=true) [commodity_id" in plan_of(view)


def test_ceiling_lookup_uses_skew_join_for_hot_quote_series(spark, odd_tables, plan_of):
    with override_spark_conf(spark, LOW_SKEW_THRESHOLD_CONF):
        quotes = table(spark, odd_tables, "market_quotes").filter("area_id = 1")
        quotes_with_ceiling = with_effective_ceiling(
            quotes, read_current_prices(spark, odd_tables)
        )
        quotes_with_ceiling.collect()
        assert "skew=true" in plan_of(quotes_with_ceiling)


def test_global_row_number_spreads_duplicate_keys_across_range_partitions(spark):
    df = spark.range(9000, numPartitions=6).select(
        F.least("id", F.lit(1000)).alias("key")
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_global_row_number(df, ["key"], "number")
    assert collect_values(numbered, "number", ["key", "number"]) == list(range(1, 9001))
    assert (
        max(spark.read.parquet(file).count() for file in numbered.inputFiles()) < 6000
    )


def test_price_revisions_are_counted_across_run_blocks(spark):
    runs = make_staged_df(
        spark,
        [make_staged_line(run_id, avg_price=run_id // 7) for run_id in range(5000)],
    )
    (revision,) = find_price_revisions(runs).collect()
    assert (revision.version_count, revision.revision_count) == (5000, 714)
    assert (revision.first_price, revision.last_price, revision.revised_run_id) == (
        0,
        714,
        4998,
    )


def test_outlier_run_id_does_not_collapse_run_blocks_of_hot_key(spark):
    runs = make_staged_df(
        spark, [make_staged_line(run_id) for run_id in [*range(5000), 2**62]]
    )
    assert (
        max(
            collect_rows(with_run_block(runs, ["commodity_id"], runs), "block").values()
        )
        < 20
    )


def test_a_status_that_flips_with_every_run_is_followed_across_blocks(spark):
    runs = make_staged_df(
        spark, [make_staged_line(n, color=("red", "green")[n % 2]) for n in range(5000)]
    )
    empty_state = (
        current_prices(runs).withColumn("last_run_id", F.col("run_id")).limit(0)
    )
    status_changes = collect_rows(
        track_status_changes(runs, empty_state),
        "old_status_id",
        "status_id",
        "last_run_id",
    )
    assert status_changes == {
        (1, 3, None): 2500,
        (3, 1, None): 2500,
        (None, 1, 4999): 1,
    }


def test_alternating_status_is_tracked_in_skewed_series(spark, monkeypatch):
    monkeypatch.setattr(spreading, "CROWDED_KEY_ROWS", 1000)
    test_a_status_that_flips_with_every_run_is_followed_across_blocks(spark)


def test_status_tracking_shuffles_short_series_once(spark):
    lines = [
        make_staged_line(run, area, area_id=area, color="red")
        for run in range(50)
        for area in range(40)
    ]
    runs = materialize(make_staged_df(spark, lines), "runs")
    empty_state = (
        current_prices(runs).withColumn("last_run_id", F.col("run_id")).limit(0)
    )
    metrics = measure_row_metrics(
        spark, lambda: track_status_changes(runs, empty_state).collect()
    )
    assert len(lines) <= metrics["shuffled"] < 1.1 * len(lines)


def test_skewed_and_non_skewed_series_handle_edge_cases_identically(spark, monkeypatch):
    edge_cases = [
        make_staged_line(1, color="yellow"),
        make_staged_line(2, price_date=day(-1)),
        *2
        * [
            make_staged_line(3, 2, avg_price=None),
            make_staged_line(3, 3, color="red"),
            make_staged_line(3, None, color="red"),
        ],
        make_staged_line(4, 2, color=None),
        make_staged_line(4, 3, price_date=None, color="red"),
        make_staged_line(4, 4, commodity_id=None, color="red"),
        make_staged_line(4, 5, price_date=day(1), color="yellow"),
        make_staged_line(5, None, price_date=day(2), color="red"),
        make_staged_line(6, color="red"),
    ]
    lines = [*edge_cases, *[line | {"area_id": 2} for line in 20 * edge_cases]]
    previous_run = make_staged_df(
        spark, [make_staged_line(1, area, area_id=area, color="red") for area in (1, 2)]
    )
    previous_state = current_prices(previous_run).withColumn(
        "last_run_id", F.col("run_id")
    )
    monkeypatch.setattr(spreading, "CROWDED_KEY_ROWS", 100)
    status_changes = track_status_changes(make_staged_df(spark, lines), previous_state)
    expected = [
        (7, 3, day(0), None, 1, 3, None, True),
        (7, 4, day(1), 19000, 2, 1, None, True),
        (7, 4, day(1), None, 2, None, 6, False),
    ]
    assert collect_rows(status_changes) == {
        (area, *row): 1 for area in (1, 2) for row in expected
    }
    assert track_status_changes(make_staged_df(spark, []), previous_state).isEmpty()


def test_split_skewed_keys_isolates_only_largest_keys_and_preserves_all_rows(
    spark, monkeypatch
):
    row_counts = {1: 300, 2: 200, 3: 150, 4: 5, None: 3}
    df = make_staged_df(
        spark,
        [
            make_staged_line(area_id=area)
            for area, row_count in row_counts.items()
            for _ in range(row_count)
        ],
    )
    monkeypatch.setattr(spreading, "CROWDED_KEY_ROWS", 100)
    monkeypatch.setattr(spreading, "MAX_TASKS", 2)
    skewed, non_skewed = spreading.split_skewed_keys(df, ["area_id"])
    assert collect_rows(skewed, "area_id") == {(1,): 300, (2,): 200}
    assert collect_rows(non_skewed, "area_id") == {(3,): 150, (4,): 5, (None,): 3}


def test_rows_are_partitioned_by_run_block_after_sort_merge_join(
    spark, odd_tables, plan_of
):
    runs = table(spark, odd_tables, "staged_prices")
    previous_state = current_prices(runs).withColumn("last_run_id", F.col("run_id"))
    with override_spark_conf(spark, LOW_SKEW_THRESHOLD_CONF):
        for result in (
            find_price_revisions(runs),
            track_status_changes(runs, previous_state),
        ):
            plan = plan_of(result)
            assert "SortMergeJoin" in plan and re.search(
                r"hashpartitioning\([^)]*block", plan
            )


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "scratch").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
