"""Test that large tables get more tasks and the same results, simulating scale with tiny tasks."""

import os

import pytest
from pyspark.sql import functions as F

from pricemart import spreading
from pricemart.operators.current import PRICE_KEY, current_prices
from pricemart.operators.star import FACT_KEY
from pricemart.plans.incremental import _get_latest_fact_rows, merge_prices
from pricemart.queries.common import create_warehouse, table
from pricemart.schemas import RUN_LINEAGE
from pricemart.sources.inputs import InputReader
from pricemart.sources.tables import PartitionedTable, Partitioning
from pricemart.streaming.prices import QuoteBreachJob
from pricemart.workspace import materialize, get_shared_folder
from tests.support import (
    NOON,
    add_input_file,
    day,
    make_df,
    make_staged_line,
    collect_rows,
    make_staged_df,
)

NUM_TASKS = 7


@pytest.fixture(autouse=True)
def few_shuffle_partitions(spark):
    """Pin the shuffle partition count, which is the minimum task count and is changed by other tests."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def shrink_tasks(spark, monkeypatch):
    """Provide a callable that forces ``NUM_TASKS`` tasks and returns a list recording repartition keys."""

    def force_task_count():
        dataframe_cls = type(spark.range(0))
        repartition_keys = []
        original_repartition = dataframe_cls.repartition

        def repartition_spy(df, num_partitions, *keys):
            if isinstance(num_partitions, int) and num_partitions % NUM_TASKS == 0:
                repartition_keys.append(set(map(str, keys)))
            return original_repartition(df, num_partitions, *keys)

        monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
        monkeypatch.setattr(spreading, "SOURCE_BYTES_PER_TASK", 1)
        monkeypatch.setattr(spreading, "MAX_TASKS", NUM_TASKS)
        return repartition_keys

    return force_task_count


def test_task_count_scales_with_table_size(spark, monkeypatch):
    base_df = materialize(spark.range(20_000), "numbers")
    assert spreading.spread(base_df, ["id"]) is base_df
    monkeypatch.setattr(spreading, "SOURCE_BYTES_PER_TASK", 10_000)
    doubled_df = base_df.union(base_df.select(F.col("id") + 20_000))
    base_max_rows, doubled_max_rows = (
        max(
            collect_rows(
                spreading.spread(df, ["id"]).select(F.spark_partition_id())
            ).values()
        )
        for df in (base_df, doubled_df)
    )
    assert base_max_rows < 4000 and doubled_max_rows < 1.25 * base_max_rows


def test_task_count_is_none_for_unknown_table_size(spark):
    assert (
        spreading.estimate_task_count(spark.createDataFrame([(1,)], "id long")) is None
    )


def test_hot_key_spans_multiple_partitions_before_aggregation(spark, shrink_tasks):
    runs = make_staged_df(
        spark, [make_staged_line(run_id, avg_price=run_id) for run_id in range(1000)]
    )
    runs = materialize(runs.repartition(4), "runs")
    shrink_tasks()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spreading, "HOT_KEY_ROWS", 200)
        repartitioned_df = spreading.repartition_for_grouping(runs, PRICE_KEY)
        assert len(collect_rows(repartitioned_df.select(F.spark_partition_id()))) > 1
        assert collect_rows(current_prices(runs), "avg_price") == {(999,): 1}


def test_large_upsert_replaces_rows_with_null_keys(spark, location, shrink_tasks):
    schema = "shop bigint, item bigint, stock int"
    stock = PartitionedTable(spark, location, schema, Partitioning.by_hash("shop", 2))
    stock.append(
        make_df(spark, schema, [(1, None, 1), (1, 0, 2), (None, None, 3), (1, 5, 4)])
    )
    updates = [(1, None, 5), (None, None, 6), (1, 6, 7)]
    repartition_keys = shrink_tasks()
    stock.upsert(
        make_df(spark, "shop int, item int, stock int", updates), ["shop", "item"]
    )
    assert repartition_keys and collect_rows(stock.read()) == dict.fromkeys(
        [(1, 0, 2), (1, 5, 4), *updates], 1
    )


def test_large_batch_is_shuffled_once_before_ranking(
    spark, odd_tables, shrink_tasks, capsys
):
    shrink_tasks()
    _get_latest_fact_rows(table(spark, odd_tables, "staged_prices")).explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "_rank" not in before_shuffle and "Aggregate" not in before_shuffle


def test_merging_small_batch_into_large_periods_repartitions_by_fact_key(
    spark, shrink_tasks, monkeypatch
):
    warehouse = create_warehouse(spark)
    merge_prices(
        make_staged_df(
            spark, [make_staged_line(2, area, area_id=area) for area in range(3000)]
        ),
        warehouse,
    )
    repartition_keys = shrink_tasks()
    monkeypatch.setattr(spreading, "SOURCE_BYTES_PER_TASK", 1000)
    batch = make_staged_df(
        spark,
        [
            make_staged_line(1, area_id=1, avg_price=1),
            make_staged_line(3, area_id=2, avg_price=3),
        ],
    )
    assert spreading.estimate_task_count(batch) is None
    merge_prices(batch, warehouse)
    assert repartition_keys == [set(FACT_KEY)]
    assert collect_rows(warehouse.fact(RUN_LINEAGE).read(), "avg_price") == {
        (19000,): 2999,
        (3,): 1,
    }


def test_large_initial_load_is_written_once_and_range_partitioned_by_date(
    spark, shrink_tasks
):
    lines = [
        make_staged_line(
            2 * day_offset + revision,
            area,
            price_date=day(day_offset),
            area_id=area,
            avg_price=revision,
        )
        for day_offset in range(70)
        for area in range(5)
        for revision in (0, 1, 1)
    ]
    warehouse = create_warehouse(spark)
    existing_entries = set(os.listdir(get_shared_folder(spark)))
    shrink_tasks()
    merge_prices(make_staged_df(spark, lines), warehouse)
    assert set(os.listdir(get_shared_folder(spark))) - existing_entries == {
        os.path.basename(warehouse.location)
    }
    fact = warehouse.fact(RUN_LINEAGE).read()
    assert collect_rows(fact, "avg_price") == {(1,): 350}
    grouped_by_file = fact.withColumn("file", F.input_file_name()).groupBy("file")
    date_ranges = sorted(
        grouped_by_file.agg(F.min("date_id"), F.max("date_id")).drop("file").collect()
    )
    assert len(date_ranges) >= NUM_TASKS
    assert all(
        prev_end <= next_start
        for (_, prev_end), (next_start, _) in zip(date_ranges, date_ranges[1:])
    )


def test_initial_load_salts_hot_key_with_partition_id(spark, shrink_tasks, monkeypatch):
    runs = make_staged_df(
        spark, [make_staged_line(run_id, avg_price=run_id) for run_id in range(1000)]
    )
    warehouse = create_warehouse(spark)
    repartition_keys = shrink_tasks()
    monkeypatch.setattr(spreading, "HOT_KEY_ROWS", 200)
    merge_prices(runs, warehouse)
    assert repartition_keys[0] == {*FACT_KEY, str(F.spark_partition_id())}
    assert collect_rows(warehouse.fact(RUN_LINEAGE).read(), "avg_price") == {(999,): 1}


def test_large_ceiling_table_is_written_and_joined_in_parallel(
    spark, tmp_path, location, shrink_tasks
):
    inputs = InputReader(spark, str(tmp_path / "inbox"))
    job = QuoteBreachJob(spark, location)
    quotes = [(area, day(0), area, 7, None, 150, NOON) for area in range(1500)]
    add_input_file(inputs.folder, "market_quotes", 2 * quotes)
    repartition_keys = shrink_tasks()
    for run_id, num_areas, ceiling in [(1, 700, "100"), (2, 1400, "120")]:
        lines = [
            make_staged_line(run_id, area, area_id=area, ceiling_text=ceiling)
            for area in range(num_areas)
        ]
        add_input_file(inputs.folder, "staged_prices", lines)
        breaches = job.run(
            inputs.stream("market_quotes"), inputs.stream("staged_prices")
        )
    assert collect_rows(breaches, "ceiling_price") == {(100,): 700, (120,): 700}
    assert job.waiting.read().count() == 100
    rows_per_file = collect_rows(
        job.ceilings.read().select(F.input_file_name())
    ).values()
    assert sum(rows_per_file) == 1400 and max(rows_per_file) <= 2 * 700 / NUM_TASKS
    assert {"quote_id"} in repartition_keys and set(PRICE_KEY) in repartition_keys
