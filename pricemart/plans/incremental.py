"""Incremental loads that keep one fact row per day, area and commodity despite late or replayed runs.

Stored rows carry their run ID and line number and follow the same precedence rules as new rows, so
the result doesn't depend on how batches are split, ordered or replayed. Only partitions covered by
a batch are read, and only those with inserts or updates are rewritten.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.operators.current import has_key, run_precedence
from pricemart.operators.ordering import (
    keep_max_per_key_prepartitioned,
    keep_max_per_key,
)
from pricemart.operators.star import FACT_KEY, dim_date, fact_daily_price
from pricemart.plans.quarantine import Quarantine
from pricemart.schemas import RUN_LINEAGE
from pricemart.sources.tables import PartitionedTable
from pricemart.sources.warehouse import ParquetWarehouse
from pricemart.spreading import spread, repartition_by_key_range
from pricemart.workspace import cached, materialize, run_concurrently

FACT_DAY_KEY = ["date_id", "commodity_id"]


def merge_prices(staged: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Insert new keys and replace rows from older runs. Keys not in the batch are unchanged."""
    fact = warehouse.fact(RUN_LINEAGE)
    fact.recover()
    if not fact.partitions():
        partitioned = repartition_by_key_range(
            _get_keyed_fact_rows(staged), [*FACT_DAY_KEY, "area_id"]
        )
        if partitioned is not None:
            return _initial_load_fact(staged, warehouse, partitioned)
    is_stale = F.expr(
        "stored.run_id > new.run_id OR stored.run_id = new.run_id AND stored.line_no <= new.line_no"
    )
    _upsert_batch(staged, warehouse, _get_latest_fact_rows(staged), FACT_KEY, is_stale)


def restate_days(staged: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Overwrite each (date, commodity) with its latest run. Batches must contain complete runs."""
    is_latest_run = F.col("run_id") == F.max("run_id").over(
        Window.partitionBy(*FACT_DAY_KEY)
    )
    latest = (
        spread(_get_latest_fact_rows(staged), FACT_DAY_KEY)
        .withColumn("newest", is_latest_run)
        .filter("newest")
    )
    _upsert_batch(
        staged, warehouse, latest, FACT_DAY_KEY, F.expr("stored.run_id >= new.run_id")
    )


def _initial_load_fact(
    staged: DataFrame, warehouse: ParquetWarehouse, partitioned: DataFrame
) -> None:
    """Load an empty fact table. Each task deduplicates and writes its date range without a merge."""
    fact = warehouse.fact(RUN_LINEAGE)
    latest = keep_max_per_key_prepartitioned(partitioned, FACT_KEY, run_precedence())
    partitions = _store_dates_and_rejects(
        staged, warehouse, meanwhile=fact.partitions_of
    )
    fact.rewrite(partitions, lambda _: latest, arrange=lambda df: df)


def _upsert_batch(
    staged: DataFrame,
    warehouse: ParquetWarehouse,
    incoming: DataFrame,
    keys: list[str],
    is_stale: Column,
) -> None:
    """Upsert the deduplicated ``incoming`` rows on ``keys``, skipping those matching ``is_stale``."""
    fact = warehouse.fact(RUN_LINEAGE)
    fact.recover()

    def find_upserts(dates: DataFrame) -> tuple[DataFrame, set[int]]:
        partitions = fact.partitions() and fact.partitions_of(dates)
        # Stored partitions can be much larger than the batch; the larger side sets join parallelism.
        stored = spread(fact.read(partitions), keys).alias("stored")
        key_conditions = [F.expr(f"stored.{key} = new.{key}") for key in keys]
        changed_rows = incoming.alias("new").join(
            stored, [*key_conditions, is_stale], "left_anti"
        )
        upserts = materialize(changed_rows, "winning-prices")
        return upserts, fact.partitions_of(upserts)

    upserts, changed_partitions = _store_dates_and_rejects(
        staged, warehouse, meanwhile=find_upserts
    )
    fact.upsert(upserts, keys, changed_partitions)


def _store_dates_and_rejects(
    staged: DataFrame,
    warehouse: ParquetWarehouse,
    meanwhile: Callable[[DataFrame], Any],
) -> Any:
    """Add the batch's dates to ``dim_date`` and quarantine rows with a missing key.

    Runs ``meanwhile(dates)`` concurrently with both writes and returns its result.
    """
    unkeyed = staged.filter(~has_key()).distinct()
    quarantine = Quarantine(warehouse.spark, warehouse.location)
    # One row per calendar day. The fact table is written last so it never references a missing date.
    with cached(dim_date(staged.filter(has_key())).coalesce(1)) as dates:
        result, *_ = run_concurrently(
            warehouse.spark,
            lambda: meanwhile(dates),
            lambda: warehouse.add_members("dim_date", dates),
            lambda: quarantine.add("unkeyed_prices", unkeyed),
        )
    return result


def _get_keyed_fact_rows(staged: DataFrame) -> DataFrame:
    return fact_daily_price(staged.filter(has_key()), RUN_LINEAGE)


def _get_latest_fact_rows(staged: DataFrame) -> DataFrame:
    return keep_max_per_key(_get_keyed_fact_rows(staged), FACT_KEY, run_precedence())


def split_by_run(staged: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a long history into roughly equal batches of complete, consecutive runs."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = (
        quantiles
        and staged.agg(F.percentile_approx("run_id", quantiles, 100)).first()[0]
    )
    if not bounds:
        return [staged]
    run_id = F.col("run_id")
    inner_ranges = [(run_id > low) & (run_id <= high) for low, high in pairwise(bounds)]
    return [
        staged.filter(cond)
        for cond in [run_id <= bounds[0], *inner_ranges, run_id > bounds[-1]]
    ]
