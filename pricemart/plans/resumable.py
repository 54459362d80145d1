"""A backfill in quarterly batches that can be interrupted at any point and resumed.

Parquet has no multi-table transactions, so writes are idempotent: they insert only missing keys,
making a partial batch safe to retry. A ledger records completed batches so a restart skips them.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.operators.current import STAGED_LINE_KEY
from pricemart.operators.star import build_star
from pricemart.schemas import DIMENSION_KEYS, RUN_LINEAGE, Extracts
from pricemart.sources.literals import create_dataframe
from pricemart.sources.tables import Table, null_safe_anti_join
from pricemart.sources.warehouse import ParquetWarehouse
from pricemart.workspace import run_concurrently

LEDGER_SCHEMA = "quarter_start date, staged_rows bigint, last_run_id bigint"


def load_by_quarter(
    extracts: Extracts,
    warehouse: ParquetWarehouse,
    before_fact_write: Callable[[date, int], None] = lambda quarter, remaining: None,
) -> list[date]:
    """Append each distinct staged line once, oldest quarter first, and return the quarters loaded.

    A quarter is complete when the ledger has its current row count and last run ID, so quarters
    with new runs are reprocessed. ``before_fact_write`` is called after a quarter's dimensions are
    written, with that quarter and the number remaining. It can report progress or raise to abort.
    """
    ledger = Table(warehouse.spark, warehouse.path("load_ledger"), LEDGER_SCHEMA)
    batches = extracts.prices.groupBy(_quarter_start()).agg(
        F.count("*").alias("staged_rows"), F.max("run_id").alias("last_run_id")
    )
    pending = sorted(
        null_safe_anti_join(batches, ledger.read(), batches.columns).collect()
    )
    fact = warehouse.fact(RUN_LINEAGE)
    fact.recover()
    for batch_no, batch in enumerate(pending, 1):
        quarter = batch.quarter_start
        prices = _filter_by_quarter(extracts.prices, quarter)
        star = build_star(extracts._replace(prices=prices), RUN_LINEAGE)
        run_concurrently(
            warehouse.spark,
            *[
                partial(warehouse.add_members, name, getattr(star, name))
                for name in DIMENSION_KEYS
            ],
        )
        before_fact_write(quarter, len(pending) - batch_no)
        incoming = star.fact_daily_price.distinct()
        stored = _filter_by_quarter(fact.read(), quarter)
        fact.append(
            incoming
            if stored.isEmpty()
            else null_safe_anti_join(incoming, stored, STAGED_LINE_KEY)
        )
        ledger.append(create_dataframe(warehouse.spark, [batch], LEDGER_SCHEMA))
    return [batch.quarter_start for batch in pending]


def _filter_by_quarter(staged: DataFrame, quarter: date) -> DataFrame:
    start, end = (
        F.add_months(F.lit(quarter), months).cast("timestamp_ntz") for months in (0, 3)
    )
    return staged.filter((F.col("staged_at") >= start) & (F.col("staged_at") < end))


def compute_quarter_totals(warehouse: ParquetWarehouse) -> DataFrame:
    """Compute control totals for each loaded quarter from the fact table and date dimension."""
    dates = warehouse.read("dim_date").select("date_id", "price_date")
    return (
        warehouse.fact(RUN_LINEAGE)
        .read()
        .groupBy(_quarter_start(), "run_id", "date_id")
        .agg(F.count("*").alias("fact_rows"), F.sum("avg_price").alias("price_sum"))
        .join(dates, "date_id", "left")
        .groupBy("quarter_start")
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("price_sum").alias("price_sum"),
            F.count_distinct("price_date").alias("date_count"),
        )
    )


def _quarter_start() -> Column:
    return F.trunc(F.col("staged_at").cast("date"), "quarter").alias("quarter_start")
