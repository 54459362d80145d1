"""Backfill gaps in an existing warehouse by fetching and loading only the missing days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import date_from_key, request_date
from pricemart.operators.current import COMMODITY_DAY_KEY, PRICE_KEY
from pricemart.operators.ordering import keep_top_n_per_key
from pricemart.operators.payloads import (
    OK,
    RETAIL_LEVEL,
    flatten_prices,
    parse_payloads,
    rejected_payloads,
)
from pricemart.operators.requests import find_missing_days
from pricemart.operators.star import dim_date, fact_daily_price
from pricemart.plans.fetch import REQUEST, fetch_prices
from pricemart.plans.quarantine import Quarantine
from pricemart.schemas import PAYLOAD_LINEAGE
from pricemart.sources.feed import Connection
from pricemart.sources.literals import create_empty_dataframe
from pricemart.sources.warehouse import ParquetWarehouse
from pricemart.workspace import materialize, run_concurrently


def fill_missing_days(
    warehouse: ParquetWarehouse,
    connection: Connection,
    input_folder: str,
    commodities: DataFrame | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    price_level: int = RETAIL_LEVEL,
    max_concurrency: int = 8,
) -> DataFrame:
    """Backfill the fact table gaps from :func:`find_missing_days` and return per-request outcomes.

    Responses are stored in ``input_folder``. Only the first row per area for the requested
    commodity and day is appended, so existing rows are unchanged and reruns create no duplicates.
    Unmatched rows and invalid responses are quarantined.
    """
    warehouse.fact().recover()
    existing_prices = (
        warehouse.fact()
        .read()
        .withColumn("price_date", date_from_key(F.col("date_id")))
    )
    request_columns = {
        "price_level_id": F.lit(price_level),
        "period_date": request_date("price_date"),
    }
    gaps = find_missing_days(existing_prices, commodities, start_date, end_date)
    requests = materialize(gaps.withColumns(request_columns), "missing-days")
    payloads = fetch_prices(
        requests, connection, input_folder, max_concurrency, repeat=True
    )
    latest_payloads = keep_top_n_per_key(
        payloads.join(requests, REQUEST), REQUEST, [F.desc("fetched_at")]
    )
    parsed = materialize(parse_payloads(latest_payloads), "parsed-payloads")
    return _build_backfill_report(parsed, _load_matching_rows(parsed, warehouse))


def _load_matching_rows(parsed: DataFrame, warehouse: ParquetWarehouse) -> DataFrame:
    """Load and return the rows that match their request, quarantining unmatched rows."""
    requested = parsed.select(
        "payload_id", *COMMODITY_DAY_KEY, F.lit(True).alias("requested")
    )
    prices = flatten_prices(parsed).join(
        requested, ["payload_id", *COMMODITY_DAY_KEY], "left"
    )
    is_valid = F.isnotnull("requested") & F.isnotnull("area_id")
    new_prices = materialize(
        keep_top_n_per_key(prices.filter(is_valid), PRICE_KEY, ["row_no"]), "new-prices"
    )
    quarantine = Quarantine(warehouse.spark, warehouse.location)
    rejected = rejected_payloads(parsed).filter(F.col("outcome") != "not_found")
    run_concurrently(
        warehouse.spark,
        lambda: quarantine.add("price_payloads", rejected),
        lambda: quarantine.add("unrequested_prices", prices.filter(~is_valid)),
        lambda: warehouse.add_members("dim_date", dim_date(new_prices)),
    )
    fact = warehouse.fact(warehouse.stored_lineage())
    new_facts = fact_daily_price(new_prices, PAYLOAD_LINEAGE)
    fact.append(
        create_empty_dataframe(warehouse.spark, fact.schema).unionByName(
            new_facts, allowMissingColumns=True
        )
    )
    return new_prices


def _build_backfill_report(parsed: DataFrame, new_prices: DataFrame) -> DataFrame:
    totals = new_prices.groupBy(*COMMODITY_DAY_KEY).agg(
        F.count("*").alias("rows_added"), F.sum("avg_price").alias("price_sum")
    )
    outcome = (
        F.when(F.col("outcome") == "not_found", "not_found")
        .when(F.col("verdict") == OK, "loaded")
        .otherwise("rejected")
    )
    requests = parsed.select("commodity_id", "price_date", outcome.alias("outcome"))
    return requests.join(totals, ["commodity_id", "price_date"], "left").fillna(
        {"rows_added": 0}
    )
