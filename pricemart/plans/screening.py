"""Jobs that validate inputs before a load and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.operators.audits import (
    MAX_UNUSABLE_SHARE,
    deduplicate_with_counts,
    profile_runs,
)
from pricemart.operators.current import STAGED_LINE_KEY
from pricemart.operators.payloads import (
    outline_payloads,
    payload_verdicts,
    rejected_payloads,
)
from pricemart.plans.quarantine import Quarantine
from pricemart.schemas import STAGED_PRICES_SCHEMA
from pricemart.sources.csv_files import parse_price_lines
from pricemart.sources.inputs import InputReader
from pricemart.sources.tables import Table
from pricemart.workspace import materialize, run_concurrently


def screen_payloads(payloads: DataFrame, location: str) -> DataFrame:
    """Quarantine payloads that can't be loaded and return every payload's validation result."""
    results = materialize(
        payload_verdicts(outline_payloads(payloads)), "payload-verdicts"
    )
    Quarantine(payloads.sparkSession, location).add(
        "price_payloads", rejected_payloads(results)
    )
    return results.select("payload_id", "verdict", "province_rows", "zone_rows")


def screen_price_lines(lines: DataFrame, location: str) -> DataFrame:
    """Quarantine a copy of each malformed CSV line and return the parseable fields of all lines."""
    text_if_malformed = F.when(F.col("is_malformed"), F.col("line_text"))
    parsed = materialize(
        parse_price_lines(lines).withColumn("line_text", text_if_malformed),
        "price-lines",
    )
    Quarantine(lines.sparkSession, location).add(
        "price_lines", parsed.filter("is_malformed")
    )
    return parsed.drop("line_no", "line_text")


def screen_runs(
    staged: DataFrame, location: str, max_unusable_share: float = MAX_UNUSABLE_SHARE
) -> DataFrame:
    """Accept or quarantine each run as a whole and return its data quality profile.

    Deduplicated lines from accepted runs are written to the ``staged_prices`` table in
    ``location`` for downstream load jobs.
    """
    spark = staged.sparkSession
    lines = materialize(deduplicate_with_counts(staged), "distinct-lines")
    profiles = materialize(profile_runs(lines, max_unusable_share), "run-profiles")
    failed_runs = profiles.filter(~F.col("passed"))
    accepted = lines.join(failed_runs, "run_id", "left_anti")
    rejected = staged.join(failed_runs, "run_id", "left_semi")
    target = Table(
        spark,
        InputReader(spark, location).location("staged_prices"),
        STAGED_PRICES_SCHEMA,
    )
    run_concurrently(
        spark,
        lambda: target.insert_missing(accepted, STAGED_LINE_KEY),
        lambda: Quarantine(spark, location).add("failed_runs", rejected),
    )
    return profiles
