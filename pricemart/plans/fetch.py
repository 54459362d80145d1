"""Fetch the feed and persist every response, so that later jobs never have to call it again."""

import math
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.operators.listings import ENDPOINT_COLUMNS
from pricemart.schemas import INPUT_SCHEMAS
from pricemart.sources.feed import QUERY_PARAMETERS, Connection, send_requests
from pricemart.sources.inputs import InputReader
from pricemart.sources.literals import create_dataframe
from pricemart.sources.tables import Table, null_safe_anti_join
from pricemart.workspace import materialize

REQUEST = list(QUERY_PARAMETERS)
# Number of hash buckets for commodities. Each batch covers a range of buckets.
LOTS = 2**30
WAVE_GROWTH = 4


def fetch_prices(
    requests: DataFrame,
    connection: Connection,
    input_folder: str,
    max_concurrency: int = 8,
    requests_per_commit: int = 20_000,
    repeat: bool = False,
    seconds_per_commit: float = 20,
) -> DataFrame:
    """Send each request once, append the responses to ``price_payloads`` and return that table.

    Responses are committed in batches of about ``requests_per_commit`` that never split a
    commodity. Each commit has a fixed cost, so on a fast feed batches grow until they take
    ``seconds_per_commit``; 0 disables growth. Stored requests are skipped, so a restart resumes
    after the last committed batch. ``repeat`` resends stored requests, as backfills require.
    """
    table = _get_response_table(requests.sparkSession, input_folder, "price_payloads")
    unique_requests = requests.select(REQUEST).distinct()
    to_send = (
        unique_requests
        if repeat
        else null_safe_anti_join(unique_requests, table.read(), REQUEST)
    )
    # Sort by bucket so that each batch skips the other batches' pages instead of scanning them.
    bucket = F.pmod(F.xxhash64("commodity_id"), F.lit(LOTS))
    pending = materialize(
        to_send.withColumn("lot", bucket).sortWithinPartitions("lot"), "requests"
    )
    num_chunks = math.ceil(pending.count() / requests_per_commit)
    start_chunk, chunks_per_batch = 0, 1
    while start_chunk < num_chunks:
        start_time = monotonic()
        end_chunk = min(start_chunk + chunks_per_batch, num_chunks)
        in_batch = F.col("lot").between(
            LOTS * start_chunk // num_chunks, LOTS * end_chunk // num_chunks - 1
        )
        batch = pending.filter(in_batch).select(
            *REQUEST, F.lit("prices").alias("endpoint")
        )
        responses = send_requests(batch, connection, max_concurrency)
        table.append(responses.withColumnRenamed("response_id", "payload_id"))
        growth_factor = min(
            seconds_per_commit / (monotonic() - start_time), WAVE_GROWTH
        )
        start_chunk = end_chunk
        chunks_per_batch = max(int(chunks_per_batch * growth_factor), 1)
    return table.read()


def fetch_listings(
    spark: SparkSession, connection: Connection, input_folder: str
) -> DataFrame:
    """Append today's province and commodity listings to ``metadata_payloads`` and return it."""
    table = _get_response_table(spark, input_folder, "metadata_payloads")
    requests = create_dataframe(
        spark, [(name,) for name in ENDPOINT_COLUMNS], "endpoint string"
    )
    responses = send_requests(requests, connection, max_concurrency=1)
    table.append(responses.withColumnRenamed("response_id", "listing_id"))
    return table.read()


def _get_response_table(spark: SparkSession, input_folder: str, name: str) -> Table:
    location = InputReader(spark, input_folder).location(name)
    return Table(
        spark, location, f"{INPUT_SCHEMAS[name]}, outcome string, error string"
    )
