"""Send a DataFrame of requests to the price feed from the executors."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Takes (endpoint, parameters) and returns the response body, or raises FileNotFoundError if the
# feed has no such resource. The endpoints are prices, provinces and commodities.
Connection = Callable[[str, dict], str | None]

# Maps each price request column to the feed's query parameter name.
QUERY_PARAMETERS = {
    "price_level_id": "level_harga_id",
    "commodity_id": "komoditas_id",
    "period_date": "period_date",
}
RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us")),
        ("outcome", pa.string()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)
# Maximum number of responses a task buffers in memory before yielding a batch.
RESPONSES_PER_BATCH = 500


@dataclass(frozen=True)
class HttpConnection:
    """An HTTP connection that retries timeouts, throttling and server errors with backoff."""

    urls: Mapping[str, str]
    timeout_seconds: float = 30
    retries: int = 2
    backoff_seconds: float = 1
    opener: Callable = urlopen

    def __call__(self, endpoint: str, parameters: dict) -> str:
        url = self.urls[endpoint]
        if parameters:
            url += ("&" if "?" in url else "?") + urlencode(parameters)
        for attempt in range(self.retries):
            try:
                return self._get(url)
            except OSError as error:
                if not _is_transient(error):
                    raise
            time.sleep(self.backoff_seconds * 2**attempt)
        return self._get(url)

    def _get(self, url: str) -> str:
        try:
            with self.opener(url, timeout=self.timeout_seconds) as response:
                return response.read().decode(errors="replace")
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                raise FileNotFoundError(url) from error
            raise


def _is_transient(error: OSError) -> bool:
    if isinstance(error, HTTPError):
        return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500
    return not isinstance(error, FileNotFoundError)


def send_requests(
    requests_df: DataFrame, connection: Connection, max_concurrency: int
) -> DataFrame:
    """Send each request (an ``endpoint`` plus any ``QUERY_PARAMETERS``) and add its response.

    ``outcome`` is fetched, not_found or failed, and a failure never stops the other requests.
    Each of the ``max_concurrency`` tasks sends its requests sequentially. Every evaluation of the
    result calls the feed again, so write it once and read it back.
    """
    schema = StructType(
        [
            *requests_df.schema,
            *from_arrow_schema(RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
        ]
    )
    partitioned_df = requests_df.repartitionByRange(
        max_concurrency, *requests_df.columns
    )
    responses_df = partitioned_df.sortWithinPartitions(*requests_df.columns).mapInArrow(
        partial(_fetch_batches, connection), schema
    )
    return responses_df.withColumn(
        "response_id", F.xxhash64(*requests_df.columns, "fetched_at")
    )


def _fetch_batches(
    connection: Connection, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), RESPONSES_PER_BATCH):
            requests = batch.slice(start, RESPONSES_PER_BATCH)
            responses = [
                _fetch_response(connection, request) for request in requests.to_pylist()
            ]
            columns = [
                pa.array(values, f.type)
                for values, f in zip(zip(*responses), RESPONSE_SCHEMA)
            ]
            yield pa.record_batch(
                [*requests.columns, *columns],
                batch.schema.names + RESPONSE_SCHEMA.names,
            )


def _fetch_response(
    connection: Connection, request: dict
) -> tuple[datetime, str, str | None, str | None]:
    parameters = {
        name: request[column]
        for column, name in QUERY_PARAMETERS.items()
        if column in request
    }
    outcome = "failed"
    body = None
    error_message = None
    try:
        if (body := connection(request["endpoint"], parameters)) is not None:
            outcome = "fetched"
    except FileNotFoundError:
        outcome = "not_found"
    except Exception as error:
        error_message = repr(error)
    return datetime.now(UTC), outcome, body, error_message
