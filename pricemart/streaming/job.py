"""Base class for streaming jobs: start, resume from a checkpoint and run to completion."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Applied unless the session overrides them. RocksDB keeps state on disk instead of the JVM heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A job that processes one or more streams and writes tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the writer for its sink."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        With a trigger interval ``every``, such as "1 minute", the query runs until it is stopped.
        Otherwise it terminates after processing the data available at startup.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).trigger(**trigger)
        with _QUERY_START_LOCK, _session_defaults(self.spark, STREAM_DEFAULTS):
            return writer.option("checkpointLocation", self._path("checkpoint")).start()

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Like :meth:`start`, but block until the query terminates and return the result."""
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}"


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a starting query can copy them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
