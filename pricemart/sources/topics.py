"""Sources and sinks for order messages: a Kafka topic or a file-based substitute."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricemart.functions.dates import utc_time


class Topic(Protocol):
    """A sink for messages without keys."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the string column ``value`` as UTF-8."""

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far into the string column ``message``."""


@dataclass(frozen=True)
class FolderTopic:
    """A directory of text files with one message per line and exactly-once delivery."""

    path: str

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends text files to the directory."""
        return messages_df.writeStream.format("text").option("path", self.path)

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read the committed messages into the string column ``message``."""
        return spark.read.schema("message string").text(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed.

    Spark's Kafka sink is at-least-once, so a retried task can produce duplicate messages. The jobs
    that maintain order totals deduplicate them.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that waits for the brokers to acknowledge every message."""
        options = self._settings({"topic": self.name, "kafka.acks": "all"})
        return messages_df.writeStream.format("kafka").options(**options)

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read the retained messages into the string column ``message``."""
        kafka_df = spark.read.format("kafka").load(
            **self._settings({"subscribe": self.name})
        )
        return kafka_df.select(F.col("value").cast("string").alias("message"))

    def records(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offsets, in the schema the order jobs expect."""
        options = self._settings(
            {"subscribe": self.name, "startingOffsets": "earliest"}
        )
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def _settings(self, defaults: dict[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        utc_time(F.unix_micros("timestamp"), "MICROSECOND").alias("appended_at"),
        F.col("value").alias("message"),
    )
