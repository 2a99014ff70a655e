"""Message topics backed by Kafka or a directory of Parquet files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.sources.tables import append_with_ids, get_max_id, read_or_empty

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16


class Topic(Protocol):
    """A log of keyed text messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages with `msg_key` and `msg_value` columns."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the `schemas.TOPIC_MESSAGES` schema."""


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic. New streams start from the earliest message."""

    path: str
    files_per_batch: int = 1000

    def publish(self, messages: DataFrame) -> None:
        records_df = messages.select(
            "msg_key", "msg_value", F.now().alias("received_at")
        )
        last_offset = get_max_id(messages.sparkSession, self.path, "msg_offset")
        append_with_ids(records_df, self.path, last_offset, "msg_offset")

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.TOPIC_MESSAGES)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_or_empty(spark, schemas.TOPIC_MESSAGES, self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package in the Spark session."""

    servers: str
    name: str
    starting_offsets: str = "earliest"
    messages_per_batch: int = 1_000_000

    def publish(self, messages: DataFrame) -> None:
        records_df = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records_df.write.save(format="kafka", **self.writer_options())

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def writer_options(self) -> dict[str, str]:
        """Return Kafka sink options that require acknowledgment from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.retries": "5",
            "topic": self.name,
        }

    def reader_options(self) -> dict[str, str]:
        """Return Kafka source options that cap the micro-batch size when processing a backlog."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }


def open_topic(location: str, starting_offsets: str = "earliest") -> Topic:
    """Return a `KafkaTopic` for `kafka://<servers>/<name>`, or a `FolderTopic` otherwise."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://<servers>/<topic>, got {location}")
    return KafkaTopic(servers, name, starting_offsets)


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the topic message schema.

    `msg_offset` is unique across partitions and increases monotonically within each.
    """
    return records_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("key").cast("string").alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )
