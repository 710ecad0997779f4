"""Message topics backed by Kafka, or by a folder when no cluster is available.

Both backends are read as `partition_no`, `msg_offset`, `arrived_at` and `payload`. Both publish
rows of `file_name`, `line_no` and `message`, and return the published records.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.replay import stream_parquet
from footfall.sources.tables import MESSAGE_SCHEMA
from footfall.workspace import pin

_PUBLISHED_SCHEMA = (
    f"{MESSAGE_SCHEMA}, publication string, file_name string, line_no bigint"
)
# Without `maxRecordsPerPartition`, one task would read an entire Kafka partition, however large.
_READ_OPTIONS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "1000000"}


def _payload_column() -> Column:
    return F.col("message").cast("binary").alias("payload")


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of at most `messages_per_file` messages (0 for no limit)."""

    path: str
    messages_per_file: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message. Use `pacing.follow` for rate limiting."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA)

    def publish(self, messages: DataFrame) -> DataFrame:
        """Append messages. Each file becomes a new partition, with line numbers as offsets."""
        publication_id = F.lit(uuid4().hex)
        records_df = messages.select(
            F.shiftrightunsigned(F.xxhash64(publication_id, "file_name"), 1).alias(
                "partition_no"
            ),
            F.col("line_no").alias("msg_offset"),
            F.current_timestamp().alias("arrived_at"),
            _payload_column(),
            publication_id.alias("publication"),
            "file_name",
            "line_no",
        )
        writer = records_df.write.option("maxRecordsPerFile", self.messages_per_file)
        writer.mode("append").parquet(self.path)
        topic_df = messages.sparkSession.read.schema(_PUBLISHED_SCHEMA).parquet(
            self.path
        )
        published_df = topic_df.filter(F.col("publication") == publication_id)
        return published_df.select("file_name", "line_no", "payload")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, which must be on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def stream(
        self, spark: SparkSession, max_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the topic from the earliest offsets, unless overridden in `options`."""
        rate_limit = (
            {} if max_per_trigger is None else {"maxOffsetsPerTrigger": max_per_trigger}
        )
        return self._load(spark.readStream.options(**rate_limit))

    def publish(self, messages: DataFrame) -> DataFrame:
        """Publish unkeyed messages with at-least-once delivery, blocking until all are acked."""
        records_df = pin(messages.select("file_name", "line_no", _payload_column()))
        options = self._options({"topic": self.name, "kafka.acks": "all"})
        values_df = records_df.select(F.col("payload").alias("value"))
        values_df.write.format(self.connector).options(**options).mode("append").save()
        return records_df

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _load(self, reader) -> DataFrame:
        options = self._options({"subscribe": self.name, **_READ_OPTIONS})
        records_df = reader.format(self.connector).options(**options).load()
        return records_df.select(
            F.col("partition").cast("long").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").alias("payload"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open `kafka://host:port[,host:port]/name` as a Kafka topic, and anything else as a folder."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FolderTopic(address)
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(parts.netloc, name, dict(options or {}))
