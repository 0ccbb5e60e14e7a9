"""Message topics backed by Kafka or by a directory of files.

Every implementation reads from the earliest message and returns the same columns: ``msg_offset``,
``msg_shard``, ``arrived_at`` (UTC) and the payload ``value``.
"""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.sources import files

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_shard bigint, arrived_at timestamp_ntz, value binary"
)
MESSAGE_COLUMNS = ["msg_offset", "msg_shard", "arrived_at", "value"]


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all existing and future messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a batch DataFrame of the messages currently in the topic."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row of ``messages.value`` as a message without a key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options``, such as security settings, are passed through to the connector.
    """

    servers: str
    name: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.envelope(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.envelope(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select("value").write.format("kafka").options(**options).mode(
            "append"
        ).save()

    def source_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {**options, **self.options}

    @staticmethod
    def envelope(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").cast("bigint").alias("msg_shard"),
            _to_utc_ntz(F.col("timestamp")).alias("arrived_at"),
            "value",
        )


@dataclass(frozen=True)
class MessageLog:
    """A Parquet-backed topic, such as a topic export, that stores each message's shard, offset and arrival time."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, "parquet", MESSAGE_SCHEMA, self.files_per_batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages with the current time as their arrival time.

        Each call writes to a new shard, so (shard, offset) pairs stay unique.
        """
        now = F.current_timestamp()
        self.deliver(
            messages.select(
                F.monotonically_increasing_id().alias("msg_offset"),
                F.unix_micros(now).alias("msg_shard"),
                _to_utc_ntz(now).alias("arrived_at"),
                "value",
            )
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages from another topic, preserving their shards, offsets and arrival times."""
        messages.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class JsonLines:
    """A topic backed by text files with one message per line.

    Each file is one shard. Its messages share an arrival time and are unordered.
    """

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._envelope(
            stream_files(spark, self.path, "text", "value string", self.files_per_batch)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._envelope(spark.read.text(self.path))

    def publish(self, messages: DataFrame) -> None:
        messages.select(F.col("value").cast("string")).write.mode("append").text(
            self.path
        )

    @staticmethod
    def _envelope(lines: DataFrame) -> DataFrame:
        return lines.select(
            F.lit(0).cast("bigint").alias("msg_offset"),
            F.xxhash64("_metadata.file_name").alias("msg_shard"),
            _to_utc_ntz(F.col("_metadata.file_modification_time")).alias("arrived_at"),
            F.col("value").cast("binary"),
        )


def open_topic(uri: str, batch_size: int | None = None) -> Topic:
    """Return the topic for ``kafka://servers/name``, a path ending in ``.parquet``, or a JSON Lines directory."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(parsed_uri.netloc, parsed_uri.path.strip("/"), batch_size)
    return (MessageLog if files.infer_format(uri) == "parquet" else JsonLines)(
        uri, batch_size
    )


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory or a single file as a stream."""
    if files.is_file(spark, path):
        # The file source only accepts a directory or a glob, so convert the file path to a glob.
        path = f"{posixpath.dirname(path) or '.'}/{{{posixpath.basename(path)}}}"
    # By default Spark ignores files over a week older than the latest one, which could skip backfills.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(path)


def _to_utc_ntz(timestamp: Column) -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(timestamp)
