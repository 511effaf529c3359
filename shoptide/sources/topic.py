"""Event topic backends: Kafka, or a Parquet directory that emulates a Kafka topic."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol, get_args
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.schemas import MESSAGE_FIELDS, to_ddl
from shoptide.session import get_parallelism
from shoptide.sources import files
from shoptide.sources.tables import read_parquet, stream_files

StartingOffsets = Literal["latest", "earliest"]

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """A log of keyed messages, ordered within each partition and read with the ``MESSAGE_FIELDS`` schema."""

    spark: SparkSession

    def publish(self, messages_df: DataFrame) -> None:
        """Append each row's ``msg_key`` and ``msg_value`` to the topic.

        Messages with the same key are ordered by ``position``, which is unique, zero-based and may
        have gaps.
        """

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, starting: StartingOffsets, checkpoint: str) -> DataFrame:
        """Read the topic as a stream. ``starting`` is ignored when resuming from a checkpoint."""


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a topic from ``kafka://host:port[,host:port]/name[?option=value&...]`` or a directory path."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, uri)
    _, servers, path, options, _ = urlsplit(uri)
    name = path.removeprefix("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/name, got {servers}{path}")
    return KafkaTopic(spark, servers, name, dict(parse_qsl(options)))


def _validate_starting_offsets(starting: str) -> None:
    if starting not in get_args(StartingOffsets):
        raise ValueError(
            f"starting must be one of {get_args(StartingOffsets)}, not {starting!r}"
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as ``<path>/append=<n>/`` directories, each committed atomically.

    A plain Parquet dump of messages can also be read and streamed as a topic.
    """

    spark: SparkSession
    path: str
    partitions: int = 6

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages, deriving their offsets from ``position``.

        Offsets may have gaps, which avoids a shuffle for hot keys. Extra columns are stored with
        the messages, like Kafka headers.
        """
        null_key_fallback = F.when(F.col("msg_key").isNull(), F.col("position"))
        partition_id = F.pmod(
            F.coalesce(null_key_fallback, F.xxhash64("msg_key")), F.lit(self.partitions)
        )
        records_df = messages_df.withColumns(
            {
                "partition_id": partition_id,
                "msg_offset": F.col("position") + self._end_offset(),
                "appended_at": F.current_timestamp(),
            }
        )
        # Readers skip directories whose names start with an underscore.
        staging_dir = f"{self.path}/_incoming-{uuid4().hex}"
        records_df.drop("position").write.parquet(staging_dir)
        self.append_folder(staging_dir)

    def append_folder(self, staging_dir: str) -> None:
        """Move a fully written directory of messages into the topic as the next ``append=<n>``."""
        files.make_folder(self.spark, self.path)
        files.rename(
            self.spark, staging_dir, f"{self.path}/append={self._next_append()}"
        )

    def read(self, **headers: str) -> DataFrame:
        """Read all messages. ``headers`` maps the names of extra published columns to their types."""
        return read_parquet(self.spark, self.path, MESSAGE_FIELDS | headers)

    def stream(self, starting: StartingOffsets, checkpoint: str) -> DataFrame:
        _validate_starting_offsets(starting)
        files.make_folder(self.spark, self.path)
        first_append = files.get_or_create_number(
            self.spark,
            f"{checkpoint}/first_append",
            self._next_append if starting == "latest" else lambda: -1,
        )
        messages_df = stream_files(
            self.spark, self.path, f"{to_ddl(MESSAGE_FIELDS)}, append bigint"
        )
        return messages_df.filter(F.coalesce("append", F.lit(-1)) >= first_append).drop(
            "append"
        )

    def _appends(self) -> list[int]:
        return files.list_partition_numbers(self.spark, self.path, "append")

    def _next_append(self) -> int:
        return max(self._appends(), default=-1) + 1

    def _end_offset(self) -> int:
        for append_no in reversed(self._appends()):
            messages_df = read_parquet(
                self.spark, f"{self.path}/append={append_no}", MESSAGE_FIELDS
            )
            if (
                max_offset := messages_df.agg(F.max("msg_offset")).first()[0]
            ) is not None:
                return max_offset + 1
        return 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    ``options``, such as ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``, are passed
    through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages with at-least-once delivery: a retried task resends its messages."""
        options = {"topic": self.name, "kafka.linger.ms": "5", **self._connection()}
        to_kafka_records(messages_df).write.format("kafka").options(**options).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.source_options("earliest")
        )
        return from_kafka_records(reader.load())

    def stream(self, starting: StartingOffsets, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(starting)
        )
        return from_kafka_records(reader.load())

    def source_options(self, starting: StartingOffsets) -> dict[str, str]:
        _validate_starting_offsets(starting)
        return {
            "subscribe": self.name,
            "startingOffsets": starting,
            # Split offset ranges evenly across tasks. By default, one task reads an entire hot partition.
            "minPartitions": str(get_parallelism(self.spark)),
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key because Kafka preserves order only per producer."""
    partition_key = F.coalesce(
        "msg_key", F.col("position").cast("string").cast("binary")
    )
    sorted_df = messages_df.repartition(partition_key).sortWithinPartitions("position")
    return sorted_df.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
