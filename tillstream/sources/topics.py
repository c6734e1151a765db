"""Kafka and directory-backed topics, exposed as message streams with ``MESSAGE_SCHEMA``."""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.operators.lookups import broadcast_if_small
from tillstream.session import materialize
from tillstream.sinks.folders import BatchFolder
from tillstream.sources.tables import MESSAGE_SCHEMA, PARTITION_KEYS

DEFAULT_MESSAGES_PER_BATCH = 1_000_000
DEFAULT_BYTES_PER_BATCH = 8 * 2**30

# monotonically_increasing_id stores the per-task row number in its lower 33 bits.
_ROWS_PER_TASK = 2**33


class Topic(Protocol):
    """A message source that also supports publishing."""

    spark: SparkSession

    def stream(
        self, batch_cap: int | None = None, starts: DataFrame | None = None
    ) -> DataFrame:
        """Stream all messages from the earliest offset, or only the partitions in ``starts``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with ``topic``, ``msg_key`` and ``payload`` columns."""


def filter_from_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Filter messages to the partitions in ``starts``, at or after each one's ``until_offset``.

    Each topic's minimum offset is also applied as a literal to enable Parquet row group pruning.
    """
    start_offsets = materialize(
        starts.select(*PARTITION_KEYS, col("until_offset").alias("_start"))
    )
    predicates = [
        (col("topic") == topic) & (col("msg_offset") >= min_offset)
        for topic, min_offset in sorted(
            start_offsets.groupBy("topic").min("_start").collect()
        )
    ]
    return (
        messages.filter(reduce(operator.or_, predicates, lit(False)))
        .join(broadcast_if_small(start_offsets), PARTITION_KEYS)
        .filter(col("msg_offset") >= col("_start"))
        .select(*messages.columns)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files, which are read oldest first.

    ``batch_cap`` and ``default_cap`` limit the files per batch. If neither is set, batches are
    limited to ``batch_bytes``. ``is_table`` enables Hive-style partition discovery (``topic=x``).
    """

    spark: SparkSession
    path: str
    default_cap: int | None = None
    schema: str = MESSAGE_SCHEMA
    batch_bytes: int = DEFAULT_BYTES_PER_BATCH
    is_table: bool = False

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        df = reader.schema(self.schema).parquet(
            self.path, recursiveFileLookup=not self.is_table
        )
        return df.select(*StructType.fromDDL(self.schema).names)

    def stream(
        self, batch_cap: int | None = None, starts: DataFrame | None = None
    ) -> DataFrame:
        max_files = batch_cap or self.default_cap
        options = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": self.batch_bytes}
        )
        messages = self._load(self.spark.readStream.options(**options))
        return messages if starts is None else filter_from_offsets(messages, starts)

    def read(self) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return self._load(self.spark.read)

    def partitions(self) -> list[tuple[str, int]]:
        """List the partitions that currently contain messages."""
        return [
            tuple(row)
            for row in self.read().select(*PARTITION_KEYS).distinct().collect()
        ]

    def publish(self, messages: DataFrame) -> None:
        """Append the messages as one batch, with new offsets and ``arrived_at`` set to now.

        Each write task maps to a partition and each batch gets its own offset range, so
        (partition, offset) pairs are unique without a shuffle.
        """
        sink = BatchFolder(self.spark, self.path)
        batch_id = sink.next_batch_id()
        offset = (
            monotonically_increasing_id() % _ROWS_PER_TASK + batch_id * _ROWS_PER_TASK
        )
        records = messages.select(
            "topic",
            spark_partition_id().cast("long").alias("partition_id"),
            offset.alias("msg_offset"),
            localtimestamp().alias("arrived_at"),
            "msg_key",
            "payload",
        )
        sink.append(records, batch_id)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and decode the columns of Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """One or more Kafka topics. ``batch_cap`` limits messages per batch across all partitions.

    Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    names: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read_options(
        self, batch_cap: int | None, starts: DataFrame | None
    ) -> dict[str, str]:
        """Build options that subscribe to the topics, or assign the partitions in ``starts``."""
        if starts is None:
            topic_options = {
                "subscribe": ",".join(self.names),
                "startingOffsets": "earliest",
            }
        else:
            offsets: dict[str, dict[int, int]] = {}
            for row in starts.filter(col("topic").isin(*self.names)).collect():
                offsets.setdefault(row.topic, {})[row.partition_id] = row.until_offset
            if not offsets:
                raise ValueError(f"no saved offset belongs to {', '.join(self.names)}")
            assignment = {
                topic: sorted(partitions) for topic, partitions in offsets.items()
            }
            topic_options = {
                "assign": json.dumps(assignment),
                "startingOffsets": json.dumps(offsets),
            }
        max_offsets = batch_cap or DEFAULT_MESSAGES_PER_BATCH
        return {
            **topic_options,
            "maxOffsetsPerTrigger": str(max_offsets),
            **self._connection(),
        }

    def stream(
        self, batch_cap: int | None = None, starts: DataFrame | None = None
    ) -> DataFrame:
        options = self.read_options(batch_cap, starts)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish with at-least-once delivery: a retried task resends its messages."""
        records = messages.select("topic", "msg_key", "payload").toDF(
            "topic", "key", "value"
        )
        records.write.format("kafka").options(**self._connection()).save()


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open ``kafka://host:port[,...]/topic[,...][?option=value]`` or ``folder[?batchBytes=N]``."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        path, _, batch_bytes = address.partition("?batchBytes=")
        return FolderTopic(
            spark, path, batch_bytes=int(batch_bytes or DEFAULT_BYTES_PER_BATCH)
        )
    topic_names = url.path.lstrip("/").split(",")
    return KafkaTopic(spark, url.netloc, topic_names, dict(parse_qsl(url.query)))
