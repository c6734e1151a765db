"""Raw message archive for all topics, from which any report can be rebuilt."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, octet_length
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.amounts import sum_counts
from tillstream.sinks.folders import BatchFolder
from tillstream.sources.tables import POSITION_KEYS, union_feeds
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream


class Archive:
    """Raw messages, partitioned by ``feed`` and ``arrival_day``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchFolder(spark, path, partition_by=["feed", "arrival_day"])

    def add(self, messages: DataFrame, batch_id: int) -> None:
        with_arrival_day = messages.withColumn(
            "arrival_day", col("arrived_at").cast("date")
        )
        self._table.append(with_arrival_day, batch_id, gather=False)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")


def start_archive(
    topics: Mapping[str, Topic], settings: StreamSettings, archive: Archive
) -> StreamingQuery:
    """Archive every message from ``topics`` (keyed by feed name) exactly once.

    Seen offsets are tracked in Spark's state store, so the archive is never read back and batch
    cost does not depend on the age of redeliveries. Payloads are shuffled once, by message
    position, which avoids skew.
    """
    streams = {feed: topic.stream(settings.batch_cap) for feed, topic in topics.items()}
    deduplicated = union_feeds(streams).dropDuplicates(["feed", *POSITION_KEYS])
    return start_stream(deduplicated, archive.add, settings)


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all three feeds and return message statistics per feed, topic and day."""
    with (
        Replay(spark, data_dir, "recharge_messages") as recharge,
        Replay(spark, data_dir, "order_messages") as order,
        Replay(spark, data_dir, "topup_messages") as topup,
    ):
        archive = Archive(spark, recharge.path("archive"))
        topics = dict(
            recharge=recharge.backlog(), order=order.backlog(), topup=topup.backlog()
        )
        start_archive(topics, recharge.settings, archive).awaitTermination()
    return (
        archive.read()
        .groupBy("feed", "topic", "arrival_day")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("payload")).alias("null_payloads"),
            sum_counts(octet_length("payload")).alias("payload_bytes"),
        )
    )
