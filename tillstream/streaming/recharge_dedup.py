"""Deduplicate redelivered and resent notifications in the recharge stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.recharges import recharge_orders
from tillstream.functions.text import fingerprint
from tillstream.functions.times import hour_key
from tillstream.plans.recharge_totals import aggregate_orders
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.protocols import BatchSink
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream

# These columns are all derived from the payload, so they are identical across duplicates.
_ORDER_COLUMNS = ["request_id", "result_code", "province_code", "amount", "success"]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation
    combines them before the shuffle, so even heavily duplicated messages are cheap. In a stream,
    ``current_timestamp`` is the batch timestamp, even on replay, so a row is new if its first-seen
    and last-seen timestamps are equal.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start_recharge_dedup(
    topic: Topic, settings: StreamSettings, clean: BatchSink
) -> StreamingQuery:
    """Append one order per distinct payload to ``clean``, with no time limit on deduplication."""
    orders = recharge_orders(topic.stream(settings.batch_cap))
    orders_with_digest = orders.select(
        *_ORDER_COLUMNS, fingerprint("payload").alias("payload_digest")
    )
    return start_stream(
        deduplicate_stream(orders_with_digest), clean.append, settings, "update"
    )


def stream_recharge_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, successes and amount per hour after deduplicating by payload."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        clean = BatchFolder(spark, replay.path("clean"))
        replay.run(start_recharge_dedup, clean)
        totals = aggregate_orders(
            clean.read().withColumn("hour", hour_key("request_id")), "hour"
        )
    return totals.select("hour", "orders", "successes", "amount")
