"""Streaming sales metrics for the shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.ip_ranges import IpRanges
from tillstream.feeds.sales import parse_sales, valid_sales
from tillstream.functions.amounts import partial_sum_int64, to_int64
from tillstream.functions.sketches import SKETCH_AGGREGATION_CONF, hll_sketch
from tillstream.functions.times import day_key
from tillstream.sinks.folders import BatchFolder, KeyedFolder
from tillstream.sinks.protocols import COUNTER_KEYS, BatchSink, KeyedSink
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import (
    StreamSettings,
    start_stream,
    start_validated_stream,
)
from tillstream.streaming.tally import RunningAggregate

BUYER_KEYS = ("day", "province")


def start_sales_monitor(
    topic: Topic,
    settings: StreamSettings,
    ranges: IpRanges,
    counters: KeyedSink,
    rejects: BatchSink,
) -> StreamingQuery:
    """Maintain running sales amounts in the ``total``, ``category`` and ``province`` counters."""
    running_totals = RunningAggregate(
        topic.spark, settings.state_path("sales"), COUNTER_KEYS, {"amount": F.sum}
    )

    def write_batch(sales: DataFrame, batch_id: int) -> None:
        increments = (
            sales.groupBy("category", "province")
            .agg(partial_sum_int64("amount").alias("amount"))
            .withColumn("total", lit("total"))
            .unpivot("amount", ["total", "category", "province"], *COUNTER_KEYS)
        )
        updated_totals = running_totals.add(increments, batch_id)
        counters.upsert(
            updated_totals.withColumn("amount", to_int64(col("amount"))), batch_id
        )

    parsed = ranges.locate(parse_sales(topic.stream(settings.batch_cap)))
    return start_validated_stream(
        parsed, ["category", "province", "amount"], write_batch, rejects, settings
    )


def start_buyer_estimates(
    topic: Topic, settings: StreamSettings, ranges: IpRanges, estimates: KeyedSink
) -> StreamingQuery:
    """Upsert sales and estimated distinct buyers per day and province (16 KB of state per key)."""
    sales = ranges.locate(valid_sales(topic.stream(settings.batch_cap)))
    metrics = sales.groupBy(day_key("order_time").alias("day"), "province").agg(
        count("*").alias("sales"), hll_sketch_estimate(hll_sketch("ip")).alias("buyers")
    )
    return start_stream(
        metrics, estimates.upsert, settings, "update", SKETCH_AGGREGATION_CONF
    )


def sales_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final sales counters: overall, by category and by province of the buyer's IP."""
    with Replay(spark, data_dir, "order_messages") as replay:
        counters = KeyedFolder(spark, replay.path("counters"), COUNTER_KEYS)
        rejects = BatchFolder(spark, replay.path("rejects"))
        replay.run(
            start_sales_monitor, IpRanges.from_table(spark, data_dir), counters, rejects
        )
    return counters.read()


def approx_stream_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final sales count and estimated distinct buyer IPs per day and province."""
    with Replay(spark, data_dir, "order_messages") as replay:
        estimates = KeyedFolder(spark, replay.path("buyers"), BUYER_KEYS)
        replay.run(
            start_buyer_estimates, IpRanges.from_table(spark, data_dir), estimates
        )
    return estimates.read()
