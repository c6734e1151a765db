"""Close hourly sales windows after a grace period and route late sales to a separate sink.

Each partition tracks its own maximum event time. Spark's watermark is unsuitable because it is
global across partitions, advances only between batches, and drops late records.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.sales import TEXT_FIELDS, timestamped_sales
from tillstream.functions.amounts import partial_sum_int64, sum_int64
from tillstream.functions.times import hour_key, interval_seconds, time_bucket_index
from tillstream.operators.lookups import materialize_lookup
from tillstream.session import cached
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.protocols import BatchSink
from tillstream.sources.tables import PARTITION_KEYS, POSITION_KEYS
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream
from tillstream.streaming.tally import RunningAggregate

GRACE_SECONDS = 600
_SECONDS_PER_HOUR = 3600
_MIN_OFFSET_SENTINEL = -(2**63)


def _find_closing_offsets(sales: DataFrame, grace_seconds: int) -> DataFrame:
    """Return the first offset that closes each hour per partition, or null if it is still open."""
    event_hour = time_bucket_index(col("sold_at"), _SECONDS_PER_HOUR)
    last_closed_hour = (
        time_bucket_index(
            col("sold_at") - interval_seconds(grace_seconds), _SECONDS_PER_HOUR
        )
        - 1
    )
    hour_desc_window = Window.partitionBy(*PARTITION_KEYS).orderBy(desc("hour_number"))
    hours = posexplode(array(event_hour, last_closed_hour)).alias(
        "closes", "hour_number"
    )
    return (
        sales.select(*POSITION_KEYS, hours)
        .groupBy(*PARTITION_KEYS, "hour_number")
        .agg(F.min(when(col("closes") == 1, col("msg_offset"))).alias("closed_by"))
        .withColumn("closed_by", F.min("closed_by").over(hour_desc_window))
    )


def mark_late(
    sales: DataFrame, max_event_times: DataFrame | None, grace_seconds: int
) -> DataFrame:
    """Add ``is_late``, true if an earlier offset in the same partition closed the sale's hour.

    This needs only one offset per partition and hour, so the sales are not shuffled or sorted.
    ``max_event_times`` holds each partition's latest ``sold_at`` from previous batches.
    """
    event_times = sales.select(*POSITION_KEYS, "sold_at")
    if max_event_times is not None:
        event_times = event_times.unionByName(
            max_event_times.withColumn("msg_offset", lit(_MIN_OFFSET_SENTINEL))
        )
    closing_offsets = materialize_lookup(
        _find_closing_offsets(event_times, grace_seconds)
    )
    is_late = coalesce(col("closed_by") < col("msg_offset"), lit(False))
    return (
        sales.withColumn(
            "hour_number", time_bucket_index(col("sold_at"), _SECONDS_PER_HOUR)
        )
        .join(closing_offsets, [*PARTITION_KEYS, "hour_number"], "left")
        .select(*sales.columns, is_late.alias("is_late"))
    )


def _parse_sales(messages: DataFrame) -> DataFrame:
    return timestamped_sales(messages).select(
        *POSITION_KEYS, *TEXT_FIELDS, "amount", "sold_at"
    )


def _start_query(
    stream: DataFrame,
    settings: StreamSettings,
    report: BatchSink,
    late_sales: BatchSink,
    grace_seconds: int,
) -> StreamingQuery:
    spark = stream.sparkSession
    max_event_times = RunningAggregate(
        spark, settings.state_path("clocks"), PARTITION_KEYS, {"sold_at": F.max}
    )
    is_late = col("is_late")
    amount = col("amount")
    aggregations = [
        count_if(~is_late).alias("sales"),
        partial_sum_int64(when(~is_late, amount).otherwise(0)).alias("amount"),
        count_if(is_late).alias("late_sales"),
        partial_sum_int64(when(is_late, amount).otherwise(0)).alias("late_amount"),
    ]

    def write_batch(sales: DataFrame, batch_id: int) -> None:
        with cached(sales):
            flagged_sales = mark_late(
                sales, max_event_times.before(batch_id), grace_seconds
            )
            hourly_totals = flagged_sales.groupBy(
                hour_key("order_time").alias("hour")
            ).agg(*aggregations)
            report.append(hourly_totals, batch_id)
            late_sales.append(flagged_sales.filter(is_late).drop("is_late"), batch_id)
            max_event_times.add(sales, batch_id)

    return start_stream(stream, write_batch, settings)


def start_hourly_close(
    topic: Topic,
    settings: StreamSettings,
    report: BatchSink,
    late_sales: BatchSink,
    grace_seconds: int = GRACE_SECONDS,
) -> StreamingQuery:
    """Append each batch's hourly on-time and late totals to ``report``, late rows to ``late_sales``.

    Batches must arrive in offset order within each partition, as they do from Kafka.
    """
    sales = _parse_sales(topic.stream(settings.batch_cap))
    return _start_query(sales, settings, report, late_sales, grace_seconds)


def aggregate_hourly_report(report_rows: DataFrame) -> DataFrame:
    """Sum the hourly totals across batches, including hours that are still open."""
    metric_columns = ("sales", "amount", "late_sales", "late_amount")
    return report_rows.groupBy("hour").agg(
        *(sum_int64(name).alias(name) for name in metric_columns)
    )


def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late sales totals per hour, using a ten-minute grace period."""
    with Replay(spark, data_dir, "order_messages") as replay:
        report = BatchFolder(spark, replay.path("hours"))
        late_sales = BatchFolder(spark, replay.path("late_sales"))
        sales = replay.in_order(_parse_sales(replay.rows), "msg_offset")
        _start_query(
            sales, replay.settings, report, late_sales, GRACE_SECONDS
        ).awaitTermination()
    return aggregate_hourly_report(report.read())
