"""Live recharge aggregates maintained in Spark's state store.

Watermarks are intentionally omitted: orders can arrive days late and would be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring, window
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.provinces import Provinces
from tillstream.feeds.recharges import recharge_orders
from tillstream.functions.times import compact_time
from tillstream.operators.projection import with_column_once
from tillstream.plans.recharge_totals import (
    leaderboard,
    aggregate_orders,
    with_failures,
)
from tillstream.sinks.folders import KeyedFolder, SnapshotFolder
from tillstream.sinks.protocols import COUNTER_KEYS, KeyedSink, SnapshotSink
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream

WINDOW_KEYS = ("window_start", "province")


def _read_named_orders(
    topic: Topic, settings: StreamSettings, provinces: Provinces
) -> DataFrame:
    return provinces.name(recharge_orders(topic.stream(settings.batch_cap)))


def start_failure_counters(
    topic: Topic, settings: StreamSettings, provinces: Provinces, counters: KeyedSink
) -> StreamingQuery:
    """Upsert failed order counts into ``counters``, keyed by hour with one field per province."""
    totals = aggregate_orders(
        _read_named_orders(topic, settings, provinces), "hour", "province"
    )
    failures = with_failures(totals).select("hour", "province", "failures")
    return start_stream(
        failures.toDF(*COUNTER_KEYS, "value"), counters.upsert, settings, "update"
    )


def start_leaderboard(
    topic: Topic,
    settings: StreamSettings,
    provinces: Provinces,
    board: SnapshotSink,
    k: int = 10,
) -> StreamingQuery:
    """Overwrite ``board`` after each batch with the top ``k`` provinces by cumulative orders."""

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        board.replace(leaderboard(totals, k), batch_id)

    running_totals = aggregate_orders(
        _read_named_orders(topic, settings, provinces), "province"
    )
    return start_stream(
        running_totals.drop("amount"), write_batch, settings, "complete"
    )


def start_sliding_success(
    topic: Topic,
    settings: StreamSettings,
    provinces: Provinces,
    windows: KeyedSink,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Upsert each province's success rate over sliding windows of request time."""
    requested_at = compact_time(substring("request_id", 1, 14))
    orders = with_column_once(
        _read_named_orders(topic, settings, provinces), "requested_at", requested_at
    )
    windowed = orders.withColumn("window", window("requested_at", length, step))
    success_rates = aggregate_orders(windowed, "window", "province").select(
        col("window.start").alias("window_start"),
        "province",
        "orders",
        "successes",
        (col("successes") / col("orders")).alias("success_share"),
    )
    return start_stream(success_rates, windows.upsert, settings, "update")


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final failed recharge counts per hour and province, including zeros."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        counters = KeyedFolder(spark, replay.path("counters"), COUNTER_KEYS)
        replay.run(
            start_failure_counters, Provinces.from_table(spark, data_dir), counters
        )
    return counters.read()


def stream_province_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final leaderboard of the top ten provinces by order count."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        board = SnapshotFolder(spark, replay.path("board"))
        replay.run(start_leaderboard, Provinces.from_table(spark, data_dir), board)
    return board.read()


def stream_sliding_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's recharge success rate in one-hour windows sliding by 15 minutes."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        windows = KeyedFolder(spark, replay.path("windows"), WINDOW_KEYS)
        replay.run(
            start_sliding_success, Provinces.from_table(spark, data_dir), windows
        )
    return windows.read()
