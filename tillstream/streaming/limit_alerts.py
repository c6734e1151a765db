"""Emit one alert per phone and month, when the monthly top-up total first exceeds a limit.

A stateful function keyed by phone would process a hot key, such as a dealer, sequentially in one
task. Instead, Spark's state store holds seen offsets and simple sums, so batch cost depends only on
the keys it touches. Running totals within a batch are computed in parallel, in one-minute buckets.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.topups import valid_topups
from tillstream.functions.amounts import MONEY_TOTAL_TYPE, sum_money
from tillstream.functions.times import time_bucket_index
from tillstream.operators.running import in_large_group, with_running
from tillstream.session import cached
from tillstream.sinks.folders import BatchFolder, SnapshotFolder
from tillstream.sinks.protocols import BatchSink
from tillstream.sources.tables import POSITION_KEYS
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream

MONTHLY_LIMIT = Decimal(500)
_KEYS = ["month", "phone"]
_ORDER = ["arrived_at", *POSITION_KEYS]


def _parse_payments(messages: DataFrame) -> DataFrame:
    return valid_topups(messages).select(*_KEYS, *_ORDER, "amount")


def _aggregate_topups_and_sums(payments: DataFrame) -> DataFrame:
    """Emit new top-ups with their sort key in ``place``, and updated totals with a null ``place``."""
    detail_and_total_keys = explode(array(struct(*_ORDER), lit(None)))
    return (
        payments.dropDuplicates(POSITION_KEYS)
        .withColumn("place", detail_and_total_keys)
        .groupBy(*_KEYS, "place")
        .agg(count("*").alias("topups"), sum_money("amount").alias("amount"))
    )


def _compute_running_sums(batch: DataFrame) -> DataFrame:
    """Return the running count and sum per top-up, plus pre-batch totals with a null ``place``."""
    sign = when(isnull("place"), 1).otherwise(-1)
    previous_totals = batch.groupBy(*_KEYS).agg(
        F.sum(sign * col("topups")).alias("topups"),
        sum_money(sign * col("amount")).alias("amount"),
    )
    topups = batch.filter(isnotnull("place"))
    return with_running(
        topups.unionByName(previous_totals, allowMissingColumns=True),
        _KEYS,
        ["place"],
        block=time_bucket_index(col("place.arrived_at"), 60),
        totals={"topups": (F.sum, col("topups")), "amount": (F.sum, col("amount"))},
        split_if=in_large_group(topups, _KEYS),
    )


def _detect_limit_breaches(
    running_totals: DataFrame, refunded_keys: DataFrame, limit: Decimal
) -> DataFrame:
    """Return keys that have ever exceeded the limit, with any new ``alert`` and current ``is_over``.

    Rows from ``refunded_keys`` are unioned in with a null ``place`` and ``amount``.
    """
    is_over_limit = col("amount") > lit(limit)
    count_if_over_limit = when(is_over_limit, col("topups"))
    was_alerted = bool_or(isnull("place") & coalesce(is_over_limit, lit(True)))
    alert = struct(
        min_by("place.arrived_at", count_if_over_limit).alias("alerted_at"),
        F.min(count_if_over_limit).alias("topups"),
        min_by("amount", count_if_over_limit).cast(MONEY_TOTAL_TYPE).alias("amount"),
    )
    return (
        running_totals.unionByName(refunded_keys, allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(
            was_alerted.alias("was_alerted"),
            when(~was_alerted & bool_or(is_over_limit), alert).alias("alert"),
            coalesce(max_by(is_over_limit, "topups"), lit(False)).alias("is_over"),
        )
        .filter("was_alerted OR alert IS NOT NULL")
    )


def _start_query(
    payments: DataFrame, settings: StreamSettings, alerts: BatchSink, limit: Decimal
) -> StreamingQuery:
    # A total over the limit implies that its alert was already emitted. Only the rare keys that a
    # refund brought back within the limit need extra state, until they exceed it again.
    refund_state = SnapshotFolder(
        payments.sparkSession, settings.state_path("refunded")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            is_first_batch = not refund_state.exists(before=batch_id)
            refunded_keys = (
                batch.select(*_KEYS).limit(0)
                if is_first_batch
                else refund_state.read(before=batch_id)
            )
            with cached(
                _detect_limit_breaches(
                    _compute_running_sums(batch), refunded_keys, limit
                )
            ) as breaches:
                new_alerts = breaches.filter(isnotnull("alert"))
                alerts.append(new_alerts.select("phone", "month", "alert.*"), batch_id)
                refund_state.replace(
                    breaches.filter("NOT is_over").select(*_KEYS), batch_id
                )

    return start_stream(
        _aggregate_topups_and_sums(payments), write_batch, settings, "update"
    )


def start_limit_alerts(
    topic: Topic,
    settings: StreamSettings,
    alerts: BatchSink,
    limit: Decimal = MONTHLY_LIMIT,
) -> StreamingQuery:
    """Append each alert to ``alerts`` once. Later refunds neither retract it nor allow another.

    Top-ups are processed in batch order, then by arrival time and message position. Redeliveries
    are deduplicated by position alone, even if offsets or timestamps are out of order.
    """
    return _start_query(
        _parse_payments(topic.stream(settings.batch_cap)), settings, alerts, limit
    )


def stream_topup_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a phone's monthly top-up total first exceeded 500."""
    with Replay(spark, data_dir, "topup_messages") as replay:
        alerts = BatchFolder(spark, replay.path("alerts"))
        payments = replay.in_order(_parse_payments(replay.rows), *_ORDER)
        _start_query(
            payments, replay.settings, alerts, MONTHLY_LIMIT
        ).awaitTermination()
    return alerts.read().drop("batch_id")
