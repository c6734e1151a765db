"""Match recharge submissions to their notifications and alert on unmatched submissions.

A stream-stream join would produce every submission-order pair for a request, and a client stuck in
a retry loop generates millions of each. Matches are counted over time-ordered events instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.recharges import SUBMISSION_SERVICE, parse_recharges
from tillstream.functions.times import timestamp_literal, interval_seconds
from tillstream.operators.lookups import broadcast_if_small
from tillstream.operators.timelines import count_nearby
from tillstream.session import cached
from tillstream.sinks.folders import BatchFolder, SnapshotFolder
from tillstream.sinks.protocols import BatchSink
from tillstream.sources.tables import PARTITION_KEYS, POSITION_KEYS
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream
from tillstream.streaming.tally import RunningAggregate

MATCH_TIMEOUT_SECONDS = 1800


def extract_request_events(messages: DataFrame) -> DataFrame:
    """Extract submission and order events, distinguished by the ``is_submission`` flag."""
    is_submission = (col("service_name") == SUBMISSION_SERVICE) & isnotnull(
        "request_id"
    )
    events = parse_recharges(messages).filter(
        is_submission | (col("status") == "order")
    )
    flagged_events = events.withColumn("is_submission", is_submission)
    return flagged_events.select(
        *POSITION_KEYS, "request_id", "arrived_at", "is_submission"
    )


def count_matching_orders(
    events: DataFrame, patience_seconds: int = MATCH_TIMEOUT_SECONDS
) -> DataFrame:
    """Count orders with the same request ID within ``patience_seconds`` of each submission.

    ``events`` must already be deduplicated.
    """
    return (
        count_nearby(
            events, col("is_submission"), "request_id", "arrived_at", patience_seconds
        )
        .withColumnsRenamed({"nearby": "answers", "first_nearby_at": "first_answer_at"})
        .drop("is_submission")
    )


def held_events(spark: SparkSession, settings: StreamSettings) -> SnapshotFolder:
    """Open the matcher's state: pending submissions and orders that may still match one."""
    return SnapshotFolder(spark, settings.state_path("held_events"))


def _drop_finalized_submissions(batch_df: DataFrame, progress: DataFrame) -> DataFrame:
    """Drop redelivered submissions that an earlier batch already finalized."""
    watermarks = progress.select(
        *PARTITION_KEYS, col("msg_offset").alias("highest"), "settled_before"
    )
    is_finalized = expr(
        "is_submission AND msg_offset <= highest AND arrived_at < settled_before"
    )
    joined = batch_df.join(broadcast_if_small(watermarks), PARTITION_KEYS, "left")
    return joined.filter(~is_finalized.eqNullSafe(True)).select(*batch_df.columns)


def _watermark(delay_seconds: int, idle_seconds: int) -> Column:
    """Return a non-decreasing watermark that trails the slowest partition by ``delay_seconds``.

    The expression is evaluated on the progress table, which has one row per partition.
    """
    global_window = Window.partitionBy()
    slowest_time, fastest_time = (
        agg_fn("arrived_at").over(global_window) for agg_fn in (F.min, F.max)
    )
    stream_time = greatest(slowest_time, fastest_time - interval_seconds(idle_seconds))
    return greatest(
        stream_time - interval_seconds(delay_seconds),
        F.max("settled_before").over(global_window),
    )


def _advance_watermark(
    progress: RunningAggregate, events: DataFrame, batch_id: int, watermark_expr: Column
) -> Column:
    """Save per-partition progress for ``events`` and return the watermark as a timestamp literal.

    This is safe before the batch's output is written: a replayed batch reads the previous snapshot.
    """
    progress_updates = events.withColumn("settled_before", timestamp_literal(None))
    progress.add(progress_updates, batch_id, derived={"settled_before": watermark_expr})
    watermark_row = (
        progress.before(batch_id + 1)
        .select(col("settled_before").cast("string"))
        .first()
    )
    return timestamp_literal(watermark_row[0] if watermark_row else None)


def _start_query(
    stream: DataFrame,
    settings: StreamSettings,
    matches: BatchSink,
    alerts: BatchSink,
    patience_seconds: int,
    disorder_seconds: int,
    idle_seconds: int,
) -> StreamingQuery:
    event_buffer = held_events(stream.sparkSession, settings)
    aggregations = dict.fromkeys(["msg_offset", "arrived_at", "settled_before"], F.max)
    progress = RunningAggregate(
        stream.sparkSession,
        settings.state_path("progress"),
        PARTITION_KEYS,
        aggregations,
    )
    watermark_expr = _watermark(patience_seconds + disorder_seconds, idle_seconds)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_progress = progress.before(batch_id)
        if previous_progress is not None:
            batch_df = _drop_finalized_submissions(
                batch_df, previous_progress
            ).unionByName(event_buffer.read(before=batch_id))
        with cached(batch_df.distinct()) as events:
            watermark = _advance_watermark(progress, events, batch_id, watermark_expr)
            match_counts = count_matching_orders(events, patience_seconds)
            with cached(
                match_counts.filter(col("arrived_at") < watermark)
            ) as finalized:
                matches.append(finalized, batch_id)
                unmatched = finalized.filter(col("answers") == 0)
                alerts.append(unmatched.drop("answers", "first_answer_at"), batch_id)
            order_cutoff = watermark - interval_seconds(patience_seconds)
            retention_cutoff = when(col("is_submission"), watermark).otherwise(
                order_cutoff
            )
            event_buffer.replace(
                events.filter(col("arrived_at") >= retention_cutoff), batch_id
            )

    return start_stream(stream, write_batch, settings)


def start_request_matching(
    topic: Topic,
    settings: StreamSettings,
    matches: BatchSink,
    alerts: BatchSink,
    patience_seconds: int = MATCH_TIMEOUT_SECONDS,
    disorder_seconds: int = 60,
    idle_seconds: int = 6 * 3600,
) -> StreamingQuery:
    """Append a submission to ``matches`` when its window closes, and to ``alerts`` if unmatched.

    A matching order can arrive on any partition, so the watermark follows the slowest partition's
    latest arrival, minus ``disorder_seconds`` to allow for out-of-order timestamps. An idle
    partition delays the others by at most ``idle_seconds``, which also bounds the buffered state.
    """
    events = extract_request_events(topic.stream(settings.batch_cap))
    time_thresholds = patience_seconds, disorder_seconds, idle_seconds
    return _start_query(events, settings, matches, alerts, *time_thresholds)


def stream_request_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all submissions, including pending ones, with their match counts within 30 minutes."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        matches = BatchFolder(spark, replay.path("matches"))
        alerts = BatchFolder(spark, replay.path("alerts"))
        # Replaying in arrival order rules out partition lag and out-of-order timestamps.
        events = replay.in_order(
            extract_request_events(replay.rows), "arrived_at", *POSITION_KEYS
        )
        _start_query(
            events, replay.settings, matches, alerts, MATCH_TIMEOUT_SECONDS, 0, 0
        ).awaitTermination()
        pending = count_matching_orders(held_events(spark, replay.settings).read())
    return matches.read().drop("batch_id").unionByName(pending).drop("arrived_at")
