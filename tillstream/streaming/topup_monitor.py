"""Streaming top-up counters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.rejects import REJECT_COLUMNS
from tillstream.feeds.topups import parse_topups
from tillstream.functions.amounts import MONEY_TYPE, sum_money
from tillstream.session import cached
from tillstream.sinks.folders import BatchFolder, KeyedFolder
from tillstream.sinks.protocols import COUNTER_KEYS, BatchSink, KeyedSink
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream


def _increment(counter: Column, field_col: str, amount_col: str) -> Column:
    return struct(
        counter.alias("counter"),
        col(field_col).alias("field"),
        col(amount_col).cast(MONEY_TYPE).alias("amount"),
    )


def _aggregate_counters_and_rejects(parsed: DataFrame) -> DataFrame:
    """Sum amounts by counter key and count rejected records by content and batch timestamp."""
    increments = array(
        _increment(lit("daily"), "day", "amount"),
        _increment(col("month"), "phone", "whole_amount"),
    )
    is_valid = isnull("reject_reason")
    reject_key = struct(*REJECT_COLUMNS, current_timestamp().alias("batch_time"))
    return (
        parsed.select(
            inline_outer(when(is_valid, increments)),
            when(~is_valid, reject_key).alias("reject"),
        )
        .groupBy(*COUNTER_KEYS, "reject")
        .agg(sum_money("amount").alias("amount"), count("*").alias("messages"))
    )


def start_topup_monitor(
    topic: Topic, settings: StreamSettings, counters: KeyedSink, rejects: BatchSink
) -> StreamingQuery:
    """Maintain a ``daily`` counter of exact amounts and monthly counters of whole units by phone.

    There is one total per phone and month, so totals are kept in the state store, where a batch's
    cost depends only on the keys it updates. Rejected records go through the same aggregation so
    that the topic is read and parsed once, at the cost of one state entry each.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            duplicate_index = explode(sequence(lit(1), "messages"))
            malformed = batch_df.filter(isnotnull("reject")).select(
                "reject.*", duplicate_index
            )
            rejects.append(malformed.select(*REJECT_COLUMNS), batch_id)
            updated_totals = batch_df.filter(isnull("reject"))
            counters.upsert(updated_totals.select(*COUNTER_KEYS, "amount"), batch_id)

    parsed = parse_topups(topic.stream(settings.batch_cap))
    return start_stream(
        _aggregate_counters_and_rejects(parsed), write_batch, settings, "update"
    )


def topup_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top-up counters per day, and per month and phone."""
    with Replay(spark, data_dir, "topup_messages") as replay:
        counters = KeyedFolder(spark, replay.path("counters"), COUNTER_KEYS)
        replay.run(
            start_topup_monitor, counters, BatchFolder(spark, replay.path("rejects"))
        )
    return counters.read()
