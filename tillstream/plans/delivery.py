"""Arrival delay and consumer offset rewind reports for tuning streaming settings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    when,
)

from tillstream.feeds.recharges import read_orders
from tillstream.feeds.sales import read_sales
from tillstream.feeds.topups import read_topups
from tillstream.functions.times import (
    compact_millis,
    compact_time,
    iso_time,
    interval_seconds,
)
from tillstream.operators.projection import with_column_once
from tillstream.operators.running import with_running
from tillstream.sources.tables import PARTITION_KEYS, read_table, union_feeds

# Candidate grace periods in seconds, from one minute to one week.
GRACE_PERIODS = (60, 600, 1800, 3600, 6 * 3600, 86_400, 3 * 86_400, 7 * 86_400)


def profile_delays(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's records by the shortest grace period covering their delay from ``sent_at``.

    ``grace_seconds`` is null if the delay exceeds all ``GRACE_PERIODS``. ``covered_share`` is the
    cumulative fraction of the feed that arrives within the grace period. Records with a missing
    timestamp are excluded.
    """
    timestamps_by_feed = {
        name: df.select("arrived_at", "sent_at") for name, df in feeds.items()
    }
    delays = with_column_once(
        union_feeds(timestamps_by_feed), "delay", col("arrived_at") - col("sent_at")
    )
    grace_period = coalesce(
        *(
            when(col("delay") <= interval_seconds(seconds), seconds)
            for seconds in GRACE_PERIODS
        )
    )
    feed_window = Window.partitionBy("feed")
    cumulative_records = F.sum("records").over(
        feed_window.orderBy(asc_nulls_last("grace_seconds"))
    )
    return (
        delays.filter(isnotnull("delay"))
        .groupBy("feed", grace_period.alias("grace_seconds"))
        .agg(count("*").alias("records"))
        .withColumn(
            "covered_share", cumulative_records / F.sum("records").over(feed_window)
        )
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return commits that move the offset backwards, using the highest offset on timestamp ties."""
    keys = ["group_name", *PARTITION_KEYS]
    deduplicated = commits.groupBy(*keys, "saved_at").agg(
        F.max("until_offset").alias("until_offset")
    )
    commits_with_previous = with_running(
        deduplicated,
        keys,
        order=["saved_at"],
        block=col("saved_at").cast("date"),
        totals={"previous": (F.max, struct("saved_at", "until_offset"))},
        include_own_row=False,
    )
    return commits_with_previous.select(
        *keys,
        col("saved_at").alias("rewound_at"),
        col("previous.until_offset").alias("from_offset"),
        col("until_offset").alias("to_offset"),
        (col("previous.until_offset") - col("until_offset")).alias("offsets"),
    ).filter(col("offsets") > 0)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each feed's valid records covered by each candidate grace period."""
    feed_specs = {
        "recharge": (read_orders, compact_millis(col("notify_time"))),
        "order": (read_sales, compact_time(col("order_time"))),
        "topup": (read_topups, iso_time(col("date_text"))),
    }
    return profile_delays(
        {
            feed: reader(spark, data_dir).withColumn("sent_at", sent_at)
            for feed, (reader, sent_at) in feed_specs.items()
        }
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how far consumer groups rewound, to trace double counting in counters."""
    return find_offset_rewinds(read_table(spark, data_dir, "saved_offsets"))
