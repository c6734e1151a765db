"""Quarantine table and reject rates for malformed messages from all feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillstream.feeds.recharges import parse_recharges
from tillstream.feeds.rejects import rejected
from tillstream.feeds.sales import parse_sales
from tillstream.feeds.topups import parse_topups
from tillstream.session import new_scratch_path
from tillstream.sinks.folders import SnapshotFolder
from tillstream.sinks.protocols import SnapshotSink
from tillstream.sources.tables import FEEDS, read_feed, union_feeds

PARSERS = {"recharge": parse_recharges, "order": parse_sales, "topup": parse_topups}


def quarantine_rejects(
    feeds: Mapping[str, DataFrame], quarantine: SnapshotSink
) -> None:
    """Overwrite ``quarantine`` with the position, reason and payload of every rejected message."""
    rejects = {
        feed: rejected(PARSERS[feed](messages)) for feed, messages in feeds.items()
    }
    quarantine.replace(union_feeds(rejects).hint("rebalance"))


def reject_rates(quarantined: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the fraction of each feed's daily messages rejected for each reason."""
    day = col("arrived_at").cast("date").alias("arrival_day")
    message_counts = messages.groupBy("feed", day).agg(count("*").alias("messages"))
    return (
        quarantined.groupBy("feed", day, col("reject_reason").alias("reason"))
        .agg(count("*").alias("rejects"))
        .join(message_counts, ["feed", "arrival_day"])
        .withColumn("share", col("rejects") / col("messages"))
    )


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new quarantine table and return reject rates per feed, day and reason."""
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    quarantine = SnapshotFolder(spark, new_scratch_path(spark, "quarantine"))
    quarantine_rejects(feeds, quarantine)
    return reject_rates(quarantine.read(), union_feeds(feeds))
