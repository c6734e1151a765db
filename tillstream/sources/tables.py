"""Schemas and readers for raw tables at ``<data_dir>/<name>.parquet`` (a file or directory)."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

FEEDS = ("recharge", "order", "topup")
PARTITION_KEYS = ["topic", "partition_id"]
POSITION_KEYS = [*PARTITION_KEYS, "msg_offset"]

MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, "
    "arrived_at timestamp_ntz, msg_key string, payload string"
)
LINE_SCHEMA = "line_no bigint, line string"
SCHEMAS = {
    "recharge_messages": MESSAGE_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "topup_messages": MESSAGE_SCHEMA,
    "saved_offsets": (
        "group_name string, topic string, partition_id bigint, "
        "until_offset bigint, saved_at timestamp_ntz"
    ),
    "order_log_lines": f"file_name string, {LINE_SCHEMA}",
    "text_lines": LINE_SCHEMA,
    "province_lines": LINE_SCHEMA,
    "ip_range_lines": LINE_SCHEMA,
    "activity_log": (
        "log_id bigint, user_id bigint, action_type string, "
        "page_path string, region_name string, logged_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the stored messages for one of the ``FEEDS``."""
    return read_table(spark, data_dir, f"{feed}_messages")


def read_messages(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed from its own Parquet files or from a multi-feed archive.

    A missing message column raises an error instead of being filled with nulls.
    """
    messages = spark.read.parquet(path)
    if "feed" in messages.columns:
        messages = messages.filter(col("feed") == feed)
    return messages.select(*StructType.fromDDL(MESSAGE_SCHEMA).names)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames with the same schema, prepending a ``feed`` column."""
    tagged_dfs = (df.select(lit(feed).alias("feed"), "*") for feed, df in feeds.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Read the stored messages for multiple feeds into a single DataFrame."""
    return union_feeds({feed: read_feed(spark, data_dir, feed) for feed in feeds})
