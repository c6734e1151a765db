"""Bulk-loading log files into a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.session import new_scratch_path
from tillstream.sources.tables import read_table
from tillstream.sources.text import read_lines
from tillstream.sources.topics import FolderTopic, Topic


def send_lines(lines: DataFrame, topic_name: str, destination: Topic) -> None:
    """Publish each ``line`` unchanged as a message with a null key."""
    messages = lines.select(
        lit(topic_name).alias("topic"),
        lit(None).cast("string").alias("msg_key"),
        col("line").alias("payload"),
    )
    destination.publish(messages)


def publish_files(
    spark: SparkSession, paths: str | list[str], topic_name: str, destination: Topic
) -> None:
    """Publish lines from UTF-8 text files. Spark splits the files, so order is not preserved."""
    send_lines(read_lines(spark, paths), topic_name, destination)


def publish_lines(
    spark: SparkSession, data_dir: str, topic_name: str = "order-log"
) -> DataFrame:
    """Publish the shop's historical log lines to a file-backed topic and return the messages."""
    destination = FolderTopic(spark, new_scratch_path(spark, "published-lines"))
    send_lines(read_table(spark, data_dir, "order_log_lines"), topic_name, destination)
    return destination.read().select("topic", "msg_key", "payload")
