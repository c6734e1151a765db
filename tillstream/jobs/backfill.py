"""Daily sales per category, spanning the shop's migration from log files to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillstream.feeds.rejects import accepted, rejected
from tillstream.feeds.sales import parse_sales
from tillstream.functions.amounts import partial_sum_int64, to_int64
from tillstream.functions.times import day_key
from tillstream.session import new_scratch_path
from tillstream.sinks.folders import SnapshotFolder
from tillstream.sources.tables import read_feed, read_table

_KEYS = ["day", "category"]
_SOURCES = ("file", "topic")


class CategorySalesTable:
    """Sales totals per day and category, stored alongside the rejects from both sources.

    Each row has separate file and topic subtotals. A load overwrites its source's subtotals, so
    reruns never double-count, even if the topic has new messages.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = SnapshotFolder(spark, f"{path}/totals")
        self.rejected_lines = SnapshotFolder(spark, f"{path}/rejected_lines")
        self.rejected_messages = SnapshotFolder(spark, f"{path}/rejected_messages")

    def backfill(self, lines: DataFrame) -> None:
        """Load historical logs from a DataFrame with a ``line`` column."""
        parsed = parse_sales(lines, text="line")
        self.rejected_lines.replace(rejected(parsed, [*lines.columns, "reject_reason"]))
        self._set_share("file", accepted(parsed))

    def merge(self, messages: DataFrame) -> None:
        """Merge sales from the topic. ``messages`` must contain its full history."""
        parsed = parse_sales(messages)
        self.rejected_messages.replace(rejected(parsed))
        self._set_share("topic", accepted(parsed))

    def _set_share(self, source: str, sales: DataFrame) -> None:
        (other,) = set(_SOURCES) - {source}
        metrics = struct(
            count("*").alias("sales"), partial_sum_int64("amount").alias("amount")
        )
        totals = sales.groupBy(day_key("order_time").alias("day"), "category").agg(
            metrics.alias(source)
        )
        if self._totals.exists():
            existing = (
                self._totals.read().select(*_KEYS, other).filter(isnotnull(other))
            )
            merged = totals.join(existing, _KEYS, "full")
        else:
            merged = totals.withColumn(
                other, lit(None).cast(totals.schema[source].dataType)
            )
        self._totals.replace(merged.select(*_KEYS, *_SOURCES))

    def read(self) -> DataFrame:
        """Return the combined totals of both sources, with each row's ``merge_action``."""
        sales, amount = (
            zeroifnull(f"file.{metric}") + zeroifnull(f"topic.{metric}")
            for metric in ("sales", "amount")
        )
        action = (
            when(isnull("topic"), "kept")
            .when(isnull("file"), "inserted")
            .otherwise("updated")
        )
        return self._totals.read().select(
            *_KEYS,
            sales.alias("sales"),
            to_int64(amount).alias("amount"),
            action.alias("merge_action"),
        )


def sales_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily category sales from historical logs, then merge sales from the topic."""
    table = CategorySalesTable(spark, new_scratch_path(spark, "category-sales"))
    table.backfill(read_table(spark, data_dir, "order_log_lines"))
    table.merge(read_feed(spark, data_dir, "order"))
    return table.read()
