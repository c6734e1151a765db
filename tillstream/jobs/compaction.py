"""Compaction and recovery of the hourly report, appended to by the monitor every few seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillstream.feeds.recharges import read_orders
from tillstream.functions.amounts import sum_money
from tillstream.functions.times import time_bucket_index
from tillstream.plans.recharge_totals import aggregate_orders
from tillstream.session import new_scratch_path
from tillstream.sinks.folders import BatchFolder


def rebuild_hourly_report(
    orders: DataFrame, report: BatchFolder, batch_seconds: int = 3
) -> None:
    """Rebuild a lost report from archived orders, with one row per hour and arrival interval."""
    if report.exists():
        raise ValueError(
            "the report already has rows; rebuilding would count orders twice"
        )
    batched = orders.withColumn(
        "interval", time_bucket_index(col("arrived_at"), batch_seconds)
    )
    report.append(
        aggregate_orders(batched, "interval", "hour").select("hour", "orders", "amount")
    )


def hourly_totals(report_rows: DataFrame) -> DataFrame:
    """Aggregate report rows by hour; ``partial_rows`` counts the original per-batch rows."""
    was_compacted = "partial_rows" in report_rows.columns
    row_count = coalesce("partial_rows", lit(1)) if was_compacted else lit(1)
    return report_rows.groupBy("hour").agg(
        F.sum(row_count).alias("partial_rows"),
        F.sum("orders").alias("orders"),
        sum_money("amount").alias("amount"),
    )


def compact_hourly_report(report: BatchFolder) -> None:
    """Compact the report to one row per hour. Safe to call while the monitor is running."""
    report.compact(hourly_totals)


def report_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-batch hourly report from stored orders and compact it to one row per hour."""
    report = BatchFolder(spark, new_scratch_path(spark, "hourly-report"))
    rebuild_hourly_report(read_orders(spark, data_dir), report)
    compact_hourly_report(report)
    return report.read().drop("batch_id")
