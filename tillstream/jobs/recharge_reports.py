"""Batch publishing of recharge reports from stored orders, without the streaming monitor.

Each publisher computes its report once, writes it to a sink and returns it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.feeds.recharges import read_named_orders, read_orders
from tillstream.functions.amounts import MONEY_TOTAL_TYPE
from tillstream.plans.recharge_totals import (
    aggregate_orders,
    rank_provinces,
    with_failures,
)
from tillstream.session import materialize, new_scratch_path
from tillstream.sinks.folders import BatchFolder, KeyedFolder
from tillstream.sinks.protocols import COUNTER_KEYS, BatchSink, KeyedSink


def overview_counters(totals: DataFrame) -> DataFrame:
    """Unpivot all-time totals into the ``overview`` counter, with one field per metric."""
    labeled_totals = totals.withColumn("counter", lit("overview"))
    return labeled_totals.unpivot(
        "counter", ["orders", "amount", "successes"], "field", "value"
    )


def daily_counters(totals: DataFrame) -> DataFrame:
    """Convert daily order counts to the ``daily`` counter, with one field per day."""
    return totals.select(
        lit("daily").alias("counter"),
        col("day").alias("field"),
        col("orders").cast(MONEY_TOTAL_TYPE).alias("value"),
    )


def publish_overview(orders: DataFrame, counters: KeyedSink) -> DataFrame:
    overview = materialize(aggregate_orders(orders))
    counters.upsert(overview_counters(overview))
    return overview


def publish_daily_orders(orders: DataFrame, counters: KeyedSink) -> DataFrame:
    daily_totals = materialize(aggregate_orders(orders, "day").select("day", "orders"))
    counters.upsert(daily_counters(daily_totals))
    return daily_totals


def publish_failures(enriched_orders: DataFrame, report: BatchSink) -> DataFrame:
    totals = with_failures(aggregate_orders(enriched_orders, "hour", "province"))
    failures = materialize(totals.select("hour", "province", "failures"))
    report.append(failures)
    return failures


def publish_ranking(enriched_orders: DataFrame, report: BatchSink) -> DataFrame:
    ranked = materialize(rank_provinces(aggregate_orders(enriched_orders, "province")))
    report.append(ranked)
    return ranked


def recharge_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all-time order, amount and success totals as counters and return them as one row."""
    counters = KeyedFolder(
        spark, new_scratch_path(spark, "recharge-overview"), COUNTER_KEYS
    )
    return publish_overview(read_orders(spark, data_dir), counters)


def recharge_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order counts per request date as counters, including failed orders."""
    counters = KeyedFolder(
        spark, new_scratch_path(spark, "recharge-daily"), COUNTER_KEYS
    )
    return publish_daily_orders(read_orders(spark, data_dir), counters)


def recharge_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append failed order counts per hour and province to a report table, including zeros."""
    report = BatchFolder(spark, new_scratch_path(spark, "recharge-failures"))
    return publish_failures(read_named_orders(spark, data_dir), report)


def province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all provinces by order count and append them, with success rates, to a report table."""
    report = BatchFolder(spark, new_scratch_path(spark, "province-ranking"))
    return publish_ranking(read_named_orders(spark, data_dir), report)
