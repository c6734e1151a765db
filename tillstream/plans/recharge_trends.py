"""Recharge trends over time. Orders whose request ID lacks a valid time prefix are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    unix_date,
)

from tillstream.feeds.recharges import read_named_orders, read_orders
from tillstream.functions.amounts import MONEY_TOTAL_TYPE
from tillstream.functions.times import (
    parse_compact_date,
    parse_compact_hour,
    day_key,
    time_bucket_index,
)
from tillstream.operators.projection import with_column_once
from tillstream.operators.ranking import with_row_number
from tillstream.plans.recharge_totals import (
    province_sort_order,
    aggregate_orders,
    with_failures,
)

HOURS_PER_DAY = 24


def filter_valid_hours(totals: DataFrame) -> DataFrame:
    """Keep rows with a valid ``hour`` and add its sequential index as ``hour_number``."""
    hour_index = time_bucket_index(parse_compact_hour(col("hour")), 3600)
    return with_column_once(totals, "hour_number", hour_index).filter(
        isnotnull("hour_number")
    )


def filter_valid_days(totals: DataFrame) -> DataFrame:
    """Keep rows with a valid ``day`` and add the parsed value as ``date``."""
    return with_column_once(totals, "date", parse_compact_date(col("day"))).filter(
        isnotnull("date")
    )


def rank_daily_provinces(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the daily top ``k`` provinces with their previous-day rank, which may exceed ``k``."""
    totals = filter_valid_days(aggregate_orders(orders, "day", "province"))
    previous_day_window = (
        Window.partitionBy("province").orderBy(unix_date("date")).rangeBetween(-1, -1)
    )
    return (
        with_row_number(totals, province_sort_order(), within=["day"])
        .withColumn("previous_position", F.max("position").over(previous_day_window))
        .filter(col("position") <= k)
        .select(
            "day", "position", "province", "orders", "successes", "previous_position"
        )
    )


def detect_outages(
    orders: DataFrame, min_failures: int = 3, min_failure_rate: float = 0.5
) -> DataFrame:
    """Return runs of consecutive hours in which a province reached both failure thresholds."""
    hourly_totals = with_failures(
        filter_valid_hours(aggregate_orders(orders, "province", "hour"))
    )
    is_outage = col("failures") >= greatest(
        lit(min_failures), col("orders") * min_failure_rate
    )
    # Gaps and islands: hour_number minus the row number is constant across consecutive hours.
    outage_row_number = row_number().over(
        Window.partitionBy("province").orderBy("hour_number")
    )
    return (
        hourly_totals.filter(is_outage)
        .withColumn("episode", col("hour_number") - outage_row_number)
        .groupBy("province", "episode")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").cast("int").alias("hours"),
            F.sum("orders").alias("orders"),
            F.sum("failures").alias("failures"),
        )
        .drop("episode")
    )


def compute_hourly_trend(orders: DataFrame) -> DataFrame:
    """Return all 24 hours of each day with orders, with running amount and previous-day orders."""
    hourly_totals = filter_valid_hours(aggregate_orders(orders, "hour"))
    hour_entry = struct("hour", struct("orders", "amount"))
    daily_maps = hourly_totals.groupBy(day_key("hour").alias("day")).agg(
        map_from_entries(collect_list(hour_entry)).alias("by_hour")
    )
    hours_of_day = lit([f"{hour:02d}" for hour in range(HOURS_PER_DAY)])
    hour_metrics = try_element_at("by_hour", "hour")
    day_number = unix_date(parse_compact_date(col("day")))
    previous_day_window = (
        Window.partitionBy("clock").orderBy(day_number).rangeBetween(-1, -1)
    )
    intraday_window = Window.partitionBy("day").orderBy("clock")
    return (
        daily_maps.withColumn("clock", explode(hours_of_day))
        .withColumn("hour", concat("day", "clock"))
        .withColumns(
            {
                name: coalesce(hour_metrics[name], lit(0))
                for name in ("orders", "amount")
            }
        )
        .select(
            "hour",
            "orders",
            "amount",
            F.sum("amount")
            .over(intraday_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("running_amount"),
            F.max("orders").over(previous_day_window).alias("orders_day_before"),
        )
    )


def province_daily_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten provinces by order count, with their previous-day rank."""
    return rank_daily_provinces(read_named_orders(spark, data_dir))


def recharge_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report province outages: consecutive hours with >= 3 failures and a failure rate >= 50%."""
    return detect_outages(read_named_orders(spark, data_dir))


def recharge_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled hourly series with daily running amount and orders 24 hours earlier."""
    return compute_hourly_trend(read_orders(spark, data_dir))
