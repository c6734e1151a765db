"""Recharge volume, revenue and success rate by time and province. Messages are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from tillstream.feeds.recharges import read_named_orders, read_orders
from tillstream.functions.amounts import success_percent, sum_counts, sum_money
from tillstream.operators.ranking import top_k, with_row_number


def aggregate_orders(orders: DataFrame, *keys: str) -> DataFrame:
    """Return ``orders`` (including failures), ``amount`` and ``successes`` grouped by ``keys``."""
    return orders.groupBy(*keys).agg(
        count("*").alias("orders"),
        sum_money("amount").alias("amount"),
        sum_counts("success").alias("successes"),
    )


def _total_aggregates() -> list:
    return [
        sum_counts("orders").alias("orders"),
        sum_money("amount").alias("amount"),
        sum_counts("successes").alias("successes"),
    ]


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of ``aggregate_orders`` to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(*_total_aggregates())


def with_failures(totals: DataFrame) -> DataFrame:
    """Add a ``failures`` count, which includes accepted orders with a zero fee."""
    return totals.withColumn("failures", col("orders") - col("successes"))


def with_success_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "success_rate", success_percent(col("successes"), col("orders"))
    )


def province_sort_order() -> list:
    """Return the sort order for all province rankings: order count descending, then name."""
    return [desc("orders"), "province"]


def leaderboard(province_totals: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` provinces by order count, with rank and success rate."""
    top_provinces = with_success_rate(top_k(province_totals, province_sort_order(), k))
    return top_provinces.select(
        "position", "province", "orders", "successes", "success_rate"
    )


def rank_provinces(province_totals: DataFrame) -> DataFrame:
    """Return every province with its rank and success rate."""
    ranked = with_success_rate(with_row_number(province_totals, province_sort_order()))
    return ranked.select("position", "province", "orders", "successes", "success_rate")


def recharge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order count and successful recharge amount per request hour."""
    return aggregate_orders(read_orders(spark, data_dir), "hour").drop("successes")


def recharge_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order count and success percentage per province."""
    totals = aggregate_orders(read_named_orders(spark, data_dir), "province")
    return with_success_rate(totals).select("province", "orders", "success_rate")


def province_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the top ``k`` provinces by order count, with their success rate."""
    totals = aggregate_orders(read_named_orders(spark, data_dir), "province")
    return leaderboard(totals, k).drop("successes")


def recharge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all-time, daily and hourly totals, overall and per province; nulls mark subtotals."""
    base_totals = aggregate_orders(
        read_named_orders(spark, data_dir), "day", "hour", "province"
    )
    time_grains = ([], ["day"], ["day", "hour"])
    geo_grains = ([], ["province"])
    grouping_sets = [
        time_keys + geo_keys for time_keys in time_grains for geo_keys in geo_grains
    ]
    totals = base_totals.groupingSets(grouping_sets, "day", "hour", "province").agg(
        *_total_aggregates()
    )
    return totals.select("day", "hour", "province", "orders", "successes", "amount")
