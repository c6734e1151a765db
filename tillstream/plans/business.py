"""Reports that compare the recharge, top-up and shop business lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillstream.feeds.recharges import read_named_orders, read_orders
from tillstream.feeds.sales import read_geolocated_sales, read_sales
from tillstream.feeds.topups import read_topups
from tillstream.functions.times import parse_compact_date, day_key, parse_iso_date
from tillstream.operators.projection import with_column_once
from tillstream.plans.recharge_totals import aggregate_orders
from tillstream.plans.sales import aggregate_sales
from tillstream.plans.topups import aggregate_topups


def build_scorecard(named_orders: DataFrame, geolocated_sales: DataFrame) -> DataFrame:
    """Return recharge and shop sales totals per province, filling missing totals with 0."""
    recharge_totals = aggregate_orders(named_orders, "province").select(
        "province",
        col("orders").alias("recharge_orders"),
        col("amount").alias("recharge_amount"),
    )
    sales_totals = aggregate_sales(geolocated_sales, "province").withColumnRenamed(
        "amount", "sales_amount"
    )
    return recharge_totals.join(sales_totals, "province", "full").fillna(0)


def compute_daily_revenue(
    orders: DataFrame, topups: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each feed's revenue per valid date, or null if the feed has no records that day."""

    def select_daily_amount(
        totals: DataFrame, date_expr: Column, output_col: str
    ) -> DataFrame:
        valid_totals = with_column_once(totals, "day", date_expr).filter(
            isnotnull("day")
        )
        return valid_totals.select("day", col("amount").alias(output_col))

    day = col("day")
    daily_sales = aggregate_sales(sales.withColumn("day", day_key("order_time")), "day")
    return (
        select_daily_amount(
            aggregate_orders(orders, "day"), parse_compact_date(day), "recharge_amount"
        )
        .join(
            select_daily_amount(
                aggregate_topups(topups, "day"), parse_iso_date(day), "topup_amount"
            ),
            "day",
            "full",
        )
        .join(
            select_daily_amount(daily_sales, parse_compact_date(day), "sales_amount"),
            "day",
            "full",
        )
    )


def province_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recharge and shop sales totals per province."""
    return build_scorecard(
        read_named_orders(spark, data_dir), read_geolocated_sales(spark, data_dir)
    )


def daily_revenue_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue across recharges, top-ups and shop sales."""
    return compute_daily_revenue(
        read_orders(spark, data_dir),
        read_topups(spark, data_dir),
        read_sales(spark, data_dir),
    )
