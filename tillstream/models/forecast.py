"""Forecast hourly recharge orders for each province."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from tillstream.feeds.recharges import read_named_orders
from tillstream.models.calendar import retry_storm_threshold, with_clock_hours
from tillstream.plans.recharge_totals import aggregate_orders
from tillstream.plans.recharge_trends import filter_valid_hours
from tillstream.session import materialize


def count_hourly_orders(named_orders: DataFrame) -> DataFrame:
    """Count orders by province and hour, materializing the small result for downstream steps."""
    totals = filter_valid_hours(aggregate_orders(named_orders, "province", "hour"))
    return materialize(totals.select("province", "hour", "orders"))


def _build_hourly_grid(
    df: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return a row for each province in ``df`` and each hour in the inclusive date range."""
    dates = explode(sequence(lit(start_date), lit(end_date)))
    province_days = df.select("province").distinct().withColumn("date", dates)
    return with_clock_hours(province_days).withColumn(
        "is_weekend", weekday("date") >= 5
    )


def _build_weighted_history(
    hourly: DataFrame, train_start: datetime.date, train_end: datetime.date
) -> DataFrame:
    """Return the training hours with a ``weight`` that decays with distance from the median.

    Downweighting outliers keeps one-off retry storms during outages from skewing the means, without
    altering any counts.
    """
    in_range = hourly.filter(
        col("hour").between(f"{train_start:%Y%m%d}00", f"{train_end:%Y%m%d}23")
    )
    filled = (
        _build_hourly_grid(in_range, train_start, train_end)
        .join(in_range, ["province", "hour"], "left")
        .fillna(0)
    )
    median = F.median("orders").over(Window.partitionBy("province", "clock_hour"))
    distance = (col("orders") - median) / (retry_storm_threshold(median) - median)
    return filled.withColumn("weight", 1 / (1 + distance**4))


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("weight") * value) / F.sum("weight")


def _fit_daily_profiles(history: DataFrame) -> DataFrame:
    """Estimate the ``expected`` orders per province and hour of day.

    Hourly means are noisy in low-volume provinces, so James-Stein shrinkage moves them toward the
    pooled daily profile by the fraction of their deviation that sampling noise explains.
    """
    province_window = Window.partitionBy("province")
    hour_window = Window.partitionBy("clock_hour")
    orders = col("orders")
    province_mean = col("own")
    pooled_mean = col("shared")
    variance = _weighted_mean(orders**2) - _weighted_mean(orders) ** 2
    shrinkage = try_divide(
        F.sum("noise").over(province_window),
        F.sum((province_mean - pooled_mean) ** 2).over(province_window),
    )
    return (
        history.groupBy("province", "clock_hour")
        .agg(
            _weighted_mean(orders).alias("own"),
            try_divide(variance, count("*") - 1).alias("noise"),
        )
        .withColumn("cycle", F.sum("own").over(hour_window))
        .withColumn(
            "size",
            F.sum("own").over(province_window) / F.sum("cycle").over(province_window),
        )
        .withColumn("shared", col("size") * col("cycle"))
        .withColumn(
            "expected",
            province_mean + least(shrinkage, lit(1.0)) * (pooled_mean - province_mean),
        )
        .select("province", "clock_hour", "expected")
    )


def _fit_weekend_factors(history: DataFrame) -> DataFrame:
    """Estimate weekday and weekend volume relative to the overall mean."""
    global_window = Window.partitionBy()
    day_type_totals = history.groupBy("is_weekend").agg(
        F.sum(col("weight") * col("orders")).alias("sum"), F.sum("weight").alias("n")
    )
    overall_mean = F.sum("sum").over(global_window) / F.sum("n").over(global_window)
    return day_type_totals.select(
        "is_weekend", (col("sum") / col("n") / overall_mean).alias("factor")
    )


def forecast_orders(
    hourly: DataFrame,
    train_start: datetime.date,
    train_end: datetime.date,
    days_ahead: int = 2,
) -> DataFrame:
    """Fit on ``count_hourly_orders`` output and forecast the days after the training period."""
    history = materialize(_build_weighted_history(hourly, train_start, train_end))
    one_day = datetime.timedelta(days=1)
    forecast_grid = _build_hourly_grid(
        history, train_end + one_day, train_end + days_ahead * one_day
    )
    forecast = greatest(col("expected") * coalesce("factor", lit(1.0)), lit(0.0))
    return (
        forecast_grid.join(_fit_daily_profiles(history), ["province", "clock_hour"])
        .join(_fit_weekend_factors(history), "is_weekend", "left")
        .select("province", "hour", forecast.alias("forecast"))
    )


def recharge_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: datetime.date = datetime.date(2024, 2, 22),
    train_end: datetime.date = datetime.date(2024, 3, 4),
) -> DataFrame:
    """Return forecast and actual orders per province for the 48 hours after the training period."""
    hourly = count_hourly_orders(read_named_orders(spark, data_dir))
    comparison = forecast_orders(hourly, train_start, train_end).join(
        hourly, ["province", "hour"], "left"
    )
    return comparison.select(
        "province", "hour", zeroifnull("orders").alias("actual"), "forecast"
    )
