"""Hourly time grid for the per-province models, including hours with no orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    replace,
    sequence,
    sqrt,
)


def with_clock_hours(df: DataFrame) -> DataFrame:
    """Explode each ``date`` into 24 rows, adding ``clock_hour`` and an ``hour`` key."""
    compact_date = replace(col("date").cast("string"), lit("-"))
    hourly = df.withColumn("clock_hour", explode(sequence(lit(0), lit(23))))
    return hourly.withColumn(
        "hour", format_string("%s%02d", compact_date, "clock_hour")
    )


def retry_storm_threshold(baseline_orders: Column) -> Column:
    """Return the hourly order threshold for a retry storm, allowing for busy days and noise."""
    return 1.5 * baseline_orders + 4 * sqrt(baseline_orders + 1)
