"""Approximate distinct phone counts for any date range, using stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
)

from tillstream.feeds.topups import read_topups
from tillstream.functions.sketches import SKETCH_AGGREGATION_CONF, hll_sketch
from tillstream.functions.times import iso_month_key
from tillstream.session import new_scratch_path, session_settings
from tillstream.sinks.folders import SnapshotFolder
from tillstream.sinks.protocols import SnapshotSink


def store_daily_sketches(topups: DataFrame, sink: SnapshotSink) -> None:
    """Write each day's exact top-up count (``topups``) and phone sketch (``summary``)."""
    sketches = topups.groupBy("day").agg(
        count("*").alias("topups"), hll_sketch("phone").alias("summary")
    )
    with session_settings(topups.sparkSession, SKETCH_AGGREGATION_CONF):
        sink.replace(sketches)


def estimate_phones_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct phones per day, per month and overall by merging daily sketches."""
    level = (
        when(isnotnull("day"), "day").when(isnotnull("month"), "month").otherwise("all")
    )
    return (
        sketches.withColumn("month", iso_month_key("day"))
        .rollup("month", "day")
        .agg(F.sum("topups").alias("topups"), hll_union_agg("summary").alias("summary"))
        .select(
            level.alias("level"),
            coalesce("day", "month", lit("all")).alias("period"),
            "topups",
            hll_sketch_estimate("summary").alias("phones"),
        )
    )


def approx_distinct_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct phones with top-ups per day, per month and overall."""
    sketch_table = SnapshotFolder(spark, new_scratch_path(spark, "phone-summaries"))
    store_daily_sketches(read_topups(spark, data_dir), sketch_table)
    return estimate_phones_per_period(sketch_table.read())
