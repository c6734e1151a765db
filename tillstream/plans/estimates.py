"""Approximate aggregations that use mergeable sketches to avoid a large shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

from tillstream.feeds.recharges import read_named_orders, with_latency
from tillstream.plans.words import words
from tillstream.sources.tables import read_table

# A KLL sketch of this size has a normalized rank error below 0.2%.
_QUANTILE_SKETCH_SIZE = 2048
_MERGE_BUCKETS = 64


def _merge_bucket() -> Column:
    """Assign input partitions to buckets so that no single task merges every partial sketch."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def estimate_latency_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate quantiles of non-negative latencies per province and overall (null province)."""
    partial_sketches = (
        with_latency(orders)
        .filter(col("latency_ms") >= 0)
        .select("province", "latency_ms", _merge_bucket())
        .groupBy("province", "lane")
        .agg(kll_sketch_agg_bigint("latency_ms", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    merged = partial_sketches.rollup("province").agg(
        kll_merge_agg_bigint("sketch").alias("sketch")
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(percent / 100)).alias(
            f"p{percent}_ms"
        )
        for percent in (50, 90, 99)
    ]
    return merged.select(
        "province", kll_sketch_get_n_bigint("sketch").alias("timed"), *quantiles
    )


def estimate_frequent_words(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate counts for all words with at least ``min_share`` of the tokens, in bounded memory.

    Words below half that share are never reported. The sketches are sized for an error below a
    quarter of ``min_share``, and the filter threshold is midway between the two shares.
    """
    max_items_tracked = lit(int(16 / min_share))
    num_candidates = lit(int(2 / min_share))
    partial_sketches = (
        words(lines)
        .select("value", _merge_bucket())
        .groupBy("lane")
        .agg(
            call_function("approx_top_k_accumulate", "value", max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("tokens"),
        )
    )
    # Group by a constant so empty tasks emit nothing; Spark cannot serialize an empty merge.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("tokens").alias("tokens"),
    )
    top_words = call_function("approx_top_k_estimate", "sketch", num_candidates)
    return (
        merged.select("tokens", inline(top_words).alias("value", "estimate"))
        .filter(col("estimate") >= col("tokens") * 0.75 * min_share)
        .drop("tokens")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate median and tail recharge latency per province and overall."""
    return estimate_latency_quantiles(read_named_orders(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent words in the text lines without keeping a count for every word."""
    return estimate_frequent_words(read_table(spark, data_dir, "text_lines"))
