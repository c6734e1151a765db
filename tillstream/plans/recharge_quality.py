"""Recharge failure, latency and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, try_divide, when

from tillstream.feeds.provinces import load_province_names
from tillstream.feeds.recharges import read_named_orders, read_orders, with_latency
from tillstream.functions.amounts import partial_sum_int64, sum_counts, sum_money
from tillstream.functions.text import fingerprint
from tillstream.operators.lookups import materialize_lookup
from tillstream.operators.quantiles import histogram_percentiles
from tillstream.operators.ranking import with_range_partitioned_row_number
from tillstream.session import materialize
from tillstream.sources.tables import POSITION_KEYS, read_table


def count_failure_causes(orders: DataFrame) -> DataFrame:
    """Count each province's failures by result code. The accepted code indicates zero-fee orders.

    Result codes are free text set by the sender, so a province may have as many distinct codes as
    it has failures.
    """
    failure_counts = materialize(
        orders.filter(col("success") == 0)
        .groupBy("province", "result_code")
        .agg(count("*").alias("failures"))
    )
    province_totals = materialize_lookup(
        failure_counts.groupBy("province").agg(F.sum("failures").alias("total"))
    )
    share = (col("failures") / col("total")).alias("share")
    failure_shares = failure_counts.join(province_totals, "province").select(
        *failure_counts.columns, share
    )
    return with_range_partitioned_row_number(
        failure_shares, [desc("failures"), "result_code"], ["province"]
    )


def build_latency_report(orders: DataFrame) -> DataFrame:
    """Return exact statistics of non-negative order latencies per day and province.

    Orders are first aggregated into a per-millisecond histogram, which all statistics derive from.
    """
    keys = ["day", "province"]
    valid_latency = when(col("latency_ms") >= 0, col("latency_ms"))
    histogram = materialize(
        with_latency(orders).groupBy(*keys, valid_latency.alias("ms")).count()
    )

    valid_count = sum_counts(when(isnotnull("ms"), col("count")))
    total_ms = partial_sum_int64(col("ms").cast("decimal(19,0)") * col("count"))
    summary = histogram.groupBy(*keys).agg(
        F.sum("count").alias("orders"),
        valid_count.alias("timed"),
        try_divide(total_ms.cast("double"), valid_count).alias("avg_ms"),
        F.max("ms").alias("max_ms"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    percentile_values = histogram_percentiles(
        histogram.dropna(subset="ms"), keys, "ms", percentiles
    )
    return summary.join(percentile_values, keys, "left").select(
        *keys, "orders", "timed", "avg_ms", *percentiles, "max_ms"
    )


def compute_duplicate_overcount(orders: DataFrame) -> DataFrame:
    """Count daily orders as delivered and deduplicated by partition offset, payload and request ID.

    The three distinct counts share one shuffle, which carries digests instead of full payloads.
    """
    dedup_key_sets = [POSITION_KEYS, ["digest", "amount"], ["request_id"]]
    group_cols = ["day", *(name for keys in dedup_key_sets for name in keys)]
    counts_by_key = (
        orders.withColumn("digest", fingerprint("payload"))
        .groupingSets([["day", *keys] for keys in dedup_key_sets], *group_cols)
        .agg(count("*").alias("copies"))
    )
    return counts_by_key.groupBy("day").agg(
        F.sum(when(isnotnull("digest"), col("copies"))).alias("orders"),
        count("msg_offset").alias("messages"),
        count("digest").alias("payloads"),
        count("request_id").alias("requests"),
        sum_money(col("amount") * col("copies")).alias("amount"),
        sum_money("amount").alias("distinct_amount"),
    )


def summarize_unknown_codes(orders: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Summarize orders per province code missing from the lookup table; null means no code."""
    totals_by_code = orders.groupBy("province_code").agg(
        count("*").alias("orders"),
        sum_money("amount").alias("amount"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    return totals_by_code.join(
        load_province_names(province_lines), "province_code", "left_anti"
    )


def recharge_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each province's failed recharges by result code, ranked by frequency."""
    return count_failure_causes(read_named_orders(spark, data_dir))


def recharge_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, median, tail and maximum latency per day and province."""
    return build_latency_report(read_named_orders(spark, data_dir))


def recharge_repeat_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much redeliveries, resends and repeat notifications inflate daily totals."""
    return compute_duplicate_overcount(read_orders(spark, data_dir))


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report province codes missing from the lookup table, to help prioritize additions."""
    province_lines = read_table(spark, data_dir, "province_lines")
    return summarize_unknown_codes(read_orders(spark, data_dir), province_lines)
