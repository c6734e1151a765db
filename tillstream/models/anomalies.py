"""Detect anomalies in each province's hourly recharge volume, failure rate and latency.

Baselines use medians so that historical outages don't skew them. Each residual is standardized by
the sampling noise expected at that hour's volume, scaled up where the province's metrics are
overdispersed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expm1,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    median,
    percentile,
    rint,
    sequence,
    sign,
    sqrt,
    substring,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.feeds.recharges import read_named_orders, with_latency
from tillstream.functions.times import parse_compact_date, day_key, hour_key
from tillstream.models.calendar import retry_storm_threshold, with_clock_hours
from tillstream.plans.recharge_trends import filter_valid_hours
from tillstream.session import materialize, new_scratch_path
from tillstream.sinks.folders import SnapshotFolder

ALERT_THRESHOLD = 4.5

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
# Sampling noise alone gives both counts a spread of 1. The latency floor only guards zero variance.
_MIN_SPREAD = {"volume": 1.0, "failure": 1.0, "latency": 0.1}
# An hour of day needs about this many orders before its failure rate outweighs the province prior.
_PRIOR_ORDERS = 50
# Pseudo-count of baseline orders added to each hour to dampen the effect of a latency outlier.
_PRIOR_LATENCY_SAMPLES = 4


def _build_uptime_grid(totals: DataFrame) -> DataFrame:
    """Build a province-hour grid from the platform's first to its last confirmed hour of uptime.

    An hour is confirmed if an order was requested and arrived within it, which rules out clock
    skew. If no hour is confirmed, as with backfilled logs, use all days that have an order.
    """
    confirmed_hour = when(col("is_confirmed"), col("hour"))
    first_hour, last_hour = totals.agg(
        F.min(confirmed_hour), F.max(confirmed_hour)
    ).first()
    if first_hour is None:
        dates = totals.agg(collect_set(parse_compact_date(day_key("hour")))).scalar()
    else:
        dates = sequence(
            *(
                parse_compact_date(day_key(lit(bound)))
                for bound in (first_hour, last_hour)
            )
        )
    provinces = totals.select("province").distinct().withColumn("dates", dates)
    grid = with_clock_hours(
        provinces.select("province", explode("dates").alias("date"))
    )
    uptime_grid = (
        grid
        if first_hour is None
        else grid.filter(col("hour").between(first_hour, last_hour))
    )
    return uptime_grid.select("province", "hour", lit(False).alias("is_stray"))


def aggregate_province_hours(named_orders: DataFrame) -> DataFrame:
    """Aggregate ``orders``, ``failures`` and median latency by province and hour.

    Includes every hour with an order, plus empty hours within the platform's uptime window.
    ``is_stray`` flags hours outside that window, which can only result from clock skew.
    """
    arrival_hour = hour_key(translate(col("arrived_at").cast("string"), "- ", ""))
    # Bucket latencies in 10% steps, so an hour's median needs a few hundred rows at most.
    latency_bucket = when(col("latency_ms") >= 0, rint(log1p("latency_ms") * 10) / 10)
    hourly_metrics = (
        with_latency(named_orders)
        .groupBy("province", "hour", latency_bucket.alias("step"))
        .agg(
            count("*").alias("count"),
            count_if(col("success") == 0).alias("failures"),
            bool_or(col("hour") == arrival_hour).alias("is_confirmed"),
        )
        .groupBy("province", "hour")
        .agg(
            F.sum("count").alias("orders"),
            F.sum("failures").alias("failures"),
            F.sum(when(isnotnull("step"), col("count"))).alias("timed"),
            percentile("step", 0.5, frequency=col("count")).alias("log_latency"),
            bool_or("is_confirmed").alias("is_confirmed"),
        )
    )
    totals = materialize(filter_valid_hours(hourly_metrics))
    return materialize(
        _build_uptime_grid(totals)
        .join(totals.drop("is_confirmed"), ["province", "hour"], "full")
        .fillna({"orders": 0, "failures": 0, "timed": 0, "is_stray": True})
        .withColumn("clock_hour", substring("hour", 9, 2).cast("int"))
    )


def _failure_residual() -> Column:
    """Return the binomial deviance residual, which remains reliable for small order counts."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(observed * ln(try_divide(observed, expected)))

    orders = col("orders")
    failures = col("failures")
    expected = orders * col("normal_failure_share")
    deviance = 2 * (
        deviance_term(failures, expected)
        + deviance_term(orders - failures, orders - expected)
    )
    return when(orders > 0, sign(failures - expected) * sqrt(F.abs(deviance)))


def _signal_residuals() -> dict[str, Column]:
    """Return each signal's variance-stabilized residual from its baseline."""
    log_latency_diff = col("log_latency") - col("normal_log_latency")
    return {
        # Anscombe transform for Poisson counts.
        "volume": 2
        * (sqrt(col("orders") + 3 / 8) - sqrt(col("normal_orders") + 3 / 8)),
        "failure": _failure_residual(),
        "latency": log_latency_diff * sqrt("timed"),
    }


def _baseline_failure_rate(
    window: WindowSpec, prior: Column, prior_orders: int
) -> Column:
    """Return the window's failure rate excluding retry storms, smoothed toward ``prior``."""
    is_normal_load = col("orders") <= retry_storm_threshold(col("normal_orders"))
    failures = F.sum(when(is_normal_load, col("failures"))).over(window)
    orders = F.sum(when(is_normal_load, col("orders"))).over(window)
    return (failures + prior * prior_orders) / (orders + prior_orders)


def fit_baseline(hourly_metrics: DataFrame) -> DataFrame:
    """Fit each signal's baseline and spread, returning one row per province and hour of day."""
    province_window = Window.partitionBy("province")
    hour_window = Window.partitionBy("province", "clock_hour")
    baselines = {
        "normal_orders": col("normal_orders"),
        "normal_failure_share": _baseline_failure_rate(
            hour_window, col("all_day"), _PRIOR_ORDERS
        ),
        "normal_log_latency": median("log_latency").over(province_window),
    }
    spreads = {
        f"{signal}_spread": greatest(
            _MAD_SCALE_FACTOR * median(F.abs(residual)).over(province_window),
            lit(_MIN_SPREAD[signal]),
        )
        for signal, residual in _signal_residuals().items()
    }
    return (
        hourly_metrics.filter("NOT is_stray")
        .withColumn("normal_orders", median("orders").over(hour_window))
        .withColumn(
            "all_day", _baseline_failure_rate(province_window, lit(0.5), prior_orders=2)
        )
        .withColumns(baselines)
        .withColumns(spreads)
        .select("province", "clock_hour", *baselines, *spreads)
        .distinct()
    )


def score_hours(hourly_metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Compute hourly anomaly scores, in standard deviations, for the provinces in the model.

    ``score`` is the maximum across signals. Volume is two-sided; failure rate and latency only
    count increases. Hours flagged ``is_stray`` are scored but never marked as anomalies.
    """
    weights = {
        "volume": 1,
        "failure": 1,
        "latency": col("timed") / (col("timed") + _PRIOR_LATENCY_SAMPLES),
    }
    signal_scores = [
        zeroifnull(weights[signal] * residual / col(f"{signal}_spread")).alias(
            f"{signal}_score"
        )
        for signal, residual in _signal_residuals().items()
    ]
    return (
        hourly_metrics.join(model, ["province", "clock_hour"])
        .select(
            "province",
            "hour",
            "is_stray",
            "orders",
            "normal_orders",
            try_divide("failures", "orders").alias("failure_share"),
            "normal_failure_share",
            expm1("log_latency").alias("latency_ms"),
            expm1("normal_log_latency").alias("normal_latency_ms"),
            *signal_scores,
        )
        .withColumn(
            "score", greatest(F.abs("volume_score"), "failure_score", "latency_score")
        )
        .withColumn("is_anomaly", (col("score") >= ALERT_THRESHOLD) & ~col("is_stray"))
    )


def recharge_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the baseline model, then score each province's hourly metrics against it."""
    hourly_metrics = aggregate_province_hours(read_named_orders(spark, data_dir))
    model_snapshot = SnapshotFolder(spark, new_scratch_path(spark, "anomaly-model"))
    model_snapshot.replace(fit_baseline(hourly_metrics))
    return score_hours(hourly_metrics, model_snapshot.read())
