"""Top-up aggregations by day, month and phone. Refunds are negative top-ups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, isnotnull, substring, when

from tillstream.feeds.topups import parse_topups, read_topups
from tillstream.functions.amounts import MONEY_TOTAL_TYPE, sum_money, sum_int64
from tillstream.functions.times import iso_month, iso_time, lenient_date, month_number
from tillstream.operators.projection import with_column_once
from tillstream.operators.ranking import top_k
from tillstream.operators.timelines import compute_rolling_sums
from tillstream.sources.tables import POSITION_KEYS, read_feed


def _totals() -> list:
    return [count("*").alias("topups"), sum_money("amount").alias("amount")]


def aggregate_topups(topups: DataFrame, *keys: str) -> DataFrame:
    """Return the top-up count and total amount, grouped by ``keys``."""
    return topups.groupBy(*keys).agg(*_totals())


def _aggregate_phone_months(topups: DataFrame) -> DataFrame:
    """Aggregate by phone and valid month. Rows per phone are bounded by the number of months."""
    totals = aggregate_topups(topups, "phone", "month")
    numbered = with_column_once(
        totals, "month_number", month_number(iso_month(col("month")))
    )
    return numbered.filter(isnotnull("month_number"))


def compute_month_over_month(topups: DataFrame) -> DataFrame:
    """Compute each phone's change from the previous calendar month and its running total."""
    phone_window = Window.partitionBy("phone").orderBy("month_number")
    previous_amount = F.max("amount").over(phone_window.rangeBetween(-1, -1))
    return _aggregate_phone_months(topups).select(
        "phone",
        "month",
        "amount",
        previous_amount.alias("previous_amount"),
        (col("amount") - previous_amount).cast(MONEY_TOTAL_TYPE).alias("difference"),
        F.sum("amount")
        .over(phone_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_amount"),
    )


def find_top_phones(topups: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` phones by amount for each month, along with the monthly total."""
    totals = topups.groupingSets([["month", "phone"], ["month"]], "month", "phone").agg(
        *_totals()
    )
    # Rank the monthly subtotal row (null phone) first so the top-k filter retains it.
    order_by = [isnotnull("phone"), desc("amount"), "phone"]
    month_window = Window.partitionBy("month").orderBy("position")
    return (
        top_k(totals, order_by, k + 1, within=["month"])
        .withColumn("month_amount", first("amount").over(month_window))
        .withColumn("position", col("position") - 1)
        .filter(isnotnull("phone"))
        .select("month", "position", "phone", "topups", "amount", "month_amount")
    )


def compute_cohort_retention(topups: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of phones, grouped by first top-up month."""
    phone_window = Window.partitionBy("phone")
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        _aggregate_phone_months(topups)
        .withColumn("cohort", F.min("month").over(phone_window))
        .withColumn(
            "months_since",
            col("month_number") - F.min("month_number").over(phone_window),
        )
        .groupBy("cohort", "months_since")
        .agg(count("*").alias("phones"), sum_money("amount").alias("amount"))
        .withColumn("cohort_size", first("phones").over(cohort_window))
        .withColumn("retention", col("phones") / col("cohort_size"))
        .select(
            "cohort", "months_since", "phones", "cohort_size", "retention", "amount"
        )
    )


def detect_bursts(
    topups: DataFrame, min_topups: int = 3, window_seconds: int = 600
) -> DataFrame:
    """Find timestamps where a phone has at least ``min_topups`` in the last ``window_seconds``.

    Redelivered messages are deduplicated. Top-ups without a valid time of day are excluded.
    """
    timestamped = with_column_once(topups, "topup_time", iso_time(col("date_text")))
    deduped = (
        timestamped.select(*POSITION_KEYS, "phone", "topup_time", "amount")
        .dropna()
        .distinct()
    )
    totals = aggregate_topups(deduped, "phone", "topup_time")
    return (
        compute_rolling_sums(
            totals, "phone", "topup_time", window_seconds, ["topups", "amount"]
        )
        .filter(col("topups") >= min_topups)
        .withColumn("amount", col("amount").cast(MONEY_TOTAL_TYPE))
    )


def compute_repaired_daily_totals(messages: DataFrame) -> DataFrame:
    """Compute daily totals using lenient date parsing, with the repaired count and amount per day.

    Includes top-ups rejected only for their date. Unparseable dates are grouped under a null day.
    """
    # Dates have at most 10 characters; keep an 11th to detect extra digits after the day.
    raw_date_totals = aggregate_topups(
        parse_topups(messages)
        .dropna(subset=["phone", "amount"])
        .withColumn("written", substring("date_text", 1, 11)),
        "written",
    )
    was_repaired = ~col("written").startswith(col("day"))
    return (
        raw_date_totals.withColumn("day", lenient_date(col("written")).cast("string"))
        .groupBy("day")
        .agg(
            F.sum("topups").alias("topups"),
            sum_money("amount").alias("amount"),
            F.sum(when(was_repaired, col("topups")).otherwise(0)).alias("repaired"),
            sum_money(when(was_repaired, col("amount"))).alias("repaired_amount"),
        )
    )


def topup_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-up total per day, using dates as reported by the senders."""
    return aggregate_topups(read_topups(spark, data_dir), "day").drop("topups")


def topup_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum truncated top-up amounts per month and phone, e.g. 10.90 and 20.90 sum to 30."""
    grouped = read_topups(spark, data_dir).groupBy("month", "phone")
    return grouped.agg(sum_int64("whole_amount").alias("amount"))


def topup_monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average top-up per month and phone, e.g. 10.90 and 20.90 average to 15.90."""
    totals = aggregate_topups(read_topups(spark, data_dir), "month", "phone")
    return totals.withColumn("avg_amount", col("amount").cast("double") / col("topups"))


def topup_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's month-over-month change in amount and its running total."""
    return compute_month_over_month(read_topups(spark, data_dir))


def topup_top_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten phones by amount for each month."""
    return find_top_phones(read_topups(spark, data_dir))


def topup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by month for each monthly cohort of new phones."""
    return compute_cohort_retention(read_topups(spark, data_dir))


def topup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamps at which a phone has topped up three or more times within ten minutes."""
    return detect_bursts(read_topups(spark, data_dir))


def topup_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals, recovering top-ups misdated or rejected due to malformed dates."""
    return compute_repaired_daily_totals(read_feed(spark, data_dir, "topup"))
