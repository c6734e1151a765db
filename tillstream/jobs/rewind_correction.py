"""Corrections for double counting in the hourly report after a consumer offset rewind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    shiftright,
    struct,
    zeroifnull,
)

from tillstream.feeds.recharges import read_orders
from tillstream.functions.amounts import sum_money
from tillstream.operators.running import with_running
from tillstream.session import materialize, new_scratch_path
from tillstream.sinks.folders import SnapshotFolder
from tillstream.sinks.protocols import SnapshotSink
from tillstream.sources.tables import PARTITION_KEYS, POSITION_KEYS, read_table

REPORT_GROUP = "recharge-report"
_BLOCK_BITS = 16


def _read_range_boundaries(commits: DataFrame) -> DataFrame:
    """Emit a ``change`` of 1 at the start of each consumed offset range and -1 at its end."""
    order_by = ["saved_at", "until_offset"]
    transitions = with_running(
        materialize(commits.select(*PARTITION_KEYS, *order_by).distinct()),
        PARTITION_KEYS,
        order_by,
        block=col("saved_at").cast("date"),
        totals={"previous": (F.max, struct(*order_by))},
        include_own_row=False,
    )
    start = coalesce("previous.until_offset", lit(-(2**63)))
    end = col("until_offset")
    bounds = explode(create_map(lit(1), start, lit(-1), end)).alias(
        "change", "msg_offset"
    )
    return transitions.filter(start < end).select(*PARTITION_KEYS, bounds)


def with_times_counted(orders: DataFrame, commits: DataFrame) -> DataFrame:
    """Add each distinct order's read count (``times``) from one consumer group's offset commits.

    Uses a running sum over offsets to avoid a range join between orders and commits.
    """
    distinct_orders = orders.select(
        *POSITION_KEYS, "hour", "amount", lit(True).alias("is_order")
    ).distinct()
    read_counts = with_running(
        materialize(
            distinct_orders.unionByName(
                _read_range_boundaries(commits), allowMissingColumns=True
            )
        ),
        PARTITION_KEYS,
        ["msg_offset", "is_order"],
        block=shiftright("msg_offset", _BLOCK_BITS),
        totals={"times": (F.sum, zeroifnull("change"))},
    )
    return read_counts.filter("is_order").drop("is_order", "change")


def correct_rewinds(
    orders: DataFrame,
    commits: DataFrame,
    corrections: SnapshotSink,
    group: str = REPORT_GROUP,
) -> DataFrame:
    """Write negative ``orders`` and ``amount`` adjustments for each overcounted hour.

    ``corrections`` is fully overwritten, so reruns are idempotent. Returns the consumer group's
    counted totals, excess totals and unread order count for every hour.
    """
    read_count = col("times")
    amount = col("amount")
    replay_count = greatest(read_count - 1, lit(0))
    hourly_totals = materialize(
        with_times_counted(orders, commits.filter(col("group_name") == group))
        .groupBy("hour")
        .agg(
            F.sum(read_count).alias("counted_orders"),
            sum_money(read_count.cast("int") * amount).alias("counted_amount"),
            F.sum(replay_count).alias("excess_orders"),
            sum_money(replay_count.cast("int") * amount).alias("excess_amount"),
            count_if(read_count == 0).alias("unread_orders"),
        )
    )
    overcounted = hourly_totals.filter("excess_orders > 0")
    correction_exprs = ["hour", "-excess_orders AS orders", "-excess_amount AS amount"]
    corrections.replace(overcounted.selectExpr(*correction_exprs))
    return hourly_totals


def rewind_report_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals of recharge orders the report counted, overcounted or never read."""
    corrections = SnapshotFolder(spark, new_scratch_path(spark, "rewind-corrections"))
    commits = read_table(spark, data_dir, "saved_offsets")
    return correct_rewinds(read_orders(spark, data_dir), commits, corrections)
