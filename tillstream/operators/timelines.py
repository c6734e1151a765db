"""Time-window aggregations that tolerate skewed keys.

Each operator first splits a key's events into time buckets, so a hot key (a phone, address or
request) is spread across many tasks. None of the operators self-joins the events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.functions.amounts import floor_div
from tillstream.functions.times import (
    timestamp_literal,
    ordinal_seconds,
    interval_seconds,
)
from tillstream.operators.running import in_large_group, with_running

_SPANS_PER_SLOT = 100
_SECONDS_PER_BLOCK = 10


def compute_rolling_sums(
    df: DataFrame,
    key_col: str,
    time_col: str,
    window_seconds: int,
    measures: Sequence[str],
) -> DataFrame:
    """Replace each measure with its per-key sum over the last ``window_seconds``, bounds inclusive.

    ``df`` has one row per key and whole second. Rows near the end of a time bucket are replicated
    to the next bucket so that its first windows are complete.
    """
    bucket_seconds = window_seconds * _SPANS_PER_SLOT
    source_bucket = floor_div(col("_second"), bucket_seconds)
    last_bucket = floor_div(col("_second") + window_seconds, bucket_seconds)
    bucket_window = Window.partitionBy(key_col, "_slot").orderBy("_second")
    # Two expanding frames cost O(1) per row, whereas a sliding frame is recomputed for every row.
    cumulative_window = bucket_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -window_seconds - 1
    )
    rolling_sums = {
        name: F.sum(name).over(cumulative_window)
        - coalesce(F.sum(name).over(expired_window), lit(0))
        for name in measures
    }
    return (
        df.withColumn("_second", ordinal_seconds(col(time_col)))
        .withColumn("_slot", explode(sequence(source_bucket, last_bucket)))
        .withColumns(rolling_sums)
        .filter(col("_slot") == source_bucket)
        .drop("_second", "_slot")
    )


def count_nearby(
    df: DataFrame, is_probe: Column, key_col: str, time_col: str, within_seconds: int
) -> DataFrame:
    """Return each probe row with a summary of the nearby events (non-probe rows) for its key.

    ``nearby`` counts the events at most ``within_seconds`` before or after, and ``first_nearby_at``
    is the earliest of their timestamps. A single sweep-line pass in reverse time order computes
    both: each event enters and later exits the window, and the last to enter is the earliest.
    ``df`` is read several times, so cache it.
    """
    tolerance = interval_seconds(within_seconds)
    enter_kind, probe_kind, exit_kind = range(3)

    def make_point(kind: int, ts: Column) -> Column:
        return struct(
            (timestamp_literal("9999-12-31") - ts).alias("_age"),
            lit(kind).alias("_kind"),
        )

    event_points = array(
        make_point(enter_kind, col(time_col) + tolerance),
        make_point(exit_kind, col(time_col) - tolerance),
    )
    sweep_points = when(
        is_probe, array(make_point(probe_kind, col(time_col)))
    ).otherwise(event_points)
    running_totals = with_running(
        df.select("*", inline(sweep_points)),
        [key_col],
        order=["_age", "_kind"],
        block=floor_div(col("_age").cast("long"), _SECONDS_PER_BLOCK),
        totals={
            "nearby": (F.sum, probe_kind - col("_kind")),
            "first_nearby_at": (F.min, when(col("_kind") == enter_kind, col(time_col))),
        },
        split_if=in_large_group(df, [key_col]),
    )
    first_nearby_at = when(col("nearby") > 0, col("first_nearby_at"))
    return (
        running_totals.filter(is_probe)
        .withColumn("first_nearby_at", first_nearby_at)
        .drop("_age", "_kind")
    )
