"""Operators on 32-bit integer ranges with inclusive ``low`` and ``high`` columns.

Ranges may be adjacent, overlapping, nested or duplicated. No operator compares them pairwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    when,
)

from tillstream.functions.addresses import ADDRESS_BITS
from tillstream.operators.lookups import materialize_lookup
from tillstream.operators.running import with_running
from tillstream.session import materialize

_ADDRESS_SPACE_SIZE = 2**ADDRESS_BITS
_SCAN_BLOCK_BITS = 20
_INDEX_BLOCK_BITS = 13


def _prefix_scan(
    points: DataFrame, point_col: str, aggregates: dict, include_own_row: bool = True
) -> DataFrame:
    block = shiftright(point_col, _SCAN_BLOCK_BITS)
    return with_running(points, [], [point_col], block, aggregates, include_own_row)


def with_overlap_flag(ranges: DataFrame) -> DataFrame:
    """Add ``has_overlap``: whether a range overlaps any other row's range.

    A sweep line counts the ranges that start by its end, minus those that end before its start.
    """
    bounds = ranges.select(posexplode(array("low", "high")).alias("closes", "point"))
    points = bounds.groupBy("point").agg(
        F.sum(1 - col("closes")).alias("opens"), F.sum("closes").alias("closes")
    )
    running_counts = _prefix_scan(
        points,
        "point",
        {"opened": (F.sum, col("opens")), "closed": (F.sum, col("closes"))},
    )
    at_high = running_counts.select(
        col("point").alias("high"), col("opened").alias("_opened")
    )
    at_low = running_counts.select(
        col("point").alias("low"), (col("closed") - col("closes")).alias("_closed")
    )
    has_overlap = col("_opened") - col("_closed") > 1
    return (
        ranges.join(at_high, "high")
        .join(at_low, "low")
        .select(*ranges.columns, has_overlap.alias("has_overlap"))
    )


def find_range_gaps(ranges: DataFrame) -> DataFrame:
    """Return the maximal intervals of the 32-bit space that no range covers."""
    sentinel = ranges.sparkSession.range(
        _ADDRESS_SPACE_SIZE, _ADDRESS_SPACE_SIZE + 1, numPartitions=1
    ).select("id", "id")
    starts = (
        ranges.select("low", "high")
        .union(sentinel)
        .groupBy("low")
        .agg(F.max("high").alias("high"))
    )
    running_max = _prefix_scan(
        starts, "low", {"reach": (F.max, col("high"))}, include_own_row=False
    )
    gap_start = coalesce(col("reach") + 1, lit(0))
    return (
        running_max.select(gap_start, col("low") - 1)
        .toDF("low", "high")
        .filter("low <= high")
    )


def _prefix(address: Column, host_bits: Column) -> Column:
    # The leading 1 bit prevents collisions between prefixes of different lengths.
    return call_function("shiftright", address + _ADDRESS_SPACE_SIZE, host_bits)


def _split_into_cidr_blocks(ranges: DataFrame, priority: str) -> DataFrame:
    """Split each range into at most 62 CIDR blocks, keeping the lowest ``priority`` per block."""
    max_host_bits = length(F.bin(col("high") - col("low") + 1)) - 1
    exploded = ranges.withColumn("host_bits", explode(sequence(lit(0), max_host_bits)))
    first = _prefix(col("low") - 1, col("host_bits")) + 1
    last = _prefix(col("high") + 1, col("host_bits")) - 1
    # A boundary block is needed if and only if its sibling block extends outside the range.
    boundary_blocks = array(when(first % 2 == 1, first), when(last % 2 == 0, last))
    return (
        exploded.filter(first <= last)
        .select(priority, explode(boundary_blocks).alias("prefix"))
        .filter(isnotnull("prefix"))
        .groupBy("prefix")
        .agg(F.min(priority).alias(priority))
    )


def _with_conflict_flag(ranges: DataFrame) -> DataFrame:
    """Add ``_is_contested``: whether a range overlaps an earlier range or the next one.

    Each of the 4,096 blocks is sorted independently. An extra leading row per block carries the
    maximum ``high`` of the preceding blocks and the minimum ``low`` of the next block.
    """
    bucketed = ranges.withColumn("_block", shiftright("low", _SCAN_BLOCK_BITS))
    global_window = Window.orderBy("_block")
    block_window = Window.partitionBy("_block").orderBy("low")
    preceding_rows = Window.unboundedPreceding, -1
    block_bounds = bucketed.groupBy("_block").agg(
        F.max(F.max("high"))
        .over(global_window.rowsBetween(*preceding_rows))
        .alias("_reach"),
        lead(F.min("low")).over(global_window).alias("_next"),
    )
    prev_max_high = F.max(coalesce("high", "_reach")).over(
        block_window.rowsBetween(*preceding_rows)
    )
    next_low = coalesce(
        lead("low").over(block_window), F.first("_next").over(block_window)
    )
    has_overlap = coalesce(
        (col("low") <= prev_max_high) | (col("high") >= next_low), lit(False)
    )
    return (
        bucketed.unionByName(block_bounds, allowMissingColumns=True)
        .select(*ranges.columns, has_overlap.alias("_is_contested"))
        .filter(isnotnull("low"))
    )


def make_disjoint(ranges: DataFrame, priority: str) -> DataFrame:
    """Split ranges into disjoint segments, resolving overlaps by the lowest ``priority`` value.

    ``priority`` must be unique. Each segment inherits all other columns from the selected range.
    Non-overlapping ranges pass through unchanged.
    """
    flagged = materialize(_with_conflict_flag(ranges))
    overlapping, disjoint = (
        flagged.filter(f"_is_contested = {flag}").drop("_is_contested")
        for flag in (True, False)
    )
    return disjoint.unionByName(_resolve_overlaps(overlapping, priority))


def _resolve_overlaps(ranges: DataFrame, priority: str) -> DataFrame:
    """Assign each segment to a range by joining on its 33 prefixes; linear for any nesting."""
    boundaries = ranges.select(
        explode(array("low", col("high") + 1)).alias("cut")
    ).distinct()
    segments = _prefix_scan(
        boundaries, "cut", {"low": (F.max, col("cut"))}, include_own_row=False
    ).select("low", (col("cut") - 1).alias("high"))
    assigned = (
        segments.withColumn("host_bits", explode(sequence(lit(0), lit(ADDRESS_BITS))))
        .withColumn("prefix", _prefix(col("low"), col("host_bits")))
        .join(_split_into_cidr_blocks(ranges, priority), "prefix")
        .groupBy("low", "high")
        .agg(F.min(priority).alias(priority))
    )
    return assigned.join(ranges.drop("low", "high"), priority).select(*ranges.columns)


class RangeIndex:
    """An index of disjoint ranges for point lookups using a hash join.

    A join on ``between`` alone compares every row with every range. Exploding each range into the
    8,192-value blocks it overlaps provides an equi-join key at a cost of at most 2^19 extra rows.
    """

    def __init__(self, disjoint_ranges: DataFrame):
        blocks = sequence(self._block("low"), self._block("high"))
        self._listed = materialize_lookup(
            disjoint_ranges.withColumn("_block", explode(blocks))
        )

    @staticmethod
    def _block(value_col: str) -> Column:
        return shiftright(value_col, _INDEX_BLOCK_BITS)

    def look_up(self, df: DataFrame, value_col: str, how: str = "left") -> DataFrame:
        """Join each row of a batch or streaming DataFrame to the range containing ``value_col``."""
        join_condition = (self._block(value_col) == col("_block")) & col(
            value_col
        ).between(col("low"), col("high"))
        return df.join(self._listed, join_condition, how).drop("_block")
