"""Running sums, minima and maxima over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, when

Aggregate = Callable[[str], Column]

ROWS_FOR_ONE_TASK = 100_000
_KEY_BUCKETS = 2**16
_MAX_LARGE_BUCKETS = 2**12


def in_large_group(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate on ``keys`` that matches every large group, with few false positives.

    Rows are counted per hash bucket of their keys, which keeps the shuffle small. An unmatched
    group has at most ``ROWS_FOR_ONE_TASK`` rows or 1/4,096 of all rows, whichever is greater.
    """
    bucket = pmod(F.hash(*keys), _KEY_BUCKETS)
    bucket_sizes = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .filter(col("count") > ROWS_FOR_ONE_TASK)
    )
    largest_buckets = bucket_sizes.orderBy(desc("count")).take(_MAX_LARGE_BUCKETS)
    return (
        bucket.isin([row.bucket for row in largest_buckets])
        if largest_buckets
        else lit(False)
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    totals: Mapping[str, tuple[Aggregate, Column]],
    include_own_row: bool = True,
    split_if: Column | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` without sorting a whole group in one task.

    ``block`` splits a group into contiguous ranges and must be non-decreasing along ``order``.
    Each block is aggregated independently, a window over those partial aggregates computes its
    starting values, and then all blocks are scanned in parallel. A task therefore holds one block,
    or one row per block of a group. If most groups are small, pass
    ``split_if=in_large_group(...)`` to skip the partial aggregation for them.

    ``totals`` maps each new column to ``(F.sum | F.min | F.max, value)``. ``df`` is read twice;
    cache or materialize it if it is expensive to compute.
    """

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, (agg_fn, _) in totals.items()}

    is_split = lit(True) if split_if is None else split_if
    value_cols = {name: value for name, (_, value) in totals.items()}
    helper_cols = {"_block": when(is_split, block), "_is_row": lit(True)}
    block_rows = df.withColumns(helper_cols | value_cols)
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        block_rows.filter(is_split)
        .groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()))
        .withColumns(
            {"_is_row": lit(False), **build_window_exprs(preceding_blocks_window)}
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own_row else -1)
    )
    return (
        block_rows.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(build_window_exprs(block_window))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )
