"""Exact percentiles computed without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from tillstream.operators.running import with_running

_BLOCK_BITS = 16


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's value at rank ``ceil(percent * rows / 100)`` for each named percentile.

    ``histogram`` has one row per combination of non-null ``keys`` and integer ``value_col``, with
    its ``count``. It is read several times, so materialize it first.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("_size"))
    ranked = with_running(
        histogram,
        keys,
        order=[value_col],
        block=shiftright(value_col, _BLOCK_BITS),
        totals={"_rank": (F.sum, col("count"))},
    )
    percentile_exprs = [
        F.min(when(col("_rank") * 100 >= col("_size") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return ranked.join(group_sizes, list(keys)).groupBy(*keys).agg(*percentile_exprs)
