"""Row numbering and top-k selection over aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from tillstream.operators.running import with_running
from tillstream.session import materialize

Order = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` per group. A group is sorted in one task, so aggregate first."""
    window = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn("position", row_number().over(window))


def with_range_partitioned_row_number(
    df: DataFrame, order: Order, within: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``position`` per group, supporting groups too large for one task.

    Rows are split into range partitions of similar size. Each partition is sorted independently,
    and its row numbers are offset by the group's row count in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*within, *order).withColumn(
        "_range", spark_partition_id()
    )
    running_count = {"position": (F.sum, lit(1))}
    numbered = with_running(
        materialize(partitioned), within, order, col("_range"), running_count
    )
    return numbered.withColumn("position", col("position").cast("int")).drop("_range")


def top_k(df: DataFrame, order: Order, k: int, within: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    Groups may be of any size because each task emits only its local top ``k`` rows per group.
    """
    if within:
        return with_row_number(df, order, within).filter(col("position") <= k)
    return with_row_number(df.orderBy(*order).limit(k), order)
