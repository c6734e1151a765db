"""Materialize lookup tables for joins and broadcast them only if they pass a size check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, lit, octet_length, zeroifnull

from tillstream.session import materialize

BROADCAST_LIMIT_SETTING = "spark.tillstream.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row."""
    row_size = lit(8 * (len(df.columns) + 1))
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_size += zeroifnull(octet_length(name))
        elif data_type == "array<bigint>":
            row_size += 8 * zeroifnull(array_size(name))
    return row_size


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame fits in ``spark.tillstream.broadcastLimitBytes``."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the size limit.

    Larger ones fall back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table so that streaming joins don't recompute it every micro-batch."""
    return broadcast_if_small(materialize(df))
