"""Factory functions that resolve a target string to a sink.

========================  =================================================
``console``               standard output
``jdbc:...#table``        a database table
``redis://...[#prefix]``  Redis hashes, for counters only
anything else             a directory of Parquet files
========================  =================================================

Database credentials are read from the Spark config keys ``spark.tillstream.jdbc.user`` and
``spark.tillstream.jdbc.password``. Any other JDBC option can be set with the same prefix.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.sinks.console import Console
from tillstream.sinks.folders import BatchFolder, KeyedFolder, SnapshotFolder
from tillstream.sinks.jdbc import JdbcTable
from tillstream.sinks.protocols import COUNTER_KEYS, BatchSink, KeyedSink, SnapshotSink
from tillstream.sinks.redis import RedisCounters

JDBC_SETTINGS_PREFIX = "spark.tillstream.jdbc."
_REDIS_SCHEMES = ("redis://", "rediss://")


def _open_external(
    spark: SparkSession, target: str, keys: Sequence[str] = ()
) -> Console | JdbcTable | None:
    if target == "console":
        return Console()
    if target.startswith(_REDIS_SCHEMES):
        raise ValueError("Redis can only hold counters")
    if not target.startswith("jdbc:"):
        return None
    url, _, table = target.rpartition("#")
    if not url or not table:
        raise ValueError("a JDBC target must end in #table")
    options = {
        key.removeprefix(JDBC_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTINGS_PREFIX)
    }
    return JdbcTable(spark, url, table, keys, options)


def open_batch_sink(spark: SparkSession, target: str) -> BatchSink:
    return _open_external(spark, target) or BatchFolder(spark, target)


def open_snapshot_sink(spark: SparkSession, target: str) -> SnapshotSink:
    return _open_external(spark, target) or SnapshotFolder(spark, target)


def open_keyed_sink(
    spark: SparkSession, target: str, keys: Sequence[str] = COUNTER_KEYS
) -> KeyedSink:
    if target.startswith(_REDIS_SCHEMES) and tuple(keys) == COUNTER_KEYS:
        url, _, prefix = target.partition("#")
        return RedisCounters.from_url(url, prefix)
    return _open_external(spark, target, keys) or KeyedFolder(spark, target, keys)
