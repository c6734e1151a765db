"""Sink protocols for the three write modes: append, upsert and replace.

Each method takes the ID of the micro-batch that produced the rows. After a failure, Spark replays
the last batch with the same ID, so writes must be idempotent.
"""

from typing import Protocol

from pyspark.sql import DataFrame

COUNTER_KEYS = ("counter", "field")


class BatchSink(Protocol):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append the rows. Not idempotent without a ``batch_id``."""


class KeyedSink(Protocol):
    """A table with one row per key, such as a counter store."""

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update the rows (one per key), leaving other keys unchanged."""


class SnapshotSink(Protocol):
    """A table that is written as a full snapshot."""

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Atomically replace the table's contents with the rows."""
