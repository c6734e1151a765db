"""Sink that stores counters in Redis hashes."""

from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, lit

from tillstream.sinks.protocols import COUNTER_KEYS

_PIPELINE_BATCH_SIZE = 1000


class RedisCounters:
    """A keyed sink for rows with ``counter`` (the hash name), ``field`` and one value column.

    Totals are set rather than incremented, so batch replays and task retries are idempotent.
    ``client_factory`` is called once per task and must return a redis-py compatible client.
    """

    def __init__(self, client_factory: Callable[[], Any], prefix: str = ""):
        self._connect = client_factory
        self._prefix = prefix

    @classmethod
    def from_url(cls, url: str, prefix: str = "") -> "RedisCounters":
        """Create a sink from a Redis URL. The ``redis`` package is only required on executors."""

        def create_client() -> Any:
            import redis

            return redis.Redis.from_url(url)

        return cls(create_client, prefix)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        value_cols = [name for name in rows.columns if name not in COUNTER_KEYS]
        if len(value_cols) != 1 or len(rows.columns) != 3:
            raise ValueError(
                f"Redis takes counter, field and one value, not {rows.columns}"
            )
        client_factory = self._connect
        batch_size = _PIPELINE_BATCH_SIZE

        def write(partition: Iterator[Row]) -> None:
            with closing(client_factory()) as client:
                pipeline = client.pipeline(transaction=False)
                for row_count, (name, field, value) in enumerate(partition, start=1):
                    pipeline.hset(name, field, value)
                    if row_count % batch_size == 0:
                        pipeline.execute()
                pipeline.execute()

        hash_name = concat(lit(self._prefix), "counter")
        rows.select(
            hash_name, "field", col(value_cols[0]).cast("string")
        ).foreachPartition(write)
