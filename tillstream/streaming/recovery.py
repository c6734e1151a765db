"""An audit ledger of consumed sales messages, with fault injection to verify crash recovery."""

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.sales import parse_sales
from tillstream.filesystem import SharedPath
from tillstream.functions.amounts import partial_sum_int64, sum_int64
from tillstream.functions.times import timestamp_literal
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.protocols import BatchSink
from tillstream.sources.tables import PARTITION_KEYS, POSITION_KEYS
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream


def start_sales_ledger(
    topic: Topic, settings: StreamSettings, ledger: BatchSink
) -> StreamingQuery:
    """Append each batch's messages, sales, amount and next offset per partition to ``ledger``."""

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        entries = messages.groupBy(*PARTITION_KEYS).agg(
            count("*").alias("messages"),
            count("amount").alias("sales"),
            partial_sum_int64("amount").alias("amount"),
            (F.max("msg_offset") + 1).alias("until_offset"),
        )
        ledger.append(entries, batch_id)

    parsed = parse_sales(topic.stream(settings.batch_cap))
    return start_stream(parsed.select(*POSITION_KEYS, "amount"), write_batch, settings)


def aggregate_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries per partition across all batches."""
    return entries.groupBy(*PARTITION_KEYS).agg(
        F.sum("messages").alias("messages"),
        F.sum("sales").alias("sales"),
        sum_int64("amount").alias("amount"),
        F.max("until_offset").alias("until_offset"),
    )


class CrashAfterWrite:
    """Sink wrapper that fails after writing a given batch, before its offsets are committed."""

    def __init__(self, sink: BatchSink, batch_id: int):
        self._sink = sink
        self._batch_id = batch_id
        self._has_crashed = False

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._sink.append(df, batch_id)
        if batch_id == self._batch_id:
            self._has_crashed = True
            raise InterruptedError(
                f"recovery drill: stopping after the output of batch {batch_id}"
            )

    def await_crash(self, query: StreamingQuery) -> None:
        """Wait for the injected failure. Raise if the query terminates for any other reason."""
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not self._has_crashed:
                raise
        else:
            raise RuntimeError(f"the stream ended before batch {self._batch_id}")


def stream_resume(
    spark: SparkSession, data_dir: str, outage_from: str = "2024-03-01"
) -> DataFrame:
    """Return the sales ledger per partition after a simulated crash and restart.

    The first run fails on its last batch. Messages from ``outage_from`` onward arrive while the job
    is down, and the second run replays the uncommitted batch before processing them. The result
    matches that of an uninterrupted run.
    """
    with Replay(spark, data_dir, "order_messages") as replay:
        ledger = BatchFolder(spark, replay.path("ledger"))
        is_before_outage = col("arrived_at") < timestamp_literal(outage_from)

        topic = replay.deliver(replay.rows.filter(is_before_outage))
        num_batches = math.ceil(
            SharedPath(spark, topic.path).count_data_files() / topic.default_cap
        )
        failing_sink = CrashAfterWrite(ledger, batch_id=num_batches - 1)
        failing_sink.await_crash(
            start_sales_ledger(topic, replay.settings, failing_sink)
        )

        replay.deliver(replay.rows.filter(~is_before_outage))
        start_sales_ledger(topic, replay.settings, ledger).awaitTermination()
    return aggregate_ledger(ledger.read())
