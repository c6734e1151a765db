"""Forward topics with a per-partition rate limit, recording each batch in a ledger.

Spark limits only the total batch size and allocates it in proportion to backlog, so one lagging
partition can starve the others. This job assigns its own per-partition sequence numbers instead.
The output is a folder topic that any other job can read.
"""

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, shiftright, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.amounts import floor_div, sum_counts
from tillstream.operators.lookups import broadcast_if_small
from tillstream.operators.running import with_running
from tillstream.session import cached
from tillstream.sinks.folders import BatchFolder, KeyedFolder
from tillstream.sources.tables import FEEDS, PARTITION_KEYS, read_feeds, union_feeds
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream
from tillstream.streaming.tally import RunningAggregate

MESSAGES_PER_SECOND = 100
_KEYS = ["feed", *PARTITION_KEYS]
# Ledger entry fields. Order matters: the first two determine a partition's latest entry.
_LEDGER_COLUMNS = [
    "capped_batch",
    "messages",
    "first_offset",
    "until_offset",
    "payload_bytes",
]
_BLOCK_BITS = 16


class CappedLog:
    """Deduplicated ``messages`` and a ``ledger`` of their batches, stored under one directory.

    Partition progress is derived from the written output rather than the stream's checkpoint,
    so a run can stop at any point and resume with or without pacing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.messages = BatchFolder(spark, f"{path}/messages")
        self.ledger = KeyedFolder(spark, f"{path}/ledger", [*_KEYS, "capped_batch"])
        self._latest = RunningAggregate(
            spark, f"{path}/latest", _KEYS, {"entry": F.max}
        )

    def add(
        self, messages: DataFrame, partition_cap: int, pause_seconds: float | None
    ) -> None:
        """Append new messages, either all at once or one capped batch every ``pause_seconds``."""
        write_id = self.messages.next_batch_id()
        if write_id and not self._latest.has(write_id - 1):
            self._record(write_id - 1)
        with cached(self._unseen(messages, write_id)) as new_messages:
            # Materialize the cache first. Row numbering scans it twice, and with AQE both scans
            # would otherwise populate it concurrently on different executors.
            new_messages.select("msg_offset").first()
            numbered = with_running(
                new_messages,
                _KEYS,
                ["msg_offset"],
                block=shiftright("msg_offset", _BLOCK_BITS),
                totals={"place": (F.sum, lit(1))},
            )
            written_count = zeroifnull(
                col("entry.capped_batch") * partition_cap + col("entry.messages")
            )
            capped_batch_id = floor_div(written_count + col("place") - 1, partition_cap)
            interval_index = capped_batch_id - floor_div(written_count, partition_cap)
            batched = numbered.withColumns(
                {"capped_batch": capped_batch_id, "turn": interval_index}
            )
            if pause_seconds is None:
                self._pass_on(batched)
            else:
                self._pass_on_in_turns(batched, pause_seconds)

    def _unseen(self, messages: DataFrame, write_id: int) -> DataFrame:
        """Deduplicate, attach each partition's latest ``entry`` and drop offsets already written."""
        deduplicated = messages.distinct()
        latest_entries = self._latest.before(write_id)
        if latest_entries is None:
            null_fields = (
                lit(None).cast("long").alias(name) for name in _LEDGER_COLUMNS
            )
            return deduplicated.withColumn("entry", struct(*null_fields))
        joined = deduplicated.join(broadcast_if_small(latest_entries), _KEYS, "left")
        return joined.filter("entry IS NULL OR msg_offset >= entry.until_offset")

    def _pass_on_in_turns(self, batched: DataFrame, pause_seconds: float) -> None:
        # Sort so that each filter on "turn" can prune the non-matching cached blocks.
        with cached(batched.sortWithinPartitions("turn")) as pending:
            for interval_index in range(pending.agg(F.max("turn") + 1).first()[0] or 1):
                next_write_at = time.monotonic() + pause_seconds
                self._pass_on(pending.filter(col("turn") == interval_index))
                time.sleep(max(0, next_write_at - time.monotonic()))

    def _pass_on(self, batched: DataFrame) -> None:
        write_id = self.messages.next_batch_id()
        self.messages.append(batched.drop("entry", "place", "turn"), write_id)
        self._record(write_id)

    def _record(self, write_id: int) -> None:
        """Upsert the ledger entries for one write, which may extend earlier partial batches."""
        partial_entries = self.messages.read_batch(write_id).select(
            *_KEYS,
            "capped_batch",
            lit(1).cast("long").alias("messages"),
            col("msg_offset").alias("first_offset"),
            (col("msg_offset") + 1).alias("until_offset"),
            octet_length("payload").alias("payload_bytes"),
        )
        latest_entries = self._latest.before(write_id)
        if latest_entries is not None:
            partial_entries = partial_entries.unionByName(
                latest_entries.select(*_KEYS, "entry.*")
            )
        entries = partial_entries.groupBy(*_KEYS, "capped_batch").agg(
            F.min("first_offset").alias("first_offset"),
            F.max("until_offset").alias("until_offset"),
            F.sum("messages").alias("messages"),
            sum_counts("payload_bytes").alias("payload_bytes"),
        )
        with cached(entries):
            self.ledger.upsert(entries, write_id)
            self._latest.add(
                entries.withColumn("entry", struct(*_LEDGER_COLUMNS)), write_id
            )


def _start_query(
    messages: DataFrame,
    settings: StreamSettings,
    log: CappedLog,
    rate: int,
    paced: bool,
) -> StreamingQuery:
    trigger_seconds = settings.trigger_seconds()
    partition_cap = int(rate * trigger_seconds)
    if partition_cap < 1:
        raise ValueError(
            f"{rate} a second is less than one message in {settings.trigger_interval}"
        )
    pause_seconds = trigger_seconds if paced else None
    return start_stream(
        messages,
        lambda batch, _: log.add(batch, partition_cap, pause_seconds),
        settings,
    )


def start_capped_log(
    topics: Mapping[str, Topic],
    settings: StreamSettings,
    log: CappedLog,
    rate: int = MESSAGES_PER_SECOND,
    paced: bool = False,
) -> StreamingQuery:
    """Split each partition of ``topics`` into batches capped at ``rate`` times the trigger seconds.

    Offset gaps and redeliveries do not count toward the cap. If ``paced``, one batch is written per
    trigger interval; otherwise all available batches are written at once. Each partition must
    arrive in offset order, as it does from Kafka.
    """
    streams = {feed: topic.stream(settings.batch_cap) for feed, topic in topics.items()}
    return _start_query(union_feeds(streams), settings, log, rate, paced)


def stream_partition_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range, message count and bytes per partition for batches capped at 300."""
    with Replay(spark, data_dir, *(f"{feed}_messages" for feed in FEEDS)) as replay:
        log = CappedLog(spark, replay.path("log"))
        messages = replay.in_order(
            read_feeds(spark, data_dir), "msg_offset", cache=False
        )
        _start_query(
            messages, replay.settings, log, MESSAGES_PER_SECOND, paced=False
        ).awaitTermination()
    return log.ledger.read().withColumnRenamed("capped_batch", "batch_id")
