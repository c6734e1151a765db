"""Consume a topic as a consumer group, emitting raw payloads and committing offsets."""

import dataclasses
import json
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillstream.filesystem import SharedPath, StagedFolder
from tillstream.plans.topics import get_latest_commits
from tillstream.session import cached, materialize
from tillstream.sinks.console import Console
from tillstream.sinks.folders import BatchFolder, KeyedFolder
from tillstream.sinks.jdbc import JdbcTable
from tillstream.sinks.protocols import BatchSink
from tillstream.sinks.targets import open_keyed_sink
from tillstream.sources.tables import PARTITION_KEYS, POSITION_KEYS, read_table
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream

OFFSET_KEYS = ("group_name", *PARTITION_KEYS)
_MIN_OFFSET_SENTINEL = -(2**63)

# Maps (topic, partition_id) to the next offset to read. Holds only one entry per partition.
Positions = dict[tuple[str, int], int]


def _rows_to_positions(rows: list) -> Positions:
    return {(topic, partition): offset for topic, partition, offset in rows}


def _positions_to_rows(positions: Positions) -> list[list]:
    return [[*partition, offset] for partition, offset in sorted(positions.items())]


def _positions_to_df(spark: SparkSession, positions: Positions) -> DataFrame:
    schema = pa.schema(
        {"topic": "string", "partition_id": "int64", "until_offset": "int64"}
    )
    rows = [dict(zip(schema.names, row)) for row in _positions_to_rows(positions)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)


class GroupOffsets:
    """A consumer group's next offset per partition, stored in a table keyed by ``OFFSET_KEYS``."""

    def __init__(self, spark: SparkSession, store: KeyedFolder | JdbcTable, group: str):
        self._spark = spark
        self._store = store
        self.group = group

    @classmethod
    def open(cls, spark: SparkSession, target: str, group: str) -> "GroupOffsets":
        """Open an offset store at a JDBC URL or directory path.

        Each group gets its own table within a directory, so multiple taps can share the path.
        """
        if target.startswith("jdbc:"):
            return cls(spark, open_keyed_sink(spark, target, OFFSET_KEYS), group)
        group_dir = f"{target}/group-{quote(group, safe='')}"
        return cls(
            spark, KeyedFolder(spark, group_dir, OFFSET_KEYS, compact_every=25), group
        )

    def load(self) -> DataFrame:
        """Return the group's committed ``until_offset`` per partition."""
        if not self._store.exists():
            return _positions_to_df(self._spark, {})
        committed = self._store.read().filter(col("group_name") == self.group)
        return committed.select(*PARTITION_KEYS, "until_offset")

    def save(self, positions: Positions) -> None:
        """Commit the group's offsets for the given partitions. Offsets may advance or rewind."""
        if positions:
            group = lit(self.group).alias("group_name")
            saved_at = localtimestamp().alias("saved_at")
            self._store.upsert(
                _positions_to_df(self._spark, positions).select(group, "*", saved_at)
            )


class _RunMetadataStore:
    """Stores a tap's run metadata as versioned JSON files and reads the latest version."""

    def __init__(self, metadata_dir: SharedPath):
        self._folder = metadata_dir
        self._number = max(map(int, metadata_dir.partition_values("note")), default=0)
        self._own: StagedFolder | None = None

    def read(self) -> dict | None:
        latest_path = self._folder / f"note={self._number}/run.json"
        return json.loads(latest_path.read_text()) if self._number else None

    def write(self, run: dict, *expected_offsets: Positions) -> None:
        staged = StagedFolder(self._folder)
        metadata = run | {
            "store_may_hold": list(map(_positions_to_rows, expected_offsets))
        }
        (staged.path / "run.json").create_text(json.dumps(metadata))
        self._number += 1
        staged.publish(self._folder / f"note={self._number}")
        if self._own:
            self._own.discard()
        self._own = staged


def _resolve_run(topic: Topic, last_run: dict | None, committed: Positions) -> dict:
    """Return ``checkpoint`` and ``starts`` for the last run if resumable, otherwise for a new run.

    A broker delivers each partition in offset order, so broker topics always start a new run.
    """
    if not isinstance(topic, FolderTopic):
        return {"checkpoint": uuid.uuid4().hex, "starts": _positions_to_rows(committed)}
    if last_run and _positions_to_rows(committed) in last_run["store_may_hold"]:
        start_offsets = dict.fromkeys(
            committed, _MIN_OFFSET_SENTINEL
        ) | _rows_to_positions(last_run["starts"])
        return {
            "checkpoint": last_run["checkpoint"],
            "starts": _positions_to_rows(start_offsets),
        }
    start_offsets = committed or dict.fromkeys(topic.partitions(), _MIN_OFFSET_SENTINEL)
    return {"checkpoint": uuid.uuid4().hex, "starts": _positions_to_rows(start_offsets)}


def start_tap(
    topic: Topic,
    settings: StreamSettings,
    offsets: GroupOffsets,
    output: BatchSink | None = None,
) -> StreamingQuery:
    """Emit payloads starting at the group's committed offsets; by default executors print them.

    A group with no committed offsets reads the whole topic; otherwise it reads only the partitions
    it has offsets for. Delivery is at-least-once: offsets are committed after the output is
    written, so a crash between the two emits that batch again.

    Files can arrive out of order, so the highest offset alone does not identify the unread data. A
    restart therefore reuses the last run's checkpoint and starting offsets as long as the offset
    store matches what that run committed. To rewind the tap, edit the store, which starts a new run.
    """
    output = output or Console(rows_in_one_place=0)
    group_dir = f"{settings.checkpoint}/group-{offsets.group.encode().hex()}"
    metadata_store = _RunMetadataStore(SharedPath(topic.spark, f"{group_dir}/notes"))
    committed = _rows_to_positions(offsets.load().collect())
    run = _resolve_run(topic, metadata_store.read(), committed)
    metadata_store.write(run, committed)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            end_offsets = (
                messages.groupBy(*PARTITION_KEYS).agg(F.max("msg_offset") + 1).collect()
            )
            output.append(messages)
        new_offsets = {
            key: max(end, committed.get(key, end))
            for key, end in _rows_to_positions(end_offsets).items()
        }
        metadata_store.write(run, committed, committed | new_offsets)
        offsets.save(new_offsets)
        committed.update(new_offsets)
        metadata_store.write(run, committed)

    start_offsets = (
        _positions_to_df(topic.spark, _rows_to_positions(run["starts"]))
        if committed
        else None
    )
    stream = topic.stream(settings.batch_cap, start_offsets).select(
        *POSITION_KEYS, "payload"
    )
    run_settings = dataclasses.replace(
        settings, checkpoint=f"{group_dir}/{run['checkpoint']}"
    )
    return start_stream(stream, write_batch, run_settings)


def topic_tap(spark: SparkSession, data_dir: str, group: str = "tap") -> DataFrame:
    """Tap the recharge topic and return start and end offsets and message count per partition."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        store = KeyedFolder(spark, replay.path("offsets"), OFFSET_KEYS)
        store.upsert(get_latest_commits(read_table(spark, data_dir, "saved_offsets")))
        offsets = GroupOffsets(spark, store, group)
        start_offsets = materialize(
            offsets.load().withColumnRenamed("until_offset", "from_offset")
        )
        output = BatchFolder(spark, replay.path("payloads"))
        replay.run(start_tap, offsets, output)
        message_counts = output.read().groupBy(*PARTITION_KEYS).count()
    return (
        offsets.load()
        .join(start_offsets, PARTITION_KEYS, "left")
        .join(message_counts, PARTITION_KEYS, "left")
        .select(
            *PARTITION_KEYS,
            "from_offset",
            zeroifnull("count").alias("messages"),
            "until_offset",
        )
    )
