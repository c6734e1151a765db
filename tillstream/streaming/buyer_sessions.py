"""Sessionize sales by IP address, extending or merging sessions as late sales arrive.

Without a watermark, Spark's ``session_window`` must re-emit every session after every batch.
This job instead keeps each IP's sessions in one state store entry. A batch loads state only for
the IPs it contains, regardless of how late its sales are, and writes only the changed sessions.

Passing a state entry to Python costs far more than merging its sessions. If the input size is
known, IPs can be hashed into groups that share an entry to amortize that overhead.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnull,
    pmod,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstream.feeds.sales import timestamped_sales
from tillstream.filesystem import SharedPath
from tillstream.functions.amounts import to_int64
from tillstream.functions.times import (
    timestamp_literal,
    ordinal_seconds,
    interval_seconds,
    time_bucket_index,
)
from tillstream.session import expose_package_to_workers
from tillstream.sinks.folders import KeyedFolder
from tillstream.sources.tables import table_path
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream

_SPAN_SCHEMA = "start bigint, end bigint, sales bigint, amount decimal(38,0)"
# Bytes of stored messages per group. Small enough that copying its state costs less than a UDF call.
_BYTES_PER_ADDRESS_GROUP = 16 * 2**10
# Each row may carry a state entry, so use a tenth of Spark's default Arrow batch size.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
_CHUNKS_PER_STEP = 10


class Span(NamedTuple):
    """Aggregated sales for one IP, with the first and last sale times in seconds."""

    start: int
    end: int
    sales: int
    amount: int


def merge_spans(spans: Iterable[Span], pause_seconds: int) -> list[Span]:
    """Merge spans that overlap or are at most ``pause_seconds`` apart."""
    sessions: list[Span] = []
    for span in sorted(spans):
        if sessions and span.start <= sessions[-1].end + pause_seconds:
            start, end, sales, amount = sessions.pop()
            span = Span(
                start, max(end, span.end), sales + span.sales, amount + span.amount
            )
        sessions.append(span)
    return sessions


def _group_chunks(chunks: Iterator) -> Iterator[list]:
    while chunk_group := list(islice(chunks, _CHUNKS_PER_STEP)):
        yield chunk_group


def _preaggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate by IP and time bucket before the shuffle to reduce skew from gateway IPs."""
    aggregations = [
        ("second", "min"),
        ("second", "max"),
        ("second", "count"),
        ("amount", "sum"),
    ]
    for sales in map(pa.Table.from_batches, _group_chunks(batches)):
        spans = sales.group_by(["ip", "slot"], use_threads=False).aggregate(
            aggregations
        )
        yield from spans.drop_columns("slot").rename_columns(
            ["ip", *Span._fields]
        ).to_batches()


def _diff_sessions(previous: list[Span], current: list[Span]) -> list[dict]:
    """Return new or changed sessions, plus a start-only tombstone for each one merged away."""
    deleted_starts = {span.start for span in previous} - {
        span.start for span in current
    }
    upserts = [span._asdict() for span in set(current).difference(previous)]
    return upserts + [{"start": start} for start in deleted_starts]


def _update_session_state(
    pause_seconds: int,
    is_group: bool,
    key: tuple,
    new: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge new spans into the session state of an IP or IP group and yield the changes.

    Input and output use a single JSON column because pandas adds overhead per column and call.
    Group state holds one JSON string per IP, so sessions of IPs with no new sales are not parsed.
    """
    state_by_ip = {}
    if state.exists:
        state_by_ip = (
            dict(json.loads(state.get[0])) if is_group else {key[0]: state.get[0]}
        )
    previous, current = {}, {}
    for chunk_group in _group_chunks(pdf["span"] for pdf in new):
        new_spans_by_ip = defaultdict(list)
        for ip, *values in map(json.loads, chain(*chunk_group)):
            new_spans_by_ip[ip].append(Span(*map(int, values)))
        for ip, spans in new_spans_by_ip.items():
            if ip not in previous:
                previous[ip] = current[ip] = [
                    Span(*stored) for stored in json.loads(state_by_ip.get(ip, "[]"))
                ]
            current[ip] = merge_spans([*current[ip], *spans], pause_seconds)
    state_by_ip |= {ip: json.dumps(spans) for ip, spans in current.items()}
    state.update(
        (json.dumps([*state_by_ip.items()]) if is_group else state_by_ip[key[0]],)
    )
    updates = (
        {"ip": ip, "changes": _diff_sessions(previous[ip], current[ip])}
        for ip in current
    )
    yield pd.DataFrame({"update": [*map(json.dumps, updates)]})


class SessionTable:
    """Current sessions per IP, split by inactivity gaps longer than ``pause_seconds``."""

    def __init__(self, spark: SparkSession, path: str, pause_seconds: int = 1800):
        self._table = KeyedFolder(spark, path, ["session_start", "ip"])
        self.pause_seconds = pause_seconds

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().withColumn("amount", to_int64(col("amount")))


def sessionize_sales(
    sales: DataFrame, pause_seconds: int, address_groups: int | None = None
) -> DataFrame:
    """Convert a sales stream into new, changed and ``deleted`` sessions. Requires update mode.

    ``address_groups`` must not change for the lifetime of the stream's checkpoint.
    """
    expose_package_to_workers(sales.sparkSession)
    state_key = pmod(xxhash64("ip"), address_groups) if address_groups else col("ip")
    span = array("ip", *(col(name).cast("string") for name in Span._fields))
    sold_at = col("sold_at")
    bucketed_sales = sales.select(
        "ip",
        time_bucket_index(sold_at, pause_seconds).alias("slot"),
        ordinal_seconds(sold_at).alias("second"),
        col("amount").cast("decimal(38,0)"),
    )
    updates = (
        bucketed_sales.mapInArrow(_preaggregate_spans, f"ip string, {_SPAN_SCHEMA}")
        .select(state_key.cast("string").alias("owner"), to_json(span).alias("span"))
        .groupBy("owner")
        .applyInPandasWithState(
            partial(_update_session_state, pause_seconds, bool(address_groups)),
            outputStructType="update string",
            stateStructType="sessions string",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(
            from_json(
                "update", f"ip string, changes array<struct<{_SPAN_SCHEMA}>>"
            ).alias("update")
        )
    )
    start, end = (
        timestamp_literal("0001-01-01") + interval_seconds(1) * col(name)
        for name in ("start", "end")
    )
    return updates.select("update.ip", inline("update.changes")).select(
        "ip",
        start.alias("session_start"),
        end.alias("session_end"),
        "sales",
        "amount",
        isnull("end").alias("deleted"),
    )


def _resolve_address_groups(
    spark: SparkSession, settings: StreamSettings, requested: int | None
) -> int | None:
    """Return the group count fixed by the first run; changing it would orphan existing state."""
    if requested is not None and requested < 1:
        raise ValueError(f"address_groups must be at least 1, not {requested}")
    group_count_path = SharedPath(spark, settings.state_path("address_groups"))
    has_checkpoint = (SharedPath(spark, settings.checkpoint) / "stream").exists()
    if requested and not has_checkpoint and not group_count_path.exists():
        group_count_path.create_text(str(requested))
    return int(group_count_path.read_text()) if group_count_path.exists() else None


def start_buyer_sessions(
    topic: Topic,
    settings: StreamSettings,
    sessions: SessionTable,
    address_groups: int | None = None,
) -> StreamingQuery:
    """Merge each batch of sales into ``sessions``. Sales may arrive out of order.

    Setting ``address_groups`` makes large batches much cheaper; use about one group per hundred IPs
    expected over the job's lifetime. A batch rewrites every group it touches, so too few groups
    increase the cost. The first run fixes the count; by default each IP has its own state entry.
    """
    num_groups = _resolve_address_groups(topic.spark, settings, address_groups)
    sales = timestamped_sales(topic.stream(settings.batch_cap))
    changes = sessionize_sales(sales, sessions.pause_seconds, num_groups)
    return start_stream(
        changes, sessions.apply, settings, "update", _SMALL_ARROW_BATCH_CONF
    )


def stream_buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer sessions per IP; a gap of more than 30 minutes starts a new session."""
    with Replay(spark, data_dir, "order_messages") as replay:
        sessions = SessionTable(spark, replay.path("sessions"))
        input_bytes = SharedPath(spark, table_path(data_dir, "order_messages")).size()
        replay.run(
            start_buyer_sessions, sessions, 1 + input_bytes // _BYTES_PER_ADDRESS_GROUP
        )
    return sessions.read()
