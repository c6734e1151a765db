"""Micro-batch tests for the streaming jobs: late data, restarts, replays and side outputs."""

import dataclasses
import functools
import itertools
import os
import random
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from tests.compare import assert_matches_definition
from tests.rows import (
    after_noon,
    make_arrow_table,
    lines,
    message,
    range_line,
    recharge,
    sale,
    submission,
    topup,
    values,
    write_tables,
)
from tillstream.feeds.ip_ranges import IpRanges
from tillstream.feeds.provinces import Provinces
from tillstream.operators.running import with_running
from tillstream.sinks.folders import BatchFolder, KeyedFolder, SnapshotFolder
from tillstream.sinks.protocols import COUNTER_KEYS
from tillstream.sinks.targets import open_batch_sink, open_keyed_sink
from tillstream.sources.tables import MESSAGE_SCHEMA, table_path
from tillstream.sources.topics import FolderTopic, open_topic
from tillstream.streaming.archive import Archive, start_archive
from tillstream.streaming.buyer_sessions import (
    SessionTable,
    start_buyer_sessions,
    stream_buyer_sessions,
)
from tillstream.streaming.hourly_close import (
    aggregate_hourly_report,
    start_hourly_close,
)
from tillstream.streaming.limit_alerts import start_limit_alerts
from tillstream.streaming.pacing import (
    CappedLog,
    start_capped_log,
    stream_partition_cap,
)
from tillstream.streaming.recharge_dedup import start_recharge_dedup
from tillstream.streaming.recharge_live import start_failure_counters, start_leaderboard
from tillstream.streaming.recharge_monitor import (
    OFFSET_BATCH_KEYS,
    append_offset_batch_reports,
    start_offset_batch_reports,
    start_recharge_monitor,
    start_recharge_reports,
)
from tillstream.streaming.recovery import (
    CrashAfterWrite,
    aggregate_ledger,
    start_sales_ledger,
)
from tillstream.streaming.replay import MIN_BATCHES, Replay
from tillstream.streaming.request_matching import held_events, start_request_matching
from tillstream.streaming.runner import StreamSettings, start_stream
from tillstream.streaming.sales_monitor import start_sales_monitor
from tillstream.streaming.tap import GroupOffsets, start_tap
from tillstream.streaming.topup_monitor import start_topup_monitor


class StreamHarness:
    """Test harness with a manually populated folder topic, a checkpoint and output folders."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        (folder / "topic").mkdir()
        self.topic = FolderTopic(spark, str(folder / "topic"))
        self.settings = StreamSettings(
            str(folder / "checkpoint"), drain=True, state_partitions=2
        )
        self._offsets = itertools.count()
        self._files = itertools.count()

    def table(self, name: str) -> BatchFolder:
        return BatchFolder(self.spark, str(self.folder / name))

    def counters(self) -> KeyedFolder:
        return KeyedFolder(self.spark, str(self.folder / "counters"), COUNTER_KEYS)

    def written(self, name: str, batch_id: int, *columns: str) -> list[tuple]:
        df = self.spark.read.parquet(f"{self.folder}/{name}/batch_id={batch_id}")
        return values(df, *columns)

    def send(self, *items: str | tuple | None) -> None:
        """Write one file of messages to the topic, assigning the next offsets to bare payloads."""
        rows = [
            i if isinstance(i, tuple) else message(i, next(self._offsets))
            for i in items
        ]
        file = self.folder / "topic" / f"{next(self._files)}.parquet"
        pq.write_table(make_arrow_table(rows, MESSAGE_SCHEMA), file)
        os.utime(file, (0, file.stat().st_mtime + int(file.stem)))

    def drain(self, start_job: Callable, *args) -> None:
        start_job(self.topic, self.settings, *args).awaitTermination()

    def run_batches(self, batches: list[list], start_job: Callable, *args) -> None:
        """Process the batches in order in a single run of the job."""
        for batch in batches:
            self.send(*batch)
        self.settings = dataclasses.replace(self.settings, batch_cap=1)
        self.drain(start_job, *args)

    def crash(self, start_job: Callable, *args) -> None:
        """Run the job, injecting a failure after a batch is written but before it is committed."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def foreach_batch_with_crash(writer, write_batch):
            def write_and_crash(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise InterruptedError("planned crash")

            return original_foreach_batch(writer, write_and_crash)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
            with pytest.raises(StreamingQueryException, match="planned crash"):
                self.drain(start_job, *args)

    def run_roughly(self, batches: list[list], start_job: Callable, *args) -> None:
        """Process the batches in order, forcing a crash, restart and replay for each one."""
        for batch in batches:
            self.send(*batch)
            self.crash(start_job, *args)
            self.drain(start_job, *args)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def provinces(spark):
    return Provinces(lines(spark, "100 甲", "200 乙"))


@pytest.fixture(params=["folder", "database"])
def target(request, tmp_path, database):
    return (
        str(tmp_path / "output") if request.param == "folder" else f"{database}#results"
    )


def test_recharge_monitor_appends_each_batch_exactly_once(spark, rig, target):
    report = open_batch_sink(spark, target)
    rejects = rig.table("rejects")
    recharge_9am = recharge("2024030109")
    recharge_10am = recharge("2024030110")
    batches = [[recharge_9am, recharge_9am], [recharge_10am, "{"], [recharge_9am]]
    rig.run_roughly(batches, start_recharge_monitor, report, rejects)
    rig.drain(start_recharge_monitor, report, rejects)
    assert values(report.read(), "batch_id", "hour", "orders", "amount") == [
        (0, "2024030109", 2, 60),
        (1, "2024030110", 1, 30),
        (2, "2024030109", 1, 30),
    ]
    rejected_rows = values(rejects.read(), "msg_offset", "reject_reason", "payload")
    assert rejected_rows == [(3, "bad_json", "{")]


def test_restart_replays_only_uncommitted_batch_and_discovers_new_partitions(rig):
    rig.send(sale(1))
    rig.drain(start_sales_ledger, rig.table("ledger"))
    rig.send(sale(2), "junk")
    crashing_sink = CrashAfterWrite(rig.table("ledger"), batch_id=1)
    crashing_sink.await_crash(
        start_sales_ledger(rig.topic, rig.settings, crashing_sink)
    )
    rig.send(message("junk", 7, partition=1))
    for expected_batch_ids in ([1, 2], []):
        query = start_sales_ledger(rig.topic, rig.settings, rig.table("ledger"))
        query.awaitTermination()
        assert [
            p.batchId for p in query.recentProgress if p.numInputRows
        ] == expected_batch_ids
    totals = values(aggregate_ledger(rig.table("ledger").read()))
    assert totals == [("test-log", 0, 3, 2, 3, 3), ("test-log", 1, 1, 0, 0, 8)]


def test_live_monitor_respects_batch_cap_and_processes_new_messages(rig):
    settings = dataclasses.replace(
        rig.settings, drain=False, trigger_interval="1 second", batch_cap=1
    )
    rig.send(recharge())
    rig.send(recharge())
    query = start_recharge_monitor(
        rig.topic, settings, rig.table("report"), rig.table("rejects")
    )
    try:
        query.processAllAvailable()
        rig.send(recharge())
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(rig.table("report").read(), "batch_id", "orders") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_sink_rejects_stream_with_different_checkpoint(spark, rig, target, tmp_path):
    rig.send(recharge())
    rig.drain(
        start_recharge_monitor, open_batch_sink(spark, target), rig.table("rejects")
    )
    rig.send(recharge())
    rig.settings = dataclasses.replace(
        rig.settings, checkpoint=str(tmp_path / "another")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        rig.drain(
            start_recharge_monitor, open_batch_sink(spark, target), rig.table("others")
        )
    assert values(open_batch_sink(spark, target).read(), "batch_id", "orders") == [
        (0, 1)
    ]


def test_folder_topic_limits_batch_size_in_bytes(spark, rig):
    for _ in range(4):
        rig.send(sale())
    file_size = (rig.folder / "topic" / "0.parquet").stat().st_size
    rig.topic = open_topic(spark, f"{rig.topic.path}?batchBytes={file_size * 5 // 2}")
    rig.drain(start_sales_ledger, rig.table("ledger"))
    assert values(rig.table("ledger").read(), "batch_id", "messages") == [
        (0, 2),
        (1, 2),
    ]


def test_monitors_read_each_message_once_and_keep_all_rejects(spark, rig, provinces):
    malformed = message("{", 9)
    rig.send(recharge(), topup(), sale(), malformed, malformed)
    monitors = {
        start_recharge_monitor: [rig.table("report")],
        start_topup_monitor: [
            KeyedFolder(spark, str(rig.folder / "topups"), COUNTER_KEYS)
        ],
        start_sales_monitor: [IpRanges(lines(spark)), rig.counters()],
    }
    for start_job, job_args in monitors.items():
        settings = dataclasses.replace(
            rig.settings, checkpoint=f"{rig.folder}/{start_job.__name__}"
        )
        rejects = rig.table(f"rejects_{start_job.__name__}")
        query = start_job(rig.topic, settings, *job_args, rejects)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 5
        assert rejects.read().filter("msg_offset = 9").count() == 2


def test_offset_batch_spanning_triggers_produces_one_complete_row(
    spark, rig, provinces
):
    report = open_keyed_sink(spark, str(rig.folder / "report"), OFFSET_BATCH_KEYS)
    batches = [[recharge(), recharge(fee="0")], [recharge(), recharge()]]
    rig.run_roughly(batches, start_offset_batch_reports, provinces, report, 3)
    assert values(report.read()) == [(0, "甲", 3, 2, 66.7), (1, "甲", 1, 1, 100.0)]


def test_backlog_replay_appends_complete_offset_batches(spark, medium_dir, tmp_path):
    with Replay(spark, medium_dir, "recharge_messages") as replay:
        provinces = Provinces.from_table(spark, medium_dir)
        append_offset_batch_reports(
            replay, provinces, BatchFolder(spark, str(tmp_path))
        )
    stored_df = spark.read.parquet(str(tmp_path))
    assert stored_df.select("batch_id").distinct().count() == MIN_BATCHES
    renamed_df = stored_df.drop("batch_id").withColumnRenamed(
        "offset_batch", "batch_id"
    )
    assert_matches_definition(renamed_df, "stream_batch_reports", medium_dir)


def test_recharge_counters_are_cumulative_and_rates_are_per_batch(rig, provinces):
    sinks = rig.table("rejects"), {"provinces": rig.table("rates")}, rig.counters()
    batches = [[recharge(), recharge(fee="0")], [recharge("2024030212", fee="1.25")]]
    rig.run_roughly(batches, start_recharge_reports, provinces, *sinks)
    assert values(rig.counters().read(), "field", "value") == [
        ("20240301", 2),
        ("20240302", 1),
        ("amount", 31.25),
        ("orders", 3),
        ("successes", 2),
    ]
    assert values(rig.table("rates").read(), "batch_id", "success_rate") == [
        (0, 50.0),
        (1, 100.0),
    ]


def test_sales_monitor_upserts_only_changed_counters(spark, rig):
    ip_ranges = IpRanges(lines(spark, range_line(10, 20, "甲")))
    batches = [[sale(10), sale(5, category="tea"), "short"], [sale(-3, ip="nowhere")]]
    rig.run_roughly(
        batches, start_sales_monitor, ip_ranges, rig.counters(), rig.table("rejects")
    )
    expected = [("books", 7), ("tea", 5), ("total", 12), ("查找失败", -3), ("甲", 15)]
    assert values(rig.counters().read(), "field", "amount") == expected
    assert rig.written("counters", 1, "field") == [
        ("books",),
        ("total",),
        ("查找失败",),
    ]
    assert values(rig.table("rejects").read(), "payload") == [("short",)]


def test_topups_sum_exact_amounts_daily_and_whole_units_monthly(spark, rig, target):
    counters = open_keyed_sink(spark, target)
    batches = [[topup("10.90"), topup("ten")], [topup("20.90")]]
    rig.run_roughly(batches, start_topup_monitor, counters, rig.table("rejects"))
    expected = [("2024-03", "110", 30), ("daily", "2024-03-01", Decimal("31.80"))]
    assert values(counters.read()) == expected
    assert values(rig.table("rejects").read(), "reject_reason") == [("bad_money",)]


def test_late_failures_are_counted_in_their_event_hour(rig, provinces):
    batches = [
        [recharge("2020010100", fee="0")],
        [recharge()],
        [recharge("2020010100", fee="0")],
    ]
    rig.run_roughly(batches, start_failure_counters, provinces, rig.counters())
    assert values(rig.counters().read()) == [
        ("2020010100", "甲", 2),
        ("2024030112", "甲", 0),
    ]
    assert rig.written("counters", 2, "counter") == [("2020010100",)]


def test_leaderboard_keeps_counts_for_provinces_outside_top_n(
    spark, rig, provinces, tmp_path
):
    leaderboard = SnapshotFolder(spark, str(tmp_path / "board"))
    batches = [
        [recharge(), recharge(), recharge(code="200")],
        [recharge(code="200", fee="0")] * 2,
    ]
    rig.run_roughly(batches, start_leaderboard, provinces, leaderboard, 1)
    assert values(leaderboard.read(before=1)) == [(1, "甲", 2, 2, 100.0)]
    assert values(leaderboard.read()) == [(1, "乙", 3, 1, 33.3)]


def test_deduplication_state_survives_restarts(rig):
    batches = [
        [recharge(), recharge()],
        [recharge(), recharge(note="other")],
        [recharge()],
    ]
    rig.run_roughly(batches, start_recharge_dedup, rig.table("clean"))
    assert values(rig.table("clean").read(), "batch_id") == [(0,), (1,)]


def test_archive_deduplicates_by_message_position(spark, rig, tmp_path):
    def start_job(topic, settings):
        return start_archive(
            {"order": topic}, settings, Archive(spark, str(tmp_path / "archive"))
        )

    first = message("a", 0)
    resent = message("a", 1, after_noon(days=9))
    empty = message(None, 2)
    rig.run_roughly([[first, first], [resent], [first, resent, empty]], start_job)
    archived_df = (
        Archive(spark, str(tmp_path / "archive")).read().drop("feed", "arrival_day")
    )
    assert values(archived_df) == [first, resent, empty]
    assert len(list(tmp_path.glob("archive/*/feed=order/arrival_day=2024-03-10"))) == 1


def test_tap_resumes_from_saved_offsets_without_affecting_other_groups(
    spark, rig, target
):
    tap_offsets, other_offsets = (
        GroupOffsets.open(spark, target, group) for group in ("tap", "an/other")
    )
    rig.send("a", None)
    rig.drain(start_tap, other_offsets, rig.table("other"))
    rig.drain(start_tap, tap_offsets, rig.table("tapped"))
    rig.send("b", message("never saved", 0, partition=1))
    for _ in range(2):
        rig.drain(start_tap, tap_offsets, rig.table("tapped"))
    assert values(rig.table("tapped").read(), "payload") == [(None,), ("a",), ("b",)]
    assert values(tap_offsets.load()) == [("test-log", 0, 3)]
    assert values(other_offsets.load()) == [("test-log", 0, 2)]


@pytest.mark.parametrize("starts", [{}, {("test-log", 0): 1, ("test-log", 1): 0}])
def test_tap_restarts_without_data_loss_on_out_of_order_files(spark, rig, starts):
    class FailAfterFirstBatchSink:
        is_spent = False

        def append(self, df):
            if self.is_spent:
                raise InterruptedError("planned stop")
            emitted.extend(values(df, "partition_id", "msg_offset"))
            self.is_spent = True

    emitted = []
    positions_by_file = [[(0, 8), (0, 0)], [(0, 1), (1, 5)], [(0, 4), (1, 2)]]
    for positions in positions_by_file:
        rig.send(
            *(
                message("x", offset, partition=partition)
                for partition, offset in positions
            )
        )
    rig.settings = dataclasses.replace(rig.settings, batch_cap=1)
    offsets = GroupOffsets.open(spark, str(rig.folder / "offsets"), "tap")
    offsets.save(starts)
    for _ in positions_by_file[1:]:
        with pytest.raises(StreamingQueryException, match="planned stop"):
            rig.drain(start_tap, offsets, FailAfterFirstBatchSink())
    rig.drain(start_tap, offsets, FailAfterFirstBatchSink())
    assert sorted(emitted) == sorted(sum(positions_by_file, []))[bool(starts) :]
    assert values(offsets.load()) == [("test-log", 0, 9), ("test-log", 1, 6)]


def test_resetting_saved_offsets_rewinds_tap(spark, rig):
    offsets = GroupOffsets.open(spark, str(rig.folder / "offsets"), "tap")
    rig.send("a", "b")
    for _ in range(2):
        offsets.save({("test-log", 0): 1})
        rig.drain(start_tap, offsets, rig.table("tapped"))
    assert values(rig.table("tapped").read(), "payload") == [("b",), ("b",)]


def test_rate_limited_log_enforces_cap_and_recovers_from_failure(
    spark, rig, monkeypatch
):
    def start_job(topic, settings, paced):
        return start_capped_log({"order": topic}, settings, log, rate=20, paced=paced)

    def inject_failure(*_):
        raise InterruptedError("planned stop")

    log = CappedLog(spark, str(rig.folder / "log"))
    rig.settings = dataclasses.replace(
        rig.settings, trigger_interval="100 milliseconds"
    )
    rig.send(
        *(message("茶", offset) for offset in (0, 0, 7, 8)),
        message(None, 3, partition=1),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(log.ledger, "upsert", inject_failure)
        rig.drain(start_job, True)
    rig.drain(start_job, True)
    rig.send(*(message("茶", offset) for offset in (8, 9, 20)))
    rig.drain(start_job, False)
    emitted_df = log.messages.read()
    assert values(
        emitted_df, "batch_id", "partition_id", "msg_offset", "capped_batch"
    ) == [
        (0, 0, 0, 0),
        (0, 0, 7, 0),
        (0, 1, 3, 0),
        (1, 0, 8, 1),
        (2, 0, 9, 1),
        (2, 0, 20, 2),
    ]
    assert values(log.ledger.read().drop("feed", "topic")) == [
        (0, 0, 0, 8, 2, 6),
        (0, 1, 8, 10, 2, 6),
        (0, 2, 20, 21, 1, 3),
        (1, 0, 3, 4, 1, 0),
    ]


def test_rate_limited_log_materializes_cache_before_reuse(spark, rig, monkeypatch):
    def record_cache_state(df, *args, **kwargs):
        cache = df._jdf.queryExecution().withCachedData().cacheBuilder()
        cache_loaded.append(cache.isCachedColumnBuffersLoaded())
        return with_running(df, *args, **kwargs)

    def start_job(topic, settings):
        return start_capped_log(
            {"order": topic}, settings, CappedLog(spark, f"{rig.folder}/log")
        )

    cache_loaded = []
    monkeypatch.setattr("tillstream.streaming.pacing.with_running", record_cache_state)
    rig.run_batches([["a"] * 20, ["b"] * 20], start_job)
    assert cache_loaded == [True, True]


def test_rate_limited_log_drops_only_exact_duplicates_and_keeps_null_keys(spark, rig):
    def start_job(topic, settings):
        return start_capped_log({"order": topic}, settings, log, rate=1)

    log = CappedLog(spark, str(rig.folder / "log"))
    # Synthetic edge cases: two payloads at the same offset, and a message with a null partition.
    conflicting = [message("a", 0), message("bb", 0)]
    edge_cases = [
        message("", 1),
        message(None, 2**20),
        message("c", 5, partition=None, topic=None),
    ]
    rig.run_batches([[], (conflicting + edge_cases) * 2, conflicting], start_job)
    assert log.messages.read().count() == 5
    assert values(log.ledger.read().drop("feed")) == [
        (None, None, 0, 5, 6, 1, 1),
        ("test-log", 0, 0, 0, 2, 3, 3),
        ("test-log", 0, 1, 2**20, 2**20 + 1, 1, 0),
    ]


def test_hourly_window_closes_per_partition_after_ten_minute_grace_period(rig):
    batches = [
        [
            sale(1, after_noon(minutes=69, seconds=59)),
            sale(2),
            sale(4, after_noon(minutes=70)),
        ],
        [sale(8), message(sale(16), 0, partition=1)],
    ]
    rig.run_roughly(batches, start_hourly_close, rig.table("hours"), rig.table("late"))
    expected = [("2024030112", 2, 18, 1, 8), ("2024030113", 2, 5, 0, 0)]
    assert values(aggregate_hourly_report(rig.table("hours").read())) == expected
    assert values(rig.table("late").read(), "msg_offset", "product", "amount") == [
        (3, "atlas", 8)
    ]


def test_pending_submissions_survive_restarts_and_alert_on_timeout(spark, rig):
    answered_id = "2024030112a"
    unanswered_id = "2024030112b"
    batches = [
        [message(submission(answered_id), 0), message(submission(unanswered_id), 1)],
        [
            message(submission(answered_id), 0),
            message(submission("c"), 2, after_noon(minutes=30)),
        ],
        [message(recharge(answered_id), 3, after_noon(minutes=30))],
        [message(recharge(unanswered_id), 4, after_noon(minutes=30, microseconds=1))],
    ]
    start_job = functools.partial(start_request_matching, disorder_seconds=0)
    rig.run_roughly(batches, start_job, rig.table("matches"), rig.table("alerts"))
    matches = values(
        rig.table("matches").read(), "request_id", "answers", "first_answer_at"
    )
    assert matches == [
        (answered_id, 1, after_noon(minutes=30)),
        (unanswered_id, 0, None),
    ]
    assert values(rig.table("alerts").read(), "request_id") == [(unanswered_id,)]
    assert values(held_events(spark, rig.settings).read(), "msg_offset") == [
        (2,),
        (3,),
        (4,),
    ]


def test_no_false_alerts_on_partition_lag_out_of_order_events_or_redelivery(rig):
    def make_heartbeats(minutes: float, *partitions: int) -> list[tuple]:
        offset = int(minutes * 10)
        arrived_at = after_noon(minutes=minutes)
        return [
            message(recharge(), offset, arrived_at, partition)
            for partition in partitions
        ]

    submissions = [
        message(submission("2024030112a"), 1),
        message(submission("2024030112b"), 2),
    ]
    batches = [
        [*submissions, *make_heartbeats(0, 1), *make_heartbeats(45, 0)],
        [
            message(recharge("2024030112a"), 1, after_noon(minutes=10), 1),
            *make_heartbeats(30.5, 1),
        ],
        [
            message(recharge("2024030112b"), 306, after_noon(minutes=30), 1),
            *make_heartbeats(200, 0, 1),
        ],
        [*submissions, *make_heartbeats(300, 0, 1)],
    ]
    rig.run_batches(
        batches, start_request_matching, rig.table("matches"), rig.table("alerts")
    )
    assert values(rig.table("matches").read(), "msg_offset", "answers") == [
        (1, 1),
        (2, 1),
    ]
    assert values(rig.table("alerts").read()) == []


def test_alert_delay_from_idle_partition_is_bounded(rig):
    batches = [
        [message(submission("a"), 0), message(recharge(), 0, partition=1)],
        [message(recharge(), 1, after_noon(hours=6))],
        [message(recharge(), 2, after_noon(hours=7))],
    ]
    rig.run_batches(
        batches, start_request_matching, rig.table("matches"), rig.table("alerts")
    )
    assert values(rig.table("alerts").read(), "request_id", "batch_id") == [("a", 2)]


def test_matcher_computes_partition_watermarks_once_per_batch(spark, rig, monkeypatch):
    def capture_plans(action):
        def wrapper(instance, *args):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(instance, *args)

        return wrapper

    plans = []
    for cls, method_name in [
        (type(spark.range(1)), "collect"),
        (DataFrameWriter, "parquet"),
    ]:
        monkeypatch.setattr(cls, method_name, capture_plans(getattr(cls, method_name)))
    batches = [[submission("a")], [message(recharge(), 1, after_noon(hours=1))]]
    rig.run_batches(
        batches, start_request_matching, rig.table("matches"), rig.table("alerts")
    )
    assert sum("max(arrived_at" in plan for plan in plans) == len(batches)
    assert values(rig.table("alerts").read(), "request_id", "batch_id") == [("a", 1)]


def test_matcher_emits_edge_case_rows_once_after_failure_before_write(
    spark, rig, monkeypatch
):
    def inject_failure(*_):
        raise InterruptedError("planned stop")

    matches = rig.table("matches")
    alerts = rig.table("alerts")
    # Synthetic edge cases: empty request ID, null partition, null timestamp and null payload.
    submissions = [
        message(submission(""), 0),
        message(submission("b"), 1, partition=None),
    ]
    invalid = [message(submission("c"), 2, at=None), message(None, 3)]
    rig.run_batches(
        [[], (submissions + invalid) * 2, []], start_request_matching, matches, alerts
    )
    rig.send(message(recharge(), 4, after_noon(hours=7)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(matches, "append", inject_failure)
        rig.drain(start_request_matching, matches, alerts)
    rig.send(submissions[0])
    rig.drain(start_request_matching, matches, alerts)
    for table in (matches, alerts):
        assert values(table.read(), "request_id", "batch_id") == [("", 3), ("b", 3)]
    assert values(held_events(spark, rig.settings).read(), "msg_offset") == [(4,)]


def test_late_sale_merges_two_sessions_and_removes_originals(spark, rig, tmp_path):
    sessions = SessionTable(spark, str(tmp_path / "sessions"))
    sale_minutes = [[0, 60, 200], [30], [-30]]
    batches = [
        [sale(1, after_noon(minutes=minute)) for minute in batch]
        for batch in sale_minutes
    ]
    rig.run_roughly(batches, start_buyer_sessions, sessions)
    assert values(sessions.read(), "session_start", "session_end", "sales") == [
        (after_noon(minutes=-30), after_noon(minutes=60), 4),
        (after_noon(minutes=200), after_noon(minutes=200), 1),
    ]


@pytest.mark.parametrize("address_groups", [(1, 7, None), (None, 7, 1)])
def test_sessions_stay_per_ip_when_group_count_changes_between_runs(
    spark, rig, address_groups
):
    sessions = SessionTable(spark, str(rig.folder / "sessions"))
    # Synthetic edge cases: unusual IP values and malformed lines.
    addresses = ["", '"\\', "0.0.0.10", "null", "茶"]
    malformed = [None, "", "20240230120000 null books atlas 1", sale("many")]
    for minutes, num_groups in zip([[0, 0, 60], [30], [91]], address_groups):
        sales = [
            sale(n, after_noon(minutes=m), ip)
            for n, ip in enumerate(addresses)
            for m in minutes
        ]
        rig.send(*(message(payload, 0) for payload in sales + malformed))
        rig.drain(start_buyer_sessions, sessions, num_groups)
    assert values(sessions.read()) == [
        (ip, after_noon(minutes=start), after_noon(minutes=end), count, count * n)
        for n, ip in enumerate(addresses)
        for start, end, count in [(0, 60, 4), (91, 91, 1)]
    ]
    rig.run_roughly(
        [[sale(1, after_noon(minutes=92), "null")]], start_buyer_sessions, sessions
    )
    assert rig.written("sessions", 3, "ip", "sales") == [("null", 2)]


@pytest.mark.parametrize("count", [3000, 12_000])
def test_address_group_count_scales_with_replay_size(spark, tmp_path, count):
    unique_ip_sales = [
        sale(n, after_noon(minutes=n), f"10.0.{n // 256}.{n % 256}")
        for n in range(count)
    ]
    gateway_sales = [sale(1, after_noon(minutes=20 * n)) for n in range(count)]
    messages = [
        message(payload, offset)
        for offset, payload in enumerate(unique_ip_sales + gateway_sales)
    ]
    data_dir = write_tables(tmp_path, order_messages=messages)
    sessions_df = stream_buyer_sessions(spark, data_dir)
    assert_matches_definition(sessions_df, "stream_buyer_sessions", data_dir)
    scratch_dir = sessions_df.inputFiles()[0].rpartition("/sessions/")[0]
    state_df = spark.read.format("statestore").load(f"{scratch_dir}/checkpoint/stream")
    assert count / 500 < state_df.count() < count / 50


def test_limit_alert_fires_once_and_ignores_redeliveries(rig):
    amounts = ["300", "200", "0.01", "-400", "900"]
    topups = [
        message(topup(amount), n, after_noon(minutes=n))
        for n, amount in enumerate(amounts)
    ]
    batches = [topups[:2], topups[:2], topups[2:4], topups[4:]]
    rig.run_roughly(batches, start_limit_alerts, rig.table("alerts"))
    expected = ("110", "2024-03", after_noon(minutes=2), 3, Decimal("500.01"), 2)
    assert values(rig.table("alerts").read()) == [expected]


def test_topups_with_out_of_order_timestamps_or_offsets_are_counted(rig):
    topups = [
        message(topup("200"), offset, after_noon(seconds=-n))
        for n, offset in enumerate((5, 6, 1))
    ]
    rig.run_batches([[msg] for msg in topups], start_limit_alerts, rig.table("alerts"))
    assert values(rig.table("alerts").read()) == [
        ("110", "2024-03", after_noon(seconds=-2), 3, 600, 2)
    ]


def test_single_file_replay_uses_multiple_batches_and_removes_staged_data(
    spark, small_dir
):
    with Replay(spark, small_dir, "recharge_messages") as replay:
        report = BatchFolder(spark, replay.path("report"))
        replay.run(
            start_recharge_monitor, report, BatchFolder(spark, replay.path("rejects"))
        )
    assert report.next_batch_id() == MIN_BATCHES
    remaining = {path.name for path in Path(replay.path("")).iterdir()}
    assert remaining == {"checkpoint", "report", "rejects"}


@pytest.mark.parametrize("count", [600, 2400])
def test_ordered_replay_bounds_range_size_as_input_grows(
    spark, tmp_path, monkeypatch, count
):
    def record_ranges(batch_df, _):
        file_offsets_df = batch_df.selectExpr("input_file_name() AS file", "msg_offset")
        ranges = itertools.groupby(values(file_offsets_df), key=lambda row: row[0])
        batches.append([[offset for _, offset in rows] for _, rows in ranges])

    monkeypatch.setattr("tillstream.streaming.replay._BYTES_PER_RANGE", 100_000)
    messages = [message("x" * 1000, offset) for offset in reversed(range(count))]
    batches = []
    with Replay(
        spark, write_tables(tmp_path, order_messages=messages), "order_messages"
    ) as replay:
        ordered_df = replay.in_order(replay.rows, "msg_offset")
        start_stream(ordered_df, record_ranges, replay.settings).awaitTermination()
    ranges = list(itertools.chain(*batches))
    assert list(itertools.chain(*ranges)) == list(range(count))
    assert max(map(len, ranges)) <= 100
    assert max(map(len, batches)) <= spark.sparkContext.defaultParallelism


def test_capped_backlog_is_partitioned_by_total_feed_size(spark, tmp_path, monkeypatch):
    def record_messages_per_task(log, batch_df, *args):
        num_tasks = int(batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        messages_per_task.append(batch_df.count() / num_tasks)
        original_add(log, batch_df, *args)

    original_add = CappedLog.add
    messages_per_task = []
    rng = random.Random(1)
    monkeypatch.setattr(CappedLog, "add", record_messages_per_task)
    monkeypatch.setattr("tillstream.streaming.replay._BYTES_PER_RANGE", 100_000)
    # Use random 1,000-byte payloads to limit the effect of compression.
    messages = [message(rng.randbytes(500).hex(), offset) for offset in range(650)]
    data_dir = write_tables(tmp_path, order_messages=messages, topup_messages=messages)
    ledger_df = stream_partition_cap(spark, data_dir)
    assert_matches_definition(ledger_df, "stream_partition_cap", data_dir)
    assert max(messages_per_task) <= 100


def test_partitioned_table_is_replayed_in_place_with_partition_columns(
    spark, small_dir, tmp_path
):
    table_dir = table_path(str(tmp_path), "order_messages")
    source_df = spark.read.parquet(table_path(small_dir, "order_messages"))
    with_month_df = source_df.selectExpr("*", "month(arrived_at) AS month")
    with_month_df.write.partitionBy("month", "partition_id").parquet(table_dir)
    ledger = BatchFolder(spark, str(tmp_path / "ledger"))
    with Replay(spark, str(tmp_path), "order_messages") as replay:
        assert replay.backlog().path == table_dir
        replay.run(start_sales_ledger, ledger)
    assert ledger.next_batch_id() >= MIN_BATCHES
    partition_counts = values(
        aggregate_ledger(ledger.read()), "partition_id", "messages"
    )
    assert partition_counts == values(source_df.groupBy("partition_id").count())
