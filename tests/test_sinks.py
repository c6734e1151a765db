"""Tests for the sinks, including idempotent writes when a batch is replayed."""

import datetime
import json
import uuid
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, current_date, lit, raise_error, to_date, when

from tests.rows import make_df, values
from tillstream.cli.main import main
from tillstream.session import session_settings
from tillstream.sinks.console import Console
from tillstream.sinks.folders import BatchFolder, DayFolder, KeyedFolder, SnapshotFolder
from tillstream.sinks.redis import RedisCounters
from tillstream.sinks.targets import (
    open_batch_sink,
    open_keyed_sink,
    open_snapshot_sink,
)


@pytest.fixture
def counters(spark):
    return lambda *rows: make_df(
        spark, rows, "counter string, field string, value bigint"
    )


@pytest.fixture(params=["folder", "database"])
def target(request, tmp_path, database):
    return (
        str(tmp_path / "table") if request.param == "folder" else f"{database}#report"
    )


def with_failing_column(df):
    fail_if_negative = when(col("value") < 0, raise_error("planned")).otherwise(1)
    return df.withColumn("value", fail_if_negative)


def test_replayed_batch_is_appended_once(spark, target, counters):
    first_df = counters(("a", None, 1), ("a", None, 1))
    second_df = counters(("茶 ", "", 2))
    open_batch_sink(spark, target).append(first_df, 0)
    for _ in range(2):
        open_batch_sink(spark, target).append(second_df, 1)
    stored_df = open_batch_sink(spark, target).read()
    assert values(stored_df) == [
        ("a", None, 1, 0),
        ("a", None, 1, 0),
        ("茶 ", "", 2, 1),
    ]


def test_append_without_batch_id_is_not_idempotent(spark, target, counters):
    table = open_batch_sink(spark, target)
    assert not table.exists()
    for _ in range(2):
        table.append(counters(("a", "x" * 40_000, 1)))
    assert table.exists()
    assert values(table.read(), "field") == [("x" * 40_000,)] * 2


def test_upsert_matches_keys_exactly_and_preserves_other_rows(spark, target, counters):
    table = open_keyed_sink(spark, target)
    table.upsert(
        counters(("c", "a", 1), ("c", "A", 2), ("c", "a ", 3), ("c", None, 4)), 0
    )
    for _ in range(2):
        table.upsert(counters(("c", "a", None), ("c", None, 40), ("c", "new", 5)), 1)
    expected = [(None, 40), ("A", 2), ("a", None), ("a ", 3), ("new", 5)]
    assert values(table.read(), "field", "value") == expected


def test_failed_replace_preserves_previous_snapshot(spark, target, counters):
    table = open_snapshot_sink(spark, target)
    table.replace(counters(("c", "gone", 1)))
    table.replace(counters(("c", "kept", 2)))
    with pytest.raises(SparkRuntimeException, match="planned"):
        table.replace(
            with_failing_column(counters(("c", "a", 1), ("c", "b", -1)).repartition(2))
        )
    assert values(table.read()) == [("c", "kept", 2)]
    table.replace(counters())
    assert values(table.read()) == []


def test_batch_sink_rejects_stale_batch_id(spark, target, counters):
    table = open_batch_sink(spark, target)
    for batch_id in range(2):
        table.append(counters(("c", "a", 1)), batch_id)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(counters(), 0)
    assert table.read().count() == 2


def test_batch_folder_rejects_incompatible_parquet_layout(spark, tmp_path, counters):
    counters(("c", "a", 1)).write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="without batches"):
        BatchFolder(spark, str(tmp_path / "flat")).append(counters())


def test_batch_folder_is_readable_as_plain_parquet(spark, tmp_path, counters):
    BatchFolder(spark, str(tmp_path)).append(counters(("c", "a", 1)), 7)
    assert values(spark.read.parquet(str(tmp_path))) == [("c", "a", 1, 7)]


def test_keyed_folder_auto_compacts_and_retains_previous_version(
    spark, tmp_path, counters
):
    table = KeyedFolder(spark, str(tmp_path), ["field"], compact_every=2)
    for n in range(8):
        df = counters(("c", f"key{n % 3}", n))
        table.upsert(df.withColumn("deleted", lit(n == 7)), n)
    assert values(table.read(), "field", "value") == [("key0", 6), ("key2", 5)]
    assert values(table.read(before=7), "value") == [(4,), (5,), (6,)]
    assert not (tmp_path / "batch_id=0").exists()


def test_upserts_do_not_compact_by_default_and_continue_after_external_compaction(
    spark, tmp_path
):
    table = KeyedFolder(spark, str(tmp_path), ["id"])
    for batch_id, row_count in ((23, 5), (24, 2)):
        table.upsert(
            spark.range(row_count).withColumn("rows", lit(row_count)), batch_id
        )
    assert not (tmp_path / "_compacted").exists()
    main(["compact-keyed", "--table", str(tmp_path), "--keys", "id"])
    table.upsert(spark.range(1).withColumn("rows", lit(1)))
    assert values(table.read(), "rows") == [(1,), (2,), (5,), (5,), (5,)]
    assert table.superseded() == [str(tmp_path / f"batch_id={n}") for n in (23, 24)]


def test_plain_parquet_read_fails_instead_of_returning_stale_rows(
    spark, tmp_path, counters
):
    df = counters(("c", "a", 1)).withColumn("day", current_date())
    log = BatchFolder(spark, f"{tmp_path}/log")
    writers = {
        "snapshot": SnapshotFolder(spark, f"{tmp_path}/snapshot").replace,
        "days": DayFolder(spark, f"{tmp_path}/days", "day").replace_days,
        "keyed": KeyedFolder(spark, f"{tmp_path}/keyed", ["field"]).upsert,
        "log": lambda new: (
            log.compact(lambda old: old) if log.exists() else log.append(new)
        ),
    }
    for name, write in writers.items():
        write(df)
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == 1
        write(df)
        recursive_reader = spark.read.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        for reader in (spark.read, recursive_reader):
            with pytest.raises(Exception, match="layout=versioned"):
                reader.parquet(f"{tmp_path}/{name}").collect()


def test_cleanup_only_deletes_folders_from_same_writer(
    spark, tmp_path, counters, monkeypatch
):
    monkeypatch.setattr(SnapshotFolder, "KEPT_FOR_READERS", 1)
    (tmp_path / "notes.txt").write_text("someone else's")
    SnapshotFolder(spark, str(tmp_path)).replace(counters())
    second_writer = SnapshotFolder(spark, str(tmp_path))
    for _ in range(3):
        second_writer.replace(counters())
    remaining = {path.name for path in tmp_path.iterdir()}
    assert remaining == {"notes.txt", "batch_id=0", "batch_id=3", "layout=versioned"}
    assert second_writer.superseded() == [str(tmp_path / "batch_id=0")]


def test_day_folder_overwrites_only_input_partitions(spark, tmp_path):
    def make_daily_df(*rows):
        return make_df(spark, rows, "day string, n bigint").withColumn(
            "day", to_date("day")
        )

    table = DayFolder(spark, str(tmp_path), "day")
    table.replace_days(
        make_daily_df(
            ("2024-03-01", 1), ("2024-03-02", 2), ("2024-03-02", 3), (None, 4)
        )
    )
    table.replace_days(make_daily_df(("2024-03-02", 5)))
    assert values(table.read(), "n") == [(1,), (4,), (5,)]
    filter_df = make_daily_df((None, 0), ("2024-03-02", 0), ("2024-03-03", 0))
    assert values(table.read(days_of=filter_df)) == [
        (None, 4),
        (datetime.date(2024, 3, 2), 5),
    ]
    assert table.superseded() == [str(tmp_path / "batch_id=0" / "day=2024-03-02")]


def test_jdbc_options_come_from_session_config(spark, database, counters):
    jdbc_conf = {"spark.tillstream.jdbc.createTableColumnTypes": "field VARCHAR(2)"}
    with session_settings(spark, jdbc_conf):
        table = open_keyed_sink(spark, f"{database}#narrow")
    table.upsert(counters(("c", "ok", 1)))
    with pytest.raises(Exception, match="truncation"):
        table.upsert(counters(("c", "too long", 1)))
    assert values(table.read()) == [("c", "ok", 1)]


def test_redis_sink_sets_totals_in_pipelined_batches(tmp_path, counters):
    class RecordingClient:
        """Fake Redis client that writes each executed pipeline to a file for the test to read."""

        def pipeline(self, transaction):
            self.waiting = []
            return self

        def hset(self, *command):
            self.waiting.append(command)

        def execute(self):
            Path(tmp_path, uuid.uuid4().hex).write_text(json.dumps(self.waiting))
            self.waiting = []

        def close(self):
            assert not self.waiting

    rows = [("daily", f"day{n}", n) for n in range(1500)]
    RedisCounters(RecordingClient, prefix="shop:").upsert(counters(*rows).coalesce(1))
    pipelines = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert sorted(map(len, pipelines)) == [500, 1000]
    assert sorted(sum(pipelines, [])) == sorted(
        ["shop:daily", f, str(n)] for _, f, n in rows
    )


def test_console_prints_all_rows_without_truncation(counters, capsys):
    Console().append(counters(*[("c" * 50, None, n) for n in range(30)]), 4)
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines[:2] == ["--- batch 4 ---", "counter\tfield\tvalue"]
    assert output_lines[2:] == [f"{'c' * 50}\tNULL\t{n}" for n in range(30)]


def test_console_prints_large_table_from_executors(counters, capsys, task_output):
    expected = [f"{'c' * 50}\tNULL\t{n}\n" for n in range(30)]
    Console(rows_in_one_place=29).append(
        counters(*[("c" * 50, None, n) for n in range(30)])
    )
    assert capsys.readouterr().out == "counter\tfield\tvalue\n"
    assert sorted(task_output(*expected).splitlines(keepends=True)) == sorted(expected)


def test_invalid_sink_targets_are_rejected(spark):
    assert isinstance(
        open_keyed_sink(spark, "redis://cache.invalid/0#shop:"), RedisCounters
    )
    with pytest.raises(ValueError, match="only hold counters"):
        open_batch_sink(spark, "redis://cache.invalid/0")
    with pytest.raises(ValueError, match="#table"):
        open_batch_sink(spark, "jdbc:derby:memory:nameless")
