"""Tests for batch table jobs: idempotency, load order, failure recovery and partition rewrites."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import input_file_name, raise_error, rand, when

from tests.rows import (
    after_noon,
    make_df,
    lines,
    message,
    messages,
    recharge,
    sale,
    topup,
    values,
)
from tillstream.feeds.provinces import Provinces
from tillstream.feeds.recharges import recharge_orders
from tillstream.jobs.backfill import CategorySalesTable
from tillstream.jobs.compaction import (
    compact_hourly_report,
    hourly_totals,
    rebuild_hourly_report,
)
from tillstream.jobs.export import export_query
from tillstream.jobs.facts import FactTable
from tillstream.jobs.outcomes import OutcomeTable
from tillstream.jobs.quarantine import quarantine_rejects
from tillstream.jobs.recharge_reports import publish_daily_orders, publish_overview
from tillstream.jobs.restatement import DailyFiguresTable, totals_by_lateness
from tillstream.sinks.folders import BatchFolder, SnapshotFolder
from tillstream.sinks.targets import open_batch_sink, open_keyed_sink
from tillstream.sources.tables import MESSAGE_SCHEMA, read_table


@pytest.fixture
def provinces(spark):
    return Provinces(lines(spark, "100 甲"))


@pytest.fixture
def orders(spark):
    return lambda *rows: recharge_orders(make_df(spark, rows, MESSAGE_SCHEMA))


def interrupted(df):
    return df.filter(when(rand() < 2, raise_error("interrupted")).otherwise(True))


def test_fact_rebuild_overwrites_rows_and_stores_rejects(spark, tmp_path, provinces):
    payloads = [
        recharge("2024030112"),
        recharge("2024030212"),
        recharge("no date at all"),
        "{",
    ]
    for _ in range(2):
        table = FactTable(spark, str(tmp_path))
        table.rebuild(messages(spark, *payloads), provinces)
    assert values(table.facts(), "day") == [("20240301",), ("20240302",), ("no date ",)]
    rejects = values(table.rejects(), "msg_offset", "reject_reason", "payload")
    assert rejects == [(3, "bad_json", "{")]

    day_df = table.facts(datetime.date(2024, 3, 2)).select("day", input_file_name())
    ((day, file_path),) = day_df.collect()
    assert day == "20240302" and "/request_date=2024-03-02/" in file_path


def test_overview_and_daily_orders_are_published_as_counters(spark, tmp_path, orders):
    counter_sink = open_keyed_sink(spark, str(tmp_path))
    orders_df = orders(
        message(recharge(fee="1.50"), 0), message(recharge(result="9999"), 1)
    )
    for publish in (publish_overview, publish_daily_orders, publish_overview):
        publish(orders_df, counter_sink)
    assert values(counter_sink.read()) == [
        ("daily", "20240301", 2),
        ("overview", "amount", 1.5),
        ("overview", "orders", 2),
        ("overview", "successes", 1),
    ]


@pytest.mark.parametrize("sequence", [(0, 1), (1, 0), (0, 1, 1, 0)])
def test_outcome_merge_is_order_independent_and_idempotent(
    spark, tmp_path, orders, sequence
):
    batches = [
        orders(
            message(recharge("2024030112a"), 0), message(recharge("2024030112b"), 1)
        ),
        orders(message(recharge("2024030112a", result="9999"), 2, after_noon(days=1))),
    ]
    table = OutcomeTable(spark, str(tmp_path))
    for batch_index in sequence:
        table.merge(batches[batch_index])
    assert values(table.read()) == [
        ("2024030112a", "9999", 0, 0, after_noon(days=0), after_noon(days=1)),
        ("2024030112b", "0000", 30, 1, after_noon(days=0), after_noon(days=0)),
    ]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, orders
):
    table = OutcomeTable(spark, str(tmp_path))
    table.merge(
        orders(message(recharge("2024030112"), 0), message(recharge("2024030212"), 1))
    )
    rows_before = values(table.read())
    update_df = orders(message(recharge("2024030212", fee="5"), 2))
    with pytest.raises(SparkRuntimeException, match="interrupted"):
        table.merge(interrupted(update_df))
    assert values(table.read()) == rows_before
    table.merge(update_df)
    assert values(table.read(), "amount") == [(5,), (30,)]
    assert [path.name for path in tmp_path.glob("batch_id=1/request*")] == [
        "request_date=2024-03-02"
    ]


def test_incremental_merge_does_not_double_count_messages(spark, tmp_path):
    table = CategorySalesTable(spark, str(tmp_path))
    table.backfill(
        lines(spark, sale(1, category="old"), sale(2, category="both"), "too short")
    )
    initial_payloads = [sale(10, category="both"), sale("x")]
    table.merge(messages(spark, *initial_payloads))
    table.merge(messages(spark, *initial_payloads, sale(20, category="new")))
    assert values(table.read()) == [
        ("20240301", "both", 2, 12, "updated"),
        ("20240301", "new", 1, 20, "inserted"),
        ("20240301", "old", 1, 1, "kept"),
    ]
    assert values(table.rejected_lines.read()) == [(3, "too short", "too_few_fields")]
    assert values(table.rejected_messages.read(), "reject_reason") == [("bad_amount",)]


def test_compaction_handles_failures_reruns_and_new_batches(spark, tmp_path, orders):
    report = BatchFolder(spark, str(tmp_path))
    arrivals = [after_noon(seconds=second) for second in (0, 2.999, 3)]
    rows = [
        message(recharge(), offset, arrival) for offset, arrival in enumerate(arrivals)
    ]
    rebuild_hourly_report(orders(*rows), report)
    with pytest.raises(SparkRuntimeException, match="interrupted"):
        report.compact(lambda df: interrupted(hourly_totals(df)))
    assert values(report.read(), "orders") == [(1,), (2,)]

    for _ in range(2):
        compact_hourly_report(report)
        assert values(report.read(), "partial_rows", "orders", "amount") == [(2, 3, 90)]
    report.append(report.read().select("hour", "orders", "amount"))
    compact_hourly_report(report)
    assert values(report.read(), "partial_rows", "orders", "amount") == [(3, 6, 180)]


def test_only_days_with_late_orders_are_restated(spark, tmp_path, orders, provinces):
    orders_df = orders(
        message(recharge("2024030112"), 0),
        message(recharge("2024030112", fee="5"), 1, after_noon(hours=12)),
        message(recharge("2024030212"), 2, after_noon(days=1)),
    )
    totals_df = totals_by_lateness(provinces.name(orders_df))
    table = DailyFiguresTable(spark, str(tmp_path))
    table.close(totals_df)
    assert values(table.read(), "final_orders", "restated") == [(1, False), (1, False)]
    for _ in range(2):
        table.restate(totals_df)
        table.close(totals_df)
        assert values(table.read()) == [
            ("20240301", "甲", 1, 30, 2, 35, True),
            ("20240302", "甲", 1, 30, 1, 30, False),
        ]
    assert len(list(tmp_path.glob("*/date=2024-03-01"))) == 2
    assert len(list(tmp_path.glob("*/date=2024-03-02"))) == 1


def test_closing_partial_day_again_updates_totals(spark, tmp_path, orders, provinces):
    morning = message(recharge(), 0)
    evening = message(recharge(), 1, after_noon(hours=11))
    table = DailyFiguresTable(spark, str(tmp_path))
    for received_rows in ([morning], [morning, evening]):
        table.close(totals_by_lateness(provinces.name(orders(*received_rows))))
    assert values(table.read()) == [("20240301", "甲", 2, 60, 2, 60, False)]


def test_quarantine_is_idempotent(spark, tmp_path):
    feeds = {
        "recharge": messages(spark, recharge(serviceName="other"), None),
        "order": messages(spark, " too short "),
        "topup": messages(spark, topup()),
    }
    quarantine = SnapshotFolder(spark, str(tmp_path))
    for _ in range(2):
        quarantine_rejects(feeds, quarantine)
    assert values(
        quarantine.read(), "feed", "msg_offset", "reject_reason", "payload"
    ) == [
        ("order", 0, "too_few_fields", " too short "),
        ("recharge", 1, "bad_json", None),
    ]


@pytest.mark.parametrize("name", ["views_by_region", "views_by_page"])
def test_database_export_matches_folder_export(
    spark, tmp_path, database, awkward_dir, name
):
    read_table(spark, awkward_dir, "activity_log").createOrReplaceTempView(
        "activity_log"
    )
    folder, table = BatchFolder(spark, str(tmp_path)), open_batch_sink(
        spark, f"{database}#views"
    )
    for sink in (folder, table, table):
        export_query(spark, name, sink)
    export_df = folder.read().drop("batch_id")
    assert values(table.read()) == values(export_df.union(export_df)) != []
