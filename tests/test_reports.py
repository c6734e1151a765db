"""Test reports on small inputs against hand-calculated results."""

import datetime
from decimal import Decimal

import pytest

from tests.rows import (
    after_noon,
    message,
    range_line,
    recharge,
    sale,
    topup,
    values,
    write_tables,
)
from tillstream.feeds.recharges import read_orders
from tillstream.jobs.rewind_correction import correct_rewinds
from tillstream.queries import find_queries
from tillstream.sinks.folders import SnapshotFolder
from tillstream.sources.tables import read_table

QUERIES = find_queries()
PROVINCES = [(1, "100 甲"), (2, "200 乙")]


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables, with two provinces and all other tables empty."""

    def run_query(name: str, **tables: list[tuple]) -> list[tuple]:
        data_dir = write_tables(tmp_path, province_lines=PROVINCES, **tables)
        return values(QUERIES[name](spark, data_dir))

    return run_query


def make_messages(*payloads: str) -> list[tuple]:
    return [message(payload, offset) for offset, payload in enumerate(payloads)]


def make_messages_at_offsets(*offsets: int, partition: int = 0) -> list[tuple]:
    return [
        message(None, offset, after_noon(seconds=offset), partition)
        for offset in offsets
    ]


def save(offset: int, minute: int, partition: int = 0, group: str = "tap") -> tuple:
    return (group, "test-log", partition, offset, after_noon(minutes=minute))


def test_topic_progress_counts_distinct_messages_and_total_deliveries(report):
    orders = make_messages_at_offsets(5, 5, 70)
    topups = make_messages_at_offsets(0)
    actual = report("topic_progress", order_messages=orders, topup_messages=topups)
    assert actual == [
        ("order", "test-log", 0, 5, 71, 2, 3),
        ("topup", "test-log", 0, 0, 1, 1, 1),
    ]


def test_consumer_lag_uses_latest_commit_and_ignores_gaps_and_duplicates(report):
    actual = report(
        "consumer_lag",
        order_messages=make_messages_at_offsets(1, 4, 4, 90)
        + make_messages_at_offsets(2, partition=1),
        saved_offsets=[save(91, 0), save(2, 1), save(4, 1), save(7, 0, partition=2)],
    )
    assert [row[2:] for row in actual] == [
        (0, 4, 91, 2, after_noon(seconds=4)),
        (1, None, 3, 1, after_noon(seconds=2)),
        (2, 7, None, 0, None),
    ]


def test_gaps_are_reported_only_between_observed_offsets(report):
    actual = report(
        "offset_gap_audit",
        order_messages=make_messages_at_offsets(3, 5, 5, 63, 64, 70_000),
    )
    assert [row[3:] for row in actual] == [
        (4, 4, 1, after_noon(seconds=3), after_noon(seconds=5)),
        (6, 62, 57, after_noon(seconds=5), after_noon(seconds=63)),
        (65, 69_999, 69_935, after_noon(seconds=64), after_noon(seconds=70_000)),
    ]


def test_rewind_is_reported_only_when_committed_offset_decreases(report):
    commits = [
        save(10, 0),
        save(2, 1),
        save(30, 1),
        save(30, 2),
        save(12, 2000),
        save(1, 3, 0, "b"),
    ]
    actual = report("consumer_rewinds", saved_offsets=commits)
    assert actual == [("tap", "test-log", 0, after_noon(minutes=2000), 30, 12, 18)]


def test_delays_are_bucketed_by_shortest_covering_grace_period(report):
    delays = [-5, 60, 61, 8 * 86_400]
    orders = [
        message(sale(), n, after_noon(seconds=delay)) for n, delay in enumerate(delays)
    ]
    assert report("arrival_delay_profile", order_messages=orders) == [
        ("order", None, 1, 1.0),
        ("order", 60, 2, 0.5),
        ("order", 600, 1, 0.75),
    ]


def test_sales_cube_counts_distinct_buyers_per_subtotal(report):
    sales = make_messages(sale(1), sale(2, category=""), sale(4, ip="nowhere"))
    ranges = [(1, range_line(10, 10, "甲"))]
    assert report("sales_cube", order_messages=sales, ip_range_lines=ranges) == [
        (None, None, 3, 7, 2),
        (None, "", 1, 2, 1),
        (None, "books", 2, 5, 2),
        ("查找失败", None, 1, 4, 1),
        ("查找失败", "books", 1, 4, 1),
        ("甲", None, 2, 3, 1),
        ("甲", "", 1, 2, 1),
        ("甲", "books", 1, 1, 1),
    ]


def test_rollup_totals_are_consistent_across_levels(report):
    orders = make_messages(
        recharge("2024030109", fee="1.5"),
        recharge("2024030110", result="1", code="200"),
    )
    succeeded = (1, 1, 1.5)
    failed = (1, 0, 0)
    total = (2, 1, 1.5)
    assert report("recharge_rollup", recharge_messages=orders) == [
        (None, None, None, *total),
        (None, None, "乙", *failed),
        (None, None, "甲", *succeeded),
        ("20240301", None, None, *total),
        ("20240301", None, "乙", *failed),
        ("20240301", None, "甲", *succeeded),
        ("20240301", "2024030109", None, *succeeded),
        ("20240301", "2024030109", "甲", *succeeded),
        ("20240301", "2024030110", None, *failed),
        ("20240301", "2024030110", "乙", *failed),
    ]


def test_outage_spans_midnight_and_ends_at_healthy_or_empty_hour(report):
    counts_by_hour = {
        "2024022923": (3, 3),
        "2024030100": (4, 0),
        "2024030101": (3, 4),
        "2024030102": (3, 0),
        "2024030104": (3, 0),
        "2024030105": (2, 0),
        "2024030124": (9, 0),
    }
    orders = [
        recharge(hour, fee=fee)
        for hour, (failures, successes) in counts_by_hour.items()
        for fee in "0" * failures + "1" * successes
    ]
    assert report(
        "recharge_outage_episodes", recharge_messages=make_messages(*orders)
    ) == [
        ("甲", "2024022923", "2024030100", 2, 10, 7),
        ("甲", "2024030102", "2024030102", 1, 3, 3),
        ("甲", "2024030104", "2024030104", 1, 3, 3),
    ]


def test_hourly_trend_fills_missing_hours_and_compares_to_previous_calendar_day(report):
    hours = ["2024022901", "2024022901", "2024022903", "2024030101", "2024030301"]
    rows = report(
        "recharge_hourly_trend", recharge_messages=make_messages(*map(recharge, hours))
    )
    metrics_by_hour = {hour: tuple(metrics) for hour, *metrics in rows}
    assert len(metrics_by_hour) == 72
    assert metrics_by_hour["2024022902"] == (0, 0, 60, None)
    assert metrics_by_hour["2024022923"] == (0, 0, 90, None)
    assert metrics_by_hour["2024030100"] == (0, 0, 0, 0)
    assert metrics_by_hour["2024030101"] == (1, 30, 30, 2)
    assert metrics_by_hour["2024030301"] == (1, 30, 30, None)


MONTHS_OF_TOPUPS = make_messages(
    topup("5", "a", "2024-03-01"),
    topup("10", "a", "2023-12-31"),
    topup("2.50", "a", "2024-01-01"),
    topup("-1", "a", "2024-01-02"),
    topup("10", "b", "2023-12-01"),
    topup("7", "c", "2024-13-01"),
)


def test_cohort_retention_spans_year_boundary(report):
    assert report("topup_cohort_retention", topup_messages=MONTHS_OF_TOPUPS) == [
        ("2023-12", 0, 2, 2, 1.0, 20),
        ("2023-12", 1, 1, 2, 0.5, Decimal("1.50")),
        ("2023-12", 3, 1, 2, 0.5, 5),
    ]


def test_month_over_month_change_is_null_after_missing_month(report):
    assert report("topup_month_over_month", topup_messages=MONTHS_OF_TOPUPS) == [
        ("a", "2023-12", 10, None, None, 10),
        ("a", "2024-01", 1.5, 10, -8.5, 11.5),
        ("a", "2024-03", 5, None, None, 16.5),
        ("b", "2023-12", 10, None, None, 10),
    ]


def test_top_phones_breaks_ties_by_phone_and_total_includes_unranked_phones(report):
    topups = make_messages(*(topup("1", phone) for phone in "lkjihgfedcbal"))
    assert report("topup_top_phones", topup_messages=topups) == [
        ("2024-03", 1, "l", 2, 2, 13),
        *(
            ("2024-03", rank, phone, 1, 1, 13)
            for rank, phone in enumerate("abcdefghi", start=2)
        ),
    ]


def test_funnel_counts_only_steps_completed_in_order(report):
    visits = {
        1: [
            ("view", None, 0),
            ("view", "甲", 0),
            ("add_to_cart", "乙", 1),
            ("pay", None, 2.5),
        ],
        2: [("view", "甲", 0), ("pay", "甲", 1), ("add_to_cart", "甲", 1)],
        3: [("VIEW", "甲", 0), ("add_to_cart", "甲", 1), ("view", None, 1)],
        None: [("view", "甲", 0)],
    }
    actions = [
        (0, user, action, "/", region, after_noon(seconds=second))
        for user, visit in visits.items()
        for action, region, second in visit
    ]
    day = datetime.date(2024, 3, 1)
    actual = report("site_purchase_funnel", activity_log=actions)
    assert actual == [(day, None, 1, 0, 0, None), (day, "甲", 2, 2, 1, 2.5)]


def test_rewind_correction_is_idempotent(spark, tmp_path):
    orders = make_messages(
        *(recharge(fee=fee) for fee in "1248"), recharge("2024030113")
    )
    commits = [save(offset, minute) for minute, offset in enumerate((3, 1, 2, 1, 4))]
    data_dir = write_tables(
        tmp_path, recharge_messages=orders * 2, saved_offsets=commits * 2
    )
    corrections = SnapshotFolder(spark, str(tmp_path / "corrections"))
    commits_df = read_table(spark, data_dir, "saved_offsets")
    for _ in range(2):
        hourly_df = correct_rewinds(
            read_orders(spark, data_dir), commits_df, corrections, group="tap"
        )
    assert values(hourly_df) == [
        ("2024030112", 7, 23, 3, 8, 0),
        ("2024030113", 0, 0, 0, 0, 1),
    ]
    assert values(corrections.read()) == [("2024030112", -3, -8)]
