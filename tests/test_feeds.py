"""Test feed parsers and lookup tables on hand-written rows. Malformed rows are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.rows import (
    make_df,
    lines,
    messages,
    range_line,
    recharge,
    sale,
    topup,
    values,
)
from tillstream.feeds.ip_ranges import IpRanges, skipped_range_lines
from tillstream.feeds.provinces import (
    Provinces,
    load_province_names,
    skipped_province_lines,
)
from tillstream.feeds.recharges import parse_recharges, recharge_orders, with_latency
from tillstream.feeds.rejects import accepted
from tillstream.feeds.sales import parse_sales
from tillstream.feeds.topups import parse_topups
from tillstream.plans.recharge_totals import aggregate_orders, with_success_rate


def in_order(parsed_df, column):
    return [value for _, value in values(parsed_df, "msg_offset", column)]


def test_recharge_gets_first_matching_status(spark):
    expected = {
        "{": "bad_json",
        recharge(serviceName=None, result=None): "missing_service",
        recharge(serviceName="rechargenotifyreq", result=None): "other_service",
        recharge(result=None, request="1"): "missing_result",
        recharge(fee="abc", request="1"): "bad_fee",
        recharge(request="123456789"): "bad_request_id",
        recharge(result="9999", fee="abc", code=None): "order",
    }
    assert in_order(parse_recharges(messages(spark, *expected)), "status") == [
        *expected.values()
    ]


def test_success_requires_accepted_result_and_nonzero_fee(spark):
    payloads = [recharge(fee=fee) for fee in ("30", "0", "-5", "0.004")]
    orders_df = recharge_orders(messages(spark, *payloads, recharge(result="9999")))
    assert in_order(orders_df, "amount") == [30, 0, -5, 0, 0]
    assert in_order(orders_df, "success") == [1, 0, 1, 1, 0]


def test_unquoted_json_numbers_are_parsed_without_precision_loss(spark):
    order_json = recharge(request="R", fee="F").replace('"R"', "2024030112.5")
    orders_df = recharge_orders(
        messages(spark, order_json.replace('"F"', "0.00499999999999999999"))
    )
    assert values(orders_df, "hour", "amount", "success") == [("2024030112", 0, 1)]
    topup_json = (
        '{"phoneNum":11000000001.0,"money":1234567890123456.78,"date":"2024-03-01"}'
    )
    parsed_df = parse_topups(messages(spark, topup_json))
    assert values(parsed_df, "phone", "amount") == [
        ("11000000001.0", Decimal("1234567890123456.78"))
    ]


def test_escaped_service_name_is_recognized_as_order(spark):
    escaped = recharge().replace("NotifyReq", "Notify\\u0052eq")
    assert json.loads(escaped)["serviceName"] == "reChargeNotifyReq"
    assert recharge_orders(messages(spark, escaped)).count() == 1


def test_hour_uses_request_time_not_notification_time(spark):
    next_hour = recharge("20240101095959000123", receiveNotifyTime="20240101100000500")
    missing_millis = recharge(
        "20240101095959000123", receiveNotifyTime="20240101100000"
    )
    orders_df = with_latency(
        recharge_orders(messages(spark, next_hour, missing_millis))
    )
    assert values(orders_df, "hour", "latency_ms") == [
        ("2024010109", None),
        ("2024010109", 1500),
    ]


def test_unmatched_and_null_codes_map_to_unknown_province(spark):
    payloads = [
        recharge(code="200"),
        recharge(code="200", fee="0"),
        recharge(code="0200"),
    ]
    orders_df = recharge_orders(messages(spark, *payloads, recharge(code=None)))
    enriched_df = Provinces(lines(spark, "200 甲"), unknown="?").name(orders_df)
    rates_df = with_success_rate(aggregate_orders(enriched_df, "province"))
    assert values(rates_df, "province", "orders", "success_rate") == [
        ("?", 2, 100.0),
        ("甲", 2, 50.0),
    ]


def test_topup_gets_first_matching_reject_reason(spark):
    expected = {
        "[]": "bad_json",
        topup("ten", phone=None): "missing_phone",
        topup("ten", date=None): "bad_money",
        topup(date="2024-1-5"): "bad_date",
        topup("-10.999", phone="", date="not a date at all"): None,
    }
    parsed_df = parse_topups(messages(spark, *expected))
    assert in_order(parsed_df, "reject_reason") == [*expected.values()]
    assert values(accepted(parsed_df), "amount", "whole_amount", "day", "month") == [
        (Decimal("-11.00"), -10, "not a date", "not a d")
    ]


def test_order_line_is_split_on_single_spaces(spark):
    expected = {
        None: "too_few_fields",
        "t ip c\tp 1": "too_few_fields",
        "t ip c p ": "bad_amount",
        "t  ip c p 1": "bad_amount",
        "t ip c p 12.5": "bad_amount",
        "t ip c p 007 more fields": None,
        "    -1": None,
    }
    parsed_df = parse_sales(messages(spark, *expected))
    assert in_order(parsed_df, "reject_reason") == [*expected.values()]
    assert values(accepted(parsed_df), "product", "amount") == [("", -1), ("p", 7)]


@pytest.mark.parametrize(
    ("parse", "good"),
    [
        (parse_recharges, recharge(serviceName="x")),
        (parse_topups, topup()),
        (parse_sales, sale()),
    ],
)
def test_strict_mode_raises_even_if_rejects_are_filtered_out(spark, parse, good):
    assert parse(messages(spark, good), strict=True).count() == 1
    with pytest.raises(
        SparkRuntimeException, match=r"rejected message: \w+ test-log 0 1"
    ):
        accepted(parse(messages(spark, good, "junk"), strict=True)).count()


def test_province_lookup_keeps_last_valid_line_per_code(spark):
    lines_df = lines(spark, "1 A", "1 B extra", "1", "1  C", "2\tD", "01 B")
    assert values(load_province_names(lines_df)) == [("01", "B"), ("1", "B")]
    assert values(skipped_province_lines(lines_df), "line_no") == [(3,), (4,), (5,)]


def test_province_file_is_read_in_order_and_skipped_lines_are_logged(
    spark, tmp_path, caplog
):
    path = tmp_path / "provinces.txt"
    path.write_text("100 旧\n\n100 新", encoding="utf-8")
    codes_df = make_df(spark, [("100",)], "province_code string")
    enriched_df = Provinces.from_file(spark, str(path)).name(codes_df)
    assert values(enriched_df, "province") == [("新",)]
    assert "skipped 1 invalid line(s) in lines 2-2" in caplog.text


def test_invalid_range_lines_are_skipped(spark):
    bounds = [("low", "high"), (2, 1), ("+1", 2), (" 1", 2), (1, 2**32), (1, "9" * 30)]
    invalid = [
        "",
        "-|-|1|2",
        range_line(1, 2, ""),
        *(range_line(*pair, "A") for pair in bounds),
    ]
    skipped_df = skipped_range_lines(
        lines(spark, *invalid, range_line("001", 2**32 - 1, " "))
    )
    assert [line for _, line in values(skipped_df)] == invalid


def test_range_bounds_are_inclusive_and_unmatched_ips_map_to_unknown(spark):
    ranges = IpRanges(
        lines(spark, range_line(30, 40, "B"), range_line(10, 20, "A")), unknown="?"
    )
    expected = {
        f"0.0.0.{n}": name for n, name in zip((5, 10, 20, 25, 30, 41), "?AA?B?")
    }
    expected |= {"15": "?", None: "?"}
    enriched_df = ranges.locate(make_df(spark, zip(expected), "ip string"))
    assert dict(values(enriched_df, "ip", "province")) == expected


def test_strict_mode_rejects_overlapping_ranges_but_allows_adjacent(spark):
    IpRanges(
        lines(spark, range_line(10, 20, "A"), range_line(21, 30, "B")), strict=True
    )
    with pytest.raises(
        ValueError, match="2 address ranges overlap, the first on line 1"
    ):
        IpRanges(
            lines(spark, range_line(10, 20, "A"), range_line(20, 30, "B")), strict=True
        )
