"""Test column expressions on hand-written values, most of them deliberately malformed."""

import datetime
import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.rows import make_df
from tillstream.functions import amounts, times
from tillstream.functions.addresses import ip_to_long
from tillstream.functions.text import tokens
from tillstream.session import session_settings


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict):
        input_df = make_df(spark, [(text,) for text in expected], "text string")
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    return assert_outputs


def as_text(column_fn):
    return lambda column: column_fn(column).cast("string")


def test_to_money_rounds_to_cents_half_away_from_zero(check):
    expected = {
        "30": "30.00",
        ".5": "0.50",
        "5.": "5.00",
        " +7 ": "7.00",
        "1e2": "100.00",
    }
    expected |= {
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.004" + "9" * 50: "0.00",
        "5E-3": "0.01",
    }
    check(as_text(amounts.to_money), expected)


def test_to_money_returns_null_for_malformed_or_out_of_range_input(check):
    invalid = [
        "",
        ".",
        "NaN",
        "1,5",
        "5\t",
        "5\n",
        "１２",
        "1d",
        "1e",
        "9999999999999999.995",
        None,
    ]
    check(amounts.to_money, dict.fromkeys(invalid))


def test_number_parsing_matches_python_decimal_on_random_input(check):
    rng = random.Random(4)
    expected_money, expected_units = {}, {}
    for _ in range(20_000):
        text = "".join(rng.choices("0011455999..+-eE ", k=rng.randint(1, 8)))
        try:
            exact = Decimal(text)
            rounded = exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            rounded = None
        expected_money[text] = (
            rounded if rounded is not None and abs(rounded) < 10**16 else None
        )
        if expected_money[text] is not None:
            expected_units[text] = int(exact)
    check(amounts.to_money, expected_money)
    check(amounts.whole_units, expected_units)


def test_extreme_exponents_do_not_fail_the_task(check):
    check(
        amounts.to_money,
        {"1e-999999999": Decimal(0), "0e400": Decimal(0), "1e2147483647": None},
    )


def test_whole_units_truncates_without_rounding(check):
    expected = {
        "10.999": 10,
        "-10.9": -10,
        "-.5": 0,
        " 7 ": 7,
        "1.29e1": 12,
        "0." + "9" * 50: 0,
    }
    check(amounts.whole_units, expected | {"ten": None})


def test_is_nonzero_detects_any_nonzero_mantissa_digit(check):
    expected = {"0.004": True, "-5": True, "1e-400": True, "-0.00": False, "0e5": False}
    check(amounts.is_nonzero, expected)


def test_to_whole_number_requires_ascii_digits_in_int64_range(check):
    expected = {"007": 7, "+3": 3, str(-(2**63)): -(2**63)}
    check(
        amounts.to_whole_number,
        expected | dict.fromkeys([str(2**63), "12.0", " 1", "1\n", ""]),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_int64_raises_only_if_final_sum_overflows(spark, ansi):
    int64_max = 2**63 - 1
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(
            spark, [(int64_max,), (int64_max,), (-int64_max,)], "amount bigint"
        ).coalesce(1)
        assert df.agg(amounts.sum_int64("amount")).first()[0] == int64_max
        with pytest.raises(SparkRuntimeException, match="beyond 64 bits"):
            df.filter("amount > 0").agg(amounts.sum_int64("amount")).first()


def test_success_percent_uses_double_arithmetic(spark):
    counts_df = make_df(
        spark, [(1, 3), (1, 16), (23, 80), (0, 0)], "k bigint, n bigint"
    )
    rates = counts_df.select(amounts.success_percent(col("k"), col("n"))).collect()
    assert [rate for (rate,) in rates] == [33.3, 6.3, 28.7, None]


def test_floor_div_is_exact_for_negative_and_large_numbers(check):
    expected = {str(n): n // 300 for n in (-301, -1, 0, 299, 300, 2**62 + 1)}
    check(lambda column: amounts.floor_div(column.cast("long"), 300), expected)


def test_ip_to_long_requires_four_valid_octets(check):
    expected = {
        "1.0.1.0": 16_777_472,
        "255.255.255.255": 2**32 - 1,
        "010.0.0.001": 167_772_161,
    }
    invalid = [
        "1.2.3",
        "1.2.3.256",
        "1.2.3.4.5",
        "0001.2.3.4",
        "a.b.c.d",
        "1.2.3.4\n",
        "",
        None,
    ]
    check(ip_to_long, expected | dict.fromkeys(invalid))


def test_tokens_drops_only_trailing_empty_strings(check):
    check(
        tokens,
        {" a  b  ": ["", "a", "", "b"], "": [""], "  ": [], "a\tb \t": ["a\tb", "\t"]},
    )


def test_lenient_date_pads_and_rolls_over_fields(check):
    expected = {
        "2019-8-5": "2019-08-05",
        "2019-08-05 10:00:00": "2019-08-05",
        "2019-02-30": "2019-03-02",
        "2019-13-01": "2020-01-01",
        "2019-03-00": "2019-02-28",
        "1600-0-0": "1599-11-30",
    }
    invalid = [
        "2019/08/05",
        "2019-08-051",
        "1599-12-31",
        "9001-01-01",
        " 2019-8-5",
        "x",
        None,
    ]
    check(as_text(times.lenient_date), expected | dict.fromkeys(invalid))


def test_strict_time_parsers_return_null_for_invalid_input(check):
    invalid = [
        "20230229120000",
        "20240301240000",
        "20240301120060",
        "00000101000000",
        "2024030112",
    ]
    check(as_text(times.compact_time), {"20240229235959": "2024-02-29 23:59:59"})
    check(times.compact_time, dict.fromkeys(invalid))
    check(
        as_text(times.iso_month),
        {"2024-02": "2024-02-01", "2024-13": None, "2024-2-": None},
    )
    check(
        times.iso_time,
        dict.fromkeys(["2024-03-01T12:00:00", "2024-3-1 12:00:00", "2024-03-01"]),
    )


def test_compact_millis_matches_python_datetime_on_random_input(check):
    rng = random.Random(6)
    expected = {}
    for _ in range(5_000):
        year = rng.choice([0, 1, 1582, 1900, 2000, 2024, 9999])
        *fields, millis = (
            rng.randint(0, upper_bound) for upper_bound in (13, 32, 24, 60, 60, 999)
        )
        text = f"{year:04d}{''.join(f'{field:02d}' for field in fields)}{millis:03d}"
        try:
            expected[text] = datetime.datetime(year, *fields, millis * 1000)
        except ValueError:
            expected[text] = None
    check(times.compact_millis, expected)


def test_millis_between_ignores_dst_and_handles_large_intervals(check):
    def millis_since_pre_dst_timestamp(column):
        start = times.timestamp_literal("2024-03-10 01:59:59.999")
        return times.millis_between(start, times.compact_millis(column))

    expected = {
        "20240310030000000": 3_600_001,
        "00010101000000000": -63_845_632_799_999,
    }
    check(millis_since_pre_dst_timestamp, expected)
