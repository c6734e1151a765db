"""Test the generic operators against brute-force reference implementations in plain Python."""

import itertools
import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright, when

from tests.rows import after_noon, make_df, values
from tillstream.operators.intervals import (
    RangeIndex,
    make_disjoint,
    find_range_gaps,
    with_overlap_flag,
)
from tillstream.operators.json import (
    explode_shape_fields,
    with_json_fields,
    with_json_shape,
)
from tillstream.operators.quantiles import histogram_percentiles
from tillstream.operators.ranking import top_k, with_range_partitioned_row_number
from tillstream.operators.running import in_large_group, with_running
from tillstream.operators.timelines import count_nearby, compute_rolling_sums
from tillstream.session import session_settings
from tillstream.streaming.buyer_sessions import Span, merge_spans

MAX_ADDRESS = 2**32 - 1
RANGE_SCHEMA = "line bigint, low bigint, high bigint"


def random_ranges(seed: int) -> list[tuple[int, int, int]]:
    rng = random.Random(seed)
    edges = [0, 2**13, 2**20, 2**31, MAX_ADDRESS]
    points = sorted(
        {min(max(edge + rng.randint(-9, 9), 0), MAX_ADDRESS) for edge in edges * 8}
    )
    starts = [rng.randrange(len(points)) for _ in range(14)]
    ends = [
        min(start + rng.choice([0, 0, 1, 2, 9]), len(points) - 1) for start in starts
    ]
    return [
        (line, points[a], points[b]) for line, (a, b) in enumerate(zip(starts, ends))
    ]


RANGE_CASES = [
    [],
    [(1, 5, 5), (2, 0, MAX_ADDRESS)],
    [(1, 10, 20), (2, 20, 30), (3, 31, 40), (4, 50, 60), (5, 50, 60)],
    [(line, 1000 - line, 1000 + line) for line in range(200)],
    *map(random_ranges, range(3)),
]


@pytest.mark.parametrize("ranges", RANGE_CASES)
def test_overlap_flag_matches_pairwise_comparison(spark, ranges):
    expected = [
        (line, any(other != line and a <= high and low <= b for other, a, b in ranges))
        for line, low, high in ranges
    ]
    flagged_df = with_overlap_flag(make_df(spark, ranges, RANGE_SCHEMA))
    assert values(flagged_df, "line", "has_overlap") == expected


@pytest.mark.parametrize("ranges", RANGE_CASES)
def test_each_address_maps_to_first_matching_range_or_one_gap(spark, ranges):
    bounds = [
        0,
        MAX_ADDRESS,
        *(bound for _, low, high in ranges for bound in (low, high)),
    ]
    addresses = sorted(
        {
            n
            for bound in bounds
            for n in range(bound - 1, bound + 2)
            if 0 <= n <= MAX_ADDRESS
        }
    )
    expected = [
        (n, min((line for line, low, high in ranges if low <= n <= high), default=None))
        for n in addresses
    ]
    ranges_df = make_df(spark, ranges, RANGE_SCHEMA)
    index = RangeIndex(make_disjoint(ranges_df, "line"))
    result_df = index.look_up(make_df(spark, zip(addresses), "n bigint"), "n")
    assert values(result_df, "n", "line") == expected

    gaps = values(find_range_gaps(ranges_df))
    for address, matched_line in expected:
        assert sum(low <= address <= high for low, high in gaps) == (
            matched_line is None
        )
    assert all(
        prev_gap[1] + 1 < next_gap[0] for prev_gap, next_gap in itertools.pairwise(gaps)
    )


@pytest.mark.parametrize("include_own_row", [True, False])
def test_running_totals_carry_across_blocks(spark, include_own_row):
    rng = random.Random(7)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.randint(-9, 9))
        for n in range(200)
    ]
    expected = []
    for key, position, _ in rows:
        window = [
            value for k, p, value in rows if k == key and p < position + include_own_row
        ]
        expected.append(
            (position, sum(window) if window else None, max(window, default=None))
        )
    result_df = with_running(
        make_df(
            spark, rng.sample(rows, len(rows)), "key string, place bigint, value bigint"
        ),
        ["key"],
        ["place"],
        shiftright("place", 3),
        {"total": (F.sum, col("value")), "peak": (F.max, col("value"))},
        include_own_row,
    )
    assert values(result_df, "place", "total", "peak") == expected


def test_detects_hot_key_among_small_groups(spark):
    df = spark.range(450_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    flagged_df = df.filter(in_large_group(df, ["key"]))
    assert flagged_df.filter("key IS NULL").count() == 150_000
    assert flagged_df.filter("key IS NOT NULL").count() < 100


def test_histogram_percentiles_use_nearest_rank(spark):
    rng = random.Random(3)
    groups = {
        "one": [4],
        "many": [rng.choice([0, 7, rng.randrange(10**6)]) for _ in range(301)],
    }
    counts = [
        (key, *entry)
        for key, group in groups.items()
        for entry in Counter(group).items()
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(group)[math.ceil(p * len(group) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, group in sorted(groups.items())
    ]
    histogram_df = make_df(spark, counts, "key string, value bigint, count bigint")
    assert (
        values(histogram_percentiles(histogram_df, ["key"], "value", percentiles))
        == expected
    )


def test_top_k_returns_no_extra_rows_on_ties(spark):
    scores = [("g", "b", 1), ("g", "a", 1), ("h", "c", 0)]
    df = make_df(spark, scores, "g string, x string, n bigint")
    assert values(top_k(df, [desc("n"), "x"], 1), "x") == [("a",)]
    assert values(top_k(df, [desc("n"), "x"], 1, within=["g"]), "x") == [("a",), ("c",)]


def test_rolling_sums_cross_bucket_boundaries(spark):
    rng = random.Random(5)
    times = sorted(
        (key, second) for key in "ab" for second in rng.sample(range(900), 400)
    )
    rows = [(key, second, rng.randint(-5, 5)) for key, second in times]
    expected = [
        (
            key,
            after_noon(seconds=now),
            sum(v for k, s, v in rows if k == key and now - 3 <= s <= now),
        )
        for key, now, _ in rows
    ]
    events = [(key, after_noon(seconds=s), value) for key, s, value in rows]
    events_df = make_df(spark, events, "key string, time timestamp_ntz, value bigint")
    assert (
        values(compute_rolling_sums(events_df, "key", "time", 3, ["value"])) == expected
    )


@pytest.mark.parametrize("rows_for_one_task", [0, 80, 1000])
def test_count_nearby_matches_pairwise_comparison(
    spark, monkeypatch, rows_for_one_task
):
    monkeypatch.setattr(
        "tillstream.operators.running.ROWS_FOR_ONE_TASK", rows_for_one_task
    )
    rng = random.Random(9)

    def generate_events(count):
        return [
            (
                rng.choice("aab"),
                after_noon(seconds=rng.randrange(90), microseconds=rng.randrange(2)),
            )
            for _ in range(count)
        ]

    probes = sorted(set(generate_events(120)))
    events = generate_events(40) * 2
    expected = []
    for key, time in probes:
        nearby_times = [
            ts for k, ts in events if k == key and abs((ts - time).total_seconds()) <= 5
        ]
        expected.append((key, time, len(nearby_times), min(nearby_times, default=None)))
    tagged_rows = [(*row, "probe") for row in probes] + [
        (*row, "event") for row in events
    ]
    df = make_df(spark, tagged_rows, "key string, time timestamp_ntz, role string")
    result_df = count_nearby(df, col("role") == "probe", "key", "time", 5)
    assert values(result_df.drop("role")) == expected


def test_nested_span_does_not_shorten_session():
    spans = [
        Span(start, end, 1, 2)
        for start, end in [(0, 100), (5, 6), (110, 110), (121, 130)]
    ]
    assert merge_spans(spans, pause_seconds=10) == [(0, 110, 3, 6), (121, 130, 1, 2)]


def test_json_fields_use_last_matching_top_level_key(spark):
    expected = {
        '{"a": "x", "a": "y"}': "y",
        '{"a": "x", "a": null}': None,
        '{"A": "x", "b": {"a": "y"}}': None,
        ' {"\\u0061": "\\u7532"}\n': "甲",
        '{"a": 12}': "12",
        '{"a": true}': "true",
        '{"a": [1]}': "[1]",
        '{"a": ""}': "",
    }
    parsed_df = with_json_fields(
        make_df(spark, zip(expected), "text string"), "text", {"found": "a"}
    )
    assert (
        dict(parsed_df.filter("is_object").select("text", "found").collect())
        == expected
    )


def test_json_numbers_preserve_original_text(spark):
    numbers = [
        "11000000001.0",
        "1.50",
        "1234567890123456.78",
        "-1E+400",
        "5e-3",
        "-0",
        "-0.0",
    ]
    expected = {
        f'{{"z": 2.50, "b": "\\": 1.0", "a" :\n{number} }}': number
        for number in numbers
    }
    expected |= {
        '{"a": "at 12:00:1.50"}': "at 12:00:1.50",
        '{"a": {"b":1.50,"c":"2.50"}}': '{"b":1.50,"c":"2.50"}',
        "{" + '"b": "\\n", "c": 7, ' * 20_000 + '"a": 0.10}': "0.10",
    }
    parsed_df = with_json_fields(
        make_df(spark, zip(expected), "text string"), "text", {"found": "a"}
    )
    assert dict(parsed_df.select("text", "found").collect()) == expected


def test_rejects_malformed_and_non_object_json(spark):
    # Synthetic invalid payloads.
    invalid = [
        '{"a":"x"' + suffix for suffix in ("", "} y", "}{}", "},{}", "}]", "},{}]")
    ]
    invalid += [
        "{'a':'x'}",
        '{"a":NaN}',
        '{"a":"x",}',
        '[{"a":"x"}]',
        "null",
        '"x"',
        "",
        None,
    ]
    invalid += [
        '{"a":"x"}' + suffix
        for suffix in (",null]}", ",{}]}", '],"items":[{}', '],"x":[1')
    ]
    invalid += ["{1.5:2}", '{"a":1.5.3}', '{"a":01.5}', '{"a":-01}', '{"a":1.5e}']
    parsed_df = with_json_fields(
        make_df(spark, zip(invalid), "text string"), "text", {"found": "a"}
    )
    assert values(parsed_df, "is_object", "found") == [(False, None)] * len(invalid)


def test_fuzzed_json_parsing_matches_stdlib(spark):
    # Apply random mutations to a synthetic message.
    rng = random.Random(2)
    payloads = set()
    for _ in range(20_000):
        chars = list('{"b":[1,{"a":"y"}],"a":"x\\n","c":-1.5e3,"d":null,"e":"\\u7532"}')
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(3)] = rng.choice(
                ["", *"{}[]\",:\\ \t\n0.e-/'\0甲"]
            )
        payloads.add("".join(chars))
    parsed_df = with_json_fields(
        make_df(spark, zip(payloads), "text string"), "text", {"found": "a"}
    )
    for text, is_object, actual in parsed_df.collect():
        try:
            expected = json.loads(text)
        except ValueError:
            expected = None
        assert is_object == isinstance(expected, dict), text
        if is_object and isinstance(expected.get("a"), str | None):
            assert actual == expected.get("a"), text


def test_json_shape_distinguishes_strings_from_other_types(spark):
    text = (
        '{"a": "12", "b": 12, "c": "{}", "d": {"x": 1, "x": 2}, "e": "", '
        '"f": 1, "f": null, "g\\u0022 h": [], "": true}'
    )
    fields_df = explode_shape_fields(
        with_json_shape(make_df(spark, [(text,)], "text string"), "text")
    )
    assert dict(values(fields_df, "field", "json_type")) == {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "object",
        "e": "string",
        "f": "null",
        'g" h': "array",
        "": "boolean",
    }


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rng = random.Random(4)
    sizes = {"hot": 900, "small": 3, None: 40}
    rows = [
        (key, rng.choice([1, 1, 1, 7]), f"c{n}")
        for key in sizes
        for n in range(sizes[key])
    ]
    counts_df = make_df(spark, rows, "key string, uses bigint, code string")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = values(
            with_range_partitioned_row_number(
                counts_df, [desc("uses"), "code"], ["key"]
            )
        )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    groups = ([row for row in sorted_rows if row[0] == key] for key in sizes)
    expected = [
        (*row, row_number)
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert Counter(actual) == Counter(expected)
