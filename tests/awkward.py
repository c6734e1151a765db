"""A small synthetic dataset that exercises edge cases.

It has skewed keys, timestamps on window boundaries, nested ranges, offsets that cross block
boundaries and arrive out of order, duplicate rows, and deliberately malformed text.
"""

import datetime
import itertools
import random

from tests.rows import range_line, recharge, sale, submission, topup

# Timestamps from the second start time span the hour that daylight saving time skips in New York.
START_TIMES = [datetime.datetime(2024, 2, 29, 21), datetime.datetime(2024, 3, 10, 1)]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    "{",
    '{"a":1',
    '{"a":1} x',
    "{'a':1}",
    "[{}]",
]
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    ' {"a\\"b": [1], "n": {"x": 1, "x": 2}, "k": 1, "k": "1", "": false} ',
]
VALID_AMOUNTS = [
    "30",
    "49.90",
    20,
    10.5,
    "0",
    "-5",
    "0.004",
    "10.999",
    ".5",
    "5.",
    "1e2",
    " 7 ",
    "+8",
]
INVALID_AMOUNTS = [None, "", "NaN", "1,5", "1" * 20, True]
TIME_FORMAT = "%Y%m%d%H%M%S"


def _random_time(dice: random.Random) -> datetime.datetime:
    minutes = 10 * dice.randrange(36)
    seconds = dice.choice([0, 0, 0, 1])
    return dice.choice(START_TIMES) + datetime.timedelta(
        minutes=minutes, seconds=seconds
    )


def _messages(dice: random.Random, topic: str, count: int, make_payload) -> list[tuple]:
    next_offsets = [0, 2**16 - 40, 2**31 - 20]
    rows = []
    for _ in range(count):
        partition = dice.choice([0, 1, 1, 1, 2])
        next_offsets[partition] += dice.choices([1, 2, 2**17], [60, 4, 1])[0]
        sent = _random_time(dice)
        arrived_at = sent + datetime.timedelta(
            minutes=dice.choice([0, 0, 30, 30.001, 60, 1500])
        )
        row = (
            topic,
            partition,
            next_offsets[partition],
            arrived_at,
            None,
            make_payload(dice, sent),
        )
        rows += [row] * dice.choice([1, 1, 1, 1, 3])
    dice.shuffle(rows)
    return rows


def _random_recharge(dice: random.Random, sent: datetime.datetime) -> str | None:
    if dice.random() < 0.1:
        return dice.choice(INVALID_JSON_OBJECTS + EDGE_CASE_JSON_OBJECTS)
    invalid_ids = [
        None,
        "2024",
        "2024023012000000000",
        "2024030124",
        "0000010100",
        "试用/=%*请求编号一",
    ]
    request_id = (
        f"{sent:{TIME_FORMAT}}0001" if dice.random() < 0.9 else dice.choice(invalid_ids)
    )
    if dice.random() < 0.3:
        return submission(request_id)
    notified_at = sent + datetime.timedelta(
        seconds=dice.choice([-1, 0, 1, 2, 70, 5000])
    )
    return recharge(
        request_id,
        fee=dice.choice(VALID_AMOUNTS * 2 + INVALID_AMOUNTS),
        result=dice.choice(
            ["0000"] * 6 + ["9999", "9999", "4102", "", "0000 ", 0, None]
        ),
        code=dice.choice(
            ["100"] * 12 + [*map(str, range(101, 115)), 100, "0100", "", None]
        ),
        receiveNotifyTime=dice.choice(
            [f"{notified_at:{TIME_FORMAT}}007"] * 5 + ["", None]
        ),
    )


def _random_topup(dice: random.Random, sent: datetime.datetime) -> str | None:
    if dice.random() < 0.1:
        return dice.choice(INVALID_JSON_OBJECTS + EDGE_CASE_JSON_OBJECTS)
    lenient_dates = [
        "2024-1-5",
        "2024-1-5 08:00",
        "2024-02-30",
        "2023-13-01",
        "2024-03-00",
        "2024-03-011",
    ]
    other_dates = [
        "2023-12-31T08:00:00",
        "2024/03/01",
        "0000-00-00",
        "1599-12-31",
        "today",
        "",
        None,
    ]
    return topup(
        money=dice.choice(
            VALID_AMOUNTS + INVALID_AMOUNTS + ["250", "250", "500", "-250"] * 2
        ),
        phone=dice.choice(
            ["110"] * 10 + [*map(str, range(111, 125)), 110, "110 ", "", None]
        ),
        date=(
            str(sent)
            if dice.random() < 0.8
            else dice.choice(lenient_dates + other_dates)
        ),
    )


def _random_sale(dice: random.Random, sent: datetime.datetime) -> str:
    if dice.random() < 0.1:
        return dice.choice(
            ["", "    ", "a b c d", "a\tb c d 1", " - 0.0.0.1 x 3", "20240230    4"]
        )
    valid_ips = [
        f"0.0.{dice.randrange(70)}.{dice.choice([0, 1, 255])}",
        "255.255.255.255",
        "0.0.0.010",
    ]
    ip = dice.choice(["0.0.0.10"] * 3 + valid_ips * 2 + ["0.0.0.256", "1.2.3", ""])
    amount = dice.choice(
        [5, 5, 120, -5, 0, "007", "+3", 2**50, "12.0", "9" * 20, "1 extra"]
    )
    category = dice.choice(["books", "Books", "茶酒", "café", "café", ""])
    return sale(
        amount, sent, ip, category, product=dice.choice(["a", "b", "c", "ｄ", "😀", ""])
    )


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    message_tables = {
        "recharge_messages": _messages(rng, "recharge-log", 900, _random_recharge),
        "order_messages": _messages(rng, "order-log", 500, _random_sale),
        "topup_messages": _messages(rng, "topup-log", 500, _random_topup),
    }
    saved_offsets = [
        (
            group,
            topic,
            partition,
            offset + rng.choice([0, 1, 2**20]),
            rng.choice(START_TIMES),
        )
        for group in ("tap", "audit", "a-report")
        for topic, partition, offset, *_ in rng.sample(
            [*itertools.chain(*message_tables.values())], 9
        )
    ]
    provinces = ["100 旧", "", "101", "102\t甲", " 103 乙", "100 新 x", "104 新 "]
    provinces += [f"{code} 省{code}" for code in range(105, 116)]
    endpoints = [256 * rng.randrange(64) + rng.choice([0, 255]) for _ in range(10)]
    bounds = [sorted(pair) for pair in zip(endpoints[::2], endpoints[1::2])]
    ip_ranges = [
        range_line(low, high, f"省{105 + n}")
        for n, (low, high) in enumerate(bounds * 2)
    ]
    ip_ranges += [
        range_line(10, 10, "新"),
        range_line(2**32 - 9, 2**32 - 1, "末"),
        "",
        "a|b|c|d|e|f|g",
    ]
    ip_ranges += [
        range_line(9, 8, "x"),
        range_line(1, 2**32, "x"),
        range_line(1, 2, ""),
        "-|-|1|2",
    ]
    activity_rows = [
        (
            n // 2,
            rng.choice([1, 1, 2, 3, None]),
            rng.choice(["view", "view", "VIEW", "add_to_cart", "pay", None]),
            rng.choice(["/", "/ ", "/" + "长" * 2000, None]),
            rng.choice(["新", "新 ", "", None]),
            rng.choice([_random_time(rng), _random_time(rng), None]),
        )
        for n in range(300)
    ]
    return {
        **message_tables,
        "saved_offsets": [
            *saved_offsets,
            *saved_offsets[:3],
            ("audit", "refund-log", 0, 7, START_TIMES[0]),
        ],
        "order_log_lines": [
            ("old.log", n, _random_sale(rng, _random_time(rng))) for n in range(40)
        ],
        "text_lines": list(
            enumerate(["", " ", " a  b  ", "a\tb A", "a b 　", "a a", ""])
        ),
        "province_lines": list(enumerate(provinces, start=1))[::-1],
        "ip_range_lines": list(enumerate(ip_ranges, start=1))[::-1],
        "activity_log": activity_rows,
    }
