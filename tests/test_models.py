"""Model tests: brute-force references, baseline comparisons on holdout data, and data leakage."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tests.compare import query_records
from tests.rows import after_noon, make_df, messages, sale, topup, values
from tillstream.feeds.recharges import read_named_orders
from tillstream.feeds.sales import valid_sales
from tillstream.feeds.topups import read_topups, valid_topups
from tillstream.models.anomalies import (
    fit_baseline,
    aggregate_province_hours,
    score_hours,
)
from tillstream.models.baskets import frequent_product_sets, find_frequent_itemsets
from tillstream.models.failure_risk import recharge_failure_model
from tillstream.models.forecast import (
    forecast_orders,
    count_hourly_orders,
    recharge_volume_forecast,
)
from tillstream.models.lapse_risk import (
    get_active_days,
    score_lapses,
    topup_lapse_model,
    train_lapse_model,
)
from tillstream.models.segments import phone_segments, segment_phones


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize("data", ["small_dir", "medium_dir", "awkward_dir"])
def test_frequent_itemsets_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    baskets = query_records(
        data_dir,
        "SELECT list(DISTINCT product) FROM shop_sales WHERE amount > 0 AND product <> '' "
        "GROUP BY ip, left(order_time, 10)",
    )
    min_count = max(3, math.ceil(len(baskets) / 1000))
    expected = []
    for size in itertools.count(2):
        subsets = (itertools.combinations(sorted(items), size) for (items,) in baskets)
        counts = Counter(itertools.chain.from_iterable(subsets))
        itemsets = [
            (" ".join(s), size, n, n / len(baskets))
            for s, n in counts.items()
            if n >= min_count
        ]
        if not itemsets:
            break
        expected += itemsets
    assert values(frequent_product_sets(spark, data_dir)) == sorted(expected) != []


def test_itemset_at_exactly_min_support_is_frequent(spark):
    baskets = [("a", "b")] * 7 + [("a", "c")] * 6 + [("c",)] * 6987
    orders = [
        sale(ip=n, product=item) for n, basket in enumerate(baskets) for item in basket
    ]
    assert values(find_frequent_itemsets(valid_sales(messages(spark, *orders)))) == [
        ("a b", 2, 7, 0.001)
    ]


@pytest.mark.parametrize("products", [120, 800])
def test_large_shared_ip_basket_counts_toward_support(spark, products):
    pairs = [(f"a{n:03d}", f"b{n:03d}") for n in range(products // 2)]
    baskets = [*pairs, *pairs, [*itertools.chain(*pairs)]]
    orders = [
        sale(ip=n, product=item) for n, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(valid_sales(messages(spark, *orders)))
    assert values(itemsets_df, "products", "baskets") == [
        (" ".join(pair), 3) for pair in pairs
    ]


@pytest.mark.parametrize("data", ["small_dir", "medium_dir", "awkward_dir"])
def test_segments_converge_and_beat_quadrant_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    phones = phone_segments(spark, data_dir).toPandas().sort_values("phone")
    sql = "SELECT phone, ln(count(*)), ln(avg(amount)) FROM topups WHERE amount > 0 GROUP BY phone"
    points = phones[["log_count", "log_mean"]]
    assert np.allclose(
        points, [row[1:] for row in sorted(query_records(data_dir, sql))]
    )

    centroids = phones.groupby("segment")[["centre_count", "centre_mean"]].first()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        centroids, points.groupby(phones.segment).mean(), atol=0.02, rtol=0
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == phones.segment).all()
    quadrants = points.groupby([points[axis] > points[axis].mean() for axis in points])
    assert (
        distances.min(axis=1).sum()
        <= ((points - quadrants.transform("mean")) ** 2).sum().sum()
    )


@pytest.mark.parametrize(
    ("amounts", "segments"), [("5 5 5", 1), ("5 9 9", 2), ("1 2 3 4 99", 4)]
)
def test_segment_count_is_distinct_point_count_capped_at_four(spark, amounts, segments):
    payloads = [topup(amount, phone=n) for n, amount in enumerate(amounts.split())]
    actual = values(segment_phones(valid_topups(messages(spark, *payloads))), "segment")
    assert {segment for (segment,) in actual} == set(range(segments))


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_failure_model_beats_province_mean_baseline_on_holdout(spark, request, data):
    data_dir = request.getfixturevalue(data)
    columns = ["topic", "partition_id", "msg_offset", "code", "outcome", "is_past"]
    sql = (
        "SELECT DISTINCT topic, partition_id, msg_offset, coalesce(province_code, '?'), "
        "1 - success, arrived_at < '2024-03-04' FROM recharges"
    )
    orders = pd.DataFrame(query_records(data_dir, sql), columns=columns)
    train = orders[orders.is_past]
    predictions = recharge_failure_model(spark, data_dir).toPandas()
    holdout = orders[~orders.is_past].merge(predictions, "outer", validate="one_to_one")
    assert (holdout.failed == holdout.outcome).all() and holdout.probability.between(
        0, 1
    ).all()
    baseline = holdout.code.map(train.groupby("code").outcome.mean()).fillna(
        train.outcome.mean()
    )
    labels = holdout.failed
    assert area_under_roc(labels, holdout.probability) > area_under_roc(
        labels, baseline
    )


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_lapse_model_beats_idle_days_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = query_records(
        data_dir,
        r"""SELECT phone, min(age) FILTER (age >= 1) AS idle, (min(age) >= 1)::INT
        FROM (SELECT phone, DATE '2024-02-06' - try_strptime(day, '%Y-%m-%d')::DATE AS age
              FROM topups WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d'))
        WHERE age BETWEEN -29 AND 60 GROUP BY phone HAVING idle IS NOT NULL""",
    )
    result_df = topup_lapse_model(spark, data_dir)
    assert values(result_df, "phone", "idle_days", "lapsed") == sorted(expected)
    phones = result_df.toPandas()
    baseline_auc = area_under_roc(phones.lapsed, phones.idle_days)
    assert area_under_roc(phones.lapsed, phones.probability) > baseline_auc


def test_lapse_model_has_no_leakage_from_cutoff_onward(spark, medium_dir, tmp_path):
    cutoff = datetime.date(2024, 2, 6)
    days_df = get_active_days(read_topups(spark, medium_dir))
    probabilities = []
    for name, input_df in (
        ("all", days_df),
        ("past", days_df.where(col("date") < cutoff)),
    ):
        train_lapse_model(input_df, cutoff, str(tmp_path / name))
        scored_df = score_lapses(input_df, cutoff, str(tmp_path / name))
        probabilities.append(dict(values(scored_df, "phone", "probability")))
    assert probabilities[0] == pytest.approx(probabilities[1])


@pytest.mark.parametrize("data", ["small_dir", "medium_dir", "large_dir"])
def test_forecast_beats_hour_of_day_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT province, hour, count(*) FROM recharges WHERE real_hour IS NOT NULL GROUP BY ALL"
    counts = {(province, hour): n for province, hour, n in query_records(data_dir, sql)}
    baseline = defaultdict(float)
    for (province, hour), order_count in counts.items():
        if "2024022200" <= hour <= "2024030423":
            baseline[province, hour[8:]] += order_count / 12
    rows = recharge_volume_forecast(spark, data_dir).collect()
    hours = [f"2024030{day}{hour:02d}" for day in (5, 6) for hour in range(24)]
    provinces = {province for province, _ in baseline}
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(provinces, hours)
    )
    assert all(
        row.actual == counts.get(row[:2], 0) and row.forecast >= 0 for row in rows
    )
    sse = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert sse < sum(
        (baseline[row.province, row.hour[8:]] - row.actual) ** 2 for row in rows
    )


def test_forecast_has_no_leakage_from_forecast_horizon(spark, small_dir):
    hourly_df = count_hourly_orders(read_named_orders(spark, small_dir))
    training_window = datetime.date(2024, 2, 22), datetime.date(2024, 3, 4)
    with_future, without_future = (
        [row[-1] for row in values(forecast_orders(input_df, *training_window))]
        for input_df in (hourly_df, hourly_df.where("hour < '2024030500'"))
    )
    assert with_future == pytest.approx(without_future)


def hour_of(number: int) -> str:
    return f"{after_noon(hours=number - 12):%Y%m%d%H}"


def score_synthetic_traffic(
    spark, anomalies: dict[int, tuple[int, float, int]], delay_days: int = 0
) -> list:
    """Score ten days of steady synthetic traffic plus one order timestamped by a reset clock.

    ``anomalies`` maps an hour index to the (order count, failure rate, latency multiplier) to
    inject. Rows are returned in descending score order, with ``is_stray`` rows last.
    """
    rng = random.Random(11)
    rows = [
        ("甲", "2001010100", 1, "20010101000000000", "", after_noon(days=delay_days))
    ]
    for number in range(240):
        hour = hour_of(number)
        arrived_at = after_noon(hours=number - 12, days=delay_days)
        order_count, failure_rate, slowdown = anomalies.get(
            number, (rng.randint(32, 48), 0.1, 1)
        )
        for _ in range(order_count):
            notify_time = f"{hour}00{slowdown * rng.randint(500, 3000):05d}"
            success = int(rng.random() > failure_rate)
            rows.append(
                ("甲", hour, success, f"{hour}0000000", notify_time, arrived_at)
            )
    schema = (
        "province string, hour string, success bigint, request_id string, notify_time string, "
        "arrived_at timestamp_ntz"
    )
    hourly_df = aggregate_province_hours(make_df(spark, rows, schema))
    return (
        score_hours(hourly_df, fit_baseline(hourly_df))
        .orderBy("is_stray", desc("score"))
        .collect()
    )


def test_injected_anomalies_score_highest_and_are_flagged(spark):
    anomalies = {
        30: (0, 0.1, 1),
        77: (200, 0.1, 1),
        120: (40, 0.7, 1),
        200: (40, 0.1, 8),
    }
    *scored, stray_row = score_synthetic_traffic(spark, anomalies | {100: (3, 0.1, 8)})
    assert len(scored) == 240
    assert {row.hour for row in scored[:5]} == set(map(hour_of, [*anomalies, 100]))
    assert [row.is_anomaly for row in scored[:6]] == [True] * 5 + [False]
    assert (stray_row.hour, stray_row.is_stray, stray_row.is_anomaly) == (
        "2001010100",
        True,
        False,
    )
    latency_scores = {row.hour: row.latency_score for row in scored}
    assert 1 < latency_scores[hour_of(100)] < latency_scores[hour_of(200)]


def test_low_and_zero_traffic_days_score_highest(spark):
    outages = dict.fromkeys(range(72, 96), (1, 1.0, 1)) | dict.fromkeys(
        range(144, 168), (0, 0, 1)
    )
    scored = score_synthetic_traffic(spark, outages)
    assert {row.hour for row in scored[:48]} == set(map(hour_of, outages))
    assert [row.is_anomaly for row in scored[:49]] == [True] * 48 + [False]


def test_backfilled_logs_are_scored(spark):
    scored = score_synthetic_traffic(spark, {77: (200, 0.1, 1)}, delay_days=30)
    assert len(scored) == 264 and scored[0].hour == hour_of(77)
