"""Test approximate aggregates against exact results, including inputs beyond sketch capacity."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.compare import query_records
from tillstream.jobs.active_phones import (
    approx_distinct_phones,
    estimate_phones_per_period,
    store_daily_sketches,
)
from tillstream.plans.estimates import (
    approx_frequent_words,
    approx_latency_quantiles,
    estimate_frequent_words,
    estimate_latency_quantiles,
)
from tillstream.session import session_settings
from tillstream.sinks.folders import SnapshotFolder
from tillstream.streaming.sales_monitor import approx_stream_buyers


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_and_estimates(result_df, exact, slack):
    estimates = {tuple(row[:2]): row[2:] for row in result_df.collect()}
    assert estimates.keys() == {row[:2] for row in exact}
    for *key, count, distinct in exact:
        assert estimates[tuple(key)] == (
            count,
            pytest.approx(distinct, rel=0.05, abs=slack),
        )


def assert_within_half_a_percent_of_rank(row, sorted_latencies):
    size = len(sorted_latencies)
    assert row.timed == size
    for quantile, estimate in (
        (0.5, row.p50_ms),
        (0.9, row.p90_ms),
        (0.99, row.p99_ms),
    ):
        min_rank = max(math.floor((quantile - 0.005) * size), 1)
        max_rank = min(math.ceil((quantile + 0.005) * size) + 1, size)
        assert (
            sorted_latencies[min_rank - 1] <= estimate <= sorted_latencies[max_rank - 1]
        )


def assert_heavy_hitters(result_df, counts):
    estimates = dict(result_df.collect())
    total = sum(counts.values())
    assert estimates.keys() >= {
        word for word, count in counts.items() if count >= 0.002 * total
    }
    for word, estimate in estimates.items():
        assert counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.001 * total


def test_distinct_phones(spark, data_dir):
    level_queries = [
        f"SELECT '{level}', {period}, count(*), count(DISTINCT phone) FROM topups GROUP BY 2"
        for level, period in (("day", "day"), ("month", "month"), ("all", "'all'"))
    ]
    exact = query_records(data_dir, " UNION ALL ".join(level_queries))
    assert_counts_and_estimates(approx_distinct_phones(spark, data_dir), exact, slack=2)


def test_daily_sketches_have_bounded_size_and_merge_without_double_counting(
    spark, tmp_path
):
    topups_df = spark.range(600_000).selectExpr(
        "concat('2024-03-0', id div 200000 + 1) AS day", "string(id % 300000) AS phone"
    )
    store = SnapshotFolder(spark, str(tmp_path))
    store_daily_sketches(topups_df, store)
    assert max(len(row.summary) for row in store.read().collect()) < 17_000
    exact = [("day", f"2024-03-0{day}", 200_000, 200_000) for day in (1, 2, 3)]
    exact += [("month", "2024-03", 600_000, 300_000), ("all", "all", 600_000, 300_000)]
    assert_counts_and_estimates(
        estimate_phones_per_period(store.read()), exact, slack=2
    )


def test_streaming_distinct_buyers(spark, data_dir):
    exact = query_records(
        data_dir,
        "SELECT left(order_time, 8), province, count(*), count(DISTINCT ip) "
        "FROM located_sales GROUP BY 1, 2",
    )
    assert_counts_and_estimates(approx_stream_buyers(spark, data_dir), exact, slack=3)


def test_latency_quantiles(spark, data_dir):
    latencies_by_province = defaultdict(list)
    sql = "SELECT latency_ms, province FROM recharges WHERE latency_ms >= 0"
    latency_records = query_records(data_dir, sql)
    for latency, province in sorted(latency_records):
        latencies_by_province[province].append(latency)
        latencies_by_province[None].append(latency)
    rows = approx_latency_quantiles(spark, data_dir).collect()
    assert len(rows) == len(latencies_by_province)
    for row in rows:
        assert_within_half_a_percent_of_rank(row, latencies_by_province[row.province])


def test_latency_quantiles_beyond_sketch_capacity(spark):
    orders_df = spark.range(0, 600_000, numPartitions=100).selectExpr(
        "'甲' AS province",
        "'20240301120000000' AS request_id",
        "format_string('2024030112%02d%05d', id div 60000, id % 60000) AS notify_time",
    )
    for row in estimate_latency_quantiles(orders_df).collect():
        assert_within_half_a_percent_of_rank(row, range(600_000))


def test_frequent_words(spark, data_dir):
    counts = dict(
        query_records(data_dir, "SELECT value, count(*) FROM words GROUP BY 1")
    )
    assert_heavy_hitters(approx_frequent_words(spark, data_dir), counts)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_frequent_words_beyond_sketch_capacity(spark, adaptive):
    word = expr(
        "CASE WHEN id % 500 < 9 THEN id % 500 WHEN id % 1001 = 0 THEN 9 ELSE -id END"
    )
    lines_df = spark.range(0, 400_000, numPartitions=4).select(
        word.cast("string").alias("line")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_heavy_hitters(
            estimate_frequent_words(lines_df),
            dict(lines_df.groupBy("line").count().collect()),
        )
