"""Test that every exact query matches its reference SQL definition."""

import pytest

from tests.compare import DEFINITIONS, assert_matches_definition
from tillstream.queries import find_queries

QUERIES = find_queries()


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql_definition(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - DEFINITIONS.keys()))
def test_estimate_or_model_handles_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    QUERIES[name](spark, awkward_dir).collect()
    assert QUERIES[name](spark, empty_dir).collect() == []


STATEFUL_QUERIES = [
    "topup_monitor",
    "topic_archive",
    "stream_recharge_dedup",
    "stream_hourly_close",
    "stream_request_matching",
    "stream_buyer_sessions",
    "stream_topup_limit_alerts",
    "stream_partition_cap",
]


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_result_is_independent_of_batching_and_group_splits(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("tillstream.streaming.replay.MIN_BATCHES", 7)
    monkeypatch.setattr("tillstream.operators.running.ROWS_FOR_ONE_TASK", 4)
    assert_matches_definition(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_result_is_unchanged_without_caching(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df: df)
    assert_matches_definition(QUERIES[name](spark, awkward_dir), name, awkward_dir)
