"""Test that physical plans keep the properties the jobs rely on at scale."""

import re

import pytest
from tillstream.queries import find_queries
from tillstream.session import session_settings

QUERIES = find_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("feeds|plans", query.__module__)
]
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name: str) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_python_udfs_cross_joins_and_repeated_json_parsing(plan, name):
    plan_text = plan(name)
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_text)
    json_scans = re.findall(
        r"FileScan.*/(recharge|topup)_messages.*payload:string", plan_text
    )
    assert plan_text.count("from_json(") <= len(json_scans) == len(set(json_scans))


@pytest.mark.parametrize("name", ["topic_progress", "offset_gap_audit"])
def test_offset_reports_prune_payload_column(plan, name):
    assert "payload" not in plan(name)


@pytest.mark.parametrize(
    "name", ["recharge_hourly", "sales_by_ip", "topup_monthly_avg"]
)
def test_business_reports_read_only_payload_column(plan, name):
    assert "ReadSchema: struct<payload:string>" in plan(name)


def test_start_offset_filters_are_pushed_down(plan):
    pushed_filters = re.findall(
        r"PushedFilters: (.*?), ReadSchema", plan("source_from_offsets")
    )
    assert len(pushed_filters) == 3 and all(
        "GreaterThanOrEqual(msg_offset" in scan for scan in pushed_filters
    )


@pytest.mark.parametrize("name", ["topup_top_phones", "top_products_by_province"])
def test_top_k_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit.*Partial", plan(name))
