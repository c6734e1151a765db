"""Tests for line deduplication against the reference SQL, with broadcast and sharded indexes."""

from importlib import resources

import duckdb
import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.rows import values
from tillstream.llm.line_dedup import LineIndex, deduplicated_lines
from tillstream.llm.perfect_hash import PerfectHash
from tillstream.operators.lookups import BROADCAST_LIMIT_SETTING
from tillstream.session import session_settings
from tillstream.sources.tables import table_path

REFERENCE_SQL = (
    resources.files("tillstream.llm") / "sql" / "deduplicated_lines.sql"
).read_text()
FOOTER = "Twenty code points é"


@pytest.fixture(params=["in place", "at the shards"])
def probing(request, spark, monkeypatch):
    monkeypatch.setattr("tillstream.llm.line_dedup.PROBES_PER_TASK", 200)
    conf = {BROADCAST_LIMIT_SETTING: "-1"} if request.param == "at the shards" else {}
    with session_settings(spark, conf):
        yield


def run_reference_sql(data_dir: str) -> list[tuple]:
    relation = duckdb.connect().read_parquet(table_path(data_dir, "documents"))
    return sorted(relation.query("documents", REFERENCE_SQL).fetchall())


@pytest.mark.parametrize("count", [0, 1, 33, 50_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(2).integers(2**64, size=(count, 2), dtype=np.uint64)
    keys[: count // 2, 0] = 0
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * count + 512


def test_sample_matches_reference_sql(spark, medium_dir, probing):
    assert values(deduplicated_lines(spark, medium_dir)) == run_reference_sql(
        medium_dir
    )


def test_edge_case_texts_and_skewed_lines_match_reference_sql(spark, tmp_path, probing):
    variants = [FOOTER.upper(), f"\x0b {FOOTER.lower()}\r", f"\xa0{FOOTER}", FOOTER[1:]]
    texts_with_footer = [
        f"{FOOTER}\nline {n % 400} that two or three share\n\n{FOOTER}"
        for n in range(1000)
    ]
    texts = (
        EDGE_CASE_TEXTS * 3
        + variants * 2
        + [FOOTER[1:], "\n" * 50_000]
        + texts_with_footer
    )
    data_dir = write_corpus(tmp_path, documents=enumerate(texts, start=-5))
    assert values(deduplicated_lines(spark, data_dir)) == run_reference_sql(data_dir)


def test_largest_doc_id_keeps_line_and_duplicate_rows_count_once(spark, probing):
    rare_line = "only two documents hold this"
    rows = [
        (1, f"{FOOTER}\n{rare_line}"),
        (1, f"{FOOTER}\n{rare_line}"),
        (None, FOOTER),
        (3, rare_line),
    ]
    docs = table(spark, "documents", [*rows, (9, f"{FOOTER}\n{FOOTER}", "en")])
    docs = with_conflicting_columns(docs, "n_dropped hash shard line_no")
    cleaned_df = LineIndex.build(docs).drop_common_lines(docs)
    assert values(cleaned_df, "doc_id", "text", "n_dropped", "lang", "hash") == [
        (None, "", 1, None, "clash"),
        (1, rare_line, 1, None, "clash"),
        (1, rare_line, 1, None, "clash"),
        (3, rare_line, 0, None, "clash"),
        (9, f"{FOOTER}\n{FOOTER}", 0, "en", "clash"),
    ]


def test_empty_table_returns_no_rows(spark, probing):
    docs = documents(spark, [])
    assert values(LineIndex.build(docs).drop_common_lines(docs)) == []


def test_small_index_is_probed_once_without_join_or_shuffle(spark, small_dir):
    plan = physical_plan(deduplicated_lines(spark, small_dir).filter("n_dropped > 0"))
    assert (
        "Exchange" not in plan
        and "Join" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
