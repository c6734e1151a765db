"""Tests for detecting verbatim and reparameterised benchmark leaks, using synthetic questions."""

import re

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    prose,
    sample,
    table,
    with_conflicting_columns,
)
from tests.rows import values
from tillstream.llm.decontamination import (
    benchmark_contamination,
    find_leaks,
    flag_contamination,
)
from tillstream.operators.lookups import BROADCAST_LIMIT_SETTING
from tillstream.session import session_settings

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {4} to the market. "
    "How much farther does {0} walk than {1} when {5} goes there and back?"
)
QUESTION = QUESTION_TEMPLATE.format("Tom", "Anna", 7, 3, "km", "he")


def test_flags_reparameterised_questions_only_with_consistent_substitutions(spark):
    expected = {
        QUESTION: False,
        QUESTION.upper(): False,
        QUESTION.lower().replace(" ", ",\n "): False,
        QUESTION_TEMPLATE.format(
            "Mary Jane", "Élodie", "1,200.5", "twelve", "miles", "she"
        ): True,
        QUESTION_TEMPLATE.format("Anna", "Tom", 3, 7, "km", "he"): True,
        QUESTION_TEMPLATE.format("Tom", "Tom", 7, 7, "km", "he"): None,
        QUESTION.replace("does Tom", "does Max").replace("than Anna", "than Eve"): None,
        QUESTION.replace("walk", "drive"): False,
        "Tom pays 7 dollars for tea and Anna pays 3 dollars. How much more does Tom pay?": None,
        " ".join(QUESTION.split()[:12]): None,
        " ".join(QUESTION.split()[:13]): False,
    }
    docs = documents(spark, (f"{prose(1)} {text} {prose(2)}" for text in expected))
    flagged_df = flag_contamination(docs, table(spark, "benchmark", [(7, QUESTION)]))
    assert values(flagged_df, "doc_id", "contaminated", "reparameterised") == [
        (n, reparameterised is not None, reparameterised)
        for n, reparameterised in enumerate(expected.values())
    ]


def test_locates_leaks_and_requires_full_match_for_short_or_numeric_items(spark):
    items = enumerate(
        [QUESTION, "What is the capital of Peru?", "2 3 5 7 11 13", "Why not"], 1
    )
    texts = [
        f"{prose(1, 20_000)} {QUESTION}",
        "Quiz: what is the capital of Chad",
        "what is the capital",
        "primes 2, 3, 5, 7, 11, 13",
        "1 2 3 4 5 6 7 8 9, why not",
    ]
    leaks_df = find_leaks(documents(spark, texts), table(spark, "benchmark", items))
    assert values(leaks_df) == [
        (0, 1, 20_001, 28, 1.0, 1.0, False),
        (1, 2, 2, 6, 1.0, 1.0, True),
        (3, 3, 2, 6, 1.0, 1.0, False),
    ]


def test_sample_contamination_matches_substring_search(spark, medium_dir):
    items = [text for (text,) in sample(medium_dir, "benchmark", "text")]
    texts = sample(medium_dir, "documents", "doc_id", "text")
    expected = [(doc_id, sum(item in text for item in items)) for doc_id, text in texts]
    flagged_df = benchmark_contamination(spark, medium_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(flagged_df)
    )
    assert values(flagged_df, "doc_id", "n_items") == expected and any(
        n for _, n in expected
    )


def test_handles_edge_case_and_duplicate_rows_without_broadcast(spark):
    docs = with_conflicting_columns(
        documents(spark, [QUESTION * 2, *EDGE_CASE_TEXTS]), "key words place item_id"
    )
    benchmark_df = table(
        spark, "benchmark", [(5, QUESTION), (4, QUESTION), (1, None), (None, "")]
    )
    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_conf):
        flagged_df = flag_contamination(
            docs.union(docs),
            with_conflicting_columns(benchmark_df, "doc_id width form"),
        )
        assert "Broadcast" not in physical_plan(flagged_df)
        clean_rows = [
            (n + 1, False, 0, None, None, None) for n in range(len(EDGE_CASE_TEXTS))
        ]
        assert values(flagged_df) == sorted(
            [(0, True, 1, 4, 1.0, False), *clean_rows] * 2
        )


def test_handles_empty_tables_and_null_doc_id(spark):
    empty_benchmark_df = table(spark, "benchmark", [])
    benchmark_df = table(spark, "benchmark", [(1, QUESTION)])
    assert values(
        flag_contamination(documents(spark, [QUESTION]), empty_benchmark_df), "n_items"
    ) == [(0,)]
    assert values(flag_contamination(documents(spark, []), benchmark_df)) == []
    null_id_docs = table(spark, "documents", [(None, QUESTION)])
    assert values(
        flag_contamination(null_id_docs, benchmark_df), "doc_id", "contaminated"
    ) == [(None, False)]
