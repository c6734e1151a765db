"""Tests for text signals against hand-computed values, held-out accuracy, and co-training."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    prose,
    sample,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.rows import values
from tillstream.llm.quality import CoTrainingSettings, document_quality, score_quality
from tillstream.llm.text_signals import SIGNALS, compute_text_signals


def test_computes_signals_for_short_text():
    text = "Go go go 42 $\nend."
    signals = compute_text_signals(pa.array(["go", "", f"{text}\n{text}"]))
    assert not signals[1].any()
    assert dict(zip(SIGNALS, signals[2])) == pytest.approx(
        {
            "letters": 9 / 13,
            "capitals": 1 / 13,
            "digits": 2 / 13,
            "punctuation": 1 / 13,
            "symbols": 1 / 13,
            "word_length": math.log(13 / 6),
            "letterless_words": 2 / 6,
            "sentence_ends": 1 / 6,
            "stuttered_words": 1 / 6,
            "recent_words": 7 / 12,
            "repeated_triples": 4 / 12,
            "repeated_lines": 17 / 37,
        }
    )


def test_co_training_learns_patterns_absent_from_labelled_data(spark):
    # Only all-caps text from one source is labelled low quality. Co-training propagates that label
    # to a second source and then to menus, which must also be detected on an unseen source.
    text_generators = {
        "prose": prose,
        "shouting": lambda n: prose(n).upper(),
        "menu": lambda n: prose(n).replace(" ", " | "),
    }
    page_specs = [
        ("prose", "news", 200),
        ("shouting", "spam", 200),
        ("prose", "news", 100),
    ]
    page_specs += [
        ("shouting", "farm", 150),
        ("menu", "farm", 10),
        ("menu", "spam", 30),
    ]
    page_specs += [("menu", "new", 5), ("prose", "other", 5)]
    pages = [(kind, source) for kind, source, count in page_specs for _ in range(count)]
    rows = [
        (n, text_generators[kind](n), "en", source)
        for n, (kind, source) in enumerate(pages)
    ]
    docs = table(spark, "documents", rows)
    labels_df = table(spark, "labels", [(n, int(n < 200)) for n in range(400)])
    baseline, co_trained = (
        {
            pages[row.doc_id]: row
            for row in score_quality(docs, labels_df, settings).collect()
        }
        for settings in (
            CoTrainingSettings(exchanges=0),
            CoTrainingSettings(per_exchange=60),
        )
    )
    assert (
        baseline["menu", "new"].predicted == 1
        and co_trained["menu", "new"].predicted == 0
    )
    assert (
        baseline["menu", "farm"].metadata_score
        > 0.3
        > co_trained["menu", "farm"].metadata_score
    )
    assert all(
        row.predicted == (kind == "prose") for (kind, _), row in co_trained.items()
    )


def test_classifies_held_out_sample_documents_accurately(spark, large_dir):
    true_labels = dict(sample(large_dir, "labels", "doc_id", "quality"))
    rows = document_quality(spark, large_dir).collect()
    assert len(rows) == len(sample(large_dir, "documents", "doc_id"))
    held_out = [
        (row, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([row.predicted == label for row, label in held_out]) >= 0.99
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) <= 0.01


def test_handles_edge_case_and_duplicate_rows(spark):
    texts = {n: prose(n).upper() if n % 2 else prose(n) for n in range(100, 140)}
    regular_rows = [(n, text, "en", "site", 400) for n, text in texts.items()]
    edge_case_rows = [
        (n, text, None, None, [None, -1, 2**62][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", (regular_rows + edge_case_rows) * 2),
        "score signals label",
    )
    labels = [(n, 1 - n % 2) for n in range(100, 130)] + [
        (100, None),
        (None, 1),
        (0, 0),
        (999, 1),
    ]
    scores = values(
        score_quality(docs, table(spark, "labels", labels)), "doc_id", "score"
    )
    assert (
        len(scores) == 2 * len(regular_rows + edge_case_rows)
        and scores[::2] == scores[1::2]
    )
    assert [score for _, score in scores[:8]] == [0] * 8
    assert all(0 <= score <= 1 for _, score in scores)
    assert all((score >= 0.5) == (n % 2 == 0) for n, score in scores if n >= 100)


def test_handles_empty_labels_and_empty_corpus(spark, tmp_path):
    scored_df = score_quality(
        table(spark, "documents", [(None, "a")]), table(spark, "labels", [])
    )
    assert values(scored_df, "score") == [(0.5,)]
    assert values(document_quality(spark, write_corpus(tmp_path))) == []
