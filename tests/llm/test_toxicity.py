"""Test held-out accuracy and how identity swaps affect false positives. Insults are synthetic."""

import zlib

import numpy as np

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.rows import values
from tillstream.llm.toxicity import ToxicityModel, ToxicitySettings, document_toxicity


def make_biased_examples(spark):
    """Build training data where two identity terms occur only in toxic texts, some with no insult."""
    groups = ["Muslim", "gay"]
    toxic = [
        f"{prose(n, 6)} {groups[n % 2]} {'nitwit' * (n % 3 > 0)}" for n in range(60)
    ]
    toxic += [f"{prose(n, 6)} nitwit" for n in range(60, 100)]
    texts = toxic + [prose(n, 8) for n in range(100, 600)]
    labels = [(n, None, int(n < len(toxic))) for n in range(len(texts))]
    return documents(spark, texts), table(spark, "labels", labels)


def test_identity_swaps_remove_false_positives_and_keep_true_positives(spark):
    neutral_texts = [f"my {group} friend" for group in ("muslim", "gay", "hindu")]
    eval_df = documents(spark, [*neutral_texts, "you nitwit"])
    baseline_scores, debiased_scores = (
        [score for _, score in values(model.score(eval_df), "doc_id", "score")]
        for settings in (ToxicitySettings(fairness=0), ToxicitySettings())
        for model in [ToxicityModel.fit(*make_biased_examples(spark), settings)]
    )
    assert [score >= 0.5 for score in baseline_scores] == [True, True, False, True]
    assert [score >= 0.5 for score in debiased_scores] == [False, False, False, True]
    assert max(debiased_scores[:3]) - min(debiased_scores[:3]) < 0.02


def test_classifies_held_out_sample_documents_accurately(spark, large_dir):
    true_labels = dict(sample(large_dir, "labels", "doc_id", "toxic"))
    rows = document_toxicity(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.01 and recall >= 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [n for n in range(300) if zlib.crc32(b"%d" % n) % 5 == 0]
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, "nitwit") for n in held_out],
        labels=[(n, 0, 1) for n in held_out],
    )
    assert set(values(document_toxicity(spark, data_dir), "score")) == {(0.5,)}


def test_handles_edge_case_texts_and_labels_when_downsampling(spark):
    docs_df, labels_df = make_biased_examples(spark)
    bad_rows = [(0, 1, None), (0, 1, 0), (200, 1, 7), (None, 1, 1), (-1, 1, 1)]
    bad_labels_df = table(spark, "labels", bad_rows)
    conflicting_df = with_conflicting_columns(
        labels_df.union(bad_labels_df), "text label word"
    )
    model = ToxicityModel.fit(
        docs_df.union(docs_df), conflicting_df, ToxicitySettings(most_examples=300)
    )
    eval_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "so long " * 40_000 + "NITWIT!"]), "score"
    )
    predictions = [
        predicted
        for _, predicted in values(model.score(eval_df), "doc_id", "predicted")
    ]
    assert predictions == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert values(
        model.score(table(spark, "documents", [(None, None)])), "predicted"
    ) == [(0,)]


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    assert values(document_toxicity(spark, write_corpus(tmp_path))) == []
