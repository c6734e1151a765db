"""Tests for the forward algorithm against brute-force segmentation, and for held-out accuracy."""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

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
from tillstream.llm.language import LanguageModel, document_languages
from tillstream.llm.lattice import Lattice, PieceTrie
from tillstream.llm.words import to_code_points

PIECES = ["a", "b", "ab", "ba", "aba", "bab", "abab", "cc", "bcca"]
WORDS = ["abababab", "abccab", "xabx", "ccc", "b"]


def enumerate_segmentations(word: str) -> Iterator[list[int]]:
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in PIECES or size == 1:
            piece_id = [*PIECES, word[:size]].index(word[:size])
            yield from (
                [piece_id, *rest] for rest in enumerate_segmentations(word[size:])
            )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(9).dirichlet(np.ones(len(PIECES) + 1), size=2)
    lattice = Lattice(PieceTrie(PIECES), *to_code_points(pa.array(WORDS)))
    models = np.array([0, 1, 0, 1, 1])
    occurrences = np.array([3, 1, 2, 5, 7])
    expected_counts = np.zeros_like(probabilities)
    for word_idx, (word, model) in enumerate(zip(WORDS, models)):
        paths = [
            (path, math.prod(probabilities[model, path]))
            for path in enumerate_segmentations(word)
        ]
        total_prob = sum(path_prob for _, path_prob in paths)
        log_likelihood = lattice.log_likelihoods(np.log(probabilities[model]))[word_idx]
        assert log_likelihood == pytest.approx(math.log(total_prob))
        for path, path_prob in paths:
            np.add.at(
                expected_counts[model],
                path,
                occurrences[word_idx] * path_prob / total_prob,
            )
    actual_counts = lattice.expected_counts(np.log(probabilities), models, occurrences)
    assert actual_counts == pytest.approx(expected_counts)


def test_identifies_language_of_held_out_sample_documents(spark, medium_dir):
    true_labels = dict(sample(medium_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    languages = [("en", "de")[n % 2] for n in range(40)]
    rows = [
        (
            n,
            prose(n, 30, lang).upper(),
            "leak" if zlib.crc32(b"%d" % n) % 4 == 2 else lang,
        )
        for n, lang in enumerate(languages)
    ]
    predictions_df = document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert values(predictions_df, "doc_id", "lang_pred") == list(enumerate(languages))


def test_handles_edge_case_texts_and_tied_scores(spark):
    training_rows = [
        (0, "ab", "b"),
        (1, "ab", "a"),
        (2, "12", "c"),
        (3, None, "d"),
        (4, "cc", None),
    ]
    model = LanguageModel.fit(table(spark, "documents", training_rows * 2), PIECES)
    assert model.languages == ["a", "b"]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "\u0301 12"]), "score lang_pred word"
    )
    actual = [
        row[1:] for row in values(model.identify(docs), "doc_id", "lang_pred", "score")
    ]
    assert actual == [("und", 0)] * 6 + [("a", 0.5)] * 3 + [("und", 0)]
    assert values(model.identify(documents(spark, [None])), "lang_pred") == [("und",)]


def test_language_is_undetermined_without_training_data(spark):
    model = LanguageModel.fit(documents(spark, []), PIECES)
    assert values(model.identify(documents(spark, ["ab"])), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert values(model.identify(documents(spark, []))) == []
