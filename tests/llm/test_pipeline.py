"""Tests that each pipeline stage passes its filtered output to the next stage."""

import pytest

from corpus_pipeline import STAGES, keep_known_languages, run
from tests.llm.texts import (
    documents,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.rows import values
from tillstream.llm.corpus import stored

FOOTER = prose(50, 55)
BENCHMARK_ITEM = prose(51, 20)
TEXTS = {
    1: None,
    2: "",
    3: "12 34 !",
    4: f"{prose(4)}\n{FOOTER}",
    5: prose(4).upper(),
    6: FOOTER,
    7: f"{prose(7)} {BENCHMARK_ITEM}",
    8: prose(8, 30_000),
    9: f"{prose(8, 30_000)} and a little more",
    10: f"{prose(10)}\n{FOOTER}",
}
ROWS = [(n, text, "en", None, None) for n, text in TEXTS.items()]
ROWS += [
    (11, prose(11, 60, "de"), "de", "site", 1),
    (12, prose(12, 60, "de"), None, "site", 1),
]


def test_stages_drop_expected_docs_and_preserve_extra_columns_and_duplicate_rows(
    spark, tmp_path
):
    data_dir = write_corpus(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    extra_cols = "score lang_pred n_dropped class_id others item_id n_tokens"
    docs = with_conflicting_columns(
        table(spark, "documents", ROWS + ROWS[3:5]), extra_cols
    )
    input_dtypes = docs.dtypes
    expected_doc_ids = {
        "language_id": [4, 4, 5, 5, 6, 7, 8, 9, 10, 11, 12],
        "line_dedup": [4, 4, 5, 5, 7, 8, 9, 10, 11, 12],
        "jaccard_join": [4, 4, 7, 8, 10, 11, 12],
        "decontamination": [4, 4, 8, 10, 11, 12],
    }
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        assert [doc_id for (doc_id,) in values(docs, "doc_id")] == expected_doc_ids[
            name
        ]
    assert set(sum(values(docs, *extra_cols.split()), ())) == {"clash"}
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert [rows_by_id[n].text for n in (4, 10)] == [prose(4), TEXTS[10]]
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    encoded_rows = STAGES[-1][1](spark, docs, data_dir).collect()
    assert len(encoded_rows) == 6 and all(
        row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


def test_run_produces_token_ids_that_decode_to_cleaned_texts(spark, tmp_path):
    encoded_df = run(
        spark, write_corpus(tmp_path, documents=ROWS, benchmark=[(1, BENCHMARK_ITEM)])
    )
    assert values(encoded_df, "doc_id", "lossless") == [
        (n, True) for n in (4, 8, 10, 11, 12)
    ]


@pytest.mark.parametrize(
    ("name", "stage"), STAGES[1:], ids=[name for name, _ in STAGES[1:]]
)
def test_downstream_stages_keep_rows_with_null_text(spark, tmp_path, name, stage):
    result_df = stage(spark, documents(spark, [None, None]), write_corpus(tmp_path))
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 1]


def test_language_filter_without_labels_keeps_texts_with_letters(spark):
    result_df = keep_known_languages(spark, documents(spark, [None, "1", "a"]), "")
    assert values(result_df, "text") == [("a",)]


def test_run_handles_empty_corpus(spark, tmp_path):
    assert values(run(spark, write_corpus(tmp_path))) == []
