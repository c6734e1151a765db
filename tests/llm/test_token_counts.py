"""Test the longest-match automaton against a reference greedy tokenizer."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, documents, sample, with_conflicting_columns
from tests.rows import values
from tillstream.llm.corpus import vocabulary_path
from tillstream.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    document_token_counts,
)
from tillstream.llm.vocabularies import read_sentence_pieces

PIECES = st.sets(st.text("abc", min_size=1, max_size=4), max_size=12)


def tokenize_greedy(word: str, initial: set[str], continuation: set[str]) -> list[str]:
    pieces, start = [], 0
    while start < len(word):
        candidates = (word[start : start + size] for size in range(20, 0, -1))
        piece = next(
            (c for c in candidates if c in (continuation if start else initial)), None
        )
        if piece is None:
            return []
        pieces.append(piece)
        start += len(piece)
    return pieces


def expected_counts(
    text: str | None, initial: set[str], continuation: set[str]
) -> tuple[int, int, int]:
    words = regex.findall(r"[\p{P}\p{S}\p{Han}]|[^\s\p{P}\p{S}\p{Han}]+", text or "")
    counts = [len(tokenize_greedy(word, initial, continuation)) for word in words]
    return len(words), sum(counts) + counts.count(0), counts.count(0)


@settings(max_examples=500, deadline=None, database=None)
@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=9), max_size=20))
def test_counts_match_greedy_tokenizer_for_any_vocabulary(initial, continuation, words):
    automaton = LongestMatchAutomaton(initial, continuation)
    for word in words + [
        prefix + suffix + suffix for prefix in initial for suffix in continuation
    ]:
        assert automaton.count(word) == len(
            tokenize_greedy(word, initial, continuation)
        )


def test_handles_multi_token_failure_transitions_and_unmatched_words():
    pieces = "a abcdx ##b ##c ##cdy ##dz ##yy ##d".split()
    automaton = LongestMatchAutomaton.from_word_pieces(pieces)
    assert [automaton.count(word) for word in ("abcdz", "abcdx", "abcdyy", "b")] == [
        4,
        1,
        0,
        0,
    ]


def test_sample_token_counts_match_reference(spark, small_dir):
    pieces = read_sentence_pieces(vocabulary_path("piece_bpe_32k.model"))
    continuation = {piece for piece in pieces if piece[0] != "▁"}
    initial = {piece[1:] for piece in pieces if piece[0] == "▁"} | {
        p for p in continuation if len(p) == 1
    }
    texts = sample(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *expected_counts(text, initial, continuation))
        for doc_id, text in texts
    ]
    assert values(document_token_counts(spark, small_dir)) == expected


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    initial = {"x", "so", "l", "茶"}
    continuation = {"xxx", "x", "ong"}
    automaton = LongestMatchAutomaton(initial, continuation)
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens result"
    )
    counts_df = count_tokens(docs_df.union(docs_df), automaton)
    expected = [
        (n, *expected_counts(text, initial, continuation))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert values(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown") == sorted(
        expected * 2
    )
    assert values(count_tokens(documents(spark, [None]), automaton), "n_tokens") == [
        (0,)
    ]
    assert values(count_tokens(documents(spark, []), automaton)) == []
