"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import hashlib
import random

import pytest
import tiktoken

from tests.llm.texts import EDGE_CASE_TEXTS, documents, sample, with_conflicting_columns
from tests.rows import values
from tillstream.llm.byte_bpe import MULTILINGUAL_RANKS, ByteBpe, document_bpe_round_trip
from tillstream.llm.corpus import vocabulary_path
from tillstream.llm.vocabularies import read_ranks
from tillstream.session import session_settings

# The GPT-2 split pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_ranks(vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    ranks = read_ranks(vocabulary_path(MULTILINGUAL_RANKS))
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def generate_random_texts(count: int) -> list[str]:
    """Generate texts from edge-case fragments and a wide range of Unicode characters."""
    rng = random.Random(6)
    fragments = [
        *"    \n\n\r\t\x1c\x85\xa0\u3000aé1'.-😀茶",
        "'s",
        "'LL",
        "aaa",
        "<|endoftext|>",
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    return [
        "".join(
            rng.choices(
                fragments + [*map(chr, rng.sample(code_points, 9))], k=rng.randrange(40)
            )
        )
        for _ in range(count)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_digests_match_tiktoken(spark, small_dir, expected_ids):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text in sample(small_dir, "documents", "doc_id", "text")
        for ids in [expected_ids(text)]
    ]
    assert values(document_bpe_round_trip(spark, small_dir)) == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    texts = EDGE_CASE_TEXTS + generate_random_texts(3000) + ["again", "again"]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids decoded_text")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        decoded_df = tokenizer.decode(tokenizer.encode(docs))
        actual = values(decoded_df, "doc_id", "token_ids", "decoded_text")
    assert actual == [
        (n, expected_ids(text), text or "") for n, text in enumerate(texts)
    ]


def test_token_offsets_match_whole_text_encoding(spark):
    english_bpe = ByteBpe.from_json(vocabulary_path("byte_bpe_50k.json"))
    encoded_df = english_bpe.encode(documents(spark, generate_random_texts(300)))
    actual = values(encoded_df, "text", "token_ids", "token_starts", "token_ends")
    for text, ids, starts, ends in actual:
        expected = english_bpe.tokenizer.encode(text)
        assert (ids, list(zip(starts, ends))) == (expected.ids, expected.offsets)


def test_decode_preserves_partial_utf8_bytes_and_replaces_unknown_ids(spark, tokenizer):
    ranks = read_ranks(vocabulary_path(MULTILINGUAL_RANKS))
    a, lead, trail = (ranks[bytes([byte])] for byte in "aé".encode())
    id_lists = [[a, lead, trail], [a, lead], [trail, a], [a, None, -1, 10**9], [], None]
    tokens_df = spark.createDataFrame(
        enumerate(id_lists), "n int, token_ids array<int>"
    )
    assert values(tokenizer.decode(tokens_df).drop("token_ids")) == [
        (0, "aé".encode(), "aé"),
        (1, b"a\xc3", "a�"),
        (2, b"\xa9a", "�a"),
        (3, "a���".encode(), "a���"),
        (4, b"", ""),
        (5, b"", ""),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_table_or_null_text_produces_no_tokens(spark, tokenizer, texts):
    decoded_df = tokenizer.decode(tokenizer.encode(documents(spark, texts)))
    assert values(decoded_df, "token_ids", "decoded_text") == [([], "")] * len(texts)
