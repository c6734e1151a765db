"""Count WordPiece tokens in linear time without materializing them.

Greedy WordPiece tokenization takes the longest vocabulary match at each position. A naive
implementation backtracks after every token. Here the vocabulary is a trie in which each node stores
a failure link to follow on a mismatch and the number of tokens that transition emits, so every
character is read once (LinMaxMatch; Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.batches import annotate
from tillstream.llm.corpus import read_corpus, vocabulary_path, sanitize_text
from tillstream.llm.vocabularies import WORD_START, read_sentence_pieces
from tillstream.llm.words import NOT_SPACE, split_words

STANDALONE_CHARS = r"[\p{P}\p{S}\p{Han}]"
_WORD_ROOT, _REST_ROOT, _NO_LINK = 0, 1, -1


class LongestMatchAutomaton:
    """A trie of word-initial and continuation pieces, with failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_ROOT, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_REST_ROOT, piece) for piece in continuation_pieces
        }
        self.links = [_NO_LINK] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_ROOT, _REST_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                self.links[node], self.popped[node] = (
                    (_REST_ROOT, 1)
                    if node in terminal_nodes
                    else self._failure(parent, character)
                )
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> LongestMatchAutomaton:
        """Build from a WordPiece vocabulary whose continuation pieces start with ``prefix``."""
        pieces = list(pieces)
        return cls(
            (piece for piece in pieces if not piece.startswith(prefix)),
            (
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ),
        )

    @classmethod
    def from_sentence_pieces(cls, path: str) -> LongestMatchAutomaton:
        """Build from a SentencePiece model. Single-character pieces may also start a word."""
        pieces = read_sentence_pieces(path)
        continuations = [piece for piece in pieces if not piece.startswith(WORD_START)]
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith(WORD_START)]
        return cls(
            initial_pieces + [piece for piece in continuations if len(piece) == 1],
            continuations,
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _failure(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches; return the child and the pop count."""
        popped = 0
        while self.links[node] != _NO_LINK:
            popped += self.popped[node]
            node = self.links[node]
            if character in self.children[node]:
                return self.children[node][character], popped
        return _NO_LINK, 0

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        children = self.children
        links = self.links
        popped = self.popped
        node, num_pieces = _WORD_ROOT, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                num_pieces += popped[node]
                if (node := links[node]) == _NO_LINK:
                    return 0
            node = child
        while node != _REST_ROOT:
            num_pieces += popped[node]
            if (node := links[node]) == _NO_LINK:
                return 0
        return num_pieces


def count_tokens(docs: DataFrame, automaton: LongestMatchAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed over the full ``text``.

    Text is split on whitespace, and each punctuation mark, symbol and Chinese character is its own
    word. A word that can't be tokenized counts as one unknown token. Word and text length are
    unlimited, all counts are 0 for null or empty text, and duplicate rows are counted separately.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, NOT_SPACE, STANDALONE_CHARS)
        piece_counts = np.fromiter(
            map(broadcast_automaton.value.count, words.spellings()), np.int64
        )
        return [
            words.counts(),
            words.totals(np.maximum(piece_counts, 1)),
            words.totals(piece_counts == 0),
        ]

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return annotate(docs, count_batch, schema, sanitize_text())


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words, greedy WordPiece tokens and unknown words per document with a 32k vocabulary."""
    path = vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    docs = read_corpus(spark, data_dir, "documents")
    token_counts = count_tokens(docs, LongestMatchAutomaton.from_sentence_pieces(path))
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")
