"""Language identification using unigram models marginalized over all segmentations.

Each language has its own distribution over the pieces of a fixed vocabulary. The forward algorithm
sums a text's likelihood over all segmentations, so the result does not depend on any single
tokenization. The probabilities are learned by expectation maximisation (Kudo, "Subword
Regularization", 2018) from the word counts of all labelled documents.

Only lowercased runs of letters are used. No piece spans two words, so a text's likelihood is the
product of its word likelihoods. Runs longer than ``MAX_WORD_LENGTH`` are split into multiple words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.llm.batches import (
    annotate,
    from_binary_array,
    prepare_workers,
    sum_segments,
)
from tillstream.llm.corpus import in_fold, read_corpus, vocabulary_path, sanitize_text
from tillstream.llm.lattice import Lattice, PieceTrie
from tillstream.llm.vocabularies import WORD_START, read_sentence_pieces
from tillstream.llm.words import LETTERS, Words, class_table, split_words
from tillstream.session import materialize

UNDETERMINED = "und"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
MAX_WORD_LENGTH = 128
MAX_LANGUAGES = 1000
_WORDS_PER_LATTICE = 2**13


def _split_alphabetic_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS, longest=MAX_WORD_LENGTH)


def _build_lattices(
    trie: PieceTrie, words: pa.Array
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Batch UTF-32 words by length and yield each batch's row indices and lattice."""
    longest_first = np.argsort(-pc.binary_length(words).to_numpy())
    for start in range(0, len(words), _WORDS_PER_LATTICE):
        indices = longest_first[start : start + _WORDS_PER_LATTICE]
        code_points, offsets = from_binary_array(words.take(indices), np.uint32)
        prefixed = np.insert(code_points, offsets[:-1], ord(WORD_START))
        yield indices, Lattice(trie, prefixed, offsets + np.arange(len(offsets)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            words = _split_alphabetic_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            counts = np.bincount(words.occurrences)
            columns = [
                pa.repeat(lang, len(counts)),
                words.distinct.cast(pa.binary()),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "word", "occurrences"])


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_probabilities`` has one row per language, in alphabetical order, and one column per piece.
    """

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: Sequence[str],
        iterations: int = 3,
        smoothing: float = 0.01,
    ) -> LanguageModel:
        """Train on the ``text`` of all rows whose ``lang`` is neither null nor ``und``.

        Texts are scanned once; EM iterates over the word counts. A ``smoothing`` fraction of each
        language's probability mass is spread uniformly over all pieces. Raises ``ValueError`` for
        more than ``MAX_LANGUAGES`` labels, which bounds the size of the broadcast model.
        """
        prepare_workers(docs.sparkSession)
        word_counts = materialize(
            docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
            .filter(col("lang") != UNDETERMINED)
            .mapInArrow(_count_words, "lang string, word binary, occurrences bigint")
            .groupBy("lang", "word")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        lang_rows = (
            word_counts.select("lang")
            .distinct()
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
        vocab_size = len(pieces) + 1
        uniform_log_probs = np.full((len(lang_rows), vocab_size), -np.log(vocab_size))
        model = cls(
            PieceTrie(pieces), [row.lang for row in lang_rows], uniform_log_probs
        )
        for _ in range(iterations if lang_rows else 0):
            counts = model._expected_counts(word_counts)
            probs = counts / counts.sum(axis=1, keepdims=True)
            smoothed = (1 - smoothing) * probs + smoothing / vocab_size
            model = replace(model, log_probabilities=np.log(smoothed))
        return model

    def _expected_counts(self, word_counts: DataFrame) -> np.ndarray:
        model_bc = word_counts.sparkSession.sparkContext.broadcast(self)

        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = model_bc.value
            counts = np.zeros_like(model.log_probabilities)
            for batch in batches:
                lang_ids = pc.index_in(
                    batch["lang"], pa.array(model.languages)
                ).to_numpy()
                occurrences = batch["occurrences"].to_numpy()
                for indices, lattice in _build_lattices(model.trie, batch["word"]):
                    counts += lattice.expected_counts(
                        model.log_probabilities, lang_ids[indices], occurrences[indices]
                    )
            flat_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                [flat_indices, counts.ravel()[flat_indices]], ["cell", "uses"]
            )

        totals = (
            word_counts.mapInArrow(count_pieces, "cell bigint, uses double")
            .groupBy("cell")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        model_bc.unpersist()
        counts = np.zeros_like(self.log_probabilities)
        counts.put(totals["cell"].to_numpy(), totals["uses"].to_numpy())
        return counts

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """Return the log likelihood of each text (row) under each language (column)."""
        per_word = np.zeros((len(self.languages), len(words.distinct)))
        for indices, lattice in _build_lattices(self.trie, words.distinct):
            per_word[:, indices] = [
                lattice.log_likelihoods(row) for row in self.log_probabilities
            ]
        return np.column_stack([words.totals(row) for row in per_word])

    def _predict(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        words = _split_alphabetic_words(texts)
        code_points, offsets = from_binary_array(words.distinct, np.uint32)
        has_letter = (
            words.totals(sum_segments(class_table(r"\p{L}")[code_points], offsets)) > 0
        )
        log_probs = self.log_likelihoods(words)
        posterior = 1 / np.exp(log_probs - log_probs.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        lang_ids = np.where(has_letter, log_probs.argmax(axis=1), len(self.languages))
        return [
            pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            posterior * has_letter,
        ]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using only the full ``text``.

        The prior over languages is uniform, and ties are broken alphabetically. Text that is null
        or has no letters gets ``und`` with a score of 0, as does all text if the model has no
        languages. Duplicate rows get identical predictions.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return annotate(
            docs, lambda texts: model_bc.value._predict(texts), schema, sanitize_text()
        )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` quarter from training."""
    pieces = read_sentence_pieces(vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir))
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")), pieces)
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")
