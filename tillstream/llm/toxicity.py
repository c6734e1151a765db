"""A toxicity classifier that reduces identity-term bias with counterfactual logit pairing.

Abusive text often names a group, so a naive classifier learns to associate identity terms with
toxicity and flags "I am a muslim woman". Here each training example is paired with a counterfactual
whose identity terms are swapped, and the difference between their logits is penalised (Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a logistic regression on terms (the ``cue`` column): words and their stems, which group
inflected forms. Spark counts every term over all labelled texts and selects the most discriminative
ones. Their weights are fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from tillstream.llm.batches import (
    annotate,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    prepare_workers,
)
from tillstream.llm.corpus import in_fold, read_corpus, sanitize_text
from tillstream.llm.logistic import (
    SparseRows,
    bounded_sample,
    get_binary_labels,
    log_odds,
    minimise_sparse,
    deduplicate_by_doc_id,
    sigmoid,
)
from tillstream.llm.words import LETTERS_AND_DIGITS, Words, mix64, split_words
from tillstream.operators.lookups import broadcast_if_small, materialize_lookup
from tillstream.session import materialize

# Single-word identity terms, one group per line. Terms are only swapped within their group.
IDENTITY_TERMS = [
    line.split()
    for line in (
        "christian muslim jewish buddhist hindu sikh catholic protestant atheist",
        "christians muslims jews buddhists hindus sikhs catholics protestants atheists",
        "gay lesbian bisexual queer straight heterosexual homosexual transgender trans nonbinary",
        "black white asian african european hispanic latino arab indigenous",
        "american mexican chinese indian german french spanish turkish nigerian russian",
        "woman man girl boy female male",
        "women men girls boys",
        "immigrant refugee foreigner native citizen",
        "immigrants refugees foreigners natives citizens",
        "young elderly blind deaf disabled autistic",
    )
]
_STEM_LENGTHS = (5, 7)
# Critical value of the G-test at p = 0.001.
_G_TEST_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Attributes:
        fairness: Penalty on the squared logit difference caused by a swap; 0 disables it.
        lasso: L1 penalty for a term at the significance threshold. It decreases as the G statistic
            increases, so terms that merely co-occur with abuse keep a weight of 0.
        most_cues: Maximum number of terms, which limits the size of the model sent to every task.
        most_examples: Maximum number of labelled rows whose term counts are collected for training.
    """

    fairness: float = 4.0
    lasso: float = 3.0
    most_cues: int = 4096
    most_examples: int = 30_000
    identity_terms: Sequence[Sequence[str]] = tuple(IDENTITY_TERMS)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def _cues(words: Words) -> np.ndarray:
    """Return one row per distinct word: its hash, then its stem hashes (0 if it is too short)."""
    code_points, offsets = from_binary_array(words.distinct, np.uint32)
    columns = [words.hashes()]
    stem_hashes = np.zeros(len(words.distinct), np.uint64)
    for length in range(1, max(_STEM_LENGTHS) + 1):
        stem_hashes = mix64(
            stem_hashes + code_points.take(offsets[:-1] + length - 1, mode="clip")
        )
        if length in _STEM_LENGTHS:
            columns.append(stem_hashes * (np.diff(offsets) > length))
    return np.column_stack(columns).view(np.int64)


def _count_pairs(
    text_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term index) pairs and their counts."""
    pairs, counts = np.unique(text_indices << 32 | term_indices, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_texts_per_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _tokenize(batch["text"])
        term_hashes, inverse = np.unique(_cues(words), return_inverse=True)
        text_indices, term_indices, _ = _count_pairs(
            words.text_numbers()[:, None], inverse[words.occurrences]
        )
        toxic_counts = np.bincount(
            term_indices[batch["label"].to_numpy()[text_indices] == 1],
            minlength=len(term_hashes),
        )
        counts = pa.record_batch(
            [term_hashes, np.bincount(term_indices), toxic_counts],
            ["cue", "texts", "toxic"],
        )
        yield counts.filter(term_hashes != 0)


def _log_likelihood(num_toxic: Column, num_texts: Column) -> Column:
    """Return the maximum Bernoulli log likelihood of ``num_toxic`` positives in ``num_texts``."""
    terms = [
        zeroifnull(n * log(try_divide(n, num_texts)))
        for n in (num_toxic, num_texts - num_toxic)
    ]
    return terms[0] + terms[1]


def _select_top_terms(labelled: DataFrame, max_terms: int) -> pa.Table:
    """Return the most discriminative terms (``cue``) and their G statistics (``evidence``)."""
    num_texts, num_toxic = map(
        lit, labelled.agg(count("*"), count_if(col("label") == 1)).first()
    )
    with_term = F.sum("toxic"), F.sum("texts")
    without_term = num_toxic - with_term[0], num_texts - with_term[1]
    gain = (
        _log_likelihood(*with_term)
        + _log_likelihood(*without_term)
        - _log_likelihood(num_toxic, num_texts)
    )
    return (
        labelled.mapInArrow(
            _count_texts_per_term, "cue bigint, texts bigint, toxic bigint"
        )
        .groupBy("cue")
        .agg((2 * gain).alias("evidence"))
        .filter(col("evidence") >= _G_TEST_THRESHOLD)
        .orderBy(desc("evidence"), "cue")
        .limit(max_terms)
        .toArrow()
    )


class _TermVectorizer:
    """Converts texts to saturated term frequencies, optionally swapping identity terms first."""

    def __init__(
        self, term_hashes: np.ndarray, identity_terms: Sequence[Sequence[str]]
    ):
        terms = _tokenize(
            pa.array([" ".join(group) for group in identity_terms], pa.string())
        )
        self._term_cues = _cues(terms)[terms.occurrences]
        self._line_start = np.repeat(terms.bounds[:-1], terms.counts())
        self._line_size = np.repeat(terms.counts(), terms.counts())
        self._cues = pa.array(term_hashes)
        self.size = len(term_hashes)

    def _swapped(
        self, words: Words, hashes: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Return the word occurrences with each identity term swapped for another in its group.

        ``seeds`` determine the replacements, whose indices start after those of the distinct words.
        """
        word_to_term = (
            pc.index_in(hashes, pa.array(self._term_cues[:, 0]))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(word_to_term[words.occurrences] >= 0)
        term_indices = word_to_term[words.occurrences[positions]]
        group_start = self._line_start[term_indices]
        group_size = self._line_size[term_indices]
        random_ints = (mix64(seeds.view(np.uint64)) >> 1).astype(np.int64)[
            words.text_numbers()[positions]
        ]
        replacements = (
            group_start
            + (
                term_indices
                - group_start
                + 1
                + random_ints % np.maximum(group_size - 1, 1)
            )
            % group_size
        )
        swapped = words.occurrences.copy()
        swapped[positions] = len(hashes) + replacements
        return swapped

    def of(self, words: Words, swap_seeds: np.ndarray | None = None) -> SparseRows:
        term_hashes = _cues(words)
        occurrences = words.occurrences
        if swap_seeds is not None:
            occurrences = self._swapped(words, term_hashes[:, 0], swap_seeds)
            term_hashes = np.vstack([term_hashes, self._term_cues])
        columns = (
            pc.index_in(term_hashes.ravel(), self._cues)
            .fill_null(-1)
            .to_numpy()
            .reshape(term_hashes.shape)
        )
        positions, term_types = np.nonzero((columns >= 0)[occurrences])
        matched_columns = columns[occurrences[positions], term_types]
        text_indices, term_indices, counts = _count_pairs(
            words.text_numbers()[positions], matched_columns
        )
        return SparseRows(
            text_indices,
            term_indices,
            2 * counts / (counts + 1),
            (len(words.counts()), self.size),
        )


def _collect_counterfactual_sample(
    sample: DataFrame, vectorizer: _TermVectorizer
) -> tuple[np.ndarray, ...]:
    """Collect a bounded sample's labels, features and counterfactual feature deltas."""

    def featurise(doc_ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        words = _tokenize(texts)
        features = vectorizer.of(words)
        return [
            to_list_array(
                values,
                lengths_to_offsets(np.bincount(matrix.rows, minlength=len(texts))),
            )
            for matrix in (
                features,
                features.minus(vectorizer.of(words, doc_ids.to_numpy())),
            )
            for values in (
                matrix.columns.astype(np.int32),
                matrix.values.astype(np.float32),
            )
        ]

    def to_sparse_rows(column_name: str) -> SparseRows:
        columns, offsets = from_list_array(table[column_name])
        values, _ = from_list_array(table[f"{column_name}_values"])
        rows = np.repeat(np.arange(len(table)), np.diff(offsets))
        return SparseRows(
            rows, columns.astype(np.int64), values, (len(table), vectorizer.size)
        )

    schema = "own array<int>, own_values array<float>, swap array<int>, swap_values array<float>"
    table = deduplicate_by_doc_id(
        annotate(sample, featurise, schema, "doc_id", "text").drop("text").toArrow()
    )
    return table["label"].to_numpy(), to_sparse_rows("own"), to_sparse_rows("swap")


def _fit_weights(
    labels: np.ndarray,
    features: SparseRows,
    swap_deltas: SparseRows,
    l1_penalties: np.ndarray,
    fairness: float,
) -> np.ndarray:
    """Fit the model and return one weight per term, followed by the intercept."""
    prior = log_odds(labels)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        logits = features.times(weights) + intercept
        logit_deltas = swap_deltas.times(weights)
        errors = sigmoid(logits) - labels
        penalty_grad = 2 * fairness * logit_deltas
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + (
            intercept - prior
        ) ** 2 / 2
        gradient = features.transposed_times(errors) + swap_deltas.transposed_times(
            penalty_grad
        )
        return loss + penalty_grad @ logit_deltas / 2, np.append(
            gradient, errors.sum() + intercept - prior
        )

    curvature = (
        1 + np.append(features.transposed_times(np.ones(len(labels))), len(labels)) / 4
    )
    initial_params = np.append(np.zeros(len(l1_penalties)), prior)
    return minimise_sparse(
        objective, initial_params, np.append(l1_penalties, 0), curvature
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression for toxicity, with per-term ``weights`` and intercept ``constant``."""

    features: _TermVectorizer
    weights: np.ndarray
    constant: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``."""
        prepare_workers(docs.sparkSession)
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        binary_labels = materialize(get_binary_labels(labels, "toxic"))
        top_terms = _select_top_terms(
            texts.join(broadcast_if_small(binary_labels), "doc_id"), settings.most_cues
        )
        vectorizer = _TermVectorizer(
            top_terms["cue"].to_numpy(), settings.identity_terms
        )
        sample = texts.join(
            materialize_lookup(bounded_sample(binary_labels, settings.most_examples)),
            "doc_id",
        )
        l1_penalties = (
            settings.lasso * _G_TEST_THRESHOLD / top_terms["evidence"].to_numpy()
        )
        params = _fit_weights(
            *_collect_counterfactual_sample(sample, vectorizer),
            l1_penalties,
            settings.fairness,
        )
        return cls(vectorizer, params[:-1], float(params[-1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted`` (1 if score >= 0.5).

        Null or empty text scores the same as text with none of the selected terms. A model trained
        without labels always returns 0.5. Duplicate rows get the same score.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            scores = sigmoid(
                self.features.of(_tokenize(texts)).times(self.weights) + self.constant
            )
            return [scores, (scores >= 0.5).astype(np.int32)]

        return annotate(
            docs, score_batch, "score double, predicted int", sanitize_text()
        )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding the 20% ``held_out`` split from training."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    scored = ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
