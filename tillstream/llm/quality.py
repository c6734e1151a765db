"""A document quality classifier co-trained on two views (Blum and Mitchell, 1998).

One classifier uses only text features, the other only page metadata. In each round both score all
unlabelled documents, and each one's high-confidence predictions become pseudo-labels for the other.
For example, the metadata view learns that a site is low quality from the content view, and that
site's other pages then give the content view examples that the labelled data doesn't cover. Each
view is calibrated on ground-truth labels only, and the final score combines their log odds.

The text is scanned once. Co-training runs on a table of about twenty features per document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, log1p, when, xxhash64

from tillstream.llm.batches import annotate, to_list_array, from_list_array
from tillstream.llm.corpus import in_fold, read_corpus, stored, sanitize_text
from tillstream.llm.logistic import (
    bounded_sample,
    fit_dense,
    get_binary_labels,
    log_odds,
    deduplicate_by_doc_id,
    sigmoid,
)
from tillstream.llm.text_signals import SIGNALS, compute_text_signals
from tillstream.session import cached

_FEATURES = ["signals", "measures", "categories"]
_KNOT_QUANTILES = (0.05, 0.5, 0.95)
_MAX_CATEGORIES = 256
_CALIBRATION_FOLDS = 3
_RIDGE = 1.0


@dataclass(frozen=True)
class CoTrainingSettings:
    """Metadata feature columns and co-training hyperparameters.

    Attributes:
        categories: Categorical columns, such as the site. Null is treated as its own category.
        measures: Numeric columns, log-scaled. Null, negative and non-finite values become 0.
        exchanges: Number of co-training rounds.
        per_exchange: How much each view's pseudo-label limit grows per round.
        confidence: Minimum calibrated probability for a pseudo-label.
        pseudo_weight: Maximum total weight of pseudo-labels, relative to all ground-truth labels.
        most_examples: Maximum number of labelled rows collected for training.
    """

    categories: Sequence[str] = ("source", "lang")
    measures: Sequence[str] = ("n_chars",)
    exchanges: int = 3
    per_exchange: int = 1000
    confidence: float = 0.95
    pseudo_weight: float = 0.5
    most_examples: int = 20_000

    def describe(self, docs: DataFrame) -> DataFrame:
        """Extract ``doc_id``, the features of both views and ``is_blank`` from each row."""

        def compute_batch_signals(texts: pa.Array) -> list[pa.Array]:
            return [
                to_list_array(
                    compute_text_signals(texts).ravel(),
                    np.arange(len(texts) + 1) * len(SIGNALS),
                )
            ]

        numeric_cols = (col(name).cast("double") for name in self.measures)
        measures = (
            when((n > 0) & (n < float("inf")), log1p(n)).otherwise(0)
            for n in numeric_cols
        )
        categories = (xxhash64(lit(name), name) for name in self.categories)
        features = docs.select(
            "doc_id",
            sanitize_text().alias("text"),
            (~sanitize_text().rlike(r"(?U)\S")).alias("is_blank"),
            array(*measures).cast("array<double>").alias("measures"),
            array(*categories).cast("array<bigint>").alias("categories"),
        )
        return annotate(
            features, compute_batch_signals, "signals array<double>", "text"
        ).drop("text")

    def views(self, features: pa.Table) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Split features into two disjoint views, each with numeric values and category codes."""
        widths = map(len, (SIGNALS, self.measures, self.categories))
        signals, measures, categories = (
            from_list_array(features[name])[0].reshape(len(features), width)
            for name, width in zip(_FEATURES, widths)
        )
        return {
            "content": (signals, categories[:, :0]),
            "metadata": (measures, categories),
        }


class _ViewClassifier:
    """A calibrated logistic regression on linear splines and one-hot encoded top categories."""

    def __init__(
        self,
        view: tuple[np.ndarray, np.ndarray],
        labels: np.ndarray,
        num_labelled: int,
        pseudo_weight: float,
    ):
        """Fit on ``num_labelled`` ground-truth rows followed by any pseudo-labelled rows."""
        numeric, codes = view
        reference = numeric if len(numeric) else np.zeros((1, numeric.shape[1]))
        self._knots = np.quantile(reference, _KNOT_QUANTILES, axis=0)
        self._scale = reference.std(axis=0) + 0.05
        values, counts = np.unique(codes, return_counts=True)
        self._codes = values[np.argsort(-counts, kind="stable")[:_MAX_CATEGORIES]]

        design = self._design(view)
        weights = np.ones(len(labels))
        weights[num_labelled:] = min(
            1, pseudo_weight * num_labelled / max(len(labels) - num_labelled, 1)
        )
        out_of_fold = np.ones((num_labelled, 2))
        for fold in range(_CALIBRATION_FOLDS):
            held_out = np.arange(fold, num_labelled, _CALIBRATION_FOLDS)
            train_split = (
                np.delete(values, held_out, axis=0)
                for values in (design, labels, weights)
            )
            out_of_fold[held_out, 0] = design[held_out] @ fit_dense(
                *train_split, _RIDGE
            )
        slope, offset = fit_dense(
            out_of_fold, labels[:num_labelled], weights[:num_labelled], _RIDGE
        )
        if slope <= 0:
            slope, offset = 0, log_odds(labels[:num_labelled])
        self._coefficients = slope * fit_dense(design, labels, weights, _RIDGE)
        self._coefficients[-1] += offset

    def _design(self, view: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        numeric, codes = view
        low, middle, high = ((numeric - knot) / self._scale for knot in self._knots)
        spline_basis = [
            low.clip(max=0),
            middle.clip(max=0),
            middle.clip(min=0),
            high.clip(min=0),
        ]
        one_hot = (codes[:, :, None] == self._codes).any(axis=1)
        return np.column_stack([*spline_basis, one_hot, np.ones(len(numeric))])

    def log_odds(self, view: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return (self._design(view) * self._coefficients).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """One classifier per view, and the prior log odds that a document is high quality."""

    settings: CoTrainingSettings
    classifiers: dict[str, _ViewClassifier]
    prior: float

    @classmethod
    def fit(
        cls, features: DataFrame, labels: DataFrame, settings: CoTrainingSettings
    ) -> QualityModel:
        """Co-train on persisted ``settings.describe(docs)`` output and 0/1 ``quality`` labels."""
        binary_labels = get_binary_labels(labels, "quality")
        sample = bounded_sample(binary_labels, settings.most_examples)
        labelled = deduplicate_by_doc_id(features.join(sample, "doc_id").toArrow())
        model = cls._taught(settings, labelled, {})
        unlabelled = features.join(binary_labels, "doc_id", "left_anti").filter(
            "NOT is_blank"
        )
        with cached(unlabelled):
            for round_number in range(1, settings.exchanges + 1):
                pseudo_labelled = model._lessons(
                    unlabelled, round_number * settings.per_exchange
                )
                model = cls._taught(settings, labelled, pseudo_labelled)
        return model

    @classmethod
    def _taught(
        cls, settings: CoTrainingSettings, labelled: pa.Table, pseudo_labelled: dict
    ) -> QualityModel:
        classifiers = {}
        for name in ("content", "metadata"):
            tables = [labelled, pseudo_labelled.get(name, labelled[:0])]
            view = tuple(
                map(np.vstack, zip(*(settings.views(table)[name] for table in tables)))
            )
            labels = np.concatenate([table["label"].to_numpy() for table in tables])
            classifiers[name] = _ViewClassifier(
                view, labels, len(labelled), settings.pseudo_weight
            )
        return cls(settings, classifiers, log_odds(labelled["label"].to_numpy()))

    def _lessons(self, unlabelled: DataFrame, limit: int) -> dict[str, pa.Table]:
        """Sample up to ``limit`` pseudo-labelled rows per view, stratified by the class prior.

        Each view's pseudo-labels are high-confidence predictions of the other view.
        """
        max_positive = round(limit * sigmoid(self.prior))
        students = {"content": "metadata", "metadata": "content"}
        with cached(self._with_scores(unlabelled)) as scored:
            samples = []
            for teacher, student in students.items():
                score = col(f"{teacher}_score")
                for label, confidence, count in (
                    (1, score, max_positive),
                    (0, 1 - score, limit - max_positive),
                ):
                    candidates = scored.filter(confidence >= self.settings.confidence)
                    label_cols = {"label": lit(label), "pupil": lit(student)}
                    samples.append(
                        bounded_sample(candidates, count).withColumns(label_cols)
                    )
            pseudo_labelled = (
                reduce(DataFrame.union, samples).toArrow().sort_by("doc_id")
            )
        return {
            name: pseudo_labelled.filter(pc.field("pupil") == name) for name in students
        }

    def _with_scores(self, features: DataFrame) -> DataFrame:
        def score_batch(*columns: pa.Array) -> list[np.ndarray]:
            views = self.settings.views(pa.table(columns, _FEATURES))
            content, metadata = (
                self.classifiers[name].log_odds(views[name]) for name in views
            )
            return [
                sigmoid(content),
                sigmoid(metadata),
                sigmoid(content + metadata - self.prior),
            ]

        schema = "content_score double, metadata_score double, score double"
        return annotate(features, score_batch, schema, *_FEATURES)

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, the combined ``score``, ``predicted`` and the per-view scores."""
        score = when(col("is_blank"), 0.0).otherwise(col("score"))
        predicted = (score >= 0.5).cast("int").alias("predicted")
        scored = self._with_scores(features)
        return scored.select(
            "doc_id", score.alias("score"), predicted, "content_score", "metadata_score"
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Co-train on a corpus and score every row; ``predicted`` is 1 for documents to keep.

    Text is not truncated. Null, empty or blank text scores 0. With no labels, all other rows score
    0.5, which meets the threshold. Duplicate rows get the same score. Pseudo-labels are sampled
    from the high-confidence predictions by a hash of ``doc_id``.
    """
    features = stored(settings.describe(docs), "quality-features")
    return QualityModel.fit(features, labels, settings).score(features)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training without the labels of the 20% ``held_out`` split."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    return score_quality(docs, labels.filter(~held_out)).withColumn(
        "held_out", held_out
    )
