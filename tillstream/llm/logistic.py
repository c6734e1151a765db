"""Logistic regression on a bounded sample of labelled rows."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id`` with a 0 or 1 in ``column``; conflicts resolve to 1."""
    valid_labels = labels.withColumn("label", col(column).cast("int")).filter(
        "label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing ``doc_id``.

    Rows are prefiltered by a hash threshold. Otherwise every partition would send ``max_rows``
    rows to the single task that applies the global limit.
    """
    id_hash = xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(max_rows)
    )


def deduplicate_by_doc_id(sample: pa.Table) -> pa.Table:
    """Return one row per ``doc_id``, sorted by id."""
    return sample.take(np.unique(sample["doc_id"].to_numpy(), return_index=True)[1])


def fit_dense(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a low-dimensional, L2-regularised logistic regression using Newton's method.

    The last feature column is the intercept, which is only weakly regularised.
    """
    penalties = np.append(np.full(features.shape[1] - 1, l2_penalty), 0.01)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalties @ coefficients**2 / 2
        )

    coefs = np.zeros(len(penalties))
    for _ in range(100):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + penalties * coefs
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-4:
            break
    return coefs


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def minus(self, other: "SparseRows") -> "SparseRows":
        flat_idx = [
            matrix.rows * self.shape[1] + matrix.columns for matrix in (self, other)
        ]
        unique_idx, inverse_idx = np.unique(
            np.concatenate(flat_idx), return_inverse=True
        )
        values = np.bincount(inverse_idx, np.concatenate([self.values, -other.values]))
        rows, columns = np.divmod(unique_idx[values != 0], self.shape[1])
        return SparseRows(rows, columns, values[values != 0], self.shape)


def minimise_sparse(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    l1_penalty: np.ndarray,
    curvature: np.ndarray,
    num_steps: int = 300,
) -> np.ndarray:
    """Minimise a smooth ``objective``, which returns (value, gradient), plus ``l1_penalty @ abs(x)``.

    Uses accelerated proximal gradient descent (FISTA) with backtracking, preconditioned by each
    coordinate's typical ``curvature``.
    """
    x = lookahead = x0
    lipschitz = 0.25
    for step in range(num_steps):
        value, gradient = objective(lookahead)
        while True:
            inv_step_size = lipschitz * curvature
            x_step = lookahead - gradient / inv_step_size
            x_next = np.sign(x_step) * np.maximum(
                np.abs(x_step) - l1_penalty / inv_step_size, 0
            )
            delta = x_next - lookahead
            upper_bound = value + gradient @ delta + inv_step_size @ delta**2 / 2
            if objective(x_next)[0] <= upper_bound + 1e-9 * (1 + abs(value)):
                break
            lipschitz *= 2
        x, lookahead = x_next, x_next + step / (step + 3) * (x_next - x)
    return x
