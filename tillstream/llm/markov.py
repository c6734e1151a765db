"""Likelihood ratio of two character n-gram models, fitted and scored with DataFrame functions only.

Each class has a variable-order Markov model with Witten-Bell smoothing. A context is used only if
it occurs often enough in the training examples; otherwise the model backs off to a shorter one.

Let c(g) be the count of an n-gram, n the count of its context and t the number of distinct
characters following that context. Then P(g) = (c(g) + t * P(g')) / (n + t), where g' is g without
its first character. So

    log P(g) = log P(g') + log(t / (n + t)) + log(1 + c(g) / (t * P(g')))

and a string's log likelihood is a sum of one term per known context and one per known n-gram.
Both models can therefore be merged into one weight table, and scoring takes one join and one sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    least,
    left,
    lit,
    log,
    log1p,
    right,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    zeroifnull,
)

from tillstream.operators.lookups import broadcast_if_small, materialize_lookup
from tillstream.session import materialize

_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_CLASSES = ("rejected", "accepted")
# Weights are stored as integer multiples of this unit so that sums don't depend on row order.
_WEIGHT_UNIT = 1e-9


def _explode_ngrams(strings: DataFrame, order: int) -> DataFrame:
    """Return one row per ``gram`` of up to ``order`` + 1 characters ending at each position.

    The empty n-gram is emitted once per predicted character: each one in ``string``, plus the end
    marker.
    """
    sanitized = translate("string", _START + _END, "��")
    end, length = col("end"), col("length")
    lengths = sequence((end == 1).cast("int"), least(end, lit(order + 1)))
    return (
        strings.withColumn(
            "characters", split(concat(lit(_START), sanitized, lit(_END)), "")
        )
        .drop("string")
        .withColumn("end", explode(sequence(lit(1), array_size("characters"))))
        .withColumn("length", explode(lengths))
        .withColumn(
            "gram", array_join(F.slice("characters", end - length + 1, length), "")
        )
        .drop("characters", "end", "length")
    )


def _gain(label: str) -> Column:
    """Return an n-gram's log likelihood term from ``chain``, its suffix statistics, shortest first."""

    def interpolate(acc: Column, stats: Column) -> Column:
        count, total, num_successors = (stats[f"{name}_{label}"] for name in "cnt")
        return coalesce(
            try_divide(count + num_successors * acc, total + num_successors), acc
        )

    suffix_stats = F.slice("chain", 1, array_size("chain") - 1)
    backoff_prob = aggregate(suffix_stats, lit(_UNSEEN_PROBABILITY), interpolate)
    ngram_stats = element_at("chain", -1)
    return log1p(
        zeroifnull(
            try_divide(
                ngram_stats[f"c_{label}"], ngram_stats[f"t_{label}"] * backoff_prob
            )
        )
    )


def _back_off(label: str) -> Column:
    total = col(f"n_{label}")
    num_successors = col(f"t_{label}")
    return zeroifnull(log(try_divide(num_successors, total + num_successors)))


@dataclass(frozen=True)
class MarkovRatio:
    """``weights`` holds the contribution of each ``gram`` to log P(rejected) - log P(accepted)."""

    weights: DataFrame
    order: int

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, min_context: int = 3
    ) -> MarkovRatio:
        """Fit on all (``string``, ``rejected``) rows, skipping contexts rarer than ``min_context``."""
        counts = materialize(
            _explode_ngrams(examples.select("string", "rejected"), order)
            .filter(~col("gram").isin("", _START))
            .withColumn("accepted", ~col("rejected"))
            .groupBy("gram")
            .agg(*(count_if(label).alias(f"c_{label}") for label in _CLASSES))
            .withColumn("context", left("gram", F.length("gram") - 1))
        )
        totals = [F.sum(f"c_{label}").alias(f"n_{label}") for label in _CLASSES]
        successor_counts = [
            count_if(col(f"c_{label}") > 0).alias(f"t_{label}") for label in _CLASSES
        ]
        contexts = materialize(
            counts.groupBy("context")
            .agg(*totals, *successor_counts)
            .filter(col("n_rejected") + col("n_accepted") >= min_context)
        )
        ngram_stats = materialize(counts.join(contexts, "context").drop("context"))

        stat_columns = [name for name in ngram_stats.columns if name != "gram"]
        suffix_chains = (
            ngram_stats.select(
                "gram", explode(sequence(lit(1), F.length("gram"))).alias("length")
            )
            .withColumn("suffix", right("gram", "length"))
            .join(
                broadcast_if_small(ngram_stats.withColumnRenamed("gram", "suffix")),
                "suffix",
            )
            .groupBy("gram")
            .agg(
                sort_array(collect_list(struct("length", *stat_columns))).alias("chain")
            )
        )
        terms = suffix_chains.select(
            "gram", (_gain("rejected") - _gain("accepted")).alias("term")
        ).union(
            contexts.select("context", _back_off("rejected") - _back_off("accepted"))
        )
        weight = F.round(F.sum("term") / _WEIGHT_UNIT).cast("bigint")
        return cls(
            materialize_lookup(terms.groupBy("gram").agg(weight.alias("weight"))), order
        )

    def log_ratios(self, strings: DataFrame) -> DataFrame:
        """Replace ``string`` with its per-character ``log_ratio``.

        The other columns must form a unique key. A positive value means the string is more likely
        under the rejected class.
        """
        keys = [name for name in strings.columns if name != "string"]
        total = zeroifnull(F.sum("weight")) * _WEIGHT_UNIT
        return (
            _explode_ngrams(strings, self.order)
            .join(self.weights, "gram", "left")
            .groupBy(*keys)
            .agg((total / count_if(col("gram") == "")).alias("log_ratio"))
        )
