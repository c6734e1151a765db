"""Predict churn: which active phones will stop topping up.

A phone is active on a date if it topped up in the previous 60 days, and lapses if it has no top-up
in the next 30. Training uses the latest date with complete labels, 30 days before the cutoff.
"""

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, datediff, lit, ln, log1p, when

from tillstream.feeds.topups import read_topups
from tillstream.functions.times import parse_iso_date
from tillstream.models.classifier import train_classifier, with_probability
from tillstream.operators.projection import with_column_once
from tillstream.session import materialize, new_scratch_path

HISTORY_DAYS = 60
HORIZON_DAYS = 30


def get_active_days(topups: DataFrame) -> DataFrame:
    """Return the distinct ``phone`` and ``date`` pairs with a top-up, dropping invalid dates."""
    dated = with_column_once(topups, "date", parse_iso_date(col("day")))
    return dated.select("phone", "date").dropna().distinct()


def build_phone_features(active_days: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Build point-in-time features and the ``lapsed`` label for phones active at ``cutoff``."""
    age_days = datediff(lit(cutoff), "date")
    past_age_days = when(age_days >= 1, age_days)
    active_phones = (
        active_days.filter(age_days.between(1 - HORIZON_DAYS, HISTORY_DAYS))
        .groupBy("phone")
        .agg(
            F.min(past_age_days).alias("idle_days"),
            count(past_age_days).alias("busy_days"),
            bool_and(age_days >= 1).cast("int").alias("lapsed"),
        )
        .filter(col("busy_days") > 0)
    )
    # Scale by frequency: a week of inactivity is normal for a monthly payer but not a daily one.
    missed_topups = col("idle_days") * (col("busy_days") - 1) / HISTORY_DAYS
    return active_phones.withColumns(
        {
            "idleness": col("idle_days") / HORIZON_DAYS,
            "frequency": ln("busy_days"),
            "overdue": log1p(missed_topups),
        }
    )


def _build_encoder() -> VectorAssembler:
    return VectorAssembler(
        inputCols=["idleness", "frequency", "overdue"], outputCol="features"
    )


def train_lapse_model(
    active_days: DataFrame, cutoff: datetime.date, model_path: str
) -> None:
    """Train on ``get_active_days`` output strictly before ``cutoff`` and save the model."""
    features = build_phone_features(
        active_days, cutoff - datetime.timedelta(days=HORIZON_DAYS)
    )
    train_classifier(features, _build_encoder(), "lapsed", model_path, penalty=2.0)


def score_lapses(
    active_days: DataFrame, cutoff: datetime.date, model_path: str
) -> DataFrame:
    scored = with_probability(
        build_phone_features(active_days, cutoff), _build_encoder(), model_path
    )
    return scored.select("phone", "idle_days", "lapsed", "probability")


def topup_lapse_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2024, 2, 6),
) -> DataFrame:
    """Return the predicted lapse risk and actual outcome for each phone active at ``cutoff``."""
    active_days = materialize(get_active_days(read_topups(spark, data_dir)))
    model_path = new_scratch_path(spark, "lapse-model")
    train_lapse_model(active_days, cutoff, model_path)
    return score_lapses(active_days, cutoff, model_path)
