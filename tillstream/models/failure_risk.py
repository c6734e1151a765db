"""Predict recharge failures from features known at request time: province, fee and hour of day."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, substring, when

from tillstream.feeds.recharges import read_orders
from tillstream.functions.times import timestamp_literal
from tillstream.models.classifier import train_classifier, with_probability
from tillstream.session import new_scratch_path
from tillstream.sources.tables import POSITION_KEYS

_FEATURE_COLUMNS = ["province_code", "fee_band", "clock_hour"]


def build_order_features(orders: DataFrame) -> DataFrame:
    """Return one row per order with its features and ``failed`` label. Fees use log2 buckets."""
    fee = col("fee")
    fee_band = (
        when(fee.isNull(), "unreadable")
        .when(fee == 0, "zero")
        .otherwise(F.round(log2(F.abs(fee))).cast("string"))
    )
    return orders.select(
        *POSITION_KEYS,
        "arrived_at",
        "province_code",
        fee_band.alias("fee_band"),
        substring("request_id", 9, 2).alias("clock_hour"),
        (1 - col("success")).alias("failed"),
    ).distinct()


def _build_encoder() -> FeatureHasher:
    # Feature hashing needs no vocabulary, so null or unseen province codes add nothing to a score.
    return FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=2**15
    )


def train_failure_model(features: DataFrame, model_path: str) -> None:
    """Train on the output of ``build_order_features`` and save the model."""
    train_classifier(features, _build_encoder(), "failed", model_path, penalty=3.0)


def score_failures(features: DataFrame, model_path: str) -> DataFrame:
    scored = with_probability(features, _build_encoder(), model_path)
    return scored.select(*POSITION_KEYS, "failed", "probability")


def recharge_failure_model(
    spark: SparkSession, data_dir: str, holdout_start: str = "2024-03-04"
) -> DataFrame:
    """Train on orders before ``holdout_start`` and return labels and risk scores for the rest."""
    features = build_order_features(read_orders(spark, data_dir))
    is_train = col("arrived_at") < timestamp_literal(holdout_start)
    model_path = new_scratch_path(spark, "failure-model")
    train_failure_model(features.filter(is_train), model_path)
    return score_failures(features.filter(~is_train), model_path)
