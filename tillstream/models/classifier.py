"""Weighted logistic regression training, persistence and scoring shared by both risk models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream.session import materialize

# These encoders are stateless, so only the regression model needs to be saved.
Encoder = FeatureHasher | VectorAssembler


def train_classifier(
    df: DataFrame, encoder: Encoder, label_col: str, model_path: str, penalty: float
) -> None:
    """Train a classifier for the binary ``label_col`` and save it to a new path.

    Identical samples are aggregated into weighted rows, so the training table barely grows with the
    data. ``penalty`` is the precision of a Gaussian prior on the coefficients (L2 regularization),
    which shrinks rare features. One dummy sample per class, with weight 0.5, keeps the fit defined
    on empty input.
    """
    dummy_samples = df.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").alias(label_col), lit(0.5).alias("count")
    )
    weighted = df.groupBy(*encoder.getInputCols(), label_col).count()
    weighted = materialize(
        weighted.unionByName(dummy_samples, allowMissingColumns=True).fillna(0)
    )
    regression = LogisticRegression(
        featuresCol=encoder.getOutputCol(),
        labelCol=label_col,
        weightCol="count",
        regParam=penalty / weighted.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    regression.fit(encoder.transform(weighted)).save(model_path)


def with_probability(df: DataFrame, encoder: Encoder, model_path: str) -> DataFrame:
    """Add the positive-class ``probability`` predicted by the saved model."""
    model = (
        LogisticRegressionModel.load(model_path)
        .setPredictionCol("")
        .setRawPredictionCol("")
    )
    scored = model.transform(encoder.transform(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
