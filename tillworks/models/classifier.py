"""Logistic regression shared by the binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def train_classifier(
    train_df: DataFrame, model_path: str, label_col: str, feature_cols: Sequence[str]
) -> None:
    """Train a classifier for the boolean `label_col` on numeric features, and save the model."""
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("label", col(label_col).cast("double"))
    )
    model.write().overwrite().save(model_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability from a saved model, which, unlike a newly fitted one, holds no training data."""
    # Round because the last digits depend on the summation order during training.
    probability = F.round(vector_to_array("probability")[1], 6)
    return (
        PipelineModel.load(model_path)
        .transform(df)
        .select(*df.columns, probability.alias(output_col))
    )
