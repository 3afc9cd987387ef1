"""Elastic-net logistic regression models of order outcomes."""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartlake.ml.samples import (
    NUM_FEATURES,
    NUM_LABELS,
    read_sample_files,
    sparse_features_read,
    with_dense_features,
)
from cartlake.session import cached
from cartlake.sources.tables import literal_table, read_table
from cartlake.sources.workspace import Workspace


def fit_logistic(
    samples: DataFrame,
    num_labels: int,
    num_features: int = NUM_FEATURES,
    reg_param: float = 0.3,
    l1_ratio: float = 0.8,
    max_iterations: int = 10,
    family: str = "auto",
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on parsed samples: binomial for two labels, else multinomial.

    Regularization applies to standardized coefficients. Returns None if any label is missing from
    the data, because its intercept would be infinite.
    """
    training = with_dense_features(samples, num_features).select("label", "features")
    estimator = LogisticRegression(
        family=family,
        regParam=reg_param,
        elasticNetParam=l1_ratio,
        maxIter=max_iterations,
    )
    with cached(training):
        if training.select("label").distinct().count() < num_labels:
            return None
        return estimator.fit(
            training.withColumn("features", array_to_vector("features"))
        )


def coefficient_table(
    spark: SparkSession, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return a model's `coefficient` per `label` and `feature_index`; index 0 is the intercept."""
    rows = []
    if model is not None:
        weights = np.c_[
            model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        ]
        rows = [
            (label, index, weight) for (label, index), weight in np.ndenumerate(weights)
        ]
    return literal_table(
        spark, rows, "label INT, feature_index INT, coefficient DOUBLE"
    )


def fit_lost_orders(spark: SparkSession, path: str) -> DataFrame:
    """Fit a cancelled-or-returned classifier on sample text files and return its coefficients."""
    samples = read_sample_files(spark, path).withColumn(
        "label", expr("least(label, 1)")
    )
    return coefficient_table(spark, fit_logistic(samples, num_labels=2)).drop("label")


def logistic_binomial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored order features as text and run `fit_lost_orders` on the export."""
    path = Workspace(spark).path("samples")
    read_table(spark, data_dir, "feature_lines").select("line").write.text(path)
    return fit_lost_orders(spark, path)


def logistic_multinomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted coefficients for each order outcome: 0 kept, 1 cancelled, 2 returned."""
    return coefficient_table(
        spark, fit_logistic(sparse_features_read(spark, data_dir), NUM_LABELS)
    )
