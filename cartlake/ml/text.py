"""A bag-of-words classifier: tokenization, HashingTF and cross-validated logistic regression."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, pmod, unwrap_udt, xxhash64

from cartlake.session import cached, run_concurrently
from cartlake.sources.tables import literal_table, read_table

logger = logging.getLogger(__name__)

FEATURE_SIZES = (10, 100, 1000)
REG_PARAMS = (0.1, 0.01)
MAX_ITERATIONS = 10

_BASELINE_AUC = 0.5


class Trial(NamedTuple):
    """One hyperparameter combination and its ROC AUC, averaged over the held-out folds."""

    num_features: int
    reg_param: float
    mean_auc: float


class TuningResult(NamedTuple):
    """All trials, sorted best first, and the number of documents used."""

    trials: list[Trial]
    docs_cnt: int


def _build_tokenizer() -> RegexTokenizer:
    return RegexTokenizer(
        inputCol="text", outputCol="tokens", pattern=r"\s+", toLowercase=True
    )


def _build_hashing_tf(size: int) -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol=f"counts_{size}", numFeatures=size)


def _fit_logistic_regression(
    vectors: DataFrame, size: int, reg_param: float
) -> LogisticRegressionModel:
    """Fit a logistic regression and drop its training summary.

    The summary references the session and would be serialized with every scoring task. In Spark 4.1
    that fails once the session has used an `Observation`.
    """
    estimator = LogisticRegression(
        featuresCol=f"counts_{size}", regParam=reg_param, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(vectors)
    model._java_obj.setSummary(vectors.sparkSession._jvm.scala.Option.empty())
    return model


def with_term_counts(documents: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add lower-cased `tokens` from `text`, and a term count vector `counts_<size>` per size."""
    stages = [_build_tokenizer(), *map(_build_hashing_tf, sizes)]
    return PipelineModel(stages).transform(documents.fillna({"text": ""}))


def build_training_vectors(
    labelled: DataFrame, sizes: Sequence[int] = FEATURE_SIZES
) -> DataFrame:
    """Replace `text` with term count vectors in rows of `doc_id`, `text` and a binary `label`.

    Cache the result so that texts are tokenized only once for all trials and the final fit.
    """
    return with_term_counts(labelled, sizes).drop("text", "tokens")


def compute_roc_auc(scored: DataFrame) -> float:
    """Compute the area under the ROC curve from `rawPrediction` and `label`, without binning."""
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored)


def cross_validate(
    vectors: DataFrame,
    sizes: Sequence[int] = FEATURE_SIZES,
    reg_params: Sequence[float] = REG_PARAMS,
    num_folds: int = 2,
    seed: int = 42,
) -> TuningResult:
    """Run a concurrent grid search over `sizes` and `reg_params`, using the same folds throughout.

    `vectors` comes from `build_training_vectors`. Folds are assigned by hashing the document id, so
    they do not depend on partitioning. No trials are run unless both classes are present.
    """
    fold = pmod(xxhash64(lit(seed), "doc_id"), num_folds)
    class_counts = (
        vectors.groupBy(fold.alias("fold"), "label")
        .agg(count("*").alias("docs"))
        .collect()
    )
    docs_cnt = sum(row.docs for row in class_counts)
    if len({row.label for row in class_counts}) < 2:
        return TuningResult([], docs_cnt)

    degenerate_folds = [
        held_out
        for held_out in range(num_folds)
        if len({(row.fold == held_out, row.label) for row in class_counts}) < 4
    ]
    if degenerate_folds:
        logger.warning(
            "Folds %s score as chance: they or the other rows lack a class",
            degenerate_folds,
        )

    def evaluate_fold(size: int, reg_param: float, held_out: int) -> float:
        if held_out in degenerate_folds:
            return _BASELINE_AUC
        model = _fit_logistic_regression(
            vectors.filter(fold != held_out), size, reg_param
        )
        return compute_roc_auc(model.transform(vectors.filter(fold == held_out)))

    def run_trial(size: int, reg_param: float) -> Trial:
        scores = (
            evaluate_fold(size, reg_param, held_out) for held_out in range(num_folds)
        )
        return Trial(size, reg_param, fmean(scores))

    tasks = (partial(run_trial, *params) for params in product(sizes, reg_params))
    trials = run_concurrently(vectors.sparkSession, *tasks)
    return TuningResult(sorted(trials, key=lambda trial: -trial.mean_auc), docs_cnt)


def fit_classifier(vectors: DataFrame, size: int, reg_param: float) -> PipelineModel:
    """Fit a persistable pipeline that classifies `text`, on all `build_training_vectors` rows."""
    lr_model = _fit_logistic_regression(vectors, size, reg_param)
    return PipelineModel([_build_tokenizer(), _build_hashing_tf(size), lr_model])


def score(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Add the `probability` of class 1, and a `prediction` that is 1 if it exceeds 0.5."""
    probability = vector_to_array("probability")[1].alias("probability")
    scored = model.transform(documents.fillna({"text": ""})).select(
        *documents.columns, probability
    )
    return scored.withColumn("prediction", expr("CAST(probability > 0.5 AS INT)"))


def _read_documents_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all documents, and the binary quality `label` of those that have one."""
    labels = read_table(spark, data_dir, "labels").filter("quality IN (0, 1)")
    return read_table(spark, data_dir, "documents"), labels.withColumnRenamed(
        "quality", "label"
    )


def text_term_vectors(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Return each document's tokens, their hash buckets, and the term count per bucket."""
    vectors = with_term_counts(read_table(spark, data_dir, "documents"), [size])
    counts = unwrap_udt(f"counts_{size}")
    return vectors.select(
        "doc_id",
        "tokens",
        counts["indices"].alias("buckets"),
        counts["values"].cast("array<int>").alias("bucket_counts"),
    )


def text_classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC of each hyperparameter combination, flagging the best."""
    documents, labels = _read_documents_and_labels(spark, data_dir)
    vectors = build_training_vectors(documents.join(labels, "doc_id"))
    with cached(vectors):
        trials, docs_cnt = cross_validate(vectors)
    rows = [
        (
            trial.num_features,
            trial.reg_param,
            docs_cnt,
            trial.mean_auc,
            trial is trials[0],
        )
        for trial in trials
    ]
    schema = "num_features INT, reg_param DOUBLE, docs_cnt BIGINT, mean_auc DOUBLE, is_best BOOLEAN"
    return literal_table(spark, rows, schema)


def text_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the labelled documents, refit with the best hyperparameters, and score all documents.

    Returns an empty DataFrame unless both classes are present.
    """
    documents, labels = _read_documents_and_labels(spark, data_dir)
    empty_df = literal_table(
        spark, [], "doc_id BIGINT, label INT, probability DOUBLE, prediction INT"
    )
    vectors = build_training_vectors(documents.join(labels, "doc_id"))
    with cached(vectors):
        trials = cross_validate(vectors).trials
        if not trials:
            return empty_df
        model = fit_classifier(vectors, trials[0].num_features, trials[0].reg_param)
    return (
        score(model, documents).join(labels, "doc_id", "left").select(*empty_df.columns)
    )
