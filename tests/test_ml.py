"""Validate models and statistics against NumPy, MLlib's statistical tests and held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from cartlake.ml import logistic, samples, statistics, text
from tests.awkward_tables import write_tables
from tests.support import assert_rows, collect_rows, run_sql

L1, L2 = 0.24, 0.03


def read_samples(tables_dir):
    """Parse the samples with DuckDB and return features and labels as NumPy arrays."""
    rows = collect_rows(run_sql(samples.PARSED_SAMPLES_SQL, tables_dir))
    features = np.zeros((len(rows), samples.NUM_FEATURES))
    for row, (_, _, indices, values) in zip(features, rows):
        row[np.array(indices, dtype=int) - 1] = values
    return features, np.array([label for _, label, _, _ in rows])


def class_probabilities(margins):
    """Apply softmax, treating a single margin column as the log-odds of class 1 vs. class 0."""
    if margins.shape[1] == 1:
        margins = np.c_[np.zeros(len(margins)), margins]
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def objective(margins, labels, standardised_weights):
    loss = -np.log(class_probabilities(margins)[np.arange(len(labels)), labels]).mean()
    return (
        loss
        + L1 * np.abs(standardised_weights).sum()
        + L2 * (standardised_weights**2).sum()
    )


def assert_near_optimum(coefficients, features, labels):
    """Assert that the objective is within 1% of the minimum found by proximal gradient descent."""
    has_variance = features.min(axis=0) < features.max(axis=0)
    stddev = features.std(axis=0, ddof=1)
    standardised = (features - features.mean(axis=0))[:, has_variance] / stddev[
        has_variance
    ]
    design_matrix = np.c_[np.ones(len(labels)), standardised]
    num_outputs = len(coefficients)
    targets = np.eye(labels.max() + 1)[labels]
    weights = np.zeros((num_outputs, design_matrix.shape[1]))
    step = len(labels) / np.linalg.norm(design_matrix, 2) ** 2
    for _ in range(1_000):
        residuals = (class_probabilities(design_matrix @ weights.T) - targets)[
            :, -num_outputs:
        ]
        weights -= step * residuals.T @ design_matrix / len(labels)
        magnitudes = np.maximum(np.abs(weights[:, 1:]) - step * L1, 0) / (
            1 + 2 * step * L2
        )
        weights[:, 1:] = np.sign(weights[:, 1:]) * magnitudes

    min_objective = objective(design_matrix @ weights.T, labels, weights[:, 1:])
    margins = coefficients[:, 0] + features @ coefficients[:, 1:].T
    assert objective(margins, labels, coefficients[:, 1:] * stddev) == pytest.approx(
        min_objective, rel=0.01
    )
    assert not coefficients[:, 1:][:, ~has_variance].any()


@pytest.fixture(params=["shop", "awkward"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_binomial_fit_converges_to_optimum(spark, filled_dir):
    rows = sorted(collect_rows(logistic.logistic_binomial_job(spark, filled_dir)))
    assert [index for index, _ in rows] == list(range(21))
    features, labels = read_samples(filled_dir)
    assert_near_optimum(
        np.array([[weight for _, weight in rows]]), features, np.minimum(labels, 1)
    )


def test_multinomial_fit_converges_to_optimum(spark, filled_dir):
    rows = sorted(collect_rows(logistic.logistic_multinomial_fit(spark, filled_dir)))
    coefficients = np.array([weight for *_, weight in rows]).reshape(3, 21)
    assert coefficients[:, 0].sum() == pytest.approx(0, abs=1e-9)
    assert_near_optimum(coefficients, *read_samples(filled_dir))


def test_chi_square_matches_mllib(spark, table, filled_dir):
    features, labels = read_samples(filled_dir)
    df = table(
        zip(labels.tolist(), features[:, 14:].tolist()),
        "label INT, codes ARRAY<DOUBLE>",
    )
    mllib_results = ChiSquareTest.test(
        df.withColumn("codes", array_to_vector("codes")), "codes", "label", True
    )
    expected = mllib_results.selectExpr(
        "featureIndex + 15", "statistic", "degreesOfFreedom", "round(pValue, 6)"
    )
    assert_rows(
        statistics.chi_square_features(spark, filled_dir), collect_rows(expected)
    )


def test_chi_square_supports_high_cardinality_features(spark):
    df = spark.range(30_000).selectExpr(
        "array(double(id)) AS features", "int(id % 2) AS label"
    )
    (result,) = statistics.chi_square(df, [1]).collect()
    assert (result.statistic, result.degrees_of_freedom) == (30_000, 29_999)
    assert result.p_value == pytest.approx(0.5, abs=0.01)


def test_training_is_skipped_when_a_class_is_missing(spark, tmp_path):
    tables = {
        "feature_lines": [(1, "1 1:1"), (2, "2")],
        "documents": [(1, "a")],
        "labels": [(1, 1)],
    }
    tables_dir = write_tables(tmp_path, tables)
    logistic_jobs = [logistic.logistic_binomial_job, logistic.logistic_multinomial_fit]
    for job in (*logistic_jobs, text.text_classifier_job, text.text_classifier_tuning):
        assert job(spark, tables_dir).isEmpty()


def test_term_vectors_count_tokens_per_hash_bucket(spark, awkward_dir):
    get_bucket = HashingTF(numFeatures=10).indexOf
    expected = []
    docs = collect_rows(run_sql("FROM documents", awkward_dir))
    tokens_by_doc = {
        key: re.findall(r"\S+", (body or "").lower(), re.ASCII) for key, body in docs
    }
    buckets = {
        token: get_bucket(token) for token in set().union(*tokens_by_doc.values())
    }
    for doc_id, tokens in tokens_by_doc.items():
        counts = Counter(buckets[token] for token in tokens)
        expected.append(
            (doc_id, tokens, sorted(counts), [counts[key] for key in sorted(counts)])
        )
    assert_rows(text.text_term_vectors(spark, awkward_dir, size=10), expected)


def test_tuning_flags_exactly_one_best_trial(spark, shop_dir):
    trials = text.text_classifier_tuning(spark, shop_dir).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    labelled_docs = run_sql(
        "FROM labels JOIN documents USING (doc_id) WHERE quality IN (0, 1)", shop_dir
    )
    assert len({(trial.num_features, trial.reg_param) for trial in trials}) == 6
    assert {trial.docs_cnt for trial in trials} == {labelled_docs.num_rows}
    assert 0.6 <= best_trial.mean_auc == max(trial.mean_auc for trial in trials) <= 1


def test_classifier_predicts_held_out_labels(spark, awkward_dir):
    scored = {
        row.doc_id: row
        for row in text.text_classifier_job(spark, awkward_dir).collect()
    }
    docs = dict(collect_rows(run_sql("FROM documents", awkward_dir)))
    held_out_ids = [
        key
        for key, row in scored.items()
        if row.label is None and (docs[key] or "").strip()
    ]
    assert scored.keys() == docs.keys()
    assert all(row.prediction == (row.probability > 0.5) for row in scored.values())
    assert len(held_out_ids) > 10
    assert all(scored[key].prediction == ("Good" in docs[key]) for key in held_out_ids)


def test_classifier_trains_on_two_labelled_documents_after_observe_call(
    spark, tmp_path
):
    spark.range(1).observe(Observation(), count("*")).collect()
    tables = {"documents": [(1, "a"), (2, None), (3, "A")], "labels": [(1, 1), (2, 0)]}
    scored = text.text_classifier_job(spark, write_tables(tmp_path, tables))
    assert_rows(scored.drop("probability"), [(1, 1, 1), (2, 0, 0), (3, None, 1)])


def test_saved_classifier_ignores_case_and_word_order(table, tmp_path):
    training = table([("fine lamp", 1), ("broken lamp", 0)], "text STRING, label INT")
    text.fit_classifier(text.build_training_vectors(training), 100, 0.1).save(
        str(tmp_path / "model")
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    variants = table([("fine lamp",), (" LAMP\nFine",)], "text STRING")
    first, second = text.score(model, variants).collect()
    assert first.probability == second.probability > 0.5


def test_roc_auc_is_exact_for_many_distinct_scores(table):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=5_000)
    scores = rng.normal(size=5_000) + labels
    df = table(zip(scores.tolist(), labels.tolist()), "rawPrediction DOUBLE, label INT")
    expected_auc = np.mean(scores[labels == 1, None] > scores[labels == 0])
    assert text.compute_roc_auc(df) == pytest.approx(expected_auc, abs=1e-12)
