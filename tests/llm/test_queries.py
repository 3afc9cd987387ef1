"""Validate the operators on the test corpus against reference SQL or by held-out accuracy."""

import pandas as pd
import pytest

from cartlake.llm import queries
from tests.llm.corpora import split_on_whitespace
from tests.llm.test_near_duplicates import brute_force_similarity_join
from tests.support import assert_matches_sql, assert_rows, data_dir


def read_pandas_table(input_dir, name):
    return pd.read_parquet(f"{input_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries.KEPT_WORDS_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["substring_dedup", "nearest_embeddings", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, shop_dir, query, sql):
    assert_matches_sql(query(spark, shop_dir), sql, shop_dir)


def test_near_duplicate_classes_match_brute_force(spark, shop_dir):
    rows = (
        read_pandas_table(shop_dir, "documents")[["doc_id", "text"]].to_numpy().tolist()
    )
    assert_rows(
        queries.near_duplicate_classes(spark, shop_dir),
        brute_force_similarity_join(rows),
    )


def test_source_mix_meets_targets_within_tolerance(spark, shop_dir):
    mix = queries.source_mix(spark, shop_dir).toPandas()
    source_totals = mix.groupby("source").agg({"target": "first", "taken": "sum"})
    total_words = sum(
        len(split_on_whitespace(text))
        for text in read_pandas_table(shop_dir, "documents").text
    )
    assert source_totals.target.sum() == pytest.approx(total_words)
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.01
    )
    assert (mix.taken <= 3 * mix["size"]).all()


def test_token_length_histogram_counts_every_document(spark, shop_dir):
    histogram = queries.token_length_histogram(spark, shop_dir).toPandas()
    assert histogram.n_docs.sum() == len(read_pandas_table(shop_dir, "documents"))
    assert (
        histogram.truncated_tokens.max()
        == (histogram.n_docs * histogram.n_tokens).sum()
    )


def test_duplicate_documents_have_lower_perplexity(spark, shop_dir):
    scores = queries.language_model_scores(spark, shop_dir).toPandas()
    docs = read_pandas_table(shop_dir, "documents").merge(scores, validate="one_to_one")
    median_perplexity = docs.groupby(
        docs.text.duplicated(keep=False)
    ).perplexity.median()
    assert median_perplexity[True] < 5 < 500 < median_perplexity[False]


def test_language_id_accuracy_on_held_out_documents(spark, shop_dir):
    predictions = (
        queries.document_languages(spark, shop_dir).where("held_out").toPandas()
    )
    docs = read_pandas_table(shop_dir, "documents").merge(predictions)
    assert len(docs) > 200 and (docs.lang == docs.lang_pred).mean() > 0.95


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    input_dir = data_dir("sf0.1")
    predictions = queries.toxicity_scores(spark, input_dir).where("held_out").toPandas()
    docs = read_pandas_table(input_dir, "labels").merge(predictions)
    assert docs.toxic[docs.predicted == 1].mean() > 0.95
    assert docs.predicted[docs.toxic == 1].mean() > 0.85
