"""Test that all text operators handle arbitrary columns, very large texts and executor loss."""

import random

import pytest
from pyspark.sql.functions import expr, make_valid_utf8, md5

from cartlake.llm.decontamination import find_contamination
from cartlake.llm.language_id import identify_languages, fit_language_profiles
from cartlake.llm.language_model import score_documents
from cartlake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from cartlake.llm.near_duplicates import drop_near_duplicates
from cartlake.llm.substrings import remove_repeated_passages
from cartlake.llm.token_counts import Tokenizer, count_tokens
from cartlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import DOCS_SCHEMA, make_doc_rows, generate_text

OTHER_COLUMNS = {
    "source": "'web'",
    "toxic": "doc_id % 2 = 0",
    "fetched": "TIMESTAMP '2026-03-08 07:30:00Z'",
    "price": "1.50",
    "tags": "map('sizes', array(1, NULL))",
    "row": "named_struct('text', 'mine')",
    "_key": "X'00FF'",
}

OPERATORS = {
    "near_duplicates": drop_near_duplicates,
    "substrings": remove_repeated_passages,
    "language_model": score_documents,
    "mixing": lambda docs: apply_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, [1]))
    ),
    "token_counts": lambda docs: count_tokens(docs, Tokenizer.from_file()),
    "language_id": lambda docs: identify_languages(
        docs, fit_language_profiles(docs, "source")
    ),
    "toxicity": lambda docs: score_toxicity(docs, fit_toxicity_model(docs, docs)),
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id"), max_shipped_bytes=0
    ),
}


@pytest.fixture(scope="module")
def docs(table):
    texts = [generate_text(random.Random(0), 200_000), "é" * 1_000_000, None]
    # The invalid UTF-8 bytes are synthetic test data.
    invalid_utf8_df = table([(3, b"caf\xe9 \xc3 \xa9")], "doc_id BIGINT, text BINARY")
    df = table(make_doc_rows(texts), DOCS_SCHEMA).union(
        invalid_utf8_df.selectExpr("doc_id", "CAST(text AS STRING)")
    )
    return df.withColumns(
        {name: expr(sql_expr) for name, sql_expr in OTHER_COLUMNS.items()}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_recovers_from_shuffle_output_loss(spark, docs, name):
    def normalize(df):
        return df.select(*docs.columns).withColumn("text", md5(make_valid_utf8("text")))

    result = normalize(OPERATORS[name](docs))
    expected = sorted(normalize(docs).collect())
    assert sorted(result.collect()) == expected
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == expected
