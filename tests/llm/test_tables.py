"""Tests for a corpus whose tables have non-default column types and extra columns."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartlake.llm import queries
from tests.llm.corpora import generate_text


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    duplicate_text, unique_text, benchmark_text = (
        generate_text(rng, 60) for _ in range(3)
    )
    tables = {
        "documents": {
            "doc_id": ["a", "b", "c", "d"],
            "text": [duplicate_text, duplicate_text, unique_text, benchmark_text],
            "licence": ["open", "open", "closed", "open"],
        },
        "labels": {"doc_id": ["a"], "toxic": [False]},
        "benchmark": {"item_id": ["quiz/1"], "text": [benchmark_text]},
        # The first component of vector 1 is below 0.5 as a double, but not as a float.
        "embeddings": {"vec_id": [0, 1], "embedding": [[1.0, 0.0], [0.5 - 1e-12, 1.0]]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_pipeline_preserves_extra_columns(spark, folder):
    result_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "licence", "source", "epoch"
    )
    assert sorted(result_df.collect()) == [
        ("a", "open", None, 1),
        ("c", "closed", None, 1),
    ]


def test_benchmark_supports_string_item_ids(spark, folder):
    contaminated_df = queries.benchmark_contamination(spark, folder).filter(
        "contaminated"
    )
    digest = hashlib.sha256(b"quiz/1").hexdigest()
    assert contaminated_df.select("doc_id", "items_sha256").collect() == [("d", digest)]


def test_embeddings_preserve_double_precision(spark, folder):
    assert queries.nearest_embeddings(spark, folder).collect() == [(0, 1, 1, 256 * 127)]
