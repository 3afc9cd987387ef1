"""Test the five pipeline stages on the test corpus with injected cases, and on edge cases."""

import random

import pytest

import corpus_pipeline
from cartlake.llm.frames import materialize
from cartlake.llm.tables import read_table
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import data_dir

FIRST_ID = 10**6


def documents(table, texts):
    rows = [
        (FIRST_ID + i, text, None, None, len(text or ""))
        for i, text in enumerate(texts)
    ]
    return table(rows, f"{DOCS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT")


def run_stages(spark, docs, input_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, input_dir))
        yield name, docs


def test_each_stage_removes_only_its_injected_case(spark, table, shop_dir):
    rng = random.Random(0)
    clean_text, passage, prefix, suffix = (generate_text(rng, 100) for _ in range(4))
    quote = read_table(spark, shop_dir, "benchmark").first().text
    # The insults are synthetic test data.
    injected_texts = [
        clean_text,
        f"{generate_text(rng, 50)}. You stupid idiot, you worthless moron.",
        f"{clean_text} again",
        f"{prefix}\n{passage}",
        f"{passage}\n{suffix}",
        f"{generate_text(rng, 50)} {quote.replace(' ', ' - ')}",
    ]
    docs = read_table(spark, shop_dir, "documents").union(
        documents(table, injected_texts)
    )
    results = dict(run_stages(spark, docs, shop_dir))
    mixed = results.pop("source_mix")
    texts_by_stage = {}
    for name, result in results.items():
        assert result.dtypes == docs.dtypes
        assert result.filter("n_chars != length(text)").isEmpty()
        rows = result.filter(f"doc_id >= {FIRST_ID}").sort("doc_id").collect()
        texts_by_stage[name] = [row.text for row in rows]
    assert texts_by_stage == {
        "toxicity": [clean_text, *injected_texts[2:]],
        "near_duplicates": [clean_text, *injected_texts[3:]],
        "substring_dedup": [clean_text, f"{prefix}\n", suffix, injected_texts[5]],
        "decontamination": [clean_text, f"{prefix}\n", suffix],
    }
    assert mixed.drop("epoch").subtract(results["decontamination"]).isEmpty()
    assert 0 < mixed.filter("epoch = 2").count() < mixed.filter("epoch = 1").count()
    assert mixed.filter("epoch = 1").count() < results["decontamination"].count()


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_all_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, table, shop_dir, texts
):
    colliding_cols = ["score", "row", "n_words", "contaminated", "copies", "`a.b`"]
    docs = documents(table, texts).selectExpr(
        "*", *(f"'mine' AS {name}" for name in colliding_cols)
    )
    results = dict(run_stages(spark, docs.union(docs), shop_dir))
    assert results["source_mix"].columns == [*docs.columns, "epoch"]
    # The last edge-case text repeats one word, so it is removed as a single repeated passage.
    assert results["decontamination"].sort("doc_id").collect() == docs.collect()[:-1]


def test_pipeline_runs_end_to_end(spark):
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 50
