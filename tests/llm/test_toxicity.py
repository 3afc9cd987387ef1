"""Tests for learning sentence toxicity scores from document labels. The insults are made up."""

import random

import pytest

from cartlake.llm import toxicity
from cartlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_doc_rows, generate_text

INSULTS = ["grumblesnout", "dunderpate", "mudwhistle"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def sentences(rng, count):
    return [
        generate_text(rng, rng.randrange(3, 12), vocabulary=200) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def labelled(table):
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(400):
        doc_sentences = sentences(rng, rng.randrange(1, 30))
        is_toxic = doc_id % 5 == 0
        if is_toxic:
            doc_sentences[
                rng.randrange(len(doc_sentences))
            ] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(doc_sentences))
        labels.append((doc_id, int(is_toxic or doc_id == 1)))
    docs = [
        *make_doc_rows(texts),
        (0, texts[0]),
        (None, "orphan"),
        (500, None),
        (501, "unlabelled"),
    ]
    return table(docs, DOCS_SCHEMA), table(
        [*labels, (0, 0), (None, 1), (500, 1), (501, None)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(*labelled)


def test_detects_toxic_sentences_at_end_of_long_text(table, model):
    clean_text = "! ".join(sentences(random.Random(1), 20_000))
    toxic_sentences = ["wö1 MUDWHISTLE wö2", "wö3 dunderpates"]
    toxic_text = f"{clean_text}? {toxic_sentences[0]}. wö4\n{toxic_sentences[1]}"
    clean_row, toxic_row = score_toxicity(
        table(make_doc_rows([clean_text, toxic_text]), DOCS_SCHEMA), model
    ).collect()
    assert clean_row.score < 0.3 and clean_row.sentences == []
    assert [
        toxic_text[span.start : span.end] for span in toxic_row.sentences
    ] == toxic_sentences
    score1, score2 = (span.score for span in toxic_row.sentences)
    assert min(score1, score2) > 0.7
    assert 1 - toxic_row.score == pytest.approx(
        (1 - score1) * (1 - score2) * (1 - clean_row.score)
    )


def test_handles_edge_case_texts_duplicates_and_column_name_collision(table, model):
    docs_df = table(
        [(None, text, "old") for text in EDGE_CASE_TEXTS * 2],
        f"{DOCS_SCHEMA}, score STRING",
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [(row.text, row.score, row.sentences) for row in scored_rows] == [
        (text, 0.0, []) for text in EDGE_CASE_TEXTS * 2
    ]
    assert score_toxicity(table([(1, None)], DOCS_SCHEMA), model).first().score == 0
    assert score_toxicity(table([], DOCS_SCHEMA), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "fit_toxicity", lambda clean, toxic, fraction: (clean, toxic)
    )
    docs_df, labels_df = labelled
    assert list(
        map(len, fit_toxicity_model(docs_df, labels_df.filter("doc_id < 400"), 20))
    ) == [20, 20]
    samples = fit_toxicity_model(docs_df, labels_df, max_bytes_per_class=9_000)
    assert samples == fit_toxicity_model(
        docs_df.repartition(3), labels_df, max_bytes_per_class=9_000
    )
    assert all(
        6_000 < len("".join(texts.to_pylist()).encode()) <= 9_000 for texts in samples
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0), (2, 1)]])
def test_scores_are_zero_without_informative_training_examples(table, labels):
    docs_df = table(make_doc_rows(["mudwhistle", "", "..."]), DOCS_SCHEMA)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == [0.0] * 3
