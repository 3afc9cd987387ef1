"""Test Stupid Backoff scoring against a recursive reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from cartlake.llm.language_model import score_documents
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_doc_rows, generate_text
from tests.support import assert_rows


def words_of(text):
    return tuple(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for length in range(1, order + 1):
            counts.update(words[i : i + length] for i in range(len(words) - length + 1))
    return counts


def backoff_score(ngram, counts):
    if len(ngram) == 1:
        return (counts[ngram] + 1) / (counts[()] + 1)
    if counts[ngram]:
        return counts[ngram] / counts[ngram[:-1]]
    return 0.4 * backoff_score(ngram[1:], counts)


def log_score(text, counts, order):
    words = words_of(text)
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    return math.fsum(math.log(backoff_score(ngram, counts)) for ngram in ngrams)


def generate_random_texts(seed):
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randrange(80), vocabulary=15) for _ in range(40)]
    return [*texts, texts[0], texts[1].upper().replace(" ", ", "), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_reference(table, order):
    texts = generate_random_texts(order)
    scored = score_documents(
        table(make_doc_rows(texts), DOCS_SCHEMA), order=order, shard_bytes=1_000
    )
    corpus_counts = count_ngrams(texts, order)
    assert_rows(
        scored.select("doc_id", "n_words", "log_score"),
        [
            (
                i,
                len(words_of(t)),
                log_score(t, corpus_counts - count_ngrams([t], order), order),
            )
            for i, t in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("training", [generate_random_texts(7), []])
def test_scores_with_separate_training_corpus(table, training):
    texts = generate_random_texts(8)
    docs = table(make_doc_rows(texts), DOCS_SCHEMA)
    training_docs = table(make_doc_rows(training), DOCS_SCHEMA)
    counts = count_ngrams(training, 3)
    assert_rows(
        score_documents(docs, training_docs, shard_bytes=2_000).select(
            "doc_id", "log_score"
        ),
        [(i, log_score(text, counts, 3)) for i, text in enumerate(texts)],
    )


def test_matches_hand_computed_scores_with_duplicates_and_column_name_collision(table):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "b a", None), (3, None, "y")]
    scored = score_documents(table(rows, f"{DOCS_SCHEMA}, log_score STRING"))
    duplicate_score = 3 / 5 * 1 / 2
    reversed_score = 3 / 5 * 0.4 * 3 / 5
    assert_rows(
        scored.select("doc_id", "n_backoffs", "log_score", "perplexity"),
        [
            *[(1, 0, math.log(duplicate_score), duplicate_score**-0.5)] * 2,
            (None, 1, math.log(reversed_score), reversed_score**-0.5),
            (3, 0, 0.0, None),
        ],
    )


def test_empty_corpus_returns_no_rows(table):
    assert score_documents(table([], DOCS_SCHEMA)).collect() == []
