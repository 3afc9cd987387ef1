"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from cartlake.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    make_doc_rows,
    generate_text,
)
from tests.support import assert_rows


def brute_force_substring_dedup(texts, window):
    words_by_doc = [split_on_whitespace(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def assert_matches_brute_force(table, texts, window, shard_bytes):
    docs = table(make_doc_rows(texts), DOCS_SCHEMA).repartition(3)
    rows = (
        remove_repeated_passages(docs, window, shard_bytes=shard_bytes)
        .sort("doc_id")
        .collect()
    )
    for row, text, expected_words in zip(
        rows, texts, brute_force_substring_dedup(texts, window), strict=True
    ):
        assert split_on_whitespace(row.text) == expected_words
        assert (row.text is None) == (text is None)
        assert (
            row.n_words
            == len(split_on_whitespace(text))
            == len(expected_words) + row.n_removed
        )
        passages = [text[span.start : span.end] for span in row.removed]
        assert len(split_on_whitespace(" ".join(passages))) == row.n_removed
        assert row.n_removed or row.text == text


def test_handles_passages_near_window_size_at_every_offset(table):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for offset in range(40):
        for length in (34, 35, 36, 60):
            passage = generate_text(rng, length)
            texts.append(
                f"{generate_text(rng, offset)} {passage} {generate_text(rng, rng.randrange(20))}"
            )
            texts.append(
                f"{generate_text(rng, rng.randrange(20))}\n{passage.replace(' ', '  ', 5)}"
            )
    assert_matches_brute_force(table, texts, 35, shard_bytes=8_000)


@pytest.mark.parametrize("window", [1, 6, 9])
def test_removes_overlapping_repeats_with_small_vocabulary(table, window):
    rng = random.Random(window)
    texts = [generate_text(rng, rng.randrange(60), vocabulary=3) for _ in range(40)] + [
        "unique"
    ]
    assert_matches_brute_force(table, texts, window, shard_bytes=500)


def test_removes_passage_shared_by_many_documents(table):
    rng = random.Random(2)
    passage = generate_text(rng, 50)
    short_line = generate_text(rng, 25)
    texts = [
        f"{short_line} {generate_text(rng, 1 + i % 30)} {passage}" for i in range(1_500)
    ]
    assert_matches_brute_force(table, texts, 35, shard_bytes=100_000)


def test_preserves_whitespace_other_columns_and_duplicate_rows(table):
    rows = [
        (1, "Keep\tthis. a b c\n\nAnd this.", "old", 7),
        (None, " a  b c ", None, None),
        (2, "x y z", "old", 8),
        (2, "x y z", "old", 8),
    ]
    docs = table(rows, "doc_id BIGINT, body STRING, n_words STRING, `row.text` INT")
    result = remove_repeated_passages(docs, 3, text_col="body")
    assert result.columns == [
        "doc_id",
        "body",
        "n_words",
        "row.text",
        "n_removed",
        "removed",
    ]
    assert_rows(
        result.drop("removed"),
        [
            (1, "Keep\tthis. And this.", 7, 7, 3),
            (None, " ", 3, None, 3),
            *[(2, "", 3, 8, 3)] * 2,
        ],
    )


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_handles_corpus_without_words(table, texts):
    assert_matches_brute_force(table, texts, 35, shard_bytes=1_000)
