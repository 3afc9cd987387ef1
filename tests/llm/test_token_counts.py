"""Tests for token statistics, checked against the tokenizer libraries and plain Python sums."""

import math
import os
import random
from fractions import Fraction
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from cartlake.llm.token_counts import (
    Tokenizer,
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|>  spelt out\n\n",
    generate_text(random.Random(0), 500),
] * 2
LENGTHS = [0, 0, 1, 5, 5, 5, 8, 100, 4_096, 10**10]


def vocabulary(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def histogram(table):
    return length_histogram(table([(length,) for length in LENGTHS], "n_tokens BIGINT"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizers(table, name):
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary(name)
        ).encode
    else:
        reference = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
        reference.encode_special_tokens = True
        encode = reference.encode
    docs_df = table(
        [(None, text, "old") for text in TEXTS], f"{DOCS_SCHEMA}, n_tokens STRING"
    )
    counts_df = count_tokens(docs_df, Tokenizer.from_file(vocabulary(name)))
    assert_rows(counts_df, [(None, text, len(encode(text or ""))) for text in TEXTS])


@pytest.mark.parametrize("character", [" ", "\n", "a", "!"])
def test_long_single_character_runs_are_fully_encoded(character):
    text = f"start{character * 2_000_000}end"
    reference = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    assert len(Tokenizer.from_file().encode(text)) == len(reference.encode(text))


def test_histogram_suffix_sums(histogram):
    assert_rows(
        histogram,
        [
            (
                length,
                LENGTHS.count(length),
                sum(other >= length for other in LENGTHS),
                sum(other for other in LENGTHS if other >= length),
                sum(min(other, length) for other in LENGTHS),
                sum(other <= length for other in LENGTHS) / len(LENGTHS),
                len(LENGTHS),
                sum(LENGTHS),
            )
            for length in set(LENGTHS)
        ],
    )


def test_quantiles_at_and_between_ranks(histogram):
    probs = [0.0, 0.2, 0.21, 0.3, 0.5, 0.7, 0.99, 1.0]
    ranks = [max(math.ceil(Fraction(str(prob)) * len(LENGTHS)), 1) for prob in probs]
    assert_rows(
        length_quantiles(histogram, probs), zip(probs, (LENGTHS[r - 1] for r in ranks))
    )


def test_truncated_totals_for_any_limit(histogram):
    limits = [0, 3, 5, 2_048, 4_096, 10**11]
    assert_rows(
        truncated_totals(histogram, limits),
        [
            (c, sum(min(n, c) for n in LENGTHS), sum(n > c for n in LENGTHS))
            for c in limits
        ],
    )


def test_empty_corpus_returns_empty_histogram(table):
    assert (
        length_histogram(
            count_tokens(table([], DOCS_SCHEMA), Tokenizer.from_file())
        ).collect()
        == []
    )
