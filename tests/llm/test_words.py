"""Tests for word splitting and hashing, checked against regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.arrays import slice_by_budget
from cartlake.llm.words import RunHasher, Words, alphanumeric
from tests.llm.corpora import split_on_whitespace

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00\x1c.é東😀", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    words = Words.of(array)
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert words.strings().to_pylist() == [
        word for t in texts for word in split_on_whitespace(t)
    ]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [word for text in texts for word in re.findall(pattern, text or "")]
    assert Words.of(array, alphanumeric).strings().to_pylist() == expected


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts * 2, pa.string()))
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@given(TEXTS)
@settings(deadline=None)
def test_spans_use_character_offsets(texts):
    words = Words.of(pa.array(texts, pa.string()))
    indices = np.arange(len(words))
    for text, spans in zip(
        texts, words.spans(indices, indices + 1).to_pylist(), strict=True
    ):
        assert [
            text[span["start"] : span["end"]] for span in spans
        ] == split_on_whitespace(text)


def test_ngram_hash_is_position_independent_and_order_sensitive():
    hasher = RunHasher(Words.of(pa.array(["a b c x a b c b a c"])).hashes())
    original_hash, shifted_hash, reordered_hash = hasher(np.array([0, 4, 7]), 3)
    assert original_hash == shifted_hash != reordered_hash


def test_oversized_item_gets_its_own_slice():
    slices = slice_by_budget(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
