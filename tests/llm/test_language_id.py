"""Test Viterbi decoding against brute force, and language spans on synthetic languages."""

import random
from itertools import product

import numpy as np
import pytest

from cartlake.llm.language_id import identify_languages, fit_language_profiles
from cartlake.llm.viterbi import viterbi_decode
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_doc_rows
from tests.support import assert_rows

SYLLABLES = {
    "soft": ["la", "mé", "no", "li", "ou", "a"],
    "hard": ["krk", "st", "zt", "ück", "pf", "a"],
    "cyrillic": ["да", "не", "ко", "ти"],
}
LABELLED_SCHEMA = "text STRING, lang STRING"


def generate_language_text(rng, lang, n_words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def profiles(table):
    rng = random.Random(0)
    rows = [
        (generate_language_text(rng, lang, 100), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    edge_case_rows = [(None, "soft"), ("123", "mute"), ("unlabelled", None), rows[0]]
    return fit_language_profiles(table(rows + edge_case_rows, LABELLED_SCHEMA))


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    lengths = rng.integers(7, size=40)
    scores = rng.integers(-5, 1, size=(3, lengths.sum())).astype(np.float32)
    scores[0, ::5] = -np.inf
    offsets = np.cumsum(lengths)[:-1]

    def score_path(emissions, path):
        return emissions[list(path), range(len(path))].sum() - 2 * np.count_nonzero(
            np.diff(path)
        )

    decoded_paths = np.split(viterbi_decode(scores, lengths, 2), offsets)
    for emissions, path in zip(np.hsplit(scores, offsets), decoded_paths):
        best_score = max(
            score_path(emissions, candidate)
            for candidate in product(range(3), repeat=len(path))
        )
        assert score_path(emissions, path) == best_score


def test_spans_split_on_passages_and_script_changes_but_not_single_words(
    table, profiles
):
    rng = random.Random(1)
    segments = [
        (
            "soft",
            f"{generate_language_text(rng, 'soft', 15)} {generate_language_text(rng, 'hard', 1)} {generate_language_text(rng, 'soft', 14)}",
        ),
        ("hard", generate_language_text(rng, "hard", 9).upper()),
        ("cyrillic", generate_language_text(rng, "cyrillic", 1)),
    ]
    text = "1. " + " — ".join(passage for _, passage in segments)
    row = identify_languages(table([(1, text)], DOCS_SCHEMA), profiles).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("soft", pytest.approx(0.75))


def test_handles_edge_case_texts_duplicates_and_column_name_collision(table, profiles):
    assert profiles.languages == ["cyrillic", "hard", "soft"]
    texts = [*EDGE_CASE_TEXTS, "١٢٣ — 😀 ½", "東京", "ª"] * 2
    docs = table(
        [(None, text, "old") for text in texts], f"{DOCS_SCHEMA}, score STRING"
    )
    rows = identify_languages(docs, profiles).collect()
    for row, text in zip(rows, texts, strict=True):
        if any(character.isalpha() for character in text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1 and row.spans
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0.0, [])


def test_breaks_ties_by_language_name(table):
    identical_profiles = fit_language_profiles(
        table([("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    result = identify_languages(
        table(make_doc_rows(["same"]), DOCS_SCHEMA), identical_profiles
    )
    assert_rows(result.select("lang_pred", "score"), [("a", 0.5)])


def test_handles_empty_corpus_or_training_set(table, profiles):
    assert identify_languages(table([], DOCS_SCHEMA), profiles).collect() == []
    untrained_result = identify_languages(
        table([(1, "la")], DOCS_SCHEMA),
        fit_language_profiles(table([], LABELLED_SCHEMA)),
    )
    assert_rows(untrained_result, [(1, "la", "und", 0.0, [])])
