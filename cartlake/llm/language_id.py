"""Span-level and document-level language identification.

Each word's script determines its candidate languages. The candidates score the word by its byte
n-grams, and Viterbi decoding labels the words, with a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from cartlake.llm.arrays import (
    slice_by_budget,
    group_sums,
    to_list_array,
    to_struct_array,
    find_runs,
    mix64,
)
from cartlake.llm.frames import CHUNK_BYTES, annotate, byte_sizes, quoted, sanitize_utf8
from cartlake.llm.scripts import N_SCRIPTS, by_script
from cartlake.llm.subwords import Subwords
from cartlake.llm.viterbi import viterbi_decode
from cartlake.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_GRAM_SIZES = range(2, 6)
_NUM_HASH_FEATURES = 2**16
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.05
# Interpolation weight of the pooled n-gram distribution in each language's distribution.
_SMOOTHING = 0.01
# Caps the log-likelihood penalty that a single word, such as a name, can give a language.
_MAX_WORD_EVIDENCE = 6.0
_OUTPUT_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start INT, end INT, lang STRING>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-gram log-probabilities and allowed scripts for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    has_script: np.ndarray


def fit_language_profiles(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text"
) -> LanguageProfiles:
    """Fit profiles from the n-gram and script counts of all labelled rows, including duplicates.

    Counts are pre-aggregated per task, and the result has a fixed size per language. Languages
    whose texts contain no letters are skipped. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` languages.
    """
    lang = col(quoted(lang_col)).cast("string").alias("lang")
    labelled_df = docs.select(lang, sanitize_utf8(text_col).alias("text")).filter(
        isnotnull("lang")
    )
    lang_rows = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    languages = sorted(row.lang for row in lang_rows)
    task_counts_df = labelled_df.mapInArrow(
        partial(_count_features, languages), "lang INT, feature INT, n BIGINT"
    )
    totals = (
        task_counts_df.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_HASH_FEATURES + N_SCRIPTS))
    counts[totals["lang"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    nonempty_idx = np.flatnonzero(counts.any(axis=1))
    return _build_profiles(
        [languages[i] for i in nonempty_idx],
        *np.hsplit(counts[nonempty_idx], [_NUM_HASH_FEATURES]),
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = 12.0,
    text_col: str = "text",
) -> DataFrame:
    """Add `spans`, `lang_pred` and `score` columns, replacing any existing ones.

    `spans` holds the character offsets of single-language segments. `lang_pred` is the language
    with the most words, with ties broken by name. `score` is its fraction of the words times the
    probability that those words are in that language. Null texts and texts without letters get
    `und`, a score of 0 and no spans, as do all texts if `profiles` has no languages.
    """
    # A chunk holds one score per word and language, so use smaller chunks for more languages.
    chunk_bytes = CHUNK_BYTES * 8 // max(len(profiles.languages), 8)
    identify_fn = (
        partial(_identify_batch, profiles, switch_penalty)
        if profiles.languages
        else _label_undetermined
    )
    return annotate(docs, text_col, identify_fn, _OUTPUT_SCHEMA, chunk_bytes)


def _extract_features(texts: pa.Array) -> tuple[Words, Subwords, np.ndarray]:
    """Return the words in `texts`, their n-grams, and the hashed feature index of each n-gram."""
    words = Words.of(texts, by_script)
    subwords = Subwords.of(words, _GRAM_SIZES)
    return (
        words,
        subwords,
        (mix64(subwords.grams) % _NUM_HASH_FEATURES).astype(np.int64),
    )


def _count_features(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _NUM_HASH_FEATURES + N_SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique():
            ngram_counts, script_counts = np.split(
                counts[languages.index(lang.as_py())], [_NUM_HASH_FEATURES]
            )
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_by_budget(byte_sizes(texts), CHUNK_BYTES):
                words, subwords, features = _extract_features(texts[row_slice])
                ngram_counts += np.bincount(
                    features, subwords.frequencies(), _NUM_HASH_FEATURES
                )
                script_counts += np.bincount(words.classes, minlength=N_SCRIPTS)
    lang_idx, feature_idx = np.array(np.nonzero(counts), np.int32)
    nonzero_counts = counts[lang_idx, feature_idx].astype(np.int64)
    yield pa.record_batch(
        {"lang": lang_idx, "feature": feature_idx, "n": nonzero_counts}
    )


def _build_profiles(
    languages: list[str], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageProfiles:
    lang_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    pooled_probs = (ngram_counts.sum(axis=0) + 1) / (
        ngram_counts.sum() + _NUM_HASH_FEATURES
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * lang_probs + _SMOOTHING * pooled_probs
    ).astype(np.float32)
    has_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    # If a script has no candidate language, allow all languages for it.
    return LanguageProfiles(
        languages, log_probabilities, has_script | ~has_script.any(axis=0)
    )


def _score_words(
    profiles: LanguageProfiles, texts: pa.Array
) -> tuple[Words, np.ndarray]:
    """Return the words and their per-language log-likelihoods relative to the best candidate."""
    words, subwords, features = _extract_features(texts)
    log_likelihoods = [
        subwords.per_word(row[features]) for row in profiles.log_probabilities
    ]
    # Average over the n-gram sizes, since each size covers the same bytes.
    scores = np.array(log_likelihoods, np.float32) / len(_GRAM_SIZES)
    is_candidate = profiles.has_script[:, words.classes]
    scores -= scores.max(axis=0, where=is_candidate, initial=-np.inf)
    return words, np.where(
        is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), -np.inf
    )


def _identify_batch(
    profiles: LanguageProfiles, switch_penalty: float, texts: pa.Array
) -> pa.StructArray:
    words, scores = _score_words(profiles, texts)
    labels = viterbi_decode(scores, words.counts, switch_penalty)
    votes = np.array(
        [
            group_sums(labels == lang_idx, words.bounds)
            for lang_idx in range(len(scores))
        ]
    )
    doc_labels = votes.argmax(axis=0)
    matches_doc_label = labels == doc_labels[words.owners]
    log_likelihoods = np.array(
        [
            group_sums(np.where(matches_doc_label, row, 0), words.bounds)
            for row in scores
        ]
    )
    log_posterior = log_likelihoods[
        doc_labels, np.arange(len(texts))
    ] - np.logaddexp.reduce(log_likelihoods)
    lang_names = pa.array([*profiles.languages, UNDETERMINED])
    run_starts, run_ends = find_runs(labels + 1, words.bounds)
    return to_struct_array(
        lang_pred=lang_names.take(np.where(words.counts > 0, doc_labels, len(scores))),
        score=votes.max(axis=0) / np.maximum(words.counts, 1) * np.exp(log_posterior),
        spans=words.spans(
            run_starts, run_ends, lang=lang_names.take(labels[run_starts])
        ),
    )


def _label_undetermined(texts: pa.Array) -> pa.StructArray:
    empty = np.zeros(0, np.int32)
    empty_spans = to_struct_array(
        start=empty, end=empty, lang=pa.array([], pa.string())
    )
    return to_struct_array(
        lang_pred=pa.repeat(UNDETERMINED, len(texts)),
        score=np.zeros(len(texts)),
        spans=to_list_array(empty_spans, empty, len(texts)),
    )
