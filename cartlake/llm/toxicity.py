"""Finding toxic documents and the sentences that make them so, from document labels alone.

A document is a bag of sentences, and a sentence has the byte n-grams of its words as features, so
that inflections and compounds of an insult count too. `noisy_or` holds the model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, octet_length, xxhash64

from cartlake.llm import noisy_or
from cartlake.llm.arrays import slice_by_budget, group_sums, to_struct_array
from cartlake.llm.frames import annotate, byte_sizes, materialize, quoted, sanitize_utf8
from cartlake.llm.subwords import Subwords
from cartlake.llm.words import Words, alphanumeric
from cartlake.operators.dedup import get_earliest_records
from cartlake.operators.joins import union_by_name

_GRAM_SIZES = range(4, 9)
_MAX_FEATURES = 20_000
# An n-gram is a feature only if it recurs in toxic text, is several times as frequent there as in
# clean text, and the log-likelihood ratio of that difference is significant.
_MIN_OCCURRENCES = 3
_MIN_ENRICHMENT = 4
_MIN_SIGNIFICANCE = 5
# At this log-likelihood ratio, the prior of a feature's weight has half of its greatest width.
_CONFIDENCE_HALF_SATURATION = 20
_FIT_CHUNK_BYTES = 2**19
_SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))
_OUTPUT_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start INT, end INT, score DOUBLE>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The n-grams that speak for toxicity, at most `_MAX_FEATURES`, and their weights."""

    grams: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 20_000,
    max_bytes_per_class: int = 24 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the model to the documents that `labels` marks 1 (toxic) or 0 (clean).

    The fit runs in the application's own process, on a sample of whole documents within the two
    bounds. The sample is drawn by hash, so it repeats, and weighted back to the share of each
    class. Copies of a text count once, and an id with both labels is toxic. Rows with a null id,
    text or label are not used. Without examples of both classes, every text will score 0.
    """
    doc_id = col(quoted(id_col)).alias("id")
    label = col(quoted(label_col)).cast("int")
    known = (
        labels.where(label.isin(0, 1)).groupBy(doc_id).agg(F.max(label).alias("label"))
    )
    known = materialize(known.where(isnotnull("id")))
    by_hash = [xxhash64("id"), "id"]
    drawn = union_by_name(
        known.where(col("label") == value).orderBy(by_hash).limit(max_rows_per_class)
        for value in (0, 1)
    )
    texts = docs.select(doc_id, sanitize_utf8(text_col).alias("text")).join(
        broadcast(drawn), "id"
    )
    texts = texts.withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
    fitting = texts.where(col("size") <= max_bytes_per_class)
    sample = materialize(get_earliest_records(fitting, ["label", "draw"], ["id"]))
    clean, toxic = (
        _collect_texts_within_budget(
            sample.where(col("label") == value), max_bytes_per_class
        )
        for value in (0, 1)
    )
    return fit_toxicity(clean, toxic, known.agg(avg("label")).first()[0])


def fit_toxicity(clean: pa.Array, toxic: pa.Array, toxic_share: float) -> ToxicityModel:
    """Fit the model to samples of a corpus in which `toxic_share` of the documents are toxic."""
    if len(clean) == 0 or len(toxic) == 0:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    grams, scales = _select_toxic_ngrams(clean, toxic)
    sizes = np.array([len(clean), len(toxic)])
    class_weights = np.array([1 - toxic_share, toxic_share]) * sizes.sum() / sizes
    bags = noisy_or.Bags(
        *_sentence_features(pa.chunked_array([clean, toxic]), grams),
        labels=np.repeat([0, 1], sizes),
        weights=np.repeat(class_weights, sizes),
    )
    weights = noisy_or.fit_weights(bags, scales)
    return ToxicityModel(grams[weights > 0], weights[weights > 0])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` and `sentences` to every row, replacing columns of those names.

    `score` is the probability that at least one sentence of the whole text is toxic, and 0 for a
    null or wordless text. `sentences` are those that score `sentence_threshold` on their own, as
    character spans from their first word to their last. A sentence ends at `.`, `!`, `?` or a
    line break. Equal texts get equal results.
    """
    return annotate(
        docs, text_col, partial(_score_batch, model, sentence_threshold), _OUTPUT_SCHEMA
    )


class _Sentences:
    """The sentences of some texts, as runs of their words."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words.of(texts, alphanumeric)
        self.subwords = Subwords.of(words, _GRAM_SIZES)
        stops = np.flatnonzero(
            np.frombuffer(words.data.translate(_SENTENCE_ENDS), bool)
        )
        self.bounds = np.union1d(np.searchsorted(words.starts, stops), words.bounds)
        self.owners = words.owners[self.bounds[:-1]]

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Where each of the words' n-grams is in `grams`; -1 if it is not."""
        return pd.Index(grams).get_indexer(self.subwords.grams)


def _score_batch(
    model: ToxicityModel, threshold: float, texts: pa.Array
) -> pa.StructArray:
    sentences = _Sentences(texts)
    weights = np.append(model.weights, 0)[sentences.find(model.grams)]
    hazards = noisy_or.hazard(
        group_sums(sentences.subwords.per_word(weights), sentences.bounds)
    )
    scores = noisy_or.probability(hazards)
    offending = np.flatnonzero(scores >= threshold)
    first = sentences.bounds[offending]
    end = sentences.bounds[offending + 1]
    return to_struct_array(
        score=noisy_or.probability(np.bincount(sentences.owners, hazards, len(texts))),
        sentences=sentences.words.spans(first, end, score=scores[offending]),
    )


def _collect_texts_within_budget(sample: DataFrame, max_bytes: int) -> pa.Array:
    """Fetch texts in the order of `draw` for as long as they fit into `max_bytes` together."""
    sizes = sample.select("draw", "size").toArrow().sort_by("draw")
    draws = sizes["draw"].to_numpy()[np.cumsum(sizes["size"].to_numpy()) <= max_bytes]
    if len(draws) == 0:
        return pa.array([], pa.string())
    fetched = (
        sample.where(col("draw") <= int(draws[-1])).select("draw", "text").toArrow()
    )
    return fetched.sort_by("draw")["text"].combine_chunks()


def _iter_sentence_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, _Sentences]]:
    for rows in slice_by_budget(byte_sizes(texts), _FIT_CHUNK_BYTES):
        yield rows.start, _Sentences(texts[rows])


def _count_ngrams(texts: pa.Array) -> Iterator[pd.Series]:
    """Chunk by chunk, in how many words each n-gram occurs, counting a word once per text."""
    for _, sentences in _iter_sentence_chunks(texts):
        subwords = sentences.subwords
        entries = pd.unique(
            subwords.slots * len(texts) + sentences.words.owners
        ) // len(texts)
        counts = pd.Series(np.bincount(entries)[subwords.entries], subwords.grams)
        yield counts.groupby(level=0).sum()


def _find_frequent_ngrams(texts: pa.Array) -> tuple[pd.Series, int]:
    """The `_gram_counts` that reach `_MIN_OCCURRENCES`, and the total of all of them."""
    grams = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int32)
    for part in _count_ngrams(texts):
        found = part.index.to_numpy()
        slots = np.searchsorted(grams, found)
        is_new = slots == np.searchsorted(grams, found, "right")
        counts[slots[~is_new]] += part.to_numpy()[~is_new]
        grams = np.insert(grams, slots[is_new], found[is_new])
        counts = np.insert(counts, slots[is_new], part.to_numpy()[is_new])
    recurs = counts >= _MIN_OCCURRENCES
    return pd.Series(counts[recurs], grams[recurs]), counts.sum()


def _select_toxic_ngrams(
    clean: pa.Array, toxic: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that are clearly more frequent in toxic text, and how far each can be trusted."""
    in_toxic, all_toxic = _find_frequent_ngrams(toxic)
    in_clean = pd.Series(0.5, in_toxic.index)
    all_clean = 0
    for part in _count_ngrams(clean):
        in_clean += part.reindex(in_toxic.index, fill_value=0)
        all_clean += part.sum()
    share = (all_toxic + 1) / (all_toxic + all_clean + 2)
    over = in_toxic / ((in_toxic + in_clean) * share)
    under = in_clean / ((in_toxic + in_clean) * (1 - share))
    significance = in_toxic * np.log(over) + in_clean * np.log(under)
    is_telling = (over >= _MIN_ENRICHMENT * under) & (significance >= _MIN_SIGNIFICANCE)
    best = significance[is_telling].nlargest(_MAX_FEATURES)
    return (
        best.index.to_numpy(),
        (2 * best / (best + _CONFIDENCE_HALF_SATURATION)).to_numpy(),
    )


def _sentence_features(texts: pa.ChunkedArray, grams: np.ndarray) -> list[np.ndarray]:
    """The first five arrays of `Bags`, for just the words and sentences with one of `grams`."""
    parts, n_instances, n_tokens = [], 0, 0
    for first_text, sentences in _iter_sentence_chunks(texts):
        subwords = sentences.subwords
        found = sentences.find(grams)
        entries, holders = np.unique(subwords.entries[found >= 0], return_inverse=True)
        words = np.flatnonzero(np.isin(subwords.slots, entries))
        tokens = np.searchsorted(entries, subwords.slots[words])
        in_sentence = np.searchsorted(sentences.bounds, words, "right") - 1
        featured, instances = np.unique(in_sentence, return_inverse=True)
        numbered = n_instances + instances, n_tokens + tokens, n_tokens + holders
        parts.append(
            (*numbered, found[found >= 0], first_text + sentences.owners[featured])
        )
        n_instances = n_instances + len(featured)
        n_tokens = n_tokens + len(entries)
    return [np.concatenate(arrays) for arrays in zip(*parts)]
