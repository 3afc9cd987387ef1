"""Document scoring with a corpus-wide stupid-backoff n-gram model.

The model consists of n-gram count tables, partitioned by n-gram hash. Each document is exploded
into n-grams, which are joined to the tables, and its per-word scores are summed. `count_tables`
runs the aggregation and the join in a way that avoids hot keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, try_divide

from cartlake.llm.arrays import group_sums
from cartlake.llm.count_tables import FAN_IN, REQUEST_SCHEMA, CountTables, mark_no_reply
from cartlake.llm.frames import materialize, quoted
from cartlake.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from cartlake.llm.words import RunHasher, Words, alphanumeric
from cartlake.operators.joins import union_by_name

_OUTPUT_SCHEMA = "n_words BIGINT, n_backoffs BIGINT, log_score DOUBLE"


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score each document using the n-gram counts of the full `training` corpus.

    Without `training`, scoring is leave-one-out over `docs`. A document's own n-grams are excluded
    so that it cannot predict itself; n-grams from its copies and duplicate rows still count.

    Text is lowercased and split on ASCII whitespace and punctuation. A word scores
    `count(context, word) / count(context)` for the longest context it was observed after, using up
    to `order - 1` preceding words of its document. Each word dropped from the context multiplies
    the score by `backoff`. The unigram fallback is `(count(word) + 1) / (total words + 1)`.

    Returns every row with `n_words`, `n_backoffs`, `log_score` (the sum of the natural logs of the
    word scores) and `perplexity`, replacing existing columns with those names. A text that is null
    or has no words gets a `log_score` of 0 and a null `perplexity`.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff above 0 and at most 1"
        )
    corpus = ShardedCorpus.of(docs, text_col, shard_bytes)
    leave_one_out = training is None
    if not leave_one_out:
        train_corpus = ShardedCorpus.of(
            training.select(quoted(text_col)), text_col, shard_bytes
        )
    tables = CountTables(
        corpus.count if leave_one_out else corpus.count + train_corpus.count, fan_in
    )

    def build_requests(lengths: list[int]) -> DataFrame:
        requests_df = corpus.map(
            partial(_build_ngram_requests, lengths, leave_one_out, tables.buckets),
            REQUEST_SCHEMA,
        )
        if leave_one_out:
            return requests_df
        counts_df = train_corpus.map(
            partial(_build_ngram_requests, lengths, True, tables.buckets),
            REQUEST_SCHEMA,
        )
        return union_by_name([requests_df, mark_no_reply(counts_df)])

    # Process one n-gram length at a time so that only one table's shuffle data is on disk.
    # Length 0 gives the total word count.
    passes = [[length] for length in range(order, 1, -1)] + [[0, 1]]
    joined_df = union_by_name(
        [materialize(tables.answer(build_requests(lengths))) for lengths in passes]
    )
    scored_df = corpus.annotate(
        partial(_score_shard, order, backoff, leave_one_out), _OUTPUT_SCHEMA, joined_df
    )
    return scored_df.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


class _Ngrams:
    """N-gram extraction and count lookup for a shard's documents."""

    def __init__(self, shard: Shard) -> None:
        self.words = Words.of(pc.utf8_lower(shard.texts), alphanumeric)
        self._shard = shard
        self._hash = RunHasher(self.words.hashes())

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word index and the hash of every n-gram of the given length."""
        last_idx = np.flatnonzero(self.words.places >= length - 1)
        return last_idx, self._hash(last_idx + 1 - length, length)

    def counts(self, length: int, leave_one_out: bool) -> np.ndarray:
        """Return the training count of the n-gram ending at each word, or 0 if none ends there."""
        last_idx, keys = self.of_length(length)
        counts = np.zeros(len(self.words), np.int64)
        counts[last_idx] = self._shard.totals(length, keys)
        if leave_one_out:
            doc_ngram_keys = keys + self.words.owners[last_idx].view(np.uint64)
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[last_idx] -= in_doc_counts[inverse]
        return counts


def _build_ngram_requests(
    lengths: list[int], include_counts: bool, buckets: int, shard: Shard
) -> pa.Table:
    ngrams, requests = _Ngrams(shard), []
    for length in lengths:
        _, keys = ngrams.of_length(length)
        requests.append(
            shard.request(length, keys, keys if include_counts else keys[:0], buckets)
        )
    return pa.concat_tables(requests)


def _score_shard(order: int, backoff: float, leave_one_out: bool, shard: Shard) -> dict:
    ngrams = _Ngrams(shard)
    words = ngrams.words
    lower_order_counts = ngrams.counts(1, leave_one_out)
    ratios = (lower_order_counts + 1) / (ngrams.counts(0, leave_one_out) + 1)
    n_backoffs = np.minimum(words.places, order - 1)
    for length in range(2, order + 1):
        counts = ngrams.counts(length, leave_one_out)
        # The context is the (n-1)-gram that ends at the previous word.
        seen_idx = np.flatnonzero((counts > 0) & (np.roll(lower_order_counts, 1) > 0))
        ratios[seen_idx] = counts[seen_idx] / lower_order_counts[seen_idx - 1]
        n_backoffs[seen_idx] -= 1
        lower_order_counts = counts
    return {
        "n_words": words.counts,
        "n_backoffs": group_sums(n_backoffs, words.bounds),
        "log_score": group_sums(
            np.log(ratios) + n_backoffs * np.log(backoff), words.bounds
        ),
    }
