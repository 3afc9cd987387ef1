"""Substring deduplication: remove repeated passages from a corpus using fixed-block anchors.

Each text is split into non-overlapping half-window blocks, so every window contains a full block.

1. Index: count these blocks, the anchors, across the corpus.
2. Probe: look up the rolling hash at every word in the index. If a window repeats, each of its
   occurrences matches an anchor in another occurrence.
3. Extend: expand each match to every window that contains it, and count those windows by 128-bit
   fingerprint. Windows that occur more than once are merged into maximal repeated passages.

Occurrences are counted rather than compared pairwise, so a passage shared by a third of all
documents costs no more than any other text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartlake.llm.arrays import sizes_to_offsets, interval_mask, group_sums, find_runs
from cartlake.llm.count_tables import FAN_IN, REQUEST_SCHEMA, CountTables
from cartlake.llm.frames import materialize
from cartlake.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from cartlake.llm.words import RunHasher, Words

_BLOCKS, _WINDOWS = range(2)
_FINGERPRINT_DTYPE = "S16"
_OUTPUT_SCHEMA = (
    "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start INT, end INT>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences of a
    passage are removed, including repeats within one document. Duplicates are detected in the
    input only; the remaining text is not checked again.

    Returns every row with its deduplicated text, and adds or replaces `n_words` (before removal),
    `n_removed` and `removed`, the character spans of the passages in the original text. Whitespace
    after a passage is removed with it, and everything else is preserved. A null text stays null
    and has no words. Duplicate rows count as separate occurrences.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    corpus = ShardedCorpus.of(docs, text_col, shard_bytes)
    count_tables = CountTables(corpus.count, fan_in)
    n_buckets = count_tables.buckets

    def index_and_probe(shard: Shard) -> pa.Table:
        search = _ShardSearch(shard, window)
        return shard.request(
            _BLOCKS, search.probes, search.probes[search.is_anchor], n_buckets
        )

    def extend_matches(shard: Shard) -> pa.Table:
        _, fingerprints = _ShardSearch(shard, window).windows_around_hits()
        return shard.request(_WINDOWS, fingerprints, fingerprints, n_buckets)

    def remove_passages(shard: Shard) -> dict:
        search = _ShardSearch(shard, window)
        words = search.words
        is_repeated = search.repeated_words()
        starts, ends = find_runs(is_repeated, words.bounds)
        return {
            "text": _remove_word_spans(
                words, starts, ends, shard.texts.is_valid().combine_chunks()
            ),
            "n_words": words.counts,
            "n_removed": group_sums(is_repeated, words.bounds),
            "removed": words.spans(starts, ends),
        }

    block_counts = materialize(
        count_tables.answer(corpus.map(index_and_probe, REQUEST_SCHEMA))
    )
    window_counts = materialize(
        count_tables.answer(
            corpus.map(extend_matches, REQUEST_SCHEMA, block_counts), _FINGERPRINT_DTYPE
        )
    )
    return corpus.annotate(
        remove_passages, _OUTPUT_SCHEMA, block_counts.unionByName(window_counts)
    )


class _ShardSearch:
    """The per-shard steps of the search. Each step uses the replies from the previous one."""

    def __init__(self, shard: Shard, window: int) -> None:
        self.words = Words.of(shard.texts)
        self._shard = shard
        self._window = window
        self._block = (window + 1) // 2
        self._hash = RunHasher(self.words.hashes())
        self._probed = np.flatnonzero(self.words.remaining >= self._block)
        self.probes = self._hash(self._probed, self._block)
        self.is_anchor = self.words.places[self._probed] % self._block == 0

    def windows_around_hits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and fingerprint of each window that matches an anchor elsewhere."""
        words, window = self.words, self._window
        hits = self._probed[self._shard.totals(_BLOCKS, self.probes) > self.is_anchor]
        lookback = np.minimum(words.places[hits], window - self._block)
        contains_hit = interval_mask(hits - lookback, hits + 1, len(words))
        starts = np.flatnonzero(contains_hit & (words.remaining >= window))
        hash_halves = [
            self._hash(starts, window),
            RunHasher(words.hashes(seed=1))(starts, window),
        ]
        return starts, np.column_stack(hash_halves).ravel().view(_FINGERPRINT_DTYPE)

    def repeated_words(self) -> np.ndarray:
        """Return a mask of the words covered by a window that occurs more than once."""
        starts, fingerprints = self.windows_around_hits()
        starts = starts[self._shard.totals(_WINDOWS, fingerprints) > 1]
        return interval_mask(starts, starts + self._window, len(self.words))


def _remove_word_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, is_valid: pa.Array
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(
        next_word_starts, words.byte_bounds[words.owners[starts] + 1]
    )
    byte_starts = words.starts[starts]
    retained_ranges = zip(
        [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(words.data)]
    )
    data = b"".join(words.data[start:end] for start, end in retained_ranges)
    bytes_removed_before = sizes_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(starts, words.bounds)
    ]
    offsets = (words.byte_bounds - bytes_removed_before).astype(np.int32)
    texts = pa.StringArray.from_buffers(
        len(is_valid), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pc.if_else(is_valid, texts, None)
