"""Find every long run of words shared by two sets of texts, using winnowing fingerprints.

Only the k-gram with the minimum hash in each window of words is kept. Identical windows select the
same k-gram, so no shared window is missed. Adjacent windows usually do too, so fewer than a third
of all k-grams are kept. Fingerprint matches are then extended word by word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import sizes_to_offsets, slice_by_budget, expand_groups
from cartlake.llm.words import RunHasher, Words, alphanumeric

_HITS_PER_BATCH = 2**16


class Fingerprints(NamedTuple):
    """The starting word index and hash of each selected k-gram."""

    positions: np.ndarray
    hashes: np.ndarray


class MatchingRuns(NamedTuple):
    """Runs of words in the query texts, each with the indexed text it matches."""

    first: np.ndarray
    end: np.ndarray
    items: np.ndarray


class WinnowedTexts:
    """Tokenized, hashed texts. ASCII letters are lower-cased and ASCII punctuation splits words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.words = Words.of(pc.ascii_lower(texts), alphanumeric)
        self.hashes = self.words.hashes()
        self._hash_runs = RunHasher(self.hashes)

    def fingerprints(
        self, window: int, text_mask: np.ndarray | None = None
    ) -> Fingerprints:
        """Select the minimum-hash k-gram per `window` words, limited to `text_mask` if given."""
        fits = self.words.remaining >= window
        starts = np.flatnonzero(
            fits if text_mask is None else fits & text_mask[self.words.owners]
        )
        gram_count = _grams_per_window(window)
        gram_size = window - gram_count + 1
        gram_hashes = self._hash_runs(
            np.arange(len(self.words) - gram_size + 1), gram_size
        )
        min_positions = starts + gram_hashes[
            starts[:, None] + np.arange(gram_count)
        ].argmin(axis=1)
        positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
        return Fingerprints(positions, gram_hashes[positions])

    def own_fingerprints(self, window: int) -> dict[int, Fingerprints]:
        """Return fingerprints by window length; a text under `window` words is a single window."""
        window_sizes = np.minimum(self.words.counts, window)
        lengths = np.unique(window_sizes[window_sizes > 0]).tolist()
        return {
            length: self.fingerprints(length, window_sizes == length)
            for length in lengths
        }


class FingerprintIndex:
    """An inverted index of text fingerprints, for matching against other texts."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, window: int) -> None:
        self._items = WinnowedTexts(texts)
        self._tables = {}
        for length, (positions, hashes) in self._items.own_fingerprints(window).items():
            keys, counts = np.unique(hashes, return_counts=True)
            self._tables[length] = (
                pd.Index(keys),
                sizes_to_offsets(counts),
                positions[np.argsort(hashes)],
            )

    def shared_runs(self, texts: WinnowedTexts) -> Iterator[MatchingRuns]:
        """Yield bounded batches of runs that exactly cover all occurrences of indexed windows."""
        for window, (keys, offsets, item_positions) in self._tables.items():
            positions, hashes = texts.fingerprints(window)
            key_idx = keys.get_indexer(hashes)
            positions = positions[key_idx >= 0]
            key_idx = key_idx[key_idx >= 0]
            match_counts = offsets[key_idx + 1] - offsets[key_idx]
            for batch in slice_by_budget(match_counts, _HITS_PER_BATCH):
                hit_idx, match_idx = expand_groups(match_counts[batch])
                match_positions = item_positions[
                    offsets[key_idx[batch][hit_idx]] + match_idx
                ]
                yield self._extend(
                    texts, positions[batch][hit_idx], match_positions, window
                )

    def _extend(
        self,
        texts: WinnowedTexts,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        window: int,
    ) -> MatchingRuns:
        """Extend each match word by word in both directions, within the windows of its k-gram."""
        items = self._items

        def count_matching_words(
            offsets: np.ndarray, max_words: np.ndarray
        ) -> np.ndarray:
            text_hashes = texts.hashes.take(text_pos[:, None] + offsets, mode="clip")
            item_hashes = items.hashes.take(item_pos[:, None] + offsets, mode="clip")
            return np.minimum(
                np.logical_and.accumulate(text_hashes == item_hashes, axis=1).sum(
                    axis=1
                ),
                max_words,
            )

        max_before = np.minimum(
            texts.words.places[text_pos], items.words.places[item_pos]
        )
        max_after = np.minimum(
            texts.words.remaining[text_pos], items.words.remaining[item_pos]
        )
        starts = text_pos - count_matching_words(
            -np.arange(1, _grams_per_window(window)), max_before
        )
        ends = text_pos + count_matching_words(np.arange(window), max_after)
        is_long = ends - starts >= window
        return MatchingRuns(
            starts[is_long], ends[is_long], items.words.owners[item_pos[is_long]]
        )


def _grams_per_window(window: int) -> int:
    return max(window // 2, 1)
