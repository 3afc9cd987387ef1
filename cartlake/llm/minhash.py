"""Word shingling, MinHash LSH banding, and exact set overlap computation."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import mix64
from cartlake.llm.words import RunHasher, Words

_MATRIX_COLUMNS = 4096
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """Word n-gram hashes for a batch of texts, including duplicates, each with its text index."""

    hashes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Self:
        """Build shingles from texts that are lowercased and split on whitespace.

        A text with fewer than `width` words yields a single shingle, or none if it has no words.
        """
        words = Words.of(pc.utf8_lower(texts))
        starts = np.flatnonzero((words.remaining >= width) | (words.places == 0))
        hashes = RunHasher(words.hashes())(
            starts, np.minimum(words.remaining[starts], width)
        )
        return cls(hashes, words.owners[starts], len(texts))

    def distinct(self) -> Self:
        """Deduplicate the shingles within each text and sort the result by hash."""
        hashes, hash_idx = np.unique(self.hashes, return_inverse=True)
        pair_keys, _ = np.unique(
            hash_idx * self.n_texts + self.owners, return_counts=True
        )
        hash_idx, text_idx = np.divmod(pair_keys, self.n_texts)
        return replace(self, hashes=hashes[hash_idx], owners=text_idx)

    def majority(self) -> np.ndarray:
        """Return the shingles that occur in more than half of the texts."""
        hashes, doc_freqs = np.unique(self.distinct().hashes, return_counts=True)
        return hashes[2 * doc_freqs > self.n_texts]

    def form_clique(self, centroid: np.ndarray, threshold: float) -> np.ndarray:
        """Return a mask of the sets close enough to `centroid` that any two meet `threshold`.

        If two sets are missing a combined m of the centroid's c shingles and have e extra ones,
        their Jaccard similarity is at least (c - m) / (c + e). Each set is allowed half of the
        slack that this bound leaves.
        """
        sets = self.distinct()
        sizes = np.bincount(sets.owners, minlength=self.n_texts)
        intersections = np.bincount(
            sets.owners, np.isin(sets.hashes, centroid), self.n_texts
        )
        deviations = len(centroid) - intersections + threshold * (sizes - intersections)
        return 2 * deviations < (1 - threshold - _ROUNDING_TOLERANCE) * len(centroid)

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes for every pair of `left` and `right` sets.

        Intersections are computed by multiplying binary matrices with one column per shingle that
        occurs in at least two sets.
        """
        sets = self.distinct()
        sizes = np.bincount(sets.owners, minlength=self.n_texts)
        _, doc_freqs = np.unique(sets.hashes, return_counts=True)
        text_idx = sets.owners[np.repeat(doc_freqs > 1, doc_freqs)]
        n_columns = np.count_nonzero(doc_freqs > 1)
        column_idx = np.repeat(np.arange(n_columns), doc_freqs[doc_freqs > 1])
        intersections = np.zeros((len(left), len(right)))
        for start in range(0, n_columns, _MATRIX_COLUMNS):
            chunk = slice(
                *np.searchsorted(column_idx, [start, start + _MATRIX_COLUMNS])
            )
            matrix = np.zeros(
                (self.n_texts, min(_MATRIX_COLUMNS, n_columns - start)), np.float32
            )
            matrix[text_idx[chunk], column_idx[chunk] - start] = 1
            intersections += matrix[left] @ matrix[right].T
        return intersections, sizes[left, None] + sizes[right] - intersections


@dataclass(frozen=True)
class Banding:
    """LSH banding of a `bands` x `rows` MinHash signature. Candidate pairs match on a full band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int = 192) -> Self:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`.

        More rows per band reduce false positives but require more bands, so this picks the largest
        row count that keeps the signature within `max_hashes` values.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the texts that have shingles and their bucket hash per band."""
        text_idx, starts = np.unique(shingles.owners, return_index=True)
        hashes = (shingles.hashes >> 32).astype(np.uint32) | 1
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        buckets = np.tile(seeds[: self.bands], (len(text_idx), 1))
        permuted = np.empty_like(hashes)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
            buckets[:, band] = mix64(buckets[:, band] ^ min_hashes)
        return text_idx, buckets.view(np.int64)
