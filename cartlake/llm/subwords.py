"""Subword byte n-grams, used as features by the text classifiers."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.words import Words, concat_utf8, pack_bytes


@dataclass(frozen=True)
class Subwords:
    """The n-grams of a batch's vocabulary, computed once per distinct word.

    `slots[i]` is the vocabulary index of word `i` in the batch, and `entries[j]` is the vocabulary
    index of the word containing `grams[j]`. Each n-gram is at most eight bytes, packed into an
    integer.
    """

    slots: np.ndarray
    grams: np.ndarray
    entries: np.ndarray
    n_entries: int

    @classmethod
    def of(cls, words: Words, ngram_sizes: range) -> Self:
        """Extract the n-grams of each word, lowercased and padded with a space on both sides."""
        vocabulary = words.strings().dictionary_encode()
        empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        lowercased = pc.utf8_lower(vocabulary.dictionary)
        data, offsets = concat_utf8(
            pc.binary_join_element_wise(empty, lowercased, empty, space)
        )
        vocab_ids = np.repeat(np.arange(len(lowercased)), np.diff(offsets))
        remaining_bytes = offsets[vocab_ids + 1] - np.arange(len(data))
        starts_by_size = {
            size: np.flatnonzero(remaining_bytes >= size) for size in ngram_sizes
        }
        return cls(
            vocabulary.indices.to_numpy().astype(np.int64),
            np.concatenate(
                [
                    pack_bytes(data, starts, size)
                    for size, starts in starts_by_size.items()
                ]
            ),
            np.concatenate([vocab_ids[starts] for starts in starts_by_size.values()]),
            len(lowercased),
        )

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-n-gram `values` for each word in the batch."""
        return np.bincount(self.entries, values, self.n_entries)[self.slots]

    def frequencies(self) -> np.ndarray:
        """Return, for each n-gram in `grams`, how often its word occurs in the batch."""
        return np.bincount(self.slots, minlength=self.n_entries)[self.entries]
