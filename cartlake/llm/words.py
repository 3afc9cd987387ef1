"""Vectorized tokenization of text batches, and hashing of words and word n-grams."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from cartlake.llm.arrays import (
    sizes_to_offsets,
    expand_groups,
    to_list_array,
    to_struct_array,
    find_runs,
    mix64,
)

WordRule = Callable[[bytes], np.ndarray]

_NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_NOT_ASCII_PUNCTUATION = bytes(
    byte >= 0x80 or chr(byte).isalnum() for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def between_blanks(data: bytes) -> np.ndarray:
    """Mark every byte except ASCII whitespace as a word byte."""
    return np.frombuffer(data.translate(_NOT_WHITESPACE), np.uint8)


def alphanumeric(data: bytes) -> np.ndarray:
    """Mark ASCII letters, ASCII digits and all non-ASCII bytes as word bytes."""
    return np.frombuffer(data.translate(_NOT_ASCII_PUNCTUATION), np.uint8)


def concat_utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def pack_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Pack slices of `data`, each at most eight bytes long, into little-endian integers."""
    strided_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[sizes]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]` and has class `classes[i]`. Text `t` spans the words from
    `bounds[t]` up to `bounds[t + 1]`; `byte_bounds` gives its byte range in the same way.
    """

    data: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    classes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, rule: WordRule = between_blanks
    ) -> Self:
        """Tokenize texts into runs of bytes to which `rule` assigns the same non-zero class."""
        data, byte_bounds = concat_utf8(texts)
        classes = rule(data)
        starts, ends = find_runs(classes, byte_bounds)
        bounds = np.searchsorted(starts, byte_bounds)
        return cls(data, byte_bounds, starts, ends, classes[starts], bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The 0-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            2 * len(self), pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash all bytes of each word to 64 bits. Different seeds give independent hashes."""
        sizes = self.ends - self.starts
        n_chunks = (sizes + 7) // 8
        word_idx, chunk_idx = expand_groups(n_chunks)
        starts = self.starts[word_idx] + 8 * chunk_idx
        chunks = pack_bytes(
            self.data, starts, np.minimum(self.ends[word_idx] - starts, 8)
        )
        salts = mix64(
            np.arange(n_chunks.max(initial=0), dtype=np.uint64) + (seed + 1 << 32)
        )
        sums = np.add.reduceat(
            mix64(chunks ^ salts[chunk_idx]), sizes_to_offsets(n_chunks)[:-1]
        )
        return mix64(sums + sizes.view(np.uint64))

    def spans(
        self, start_idx: np.ndarray, end_idx: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Convert ascending word ranges to per-text lists of `start`, `end` and extra `fields`.

        `start` and `end` are 0-based character offsets, so a span is `text[start:end]`.
        """
        continuation_bytes = np.flatnonzero(
            (np.frombuffer(self.data, np.uint8) & 0xC0) == 0x80
        )
        text_idx = self.owners[start_idx]
        offsets = np.stack(
            [self.byte_bounds[text_idx], self.starts[start_idx], self.ends[end_idx - 1]]
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuation_bytes, offsets)
        ).astype(np.int32)
        spans = to_struct_array(
            start=start - text_start, end=end - text_start, **fields
        )
        return to_list_array(spans, text_idx, len(self.counts))


class RunHasher:
    """A 64-bit rolling hash that hashes any run of consecutive words in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        n_words = len(word_hashes)
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(word_hashes * _powers(_HASH_BASE, n_words), out=self._sums[1:])
        self._to_origin = _powers(pow(_HASH_BASE, -1, 2**64), n_words + 1)

    def __call__(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the run of `length` words beginning at each index in `starts`."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._to_origin[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
