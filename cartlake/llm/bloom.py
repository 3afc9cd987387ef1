"""A blocked Bloom filter stored as a DataFrame, built and probed with native Spark functions.

A key's hash selects one block of eight 64-bit words and one bit in each word, so each probe
needs only one row of the filter.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cartlake.llm.frames import materialize
from cartlake.operators.joins import join_dimension

# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# About 40 MB of rows, enough for 16 million keys.
MAX_BROADCAST_BLOCKS = 2**19
_WORD_COLUMNS = [f"_word{i}" for i in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with `n_blocks` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, key: str) -> Self:
        """Build a filter from a DataFrame of distinct keys, sized by its row count."""
        n_blocks = max(math.ceil(keys.count() / KEYS_PER_BLOCK), 1)
        word_aggs = (
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias(
                word_col
            )
            for word_col, bit in _bit_masks(key).items()
        )
        return cls(
            materialize(keys.groupBy(_block(key, n_blocks)).agg(*word_aggs)), n_blocks
        )

    def probe(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether each key might be in the filter.

        False positives are rare, there are no false negatives, and null keys yield false. Filters
        larger than `MAX_BROADCAST_BLOCKS` use a shuffle join on the block instead of a broadcast.
        """
        can_broadcast = self.n_blocks <= MAX_BROADCAST_BLOCKS
        blocks = broadcast(self.blocks) if can_broadcast else self.blocks
        joined = join_dimension(
            df.select("*", _block(key, self.n_blocks)), blocks, "_block", "left"
        )
        bit_checks = [
            bit_get(word_col, bit).eqNullSafe(1)
            for word_col, bit in _bit_masks(key).items()
        ]
        might_contain = reduce(lambda a, b: a & b, bit_checks, isnotnull(key))
        return joined.withColumn(flag_col, might_contain).drop("_block", *_WORD_COLUMNS)


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).alias("_block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's bit position in each word, using six bits of a second hash per word."""
    second_hash = xxhash64(xxhash64(key))
    return {
        word_col: shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word_col in enumerate(_WORD_COLUMNS)
    }
