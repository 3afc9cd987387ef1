"""Deterministic hash-based sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def seeded_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Add `draw`, a uniform value in [0, 1), and keep the rows where it is below `fraction`.

    `draw` is a hash of the key and the seed. Unlike `rand(seed)`, it is stable across
    repartitioning and task retries, and a larger fraction always yields a superset.
    """
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), key), 64 - _DOUBLE_BITS
    )
    return df.withColumn("draw", hash_bits / 2**_DOUBLE_BITS).filter(
        col("draw") < fraction
    )
