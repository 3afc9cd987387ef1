"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`.

    Spark plans `row_number() = 1` as a window group limit that also runs before the shuffle. Each
    map task emits one row per key, so a hot key cannot overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest record per key according to `order_by`, with nulls sorted last."""
    return deduplicate_by_key(df, keys, [asc_nulls_last(name) for name in order_by])


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to `order_by`, treating nulls as oldest."""
    return deduplicate_by_key(df, keys, [desc_nulls_last(name) for name in order_by])
