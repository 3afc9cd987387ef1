"""Top-k selection, plus rank and share-of-total expressions for small aggregated tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc_nulls_last,
    spark_partition_id,
    struct,
    try_divide,
)

from cartlake.operators.joins import join_dimension


def rank_by(measure: str, within: Sequence[str] = ()) -> Column:
    """Return the dense rank by `measure`, descending with nulls last.

    Each `within` group is processed by a single task, so use this only on data already aggregated
    to a coarse grain such as category or day. Use `SlicedWindow` to rank raw rows.
    """
    return dense_rank().over(
        Window.partitionBy(*within).orderBy(desc_nulls_last(measure))
    )


def share_of_total(measure: str) -> Column:
    """Divide `measure` by its grand total. Intended for small aggregated tables."""
    return try_divide(measure, F.sum(measure).over(Window.partitionBy()))


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows, numbered from 1. Each task emits only its local top `k`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return all rows with one of their group's top `k` distinct values, with the dense rank.

    Each partition is first filtered to its local top `k` values, so only candidates are shuffled.
    The overall top values are computed from the candidates and joined back, so even a large tie
    does not overload a single task. Null keys form their own group, and null values rank last.
    """

    def filter_top_ranks(rows: DataFrame, within: Sequence[str]) -> DataFrame:
        return rows.withColumn(rank_col, rank_by(measure, within)).filter(
            col(rank_col) <= k
        )

    local_top_k = filter_top_ranks(
        df.withColumn("_task", spark_partition_id()), [*group_cols, "_task"]
    )
    candidates = local_top_k.select(
        *df.columns, struct(*group_cols, measure).alias("_pair")
    )
    top_values = filter_top_ranks(
        candidates.select("_pair").distinct().select("_pair", "_pair.*"), group_cols
    )
    return join_dimension(
        candidates, top_values.select("_pair", rank_col), "_pair"
    ).drop("_pair")
