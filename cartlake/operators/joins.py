"""Fact-to-dimension joins that tolerate skewed join keys.

The user and product tables grow over time, so no broadcast hints are used. Spark broadcasts a
dimension while it is below the session's auto-broadcast threshold. Above that it shuffles, and
adaptive query execution (AQE) splits skewed partitions across tasks.
"""

from collections.abc import Iterable
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    nvl2,
    spark_partition_id,
)

JoinType = Literal["inner", "left", "left_semi"]


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join `facts` to a dimension that has one row per join key.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on their partitioning. Deduplicating the dimension beforehand, or grouping by
    the key afterwards, disables this optimization. Joining on `greatest(key, key)` avoids that:
    the value is the same, but Spark cannot share the join's partitioning with those steps.

    A left join keeps rows with a null key. They never match, so they are salted with their
    partition id to avoid skew.
    """
    join_condition = greatest(key, key) == greatest("_key", "_key")
    if how == "left":
        facts = facts.withColumn("_salt", nvl2(key, lit(0), spark_partition_id()))
        join_condition &= col("_salt") == isnull("_key").cast("int")
    else:
        facts = facts.filter(isnotnull(key))
    return facts.join(
        dimension.withColumnRenamed(key, "_key"), join_condition, how
    ).drop("_key", "_salt")


def filter_matched_rows(facts: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the fact rows whose key exists in `parent`, which may contain duplicate keys."""
    return join_dimension(facts, parent.select(key).distinct(), key, "left_semi")


def with_match_flag(
    facts: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether the row's key exists in `parent`."""
    parent_keys = parent.select(key).distinct().withColumn(flag_col, lit(True))
    return join_dimension(facts, parent_keys, key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def find_unreferenced_rows(
    dimension: DataFrame, facts: DataFrame, key: str
) -> DataFrame:
    """Return the dimension rows that no fact references. Only distinct fact keys are shuffled."""
    return dimension.join(facts.select(key).distinct(), key, "left_anti")


def find_orphan_keys(facts: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return non-null fact keys missing from `parent`, with their row counts in `rows_cnt`."""
    key_counts = (
        facts.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("rows_cnt"))
    )
    return key_counts.join(parent.select(key).distinct(), key, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
