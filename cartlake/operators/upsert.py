"""Upsert, merge and diff operators for tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from cartlake.operators import quality
from cartlake.operators.dedup import get_latest_records


def upsert_latest(
    base: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `base`, keeping the latest row per key. Ties favor the update."""
    combined = base.withColumn("_is_update", lit(False)).unionByName(
        updates.withColumn("_is_update", lit(True))
    )
    return get_latest_records(combined, keys, [*order_by, "_is_update"]).drop(
        "_is_update"
    )


def filter_newer_updates(
    base: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the updates that have a new key or are newer than the matching row in `base`."""
    existing = base.select(*keys, struct(*order_by).alias("_stored"))
    is_newer = isnull("_stored") | (struct(*order_by) > col("_stored"))
    return updates.join(existing, list(keys), "left").filter(is_newer).drop("_stored")


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `source` into `target`, overwriting matches regardless of age and inserting the rest.

    `merge_action` is `updated`, `inserted` or `kept`. Raises `QualityError` if the source has
    duplicate keys, since the result would be nondeterministic.
    """
    quality.enforce_checks(
        quality.evaluate(source, [quality.unique("merge_source_unique", keys)])
    )
    value_cols = [name for name in source.columns if name not in keys]
    action = expr(
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    )
    return (
        _join_old_and_new(target, source, keys, value_cols)
        .withColumn("winner", coalesce("new", "old"))
        .select(*keys, "winner.*", action.alias("merge_action"))
    )


def diff_tables(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose `value_cols` differ, with both versions as structs `old` and `new`.

    `change` is `inserted`, `deleted` or `changed`. The comparison is null-safe, so changes to or
    from null are detected.
    """
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'changed' END"
    )
    joined = _join_old_and_new(old, new, keys, value_cols)
    return joined.filter("old IS DISTINCT FROM new").withColumn("change", change_type)


def _join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    row = struct(*value_cols)
    return old.select(*keys, row.alias("old")).join(
        new.select(*keys, row.alias("new")), list(keys), "full"
    )
