"""Change data capture (CDC) operators for flat event tables.

A flat event has an `event_id`, a key, an `op` (`c`, `u` or `d`), the full row after the change,
`event_ts` (event time) and `ingest_ts` (ingestion time). Events with the same id are duplicates.
Events are ordered per key by `EVENT_ORDER_COLUMNS`, with null timestamps first, so results are
unaffected by out-of-order or duplicate delivery.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    nvl2,
    struct,
    unix_micros,
    when,
)

from cartlake.functions.times import parse_instant
from cartlake.operators.dedup import get_latest_records
from cartlake.operators.windows import SlicedWindow
from cartlake.sources.parquet import store

EVENT_ORDER_COLUMNS = ("event_ts", "ingest_ts", "event_id")
DELETE_OP = "d"

_ENVELOPE_COLUMNS = ("event_id", "entity", "entity_id", "op", "before", "after")


def with_parsed_timestamps(events: DataFrame) -> DataFrame:
    """Parse `event_ts` and `ingest_ts` into timestamps; malformed values become null."""
    return events.withColumns(
        {name: parse_instant(name) for name in ("event_ts", "ingest_ts")}
    )


def flatten_envelopes(
    envelopes: DataFrame, key: str, fields: Sequence[str], keep_last_image: bool = False
) -> DataFrame:
    """Flatten before/after envelopes into events, renaming `entity_id` to `key`.

    `fields` come from the after image. With `keep_last_image`, envelopes without an after image,
    such as deletes, fall back to the before image for all fields. Non-envelope columns pass
    through unchanged.
    """
    image = coalesce("after", "before") if keep_last_image else col("after")
    op = col("op")
    return envelopes.select(
        "event_id",
        col("entity_id").alias(key),
        when(op == "create", "c")
        .when(op == "delete", DELETE_OP)
        .otherwise("u")
        .alias("op"),
        *(image[name].alias(name) for name in fields),
        *(name for name in envelopes.columns if name not in _ENVELOPE_COLUMNS),
    )


def drop_delete_events(events: DataFrame) -> DataFrame:
    """Filter out delete events."""
    return events.filter(col("op") != DELETE_OP)


def get_latest_events(events: DataFrame, key: str) -> DataFrame:
    """Return the latest event per key.

    Deletes are kept as tombstones so that an older event cannot restore a deleted key.
    """
    return get_latest_records(events, [key], EVENT_ORDER_COLUMNS)


def get_current_state(events: DataFrame, key: str) -> DataFrame:
    """Return the latest event per key, excluding deleted keys."""
    return drop_delete_events(get_latest_events(events, key))


def merge_latest_events(
    base: DataFrame, events: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Merge each key's latest event into a table with one row per key, keeping deleted rows.

    An event always overwrites all `fields`, even with nulls; other columns keep the base row's
    values. `origin` is `batch` (no event), `replaced`, `inserted` or `deleted`.
    """
    changes = get_latest_events(events, key).select(
        key, struct("op", *fields).alias("_change")
    )
    joined = base.withColumn("_in_base", lit(True)).join(changes, key, "full")
    change = col("_change")
    in_base = col("_in_base")
    origin = (
        when(change.isNull(), "batch")
        .when(change["op"] == DELETE_OP, "deleted")
        .when(in_base, "replaced")
        .otherwise("inserted")
    )
    merged_fields = {name: nvl2(change, change[name], name) for name in fields}
    return (
        joined.filter(in_base | (change["op"] != DELETE_OP))
        .withColumns({**merged_fields, "origin": origin})
        .drop("_change", "_in_base")
    )


def apply_changes(
    base: DataFrame, events: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Apply events to `base` with `merge_latest_events` and drop deleted rows."""
    return merge_latest_events(base, events, key, fields).filter("origin != 'deleted'")


def find_late_events(
    events: DataFrame, key: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return events that arrived after a newer event for the same key, with `newest_seen_ts`.

    Events with a null timestamp are never late and never make other events late. `tiebreakers`
    are columns that distinguish duplicates, preventing skew from a heavily redelivered event.
    """
    return (
        SlicedWindow.over(events, [key], ["ingest_ts", "event_id", *tiebreakers])
        .with_max_before("newest_seen_ts", "event_ts")
        .result()
        .filter("event_ts < newest_seen_ts AND ingest_ts IS NOT NULL")
        .dropDuplicates(["event_id"])
    )


def get_state_transitions(
    events: DataFrame, key: str, state: Column, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return (`key`, `from_state`, `to_state`) for each pair of consecutive events per key."""
    states = events.select(
        key, *EVENT_ORDER_COLUMNS, *tiebreakers, state.alias("to_state")
    )
    return (
        SlicedWindow.over(
            states, [key], [*map(_nulls_first_key, EVENT_ORDER_COLUMNS), *tiebreakers]
        )
        .with_previous("previous", struct("event_id", "to_state"))
        .result()
        .filter("previous.event_id != event_id")
        .select(key, col("previous.to_state").alias("from_state"), "to_state")
    )


def build_validity_periods(events: DataFrame, key: str) -> DataFrame:
    """Build SCD Type 2 history, with each version valid from `event_ts` to the key's next event.

    The current version has a null `valid_to`. Only the latest event per key and `event_ts` is
    kept, so no period has zero length. Events with a null `event_ts` are ignored. A delete closes
    a period without opening a new one.
    """
    timestamped = events.filter("event_ts IS NOT NULL")
    deduplicated = store(
        get_latest_records(timestamped, [key, "event_ts"], EVENT_ORDER_COLUMNS[1:])
    )
    newest_first = SlicedWindow.over(deduplicated, [key], [-unix_micros("event_ts")])
    periods = newest_first.with_previous("valid_to", "event_ts").result()
    return drop_delete_events(periods).withColumnRenamed("event_ts", "valid_from")


def filter_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the `build_validity_periods` rows valid at `as_of`, at most one per key."""
    has_ended = col("valid_to") <= as_of
    return periods.filter(
        (col("valid_from") <= as_of) & (isnull("valid_to") | ~has_ended)
    )


def audit_state(state: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Return the keys in a state table whose `event_id` differs from the latest in the feed.

    `problem` is `missed_delete` if the key should have been deleted, otherwise `stale_event`.
    The result is empty if the state is consistent with the feed.
    """
    expected = get_latest_events(events, key).select(
        key, "op", col("event_id").alias("true_event_id")
    )
    problem = when(col("op") == DELETE_OP, "missed_delete").otherwise("stale_event")
    return (
        state.select(key, col("event_id").alias("state_event_id"))
        .join(expected, key)
        .filter("state_event_id IS DISTINCT FROM true_event_id")
        .select(key, problem.alias("problem"), "state_event_id", "true_event_id")
    )


def reconcile_with_feed(
    state: DataFrame, events: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one reconciliation row per feed key, including keys missing from the state table.

    `is_live` indicates that the key should exist, `is_stored` that it is in the state table, and
    `is_latest` that the stored `event_id` and `fields` match the key's latest event.
    """
    values = struct("event_id", *fields)
    expected = get_latest_events(events, key).select(
        key, "op", values.alias("expected")
    )
    return (
        expected.join(state.select(key, values.alias("stored")), key, "left")
        .groupBy(key, (col("op") != DELETE_OP).alias("is_live"))
        .agg(
            expr("count(stored) > 0 AS is_stored"),
            expr("every(stored <=> expected) AS is_latest"),
        )
    )


def _nulls_first_key(name: str) -> Column:
    """Wrap a column in a struct so that nulls sort first."""
    return struct(name)
