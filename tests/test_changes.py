"""Tests for change data capture (CDC), using a feed small enough to verify by hand."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlake.operators import changes
from tests.support import assert_rows

# Event ID, order ID, op, status, event time, ingest time (both times as minute offsets).
FEED = [
    ("a1", "late", "c", "created", 1, 1),
    ("a3", "late", "u", "shipped", 3, 3),
    ("a2", "late", "u", "paid", 2, 9),
    ("b1", "gone", "u", "paid", 1, 1),
    ("b2", "gone", "d", None, 2, 2),
    ("b1", "gone", "u", "paid", 1, 1),
    ("c1", "revived", "d", None, 1, 1),
    ("c2", "revived", "c", None, 2, 2),
    ("d1", "tied", "u", "first", 1, 1),
    ("d2", "tied", "u", "second", 1, 1),
    ("d3", "tied", "u", "unreadable", None, 5),
    ("e1", "absent", "d", None, 1, 1),
]


@pytest.fixture(scope="module")
def feed(table):
    def to_ts(minute):
        return minute and datetime(2026, 5, 5, tzinfo=UTC) + timedelta(minutes=minute)

    rows = [
        (*event, to_ts(event_min), to_ts(ingest_min))
        for *event, event_min, ingest_min in FEED
    ]
    string_fields = "event_id STRING, id STRING, op STRING, status STRING"
    return table(rows, f"{string_fields}, event_ts TIMESTAMP, ingest_ts TIMESTAMP")


def test_current_state_uses_latest_event_by_event_time(feed):
    state_df = changes.get_current_state(feed, "id").select("id", "event_id")
    assert_rows(state_df, [("late", "a3"), ("revived", "c2"), ("tied", "d2")])


def test_apply_changes_upserts_and_deletes_idempotently(feed, table):
    rows = [(key, "batch", 7) for key in ("quiet", "gone", "revived")]
    base_df = table(rows, "id STRING, status STRING, total INT")
    merged_df = changes.apply_changes(base_df, feed, "id", ["status"])
    expected = [
        ("quiet", "batch", 7, "batch"),
        ("revived", None, 7, "replaced"),
        ("late", "shipped", None, "inserted"),
        ("tied", "second", None, "inserted"),
    ]
    assert_rows(merged_df, expected)
    replayed_df = changes.apply_changes(
        merged_df.drop("origin"), feed, "id", ["status"]
    )
    assert_rows(replayed_df.drop("origin"), [row[:3] for row in expected])


def test_only_out_of_order_events_are_flagged_late(feed):
    late_df = changes.find_late_events(feed.union(feed), "id").select(
        "event_id", "newest_seen_ts"
    )
    assert_rows(late_df, [("a2", datetime(2026, 5, 5, 0, 3))])


def test_transitions_follow_event_time_and_skip_redeliveries(feed):
    transitions_df = changes.get_state_transitions(feed, "id", col("event_id")).drop(
        "id"
    )
    expected = [
        ("a1", "a2"),
        ("a2", "a3"),
        ("b1", "b2"),
        ("c1", "c2"),
        ("d3", "d1"),
        ("d1", "d2"),
    ]
    assert_rows(transitions_df, expected)


def test_audit_flags_stale_events_and_missed_deletes_but_passes_valid_state(
    feed, table
):
    state_df = table(
        [("late", "a2"), ("gone", None), ("tied", "d2")], "id STRING, event_id STRING"
    )
    expected = [
        ("late", "stale_event", "a2", "a3"),
        ("gone", "missed_delete", None, "b2"),
    ]
    assert_rows(changes.audit_state(state_df, feed, "id"), expected)
    assert changes.audit_state(
        changes.get_current_state(feed, "id"), feed, "id"
    ).isEmpty()


def test_validity_periods_follow_event_time_and_close_on_delete(feed):
    periods_df = changes.build_validity_periods(feed, "id")
    late_order_periods = [("a1", 1, 2), ("a2", 2, 3), ("a3", 3, None)]
    assert_rows(
        periods_df.select("event_id", F.minute("valid_from"), F.minute("valid_to")),
        [*late_order_periods, ("b1", 1, 2), ("c2", 2, None), ("d2", 1, None)],
    )
    as_of_df = changes.filter_as_of(periods_df, datetime(2026, 5, 5, 0, 2, tzinfo=UTC))
    assert_rows(as_of_df.select("event_id"), [("a2",), ("c2",), ("d2",)])
