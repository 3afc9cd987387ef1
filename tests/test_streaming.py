"""Tests for streaming job stops, restarts and replays. The malformed records are synthetic."""

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.sources.tables import read_table
from cartlake.streaming import bronze, dedup, orders, windows
from cartlake.streaming.quarantine import read_quarantine
from cartlake.streaming.replay import replay_evenly
from cartlake.streaming.state import StateTable
from tests.support import assert_rows, get_data_file_mtimes


class FeedDirs:
    """JSON Lines input directory and output directory for a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.out = base_dir / "out"
        self.inbox.mkdir()

    def run(self, job, *lines):
        if lines:
            (self.inbox / f"{len(list(self.inbox.iterdir()))}.jsonl").write_text(
                "\n".join(lines)
            )
        return job(self.spark, str(self.inbox), str(self.out))


@pytest.fixture
def feed(spark, tmp_path):
    return FeedDirs(spark, tmp_path)


def make_event_json(event_id, event_time, **fields):
    timestamps = {
        "event_ts": f"2026-05-05T{event_time}:00Z",
        "ingest_ts": "2026-05-06T00:00:00Z",
    }
    return json.dumps(
        {"event_id": event_id, "op": "u", "amount": 1.1, **timestamps, **fields}
    )


def test_bronze_reads_each_file_once_and_keeps_unparsed_lines(feed):
    assert feed.run(bronze.ingest_events).isEmpty()
    feed.run(bronze.ingest_events, make_event_json("a", "09:00"), '{"event_id": "cut')
    mtimes_before = get_data_file_mtimes(feed.out)
    feed.run(bronze.ingest_events)
    assert get_data_file_mtimes(feed.out) == mtimes_before
    bronze_df = feed.run(bronze.ingest_events, make_event_json("a", "09:00")).select(
        "event_id", "unparsed_line"
    )
    assert_rows(bronze_df, [("a", None), ("a", None), (None, '{"event_id": "cut')])


def test_bronze_ingests_file_with_old_mtime(feed):
    feed.run(bronze.ingest_events, make_event_json("a", "09:00"))
    restored_file = feed.inbox / "restored.jsonl"
    restored_file.write_text(make_event_json("b", "09:00"))
    os.utime(restored_file, (10**9, 10**9))
    assert_rows(feed.run(bronze.ingest_events).select("event_id"), [("a",), ("b",)])


def test_replay_restarts_job_for_each_evenly_sized_batch(spark, shop_dir):
    events_df = read_table(spark, shop_dir, "order_events")
    cumulative_counts = []
    replay_evenly(
        events_df,
        lambda _, input_dir, __: cumulative_counts.append(
            spark.read.text(input_dir).count()
        ),
        3,
    )
    assert cumulative_counts == pytest.approx(
        [events_df.count() * n / 3 for n in (1, 2, 3)], rel=0.05
    )
    assert cumulative_counts[-1] == events_df.count()


def test_windows_are_emitted_once_and_watermark_persists_across_restarts(feed):
    def run(*lines):
        return feed.run(windows.emit_closed_windows, *lines).select(
            "window_start", "events_cnt"
        )

    first_start = datetime(2026, 5, 5, 9, 0)
    second_start = datetime(2026, 5, 5, 9, 10)
    assert_rows(
        run(
            make_event_json("a", "09:09"),
            make_event_json("b", "09:15"),
            make_event_json("c", "11:00", op="d"),
        ),
        [(first_start, 1)],
    )
    late_event = make_event_json("d", "09:01")
    on_time_event = make_event_json("e", "09:10")
    assert_rows(
        run(late_event, on_time_event, make_event_json("f", "09:25")),
        [(first_start, 1), (second_start, 2)],
    )


def test_pre_epoch_windows_are_emitted(feed):
    pre_epoch_events = [
        make_event_json("old", "09:00", event_ts=f"{year:04}-12-31T23:55:00Z")
        for year in (1, 1969)
    ]
    closed_windows_df = feed.run(
        windows.emit_closed_windows, *pre_epoch_events, make_event_json("now", "09:00")
    )
    expected = [
        (datetime(year, 12, 31, 23, 50), datetime(year + 1, 1, 1)) for year in (1, 1969)
    ]
    assert_rows(closed_windows_df.select("window_start", "window_end"), expected)


@pytest.mark.parametrize(
    "job",
    [orders.track_orders, dedup.forward_status_changes, windows.emit_closed_windows],
)
def test_malformed_lines_are_quarantined_once_and_logged(feed, job, caplog):
    truncated_line = '{"event_id": "cut'
    wrong_type_line = make_event_json("b", "09:00", user_id="n/a", before=7)
    feed.run(job, make_event_json("a", "09:00"), truncated_line, "", wrong_type_line)
    feed.run(job)
    source_file = f"file:{feed.inbox}/0.jsonl"
    expected = [
        (truncated_line, "invalid_json", source_file),
        (wrong_type_line, "wrong_type", source_file),
    ]
    assert_rows(read_quarantine(feed.spark, str(feed.out)), expected)
    (warning,) = caplog.messages
    assert warning.startswith("Accepted 1 lines and kept 2 broken ones")


def test_lines_with_trailing_content_or_non_object_json_are_quarantined(feed):
    valid_event = make_event_json("a", "09:00", order_id=1)
    expected = [
        (valid_event + suffix, "invalid_json") for suffix in (valid_event, "}", " more")
    ]
    expected += [(line, "wrong_type") for line in ("null", "7", f"[{valid_event}]")]
    result = feed.run(orders.track_flat_orders, *(line for line, _ in expected))
    assert result.orders.isEmpty() and result.lines == (0, 6)
    assert_rows(result.quarantine.drop("source_file"), expected)


def test_malformed_delete_event_does_not_delete_order(feed):
    malformed_delete = make_event_json("b", "10:00", order_id=1, op="d", user_id="n/a")
    create_event = make_event_json("a", "09:00", order_id=1)
    assert feed.run(orders.track_flat_orders, create_event, malformed_delete).lines == (
        1,
        1,
    )
    assert feed.run(orders.track_flat_orders, malformed_delete).lines == (0, 1)
    idle_result = feed.run(orders.track_flat_orders)
    assert idle_result.lines == (0, 0) and idle_result.quarantine.count() == 2
    assert_rows(idle_result.orders.select("order_id", "event_id"), [(1, "a")])


def test_deduplication_state_persists_across_restarts(feed):
    feed.run(
        dedup.forward_status_changes,
        make_event_json("a", "23:00"),
        make_event_json("a", "23:00"),
    )
    second_batch = [
        make_event_json("a", "23:00"),
        make_event_json("A", "00:01"),
        make_event_json("b", "no time"),
    ]
    deduplicated_df = feed.run(dedup.forward_status_changes, *second_batch)
    assert_rows(deduplicated_df.select("event_id"), [("a",), ("A",), ("b",)])


def test_order_stream_refreshes_totals_only_after_new_events(feed):
    paid_fields = {"city": "Town", "status": "paid"}
    event_a = make_event_json("a", "09:00", order_id=1, **paid_fields)
    event_b = make_event_json("b", "09:00", order_id=2, **paid_fields)
    assert_rows(
        feed.run(orders.run_order_stream, event_a, event_b, "{"),
        [("Town", "paid", 2, 2.2)],
    )
    totals_df = feed.run(
        orders.run_order_stream,
        make_event_json("c", "09:05", order_id=1, op="d"),
        event_a,
    )
    assert_rows(totals_df, [("Town", "paid", 1, 1.1)])
    assert_rows(
        orders.read_streamed_orders(feed.spark, str(feed.out)).select("order_id"),
        [(2,)],
    )
    mtimes_before = get_data_file_mtimes(feed.out)
    assert_rows(feed.run(orders.run_order_stream), [("Town", "paid", 1, 1.1)])
    assert get_data_file_mtimes(feed.out) == mtimes_before


def test_batch_replay_is_idempotent_after_post_write_failure(feed, monkeypatch):
    original_apply = StateTable.apply

    def apply_then_fail(self, events, batch_id):
        original_apply(self, events, batch_id)
        raise OSError("lost before the checkpoint was written")

    create_event = make_event_json(
        "a", "09:00", entity_id="o1", op="create", after={"status": "created"}
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StateTable, "apply", apply_then_fail)
        feed.run(orders.track_orders, create_event)
    mtimes_before = get_data_file_mtimes(feed.out)
    assert_rows(
        feed.run(orders.track_orders).select("order_id", "status"), [("o1", "created")]
    )
    mtimes_after = get_data_file_mtimes(feed.out).items()
    assert {
        path: mtime
        for path, mtime in mtimes_after
        if not path.startswith("_quarantine")
    } == mtimes_before


@pytest.fixture
def change(table):
    """Return a factory, `change(key, op, event_ts)`, that builds a single-event micro-batch."""
    schema = "key INT, op STRING, event_ts INT, ingest_ts INT, event_id STRING"
    return lambda key, op, event_ts: table(
        [(key, op, event_ts, 0, f"{key}-{event_ts}")], schema
    )


def test_state_directory_reuse_preserves_keys_and_tombstones(spark, change, tmp_path):
    state = StateTable(
        spark, str(tmp_path), "key", change(0, "c", 0).schema, fold_every=3
    )
    batches = [
        change(0, "d", 5),
        *(change(key, "c", 1) for key in range(1, 10)),
        change(0, "u", 2),
    ]
    batches[4] = batches[5] = batches[0].limit(0)
    for batch_id, batch_df in enumerate(batches):
        state.apply(batch_df, batch_id)

    expected = [(0, "d"), *((key, "c") for key in (1, 2, 3, 6, 7, 8, 9))]
    assert_rows(state.read().select("key", "op"), expected)
    assert sorted(os.listdir(tmp_path)) == [
        "changes-1",
        "changes-2",
        "full-0",
        "full-1",
    ]
    scanned_partitions = {path.split("/")[-2] for path in state.read().inputFiles()}
    assert scanned_partitions == {"batch=8", "batch=9", "batch=10"}


def test_incomplete_compaction_is_ignored_until_replayed(spark, change, tmp_path):
    state = StateTable(
        spark, str(tmp_path), "key", change(0, "c", 0).schema, fold_every=2
    )
    for batch_id in range(4):
        state.apply(change(batch_id, "c", 1), batch_id)
    (tmp_path / "full-0" / "_SUCCESS").unlink()

    assert_rows(state.read().select("key"), [(0,), (1,), (2,)])
    state.apply(change(3, "c", 1), 3)
    assert_rows(state.read().select("key"), [(0,), (1,), (2,), (3,)])
