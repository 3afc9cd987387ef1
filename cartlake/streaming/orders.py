"""Streaming jobs that maintain current order state and its aggregates."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.changes import with_parsed_timestamps, drop_delete_events
from cartlake.plans.change_feeds import (
    ENVELOPE_FEED_SQL,
    ORDER_FIELDS,
    aggregate_by_city_and_status,
    flatten_order_envelopes,
)
from cartlake.sources.filesystem import exists, touch
from cartlake.sources.parquet import read_parquet, write_parquet
from cartlake.sources.tables import SCHEMAS, literal_table, read_table
from cartlake.streaming.bronze import read_bronze_stream, ingest_events
from cartlake.streaming.files import LineCounts, read_event_files, filter_well_formed
from cartlake.streaming.quarantine import quarantine_broken_lines, read_quarantine
from cartlake.streaming.replay import replay_evenly
from cartlake.streaming.state import StateTable, update_state


class OrderStreamResult(NamedTuple):
    """Current orders, quarantined lines from all runs, and line counts for this run."""

    orders: DataFrame
    quarantine: DataFrame
    lines: LineCounts


def track_flat_orders(
    spark: SparkSession, inbox: str, state_dir: str
) -> OrderStreamResult:
    """Upsert new flat events from `inbox` into the state table and quarantine malformed lines.

    A malformed line, even a delete event, never modifies an order or stops the stream.
    """
    schema = SCHEMAS["order_events"]
    state = update_state(
        filter_well_formed(read_event_files(spark, inbox, schema)),
        state_dir,
        "order_id",
    )
    line_counts = quarantine_broken_lines(spark, inbox, state_dir, schema)
    return OrderStreamResult(
        drop_delete_events(state.read()), read_quarantine(spark, state_dir), line_counts
    )


def track_orders(spark: SparkSession, inbox: str, state_dir: str) -> DataFrame:
    """Upsert new CDC envelopes from `inbox` into the state table and return the current orders.

    Malformed lines are quarantined.
    """
    schema = SCHEMAS["order_envelopes"]
    envelopes = filter_well_formed(read_event_files(spark, inbox, schema))
    state = update_state(flatten_order_envelopes(envelopes), state_dir, "order_id")
    quarantine_broken_lines(spark, inbox, state_dir, schema)
    return drop_delete_events(state.read()).select(
        "order_id", *ORDER_FIELDS, "event_id", "event_ts"
    )


def stream_order_state(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay the archived envelopes through `track_orders` and return the current orders."""
    return replay_evenly(
        read_table(spark, data_dir, "order_envelopes"), track_orders, num_batches
    )


TRACKED_ORDERS_SQL = f"""WITH {ENVELOPE_FEED_SQL}
SELECT entity_id AS order_id, after.user_id, after.status, after.payment_method, event_id, event_ts
FROM last_envelopes WHERE op != 'delete'
"""


def run_order_stream(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Process new flat events through bronze and silver, and publish totals by city and status.

    Silver reads from bronze as a second stream, so each run parses and stores only new events
    and writes nothing if there are none. The outputs under `out_dir` are `bronze/order_events`,
    `silver/order_state` (used by `read_streamed_orders`) and `gold/city_status_totals`, which
    is returned.
    """
    bronze_dir = f"{out_dir}/bronze/order_events"
    gold_dir = f"{out_dir}/gold/city_status_totals"
    events = read_bronze_stream(ingest_events(spark, inbox, bronze_dir), bronze_dir)
    state = update_state(events, f"{out_dir}/silver/order_state", "order_id")
    totals = aggregate_by_city_and_status(drop_delete_events(state.read()))
    marker_path = f"{gold_dir}/_after_batch_{state.last_batch()}"
    if not exists(spark, marker_path):
        write_parquet(totals, gold_dir)
        touch(spark, marker_path)
    return read_parquet(spark, gold_dir, totals.schema)


def read_streamed_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current orders from the silver state table written by `run_order_stream`."""
    schema = with_parsed_timestamps(
        literal_table(spark, [], SCHEMAS["order_events"])
    ).schema
    state = StateTable(spark, f"{out_dir}/silver/order_state", "order_id", schema)
    return drop_delete_events(state.read())


def order_stream_job(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Replay the archived flat feed through `run_order_stream` and return the published totals."""
    return replay_evenly(
        read_table(spark, data_dir, "order_events"), run_order_stream, num_batches
    )
