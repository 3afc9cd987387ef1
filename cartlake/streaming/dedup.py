"""Streaming deduplication of change events."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.change_feeds import ENVELOPE_FEED_SQL
from cartlake.sources.tables import SCHEMAS, read_table
from cartlake.streaming.files import (
    run_to_parquet,
    read_event_files,
    filter_well_formed,
)
from cartlake.streaming.quarantine import quarantine_broken_lines
from cartlake.streaming.replay import replay_evenly

# Use RocksDB because the deduplication state is unbounded and would outgrow the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by `event_id`, keeping the first occurrence.

    No watermark is set because it would drop valid late events, so the state retains every ID.
    Streaming deduplication has no map-side combine, so each Arrow batch is deduplicated before
    the shuffle to prevent a heavily duplicated event from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            event_ids = batch.column("event_id")
            yield batch.take(pc.index_in(event_ids.unique(), value_set=event_ids))

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def forward_status_changes(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Append deduplicated status changes from new CDC envelopes and return the full output.

    Malformed lines are quarantined.
    """
    schema = SCHEMAS["order_envelopes"]
    events = filter_well_formed(read_event_files(spark, inbox, schema)).selectExpr(
        "event_id",
        "entity_id",
        "op",
        "event_ts",
        "ingest_ts",
        "before.status AS before_status",
        "after.status AS after_status",
    )
    status_changes = run_to_parquet(
        deduplicate_events(events), out_dir, _ROCKSDB_STATE_SETTINGS
    )
    quarantine_broken_lines(spark, inbox, out_dir, schema)
    return status_changes


def stream_dedup_events(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Replay the archived envelopes through `forward_status_changes` and return its output."""
    envelopes = read_table(spark, data_dir, "order_envelopes")
    return replay_evenly(envelopes, forward_status_changes, num_batches)


DISTINCT_STATUS_CHANGES_SQL = f"""WITH {ENVELOPE_FEED_SQL}
SELECT event_id, entity_id, op, event_ts, ingest_ts,
       before.status AS before_status, after.status AS after_status
FROM envelopes
"""
