"""Ingest change events into the bronze layer, which retains every input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from cartlake.plans.change_feeds import FLAT_FEED_SQL
from cartlake.sources.tables import SCHEMAS, read_table
from cartlake.streaming.files import (
    MAX_BATCH_BYTES,
    UNPARSED_LINE_COLUMN,
    observe_line_counts,
    run_to_parquet,
    read_event_files,
    filter_well_formed,
)
from cartlake.streaming.replay import replay_evenly

LOAD_TIME_COLUMN = "bronze_loaded_at"


def ingest_events(
    spark: SparkSession,
    inbox: str,
    bronze_dir: str,
    schema: str = SCHEMAS["order_events"],
) -> DataFrame:
    """Append new files from `inbox` to bronze with a load timestamp and return the full table.

    Each file is ingested exactly once across restarts, so a run without new files adds no rows.
    """
    events = observe_line_counts(read_event_files(spark, inbox, schema))
    events_with_load_time = events.withColumn(LOAD_TIME_COLUMN, current_timestamp())
    return run_to_parquet(events_with_load_time, bronze_dir)


def read_bronze_stream(bronze: DataFrame, bronze_dir: str) -> DataFrame:
    """Stream well-formed events from the bronze table returned by `ingest_events`."""
    reader = bronze.sparkSession.readStream.option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return filter_well_formed(reader.schema(bronze.schema).parquet(bronze_dir)).drop(
        LOAD_TIME_COLUMN
    )


def stream_events_to_bronze(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Replay the archived flat feed through `ingest_events` and return the bronze table."""
    events = read_table(spark, data_dir, "order_events")
    return replay_evenly(events, ingest_events, num_batches).drop(UNPARSED_LINE_COLUMN)


PARSED_EVENTS_SQL = f"WITH {FLAT_FEED_SQL} SELECT * FROM feed"
