"""File-based streaming sources and sinks, run with the `availableNow` trigger."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, count_if, from_json, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.evaluation import prevent_filter_pushdown
from cartlake.operators.changes import with_parsed_timestamps
from cartlake.session import overridden
from cartlake.sources.parquet import read_parquet

logger = logging.getLogger(__name__)

UNPARSED_LINE_COLUMN = "unparsed_line"
MAX_BATCH_BYTES = 512 * 2**30

Settings = Mapping[str, str | int]

# By default Spark silently skips a new file whose modification time is over a week behind.
_MAX_FILE_AGE = "36500d"
_PROGRESS_RETENTION_SETTINGS = {
    "spark.sql.streaming.numRecentProgressUpdates": 2**31 - 1
}
_LINE_METRICS = "lines"


class LineCounts(NamedTuple):
    """Counts of well-formed and malformed lines read in one run."""

    accepted: int = 0
    broken: int = 0


def read_event_lines(
    spark: SparkSession,
    inbox: str,
    schema: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream and parse the non-blank lines of the JSON Lines files in `inbox`, with `source_file`.

    A backlog is split into micro-batches of `max_batch_bytes` so that a failure only loses one
    batch of work. Malformed lines must not block the stream, so their raw text is returned in
    `unparsed_line`, which is null for valid rows. Every field is validated against the schema,
    so all consumers agree on which lines are malformed regardless of the columns they select.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    lines = reader.text(inbox).filter("trim(value) != ''")
    # The parser stops after the first object, so add a sentinel field to detect trailing content.
    wrapped_json = concat(lit('{"event":'), "value", lit(',"is_whole":true}'))
    wrapper_schema = f"event STRUCT<{schema}>, is_whole BOOLEAN, corrupt STRING"
    parsed = prevent_filter_pushdown(
        from_json(
            wrapped_json, wrapper_schema, {"columnNameOfCorruptRecord": "corrupt"}
        )
    )
    is_valid = "line.is_whole AND line.event IS NOT NULL AND line.corrupt IS NULL"
    return lines.select(
        "value", "_metadata.file_path", parsed.alias("line")
    ).selectExpr(
        "line.event.*",
        f"IF({is_valid}, NULL, value) AS {UNPARSED_LINE_COLUMN}",
        "file_path AS source_file",
    )


def read_event_files(
    spark: SparkSession,
    inbox: str,
    schema: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream change events with `read_event_lines` and parse their timestamps."""
    lines = read_event_lines(spark, inbox, schema, max_batch_bytes)
    return with_parsed_timestamps(lines.drop("source_file"))


def filter_well_formed(events: DataFrame) -> DataFrame:
    """Keep only the rows from `read_event_files` that match the schema."""
    return events.filter(isnull(UNPARSED_LINE_COLUMN)).drop(UNPARSED_LINE_COLUMN)


def observe_line_counts(events: DataFrame) -> DataFrame:
    """Attach the metrics that `run_available_now` logs and returns as `LineCounts`."""
    valid_count = count_if(isnull(UNPARSED_LINE_COLUMN))
    malformed_count = count(UNPARSED_LINE_COLUMN)
    return events.observe(
        _LINE_METRICS, valid_count.alias("accepted"), malformed_count.alias("broken")
    )


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    settings: Settings | None = None,
) -> LineCounts:
    """Run a streaming query until all available input is processed.

    The checkpoint is stored under the output directory `path` so that the two are always kept
    or moved together. `settings` apply only to this query, which copies them at startup.
    """
    writer = writer.option("checkpointLocation", f"{path}/_checkpoint")
    with overridden(spark, {**_PROGRESS_RETENTION_SETTINGS, **(settings or {})}):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    batch_metrics = (
        progress.observedMetrics.get(_LINE_METRICS) for progress in query.recentProgress
    )
    counts = LineCounts(*map(sum, zip(*filter(None, batch_metrics))))
    if any(counts):
        level = logging.WARNING if counts.broken else logging.INFO
        logger.log(
            level, "Accepted %d lines and kept %d broken ones in %s", *counts, path
        )
    return counts


def parquet_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends a stream to a Parquet dataset with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)


def run_to_parquet(
    stream: DataFrame, path: str, settings: Settings | None = None
) -> DataFrame:
    """Write a stream to `parquet_sink` with `run_available_now` and return the full dataset."""
    spark = stream.sparkSession
    run_available_now(spark, parquet_sink(stream, path), path, settings)
    return read_parquet(spark, path, stream.schema)
