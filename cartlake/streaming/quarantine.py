"""Quarantine malformed input lines so that they can be fixed and reprocessed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, json_array_length, lit, when

from cartlake.sources.parquet import read_parquet
from cartlake.streaming.files import (
    UNPARSED_LINE_COLUMN,
    LineCounts,
    observe_line_counts,
    run_available_now,
    parquet_sink,
    read_event_lines,
)

_QUARANTINE_SCHEMA = "raw_line STRING, reason STRING, source_file STRING"


def quarantine_broken_lines(
    spark: SparkSession, inbox: str, out_dir: str, schema: str
) -> LineCounts:
    """Append new lines that fail schema validation to the quarantine table under `out_dir`.

    Each line's `reason` is either `invalid_json` or `wrong_type`. This is a separate streaming
    query; run it after the main job so that it covers every file the job has processed.
    """
    lines = observe_line_counts(read_event_lines(spark, inbox, schema))
    is_valid_json = (
        json_array_length(concat(lit("["), UNPARSED_LINE_COLUMN, lit("]"))) == 1
    )
    reason = when(is_valid_json, "wrong_type").otherwise("invalid_json")
    malformed_lines = lines.filter(isnotnull(UNPARSED_LINE_COLUMN)).select(
        col(UNPARSED_LINE_COLUMN).alias("raw_line"),
        reason.alias("reason"),
        "source_file",
    )
    return run_available_now(
        spark,
        parquet_sink(malformed_lines, _quarantine_path(out_dir)),
        _quarantine_path(out_dir),
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all lines quarantined under `out_dir`, with their rejection reason and source file."""
    return read_parquet(spark, _quarantine_path(out_dir), _QUARANTINE_SCHEMA)


def _quarantine_path(out_dir: str) -> str:
    """Return the quarantine path. The underscore prefix hides it from readers of the job output."""
    return f"{out_dir}/_quarantine/lines"
