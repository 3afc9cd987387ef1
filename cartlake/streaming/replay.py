"""Replay an archived feed through a streaming job, for example to rebuild its output."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from cartlake.functions.evaluation import prevent_filter_pushdown
from cartlake.functions.times import parse_instant
from cartlake.sources.json_lines import write_json_lines
from cartlake.sources.workspace import Workspace

StreamJob = Callable[[SparkSession, str, str], DataFrame]


def replay(
    events: DataFrame, job: StreamJob, restart_times: Sequence[datetime]
) -> DataFrame:
    """Replay archived events, unmodified, as batches of files and return the job's final result.

    `restart_times` are ascending `ingest_ts` boundaries between batches. Events with an
    unparseable `ingest_ts` go in the last batch. `job(spark, inbox, out_dir)` runs after each
    batch is written and resumes from its checkpoint.
    """
    spark = events.sparkSession
    workspace = Workspace(spark)
    inbox = workspace.path("inbox")
    out_dir = workspace.path("output")
    events_with_arrival = events.withColumn(
        "_arrival", prevent_filter_pushdown(parse_instant("ingest_ts"))
    )
    batch_cases = [
        when(col("_arrival") < cutoff, i) for i, cutoff in enumerate(restart_times)
    ]
    batch_index = coalesce(*batch_cases, lit(len(restart_times)))
    for i in range(len(restart_times) + 1):
        write_json_lines(
            events_with_arrival.filter(batch_index == i).drop("_arrival"),
            inbox,
            mode="append",
        )
        result = job(spark, inbox, out_dir)
    return result


def replay_evenly(events: DataFrame, job: StreamJob, num_batches: int) -> DataFrame:
    """Run `replay` with the events split into `num_batches` batches of roughly equal size."""
    ingest_times = events.select(
        unix_seconds(parse_instant("ingest_ts")).alias("second")
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = ingest_times.approxQuantile("second", probabilities, relativeError=0.01)
    return replay(
        events, job, [datetime.fromtimestamp(cutoff, UTC) for cutoff in cutoffs]
    )
