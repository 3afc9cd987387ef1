"""Event-time window aggregations finalized by a watermark."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros

from cartlake.operators.changes import drop_delete_events
from cartlake.plans.change_feeds import FLAT_FEED_SQL, aggregate_by_window
from cartlake.sources.tables import SCHEMAS, read_table
from cartlake.streaming.files import (
    run_to_parquet,
    read_event_files,
    filter_well_formed,
)
from cartlake.streaming.quarantine import quarantine_broken_lines
from cartlake.streaming.replay import replay

_MIDNIGHT_RESTARTS = tuple(datetime(2026, 5, day, tzinfo=UTC) for day in (5, 6, 7))
_MICROSECOND = timedelta(microseconds=1)
# Large enough to shift timestamps from year 1 past the Unix epoch.
_TIMESTAMP_OFFSET = timedelta(days=2_000 * 365)


def emit_closed_windows(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    length: timedelta = timedelta(minutes=10),
    watermark_delay: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Append each window's totals once, when it closes, and return all closed windows.

    A window closes once the maximum event time is `watermark_delay` past its end; later arrivals
    for that window are dropped. Delete events are not counted and do not advance the watermark.
    Open windows and the watermark persist across restarts. Malformed lines are quarantined.

    All new files are processed in one micro-batch, since splitting them could advance the
    watermark and drop rows from the remaining files.
    """
    schema = SCHEMAS["order_events"]
    events = read_event_files(spark, inbox, schema, max_batch_bytes=None)
    # The watermark starts at 1970 and would drop older events, so shift time by whole windows.
    offset = length * ((_TIMESTAMP_OFFSET + watermark_delay) // length + 1)
    valid_events = drop_delete_events(filter_well_formed(events)).dropna(
        subset="event_ts"
    )
    shifted_events = _shift_timestamps(valid_events, offset, "event_ts")
    totals = aggregate_by_window(
        shifted_events.withWatermark("event_ts", _format_interval(watermark_delay)),
        _format_interval(length),
    )
    totals = _shift_timestamps(totals, -offset, "window_start", "window_end")
    # Use few partitions: each needs a state store, and only a few partial aggregates are shuffled.
    num_partitions = max(spark.sparkContext.defaultParallelism // 16, 2)
    closed_windows = run_to_parquet(
        totals, out_dir, {"spark.sql.shuffle.partitions": num_partitions}
    )
    quarantine_broken_lines(spark, inbox, out_dir, schema)
    return closed_windows


def _shift_timestamps(df: DataFrame, offset: timedelta, *columns: str) -> DataFrame:
    micros = offset // _MICROSECOND
    shifted_columns = {
        name: timestamp_micros(unix_micros(name) + micros) for name in columns
    }
    return df.withColumns(shifted_columns)


def _format_interval(duration: timedelta) -> str:
    return f"{duration // _MICROSECOND} microseconds"


def stream_watermark_windows(
    spark: SparkSession,
    data_dir: str,
    restart_times: Sequence[datetime] = _MIDNIGHT_RESTARTS,
) -> DataFrame:
    """Replay the archived flat feed, in daily batches by default, and return the closed windows."""
    return replay(
        read_table(spark, data_dir, "order_events"), emit_closed_windows, restart_times
    )


CLOSED_WINDOWS_SQL = f"""WITH {FLAT_FEED_SQL},
delivered AS (
    SELECT event_ts, amount, time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end,
           CASE WHEN ingest_ts < '2026-05-05' THEN 1 WHEN ingest_ts < '2026-05-06' THEN 2
                WHEN ingest_ts < '2026-05-07' THEN 3 ELSE 4 END AS delivery
    FROM feed WHERE op != 'd' AND event_ts IS NOT NULL
),
watermarks AS (
    SELECT delivery, max(max(event_ts)) OVER (
               ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 5 MINUTE AS on_arrival
    FROM delivered GROUP BY delivery
)
SELECT window_start, window_end, count(*) AS events_cnt,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS amount_sum
FROM delivered JOIN watermarks USING (delivery)
WHERE (on_arrival IS NULL OR window_end > on_arrival)
  AND window_end <= (SELECT max(event_ts) - INTERVAL 5 MINUTE FROM delivered)
GROUP BY ALL
"""
