"""Reports on the two order CDC feeds: flat events and before/after envelopes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    window,
)

from cartlake.functions.evaluation import prevent_filter_pushdown
from cartlake.functions.labels import fill_unknown
from cartlake.functions.money import to_money
from cartlake.operators import changes
from cartlake.operators.changes import DELETE_OP, EVENT_ORDER_COLUMNS
from cartlake.sources.tables import ROW_ID, read_table

ORDER_FIELDS = ("user_id", "status", "payment_method")


def read_events(
    spark: SparkSession, data_dir: str, with_row_id: bool = False
) -> DataFrame:
    """Read the flat event feed and parse its timestamps."""
    return changes.with_parsed_timestamps(
        read_table(spark, data_dir, "order_events", with_row_id)
    )


def read_envelopes(
    spark: SparkSession, data_dir: str, with_row_id: bool = False
) -> DataFrame:
    """Read the envelope feed and parse its timestamps."""
    return changes.with_parsed_timestamps(
        read_table(spark, data_dir, "order_envelopes", with_row_id)
    )


def flatten_order_envelopes(envelopes: DataFrame) -> DataFrame:
    """Flatten order envelopes into events using the after image."""
    return changes.flatten_envelopes(envelopes, "order_id", ORDER_FIELDS)


_ISO_TIMESTAMP_PATTERN_SQL = (
    r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'"
)
_PARSED_TIMESTAMPS_SQL = f"""* REPLACE (
    try_cast(if(regexp_full_match(event_ts, {_ISO_TIMESTAMP_PATTERN_SQL}), event_ts, NULL) AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC' AS event_ts,
    try_cast(if(regexp_full_match(ingest_ts, {_ISO_TIMESTAMP_PATTERN_SQL}), ingest_ts, NULL) AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC' AS ingest_ts
)"""
_NEWEST_FIRST_SQL = "event_ts DESC NULLS LAST, ingest_ts DESC NULLS LAST, event_id DESC"
_OLDEST_FIRST_SQL = "event_ts NULLS FIRST, ingest_ts NULLS FIRST, event_id"

FLAT_FEED_SQL = f"""
feed AS (SELECT {_PARSED_TIMESTAMPS_SQL} FROM order_events),
last_events AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_NEWEST_FIRST_SQL}) = 1
)"""

ENVELOPE_FEED_SQL = f"""
envelopes AS (SELECT DISTINCT {_PARSED_TIMESTAMPS_SQL} FROM order_envelopes),
last_envelopes AS (
    SELECT * FROM envelopes
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY {_NEWEST_FIRST_SQL}) = 1
)"""


def cdc_flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and deduplicate order envelopes, using the before image for deletes."""
    envelopes = read_envelopes(spark, data_dir)
    events = changes.flatten_envelopes(
        envelopes, "order_id", ORDER_FIELDS, keep_last_image=True
    )
    return events.dropDuplicates(["event_id"])


FLAT_ENVELOPES_SQL = f"""WITH {ENVELOPE_FEED_SQL},
imaged AS (SELECT *, coalesce(after, before) AS image FROM envelopes)
SELECT event_id, entity_id AS order_id,
       CASE op WHEN 'create' THEN 'c' WHEN 'delete' THEN 'd' ELSE 'u' END AS op,
       image.user_id, image.status, image.payment_method, event_ts, ingest_ts
FROM imaged
"""


def cdc_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current state of all non-deleted orders from the full flat feed."""
    return changes.get_current_state(read_events(spark, data_dir), "order_id")


LIVE_ORDERS_SQL = f"WITH {FLAT_FEED_SQL} SELECT * FROM last_events WHERE op != 'd'"


def aggregate_by_city_and_status(orders: DataFrame) -> DataFrame:
    """Count current orders and sum their amounts by city and status, including null groups."""
    return orders.groupBy("city", "status").agg(
        count("*").alias("orders_cnt"),
        F.sum(to_money("amount")).cast("double").alias("amount_sum"),
    )


def current_orders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute city and status totals from the full flat feed to reconcile streaming results."""
    return aggregate_by_city_and_status(cdc_current_orders(spark, data_dir))


CITY_STATUS_TOTALS_SQL = f"""WITH {FLAT_FEED_SQL}
SELECT city, status, count(*) AS orders_cnt, sum(amount::DECIMAL(18, 2))::DOUBLE AS amount_sum
FROM last_events WHERE op != 'd' GROUP BY ALL
"""


def cdc_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived after a newer event for the same order."""
    columns = ["event_id", "order_id", "op", "event_ts", "ingest_ts"]
    events = read_events(spark, data_dir, with_row_id=True).select(*columns, ROW_ID)
    return changes.find_late_events(events, "order_id", [ROW_ID]).drop(ROW_ID)


LATE_EVENTS_SQL = f"""WITH {FLAT_FEED_SQL}
SELECT event_id, order_id, op, event_ts, ingest_ts,
       max(event_ts) OVER (
           PARTITION BY order_id ORDER BY ingest_ts, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_seen_ts
FROM (SELECT DISTINCT * FROM feed WHERE event_ts IS NOT NULL AND ingest_ts IS NOT NULL)
QUALIFY event_ts < newest_seen_ts
"""


def large_orders_after_changes(
    spark: SparkSession, data_dir: str, threshold: float = 2000
) -> DataFrame:
    """Return current orders above `threshold`, flagging those that started at or below it."""
    latest_event = F.max(
        struct(*EVENT_ORDER_COLUMNS, "op", "user_id", "status", "amount")
    )
    first_priced_event = F.min(
        when(isnotnull("amount"), struct(*EVENT_ORDER_COLUMNS, "amount"))
    )
    orders = (
        read_events(spark, data_dir)
        .groupBy("order_id")
        .agg(
            latest_event.alias("last"),
            first_priced_event["amount"].alias("first_amount"),
        )
        .select("order_id", "last.*", "first_amount")
    )
    return (
        changes.drop_delete_events(orders)
        .filter(col("amount") > threshold)
        .select("order_id", "user_id", "status", "amount", "first_amount")
        .withColumn("became_large", col("first_amount") <= threshold)
    )


LARGE_ORDERS_AFTER_CHANGES_SQL = f"""WITH {FLAT_FEED_SQL},
first_amounts AS (
    SELECT order_id, first(amount ORDER BY {_OLDEST_FIRST_SQL}) AS first_amount
    FROM feed WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT order_id, user_id, status, amount, first_amount, first_amount <= 2000 AS became_large
FROM last_events JOIN first_amounts USING (order_id)
WHERE op != 'd' AND amount > 2000
"""


def status_funnel(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[str] = ("created", "paid", "shipped", "delivered"),
) -> DataFrame:
    """Count the orders that reached each status, with the conversion rate from the prior step."""
    status = col("status")
    counts = array(*(count_if(status == step) for step in steps))
    return (
        flatten_order_envelopes(read_table(spark, data_dir, "order_envelopes"))
        .filter(status.isin(*steps))
        .select("order_id", "status")
        .distinct()
        .agg(counts.alias("counts"))
        .select("counts", posexplode(lit(list(steps))).alias("step", "status"))
        .selectExpr(
            "step + 1 AS step_no",
            "status",
            "counts[step] AS orders_cnt",
            "try_divide(counts[step], get(counts, step - 1)) AS conversion",
        )
    )


STATUS_FUNNEL_SQL = """
WITH steps(step_no, status) AS (
    VALUES (1, 'created'), (2, 'paid'), (3, 'shipped'), (4, 'delivered')
)
SELECT step_no, status, count(DISTINCT entity_id) AS orders_cnt,
       orders_cnt / nullif(lag(orders_cnt) OVER (ORDER BY step_no), 0) AS conversion
FROM steps LEFT JOIN order_envelopes ON after.status = steps.status
GROUP BY step_no, status
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct orders for each status transition, including deletes."""
    events = flatten_order_envelopes(read_envelopes(spark, data_dir, with_row_id=True))
    state = when(col("op") == DELETE_OP, "deleted").otherwise(fill_unknown("status"))
    return (
        changes.get_state_transitions(events, "order_id", state, [ROW_ID])
        .groupBy(
            col("from_state").alias("from_status"), col("to_state").alias("to_status")
        )
        .agg(
            count("*").alias("transitions_cnt"),
            count_distinct("order_id").alias("orders_cnt"),
        )
    )


STATUS_TRANSITIONS_SQL = f"""WITH {ENVELOPE_FEED_SQL},
moves AS (
    SELECT entity_id, if(op = 'delete', 'deleted', coalesce(after.status, 'unknown')) AS to_status,
           lag(to_status) OVER (PARTITION BY entity_id ORDER BY {_OLDEST_FIRST_SQL}) AS from_status
    FROM envelopes
)
SELECT from_status, to_status, count(*) AS transitions_cnt, count(DISTINCT entity_id) AS orders_cnt
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""


def aggregate_by_window(
    events: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count events and sum amounts per tumbling `event_ts` window, in batch or streaming mode."""
    return (
        events.groupBy(window("event_ts", window_duration))
        .agg(count("*").alias("events_cnt"), F.sum(to_money("amount")).alias("amount"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "events_cnt",
            "CAST(amount AS DOUBLE) AS amount_sum",
        )
    )


def event_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate create and update events into 10-minute event-time windows.

    Late and duplicate events are included.
    """
    events = changes.drop_delete_events(read_events(spark, data_dir))
    return aggregate_by_window(
        events.withColumn("event_ts", prevent_filter_pushdown("event_ts"))
    )


EVENT_WINDOW_METRICS_SQL = f"""WITH {FLAT_FEED_SQL}
SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS events_cnt, sum(amount::DECIMAL(18, 2))::DOUBLE AS amount_sum
FROM feed WHERE op != 'd' AND event_ts IS NOT NULL GROUP BY window_start
"""
