"""Load raw order files into a validated silver table and quarantine all rejected lines."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, xxhash64

from cartlake.jobs.order_files import (
    TYPED_ORDER_LINES_SQL,
    land_order_files,
    with_order_fields,
)
from cartlake.operators import quality
from cartlake.operators.dedup import get_earliest_records
from cartlake.operators.joins import find_orphan_keys, union_by_name, with_match_flag
from cartlake.plans.shop import ORDER_COLUMNS
from cartlake.session import cached
from cartlake.sources.parquet import store
from cartlake.sources.raw_lines import write_raw_lines
from cartlake.sources.tables import read_table
from cartlake.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_LINE_COLUMNS = ("source_file", "raw_line")
# Row-level validation rules; the first match determines the rejection reason.
_REJECT_REASON_SQL = """CASE
    WHEN text IS NULL THEN 'malformed'
    WHEN order_id IS NULL OR text.user_id IS NULL THEN 'null_key'
    WHEN user_id IS NULL THEN 'bad_user_id'
    WHEN order_ts IS NULL THEN 'bad_order_ts'
    WHEN NOT is_known THEN 'unknown_user'
END"""


class IntakeResult(NamedTuple):
    """Silver orders, quarantined lines, and line counts by outcome (`kept` or rejection reason)."""

    orders: DataFrame
    quarantine: DataFrame
    lines: dict[str, int]


def run_order_intake(
    spark: SparkSession,
    raw_dir: str,
    users: DataFrame,
    out_dir: str,
    line_break: str | None = None,
) -> IntakeResult:
    """Ingest `raw_dir` into `bronze`, then rebuild `quarantine` and `silver` from all of bronze.

    The earliest valid line per order is kept, and its other valid lines are rejected as
    `duplicate`. Bad records never fail the job, and reruns are idempotent. Quality checks run
    before silver is overwritten.
    """
    bronze_df = land_order_files(
        spark, raw_dir, f"{out_dir}/bronze/order_lines", line_break
    )
    # The bronze file path and row index distinguish identical lines and are stable across scans.
    row_id = struct(xxhash64("_metadata.file_path"), "_metadata.row_index").alias(
        "place"
    )
    parsed_df = with_order_fields(bronze_df.select(*_LINE_COLUMNS, row_id), "raw_line")
    classified_df = with_match_flag(parsed_df, users, "user_id", "is_known").select(
        *_LINE_COLUMNS,
        "place",
        *ORDER_COLUMNS,
        expr(_REJECT_REASON_SQL).alias("reason"),
    )
    valid_df = get_earliest_records(
        classified_df.filter("reason IS NULL"),
        ["order_id"],
        ["order_ts", *_LINE_COLUMNS, "place"],
    )
    rejected_df = classified_df.join(valid_df, "place", "left_anti").fillna(
        {"reason": "duplicate"}
    )
    with cached(classified_df, valid_df):
        quarantine_df = store(
            rejected_df.select(*_LINE_COLUMNS, "reason"),
            f"{out_dir}/quarantine/order_lines",
        )
        quality.enforce_checks(_check_orders(valid_df, users))
        orders = store(
            valid_df.select(*ORDER_COLUMNS, *_LINE_COLUMNS), f"{out_dir}/silver/orders"
        )
    line_counts = {
        "kept": orders.count(),
        **dict(quarantine_df.groupBy("reason").count().collect()),
    }
    for outcome, count in sorted(line_counts.items()):
        logger.info("%s: %d lines", outcome, count)
    return IntakeResult(orders, quarantine_df, line_counts)


def _check_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    checks = [
        quality.unique("orders_keys_unique", ["order_id"]),
        quality.not_null(
            "orders_keys_and_times_filled", ["order_id", "user_id", "order_ts"]
        ),
    ]
    orphan_keys_df = find_orphan_keys(orders, users, "user_id")
    orphan_report_df = quality.evaluate(
        orphan_keys_df, [quality.no_orphans("orders_have_users")]
    )
    return quality.evaluate(orders, checks).unionByName(orphan_report_df)


def order_files_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run order intake on the archived export files and return each line with its `outcome`."""
    workspace = Workspace(spark)
    raw_dir = workspace.path("raw")
    users = read_table(spark, data_dir, "shop_users")
    write_raw_lines(read_table(spark, data_dir, "order_csv_lines"), raw_dir)
    result = run_order_intake(
        spark, raw_dir, users, workspace.path("output"), line_break="\n"
    )
    rejected_df = result.quarantine.withColumnRenamed("reason", "outcome")
    return union_by_name(
        [rejected_df, result.orders.withColumn("outcome", lit("kept"))]
    )


LINE_OUTCOMES_SQL = f"""{TYPED_ORDER_LINES_SQL},
judged AS (
    SELECT *, CASE WHEN NOT is_sound THEN 'malformed'
                   WHEN f[1] IS NULL OR f[2] IS NULL THEN 'null_key'
                   WHEN user_id IS NULL THEN 'bad_user_id'
                   WHEN order_ts IS NULL THEN 'bad_order_ts'
                   WHEN user_id NOT IN (SELECT user_id FROM shop_users) THEN 'unknown_user'
              END AS reason
    FROM typed
),
decided AS MATERIALIZED (
    SELECT *, coalesce(reason, if(row_number() OVER copies = 1, 'kept', 'duplicate')) AS outcome
    FROM judged
    WINDOW copies AS (PARTITION BY order_id, reason ORDER BY order_ts, source_file, raw_line)
)
SELECT source_file, raw_line, outcome, {", ".join(ORDER_COLUMNS)}
FROM decided WHERE outcome = 'kept'
UNION ALL BY NAME SELECT source_file, raw_line, outcome FROM decided WHERE outcome != 'kept'
"""
