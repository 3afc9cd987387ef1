"""Acceptance checks for the shop pipeline, covering data quality and idempotency."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, pmod, xxhash64

from cartlake.jobs.batch_and_cdc import FEED_FOLDER, PipelineResult, run_batch_and_cdc
from cartlake.jobs.layers import write_csv_layer
from cartlake.operators import quality
from cartlake.operators.joins import union_by_name
from cartlake.plans.current_orders import MERGED_ORDERS_SQL
from cartlake.plans.shop import read_raw_shop
from cartlake.session import run_concurrently
from cartlake.sources.json_lines import write_json_lines
from cartlake.sources.parquet import store
from cartlake.sources.tables import read_table
from cartlake.sources.workspace import Workspace
from cartlake.streaming.bronze import LOAD_TIME_COLUMN

logger = logging.getLogger(__name__)

_LOAD_TIME_COLUMNS = ("ingested_at", "load_date", LOAD_TIME_COLUMN)
_DIGEST_BUCKETS = 1024


def run_acceptance(
    spark: SparkSession, raw_dir: str, out_dir: str, multi_line: bool = False
) -> DataFrame:
    """Run `run_batch_and_cdc` twice, then write and return `acceptance_report`, pass or fail.

    The report contains the second run's eight checks plus the `rerun_same` idempotency check.
    That check counts rows in any layer that appear in only one run as violations, ignoring
    load time columns, and reports the bronze row count as `rows_checked`.
    """
    run_pipeline = partial(run_batch_and_cdc, spark, raw_dir, out_dir, multi_line)
    first_hashes = store(_hash_rows(run_pipeline()))
    second_result = run_pipeline()
    bronze_count = union_by_name(
        df.select(lit(1)) for df in second_result.bronze
    ).count()
    hashes_to_compare = _drop_matching_buckets(first_hashes, _hash_rows(second_result))
    idempotency_check = quality.compare_rows(*hashes_to_compare).selectExpr(
        "'rerun_same' AS check_name",
        f"{bronze_count}L AS rows_checked",
        "only_first + only_second AS violations",
    )
    checks = second_result.report.unionByName(quality.with_status(idempotency_check))
    report = store(checks, f"{out_dir}/acceptance_report", is_mart=True)
    if failures := quality.failures(report):
        logger.error("The load is not accepted. %s", quality.QualityError(failures))
    return report


def _hash_rows(result: PipelineResult) -> DataFrame:
    """Hash every row of every table, to compare runs without copying the first run's layers."""

    def hash_table_rows(table_index: int, df: DataFrame) -> DataFrame:
        columns = df.drop(*_LOAD_TIME_COLUMNS).columns
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = xxhash64(lit(table_index), *map(isnull, columns), *columns)
        return df.select(row_hash.alias("digest"))

    tables = [*result.bronze, *result.silver, *result.marts.values()]
    return union_by_name(
        hash_table_rows(table_index, df) for table_index, df in enumerate(tables)
    )


def _drop_matching_buckets(
    first_df: DataFrame, second_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter two `_hash_rows` outputs to the hash buckets whose checksums differ.

    Hashes are aggregated into a count and sums per bucket, so each task shuffles one row per
    bucket instead of one per hash. A checksum collision is about as unlikely as a row hash
    collision. The high and low 32 bits of each hash are summed separately to avoid overflow.
    """
    bucket = pmod(F.hash("digest"), _DIGEST_BUCKETS)

    def collect_checksums(df: DataFrame) -> set[Row]:
        checksums = df.groupBy(bucket.alias("bucket")).agg(
            count("*"),
            expr("sum(shiftright(digest, 32))"),
            expr("sum(digest & 4294967295)"),
        )
        return set(checksums.collect())

    first_checksums, second_checksums = run_concurrently(
        first_df.sparkSession,
        partial(collect_checksums, first_df),
        partial(collect_checksums, second_df),
    )
    mismatched_buckets = sorted(
        {row.bucket for row in first_checksums ^ second_checksums}
    )
    is_mismatched = (
        bucket.isin(mismatched_buckets) if mismatched_buckets else lit(False)
    )
    return first_df.filter(is_mismatched), second_df.filter(is_mismatched)


def shop_acceptance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as raw files and return their `run_acceptance` report."""
    workspace = Workspace(spark)
    raw_dir = workspace.path("raw")
    envelopes = read_table(spark, data_dir, "order_envelopes")
    run_concurrently(
        spark,
        partial(
            write_csv_layer, read_raw_shop(spark, data_dir), raw_dir, compressed=True
        ),
        partial(
            write_json_lines, envelopes, f"{raw_dir}/{FEED_FOLDER}", compressed=True
        ),
    )
    return run_acceptance(spark, raw_dir, workspace.path("output"), multi_line=True)


ACCEPTANCE_REPORT_SQL = f"""{MERGED_ORDERS_SQL},
bronze AS (
    SELECT 1 FROM shop_users UNION ALL SELECT 1 FROM shop_products
    UNION ALL SELECT 1 FROM shop_orders UNION ALL SELECT 1 FROM shop_order_items
    UNION ALL SELECT 1 FROM order_envelopes
),
checks(check_name, rows_checked, violations) AS (
    SELECT 'marts_not_empty', count(*), (count(*) = 0 OR NOT EXISTS (FROM current_orders))::BIGINT
    FROM booked
    UNION ALL SELECT 'no_orphans', count(*), 0 FROM booked
    UNION ALL SELECT 'quantity_not_negative', count(*), 0 FROM clean_lines
    UNION ALL SELECT 'revenue_not_negative', count(*), count(*) FILTER (amount < 0) FROM clean_lines
    UNION ALL SELECT unnest(['keys_filled', 'keys_unique']), count(*), 0 FROM current_orders
    UNION ALL SELECT 'latest_event_won', count(*), 0 FROM last_envelopes WHERE op != 'delete'
    UNION ALL SELECT 'deletes_applied', count(*), 0 FROM last_envelopes WHERE op = 'delete'
    UNION ALL SELECT 'rerun_same', count(*), 0 FROM bronze
)
SELECT *, if(violations = 0, 'OK', 'FAILED') AS status FROM checks
"""
