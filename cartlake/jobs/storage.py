"""Jobs that convert tables to read-optimised file formats and storage layouts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, month, year, zeroifnull
from pyspark.sql.types import StructType

from cartlake.functions.times import parse_instant, utc_day
from cartlake.operators.joins import union_by_name
from cartlake.plans.change_feeds import ENVELOPE_FEED_SQL
from cartlake.plans.lake import ORDER_VERSIONS_SQL, read_silver_orders
from cartlake.plans.shop import aggregate_sales_by
from cartlake.session import run_concurrently
from cartlake.sources import layout
from cartlake.sources.csv_files import read_written_csv, write_csv
from cartlake.sources.json_lines import read_json_lines, write_json_lines
from cartlake.sources.parquet import read_parquet, store, write_parquet
from cartlake.sources.tables import ROW_ID, read_table
from cartlake.sources.workspace import Workspace, resolve_output_path

_FORMATS = {
    "csv": (write_csv, read_written_csv),
    "parquet": (write_parquet, read_parquet),
}


def parquet_filtered_read(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 4, 19),
    status: str = "paid",
) -> DataFrame:
    """Convert bronze orders from CSV to Parquet and read three columns for a day and status.

    Unlike the CSV, the Parquet scan benefits from column pruning and pushdown of both predicates.
    """
    orders = read_table(spark, data_dir, "lake_orders")
    workspace = Workspace(spark)
    write_csv(orders, workspace.path("csv"))
    bronze = read_written_csv(spark, workspace.path("csv"), orders.schema)
    parquet_orders = store(bronze, workspace.path("parquet"))
    predicate = (col("order_date") == day) & (col("status") == status)
    return parquet_orders.filter(predicate).select("order_id", "order_date", "status")


PAID_VERSIONS_OF_DAY_SQL = """
SELECT order_id, order_date, status FROM lake_orders
WHERE order_date = '2026-04-19' AND status = 'paid'
"""


def day_partition_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = date(2026, 1, 15),
) -> DataFrame:
    """Write silver orders partitioned by date and read one day using partition pruning."""
    partitioned = store(read_silver_orders(spark, data_dir), out_dir, ["order_date"])
    return partitioned.filter(col("order_date") == day)


ORDERS_OF_DAY_SQL = f"""{ORDER_VERSIONS_SQL}
SELECT * FROM silver_orders WHERE order_date = '2026-01-15'
"""


def storage_format_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and byte counts for the same orders written as CSV and as Parquet."""
    orders = read_table(spark, data_dir, "lake_orders")
    workspace = Workspace(spark)

    def measure_format(file_format: str) -> DataFrame:
        write, read = _FORMATS[file_format]
        path = workspace.path(file_format)
        write(orders, path)
        rows_cnt = read(spark, path, orders.schema).agg(count("*")).scalar()
        return layout.get_file_stats(spark, path).select(
            lit(file_format).alias("file_format"), rows_cnt.alias("rows_cnt"), "*"
        )

    return union_by_name(
        run_concurrently(spark, *(partial(measure_format, name) for name in _FORMATS))
    )


def compact_daily_sales(
    spark: SparkSession, source_path: str, target_path: str, schema: StructType | str
) -> DataFrame:
    """Compact `build_order_sales` output appended in small batches to `order_date` partitions.

    Returns daily sales from the compacted copy, with `files_before` and `files_after` counts.
    """
    daily_sales = aggregate_sales_by(
        layout.compact(spark, source_path, target_path, schema, ["order_date"]),
        "order_date",
    )
    for path, count_col in (
        (source_path, "files_before"),
        (target_path, "files_after"),
    ):
        file_stats = layout.get_file_stats(spark, path, per="order_date DATE")
        daily_sales = daily_sales.join(
            file_stats.selectExpr("order_date", f"files_cnt AS {count_col}"),
            "order_date",
        )
    return daily_sales


def envelope_jsonl_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive CDC envelopes as JSON Lines partitioned by ingestion month and read back a summary.

    `batch` is the UTC month as a yyyyMM integer, or 0 if `ingest_ts` cannot be parsed.
    """
    ingest_date = utc_day(parse_instant("ingest_ts"))
    ingest_month = zeroifnull(year(ingest_date) * 100 + month(ingest_date))
    envelopes = read_table(spark, data_dir, "order_envelopes").withColumn(
        "batch", ingest_month
    )
    path = resolve_output_path(spark, out_dir)
    write_json_lines(envelopes, path, ["batch"])
    return read_json_lines(spark, path, envelopes.schema).selectExpr(
        *("batch", "event_id", "entity_id", "op", "event_ts", "ingest_ts"),
        "before IS NOT NULL AS has_before",
        "after IS NOT NULL AS has_after",
        "before.status AS before_status",
        "after.user_id AS after_user_id",
        "after.status AS after_status",
        "after.payment_method AS after_payment_method",
    )


ENVELOPES_BY_MONTH_SQL = f"""WITH {ENVELOPE_FEED_SQL},
months AS (
    SELECT event_id, coalesce(strftime(ingest_ts, '%Y%m')::INT, 0) AS batch FROM envelopes
)
SELECT batch, event_id, entity_id, op, event_ts, ingest_ts, before IS NOT NULL AS has_before,
       after IS NOT NULL AS has_after, before.status AS before_status,
       after.user_id AS after_user_id, after.status AS after_status,
       after.payment_method AS after_payment_method
FROM order_envelopes JOIN months USING (event_id)
"""


def transactions_hash_buckets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = 4,
    table: str = "transactions_by_user",
) -> DataFrame:
    """Write transactions bucketed by user and return row counts per user and per bucket."""
    transactions = read_table(spark, data_dir, "daily_transactions")
    bucketed = layout.write_bucketed(transactions, table, "user_id", buckets, out_dir)
    user_counts = bucketed.groupBy("user_id", "bucket").agg(
        count("*").alias("rows_cnt")
    )
    bucket_counts = user_counts.groupBy("bucket").agg(
        F.sum("rows_cnt").alias("bucket_rows")
    )
    return user_counts.join(broadcast(bucket_counts), "bucket").select(
        *user_counts.columns, "bucket_rows"
    )


def bucketed_user_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_id: int = 1,
    buckets: int = 4,
    table: str = "transactions_for_lookup",
) -> DataFrame:
    """Write transactions bucketed by user and read one user's rows from the matching bucket."""
    transactions = read_table(spark, data_dir, "daily_transactions")
    bucketed = layout.write_bucketed(transactions, table, "user_id", buckets, out_dir)
    return layout.read_bucket_by_key(bucketed, "user_id", user_id, buckets).drop(
        "bucket"
    )


def clustered_user_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, user_id: int = 1
) -> DataFrame:
    """Write transactions clustered by user and transaction ID and read one user's rows."""
    transactions = read_table(spark, data_dir, "daily_transactions", with_row_id=True)
    clustered = layout.write_clustered(
        transactions, ["user_id", "transaction_id"], out_dir, [ROW_ID]
    )
    return clustered.filter(col("user_id") == user_id)


USER_TRANSACTIONS_SQL = "SELECT * FROM daily_transactions WHERE user_id = 1"
