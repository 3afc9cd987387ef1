"""Jobs that publish the shop's individual silver tables and data marts.

Each job overwrites the dataset at `out_dir` and returns a DataFrame that reads from it. Without
`out_dir`, the dataset is temporary and lasts for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.evaluation import prevent_filter_pushdown
from cartlake.operators import changes, quality
from cartlake.plans import sales_marts
from cartlake.plans.change_feeds import FLAT_FEED_SQL, read_events
from cartlake.plans.current_orders import MERGED_ORDERS_SQL, read_current_orders
from cartlake.plans.shop import (
    CLEAN_SHOP_SQL,
    LINE_COLUMNS,
    ORDER_COLUMNS,
    SALES_MEASURES_SQL,
    build_order_sales,
    read_clean_shop,
    aggregate_sales_by,
)
from cartlake.session import cached
from cartlake.sources.parquet import store


def silver_shop_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per order that belongs to a known user."""
    return store(
        read_clean_shop(spark, data_dir).orders.select(*ORDER_COLUMNS), out_dir
    )


CLEAN_ORDERS_SQL = f"{CLEAN_SHOP_SQL} SELECT * FROM clean_orders"


def silver_shop_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the order lines that have a known product and a positive quantity."""
    return store(
        read_clean_shop(spark, data_dir).order_items.select(*LINE_COLUMNS), out_dir
    )


CLEAN_LINES_SQL = (
    f"{CLEAN_SHOP_SQL} SELECT order_id, product_id, quantity FROM clean_lines"
)


def cdc_apply_to_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the clean orders with the CDC feed applied, separately from the batch table."""
    return store(read_current_orders(spark, data_dir), out_dir)


CURRENT_ORDERS_SQL = f"{MERGED_ORDERS_SQL} SELECT * FROM current_orders"


def order_state_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish SCD Type 2 order history from the flat CDC feed, for `changes.filter_as_of`."""
    events = read_events(spark, data_dir).withColumn(
        "event_ts", prevent_filter_pushdown("event_ts")
    )
    history = changes.build_validity_periods(events, "order_id").select(
        "order_id",
        "valid_from",
        "valid_to",
        "event_id",
        "user_id",
        "status",
        "amount",
        "city",
    )
    return store(history, out_dir)


ORDER_STATE_HISTORY_SQL = f"""WITH {FLAT_FEED_SQL},
counted AS (
    SELECT * FROM feed WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, event_ts ORDER BY ingest_ts DESC NULLS LAST, event_id DESC) = 1
)
SELECT order_id, event_ts AS valid_from,
       lead(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts) AS valid_to,
       event_id, user_id, status, amount, city
FROM counted QUALIFY op != 'd'
"""


def daily_sales_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish orders, buyers, units and revenue per day and country, partitioned by day."""
    sales = sales_marts.get_booked_sales(read_clean_shop(spark, data_dir))
    return store(sales_marts.daily_sales(sales), out_dir, ["date"], is_mart=True)


def category_sales_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish orders, units and revenue per day and product category, partitioned by day."""
    sales = sales_marts.get_booked_sales(read_clean_shop(spark, data_dir), "category")
    return store(sales_marts.category_sales(sales), out_dir, ["date"], is_mart=True)


def user_sales_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each buyer's orders, revenue, and first and last order times."""
    sales = sales_marts.get_booked_sales(read_clean_shop(spark, data_dir))
    return store(sales_marts.aggregate_user_sales(sales), out_dir)


def export_sales_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish sales by day, country and category as flat files for an analytics database.

    The target database expects non-null columns and a unique key. If either check fails, raise
    `QualityError` and leave the previous export in place.
    """
    key_cols = ["order_date", "country", "category"]
    mart = aggregate_sales_by(
        build_order_sales(read_clean_shop(spark, data_dir), ["category"]), *key_cols
    )
    checks = [
        quality.not_null("export_values_filled", mart.columns),
        quality.unique("export_keys_unique", key_cols),
    ]
    with cached(mart):
        quality.enforce_checks(quality.evaluate(mart, checks))
        return store(mart, out_dir, is_mart=True)


SALES_EXPORT_SQL = f"""{CLEAN_SHOP_SQL}
SELECT order_date, country, category, {SALES_MEASURES_SQL} FROM sales GROUP BY ALL
"""
