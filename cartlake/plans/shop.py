"""Cleaning rules for the shop's batch export, and the order-level sales shared by all marts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
    zeroifnull,
)

from cartlake.functions.labels import fill_unknown
from cartlake.functions.money import exact_product, to_money
from cartlake.operators.dedup import get_earliest_records
from cartlake.operators.joins import join_dimension
from cartlake.sources.sizing import estimate_task_count
from cartlake.sources.tables import read_table

CANCELLED_STATUSES = ("cancelled",)
CANCELLED_OR_RETURNED_STATUSES = ("cancelled", "returned")

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "order_ts",
    "order_date",
    "status",
    "payment_method",
)
LINE_COLUMNS = ("order_id", "product_id", "quantity")
# Cleaning drops rows where any of these columns is null or could not be parsed.
REQUIRED_COLUMNS = {
    "orders": ("order_id", "user_id", "order_ts"),
    "order_items": ("order_id", "product_id", "quantity"),
}
# About 500,000 order lines in Parquet, which need a few hundred MB to aggregate and join.
_LINE_BYTES_PER_TASK = 3 * 2**20


class Shop(NamedTuple):
    """The four shop tables from a single data layer."""

    users: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


SHOP_TABLES = ("shop_users", "shop_products", "shop_orders", "shop_order_items")


def read_raw_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the raw shop export."""
    return Shop(*(read_table(spark, data_dir, name) for name in SHOP_TABLES))


def read_clean_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the shop export and apply `clean_shop`."""
    return clean_shop(read_raw_shop(spark, data_dir))


def as_clean_shop(spark: SparkSession, source: str | Shop) -> Shop:
    """Return a `Shop` unchanged, or read and clean the raw tables in a directory."""
    return source if isinstance(source, Shop) else read_clean_shop(spark, source)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users, deduplicated by `user_id`."""
    return read_table(spark, data_dir, "shop_users").dropDuplicates(["user_id"])


def clean_shop(raw: Shop) -> Shop:
    """Build the silver layer: deduplicated users, products and orders, and valid order lines."""
    users = raw.users.dropDuplicates(["user_id"])
    products = raw.products.dropDuplicates(["product_id"])
    return Shop(
        users,
        products,
        clean_orders(raw.orders, users),
        clean_lines(raw.order_items, products),
    )


def clean_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return the earliest record per order among those with an ID, a timestamp and a known user.

    Validation precedes deduplication, so an invalid row never displaces a later valid one. The
    join also adds user attributes, saving marts a second join; Spark prunes unused columns.
    """
    user_attributes = users.select(
        "user_id", fill_unknown("country"), fill_unknown("marketing_channel")
    )
    non_null_orders = orders.filter("order_id IS NOT NULL AND order_ts IS NOT NULL")
    deduplicated = get_earliest_records(
        join_dimension(non_null_orders, user_attributes, "user_id"),
        ["order_id"],
        ["order_ts"],
    )
    return deduplicated.withColumn("order_date", col("order_ts").cast("date"))


def clean_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return valid order lines, enriched with product category, brand and price.

    A valid line has an order ID, a positive quantity and a known product. Duplicate lines are
    kept because an order may list a product twice.
    """
    product_attributes = products.select(
        "product_id",
        fill_unknown("category"),
        "brand",
        to_money("price").alias("price"),
    )
    return join_dimension(
        lines.filter("order_id IS NOT NULL AND quantity > 0"),
        product_attributes,
        "product_id",
    )


def aggregate_order_totals(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate `lines_cnt`, `items_cnt` and exact `revenue` by order and any `per` columns.

    Orders have few lines, so map-side aggregation would hold nearly a whole input split in memory
    for little gain. Lines are instead repartitioned by order, with a partition count that scales
    with input size. A very large order streams through one task, which holds only running totals.
    """
    repartitioned = lines.repartition(
        estimate_task_count(lines, _LINE_BYTES_PER_TASK), "order_id"
    )
    return repartitioned.groupBy("order_id", *per).agg(
        expr("count(*) AS lines_cnt"),
        expr("sum(quantity) AS items_cnt"),
        F.sum(exact_product(col("quantity"), col("price"))).alias("revenue"),
    )


def build_order_sales(
    shop: Shop,
    per: Sequence[str] = (),
    exclude: Sequence[str] = CANCELLED_OR_RETURNED_STATUSES,
) -> DataFrame:
    """Join `aggregate_order_totals` to orders, filtering out the statuses in `exclude`.

    Lines are aggregated before the join, so an order with many lines cannot become a hot key and
    marts can count rows instead of distinct order IDs. Orders are co-partitioned with their
    totals to avoid shuffling the totals again.
    """
    orders = (
        shop.orders.filter(~col("status").isin(*exclude)) if exclude else shop.orders
    )
    repartitioned = orders.repartition(
        estimate_task_count(shop.order_items, _LINE_BYTES_PER_TASK), "order_id"
    )
    return aggregate_order_totals(shop.order_items, per).join(repartitioned, "order_id")


def aggregate_sales_by(sales: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Aggregate `sales_measures` by `dimensions`.

    `dimensions` must include the `per` columns passed to `build_order_sales`.
    """
    return sales.groupBy(*dimensions).agg(*sales_measures(lit(True)))


def sales_measures(is_sale: Column) -> list[Column]:
    """Build order, buyer, unit and revenue aggregates over the order rows matching `is_sale`."""

    def null_unless_sale(column: str) -> Column:
        return when(is_sale, col(column))

    return [
        count_if(is_sale).alias("orders_cnt"),
        count_distinct(null_unless_sale("user_id")).alias("buyers_cnt"),
        zeroifnull(F.sum(null_unless_sale("items_cnt"))).alias("items_cnt"),
        zeroifnull(F.sum(null_unless_sale("revenue"))).cast("double").alias("revenue"),
    ]


DIMENSIONS_SQL = """
users AS (SELECT DISTINCT * FROM shop_users),
products AS (SELECT DISTINCT * FROM shop_products)"""

CLEAN_SHOP_SQL = f"""
WITH {DIMENSIONS_SQL},
clean_orders AS (
    SELECT order_id, user_id, order_ts, order_ts::DATE AS order_date, status, payment_method
    FROM shop_orders
    WHERE user_id IN (SELECT user_id FROM users)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts) = 1
),
clean_lines AS (
    SELECT order_id, product_id, quantity, coalesce(category, 'unknown') AS category, brand,
           quantity * price::DECIMAL(28, 2) AS amount
    FROM shop_order_items JOIN products USING (product_id)
    WHERE quantity > 0
),
ordered_lines AS (
    SELECT clean_orders.*, product_id, quantity, category, brand, amount,
           coalesce(country, 'unknown') AS country,
           coalesce(marketing_channel, 'unknown') AS marketing_channel
    FROM clean_lines JOIN clean_orders USING (order_id) JOIN users USING (user_id)
),
booked AS (SELECT * FROM ordered_lines WHERE status != 'cancelled'),
sales AS (SELECT * FROM ordered_lines WHERE status NOT IN ('cancelled', 'returned'))"""

SALES_MEASURES_SQL = """
count(DISTINCT order_id) AS orders_cnt, count(DISTINCT user_id) AS buyers_cnt,
sum(quantity)::BIGINT AS items_cnt, sum(amount)::DOUBLE AS revenue"""
