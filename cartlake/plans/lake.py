"""Silver tables, sales fact table and gold marts for versioned orders and discounted lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from cartlake.functions.money import (
    exact_product,
    mean_rounded_to_cents,
    to_money,
    cast_decimals_to_double,
)
from cartlake.operators.dedup import get_latest_records
from cartlake.operators.joins import join_dimension
from cartlake.plans.shop import DIMENSIONS_SQL, Shop
from cartlake.sources.tables import read_table

LAKE_TABLES = ("shop_users", "shop_products", "lake_orders", "lake_order_items")
VERSION_ORDER_COLUMNS = ("updated_at", "load_no")

_FACT_COLUMNS = (
    "order_id item_id user_id product_id order_date status channel city segment category "
    "quantity gross_revenue net_revenue"
).split()


def read_raw_lake(spark: SparkSession, data_dir: str) -> Shop:
    """Read the raw users, products, order versions and order lines."""
    return Shop(*(read_table(spark, data_dir, name) for name in LAKE_TABLES))


def get_latest_orders(versions: DataFrame) -> DataFrame:
    """Return each order's latest version with a non-null `user_id`, breaking ties by latest load.

    Versions with a null `user_id` are dropped first so they cannot supersede an older valid one.
    """
    return get_latest_records(
        versions.filter("user_id IS NOT NULL"), ["order_id"], VERSION_ORDER_COLUMNS
    )


def get_initial_load(versions: DataFrame) -> DataFrame:
    """Return the latest valid version of each order in the initial load (load 0)."""
    return get_latest_orders(versions.filter("load_no = 0"))


def get_corrections(versions: DataFrame) -> DataFrame:
    """Return the latest valid version of each order across all loads except the initial one."""
    return get_latest_orders(versions.filter("load_no != 0"))


def read_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned orders from the initial load, without the `load_no` column."""
    return get_initial_load(read_table(spark, data_dir, "lake_orders")).drop("load_no")


def clean_lake(raw: Shop) -> Shop:
    """Build the silver layer: deduplicated dimensions, latest orders and valid priced lines."""
    products = raw.products.dropDuplicates(["product_id"])
    prices = products.select("product_id", "category", to_money("price").alias("price"))
    return Shop(
        users=raw.users.dropDuplicates(["user_id"]),
        products=products,
        orders=get_latest_orders(raw.orders),
        order_items=join_dimension(
            raw.order_items.filter("quantity > 0"), prices, "product_id"
        ),
    )


ORDER_VERSIONS_SQL = """
WITH valid_versions AS (SELECT * FROM lake_orders WHERE user_id IS NOT NULL),
silver_orders AS (
    SELECT * EXCLUDE (load_no) FROM valid_versions WHERE load_no = 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
corrections AS (
    SELECT * EXCLUDE (load_no) FROM valid_versions WHERE load_no != 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, load_no DESC) = 1
),
current_orders AS (
    SELECT * FROM valid_versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, load_no DESC) = 1
)"""


def silver_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status in the cleaned initial load, as a sanity check on cleaning."""
    orders = read_silver_orders(spark, data_dir)
    return orders.groupBy("status").agg(count("*").alias("orders_cnt"))


SILVER_STATUS_COUNTS_SQL = f"""{ORDER_VERSIONS_SQL}
SELECT status, count(*) AS orders_cnt FROM silver_orders GROUP BY ALL
"""


def build_sales_fact(silver: Shop) -> DataFrame:
    """Build the line-level sales fact from the silver layer, with exact gross and net revenue.

    Cancelled or refunded orders and orders with no matching user do not count as sales. They are
    filtered out before the join with order lines, the largest table.
    """
    sales_orders = silver.orders.filter("status NOT IN ('cancelled', 'refunded')")
    orders = join_dimension(
        sales_orders, silver.users.select("user_id", "city", "segment"), "user_id"
    )
    gross = exact_product(col("quantity"), col("price"))
    net = exact_product(gross, 1 - to_money("discount_pct"), scale=4)
    return (
        join_dimension(silver.order_items, orders, "order_id")
        .withColumns({"gross_revenue": gross, "net_revenue": net})
        .select(*_FACT_COLUMNS)
    )


SALES_FACT_SQL = f"""{ORDER_VERSIONS_SQL}, {DIMENSIONS_SQL},
fact AS (
    SELECT order_id, item_id, user_id, product_id, order_date, status, channel, city, segment,
           category, quantity, quantity * price::DECIMAL(20, 2) AS gross_revenue,
           gross_revenue * (1 - discount_pct::DECIMAL(6, 2)) AS net_revenue
    FROM lake_order_items
    JOIN products USING (product_id)
    JOIN current_orders USING (order_id)
    JOIN users USING (user_id)
    WHERE quantity > 0 AND status NOT IN ('cancelled', 'refunded')
)"""


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line-level sales fact from the raw tables."""
    return cast_decimals_to_double(
        build_sales_fact(clean_lake(read_raw_lake(spark, data_dir)))
    )


FACT_SALES_SQL = f"""{SALES_FACT_SQL}
SELECT * REPLACE (gross_revenue::DOUBLE AS gross_revenue, net_revenue::DOUBLE AS net_revenue)
FROM fact
"""


def aggregate_daily_net_sales(sales_fact: DataFrame) -> DataFrame:
    """Aggregate order count, line count, and total and average line net revenue by `order_date`."""
    return sales_fact.groupBy("order_date").agg(
        count_distinct("order_id").alias("orders_cnt"),
        count("*").alias("items_cnt"),
        F.round(F.sum("net_revenue"), 2).cast("double").alias("revenue"),
        mean_rounded_to_cents("net_revenue").cast("double").alias("avg_item_revenue"),
    )


def aggregate_category_net_sales(sales_fact: DataFrame) -> DataFrame:
    """Aggregate order count, net revenue and units sold by `order_date` and `category`."""
    return sales_fact.groupBy("order_date", "category").agg(
        count_distinct("order_id").alias("orders_cnt"),
        F.round(F.sum("net_revenue"), 2).cast("double").alias("revenue"),
        F.sum("quantity").alias("items_qty"),
    )
