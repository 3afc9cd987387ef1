"""The three core data marts: sales by day and country, by day and category, and by buyer.

These report booked sales, which exclude cancelled orders but include returned orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartlake.plans.shop import (
    CANCELLED_STATUSES,
    CLEAN_SHOP_SQL,
    SALES_MEASURES_SQL,
    Shop,
    build_order_sales,
    aggregate_sales_by,
)


def get_booked_sales(shop: Shop, *dimensions: str) -> DataFrame:
    """Return `build_order_sales` for all non-cancelled orders."""
    return build_order_sales(shop, dimensions, exclude=CANCELLED_STATUSES)


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate order-level sales to orders, buyers, units and revenue by `date` and `country`."""
    return aggregate_sales_by(sales, col("order_date").alias("date"), "country")


DAILY_SALES_SQL = f"""{CLEAN_SHOP_SQL}
SELECT order_date AS date, country, {SALES_MEASURES_SQL} FROM booked GROUP BY ALL
"""


def category_sales(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by `date` and `category`.

    `sales` must have one row per order and category.
    """
    return sales.sparkSession.sql(
        """
        SELECT order_date AS date, category, count(*) AS orders_cnt,
               sum(items_cnt) AS items_cnt, CAST(sum(revenue) AS DOUBLE) AS revenue
        FROM {sales}
        GROUP BY order_date, category
        """,
        sales=sales,
    )


CATEGORY_SALES_SQL = f"""{CLEAN_SHOP_SQL}
SELECT order_date AS date, category, count(DISTINCT order_id) AS orders_cnt,
       sum(quantity)::BIGINT AS items_cnt, sum(amount)::DOUBLE AS revenue
FROM booked GROUP BY ALL
"""


def aggregate_user_sales(sales: DataFrame) -> DataFrame:
    """Aggregate order-level sales by buyer: order count, revenue, first and last order times."""
    return sales.groupBy("user_id", "country").agg(
        count("*").alias("orders_cnt"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )


USER_SALES_SQL = f"""{CLEAN_SHOP_SQL}
SELECT user_id, country, count(DISTINCT order_id) AS orders_cnt, sum(amount)::DOUBLE AS revenue,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM booked GROUP BY ALL
"""
