"""Product sales reports. Cancelled and returned orders do not count as sales.

`source` is a raw data directory or a cleaned `Shop`, such as the silver layer or current orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from cartlake.operators.joins import join_dimension, find_unreferenced_rows
from cartlake.operators.ranking import rank_by
from cartlake.plans.shop import (
    CANCELLED_OR_RETURNED_STATUSES,
    CLEAN_SHOP_SQL,
    SALES_MEASURES_SQL,
    Shop,
    as_clean_shop,
    build_order_sales,
    read_raw_shop,
    aggregate_sales_by,
    sales_measures,
)


def sales_by_brand(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Aggregate sales by brand. An order counts once for each brand it contains."""
    return aggregate_sales_by(
        build_order_sales(as_clean_shop(spark, source), ["brand"]), "brand"
    )


SALES_BY_BRAND_SQL = f"""{CLEAN_SHOP_SQL}
SELECT brand, {SALES_MEASURES_SQL} FROM sales GROUP BY ALL
"""


def brand_category_sales(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Aggregate sales by brand and category, and rank the pairs by revenue."""
    group_keys = ["brand", "category"]
    totals = aggregate_sales_by(
        build_order_sales(as_clean_shop(spark, source), group_keys), *group_keys
    )
    return totals.withColumn("revenue_rank", rank_by("revenue"))


BRAND_CATEGORY_SALES_SQL = f"""{CLEAN_SHOP_SQL}
SELECT brand, category, {SALES_MEASURES_SQL},
       dense_rank() OVER (ORDER BY sum(amount) DESC)::INT AS revenue_rank
FROM sales GROUP BY brand, category
"""


def category_daily_rank(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Rank categories by revenue within each day; rank 1 has the highest revenue."""
    sales = build_order_sales(as_clean_shop(spark, source), ["category"])
    rank = rank_by("revenue", within=["order_date"])
    return aggregate_sales_by(sales, "order_date", "category").select(
        "order_date", "category", "revenue", rank.alias("revenue_rank")
    )


CATEGORY_DAILY_RANK_SQL = f"""{CLEAN_SHOP_SQL}
SELECT order_date, category, sum(amount)::DOUBLE AS revenue,
       dense_rank() OVER (PARTITION BY order_date ORDER BY sum(amount) DESC)::INT AS revenue_rank
FROM sales GROUP BY order_date, category
"""


def category_outcomes(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Aggregate sales by category, with counts and shares of cancelled and returned orders."""
    status = col("status")
    total_count = count("*")
    outcome_measures = []
    for outcome in CANCELLED_OR_RETURNED_STATUSES:
        outcome_count = count_if(status == outcome)
        outcome_measures += [
            outcome_count.alias(f"{outcome}_orders"),
            (outcome_count / total_count).alias(f"{outcome}_share"),
        ]
    orders = build_order_sales(as_clean_shop(spark, source), ["category"], exclude=())
    return orders.groupBy("category").agg(
        *sales_measures(~status.isin(*CANCELLED_OR_RETURNED_STATUSES)),
        total_count.alias("all_orders"),
        *outcome_measures,
    )


CATEGORY_OUTCOMES_SQL = f"""{CLEAN_SHOP_SQL},
earned AS (SELECT category, {SALES_MEASURES_SQL} FROM sales GROUP BY ALL),
outcomes AS (
    SELECT category, count(DISTINCT order_id) AS all_orders,
           count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders,
           count(DISTINCT order_id) FILTER (status = 'returned') AS returned_orders
    FROM ordered_lines GROUP BY ALL
)
SELECT category, coalesce(orders_cnt, 0) AS orders_cnt, coalesce(buyers_cnt, 0) AS buyers_cnt,
       coalesce(items_cnt, 0) AS items_cnt, coalesce(revenue, 0) AS revenue, all_orders,
       cancelled_orders, cancelled_orders / all_orders AS cancelled_share,
       returned_orders, returned_orders / all_orders AS returned_share
FROM outcomes LEFT JOIN earned USING (category)
"""


def unsold_products(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return active products with no sales."""
    shop = as_clean_shop(spark, source)
    sold_orders = shop.orders.filter(
        ~col("status").isin(*CANCELLED_OR_RETURNED_STATUSES)
    )
    # Unknown product IDs cannot affect the result, so raw lines need no referential integrity check.
    source_shop = source if isinstance(source, Shop) else read_raw_shop(spark, source)
    lines = source_shop.order_items.filter("quantity > 0")
    sold_lines = join_dimension(
        lines, sold_orders.select("order_id"), "order_id", "left_semi"
    )
    return find_unreferenced_rows(
        shop.products.filter("is_active"), sold_lines, "product_id"
    ).drop("is_active")


UNSOLD_PRODUCTS_SQL = f"""{CLEAN_SHOP_SQL}
SELECT product_id, product_name, category, brand, price
FROM products WHERE is_active AND product_id NOT IN (SELECT product_id FROM sales)
"""
