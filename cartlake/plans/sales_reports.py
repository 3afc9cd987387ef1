"""Sales by geography, payment method and time. Cancelled and returned orders do not count as sales.

`source` is a raw data directory or a cleaned `Shop`, such as the silver layer or current orders.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
)

from cartlake.functions.money import cast_decimals_to_double
from cartlake.functions.times import iso_weekday, week_start
from cartlake.operators.ranking import share_of_total
from cartlake.plans.shop import (
    CANCELLED_OR_RETURNED_STATUSES,
    CLEAN_SHOP_SQL,
    SALES_MEASURES_SQL,
    Shop,
    as_clean_shop,
    build_order_sales,
    aggregate_order_totals,
    aggregate_sales_by,
    sales_measures,
)
from cartlake.sources.tables import literal_table

REGIONS = {
    "north": ("XA", "XD", "XG"),
    "south": ("XB", "XE", "XH"),
    "east": ("XC", "XF", "XJ"),
}
_QUANTILE_ACCURACY = 10_000


def sales_by_country(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Aggregate sales and average order value (`avg_check`) by buyer country."""
    totals = aggregate_sales_by(
        build_order_sales(as_clean_shop(spark, source)), "country"
    )
    return totals.withColumn("avg_check", expr("revenue / orders_cnt"))


SALES_BY_COUNTRY_SQL = f"""{CLEAN_SHOP_SQL}
SELECT country, {SALES_MEASURES_SQL}, revenue / orders_cnt AS avg_check
FROM sales GROUP BY country
"""


def sales_by_region(
    spark: SparkSession,
    source: str | Shop,
    regions: Mapping[str, Sequence[str]] = REGIONS,
) -> DataFrame:
    """Aggregate sales by region using the `regions` lookup; unmapped countries become `other`."""
    region_by_country = {
        country: region
        for region, countries in regions.items()
        for country in countries
    }
    lookup = literal_table(
        spark, region_by_country.items(), "country STRING, region STRING"
    )
    sales = build_order_sales(as_clean_shop(spark, source))
    sales_with_region = sales.join(broadcast(lookup), "country", "left").fillna(
        {"region": "other"}
    )
    return aggregate_sales_by(sales_with_region, "region")


SALES_BY_REGION_SQL = f"""{CLEAN_SHOP_SQL}
SELECT CASE WHEN country IN ('XA', 'XD', 'XG') THEN 'north'
            WHEN country IN ('XB', 'XE', 'XH') THEN 'south'
            WHEN country IN ('XC', 'XF', 'XJ') THEN 'east'
            ELSE 'other' END AS region, {SALES_MEASURES_SQL}
FROM sales GROUP BY ALL
"""


def payment_method_sales(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Aggregate sales by payment method, with each method's count and share of all orders."""
    shop = as_clean_shop(spark, source)
    orders = shop.orders.join(
        aggregate_order_totals(shop.order_items), "order_id", "left"
    )
    is_sale = col("revenue").isNotNull() & ~col("status").isin(
        *CANCELLED_OR_RETURNED_STATUSES
    )
    method_totals = orders.groupBy("payment_method").agg(
        count("*").alias("all_orders"), *sales_measures(is_sale)
    )
    return method_totals.select(
        "payment_method",
        "all_orders",
        share_of_total("all_orders").alias("usage_share"),
        "orders_cnt",
        "buyers_cnt",
        "items_cnt",
        "revenue",
    )


PAYMENT_METHOD_SALES_SQL = f"""{CLEAN_SHOP_SQL},
chosen AS (SELECT payment_method, count(*) AS all_orders FROM clean_orders GROUP BY ALL),
earned AS (SELECT payment_method, {SALES_MEASURES_SQL} FROM sales GROUP BY ALL)
SELECT payment_method, all_orders, all_orders / (SELECT count(*) FROM clean_orders) AS usage_share,
       coalesce(orders_cnt, 0) AS orders_cnt, coalesce(buyers_cnt, 0) AS buyers_cnt,
       coalesce(items_cnt, 0) AS items_cnt, coalesce(revenue, 0) AS revenue
FROM chosen LEFT JOIN earned USING (payment_method)
"""


def weekly_revenue(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Aggregate sales by calendar week starting on Monday, including partial weeks."""
    sales = build_order_sales(as_clean_shop(spark, source))
    return aggregate_sales_by(sales, week_start("order_date").alias("week_start"))


WEEKLY_REVENUE_SQL = f"""{CLEAN_SHOP_SQL}
SELECT date_trunc('week', order_date)::DATE AS week_start, {SALES_MEASURES_SQL}
FROM sales GROUP BY ALL
"""


def sales_by_weekday(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Aggregate sales by ISO weekday (1 = Monday, 7 = Sunday)."""
    sales = build_order_sales(as_clean_shop(spark, source))
    return aggregate_sales_by(sales, iso_weekday("order_date").alias("weekday"))


SALES_BY_WEEKDAY_SQL = f"""{CLEAN_SHOP_SQL}
SELECT isodow(order_date)::INT AS weekday, {SALES_MEASURES_SQL} FROM sales GROUP BY ALL
"""


def avg_check_by_day(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Compute daily average order value and its change from the previous day with sales."""
    daily_totals = aggregate_sales_by(
        build_order_sales(as_clean_shop(spark, source)), "order_date"
    ).selectExpr(
        "order_date", "orders_cnt", "revenue", "revenue / orders_cnt AS avg_check"
    )
    previous_avg = lag("avg_check").over(Window.orderBy("order_date"))
    return daily_totals.withColumn("avg_check_change", col("avg_check") - previous_avg)


AVG_CHECK_BY_DAY_SQL = f"""{CLEAN_SHOP_SQL},
days AS (SELECT order_date, {SALES_MEASURES_SQL} FROM sales GROUP BY ALL)
SELECT order_date, orders_cnt, revenue, revenue / orders_cnt AS avg_check,
       avg_check - lag(avg_check) OVER (ORDER BY order_date) AS avg_check_change
FROM days
"""


def large_orders(
    spark: SparkSession, source: str | Shop, threshold: float = 2000
) -> DataFrame:
    """Return sales whose order total exceeds `threshold`."""
    large_sales = build_order_sales(as_clean_shop(spark, source)).filter(
        col("revenue") > threshold
    )
    return cast_decimals_to_double(
        large_sales.select(
            "order_id", "user_id", "order_ts", "lines_cnt", "items_cnt", "revenue"
        )
    )


LARGE_ORDERS_SQL = f"""{CLEAN_SHOP_SQL}
SELECT order_id, user_id, order_ts, count(*) AS lines_cnt, sum(quantity)::BIGINT AS items_cnt,
       sum(amount)::DOUBLE AS revenue
FROM sales GROUP BY ALL HAVING sum(amount) > 2000
"""


def approx_order_value_quantiles(
    spark: SparkSession, source: str | Shop, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles by country, for choosing the `large_orders` threshold.

    A mergeable sketch avoids sorting each country's orders. It returns actual order totals
    with a relative rank error of at most 1/10,000.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("revenue").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    return (
        build_order_sales(as_clean_shop(spark, source))
        .groupBy("country")
        .agg(count("*").alias("orders_cnt"), quantiles.alias("totals"))
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "totals")))
        .selectExpr(
            "country", "key AS percentile", "orders_cnt", "value AS order_value"
        )
    )


SORTED_ORDER_TOTALS_SQL = f"""{CLEAN_SHOP_SQL},
totals AS (SELECT country, sum(amount)::DOUBLE AS total FROM sales GROUP BY country, order_id)
SELECT country, list(total ORDER BY total) AS totals FROM totals GROUP BY country
"""
