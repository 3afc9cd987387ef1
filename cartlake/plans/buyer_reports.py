"""Buyer sales reports. Cancelled and returned orders are excluded from sales.

`source` is a directory of raw tables or a cleaned `Shop`, such as the persisted silver layer or
the current orders.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
)

from cartlake.functions.text import map_text, to_upper_case
from cartlake.functions.times import week_start
from cartlake.operators.dedup import get_earliest_records
from cartlake.operators.ranking import top_k
from cartlake.plans.sales_marts import aggregate_user_sales
from cartlake.plans.shop import (
    CLEAN_SHOP_SQL,
    SALES_MEASURES_SQL,
    Shop,
    as_clean_shop,
    build_order_sales,
    read_users,
    aggregate_sales_by,
)

# Sketches with 2**14 entries are exact up to that many buyers, with about 0.8% error above that.
_SKETCH_SIZE_LOG2 = 14


def acquisition_channel_revenue(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return sales totals and revenue per buyer for each acquisition channel."""
    totals = aggregate_sales_by(
        build_order_sales(as_clean_shop(spark, source)), "marketing_channel"
    )
    return totals.withColumn("revenue_per_buyer", expr("revenue / buyers_cnt"))


ACQUISITION_CHANNEL_REVENUE_SQL = f"""{CLEAN_SHOP_SQL}
SELECT marketing_channel, {SALES_MEASURES_SQL}, revenue / buyers_cnt AS revenue_per_buyer
FROM sales GROUP BY marketing_channel
"""


def sales_by_user(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return the order count, units and revenue for each buyer."""
    return aggregate_sales_by(
        build_order_sales(as_clean_shop(spark, source)), "user_id"
    ).drop("buyers_cnt")


SALES_BY_USER_SQL = f"""{CLEAN_SHOP_SQL}
SELECT * EXCLUDE (buyers_cnt) FROM (SELECT user_id, {SALES_MEASURES_SQL} FROM sales GROUP BY ALL)
"""


def top_users(spark: SparkSession, source: str | Shop, k: int = 100) -> DataFrame:
    """Return the top `k` buyers ranked by revenue, breaking ties by lowest `user_id`."""
    buyers = aggregate_user_sales(build_order_sales(as_clean_shop(spark, source)))
    columns = ["user_id", "country", "orders_cnt", "revenue"]
    return top_k(buyers.select(*columns), [desc("revenue"), asc("user_id")], k)


TOP_USERS_SQL = f"""{CLEAN_SHOP_SQL}
SELECT row_number() OVER (ORDER BY sum(amount) DESC, user_id)::INT AS place, user_id, country,
       count(DISTINCT order_id) AS orders_cnt, sum(amount)::DOUBLE AS revenue
FROM sales GROUP BY user_id, country ORDER BY place LIMIT 100
"""


def first_purchases(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return the number of new buyers and their first-order revenue per day."""
    sales = build_order_sales(as_clean_shop(spark, source))
    return (
        get_earliest_records(sales, ["user_id"], ["order_ts", "order_id"])
        .groupBy(col("order_date").alias("first_order_date"))
        .agg(
            count("*").alias("new_buyers"),
            F.sum("revenue").cast("double").alias("first_order_revenue"),
        )
    )


FIRST_PURCHASES_SQL = f"""{CLEAN_SHOP_SQL},
first_lines AS (
    SELECT * FROM sales QUALIFY rank() OVER (PARTITION BY user_id ORDER BY order_ts, order_id) = 1
)
SELECT order_date AS first_order_date, count(DISTINCT user_id) AS new_buyers,
       sum(amount)::DOUBLE AS first_order_revenue
FROM first_lines GROUP BY ALL
"""


def repeat_purchase_rate(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return one row with total buyers, repeat buyers (two or more orders) and the repeat rate."""
    buyers = aggregate_user_sales(build_order_sales(as_clean_shop(spark, source)))
    counts = buyers.selectExpr(
        "count(*) AS buyers_cnt", "count_if(orders_cnt > 1) AS repeat_buyers_cnt"
    )
    return counts.withColumn(
        "repeat_share", try_divide("repeat_buyers_cnt", "buyers_cnt")
    )


REPEAT_PURCHASE_RATE_SQL = f"""{CLEAN_SHOP_SQL},
buyers AS (SELECT user_id, count(DISTINCT order_id) AS orders_cnt FROM sales GROUP BY ALL)
SELECT count(*) AS buyers_cnt, count(*) FILTER (orders_cnt >= 2) AS repeat_buyers_cnt,
       repeat_buyers_cnt / nullif(buyers_cnt, 0) AS repeat_share
FROM buyers
"""


def estimate_period_buyers(sales: DataFrame) -> DataFrame:
    """Estimate the distinct `user_id` count per day, week and month of `order_date`.

    Distinct counts are not additive, but sketches are mergeable, so sales are scanned once into
    daily sketches. A theta sketch depends only on the set of buyers, so the estimate is
    deterministic.
    """
    periods = create_map(
        *(lit("day"), col("order_date")),
        *(lit("week"), week_start("order_date")),
        *(lit("month"), trunc("order_date", "month")),
    )
    estimate = theta_sketch_estimate(theta_union_agg("buyers", _SKETCH_SIZE_LOG2))
    return (
        sales.groupBy("order_date")
        .agg(theta_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("buyers"))
        .select(explode(periods).alias("period", "period_start"), "buyers")
        .groupBy("period", "period_start")
        .agg(estimate.alias("buyers_approx"))
    )


def approx_period_buyers(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return the approximate number of distinct buyers per day, week and month."""
    return estimate_period_buyers(build_order_sales(as_clean_shop(spark, source)))


EXACT_PERIOD_BUYERS_SQL = f"""{CLEAN_SHOP_SQL},
periods AS (SELECT user_id, order_date, unnest(['day', 'week', 'month']) AS period FROM sales)
SELECT period, date_trunc(period, order_date)::DATE AS period_start,
       count(DISTINCT user_id) AS buyers_cnt
FROM periods GROUP BY ALL
"""


def user_names_upper(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[pd.Series], pd.Series] | None = None,
) -> DataFrame:
    """Return each user's name and its uppercase form, or the output of a pandas `transform`."""
    transformed_name = (
        map_text("name", transform) if transform else to_upper_case("name")
    )
    return read_users(spark, data_dir).select(
        "user_id", "name", transformed_name.alias("name_upper")
    )
