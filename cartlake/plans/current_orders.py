"""Apply the CDC feed to the cleaned batch export and report on the resulting changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from cartlake.functions.labels import fill_unknown
from cartlake.functions.money import cast_decimals_to_double
from cartlake.operators import changes
from cartlake.operators.joins import join_dimension, union_by_name, with_match_flag
from cartlake.operators.ranking import rank_by, share_of_total
from cartlake.plans.change_feeds import (
    ENVELOPE_FEED_SQL,
    ORDER_FIELDS,
    flatten_order_envelopes,
    read_envelopes,
)
from cartlake.plans.shop import (
    CANCELLED_OR_RETURNED_STATUSES,
    CLEAN_SHOP_SQL,
    Shop,
    as_clean_shop,
    aggregate_order_totals,
    read_clean_shop,
    sales_measures,
)


def read_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned orders, apply CDC upserts and deletes, and tag each row with its `origin`."""
    orders = read_clean_shop(spark, data_dir).orders.select(
        "order_id", "user_id", "order_ts", "status", "payment_method"
    )
    events = flatten_order_envelopes(read_envelopes(spark, data_dir))
    return changes.apply_changes(orders, events, "order_id", ORDER_FIELDS)


MERGED_ORDERS_SQL = f"""{CLEAN_SHOP_SQL}, {ENVELOPE_FEED_SQL},
current_orders AS (
    SELECT order_id, user_id, order_ts, status, payment_method, 'batch' AS origin
    FROM clean_orders WHERE order_id NOT IN (SELECT entity_id FROM last_envelopes)
    UNION ALL
    SELECT entity_id, after.user_id, order_ts, after.status, after.payment_method,
           if(clean_orders.order_id IS NULL, 'inserted', 'replaced')
    FROM last_envelopes LEFT JOIN clean_orders ON clean_orders.order_id = entity_id
    WHERE op != 'delete'
)"""


def build_current_shop(
    silver: Shop, current_orders: DataFrame, events: DataFrame
) -> Shop:
    """Replace the batch orders in a silver `Shop` with the current orders, for use in any report.

    The CDC feed is not validated, so an order may lack a user or a date, and missing labels default
    to `unknown`. `was_paid` flags orders marked as paid in the batch export or in any event.
    """
    status_history = union_by_name(
        df.select("order_id", "status") for df in (silver.orders, events)
    )
    flagged_orders = with_match_flag(
        current_orders, status_history.filter("status = 'paid'"), "order_id", "was_paid"
    )
    user_attributes = silver.users.select("user_id", "country", "marketing_channel")
    label_columns = ["status", "payment_method", "country", "marketing_channel"]
    orders = join_dimension(
        flagged_orders, user_attributes, "user_id", "left"
    ).withColumns(
        {name: fill_unknown(name) for name in label_columns}
        | {"order_date": col("order_ts").cast("date")}
    )
    return silver._replace(orders=orders)


def payment_method_outcomes(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return sales and post-payment cancellations (order count and revenue) per payment method.

    Detecting these cancellations requires the `was_paid` flag added by `build_current_shop`, so
    other sources report none.
    """
    shop = as_clean_shop(spark, source)
    orders = shop.orders.join(
        aggregate_order_totals(shop.order_items), "order_id", "left"
    )
    status = col("status")
    revenue = col("revenue")
    was_paid = col("was_paid") if "was_paid" in orders.columns else lit(False)
    is_paid_cancelled = was_paid & (status == "cancelled")
    lost_revenue = zeroifnull(F.sum(when(is_paid_cancelled, revenue)))
    return orders.groupBy("payment_method").agg(
        *sales_measures(
            revenue.isNotNull() & ~status.isin(*CANCELLED_OR_RETURNED_STATUSES)
        ),
        count_if(is_paid_cancelled).alias("paid_cancelled_cnt"),
        lost_revenue.cast("double").alias("paid_cancelled_revenue"),
    )


CURRENT_PAYMENT_OUTCOMES_SQL = f"""{MERGED_ORDERS_SQL},
judged AS (
    SELECT *, coalesce(status, 'unknown') NOT IN ('cancelled', 'returned') AND amount IS NOT NULL
               AS is_sale,
           status = 'cancelled' AND order_id IN (
               SELECT order_id FROM clean_orders WHERE status = 'paid'
               UNION SELECT entity_id FROM envelopes WHERE after.status = 'paid') AS is_lost
    FROM current_orders LEFT JOIN clean_lines USING (order_id)
)
SELECT coalesce(payment_method, 'unknown') AS payment_method,
       count(DISTINCT order_id) FILTER (is_sale) AS orders_cnt,
       count(DISTINCT user_id) FILTER (is_sale) AS buyers_cnt,
       coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS items_cnt,
       coalesce(sum(amount) FILTER (is_sale), 0)::DOUBLE AS revenue,
       count(DISTINCT order_id) FILTER (is_lost) AS paid_cancelled_cnt,
       coalesce(sum(amount) FILTER (is_lost), 0)::DOUBLE AS paid_cancelled_revenue
FROM judged GROUP BY 1
"""


def delivery_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of current orders per status, to track delivery progress."""
    return (
        read_current_orders(spark, data_dir)
        .groupBy(fill_unknown("status"))
        .agg(count("*").alias("orders_cnt"))
        .withColumn("share", share_of_total("orders_cnt"))
    )


DELIVERY_STATUS_SHARES_SQL = f"""{MERGED_ORDERS_SQL}
SELECT coalesce(status, 'unknown') AS status, count(*) AS orders_cnt,
       count(*) / (SELECT count(*) FROM current_orders) AS share
FROM current_orders GROUP BY 1
"""


def cancellations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order count, cancelled count and cancellation rate per order date.

    Orders that appear only in the CDC feed have no order date and are excluded.
    """
    return (
        read_current_orders(spark, data_dir)
        .filter("order_ts IS NOT NULL")
        .groupBy(col("order_ts").cast("date").alias("order_date"))
        .agg(
            expr("count(*) AS orders_cnt"),
            expr("count_if(status = 'cancelled') AS cancelled_cnt"),
        )
        .withColumn("cancelled_share", expr("cancelled_cnt / orders_cnt"))
    )


CANCELLATIONS_BY_DAY_SQL = f"""{MERGED_ORDERS_SQL}
SELECT order_ts::DATE AS order_date, count(*) AS orders_cnt,
       count(*) FILTER (status = 'cancelled') AS cancelled_cnt,
       cancelled_cnt / orders_cnt AS cancelled_share
FROM current_orders WHERE origin != 'inserted' GROUP BY 1
"""


def aggregate_by_status_and_payment(
    orders: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Aggregate order count, units and revenue by status and payment method.

    Orders without line items are included in the count.
    """
    return (
        orders.join(order_totals, "order_id", "left")
        .groupBy(fill_unknown("status"), fill_unknown("payment_method"))
        .agg(
            count("*").alias("orders_cnt"),
            F.sum("items_cnt").alias("items_cnt"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .fillna(0)
    )


STATUS_PAYMENT_TOTALS_SQL = f"""{MERGED_ORDERS_SQL}
SELECT coalesce(status, 'unknown') AS status, coalesce(payment_method, 'unknown') AS payment_method,
       count(DISTINCT order_id) AS orders_cnt, coalesce(sum(quantity), 0)::BIGINT AS items_cnt,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM current_orders LEFT JOIN clean_lines USING (order_id) GROUP BY 1, 2
"""


def compare_order_statuses(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return each order's status `before` and `after` CDC, or null where the order does not exist.

    Keeping both statuses on one row lets comparisons read and join the order lines only once.
    """
    base = orders.select("order_id", "status", fill_unknown("status").alias("before"))
    status_after = when(col("origin") != "deleted", fill_unknown("status"))
    merged = changes.merge_latest_events(base, events, "order_id", ["status"])
    return merged.select("order_id", "before", status_after.alias("after"))


def cdc_impact_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per status before and after CDC, with the differences."""
    shop = read_clean_shop(spark, data_dir)
    events = flatten_order_envelopes(read_envelopes(spark, data_dir))
    transitions = (
        compare_order_statuses(shop.orders, events)
        .join(aggregate_order_totals(shop.order_items), "order_id", "left")
        .groupBy("before", "after")
        .agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    unpivoted = transitions.unpivot(
        ["orders", "revenue"], ["before", "after"], "side", "status"
    )
    by_status = unpivoted.dropna(subset="status").groupBy("status")
    return cast_decimals_to_double(
        by_status.agg(
            *_before_after_columns("orders"), *_before_after_columns("revenue")
        )
    )


def _before_after_columns(measure: str) -> list[Column]:
    before, after = (
        expr(f"zeroifnull(sum({measure}) FILTER (WHERE side = '{side}'))")
        for side in ("before", "after")
    )
    return [
        before.alias(f"{measure}_before"),
        after.alias(f"{measure}_after"),
        (after - before).alias(f"{measure}_diff"),
    ]


_BEFORE_AFTER_SQL = f"""{MERGED_ORDERS_SQL},
sides AS (
    SELECT 'before' AS side, order_id, status FROM clean_orders
    UNION ALL SELECT 'after', order_id, coalesce(status, 'unknown') FROM current_orders
)"""

IMPACT_BY_STATUS_SQL = f"""{_BEFORE_AFTER_SQL}
SELECT status,
       count(DISTINCT order_id) FILTER (side = 'before') AS orders_before,
       count(DISTINCT order_id) FILTER (side = 'after') AS orders_after,
       orders_after - orders_before AS orders_diff,
       coalesce(sum(amount) FILTER (side = 'before'), 0)::DOUBLE AS revenue_before,
       coalesce(sum(amount) FILTER (side = 'after'), 0)::DOUBLE AS revenue_after,
       coalesce(sum(if(side = 'after', amount, -amount)), 0)::DOUBLE AS revenue_diff
FROM sides LEFT JOIN clean_lines USING (order_id) GROUP BY status
"""


def top_categories_after_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue before and after CDC, excluding cancelled and returned orders."""
    shop = read_clean_shop(spark, data_dir)
    events = flatten_order_envelopes(read_envelopes(spark, data_dir))

    def sum_revenue(side: str) -> Column:
        is_sale = ~col(side).isin(*CANCELLED_OR_RETURNED_STATUSES)
        return (
            F.sum(when(is_sale, col("revenue"))).cast("double").alias(f"revenue_{side}")
        )

    return (
        compare_order_statuses(shop.orders, events)
        .join(aggregate_order_totals(shop.order_items, ["category"]), "order_id")
        .groupBy("category")
        .agg(sum_revenue("before"), sum_revenue("after"))
        .dropna(how="all", subset=["revenue_before", "revenue_after"])
        .fillna(0)
        .withColumn("rank_before", rank_by("revenue_before"))
        .withColumn("rank_after", rank_by("revenue_after"))
    )


CATEGORY_RANKS_AFTER_CHANGES_SQL = f"""{_BEFORE_AFTER_SQL}
SELECT category,
       coalesce(sum(amount) FILTER (side = 'before'), 0)::DOUBLE AS revenue_before,
       coalesce(sum(amount) FILTER (side = 'after'), 0)::DOUBLE AS revenue_after,
       dense_rank() OVER (ORDER BY revenue_before DESC)::INT AS rank_before,
       dense_rank() OVER (ORDER BY revenue_after DESC)::INT AS rank_after
FROM sides JOIN clean_lines USING (order_id)
WHERE status NOT IN ('cancelled', 'returned') GROUP BY category
"""
