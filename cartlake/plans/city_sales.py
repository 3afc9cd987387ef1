"""Sales reports by delivery city, built on flat orders with order-level amounts and discounts.

Null cities, channels and segments form their own groups. Sums and averages ignore null amounts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    floor,
    row_number,
    struct,
)

from cartlake.functions.money import (
    mean_rounded_to_cents,
    to_money,
    cast_decimals_to_double,
    divide_rounded_to_cents,
)
from cartlake.operators.joins import join_dimension
from cartlake.operators.ranking import top_k_per_group
from cartlake.operators.sampling import seeded_sample
from cartlake.plans.shop import read_users
from cartlake.sources.tables import read_table

_RANKED_COLUMNS = ("order_id", "city", "order_date", "net_amount")
_RANK_BUCKET_WIDTH = 1_000


def filter_non_cancelled_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a status other than cancelled and add an exact decimal `net_amount`."""
    net_amount = to_money("amount") - to_money("discount")
    return orders.filter("status != 'cancelled'").withColumn("net_amount", net_amount)


def with_user_attributes(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's segment, country and signup date; they are null if no user matches."""
    attributes = users.select("user_id", "segment", "country", "signup_date")
    return join_dimension(orders, attributes, "user_id", "left")


def read_non_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-cancelled orders from `flat_orders` and add `net_amount`."""
    return filter_non_cancelled_orders(read_table(spark, data_dir, "flat_orders"))


def read_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-cancelled orders and enrich them with user attributes."""
    return with_user_attributes(
        read_non_cancelled_orders(spark, data_dir), read_users(spark, data_dir)
    )


NON_CANCELLED_ORDERS_SQL = """
WITH kept AS (
    SELECT *, amount::DECIMAL(20, 2) - discount::DECIMAL(20, 2) AS net
    FROM flat_orders WHERE status != 'cancelled'
),
enriched AS (
    SELECT kept.*, segment, country, signup_date
    FROM kept LEFT JOIN (SELECT DISTINCT * FROM shop_users) USING (user_id)
)"""

_MEAN_NET_SQL = """
sign(sum(net)) * ((abs(sum(net) * 200)::HUGEINT + count(net)) // nullif(2 * count(net), 0)) / 100
"""


def city_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, net revenue (`gmv`) and average order value per city and channel."""
    return cast_decimals_to_double(
        read_non_cancelled_orders(spark, data_dir)
        .groupBy("city", "channel")
        .agg(
            count("*").alias("orders_cnt"),
            F.sum("net_amount").alias("gmv"),
            mean_rounded_to_cents("net_amount").alias("avg_check"),
        )
    )


CITY_CHANNEL_METRICS_SQL = f"""{NON_CANCELLED_ORDERS_SQL}
SELECT city, channel, count(*) AS orders_cnt, sum(net)::DOUBLE AS gmv, {_MEAN_NET_SQL} AS avg_check
FROM kept GROUP BY ALL
"""


def segment_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and net revenue per user segment and country.

    Unmatched users form a null group. Orders are pre-aggregated by user, so only those totals are
    shuffled and joined.
    """
    user_totals = (
        read_non_cancelled_orders(spark, data_dir)
        .groupBy("user_id")
        .agg(count("*").alias("orders_cnt"), F.sum("net_amount").alias("revenue"))
    )
    return cast_decimals_to_double(
        user_totals.join(read_users(spark, data_dir), "user_id", "left")
        .groupBy("segment", "country")
        .agg(F.sum("orders_cnt").alias("orders_cnt"), F.sum("revenue").alias("revenue"))
    )


SEGMENT_COUNTRY_REVENUE_SQL = f"""{NON_CANCELLED_ORDERS_SQL}
SELECT segment, country, count(*) AS orders_cnt, sum(net)::DOUBLE AS revenue
FROM enriched GROUP BY ALL
"""


def top_city_segments(
    spark: SparkSession, data_dir: str, k: int = 20, view_name: str = "enriched_orders"
) -> DataFrame:
    """Return the top `k` (city, user segment) pairs by net revenue.

    Orders are pre-aggregated by city and user before the join with users. Also registers the
    enriched orders as the temporary view `view_name` for follow-up SQL queries.
    """
    read_enriched_orders(spark, data_dir).createOrReplaceTempView(view_name)
    city_user_totals = spark.sql(
        """
        SELECT city, user_id, count(*) AS orders, count(net_amount) AS priced,
               sum(net_amount) AS net
        FROM {orders} GROUP BY city, user_id
        """,
        orders=read_non_cancelled_orders(spark, data_dir),
    )
    return cast_decimals_to_double(
        with_user_attributes(city_user_totals, read_users(spark, data_dir))
        .groupBy("city", "segment")
        .agg(
            F.sum("orders").alias("orders_cnt"),
            F.sum("net").alias("revenue"),
            divide_rounded_to_cents(F.sum("net"), F.sum("priced")).alias("avg_order"),
        )
        .orderBy(desc_nulls_last("revenue"), *map(asc_nulls_last, ("city", "segment")))
        .limit(k)
    )


TOP_CITY_SEGMENTS_SQL = f"""{NON_CANCELLED_ORDERS_SQL}
SELECT city, segment, count(*) AS orders_cnt, sum(net)::DOUBLE AS revenue,
       {_MEAN_NET_SQL} AS avg_order
FROM enriched GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, city NULLS LAST, segment NULLS LAST LIMIT 20
"""


def rank_amounts_by_city(orders: DataFrame) -> DataFrame:
    """Assign a `city_rank` to each distinct `net_amount` per `city`, descending with nulls last.

    Amounts are whole cents, so each fixed-width bucket has a bounded number of distinct values.
    Amounts are ranked within their bucket, so the per-city window only processes bucket counts.
    """
    bucket = floor(col("net_amount") / _RANK_BUCKET_WIDTH)
    amounts = orders.select("city", "net_amount").distinct()
    bucketed = amounts.withColumn("band", struct("city", bucket.alias("number")))
    city_window = Window.partitionBy("band.city").orderBy(
        desc_nulls_last("band.number")
    )
    rank_offset = F.sum("count").over(city_window) - col("count")
    bucket_offsets = (
        bucketed.groupBy("band").count().select("band", rank_offset.alias("higher"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("band").orderBy(desc_nulls_last("net_amount"))
    )
    ranked = bucketed.withColumn("place", rank_in_bucket).join(bucket_offsets, "band")
    return ranked.selectExpr(
        "city", "net_amount", "CAST(higher + place AS INT) AS city_rank"
    )


def order_city_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its net amount rank within its city and the city's daily revenue.

    Orders can be heavily skewed by city, so both values are computed from aggregates rather than
    windows over the orders.
    """
    orders = read_non_cancelled_orders(spark, data_dir).select(*_RANKED_COLUMNS)
    city_amount = struct("city", "net_amount").alias("city_amount")
    city_day = struct("city", "order_date").alias("city_day")
    ranks = rank_amounts_by_city(orders).select(city_amount, "city_rank")
    daily_revenue = orders.groupBy(city_day).agg(
        F.sum("net_amount").alias("daily_city_revenue")
    )
    ranked = join_dimension(orders.select("*", city_amount), ranks, "city_amount").drop(
        "city_amount"
    )
    return cast_decimals_to_double(
        join_dimension(ranked.select("*", city_day), daily_revenue, "city_day").drop(
            "city_day"
        )
    )


ORDER_CITY_RANKS_SQL = f"""{NON_CANCELLED_ORDERS_SQL}
SELECT order_id, city, order_date, net::DOUBLE AS net_amount,
       dense_rank() OVER (PARTITION BY city ORDER BY net DESC NULLS LAST)::INT AS city_rank,
       sum(net) OVER (PARTITION BY city, order_date)::DOUBLE AS daily_city_revenue
FROM kept
"""


def top_orders_per_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the orders with the `k` highest net amounts in each city, including ties."""
    orders = read_non_cancelled_orders(spark, data_dir).select(*_RANKED_COLUMNS)
    return cast_decimals_to_double(
        top_k_per_group(orders, ["city"], "net_amount", k, "city_rank")
    )


TOP_ORDERS_PER_CITY_SQL = f"""{NON_CANCELLED_ORDERS_SQL}
SELECT order_id, city, order_date, net::DOUBLE AS net_amount,
       dense_rank() OVER (PARTITION BY city ORDER BY net DESC NULLS LAST)::INT AS city_rank
FROM kept QUALIFY city_rank <= 3
"""


def city_channel_pivot(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] = ("web", "mobile", "partner"),
) -> DataFrame:
    """Pivot net revenue to one row per city and one column per given channel; fill nulls with 0."""
    by_city = read_non_cancelled_orders(spark, data_dir).groupBy("city")
    return cast_decimals_to_double(
        by_city.pivot("channel", list(channels)).sum("net_amount")
    ).fillna(0)


CITY_CHANNEL_PIVOT_SQL = f"""{NON_CANCELLED_ORDERS_SQL}
SELECT city,
       coalesce(sum(net) FILTER (channel = 'web'), 0)::DOUBLE AS web,
       coalesce(sum(net) FILTER (channel = 'mobile'), 0)::DOUBLE AS mobile,
       coalesce(sum(net) FILTER (channel = 'partner'), 0)::DOUBLE AS partner
FROM kept GROUP BY ALL
"""


def taxed_orders_by_city(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 500,
    tax_rate: Decimal = Decimal("0.2"),
) -> DataFrame:
    """Return the count and tax-inclusive total per city of orders with amounts above `threshold`.

    All statuses are included. Tax is rounded to the cent on each order, as on an invoice.
    """
    amount_with_tax = F.round(to_money("amount") * (1 + tax_rate), 2)
    return cast_decimals_to_double(
        read_table(spark, data_dir, "flat_orders")
        .filter(col("amount") > threshold)
        .groupBy("city")
        .agg(
            count("*").alias("orders_cnt"),
            F.sum(amount_with_tax).alias("amount_with_tax"),
        )
    )


TAXED_ORDERS_BY_CITY_SQL = """
SELECT city, count(*) AS orders_cnt,
       sum(round(amount::DECIMAL(20, 2) * 1.2, 2))::DOUBLE AS amount_with_tax
FROM flat_orders WHERE amount > 500 GROUP BY ALL
"""


def orders_seeded_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = 42
) -> DataFrame:
    """Return a random sample of all orders that is deterministic for a given seed."""
    orders = read_table(spark, data_dir, "flat_orders").select(
        "order_id", "user_id", "city", "status", "amount", "order_date"
    )
    return seeded_sample(orders, "order_id", fraction, seed)
