"""Enriched orders, partitioned by city to enable partition pruning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from cartlake.functions.labels import bucketize
from cartlake.functions.money import to_money, cast_decimals_to_double
from cartlake.plans.city_sales import NON_CANCELLED_ORDERS_SQL, read_enriched_orders
from cartlake.sources.parquet import store

# Exclusive upper bound for each order amount bucket.
AMOUNT_BUCKETS = {"small": 100, "medium": 500, "large": 1000}

_COLUMNS = (
    "order_id user_id city channel status order_date amount discount net_amount amount_bucket "
    "segment country signup_date"
).split()


def city_orders_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish non-cancelled orders with net amount, amount bucket and user attributes.

    The output is partitioned by city. Partition paths do not distinguish an empty string from
    null, so both are read back as null.
    """
    amount_bucket = bucketize("amount", AMOUNT_BUCKETS, rest="xlarge")
    orders = read_enriched_orders(spark, data_dir).withColumn(
        "amount_bucket", amount_bucket
    )
    return store(cast_decimals_to_double(orders.select(*_COLUMNS)), out_dir, ["city"])


ORDERS_BY_CITY_SQL = f"""{NON_CANCELLED_ORDERS_SQL}
SELECT order_id, user_id, nullif(city, '') AS city, channel, status, order_date, amount, discount,
       net::DOUBLE AS net_amount,
       CASE WHEN amount < 100 THEN 'small' WHEN amount < 500 THEN 'medium'
            WHEN amount < 1000 THEN 'large' ELSE 'xlarge' END AS amount_bucket,
       segment, country, signup_date
FROM enriched
"""


def summarize_city_segments(orders: DataFrame, city: str) -> DataFrame:
    """Count a city's orders per user segment and add the city-wide average amount to each row."""
    segment_totals = (
        orders.filter(col("city") == city)
        .groupBy("segment")
        .agg(
            count("*").alias("orders_cnt"),
            F.sum(to_money("amount")).alias("total"),
            count("amount").alias("priced"),
        )
    )
    window = Window.partitionBy()
    total_amount = F.sum("total").over(window)
    amount_count = F.sum("priced").over(window)
    avg_amount = try_divide(total_amount.cast("double"), amount_count)
    return segment_totals.select(
        "segment", "orders_cnt", avg_amount.alias("city_avg_amount")
    )


def city_partition_read(
    spark: SparkSession, data_dir: str, city: str = "Ost Merrowick"
) -> DataFrame:
    """Write orders by city and run `summarize_city_segments`, scanning only the `city` partition."""
    return summarize_city_segments(city_orders_job(spark, data_dir), city)


CITY_SEGMENTS_SQL = f"""{NON_CANCELLED_ORDERS_SQL},
one_city AS (SELECT * FROM enriched WHERE city = 'Ost Merrowick')
SELECT segment, count(*) AS orders_cnt, (SELECT avg(amount) FROM one_city) AS city_avg_amount
FROM one_city GROUP BY segment
"""
