"""Data for full-scale job tests: deterministic synthetic orders and rows with injected defects."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
)

from cartlake.functions.labels import cyclic_label
from cartlake.functions.times import epoch_seconds
from cartlake.operators.joins import filter_matched_rows
from cartlake.plans.lake import ORDER_VERSIONS_SQL, read_raw_lake, read_silver_orders
from cartlake.sources.tables import read_table

# Status and channel distributions, assigned to orders round-robin.
_STATUSES = ("paid", "paid", "paid", "shipped", "cancelled")
_CHANNELS = ("web", "mobile", "marketplace")


class Defect(NamedTuple):
    """A SQL predicate selecting rows to copy, and SQL expressions overriding their columns."""

    condition: str
    changes: Mapping[str, str]


ORDER_DEFECTS = {
    "late_version": Defect(
        "order_id % 41 = 0",
        {
            "status": "IF(order_id % 4 = 0, 'refunded', 'cancelled')",
            "updated_at": "order_ts + INTERVAL 3 DAYS",
        },
    ),
    "null_user": Defect(
        "order_id % 101 = 0",
        {"user_id": "NULL", "updated_at": "order_ts + INTERVAL 1 DAY"},
    ),
    "orphan_user": Defect("order_id % 103 = 0", {"user_id": "-1"}),
}
LINE_DEFECTS = {
    "null_product": Defect("item_id % 101 = 0", {"product_id": "NULL"}),
    "orphan_product": Defect("item_id % 103 = 0", {"product_id": "-1"}),
    "negative_quantity": Defect("item_id % 107 = 0", {"quantity": "-quantity"}),
}


def generate_synthetic_orders(spark: SparkSession, size: int) -> DataFrame:
    """Generate orders 1 to `size`, deriving every column deterministically from the order ID."""
    order_id = col("order_id")
    time_offset = make_dt_interval(
        (order_id % 60).cast("int"), (order_id % 24).cast("int")
    )
    orders = spark.range(1, size + 1).toDF("order_id")
    return orders.withColumn(
        "order_ts", expr("TIMESTAMP_NTZ '2026-01-01'") + time_offset
    ).select(
        "order_id",
        (order_id * 17 % 1000 + 1).alias("user_id"),
        epoch_seconds("order_ts").cast("bigint").alias("order_epoch"),
        "order_ts",
        col("order_ts").cast("date").alias("order_date"),
        cyclic_label(_STATUSES, order_id).alias("status"),
        cyclic_label(_CHANNELS, order_id).alias("channel"),
    )


def range_orders_table(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Generate load test orders. `size` defaults to the distinct order count of `lake_orders`."""
    if size is None:
        size = (
            read_table(spark, data_dir, "lake_orders")
            .select("order_id")
            .distinct()
            .count()
        )
    return generate_synthetic_orders(spark, size)


GENERATED_ORDERS_SQL = """
WITH numbers AS (SELECT row_number() OVER () AS i FROM (SELECT DISTINCT order_id FROM lake_orders)),
timed AS (
    SELECT i, TIMESTAMP '2026-01-01' + to_days((i % 60)::INT) + to_hours(i % 24) AS order_ts
    FROM numbers
)
SELECT i AS order_id, 17 * i % 1000 + 1 AS user_id, epoch(order_ts)::BIGINT AS order_epoch,
       order_ts, order_ts::DATE AS order_date,
       ['paid', 'paid', 'paid', 'shipped', 'cancelled'][i % 5 + 1] AS status,
       ['web', 'mobile', 'marketplace'][i % 3 + 1] AS channel
FROM timed
"""


def inject_defects(df: DataFrame, defects: Mapping[str, Defect]) -> DataFrame:
    """Return every row with `defect` set to `none`, plus a modified copy per matching defect.

    Copies are exploded from each row, so the input is scanned once for any number of defects.
    """

    def build_variant(name: str, defect: Defect) -> Column:
        values = [
            expr(defect.changes.get(column, column)).cast(dtype).alias(column)
            for column, dtype in df.dtypes
        ]
        return when(expr(defect.condition), struct(*values, lit(name).alias("defect")))

    variants = {"none": Defect("true", {}), **defects}
    copies = array(*(build_variant(name, defect) for name, defect in variants.items()))
    return df.select(inline(copies)).dropna(subset="defect")


def inject_order_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add labelled late versions, null users and orphans to clean orders to test quality checks."""
    return inject_defects(read_silver_orders(spark, data_dir), ORDER_DEFECTS)


ORDERS_WITH_DEFECTS_SQL = f"""{ORDER_VERSIONS_SQL}
SELECT *, 'none' AS defect FROM silver_orders
UNION ALL
SELECT * REPLACE (if(order_id % 4 = 0, 'refunded', 'cancelled') AS status,
                  order_ts + INTERVAL 3 DAY AS updated_at), 'late_version'
FROM silver_orders WHERE order_id % 41 = 0
UNION ALL
SELECT * REPLACE (NULL AS user_id, order_ts + INTERVAL 1 DAY AS updated_at), 'null_user'
FROM silver_orders WHERE order_id % 101 = 0
UNION ALL
SELECT * REPLACE (-1 AS user_id), 'orphan_user' FROM silver_orders WHERE order_id % 103 = 0
"""


def inject_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add labelled copies with null or unknown products or negative quantities to clean lines."""
    raw = read_raw_lake(spark, data_dir)
    lines = filter_matched_rows(
        raw.order_items.filter("quantity > 0"), raw.products, "product_id"
    )
    return inject_defects(lines, LINE_DEFECTS)


LINES_WITH_DEFECTS_SQL = """
WITH lines AS (FROM lake_order_items SEMI JOIN shop_products USING (product_id) WHERE quantity > 0)
SELECT *, 'none' AS defect FROM lines
UNION ALL SELECT * REPLACE (NULL AS product_id), 'null_product' FROM lines WHERE item_id % 101 = 0
UNION ALL SELECT * REPLACE (-1 AS product_id), 'orphan_product' FROM lines WHERE item_id % 103 = 0
UNION ALL SELECT * REPLACE (-quantity AS quantity), 'negative_quantity'
FROM lines WHERE item_id % 107 = 0
"""
