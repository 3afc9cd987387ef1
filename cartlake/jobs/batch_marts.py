"""Build the silver layer and three validated sales marts from the shop's four raw CSV exports."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.jobs.layers import csv_paths, write_silver, write_csv_layer
from cartlake.operators import quality
from cartlake.operators.joins import find_orphan_keys, union_by_name
from cartlake.plans import sales_marts
from cartlake.plans.shop import SHOP_TABLES, Shop, read_raw_shop
from cartlake.session import cached, run_concurrently
from cartlake.sources.csv_files import read_csv_export
from cartlake.sources.parquet import store
from cartlake.sources.tables import SCHEMAS, literal_table
from cartlake.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Descriptive columns that an export may omit, since no cleaning rule or core mart needs them.
OPTIONAL_COLUMNS = frozenset(
    {"name", "city", "segment", "marketing_channel", "signup_date"}
    | {"product_name", "brand", "is_active", "payment_method"}
)

_STACKED_MARTS_SCHEMA = (
    "mart STRING, date DATE, country STRING, category STRING, user_id BIGINT, orders_cnt BIGINT, "
    "buyers_cnt BIGINT, items_cnt BIGINT, revenue DOUBLE, first_order_ts TIMESTAMP_NTZ, "
    "last_order_ts TIMESTAMP_NTZ"
)


class Mart(NamedTuple):
    """A gold revenue table with its primary key and partition columns."""

    name: str
    rows: DataFrame
    keys: Sequence[str]
    partition_by: Sequence[str] = ()

    def check(self) -> DataFrame:
        """Report whether the mart is non-empty, with unique non-null keys and no negative revenue."""
        checks = [
            quality.not_empty(f"{self.name}_mart_not_empty"),
            quality.not_null(f"{self.name}_mart_keys_filled", self.keys),
            quality.unique(f"{self.name}_mart_keys_unique", self.keys),
            quality.not_negative(f"{self.name}_mart_revenue_not_negative", "revenue"),
        ]
        return quality.evaluate(self.rows, checks)


def read_exports(spark: SparkSession, raw_dir: str, multi_line: bool = False) -> Shop:
    """Read the four CSV exports in `raw_dir` and conform them to their declared schemas."""
    read_tasks = (
        partial(
            read_csv_export, spark, path, SCHEMAS[table], OPTIONAL_COLUMNS, multi_line
        )
        for path, table in zip(csv_paths(raw_dir), SHOP_TABLES)
    )
    return Shop(*run_concurrently(spark, *read_tasks))


def get_booked_orders(silver: Shop) -> DataFrame:
    """Return booked sales per order. Inside a `core_marts` context, they are read from cache."""
    return sales_marts.get_booked_sales(silver).select(
        "user_id",
        "country",
        "order_ts",
        "order_date",
        "lines_cnt",
        "items_cnt",
        "revenue",
    )


@contextmanager
def core_marts(silver: Shop) -> Iterator[list[Mart]]:
    """Yield the daily, category and user marts; daily and user share cached booked orders."""
    booked_orders = get_booked_orders(silver)
    category_sales = sales_marts.category_sales(
        sales_marts.get_booked_sales(silver, "category")
    )
    with cached(booked_orders):
        yield [
            Mart(
                "daily",
                sales_marts.daily_sales(booked_orders),
                ["date", "country"],
                ["date"],
            ),
            Mart("category", category_sales, ["date", "category"], ["date"]),
            Mart("user", sales_marts.aggregate_user_sales(booked_orders), ["user_id"]),
        ]


def check_silver(silver: Shop) -> DataFrame:
    """Report on null keys, duplicate orders, negative quantities and referential integrity."""
    order_checks = [
        quality.not_null("orders_keys_filled", ["order_id", "user_id"]),
        quality.unique("orders_keys_unique", ["order_id"]),
    ]
    line_checks = [
        quality.not_null("lines_keys_filled", ["order_id", "product_id"]),
        quality.not_negative("lines_quantity_not_negative", "quantity"),
    ]
    orphan_user_ids = find_orphan_keys(silver.orders, silver.users, "user_id")
    orphan_product_ids = find_orphan_keys(
        silver.order_items, silver.products, "product_id"
    )
    return union_by_name(
        [
            quality.evaluate(silver.orders, order_checks),
            quality.evaluate(silver.order_items, line_checks),
            quality.evaluate(
                orphan_user_ids, [quality.no_orphans("orders_have_users")]
            ),
            quality.evaluate(
                orphan_product_ids, [quality.no_orphans("lines_have_products")]
            ),
        ]
    )


def publish_marts(
    spark: SparkSession, marts: Sequence[Mart], gold_dir: str
) -> dict[str, DataFrame]:
    """Write each mart to `<gold_dir>/<name>_sales` and return the stored DataFrames by name."""
    write_tasks = (
        partial(
            store,
            mart.rows,
            f"{gold_dir}/{mart.name}_sales",
            mart.partition_by,
            is_mart=True,
        )
        for mart in marts
    )
    return {
        mart.name: df for mart, df in zip(marts, run_concurrently(spark, *write_tasks))
    }


def run_batch_marts(
    spark: SparkSession, raw_dir: str, out_dir: str, multi_line: bool = False
) -> dict[str, DataFrame]:
    """Rebuild `silver` and `gold` under `out_dir`, and return the published marts by name.

    Raises `QualityError` if a check fails, leaving existing marts unchanged.
    """
    silver = write_silver(read_exports(spark, raw_dir, multi_line), f"{out_dir}/silver")
    with core_marts(silver) as marts, cached(*(mart.rows for mart in marts)):
        quality.enforce_checks(
            union_by_name([check_silver(silver), *(mart.check() for mart in marts)])
        )
        return publish_marts(spark, marts, f"{out_dir}/gold")


def batch_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_batch_marts` on the stored tables and return the union of the published marts.

    Returns an empty DataFrame if a failed check blocks publishing.
    """
    workspace = Workspace(spark)
    raw_dir = workspace.path("raw")
    write_csv_layer(read_raw_shop(spark, data_dir), raw_dir)
    empty_df = literal_table(spark, [], _STACKED_MARTS_SCHEMA)
    try:
        marts = run_batch_marts(
            spark, raw_dir, workspace.path("output"), multi_line=True
        )
    except quality.QualityError as error:
        logger.error("No marts were published. %s", error)
        return empty_df
    combined_df = union_by_name(
        df.withColumn("mart", lit(name)) for name, df in marts.items()
    )
    return combined_df.select(*empty_df.columns)


STACKED_MARTS_SQL = f"""
WITH marts AS (
    SELECT 'daily' AS mart, * FROM ({sales_marts.DAILY_SALES_SQL})
    UNION ALL BY NAME SELECT 'category' AS mart, * FROM ({sales_marts.CATEGORY_SALES_SQL})
    UNION ALL BY NAME SELECT 'user' AS mart, * FROM ({sales_marts.USER_SALES_SQL})
)
SELECT mart, date, country, category, user_id, orders_cnt, buyers_cnt, items_cnt, revenue,
       first_order_ts, last_order_ts
FROM marts WHERE NOT EXISTS (FROM marts WHERE revenue < 0)
"""
