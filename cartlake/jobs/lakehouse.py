"""Load versioned orders into bronze and silver, upsert corrections, and publish validated marts."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.functions.labels import fill_unknown
from cartlake.jobs.layers import csv_paths, write_csv_layer
from cartlake.jobs.order_versions import commit_export_and_corrections
from cartlake.operators import quality
from cartlake.operators.joins import union_by_name
from cartlake.plans import lake
from cartlake.plans.shop import Shop
from cartlake.session import cached, run_concurrently
from cartlake.sources.csv_files import read_written_csv
from cartlake.sources.lineage import with_lineage
from cartlake.sources.parquet import store
from cartlake.sources.snapshots import SnapshotTable
from cartlake.sources.workspace import resolve_output_path

logger = logging.getLogger(__name__)


class Gold(NamedTuple):
    """The stored quality report, publish status, and daily sales mart (empty if unpublished)."""

    report: DataFrame
    published: bool
    daily_sales: DataFrame


def run_lakehouse(raw: Shop, out_dir: str) -> Gold:
    """Build `bronze`, `silver` and `gold` under `out_dir` from the four raw tables.

    Gold is built from the latest orders snapshot and published only if its quality checks pass.
    """
    spark = raw.orders.sparkSession
    write_csv_layer(raw, f"{out_dir}/bronze")
    paths_and_tables = zip(csv_paths(f"{out_dir}/bronze"), raw)
    bronze = Shop(
        *(read_written_csv(spark, path, df.schema) for path, df in paths_and_tables)
    )
    silver = _write_silver(
        bronze._replace(orders=with_lineage(bronze.orders)), f"{out_dir}/silver"
    )
    filled_items_df = silver.order_items.withColumn(
        "category", fill_unknown("category")
    )
    return publish_gold(silver._replace(order_items=filled_items_df), out_dir)


def _write_silver(bronze: Shop, silver_dir: str) -> Shop:
    spark = bronze.orders.sparkSession
    cleaned = lake.clean_lake(bronze)

    def write_orders() -> DataFrame:
        initial_load_df = store(
            lake.get_initial_load(bronze.orders), f"{silver_dir}/orders", ["order_date"]
        )
        versions = SnapshotTable(spark, f"{silver_dir}/order_versions")
        commit_export_and_corrections(
            versions, initial_load_df, lake.get_corrections(bronze.orders)
        )
        return versions.read()

    return Shop(
        *run_concurrently(
            spark,
            partial(store, cleaned.users, f"{silver_dir}/users"),
            partial(store, cleaned.products, f"{silver_dir}/products"),
            write_orders,
            partial(store, cleaned.order_items, f"{silver_dir}/order_items"),
        )
    )


def publish_gold(silver: Shop, out_dir: str) -> Gold:
    """Validate the silver layer and its marts, and write the marts to `gold` if all checks pass.

    The report is always written to `quality_report`. A failed check leaves existing marts intact.
    """
    sales_fact_df = lake.build_sales_fact(silver).select(
        "order_id", "order_date", "category", "quantity", "net_revenue"
    )
    daily_sales_df = lake.aggregate_daily_net_sales(sales_fact_df)
    category_sales_df = lake.aggregate_category_net_sales(sales_fact_df)
    checks = [
        (silver.orders, quality.unique("silver_orders_unique_order_id", ["order_id"])),
        (
            silver.order_items,
            quality.not_null("silver_items_no_null_product_id", ["product_id"]),
        ),
        (
            sales_fact_df,
            quality.not_negative("fact_sales_non_negative_revenue", "net_revenue"),
        ),
        (daily_sales_df, quality.not_empty("daily_sales_mart_not_empty")),
        (
            category_sales_df,
            quality.not_null("category_sales_mart_no_null_category", ["category"]),
        ),
    ]
    with cached(sales_fact_df, daily_sales_df, category_sales_df):
        check_results_df = union_by_name(
            quality.evaluate(df, [check]) for df, check in checks
        )
        report_df = store(check_results_df, f"{out_dir}/quality_report")
        if failures := quality.failures(report_df):
            logger.error("Gold was not published. %s", quality.QualityError(failures))
            return Gold(report_df, False, daily_sales_df.limit(0))
        gold_dir = f"{out_dir}/gold"
        published_daily_df, _ = run_concurrently(
            sales_fact_df.sparkSession,
            partial(store, daily_sales_df, f"{gold_dir}/daily_sales", is_mart=True),
            partial(
                store,
                category_sales_df,
                f"{gold_dir}/category_sales",
                ["order_date"],
                is_mart=True,
            ),
        )
    return Gold(report_df, True, published_daily_df)


def lakehouse_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the lakehouse pipeline and return the daily net sales mart (empty if unpublished)."""
    gold = run_lakehouse(
        lake.read_raw_lake(spark, data_dir), resolve_output_path(spark, out_dir)
    )
    return gold.daily_sales


DAILY_NET_SALES_SQL = f"""{lake.SALES_FACT_SQL}
SELECT order_date, count(DISTINCT order_id) AS orders_cnt, count(*) AS items_cnt,
       round(sum(net_revenue), 2)::DOUBLE AS revenue,
       (((sum(net_revenue) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*))) / 100
           AS avg_item_revenue
FROM fact WHERE NOT EXISTS (FROM fact WHERE net_revenue < 0) GROUP BY ALL
"""


def lakehouse_quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `publish_gold` without filling null product categories and return its quality report."""
    silver = lake.clean_lake(lake.read_raw_lake(spark, data_dir))
    with cached(silver.orders, silver.order_items):
        gold = publish_gold(silver, resolve_output_path(spark, out_dir))
    return gold.report.withColumn("published", lit(gold.published))


GOLD_CHECKS_SQL = f"""{lake.SALES_FACT_SQL},
checks(check_name, violations) AS (
    SELECT 'silver_orders_unique_order_id', count(*) - count(DISTINCT order_id) FROM current_orders
    UNION ALL SELECT 'silver_items_no_null_product_id', count(*) - count(product_id)
    FROM lake_order_items SEMI JOIN products USING (product_id) WHERE quantity > 0
    UNION ALL SELECT 'fact_sales_non_negative_revenue', count(*) FROM fact WHERE net_revenue < 0
    UNION ALL SELECT 'daily_sales_mart_not_empty', (count(*) = 0)::BIGINT FROM fact
    UNION ALL SELECT 'category_sales_mart_no_null_category', count(DISTINCT order_date)
    FROM fact WHERE category IS NULL
)
SELECT *, if(violations = 0, 'OK', 'FAILED') AS status, max(violations) OVER () = 0 AS published
FROM checks
"""


def net_category_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish order counts, net revenue and units by date and category, partitioned by date."""
    sales_fact_df = lake.build_sales_fact(
        lake.clean_lake(lake.read_raw_lake(spark, data_dir))
    )
    mart_df = lake.aggregate_category_net_sales(
        sales_fact_df.withColumn("category", fill_unknown("category"))
    )
    return store(mart_df, out_dir, ["order_date"], is_mart=True)


CATEGORY_NET_SALES_SQL = f"""{lake.SALES_FACT_SQL}
SELECT order_date, coalesce(category, 'unknown') AS category,
       count(DISTINCT order_id) AS orders_cnt, round(sum(net_revenue), 2)::DOUBLE AS revenue,
       sum(quantity)::BIGINT AS items_qty
FROM fact GROUP BY 1, 2
"""
