"""Jobs that apply late corrections to the stored orders table and query its version history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartlake.operators import upsert
from cartlake.operators.joins import union_by_name
from cartlake.plans import lake
from cartlake.plans.lake import ORDER_VERSIONS_SQL
from cartlake.session import cached
from cartlake.sources.catalog import CatalogTable
from cartlake.sources.parquet import store
from cartlake.sources.snapshots import SnapshotTable
from cartlake.sources.tables import read_table
from cartlake.sources.workspace import resolve_output_path

logger = logging.getLogger(__name__)


def silver_latest_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest valid version of each order in the initial load and log the row counts."""
    initial_load = read_table(spark, data_dir, "lake_orders").filter("load_no = 0")
    orders = store(lake.get_latest_orders(initial_load).drop("load_no"), out_dir)
    logger.info(
        "Cleaning reduced %d order versions to %d orders",
        initial_load.count(),
        orders.count(),
    )
    return orders


SILVER_ORDERS_SQL = f"{ORDER_VERSIONS_SQL} SELECT * FROM silver_orders"


def commit_export_and_corrections(
    table: SnapshotTable, initial_load: DataFrame, corrections: DataFrame
) -> None:
    """Create the table from the cleaned initial load, then commit corrections as a new version.

    If the table already exists, upsert both inputs instead, skipping the commit when neither
    contains newer records.
    """
    key_cols = ["order_id"]
    ordering_cols = lake.VERSION_ORDER_COLUMNS
    if table.versions():
        base = table.read()
        corrections = store(
            upsert.filter_newer_updates(
                base, initial_load.unionByName(corrections), key_cols, ordering_cols
            )
        )
        if corrections.isEmpty():
            return
    else:
        base = table.commit(initial_load, "CREATE", "Cleaned first export of orders")
    corrected = upsert.upsert_latest(base, corrections, key_cols, ordering_cols)
    table.commit(corrected, "MERGE", "Late corrections, the newest version winning")


def _create_order_snapshots(spark: SparkSession, data_dir: str) -> SnapshotTable:
    """Create an orders snapshot table: version 0 is the initial load, version 1 is corrected."""
    orders = read_table(spark, data_dir, "lake_orders")
    table = SnapshotTable(spark, resolve_output_path(spark, None))
    commit_export_and_corrections(
        table, lake.get_initial_load(orders), lake.get_corrections(orders)
    )
    return table


def orders_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders after an upsert that ignores stale corrections and inserts new orders."""
    return _create_order_snapshots(spark, data_dir).read()


CORRECTED_ORDERS_SQL = f"{ORDER_VERSIONS_SQL} SELECT * FROM current_orders"


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation, row count, comment and timestamp of each orders table commit."""
    return _create_order_snapshots(spark, data_dir).history()


VERSION_SIZES_SQL = f"""{ORDER_VERSIONS_SQL}
SELECT 0 AS version, 'CREATE' AS operation, count(*) AS rows_cnt FROM silver_orders
UNION ALL SELECT 1, 'MERGE', count(*) FROM current_orders
"""


def snapshot_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status in the first and latest versions of the orders table."""
    table = _create_order_snapshots(spark, data_dir)
    snapshots = [
        table.read(0).withColumn("version", lit(0)),
        table.read().withColumn("version", lit(table.versions()[-1])),
    ]
    return (
        union_by_name(snapshots)
        .groupBy("version", "status")
        .agg(count("*").alias("orders_cnt"))
    )


STATUSES_BY_VERSION_SQL = f"""{ORDER_VERSIONS_SQL}
SELECT 0 AS version, status, count(*) AS orders_cnt FROM silver_orders GROUP BY status
UNION ALL SELECT 1, status, count(*) FROM current_orders GROUP BY status
"""


def snapshot_status_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the corrections inserted or whose status they changed."""
    table = _create_order_snapshots(spark, data_dir)
    return upsert.diff_tables(
        table.read(0), table.read(1), ["order_id"], ["status"]
    ).selectExpr(
        "order_id", "old.status AS status_v0", "new.status AS status_v1", "change"
    )


STATUS_CORRECTIONS_SQL = f"""{ORDER_VERSIONS_SQL}
SELECT order_id, v0.status AS status_v0, v1.status AS status_v1,
       if(v0.order_id IS NULL, 'inserted', 'changed') AS change
FROM current_orders AS v1 LEFT JOIN silver_orders AS v0 USING (order_id)
WHERE v0.status IS DISTINCT FROM v1.status
"""


def merge_into(table: SnapshotTable, source: DataFrame, comment: str) -> DataFrame:
    """Merge `source` into the latest snapshot, commit, and return the rows with `merge_action`.

    Only the order columns are committed, so repeating the merge writes the same rows. The action
    taken for each source row is stored separately in `merge_actions/version=<n>`.
    """
    merged = upsert.merge(table.read(), source, ["order_id"])
    affected_rows = merged.filter("merge_action != 'kept'").select(
        "order_id", "merge_action"
    )
    next_version = len(table.versions())
    with cached(merged):
        actions = store(
            affected_rows, f"{table.path}/merge_actions/version={next_version}"
        )
        committed = table.commit(merged.drop("merge_action"), "MERGE", comment)
    return committed.join(actions, "order_id", "left").fillna({"merge_action": "kept"})


def orders_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections, always overwriting matches, and return the orders with `merge_action`."""
    orders = read_table(spark, data_dir, "lake_orders")
    table = SnapshotTable(spark, resolve_output_path(spark, out_dir))
    if not table.versions():
        initial_load = lake.get_initial_load(orders).drop("load_no")
        table.commit(initial_load, "WRITE", "First export of orders")
    return merge_into(
        table, lake.get_corrections(orders).drop("load_no"), "Late corrections"
    )


MERGED_ORDERS_SQL = f"""{ORDER_VERSIONS_SQL}
SELECT *, 'kept' AS merge_action FROM silver_orders ANTI JOIN corrections USING (order_id)
UNION ALL SELECT *, 'updated' FROM corrections SEMI JOIN silver_orders USING (order_id)
UNION ALL SELECT *, 'inserted' FROM corrections ANTI JOIN silver_orders USING (order_id)
"""


def catalog_table_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = "cartlake",
    name: str = "orders",
) -> DataFrame:
    """Create a catalog table from the initial load and append new orders from the corrections."""
    orders = read_table(spark, data_dir, "lake_orders")
    table = CatalogTable(spark, namespace, name, resolve_output_path(spark, out_dir))
    table.create(lake.get_initial_load(orders).drop("load_no"))
    corrections = lake.get_corrections(orders).drop("load_no")
    table.append(corrections.join(table.read(), "order_id", "left_anti"))
    return table.read()


APPENDED_ORDERS_SQL = f"""{ORDER_VERSIONS_SQL}
SELECT *, 0 AS snapshot_no FROM silver_orders
UNION ALL SELECT *, 1 FROM corrections ANTI JOIN silver_orders USING (order_id)
"""
