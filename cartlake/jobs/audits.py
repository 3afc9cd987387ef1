"""Data quality audits for the shop export cleaning jobs."""

import logging
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.jobs.shop_tables import silver_shop_items, silver_shop_orders
from cartlake.operators import quality
from cartlake.operators.joins import find_orphan_keys, union_by_name
from cartlake.plans.defects import read_rejected_rows
from cartlake.plans.shop import CLEAN_SHOP_SQL, read_raw_shop
from cartlake.session import run_concurrently
from cartlake.sources.parquet import store
from cartlake.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_SILVER_JOBS = {"orders": silver_shop_orders, "lines": silver_shop_items}


def problem_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected order and order line, with all validation rules it failed."""
    return store(read_rejected_rows(spark, data_dir), out_dir)


def orphan_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    severity: Literal["warn", "fail"] = "warn",
) -> DataFrame:
    """Write the user, product and order foreign keys that have no matching parent row.

    If any are found, logs a warning, or raises `QualityError` when `severity` is `fail`.
    """
    if severity not in ("warn", "fail"):
        raise ValueError(f"severity must be 'warn' or 'fail', not {severity!r}")
    raw = read_raw_shop(spark, data_dir)
    relations = {
        "order_user": (raw.orders, raw.users, "user_id"),
        "line_product": (raw.order_items, raw.products, "product_id"),
        "line_order": (raw.order_items, raw.orders, "order_id"),
    }
    orphans_df = union_by_name(
        find_orphan_keys(child, parent, key).selectExpr(
            f"'{name}' AS relation", f"CAST({key} AS STRING) AS missing_key", "rows_cnt"
        )
        for name, (child, parent, key) in relations.items()
    )
    stored_df = store(orphans_df, out_dir)
    orphan_counts = dict(stored_df.groupBy("relation").sum("rows_cnt").collect())
    if orphan_counts and severity == "fail":
        raise quality.QualityError(orphan_counts)
    for relation, row_count in sorted(orphan_counts.items()):
        logger.warning(
            "%s: %d rows point to a key that does not exist", relation, row_count
        )
    return stored_df


ORPHAN_KEYS_SQL = """
WITH missing AS (
    SELECT 'order_user' AS relation, user_id::VARCHAR AS missing_key
    FROM shop_orders ANTI JOIN shop_users USING (user_id)
    UNION ALL SELECT 'line_product', product_id::VARCHAR
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'line_order', order_id
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
)
SELECT *, count(*) AS rows_cnt FROM missing WHERE missing_key IS NOT NULL GROUP BY ALL
"""


def rerun_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by running each silver job twice to one path and comparing the outputs."""
    workspace = Workspace(spark)

    def check_idempotency(name: str) -> DataFrame:
        run_job = partial(_SILVER_JOBS[name], spark, data_dir, workspace.path(name))
        first_snapshot = store(run_job(), workspace.path(f"{name}_after_first_run"))
        comparison = quality.compare_rows(first_snapshot, run_job())
        return comparison.select(lit(name).alias("table_name"), "*")

    return union_by_name(
        run_concurrently(
            spark, *(partial(check_idempotency, name) for name in _SILVER_JOBS)
        )
    )


UNCHANGED_RERUN_SQL = f"""{CLEAN_SHOP_SQL}
SELECT 'orders' AS table_name, count(*) AS rows_first, count(*) AS rows_second,
       0::BIGINT AS only_first, 0::BIGINT AS only_second
FROM clean_orders
UNION ALL SELECT 'lines', count(*), count(*), 0, 0 FROM clean_lines
"""
