"""Data quality checks that the shop and CDC tables must pass before gold is published."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct, zeroifnull

from cartlake.jobs.batch_marts import Mart, get_booked_orders
from cartlake.jobs.layers import CdcTables
from cartlake.operators import quality
from cartlake.operators.changes import reconcile_with_feed
from cartlake.operators.joins import find_orphan_keys, union_by_name
from cartlake.operators.quality import Check
from cartlake.plans.change_feeds import ORDER_FIELDS
from cartlake.plans.shop import Shop


def check_load(silver: Shop, cdc_tables: CdcTables, marts: Sequence[Mart]) -> DataFrame:
    """Return `check_name`, `rows_checked`, `violations` and `status` for eight quality checks.

    - `marts_not_empty` and `no_orphans`: every mart has rows, and no order or line item
      references a missing user or product. `rows_checked` counts sold line items.
    - `quantity_not_negative` and `revenue_not_negative`: evaluated on all cleaned line items.
    - `keys_filled` and `keys_unique`: order ids and mart keys are non-null and unique.
      `rows_checked` counts current orders.
    - `latest_event_won`: no non-deleted order in the CDC feed is stale or missing.
    - `deletes_applied`: no order deleted in the CDC feed remains.
    """
    reconciled_df = reconcile_with_feed(
        cdc_tables.current_orders, cdc_tables.order_events, "order_id", ORDER_FIELDS
    )
    cdc_checks = [
        quality.never("latest_event_won", expr("is_live AND NOT is_latest")),
        quality.never("deletes_applied", expr("is_stored AND NOT is_live")),
    ]
    line_item_checks = [
        quality.not_negative("quantity_not_negative", "quantity"),
        quality.not_negative("revenue_not_negative", "price"),
        quality.not_null("keys_filled", ["order_id", "product_id"]),
    ]
    orphan_key_dfs = [
        find_orphan_keys(silver.orders, silver.users, "user_id"),
        find_orphan_keys(silver.order_items, silver.products, "product_id"),
    ]
    sales_checks = [quality.not_empty("marts_not_empty"), Check("no_orphans", lit(0))]
    metric_dfs = [
        _compute_check_metrics(
            get_booked_orders(silver), sales_checks, ["sum(lines_cnt)"] * 2
        ),
        _compute_check_metrics(
            union_by_name(orphan_key_dfs), [quality.no_orphans("no_orphans")]
        ),
        _compute_check_metrics(silver.order_items, line_item_checks, ["count(*)"] * 2),
        _compute_check_metrics(silver.orders, _build_key_checks(["order_id"])),
        _compute_check_metrics(
            cdc_tables.current_orders, _build_key_checks(["order_id"]), ["count(*)"] * 2
        ),
        _compute_check_metrics(
            reconciled_df, cdc_checks, ["count_if(is_live)", "count_if(NOT is_live)"]
        ),
    ]
    for mart in marts:
        metric_dfs.append(
            _compute_check_metrics(
                mart.rows, [*_build_key_checks(mart.keys), sales_checks[0]]
            )
        )
    violations_sql = (
        "IF(check_name = 'marts_not_empty', max(violations), sum(violations))"
    )
    totals_df = (
        union_by_name(metric_dfs)
        .groupBy("check_name")
        .agg(
            F.sum("rows_checked").alias("rows_checked"),
            expr(violations_sql).alias("violations"),
        )
    )
    return quality.with_status(totals_df)


def _build_key_checks(keys: Sequence[str]) -> list[Check]:
    return [quality.not_null("keys_filled", keys), quality.unique("keys_unique", keys)]


def _compute_check_metrics(
    df: DataFrame, checks: Sequence[Check], row_count_exprs: Sequence[str] = ()
) -> DataFrame:
    """Compute `rows_checked` and `violations` for each check on one table.

    `row_count_exprs` are SQL aggregates matched to `checks` by position. Any remaining checks
    report zero rows checked.
    """
    metric_structs = (
        struct(
            lit(check.name).alias("check_name"),
            zeroifnull(expr(row_count_expr)).alias("rows_checked"),
            check.violations.alias("violations"),
        )
        for check, row_count_expr in zip_longest(checks, row_count_exprs, fillvalue="0")
    )
    return df.agg(array(*metric_structs).alias("outcomes")).select(inline("outcomes"))
