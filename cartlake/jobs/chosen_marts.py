"""Publish a sales, product or buyer report as a validated mart, using only stored silver tables."""

import logging
from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs.batch_marts import Mart
from cartlake.jobs.layers import (
    read_cdc_tables,
    read_layer,
    write_cdc_tables,
    write_silver,
)
from cartlake.operators import quality
from cartlake.plans import buyer_reports, product_reports, sales_reports
from cartlake.plans.change_feeds import flatten_order_envelopes, read_envelopes
from cartlake.plans.current_orders import build_current_shop, payment_method_outcomes
from cartlake.plans.shop import Shop, read_raw_shop
from cartlake.session import cached
from cartlake.sources.parquet import store
from cartlake.sources.workspace import resolve_output_path

logger = logging.getLogger(__name__)

OrdersSource = Literal["batch", "current"]


class ReportSpec(NamedTuple):
    """A report with a `revenue` column, its keys, and the order column that must be non-null."""

    run: Callable[[SparkSession, Shop], DataFrame]
    keys: Sequence[str]
    needs: str = "order_id"


REPORTS = {
    spec.run.__name__: spec
    for spec in [
        ReportSpec(payment_method_outcomes, ["payment_method"]),
        ReportSpec(sales_reports.payment_method_sales, ["payment_method"]),
        ReportSpec(sales_reports.sales_by_country, ["country"]),
        ReportSpec(sales_reports.sales_by_region, ["region"]),
        ReportSpec(sales_reports.weekly_revenue, ["week_start"], "order_ts"),
        ReportSpec(sales_reports.sales_by_weekday, ["weekday"], "order_ts"),
        ReportSpec(sales_reports.avg_check_by_day, ["order_date"], "order_ts"),
        ReportSpec(sales_reports.large_orders, ["order_id"]),
        ReportSpec(product_reports.sales_by_brand, ["brand"]),
        ReportSpec(product_reports.brand_category_sales, ["brand", "category"]),
        ReportSpec(
            product_reports.category_daily_rank, ["order_date", "category"], "order_ts"
        ),
        ReportSpec(product_reports.category_outcomes, ["category"]),
        ReportSpec(buyer_reports.acquisition_channel_revenue, ["marketing_channel"]),
        ReportSpec(buyer_reports.sales_by_user, ["user_id"], "user_id"),
        ReportSpec(buyer_reports.top_users, ["user_id"], "user_id"),
    ]
}


class Publication(NamedTuple):
    """Mart rows and violation counts per failed check. Any failure means it was not published."""

    rows: DataFrame
    failures: dict[str, int]


def publish_report(
    spark: SparkSession, lake_dir: str, name: str, orders: OrdersSource = "current"
) -> Publication:
    """Run one of `REPORTS` on `<lake_dir>/silver` and overwrite `<lake_dir>/gold/<name>`.

    `orders` selects the batch export or the current orders with CDC events applied. A failed check
    is logged and leaves the existing mart unchanged. Other marts are never modified.
    """
    if name not in REPORTS or orders not in ("batch", "current"):
        raise ValueError(
            f"Choose batch or current orders and one of {', '.join(REPORTS)}"
        )
    spec = REPORTS[name]
    shop = read_layer(spark, f"{lake_dir}/silver")
    if orders == "current":
        events, current_orders = read_cdc_tables(spark, f"{lake_dir}/silver")
        shop = build_current_shop(shop, current_orders, events)
    mart_df = spec.run(
        spark, shop._replace(orders=shop.orders.dropna(subset=spec.needs))
    )
    with cached(mart_df):
        if failures := quality.failures(Mart(name, mart_df, spec.keys).check()):
            logger.error(
                "%s was not published. %s", name, quality.QualityError(failures)
            )
            return Publication(mart_df, failures)
        return Publication(store(mart_df, f"{lake_dir}/gold/{name}", is_mart=True), {})


def current_sales_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "payment_method_outcomes",
    orders: OrdersSource = "current",
) -> DataFrame:
    """Load the raw tables and CDC feed into silver, and return the rows from `publish_report`."""
    out_dir = resolve_output_path(spark, out_dir)
    silver = write_silver(read_raw_shop(spark, data_dir), f"{out_dir}/silver")
    write_cdc_tables(
        silver,
        flatten_order_envelopes(read_envelopes(spark, data_dir)),
        f"{out_dir}/silver",
    )
    return publish_report(spark, out_dir, name, orders).rows
