"""Check that every query with a SQL equivalent exactly matches DuckDB on all test datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cartlake.jobs import (
    acceptance,
    audits,
    batch_and_cdc,
    batch_marts,
    chosen_marts,
    city_orders,
    daily_transactions,
    deliveries,
    enrich_orders,
    lakehouse,
    order_files,
    order_intake,
    order_versions,
    shop_tables,
    storage,
)
from cartlake.ml import samples, statistics
from cartlake.plans import (
    buyer_reports,
    change_feeds,
    city_sales,
    current_orders,
    defects,
    lake,
    payments,
    product_reports,
    rehearsal,
    sales_marts,
    sales_reports,
)
from cartlake.streaming import dedup, orders, windows
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    acceptance.shop_acceptance_job: acceptance.ACCEPTANCE_REPORT_SQL,
    audits.orphan_keys: audits.ORPHAN_KEYS_SQL,
    audits.problem_rows: defects.REJECTED_ROWS_SQL,
    audits.rerun_check: audits.UNCHANGED_RERUN_SQL,
    batch_and_cdc.batch_and_cdc_job: current_orders.STATUS_PAYMENT_TOTALS_SQL,
    batch_marts.batch_marts_job: batch_marts.STACKED_MARTS_SQL,
    buyer_reports.acquisition_channel_revenue: buyer_reports.ACQUISITION_CHANNEL_REVENUE_SQL,
    buyer_reports.first_purchases: buyer_reports.FIRST_PURCHASES_SQL,
    buyer_reports.repeat_purchase_rate: buyer_reports.REPEAT_PURCHASE_RATE_SQL,
    buyer_reports.sales_by_user: buyer_reports.SALES_BY_USER_SQL,
    buyer_reports.top_users: buyer_reports.TOP_USERS_SQL,
    change_feeds.cdc_current_orders: change_feeds.LIVE_ORDERS_SQL,
    change_feeds.cdc_flatten_envelopes: change_feeds.FLAT_ENVELOPES_SQL,
    change_feeds.cdc_late_events: change_feeds.LATE_EVENTS_SQL,
    change_feeds.current_orders_by_city: change_feeds.CITY_STATUS_TOTALS_SQL,
    change_feeds.event_window_metrics: change_feeds.EVENT_WINDOW_METRICS_SQL,
    change_feeds.large_orders_after_changes: change_feeds.LARGE_ORDERS_AFTER_CHANGES_SQL,
    change_feeds.status_funnel: change_feeds.STATUS_FUNNEL_SQL,
    change_feeds.status_transitions: change_feeds.STATUS_TRANSITIONS_SQL,
    chosen_marts.current_sales_job: current_orders.CURRENT_PAYMENT_OUTCOMES_SQL,
    city_orders.city_orders_job: city_orders.ORDERS_BY_CITY_SQL,
    city_orders.city_partition_read: city_orders.CITY_SEGMENTS_SQL,
    city_sales.city_channel_metrics: city_sales.CITY_CHANNEL_METRICS_SQL,
    city_sales.city_channel_pivot: city_sales.CITY_CHANNEL_PIVOT_SQL,
    city_sales.order_city_ranks: city_sales.ORDER_CITY_RANKS_SQL,
    city_sales.segment_country_revenue: city_sales.SEGMENT_COUNTRY_REVENUE_SQL,
    city_sales.taxed_orders_by_city: city_sales.TAXED_ORDERS_BY_CITY_SQL,
    city_sales.top_city_segments: city_sales.TOP_CITY_SEGMENTS_SQL,
    city_sales.top_orders_per_city: city_sales.TOP_ORDERS_PER_CITY_SQL,
    current_orders.cancellations_by_day: current_orders.CANCELLATIONS_BY_DAY_SQL,
    current_orders.cdc_impact_by_status: current_orders.IMPACT_BY_STATUS_SQL,
    current_orders.delivery_status_shares: current_orders.DELIVERY_STATUS_SHARES_SQL,
    current_orders.top_categories_after_cdc: current_orders.CATEGORY_RANKS_AFTER_CHANGES_SQL,
    daily_transactions.daily_transactions_job: daily_transactions.PROCESSED_TRANSACTIONS_SQL,
    daily_transactions.raw_retention: daily_transactions.RAW_RETENTION_SQL,
    daily_transactions.transaction_file_checks: daily_transactions.TRANSACTION_FILE_CHECKS_SQL,
    dedup.stream_dedup_events: dedup.DISTINCT_STATUS_CHANGES_SQL,
    defects.orders_lost_in_cleaning: defects.ORDERS_LOST_IN_CLEANING_SQL,
    defects.quality_error_ranking: defects.QUALITY_ERROR_RANKING_SQL,
    defects.raw_defect_profile: defects.RAW_DEFECT_PROFILE_SQL,
    defects.stage_row_counts: defects.STAGE_ROW_COUNTS_SQL,
    deliveries.correction_deliveries_job: deliveries.DAYS_BY_DELIVERY_SQL,
    enrich_orders.enrich_orders_job: enrich_orders.ENRICHED_ORDERS_SQL,
    lake.fact_sales: lake.FACT_SALES_SQL,
    lake.silver_status_counts: lake.SILVER_STATUS_COUNTS_SQL,
    lakehouse.lakehouse_job: lakehouse.DAILY_NET_SALES_SQL,
    lakehouse.lakehouse_quality_gate: lakehouse.GOLD_CHECKS_SQL,
    lakehouse.net_category_mart: lakehouse.CATEGORY_NET_SALES_SQL,
    order_files.conform_order_csv: order_files.PARSED_ORDER_LINES_SQL,
    order_intake.order_files_to_silver_job: order_intake.LINE_OUTCOMES_SQL,
    order_versions.catalog_table_append: order_versions.APPENDED_ORDERS_SQL,
    order_versions.orders_merge: order_versions.MERGED_ORDERS_SQL,
    order_versions.orders_upsert_latest: order_versions.CORRECTED_ORDERS_SQL,
    order_versions.silver_latest_orders: order_versions.SILVER_ORDERS_SQL,
    order_versions.snapshot_status_diff: order_versions.STATUS_CORRECTIONS_SQL,
    order_versions.snapshot_time_travel: order_versions.STATUSES_BY_VERSION_SQL,
    orders.order_stream_job: change_feeds.CITY_STATUS_TOTALS_SQL,
    orders.stream_order_state: orders.TRACKED_ORDERS_SQL,
    payments.big_spenders: payments.BIG_SPENDERS_SQL,
    payments.country_positive_totals: payments.COUNTRY_POSITIVE_TOTALS_SQL,
    payments.distinct_transaction_amounts: payments.DISTINCT_TRANSACTION_AMOUNTS_SQL,
    payments.latest_transactions: payments.LATEST_TRANSACTIONS_SQL,
    payments.transaction_amount_change: payments.TRANSACTION_AMOUNT_CHANGE_SQL,
    payments.transactions_compound_filter: payments.TRANSACTIONS_COMPOUND_FILTER_SQL,
    payments.transactions_sorted: payments.TRANSACTIONS_SORTED_SQL,
    payments.transactions_with_users: payments.TRANSACTIONS_WITH_USERS_SQL,
    payments.user_positive_totals: payments.USER_POSITIVE_TOTALS_SQL,
    payments.users_without_transactions: payments.USERS_WITHOUT_TRANSACTIONS_SQL,
    product_reports.brand_category_sales: product_reports.BRAND_CATEGORY_SALES_SQL,
    product_reports.category_daily_rank: product_reports.CATEGORY_DAILY_RANK_SQL,
    product_reports.category_outcomes: product_reports.CATEGORY_OUTCOMES_SQL,
    product_reports.sales_by_brand: product_reports.SALES_BY_BRAND_SQL,
    product_reports.unsold_products: product_reports.UNSOLD_PRODUCTS_SQL,
    rehearsal.inject_line_defects: rehearsal.LINES_WITH_DEFECTS_SQL,
    rehearsal.inject_order_defects: rehearsal.ORDERS_WITH_DEFECTS_SQL,
    rehearsal.range_orders_table: rehearsal.GENERATED_ORDERS_SQL,
    sales_reports.avg_check_by_day: sales_reports.AVG_CHECK_BY_DAY_SQL,
    sales_reports.large_orders: sales_reports.LARGE_ORDERS_SQL,
    sales_reports.payment_method_sales: sales_reports.PAYMENT_METHOD_SALES_SQL,
    sales_reports.sales_by_country: sales_reports.SALES_BY_COUNTRY_SQL,
    sales_reports.sales_by_region: sales_reports.SALES_BY_REGION_SQL,
    sales_reports.sales_by_weekday: sales_reports.SALES_BY_WEEKDAY_SQL,
    sales_reports.weekly_revenue: sales_reports.WEEKLY_REVENUE_SQL,
    samples.sparse_features_read: samples.PARSED_SAMPLES_SQL,
    shop_tables.category_sales_mart: sales_marts.CATEGORY_SALES_SQL,
    shop_tables.cdc_apply_to_orders: shop_tables.CURRENT_ORDERS_SQL,
    shop_tables.daily_sales_mart: sales_marts.DAILY_SALES_SQL,
    shop_tables.export_sales_mart: shop_tables.SALES_EXPORT_SQL,
    shop_tables.order_state_history: shop_tables.ORDER_STATE_HISTORY_SQL,
    shop_tables.silver_shop_items: shop_tables.CLEAN_LINES_SQL,
    shop_tables.silver_shop_orders: shop_tables.CLEAN_ORDERS_SQL,
    shop_tables.user_sales_mart: sales_marts.USER_SALES_SQL,
    statistics.pearson_matrix: statistics.PEARSON_MATRIX_SQL,
    statistics.spearman_matrix: statistics.SPEARMAN_MATRIX_SQL,
    storage.bucketed_user_lookup: storage.USER_TRANSACTIONS_SQL,
    storage.clustered_user_lookup: storage.USER_TRANSACTIONS_SQL,
    storage.day_partition_read: storage.ORDERS_OF_DAY_SQL,
    storage.envelope_jsonl_batches: storage.ENVELOPES_BY_MONTH_SQL,
    storage.parquet_filtered_read: storage.PAID_VERSIONS_OF_DAY_SQL,
    windows.stream_watermark_windows: windows.CLOSED_WINDOWS_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, any_dir) -> Iterator[dict[object, Future]]:
    """Run the selected queries concurrently, since planning time dominates on small inputs."""
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_query_matches_sql
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, any_dir).toArrow(), query)
        for query in EXPECTED_SQL
        if query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(results, any_dir, query):
    assert_matches_sql(results[query].result(), EXPECTED_SQL[query], any_dir)
