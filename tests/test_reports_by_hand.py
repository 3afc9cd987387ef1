"""Tests for reports on a small shop dataset, with hand-computed expected results.

Orders a (Ada, 25.00), b (Ada, 10.00) and c (Bo, 7.50) count as sales. Order d was cancelled, e was
returned, f has no line items, and g references an unknown user. Cy has no orders or transactions.
"""

from datetime import date, datetime
from functools import partial

import pytest

from cartlake.plans import (
    buyer_reports,
    city_sales,
    defects,
    payments,
    product_reports,
    sales_reports,
)
from tests.awkward_tables import write_tables
from tests.support import assert_rows

SUNDAY = date(2026, 3, 1)
MONDAY = date(2026, 3, 2)
LATE_SUNDAY = datetime(2026, 3, 1, 23, 50)
MONDAY_MORNING = datetime(2026, 3, 2, 9)


def january_datetime(day, hour=0):
    return datetime(2024, 1, day, hour)


TABLES = {
    "shop_users": [
        *[(1, "Ada", "XA", "Town", "retail", "search", None)] * 2,
        (2, "Bo", None, "Town", "business", None, None),
        (3, "Cy", "XB", "Town", "retail", "search", None),
    ],
    "shop_products": [
        *[(1, "Radio", "audio", "Hum", 10.0, True)] * 2,
        (2, "Cable", None, "Hum", 2.5, True),
        (3, "Lamp", "home", "Glow", 40.0, True),
        (4, "Fax", "office", "Glow", 99.0, False),
    ],
    "shop_orders": [
        ("a", None, datetime(2026, 3, 1, 23), "paid", "card"),
        ("a", 1, LATE_SUNDAY, "paid", "card"),
        ("a", 1, MONDAY_MORNING, "cancelled", "card"),
        ("b", 1, MONDAY_MORNING, "shipped", "cash"),
        ("c", 2, MONDAY_MORNING, "paid", "card"),
        ("d", 2, MONDAY_MORNING, "cancelled", "card"),
        ("e", 1, MONDAY_MORNING, "returned", "gift"),
        ("f", 2, MONDAY_MORNING, "paid", "cash"),
        ("g", 9, MONDAY_MORNING, "paid", "card"),
    ],
    "shop_order_items": [
        *[
            ("a", 1, 1),
            ("a", 1, 1),
            ("a", 2, 2),
            ("a", None, -1),
            ("a", 9, 1),
            ("a", 3, 0),
        ],
        *[("b", 1, 1), ("c", 2, 3), ("d", 3, 1), ("e", 1, 5), ("g", 3, 1)],
    ],
    "flat_orders": [
        (1, 1, 1, "Town", "web", "paid", 600.01, 100.0, None, SUNDAY),
        (2, 2, 1, "Town", "web", "paid", 500.0, 0.0, None, SUNDAY),
        (3, 1, 1, "Town", "mobile", "new", 510.0, 10.0, None, MONDAY),
        (4, 1, 1, "Town", "web", "cancelled", 1000.0, 0.0, None, MONDAY),
        (5, 1, 1, "Town", "phone", "paid", None, 0.0, None, MONDAY),
        (6, 9, 1, None, "web", "paid", 20.0, 5.0, None, MONDAY),
    ],
    "daily_transactions": [
        (*row, "AAA", ts, ts.date())
        for *row, ts in [
            *[("t1", 1, 100.0, january_datetime(1))] * 2,
            ("t2", 1, -50.0, january_datetime(6)),
            ("t3", 1, 250.0, january_datetime(7)),
            ("t4", 2, 200.0, january_datetime(5)),
            ("t5", 2, 0.0, january_datetime(5, 12)),
            ("t6", None, 300.0, january_datetime(8)),
        ]
    ],
}

EXPECTED = {
    sales_reports.sales_by_country: [
        ("XA", 2, 1, 5, 35.0, 17.5),
        ("unknown", 1, 1, 3, 7.5, 7.5),
    ],
    sales_reports.sales_by_region: [("north", 2, 1, 5, 35.0), ("other", 1, 1, 3, 7.5)],
    sales_reports.payment_method_sales: [
        ("card", 3, 3 / 6, 2, 2, 7, 32.5),
        ("cash", 2, 2 / 6, 1, 1, 1, 10.0),
        ("gift", 1, 1 / 6, 0, 0, 0, 0.0),
    ],
    sales_reports.weekly_revenue: [
        (date(2026, 2, 23), 1, 1, 4, 25.0),
        (MONDAY, 2, 2, 4, 17.5),
    ],
    sales_reports.sales_by_weekday: [(7, 1, 1, 4, 25.0), (1, 2, 2, 4, 17.5)],
    sales_reports.avg_check_by_day: [
        (SUNDAY, 1, 25.0, 25.0, None),
        (MONDAY, 2, 17.5, 8.75, -16.25),
    ],
    partial(sales_reports.large_orders, threshold=10): [
        ("a", 1, LATE_SUNDAY, 3, 4, 25.0)
    ],
    product_reports.sales_by_brand: [("Hum", 3, 2, 8, 42.5)],
    product_reports.brand_category_sales: [
        ("Hum", "audio", 2, 1, 3, 30.0, 1),
        ("Hum", "unknown", 2, 2, 5, 12.5, 2),
    ],
    product_reports.category_daily_rank: [
        *[(SUNDAY, "audio", 20.0, 1), (SUNDAY, "unknown", 5.0, 2)],
        *[(MONDAY, "audio", 10.0, 1), (MONDAY, "unknown", 7.5, 2)],
    ],
    product_reports.category_outcomes: [
        ("audio", 2, 1, 3, 30.0, 3, 0, 0.0, 1, 1 / 3),
        ("unknown", 2, 2, 5, 12.5, 2, 0, 0.0, 0, 0.0),
        ("home", 0, 0, 0, 0.0, 1, 1, 1.0, 0, 0.0),
    ],
    product_reports.unsold_products: [(3, "Lamp", "home", "Glow", 40.0)],
    buyer_reports.acquisition_channel_revenue: [
        ("search", 2, 1, 5, 35.0, 35.0),
        ("unknown", 1, 1, 3, 7.5, 7.5),
    ],
    buyer_reports.sales_by_user: [(1, 2, 5, 35.0), (2, 1, 3, 7.5)],
    partial(buyer_reports.top_users, k=1): [(1, 1, "XA", 2, 35.0)],
    buyer_reports.first_purchases: [(SUNDAY, 1, 25.0), (MONDAY, 1, 7.5)],
    buyer_reports.repeat_purchase_rate: [(2, 1, 0.5)],
    partial(buyer_reports.user_names_upper, transform=lambda names: names.str[::-1]): [
        (1, "Ada", "adA"),
        (2, "Bo", "oB"),
        (3, "Cy", "yC"),
    ],
    city_sales.city_channel_metrics: [
        ("Town", "web", 2, 1000.01, 500.01),
        ("Town", "mobile", 1, 500.0, 500.0),
        ("Town", "phone", 1, None, None),
        (None, "web", 1, 15.0, 15.0),
    ],
    city_sales.segment_country_revenue: [
        ("retail", "XA", 3, 1000.01),
        ("business", None, 1, 500.0),
        (None, None, 1, 15.0),
    ],
    partial(city_sales.top_city_segments, k=2): [
        ("Town", "retail", 3, 1000.01, 500.01),
        ("Town", "business", 1, 500.0, 500.0),
    ],
    city_sales.order_city_ranks: [
        (1, "Town", SUNDAY, 500.01, 1, 1000.01),
        (2, "Town", SUNDAY, 500.0, 2, 1000.01),
        (3, "Town", MONDAY, 500.0, 2, 500.0),
        (5, "Town", MONDAY, None, 3, 500.0),
        (6, None, MONDAY, 15.0, 1, 15.0),
    ],
    city_sales.city_channel_pivot: [
        ("Town", 1000.01, 500.0, 0.0),
        (None, 15.0, 0.0, 0.0),
    ],
    city_sales.taxed_orders_by_city: [("Town", 3, 720.01 + 612 + 1200)],
    payments.transactions_compound_filter: [
        *[("t1", 1, 100.0, "AAA", january_datetime(1))] * 2,
        ("t3", 1, 250.0, "AAA", january_datetime(7)),
        ("t4", 2, 200.0, "AAA", january_datetime(5)),
    ],
    payments.big_spenders: [(1, 450.0, 150.0), (None, 300.0, 300.0)],
    payments.users_without_transactions: [(3, "Cy", "XB", None)],
    payments.user_positive_totals: [(1, 450.0), (2, 200.0), (None, 300.0)],
    payments.country_positive_totals: [("XA", 450.0), (None, 200.0)],
    partial(payments.latest_transactions, k=1): [
        (january_datetime(7), "t3", 1, 250.0, "AAA", "Ada")
    ],
    payments.transaction_amount_change: [
        ("t1", 1, 100.0, january_datetime(1), 100.0, None),
        ("t1", 1, 100.0, january_datetime(1), 100.0, 0.0),
        ("t2", 1, -50.0, january_datetime(6), 100.0, 300.0),
        ("t3", 1, 250.0, january_datetime(7), 100.0, 120.0),
        ("t4", 2, 200.0, january_datetime(5), 100.0, None),
        ("t5", 2, 0.0, january_datetime(5, 12), 100.0, None),
        ("t6", None, 300.0, january_datetime(8), 300.0, None),
    ],
    defects.quality_error_ranking: [
        ("shop_order_items", "bad_quantity", 2, 1),
        *[
            ("shop_order_items", rule, 1, 2)
            for rule in ("null_product", "unknown_product")
        ],
        *[
            ("shop_orders", rule, 1, 2)
            for rule in ("null_user", "unknown_user", "duplicate_order")
        ],
        ("order_envelopes", "duplicate_event", 0, 3),
    ],
    defects.orders_lost_in_cleaning: [(SUNDAY, 1, 0), (MONDAY, 6, 1)],
    defects.stage_row_counts: [
        ("shop_orders", 1, "user_filled", 9, 8, 1),
        ("shop_orders", 2, "user_known", 8, 7, 1),
        ("shop_orders", 3, "deduplicated", 7, 6, 1),
        ("shop_order_items", 1, "product_filled", 11, 10, 1),
        ("shop_order_items", 2, "quantity_positive", 10, 9, 1),
        ("shop_order_items", 3, "product_known", 9, 8, 1),
        ("shop_order_items", 4, "order_kept", 8, 7, 1),
        ("order_envelopes", 1, "deduplicated", 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def tiny_shop(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize(
    "report", EXPECTED, ids=lambda fn: getattr(fn, "func", fn).__name__
)
def test_report_matches_expected_rows(spark, tiny_shop, report):
    assert_rows(report(spark, tiny_shop), EXPECTED[report])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_17_digit_amount_without_overflow(spark, configure, tmp_path, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = [
        ("t", 1, amount, "AAA", january_datetime(1), january_datetime(1).date())
        for amount in (1e16, 6.0)
    ]
    tables_dir = write_tables(tmp_path, {"daily_transactions": rows})
    assert (
        payments.user_positive_totals(spark, tables_dir).first().sum_amount
        == 10**16 + 6
    )
