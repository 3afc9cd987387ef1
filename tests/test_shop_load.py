"""Tests for the batch and CDC load, its quality checks, and marts built from the silver layer."""

import json
from datetime import date

import pytest

from cartlake.jobs import acceptance, batch_and_cdc, chosen_marts, layers
from cartlake.jobs.load_checks import check_load
from tests.support import assert_rows, get_data_file_mtimes

EXPORTS = {
    "users.csv": "user_id,country\n1,XA\n2,XB\n",
    "products.csv": "product_id,category,brand,price\n1,audio,Hum,10\n",
    "orders.csv": (
        "order_id,user_id,order_ts,status,payment_method\n"
        "kept,1,2026-03-02 09:00:00,paid,card\n"
        "regretted,1,2026-03-02 09:00:00,paid,card\n"
        "never_paid,2,2026-03-02 09:00:00,created,card\n"
        "paid_later,2,2026-03-02 09:00:00,created,cash\n"
        "deleted,2,2026-03-02 09:00:00,paid,cash\n"
    ),
    "order_items.csv": (
        "order_id,product_id,quantity\n"
        "kept,1,1\nregretted,1,2\nnever_paid,1,4\npaid_later,1,8\ndeleted,1,16\nnew,1,32\n"
    ),
}
CHANGES = [
    (
        "regretted",
        "update",
        {"user_id": 1, "status": "cancelled", "payment_method": "card"},
    ),
    (
        "never_paid",
        "update",
        {"user_id": 2, "status": "cancelled", "payment_method": "card"},
    ),
    (
        "paid_later",
        "update",
        {"user_id": 2, "status": "paid", "payment_method": "cash"},
    ),
    (
        "paid_later",
        "update",
        {"user_id": 2, "status": "cancelled", "payment_method": "cash"},
    ),
    ("deleted", "delete", None),
    ("new", "create", {}),
]


def write_raw_exports(raw_dir):
    (raw_dir / "cdc_orders").mkdir(parents=True)
    for filename, content in EXPORTS.items():
        (raw_dir / filename).write_text(content)
    lines = [
        json.dumps(
            {"event_id": f"e{hour}", "entity_id": order_id, "op": op, "after": after}
            | {"event_ts": f"2026-03-03T0{hour}:00:00Z"}
        )
        for hour, (order_id, op, after) in enumerate(CHANGES)
    ]
    (raw_dir / "cdc_orders" / "1.jsonl").write_text("\n".join([*lines, lines[2]]))
    return str(raw_dir)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    acceptance.run_acceptance(spark, write_raw_exports(lake_dir / "raw"), str(lake_dir))
    return lake_dir


def test_load_is_idempotent_and_passes_all_checks(spark, lake):
    rows_checked = {
        "marts_not_empty": 5,
        "no_orphans": 5,
        "keys_filled": 5,
        "keys_unique": 5,
    }
    rows_checked |= {"quantity_not_negative": 6, "revenue_not_negative": 6}
    rows_checked |= {"latest_event_won": 4, "deletes_applied": 1, "rerun_same": 21}
    report_df = spark.read.parquet(str(lake / "acceptance_report"))
    assert_rows(
        report_df, [(name, count, 0, "OK") for name, count in rows_checked.items()]
    )


def test_check_load_detects_missing_stale_resurrected_and_duplicate_orders(
    spark, lake, table
):
    silver = layers.read_layer(spark, str(lake / "silver"))
    cdc = layers.read_cdc_tables(spark, str(lake / "silver"))
    rows = [("paid_later", "e2"), ("deleted", "e4"), ("kept", None)]
    invalid_df = table(rows, "order_id STRING, event_id STRING")
    valid_df = cdc.current_orders.filter("order_id NOT IN ('new', 'paid_later')")
    corrupted_cdc = cdc._replace(
        current_orders=valid_df.unionByName(invalid_df, allowMissingColumns=True)
    )
    failed_checks_df = check_load(silver, corrupted_cdc, []).filter("status = 'FAILED'")
    assert_rows(
        failed_checks_df.select("check_name", "violations"),
        [("latest_event_won", 2), ("deletes_applied", 1), ("keys_unique", 1)],
    )


def test_invalid_input_is_reported_and_leaves_gold_unchanged(
    spark, tmp_path, monkeypatch
):
    raw_dir = write_raw_exports(tmp_path / "raw")
    batch_and_cdc.run_batch_and_cdc(spark, raw_dir, str(tmp_path))
    gold_mtimes = get_data_file_mtimes(tmp_path / "gold")
    prices = iter([-1, -2])
    results = []

    def load_with_next_price(*args):
        products_csv = f"product_id,category,price\n1,audio,{next(prices)}\n"
        (tmp_path / "raw" / "products.csv").write_text(products_csv)
        results.append(batch_and_cdc.run_batch_and_cdc(*args))
        return results[-1]

    monkeypatch.setattr(acceptance, "run_batch_and_cdc", load_with_next_price)
    failed_checks_df = acceptance.run_acceptance(spark, raw_dir, str(tmp_path)).filter(
        "status = 'FAILED'"
    )
    assert_rows(
        failed_checks_df.select("check_name"),
        [("revenue_not_negative",), ("rerun_same",)],
    )
    assert get_data_file_mtimes(tmp_path / "gold") == gold_mtimes
    assert results[-1].failures == {"revenue_not_negative": 6}
    unpublished_df = results[-1].marts["current"]
    assert_rows(
        unpublished_df.filter("status = 'paid'"), [("paid", "card", 1, 1, -2.0)]
    )


def test_cancellations_after_payment_appear_only_in_current_orders(spark, lake):
    def publish(orders_source):
        return chosen_marts.publish_report(
            spark, str(lake), "payment_method_outcomes", orders_source
        ).rows

    daily_sales_mtimes = get_data_file_mtimes(lake / "gold" / "daily_sales")
    assert_rows(
        publish("batch"),
        [("card", 3, 2, 7, 70.0, 0, 0.0), ("cash", 2, 1, 24, 240.0, 0, 0.0)],
    )
    assert_rows(
        publish("current"),
        [
            ("card", 1, 1, 1, 10.0, 1, 20.0),
            ("cash", 0, 0, 0, 0.0, 1, 80.0),
            ("unknown", 1, 0, 32, 320.0, 0, 0.0),
        ],
    )
    assert get_data_file_mtimes(lake / "gold" / "daily_sales") == daily_sales_mtimes


@pytest.mark.parametrize("name", chosen_marts.REPORTS)
def test_non_empty_reports_can_be_published_from_current_orders(spark, lake, name):
    expected = {"large_orders_mart_not_empty": 1} if name == "large_orders" else {}
    assert chosen_marts.publish_report(spark, str(lake), name).failures == expected


def test_weekly_revenue_excludes_orders_with_null_date(spark, lake):
    weekly_df = chosen_marts.publish_report(spark, str(lake), "weekly_revenue").rows
    assert_rows(weekly_df, [(date(2026, 3, 2), 1, 1, 1, 10.0)])


def test_report_with_failed_checks_is_returned_but_not_published(
    spark, lake, monkeypatch
):
    chosen_marts.publish_report(spark, str(lake), "sales_by_user")
    gold_mtimes = get_data_file_mtimes(lake / "gold")
    misconfigured_report = chosen_marts.REPORTS["sales_by_user"]._replace(
        needs="order_id"
    )
    monkeypatch.setitem(chosen_marts.REPORTS, "sales_by_user", misconfigured_report)
    report_df, failures = chosen_marts.publish_report(spark, str(lake), "sales_by_user")
    assert failures == {"sales_by_user_mart_keys_filled": 1}
    assert_rows(report_df, [(1, 1, 1, 10.0), (None, 1, 32, 320.0)])
    assert get_data_file_mtimes(lake / "gold") == gold_mtimes


@pytest.mark.parametrize(
    ("values", "violations"),
    [
        ("array(id)", 0),
        ("IF(id = 7, array(), array(id))", 1),
        ("IF(id = 7, array(id, id, id), array(id))", 2),
        ("array(nullif(id, 7))", 2),
        ("array(IF(id < 10, id + 50000, id))", 20),
    ],
    ids=["same", "lost", "tripled", "nulled", "changed"],
)
def test_idempotency_check_compares_rows_only_where_runs_differ(
    spark, table, tmp_path, monkeypatch, values, violations
):
    baseline_df = spark.range(50_000)
    run_outputs = iter(
        [baseline_df, baseline_df.selectExpr(f"explode({values}) AS id")]
    )
    report_df = table(
        [], "check_name STRING, rows_checked BIGINT, violations BIGINT, status STRING"
    )
    original_compare_rows = acceptance.quality.compare_rows
    compared_row_counts = []

    def fake_load(*_):
        return batch_and_cdc.PipelineResult(
            {}, {}, report_df, [baseline_df], [next(run_outputs)]
        )

    def count_and_compare(*dfs):
        compared_row_counts.extend(df.count() for df in dfs)
        return original_compare_rows(*dfs)

    monkeypatch.setattr(acceptance, "run_batch_and_cdc", fake_load)
    monkeypatch.setattr(acceptance.quality, "compare_rows", count_and_compare)
    checks_df = acceptance.run_acceptance(spark, str(tmp_path / "raw"), str(tmp_path))
    assert_rows(checks_df.drop("status"), [("rerun_same", 50_000, violations)])
    assert max(compared_row_counts) <= 200 * violations
