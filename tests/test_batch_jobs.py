"""End-to-end batch job tests with hand-written inputs and hand-computed expected results."""

import json
import logging
from collections import Counter
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from cartlake.jobs import (
    audits,
    batch_and_cdc,
    batch_marts,
    enrich_orders,
    lakehouse,
    order_files,
    order_intake,
    storage,
)
from cartlake.operators.quality import QualityError
from cartlake.sources.parquet import write_parquet
from cartlake.sources.snapshots import SnapshotTable
from tests.awkward_tables import write_tables
from tests.support import assert_rows, get_data_file_mtimes

EXPORTS = {
    "users.csv": "user_id,country,signup_date\n1,XA,2023-01-01\n1,XA,2023-01-01\n2,,2023-01-01\n",
    "products.csv": "product_id,category,price\n1,audio,10.10\n2,,0.20\n",
    "orders.csv": (
        "order_id,user_id,order_ts,status\n"
        "a,,2026-03-01 23:00:00,paid\n"
        "a,1.0,2026-03-01 23:50:00,paid\n"
        "a,1.0,2026-03-02 00:10:00,cancelled\n"
        "b,2.0,2026-03-02 09:00:00,returned\n"
        "c,1.0,2026-03-02 09:00:00,cancelled\n"
        "d,9.0,2026-03-02 09:00:00,paid\n"
    ),
    "order_items.csv": (
        "order_id,product_id,quantity\n"
        "a,1.0,1\na,1.0,1\na,2.0,3\na,,1\na,9.0,1\na,1.0,0\nb,1.0,2\nc,1.0,5\nd,1.0,7\n"
    ),
}
MARCH_1 = date(2026, 3, 1)
MARCH_2 = date(2026, 3, 2)


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "raw" / "cdc_orders").mkdir(parents=True)
    for name, content in EXPORTS.items():
        (tmp_path / "raw" / name).write_text(content)
    return tmp_path / "raw"


def test_published_marts_are_unchanged_when_rerun_fails_quality_checks(
    spark, raw, tmp_path
):
    marts = batch_marts.run_batch_marts(spark, str(raw), str(tmp_path))
    assert_rows(
        marts["daily"],
        [(MARCH_1, "XA", 1, 1, 5, 20.8), (MARCH_2, "unknown", 1, 1, 2, 20.2)],
    )
    expected_by_category = [
        ("audio", 1, 2, 20.2),
        ("unknown", 1, 3, 0.6),
        ("audio", 1, 2, 20.2),
    ]
    assert_rows(marts["category"].drop("date"), expected_by_category)
    assert_rows(marts["user"].select("user_id", "revenue"), [(1, 20.8), (2, 20.2)])
    assert (tmp_path / "gold" / "daily_sales" / "date=2026-03-01").is_dir()

    mtimes_before = get_data_file_mtimes(tmp_path / "gold")
    (raw / "products.csv").write_text(
        "product_id,category,price\n1,audio,10.10\n2,,-0.20\n"
    )
    with pytest.raises(QualityError) as exc_info:
        batch_marts.run_batch_marts(spark, str(raw), str(tmp_path))
    assert exc_info.value.failures == {"category_mart_revenue_not_negative": 1}
    assert get_data_file_mtimes(tmp_path / "gold") == mtimes_before


def test_drops_and_logs_rows_missing_key_or_timestamp(spark, raw, tmp_path, caplog):
    with (raw / "orders.csv").open("a", newline="") as orders_file:
        orders_file.write(",1,2026-03-02 09:00:00,paid\ne,1,soon,paid\n")
        orders_file.write("f,1,2026-03-02 09:00:00,cancelled\r\n")
    with (raw / "order_items.csv").open("a") as items_file:
        items_file.write(",1,1\n,1,1\ne,1,1\nf,1,1\n")
    marts = batch_marts.run_batch_marts(spark, str(raw), str(tmp_path))
    assert_rows(
        marts["daily"].select("date", "revenue"), [(MARCH_1, 20.8), (MARCH_2, 20.2)]
    )
    assert caplog.messages == [
        "Dropped 1 rows of orders without a usable order_id",
        "Dropped 1 rows of orders without a usable user_id",
        "Dropped 1 rows of orders without a usable order_ts",
        "Dropped 2 rows of order_items without a usable order_id",
        "Dropped 1 rows of order_items without a usable product_id",
    ]


def test_rerun_ingests_only_new_events_without_duplicates(spark, raw, tmp_path):
    def run_with_events(file_name, *events):
        lines = [
            json.dumps(
                {
                    "event_id": f"{order_id}{hour}",
                    "entity_id": order_id,
                    "op": op,
                    "after": after,
                }
                | dict.fromkeys(["event_ts", "ingest_ts"], f"2026-03-03T{hour}:00:00Z")
            )
            for order_id, hour, op, after in events
        ]
        (raw / "cdc_orders" / file_name).write_text("\n".join(lines))
        result = batch_and_cdc.run_batch_and_cdc(spark, str(raw), str(tmp_path))
        assert result.failures == {}
        assert result.marts["daily"].count() == 2
        return result.marts["current"].drop("payment_method")

    first_run_df = run_with_events(
        "1.jsonl", ("b", 12, "delete", None), ("new", 12, "create", {"status": "paid"})
    )
    assert_rows(first_run_df, [("paid", 2, 5, 20.8), ("cancelled", 1, 5, 50.5)])
    stale = ("b", 11, "update", {"status": "paid"})
    fresh = ("c", 13, "update", {"status": "paid"})
    assert_rows(run_with_events("2.jsonl", stale, fresh), [("paid", 3, 10, 71.3)])
    assert spark.read.parquet(str(tmp_path / "bronze" / "order_envelopes")).count() == 4
    bronze_orders_df = spark.read.parquet(str(tmp_path / "bronze" / "orders"))
    assert bronze_orders_df.filter("source_file LIKE '%/orders.csv'").count() == 6


def test_lakehouse_gold_uses_latest_order_version_and_enforces_quality_gate(
    spark, tmp_path
):
    def make_order_version(order_id, status, hour, load_no):
        order_ts = datetime(2026, 3, 1)
        return (
            order_id,
            1,
            order_ts,
            MARCH_1,
            status,
            "web",
            order_ts.replace(hour=hour),
            load_no,
        )

    tables = {
        "shop_users": [(1, "Ada", "XA", "Town", "retail", None, None)],
        "shop_products": [(1, "Lamp", None, "Brand", 0.05, True)],
        "lake_orders": [
            make_order_version(1, "paid", 1, 0),
            make_order_version(2, "paid", 1, 0),
            make_order_version(2, "refunded", 2, 1),
        ],
        "lake_order_items": [(1, 1, 1, 1, 0.5), (2, 2, 1, 1, 0.0)],
    }
    data_dir = write_tables(tmp_path, tables)
    out_dir = tmp_path / "out"
    for _ in range(2):
        assert_rows(
            lakehouse.lakehouse_job(spark, data_dir, str(out_dir)),
            [(MARCH_1, 1, 1, 0.03, 0.03)],
        )
    history_df = SnapshotTable(
        spark, str(out_dir / "silver" / "order_versions")
    ).history()
    assert_rows(
        history_df.select("version", "operation"), [(0, "CREATE"), (1, "MERGE")]
    )
    category_sales_df = spark.read.parquet(str(out_dir / "gold" / "category_sales"))
    assert_rows(category_sales_df, [("unknown", 1, 0.03, 1, MARCH_1)])

    mtimes_before = get_data_file_mtimes(out_dir / "gold")
    report_df = lakehouse.lakehouse_quality_gate(spark, data_dir, str(out_dir))
    expected_failures = [("category_sales_mart_no_null_category", 1, "FAILED", False)]
    assert_rows(report_df.filter("violations > 0"), expected_failures)
    assert get_data_file_mtimes(out_dir / "gold") == mtimes_before


def test_enrichment_logs_counts_and_warns_only_about_unmatched_orders(
    spark, tmp_path, caplog
):
    orders_path = tmp_path / "orders.csv"
    users_path = tmp_path / "users.csv"
    orders_path.write_text(
        "user_id,amount,created_at\n1,5.5,2026-03-01 10:00:00\n2,1.0,soon\n3,,\n"
    )
    users_path.write_text("user_id,name\n1,\n1,\n")
    with caplog.at_level(logging.INFO, "cartlake"):
        enriched_df = enrich_orders.run_enrich_orders(
            spark, str(orders_path), str(users_path), str(tmp_path / "out")
        )
    assert_rows(
        enriched_df, [(1, 5.5, datetime(2026, 3, 1, 10), None), (2, 1.0, None, None)]
    )
    assert caplog.messages == [
        "Loaded 3 orders and 2 users",
        "2 orders are left after cleaning",
        "1 orders have no known user",
    ]


def test_file_ingestion_is_idempotent_and_preserves_other_files(spark, tmp_path):
    for folder in ("monday", "tuesday"):
        (tmp_path / folder).mkdir()
        header = ",".join(order_files.FIELDS)
        (tmp_path / folder / f"{folder}.csv").write_text(f'{header}\n\n"cut \n"cut \n')
    for folder in ("monday", "tuesday", "monday"):
        bronze_df = order_files.land_order_files(
            spark, str(tmp_path / folder), str(tmp_path / "out")
        )
    expected = [("monday.csv", '"cut '), ("tuesday.csv", '"cut ')] * 2
    assert_rows(bronze_df.select("source_file", "raw_line"), expected)


def test_each_line_is_routed_to_silver_or_quarantine_exactly_once(
    spark, table, tmp_path
):
    ts = "2026-03-01 10:00:00"
    # The corrupt lines are synthetic test data.
    rejected = [
        (f'a,1.0,{ts},paid,gift "x" card', "duplicate"),
        ("a,1,2026-03-01 11:00:00,paid,card", "duplicate"),
        ("a,9,2026-03-01 09:00:00,paid,card", "unknown_user"),
        (f'b,1,{ts},"paid,card', "malformed"),
        (f'"",guest,{ts},paid,card', "null_key"),
        ("b,1.5,soon,paid,card", "bad_user_id"),
        ("b,1,,paid,card", "bad_order_ts"),
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "1.csv").write_text(
        "\n".join(line for line, _ in [rejected[0], *rejected])
    )
    users_df = table([(1,), (1,)], "user_id BIGINT")
    for _ in range(2):
        result = order_intake.run_order_intake(
            spark, str(tmp_path / "raw"), users_df, str(tmp_path)
        )
    valid_row = (
        "a",
        1,
        datetime(2026, 3, 1, 10),
        MARCH_1,
        "paid",
        'gift "x" card',
        "1.csv",
    )
    assert_rows(result.orders.drop("raw_line"), [valid_row])
    assert_rows(result.quarantine.drop("source_file"), rejected)
    assert result.lines == Counter(["kept", *(reason for _, reason in rejected)])


def test_compaction_writes_one_file_per_partition_and_preserves_totals(
    spark, table, tmp_path
):
    schema = "user_id BIGINT, items_cnt BIGINT, revenue DOUBLE, order_date DATE"
    source = str(tmp_path / "appended")
    target = str(tmp_path / "compacted")
    first_day_sales = [(1, 2, 5.0, MARCH_1), (1, 1, 2.5, MARCH_1), (2, 1, 1.0, MARCH_1)]
    for sale in [*first_day_sales, (2, 4, 8.0, MARCH_2)]:
        write_parquet(table([sale], schema), source, ["order_date"], mode="append")
    assert_rows(
        storage.compact_daily_sales(spark, source, target, schema),
        [(MARCH_1, 3, 2, 4, 8.5, 3, 1), (MARCH_2, 1, 1, 4, 8.0, 1, 1)],
    )


def test_orphan_keys_raise_when_severity_is_fail(spark, awkward_dir):
    with pytest.raises(QualityError, match="line_order.*line_product.*order_user"):
        audits.orphan_keys(spark, awkward_dir, severity="fail")


def test_staged_exports_and_cdc_feed_are_compressed(spark, tmp_path, monkeypatch):
    ts = "2026-03-03T10:00:00Z"
    after = {"status": "sent", "payment_method": "cash"}
    tables = {
        "shop_users": [(1, "Ada", "XA", "Town", "retail", None, None)],
        "shop_products": [(1, "Lamp", None, "Brand", 2.5, True)],
        "shop_orders": [
            (key, 1, datetime(2026, 3, 1), "paid", 'gift,\n"card"') for key in "ab"
        ],
        "shop_order_items": [("a", 1, 2), ("b", 1, 4)],
        "order_envelopes": [("e1", "orders", "b", "update", ts, ts, None, after)],
    }
    (tmp_path / "tables").mkdir()
    workspace = SimpleNamespace(path=lambda name: str(tmp_path / name))
    monkeypatch.setattr(batch_and_cdc, "Workspace", lambda _: workspace)
    current_df = batch_and_cdc.batch_and_cdc_job(
        spark, write_tables(tmp_path / "tables", tables)
    )
    assert_rows(
        current_df, [("paid", 'gift,\n"card"', 1, 2, 5.0), ("sent", "cash", 1, 4, 10.0)]
    )
    staged_files = get_data_file_mtimes(tmp_path / "raw")
    assert {name.rsplit("/")[-1].split(".", 1)[1] for name in staged_files} == {
        "csv.gz",
        "json.gz",
    }
