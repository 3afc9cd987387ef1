"""Tests for merges, reruns and incremental loads, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from cartlake.jobs import deliveries, order_versions
from cartlake.operators import quality
from cartlake.plans.lake import read_raw_lake
from cartlake.sources.snapshots import SnapshotTable
from cartlake.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.support import assert_rows, get_data_file_mtimes, collect_rows


def order(order_id, hour, status="paid", day=1, load_no=0):
    ts = datetime(2026, 3, day)
    return (
        order_id,
        1,
        ts,
        ts.date(),
        status,
        "web",
        datetime(2026, 4, 1, hour),
        load_no,
    )


@pytest.fixture
def orders(table):
    return lambda *rows: table(rows, SCHEMAS["lake_orders"])


@pytest.fixture
def versions(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path))


def test_merge_is_idempotent_and_allows_subsequent_append(versions, orders):
    versions.commit(orders(order(1, 5), order(2, 5)), "WRITE", "Export")
    source = orders(order(2, 1, "refunded"), order(3, 1))
    first, second = (
        order_versions.merge_into(versions, source, "Corrections") for _ in range(2)
    )
    assert dict(collect_rows(first.select("order_id", "merge_action"))) == {
        1: "kept",
        2: "updated",
        3: "inserted",
    }
    assert second.filter("merge_action = 'inserted'").isEmpty()
    assert_rows(versions.read(2), collect_rows(versions.read(1)))
    assert versions.append(orders(order(4, 1)), "New order").count() == 4


def test_rerun_commits_only_newer_records(versions, orders):
    export = orders(order(1, 1), order(2, 1))
    corrections = orders(order(2, 2, "refunded"))
    for _ in range(2):
        order_versions.commit_export_and_corrections(versions, export, corrections)
    assert_rows(
        versions.history().select("version", "operation"), [(0, "CREATE"), (1, "MERGE")]
    )
    order_versions.commit_export_and_corrections(
        versions, export, orders(order(1, 3, "shipped"))
    )
    assert_rows(versions.read(2), [order(1, 3, "shipped"), order(2, 2, "refunded")])


def test_commit_failing_quality_checks_publishes_no_version(versions, orders):
    unique_ids = quality.unique("unique_ids", ["order_id"])
    with pytest.raises(quality.QualityError):
        versions.commit(
            orders(order(1, 1), order(1, 2)), "CREATE", "Doubled", [unique_ids]
        )
    assert versions.versions() == []


def test_incremental_load_refreshes_only_affected_partitions_even_after_failure(
    spark, orders, tmp_path, monkeypatch
):
    tables = {
        "shop_users": [(1, "Ada", "XA", "Town", "retail", None, None)],
        "shop_products": [(1, "Lamp", None, "Brand", 10.0, True)],
        "lake_order_items": [(n, n, 1, 2**n, 0.5) for n in (1, 2, 3, 4)],
    }
    raw = read_raw_lake(spark, write_tables(tmp_path, tables))
    store = deliveries.IncrementalOrderStore(spark, str(tmp_path))
    first_partition = tmp_path / "gold" / "daily_revenue" / "order_date=2026-03-01"

    def load_batch(name, *rows):
        return store.deliver(name, raw._replace(orders=orders(*rows)))

    def get_revenue_by_day():
        return {day.day: amount for day, amount in collect_rows(store.daily_revenue())}

    assert (
        load_batch("export", order(1, 5), order(2, 5, day=2), order(3, 5, day=3)) == 0
    )
    assert get_revenue_by_day() == {1: 10.0, 2: 20.0, 3: 40.0}
    partition_mtimes = get_data_file_mtimes(first_partition)

    stale = order(1, 4, "refunded")
    moved = order(2, 5, day=3, load_no=1)
    new = order(4, 1, day=4)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "replace_partitions", lambda *_, **__: 1 / 0)
        load_batch("april", stale, moved, new)
    assert load_batch("april", stale, moved, new) == 1
    assert get_revenue_by_day() == {1: 10.0, 2: 0.0, 3: 60.0, 4: 80.0}
    assert get_data_file_mtimes(first_partition) == partition_mtimes

    gold_mtimes = get_data_file_mtimes(tmp_path / "gold")
    assert (load_batch("export", order(9, 9)), load_batch("empty")) == (0, 2)
    assert get_data_file_mtimes(tmp_path / "gold") == gold_mtimes
    assert store.versions.read(0).filter("order_id = 2").first().order_date == date(
        2026, 3, 2
    )
