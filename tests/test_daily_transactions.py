"""Tests for the daily load, using hand-written files. The corrupt files are synthetic."""

import os
from datetime import date

import pytest
from pyspark.errors import PySparkException

from cartlake.jobs import daily_transactions as daily
from tests.support import assert_rows, get_data_file_mtimes


def day(number: int) -> date:
    return date(2024, 1, number)


class LayerDirs:
    """Raw and processed test directories. The raw directory's parent mimics a daily file name."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.raw = base_dir / "transactions_1999-01-01" / "raw"
        self.processed = base_dir / "processed"
        self.raw.mkdir(parents=True)

    def deliver(self, number, *rows, user="1.0"):
        lines = [
            f"{txn_id},{user},{amount},XCR,2024-01-01 10:00:00\n"
            for txn_id, amount in rows
        ]
        header = "transaction_id,user_id,amount,currency,event_time\n"
        (self.raw / f"transactions_{day(number)}.csv").write_text(
            header + "".join(lines)
        )

    def load(self, *day_numbers, remove=None):
        days = map(day, day_numbers)
        return daily.run_daily_load(
            self.spark, str(self.raw), str(self.processed), days, remove
        )

    def published(self):
        df = daily.read_processed(self.spark, str(self.processed))
        return df.selectExpr("day(file_date)", "transaction_id", "amount")


@pytest.fixture
def layers(spark, tmp_path):
    return LayerDirs(spark, tmp_path)


def test_load_with_missing_file_succeeds_and_writes_nothing(layers):
    assert layers.load(1) == daily.LoadReport(missing=[day(1)])
    assert not layers.processed.exists()


def test_cleans_and_loads_only_requested_days(layers):
    layers.deliver(
        1, ("a", -5), ("a", 5), ("a", 7), ("", 1), ("zero", 0), ("unpriced", "")
    )
    layers.deliver(2, ("a", 9))
    assert layers.load(1).loaded == [day(1)]
    assert_rows(
        layers.published(), [(1, "a", 5.0), (1, "zero", 0.0), (1, "unpriced", None)]
    )


def test_backfill_overwrites_only_requested_partitions(layers):
    layers.deliver(1, ("a", 1))
    layers.deliver(2, ("a", 2), ("withdrawn", 2))
    layers.load(2, 1)
    mtimes_before = get_data_file_mtimes(layers.processed / "file_date=2024-01-01")

    layers.deliver(2, ("a", 2), ("b", 3))
    layers.load(2, 2)
    assert_rows(layers.published(), [(1, "a", 1.0), (2, "a", 2.0), (2, "b", 3.0)])
    assert (
        get_data_file_mtimes(layers.processed / "file_date=2024-01-01") == mtimes_before
    )


def test_reports_invalid_days_and_loads_valid_days(layers):
    layers.deliver(1, ("a", 1), ("b", "garbled"))
    layers.deliver(2, ("", 1), ("a", -1))
    layers.deliver(3, ("a", 1), user="1.5")
    layers.deliver(20, ("a", 1))
    report = layers.load(1, 2, 3, 20, remove=os.remove)
    assert sorted(report.failed) == [day(1), day(3)]
    assert report.rejected == {day(2): ["output_not_empty"]}
    assert report.loaded == [day(20)]
    assert_rows(layers.published(), [(20, "a", 1.0)])
    assert (layers.raw / "transactions_2024-01-01.csv").exists()


def test_failed_write_is_retried_and_leaves_no_partial_output(layers, monkeypatch):
    layers.deliver(1, ("old", 1))
    layers.load(1)
    replace_partitions = daily.replace_partitions

    def fail_once(df, path, partition_by):
        monkeypatch.undo()
        with pytest.raises(PySparkException) as exc_info:
            failing_df = df.filter("assert_true(transaction_id != 'b') IS NULL")
            replace_partitions(failing_df, path, partition_by)
        assert_rows(layers.published(), [(1, "old", 1.0)])
        raise exc_info.value

    monkeypatch.setattr(daily, "replace_partitions", fail_once)
    layers.deliver(1, ("a", 1), ("b", 2))
    assert layers.load(1) == daily.LoadReport(loaded=[day(1)])
    assert_rows(layers.published(), [(1, "a", 1.0), (1, "b", 2.0)])


def test_files_past_two_week_retention_are_deleted_once_and_only_on_request(layers):
    for number in (1, 2):
        layers.deliver(number, ("a", 1))
    (layers.raw / "notes_2023-01-01.csv").touch()

    assert layers.load(16).expired == [day(1)]
    assert len(os.listdir(layers.raw)) == 3
    assert layers.load(16, remove=os.remove).expired == [day(1)]
    assert layers.load(16, remove=os.remove).expired == []
    assert sorted(os.listdir(layers.raw)) == [
        "notes_2023-01-01.csv",
        "transactions_2024-01-02.csv",
    ]
