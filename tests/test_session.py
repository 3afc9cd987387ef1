import time

import pytest

from cartlake.jobs.storage import day_partition_read
from cartlake.session import cached, run_concurrently
from cartlake.streaming.dedup import forward_status_changes


def test_run_concurrently_inherits_local_properties_and_preserves_order(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    try:
        results = run_concurrently(
            spark, lambda: sc.getLocalProperty("owner"), spark.range(3).count
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == ["test", 3]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk


def test_jobs_leave_session_config_unchanged(spark, empty_dir, tmp_path):
    original_conf = spark.conf.getAll
    (tmp_path / "inbox").mkdir()
    day_partition_read(spark, empty_dir)
    forward_status_changes(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    assert spark.conf.getAll == original_conf
