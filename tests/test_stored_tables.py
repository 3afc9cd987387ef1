"""Tests for workspaces, snapshots, catalog tables, file layouts and databases."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from cartlake.session import overridden
from cartlake.sources import layout, snapshots
from cartlake.sources.catalog import CatalogTable
from cartlake.sources.filesystem import exists
from cartlake.sources.parquet import write_parquet
from cartlake.sources.snapshots import SnapshotTable
from cartlake.sources.tables import read_table
from cartlake.sources.workspace import Workspace
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    collect_rows,
    get_scan_metric,
)


def test_workspace_uses_checkpoint_dir_and_removes_only_its_own_paths(spark, tmp_path):
    workspace = Workspace(spark)
    internal_path = workspace.path("own")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(internal_path).path).is_relative_to(
        urlparse(checkpoint_dir).path
    )

    write_parquet(spark.range(1), internal_path)
    workspace.remove(internal_path)
    assert not exists(spark, internal_path)
    for external_path in (str(tmp_path), workspace.path("../other")):
        with pytest.raises(ValueError, match="not inside"):
            workspace.remove(external_path)


def test_workspace_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Workspace(SimpleNamespace(sparkContext=fake_sc, conf={}))


def test_snapshot_table_retains_versions_and_history(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    assert snapshot_table.history().isEmpty()
    with pytest.raises(ValueError, match="no versions"):
        snapshot_table.read()

    snapshot_table.commit(spark.range(2), "CREATE", "two rows")
    snapshot_table.append(spark.range(5, 6), "one more")
    assert_rows(snapshot_table.read(0), [(0,), (1,)])
    assert_rows(snapshot_table.read(), [(0,), (1,), (5,)])
    first, second = sorted(collect_rows(snapshot_table.history()))
    assert (first[:4], second[:4]) == (
        (0, "CREATE", 2, "two rows"),
        (1, "APPEND", 3, "one more"),
    )
    assert first[4] <= second[4]
    with pytest.raises(ValueError, match="no version 2"):
        snapshot_table.read(2)


def test_failed_commit_is_not_visible_and_next_commit_overwrites_it(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_, **__):
        raise OSError("lost before the record was written")

    snapshot_table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        snapshot_table.commit(
            spark.range(9).filter("assert_true(id < 5) IS NULL"), "CREATE", "fails"
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(snapshots, "write_parquet", fail_write)
        snapshot_table.commit(spark.range(9), "CREATE", "never recorded")
    assert snapshot_table.versions() == []
    snapshot_table.commit(spark.range(1), "CREATE", "works")
    assert_rows(snapshot_table.read(0), [(0,)])


def test_recreating_catalog_table_resets_data_and_snapshots(spark, tmp_path):
    catalog_table = CatalogTable(spark, "test_space", "numbers", str(tmp_path))
    for _ in range(2):
        catalog_table.create(spark.range(1))
        catalog_table.append(spark.range(1, 2))
    assert_rows(spark.table("test_space.numbers"), [(0, 0), (1, 1)])
    assert_rows(
        catalog_table.snapshots().dropna().drop("committed_at"),
        [(0, "create"), (1, "append")],
    )


def test_compaction_preserves_rows_and_source_files(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    write_parquet(spark.range(100, numPartitions=20), str(source))
    source_mtimes = get_data_file_mtimes(source)
    for max_files, expected_files in ((3, 3), (None, 1)):
        compacted_df = layout.compact(
            spark, str(source), str(target), "id BIGINT", max_files=max_files
        )
        assert_rows(compacted_df, [(n,) for n in range(100)])
        size_bytes = sum(
            (target / name).stat().st_size for name in get_data_file_mtimes(target)
        )
        assert collect_rows(layout.get_file_stats(spark, str(target))) == [
            (expected_files, size_bytes)
        ]
    assert get_data_file_mtimes(source) == source_mtimes
    for overlapping_path in (tmp_path, source, source / "inside"):
        with pytest.raises(ValueError, match="apart from its source"):
            layout.compact(spark, str(source), str(overlapping_path), "id BIGINT")


def test_files_are_counted_per_partition(spark, table, tmp_path):
    for cities in (["a/b+c", None], ["a/b+c"]):
        df = table([(0, city) for city in cities], "n INT, city STRING")
        write_parquet(df, str(tmp_path), ["city"], mode="append")
    stats_df = layout.get_file_stats(spark, str(tmp_path), per="city STRING")
    assert_rows(stats_df.drop("size_bytes"), [("a/b+c", 2), (None, 1)])


def test_key_lookup_scans_only_one_bucket(spark, tmp_path):
    df = spark.range(1_000, numPartitions=2).selectExpr("id % 100 AS key")
    bucketed_df = layout.write_bucketed(df, "test_buckets", "key", 4, str(tmp_path))
    matched_df = layout.read_bucket_by_key(bucketed_df, "key", 7, 4)
    assert [row.key for row in matched_df.collect()] == [7] * 10
    assert (
        get_scan_metric(matched_df, "numFiles"),
        len(get_data_file_mtimes(tmp_path)),
    ) == (2, 8)


def test_clustered_files_are_sorted_and_enable_data_skipping(spark, tmp_path):
    df = spark.range(8_000).selectExpr("id % 1000 AS key", "id")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        matched_df = layout.write_clustered(df, ["key"], str(tmp_path), ["id"]).filter(
            "key = 5"
        )
    assert [tuple(row) for row in matched_df.collect()] == [(5,)] * 8
    assert get_scan_metric(matched_df, "numOutputRows") < 2_500
    keys_per_file = [
        pq.read_table(tmp_path / name)["key"]
        for name in sorted(get_data_file_mtimes(tmp_path))
    ]
    assert [key.as_py() for keys in keys_per_file for key in keys] == sorted(
        list(range(1_000)) * 8
    )
