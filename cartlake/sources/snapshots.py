"""Versioned table snapshots for comparing data before and after a change.

Snapshots are plain Parquet datasets, not a table format, and do not support concurrent writers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit

from cartlake.operators import quality
from cartlake.sources.filesystem import exists
from cartlake.sources.parquet import read_parquet, store, write_parquet
from cartlake.sources.tables import literal_table

_HISTORY_SCHEMA = "version INT, operation STRING, rows_cnt BIGINT, comment STRING, committed_at TIMESTAMP"


@dataclass(frozen=True)
class SnapshotTable:
    """A table with full snapshots in `<path>/data` and a commit log in `<path>/history`."""

    spark: SparkSession
    path: str

    def commit(
        self,
        df: DataFrame,
        operation: str,
        comment: str,
        checks: Sequence[quality.Check] = (),
    ) -> DataFrame:
        """Commit `df` as the next version and return the stored snapshot.

        The commit record is written last, after the snapshot passes `checks`, and only committed
        versions are readable. Data left by a failed commit is therefore never visible and is
        overwritten by the next commit.
        """
        if not comment:
            raise ValueError("A commit needs a comment")
        version = len(self.versions())
        snapshot = store(df, self._data_path(version))
        if checks:
            quality.enforce_checks(quality.evaluate(snapshot, checks))
        commit_record = snapshot.select(
            lit(version).alias("version"),
            lit(operation).alias("operation"),
            count("*").alias("rows_cnt"),
            lit(comment).alias("comment"),
            current_timestamp().alias("committed_at"),
        )
        write_parquet(commit_record, self._history_path, mode="append")
        return snapshot

    def append(self, rows: DataFrame, comment: str) -> DataFrame:
        """Commit a new version with `rows` appended to the latest snapshot."""
        return self.commit(self.read().unionByName(rows), "APPEND", comment)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Raise `ValueError` if it does not exist."""
        versions = self.versions()
        if not versions:
            raise ValueError(f"{self.path} has no versions yet")
        version = versions[-1] if version is None else version
        if version not in versions:
            raise ValueError(
                f"{self.path} has no version {version}; the latest is {versions[-1]}"
            )
        return self.spark.read.parquet(self._data_path(version))

    def history(self) -> DataFrame:
        """Return one row per version with its operation, row count, comment and commit time."""
        if not exists(self.spark, self._history_path):
            return literal_table(self.spark, [], _HISTORY_SCHEMA)
        return read_parquet(self.spark, self._history_path, _HISTORY_SCHEMA)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        if not exists(self.spark, self._history_path):
            return []
        return sorted(row.version for row in self.history().select("version").collect())

    @property
    def _history_path(self) -> str:
        return f"{self.path}/history"

    def _data_path(self, version: int) -> str:
        return f"{self.path}/data/version={version}"
