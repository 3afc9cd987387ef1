"""Append-only tables registered in the session catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class CatalogTable:
    """The catalog table `<namespace>.<name>`, stored under `location`.

    Each write creates a snapshot. Rows are tagged with its `snapshot_no`, and the
    `<name>_snapshots` table logs its operation and commit time.
    """

    spark: SparkSession
    namespace: str
    name: str
    location: str

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` as snapshot 0, replacing it if it exists."""
        self.spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [self.namespace])
        for table_name in (self.name, self._log_name):
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(?)", [f"{self.namespace}.{table_name}"]
            )
        self._write(df, 0, "create", "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append `df` as the next snapshot."""
        (latest_snapshot_no,) = self.snapshots().agg(F.max("snapshot_no")).first()
        self._write(df, latest_snapshot_no + 1, "append", "append")

    def read(self) -> DataFrame:
        """Read all rows. Filter on `snapshot_no` to time travel to an earlier snapshot."""
        return self.spark.table(f"{self.namespace}.{self.name}")

    def snapshots(self) -> DataFrame:
        """Return one row per snapshot with `snapshot_no`, `operation` and `committed_at`."""
        return self.spark.table(f"{self.namespace}.{self._log_name}")

    @property
    def _log_name(self) -> str:
        return f"{self.name}_snapshots"

    def _write(
        self, df: DataFrame, snapshot_no: int, operation: str, mode: str
    ) -> None:
        log_entry = self.spark.sql(
            "SELECT ? AS snapshot_no, ? AS operation, current_timestamp() AS committed_at",
            [snapshot_no, operation],
        )
        snapshot_df = df.withColumn("snapshot_no", lit(snapshot_no))
        for name, output_df in ((self.name, snapshot_df), (self._log_name, log_entry)):
            output_df.write.saveAsTable(
                f"{self.namespace}.{name}",
                "parquet",
                mode,
                path=f"{self.location}/{name}",
            )
