"""Maintain a persistent table of the latest event per key from a stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartlake.operators.changes import get_latest_events
from cartlake.sources.filesystem import list_child_names
from cartlake.streaming.files import run_available_now

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class StateTable:
    """A merge-on-read Parquet table of the latest event per key, including deletes.

    Rewriting every key per micro-batch would scale with table size rather than batch size.
    Instead, a batch normally writes only its own latest events as a delta in `changes-<n>`.
    Every `fold_every` batches, the table is compacted into a full snapshot, alternating between
    `full-0` and `full-1`. Reads merge the latest snapshot with subsequent deltas. Superseded
    directories are reused, so their number stays bounded.
    `fold_every` must not change during the lifetime of the table.
    """

    spark: SparkSession
    path: str
    key: str
    schema: StructType
    fold_every: int = 20

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently, so that it can be replayed after a failure."""
        if batch_id in self._complete_batches():
            return
        num_compactions, delta_index = divmod(batch_id + 1, self.fold_every)
        if delta_index == 0:
            subdir = f"full-{num_compactions % 2}"
            events = events.unionByName(self._stored_events())
        else:
            subdir = f"changes-{delta_index}"
        latest_events = get_latest_events(events, self.key).withColumn(
            "batch", lit(batch_id)
        )
        writer = latest_events.write.options(**_WRITE_OPTIONS).partitionBy("batch")
        writer.parquet(f"{self.path}/{subdir}", "overwrite")

    def read(self) -> DataFrame:
        """Return the latest event per key as of the last committed batch."""
        return get_latest_events(self._stored_events(), self.key)

    def last_batch(self) -> int:
        """Return the ID of the last committed non-empty batch, or -1 if there is none."""
        return max(self._complete_batches(), default=-1)

    def _stored_events(self) -> DataFrame:
        paths = []
        for batch_id, subdir in sorted(self._complete_batches().items(), reverse=True):
            paths.append(f"{self.path}/{subdir}/batch={batch_id}")
            if subdir.startswith("full"):
                break
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _complete_batches(self) -> dict[int, str]:
        """Map the ID of each committed non-empty batch to its subdirectory."""
        batch_dirs = {}
        for subdir in list_child_names(self.spark, self.path):
            names = list_child_names(self.spark, f"{self.path}/{subdir}")
            for name in names:
                if name.startswith("batch=") and "_SUCCESS" in names:
                    batch_dirs[int(name.removeprefix("batch="))] = subdir
        return batch_dirs


def update_state(events: DataFrame, path: str, key: str) -> StateTable:
    """Upsert a stream's new flat events into the `StateTable` at `path` and return the table."""
    state = StateTable(events.sparkSession, path, key, events.schema)
    run_available_now(state.spark, events.writeStream.foreachBatch(state.apply), path)
    return state
