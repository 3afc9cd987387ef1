"""Join every word position in a corpus with corpus-wide counts.

Exploding to one row per position takes several times the size of the text, and the join keys are
skewed. The corpus is therefore stored as shards of a few megabytes, and the join runs on arrays:

1. Each shard pre-aggregates its keys, such as n-gram hashes, into distinct keys with counts, so it
   emits each key once regardless of frequency.
2. `count_tables` sums the counts across shards and returns the totals for each shard's keys.
3. Each shard maps the totals back to its word positions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.arrays import slice_by_budget
from cartlake.llm.count_tables import lookup_counts, build_requests, totals_from_replies
from cartlake.llm.frames import (
    byte_sizes,
    materialize,
    quoted,
    unpack_row,
    sanitize_utf8,
)

SHARD_BYTES = 4 * 2**20
# Shards are large and already compressed, so limit each Parquet row group to a few of them.
_SHARD_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": SHARD_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class Shard:
    """A batch of complete documents within a task, with the replies to its count requests."""

    number: int
    documents: pa.Table
    replies: pa.Table | None = None

    @property
    def texts(self) -> pa.ChunkedArray:
        """The text of each document."""
        return self.documents["text"]

    def request(
        self, topic: int, keys: np.ndarray, counted_keys: np.ndarray, n_buckets: int
    ) -> pa.Table:
        """Build `REQUEST_SCHEMA` rows that look up `keys` and add `counted_keys` to the totals.

        `counted_keys` is a subset of `keys`. Keys are uniformly distributed hashes, either 64-bit
        integers or byte strings of a multiple of that width. Each topic is a separate count table.
        """
        unique_keys, _ = np.unique(keys, return_counts=True)
        counts = lookup_counts(
            unique_keys, *np.unique(counted_keys, return_counts=True)
        )
        return build_requests(topic, self.number, unique_keys, counts, n_buckets)

    def totals(self, topic: int, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each key. `keys` must match the keys of the request."""
        return totals_from_replies(
            keys, self.replies.filter(pc.equal(self.replies["topic"], topic))
        )


@dataclass(frozen=True)
class ShardedCorpus:
    """Documents materialized to shared storage, so every pass and retry reads the same shards."""

    shards: DataFrame
    count: int
    document_schema: StructType
    text_col: str

    @classmethod
    def of(cls, docs: DataFrame, text_col: str, shard_bytes: int = SHARD_BYTES) -> Self:
        """Store all rows and columns of `docs` as shards, without shuffling or relying on ids."""
        row_without_text = struct("*").withField(
            quoted(text_col), lit(None).cast("string")
        )
        documents = docs.select(
            sanitize_utf8(text_col).alias("text"), row_without_text.alias("row")
        )
        # Spark passes timestamps in the session time zone, but only accepts them back in UTC.
        utc_schema = to_arrow_schema(documents.schema)

        def serialize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch_by_size(batches, shard_bytes):
                yield pa.record_batch({"payload": [_serialize(table.cast(utc_schema))]})

        payloads = documents.mapInArrow(serialize_shards, "payload BINARY")
        with_shard_id = payloads.withColumn("shard", monotonically_increasing_id())
        shards = materialize(with_shard_id, _SHARD_WRITE_OPTIONS)
        return cls(shards, shards.count(), documents.schema, text_col)

    def map(
        self,
        func: Callable[[Shard], pa.Table],
        schema: StructType | str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each shard, cogrouped with its rows of `replies` if provided."""

        def apply_without_replies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, payload in zip(batch["shard"], batch["payload"]):
                    yield from func(
                        Shard(shard_id.as_py(), _deserialize(payload))
                    ).to_batches()

        def apply_with_replies(
            shard_table: pa.Table, shard_replies: pa.Table
        ) -> pa.Table:
            documents = _deserialize(shard_table["payload"][0])
            return func(
                Shard(shard_table["shard"][0].as_py(), documents, shard_replies)
            )

        if replies is None:
            return self.shards.mapInArrow(apply_without_replies, schema)
        cogrouped = self.shards.groupBy("shard").cogroup(replies.groupBy("shard"))
        return cogrouped.applyInArrow(apply_with_replies, schema)

    def annotate(
        self, func: Callable[[Shard], dict], schema: str, replies: DataFrame
    ) -> DataFrame:
        """Return the original rows with the columns in `schema` added or replaced.

        `func` returns those columns keyed by name, plus `text` if it modifies the texts.
        """

        def annotate_shard(shard: Shard) -> pa.Table:
            return pa.table(
                {"text": shard.texts, "row": shard.documents["row"]} | func(shard)
            )

        fields = StructType.fromDDL(schema)
        results = self.map(
            annotate_shard, StructType([*self.document_schema, *fields]), replies
        )
        new_columns = {name: col(name) for name in fields.names}
        return unpack_row(results, **{self.text_col: col("text")} | new_columns)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches of documents into tables of about `target_bytes` each."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        row_sizes = byte_sizes(table["text"]) + table["row"].nbytes // len(table)
        *full_slices, last_slice = slice_by_budget(row_sizes, target_bytes)
        yield from (table[row_slice] for row_slice in full_slices)
        pending = table[last_slice].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _serialize(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize(payload: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
