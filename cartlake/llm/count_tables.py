"""Aggregate key counts across shards into hash-partitioned count tables and look up the totals.

Each shard splits its distinct keys by hash range and sends one request row per range to a bucket.
The bucket sums the counts into its partition of the count table, joins the requested keys against
it, and returns the totals in request order.

A hot key would send its bucket a row from every shard. To limit this skew, when there are more
than `FAN_IN` shards they are hashed into regions of about that size. Each region pre-aggregates
its counts, then requests the totals as a single shard would, using finer hash ranges. At any
scale, a task therefore holds about one shard's worth of keys in at most about `FAN_IN` rows, and
the totals are unchanged.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from cartlake.llm.arrays import sizes_to_offsets
from cartlake.llm.frames import materialize
from cartlake.llm.words import concat_utf8

FAN_IN = 2**13
REQUEST_SCHEMA = (
    "topic INT, bucket BIGINT, shard BIGINT, keys BINARY, counts ARRAY<BIGINT>"
)
_REPLY_SCHEMA = "topic INT, bucket BIGINT, shard BIGINT, totals ARRAY<BIGINT>"


@dataclass(frozen=True)
class CountTables:
    """Count tables for `senders` shards or regions, already split into `ranges` hash ranges."""

    senders: int
    fan_in: int = FAN_IN
    ranges: int = 1

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError(
                f"A bucket must take at least two senders, not {self.fan_in}"
            )

    @property
    def buckets(self) -> int:
        """The number of hash ranges that requests are partitioned into."""
        return self.ranges * min(self.senders, self.fan_in)

    def answer(self, requests: DataFrame, key_type: str = "uint64") -> DataFrame:
        """Return a `totals` row for each `REQUEST_SCHEMA` row not flagged by `mark_no_reply`."""

        def count_and_join(bucket: pa.Table) -> pa.Table:
            batch = _BucketRequests(bucket, key_type)
            return batch.replies(lookup_counts(batch.keys, *batch.count_table()))

        if self.senders <= self.fan_in:
            replies = requests.groupBy("topic", "bucket").applyInArrow(
                count_and_join, _REPLY_SCHEMA
            )
        else:
            replies = self._through_regions(requests, key_type)
        return replies.filter("shard >= 0")

    def _through_regions(self, requests: DataFrame, key_type: str) -> DataFrame:
        region_tables = replace(
            self, senders=math.ceil(self.senders / self.fan_in), ranges=self.buckets
        )
        n_fine_buckets = region_tables.buckets

        def build_region_requests(bucket: pa.Table) -> pa.Table:
            batch = _BucketRequests(bucket, key_type)
            keys = np.sort(np.unique(batch.keys))
            counts = lookup_counts(keys, *batch.count_table())
            topic, region = (bucket[name][0].as_py() for name in ("topic", "region"))
            return build_requests(topic, region, keys, counts, n_fine_buckets)

        def build_shard_replies(bucket: pa.Table, replies: pa.Table) -> pa.Table:
            batch = _BucketRequests(bucket, key_type)
            return batch.replies(totals_from_replies(batch.keys, replies))

        region = pmod(xxhash64("shard"), lit(region_tables.senders))
        materialized_requests = materialize(requests.withColumn("region", region))
        grouped_requests = materialized_requests.groupBy("topic", "region", "bucket")
        replies = materialize(
            region_tables.answer(
                grouped_requests.applyInArrow(build_region_requests, REQUEST_SCHEMA),
                key_type,
            )
        )
        coarse_bucket = expr(f"bucket DIV {n_fine_buckets // self.buckets}")
        grouped_replies = replies.withColumn("coarse", coarse_bucket).groupBy(
            "topic", "shard", "coarse"
        )
        return grouped_requests.cogroup(grouped_replies).applyInArrow(
            build_shard_replies, _REPLY_SCHEMA
        )


def build_requests(
    topic: int, sender_id: int, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.Table:
    """Build `REQUEST_SCHEMA` rows that add `counts` to `keys` and request their totals.

    `keys` must be distinct and sorted.
    """
    bucket_ids, sizes = np.unique(
        _assign_range_buckets(keys, buckets), return_counts=True
    )
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets * keys.itemsize),
        pa.py_buffer(keys.tobytes()),
    ]
    return pa.table(
        {
            "topic": np.full(len(bucket_ids), topic, np.int32),
            "bucket": bucket_ids,
            "shard": np.full(len(bucket_ids), sender_id),
            "keys": pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }
    )


def mark_no_reply(requests: DataFrame) -> DataFrame:
    """Mark requests so they contribute their counts but receive no reply."""
    return requests.withColumn("shard", -1 - col("shard"))


def totals_from_replies(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return each key's total, given all replies to a sender that requested exactly these keys."""
    _, inverse_indices = np.unique(keys, return_inverse=True)
    return pc.list_flatten(replies.sort_by("bucket")["totals"]).to_numpy()[
        inverse_indices
    ]


def lookup_counts(
    keys: np.ndarray, table_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up each key in a sorted count table, returning 0 for missing keys."""
    if len(table_keys) == 0:
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(table_keys, keys), len(table_keys) - 1)
    return np.where(table_keys[indices] == keys, counts[indices], 0)


class _BucketRequests:
    """The requests routed to a single bucket."""

    def __init__(self, requests: pa.Table, key_type: str) -> None:
        key_bytes, byte_offsets = concat_utf8(requests["keys"])
        self.keys = np.frombuffer(key_bytes, key_type)
        self._requests = requests
        self._bounds = (byte_offsets // self.keys.itemsize).astype(np.int32)

    def count_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys with positive counts, and each key's summed count."""
        counts = pc.list_flatten(self._requests["counts"]).to_numpy()
        table_keys, inverse_indices = np.unique(
            self.keys[counts > 0], return_inverse=True
        )
        sums = np.zeros(len(table_keys), np.int64)
        np.add.at(sums, inverse_indices, counts[counts > 0])
        return table_keys, sums

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Split `totals`, which is aligned with `self.keys`, into one reply row per request."""
        routing_columns = self._requests.select(["topic", "bucket", "shard"])
        return routing_columns.append_column(
            "totals", pa.ListArray.from_arrays(self._bounds, totals)
        )


def _assign_range_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Return each key's range bucket. The mapping is monotonic, so it preserves sort order."""
    prefixes = (
        keys if keys.dtype == np.uint64 else keys.view(">u8")[:: keys.itemsize // 8]
    )
    return ((prefixes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
