"""Physical data layout: file statistics, compaction, bucketing and clustering."""

import logging
import re
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from cartlake.functions.text import percent_decode
from cartlake.sources.filesystem import limit_listing_parallelism
from cartlake.sources.parquet import read_parquet, store
from cartlake.sources.workspace import resolve_output_path

logger = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark names a bucket's files `part-<task>-<id>_<bucket>.c000...`.
_BUCKET_ID_SQL = (
    "int(substring_index(substring_index(_metadata.file_name, '.', 1), '_', -1))"
)


def get_file_stats(spark: SparkSession, path: str, per: str | None = None) -> DataFrame:
    """Return `files_cnt` and `size_bytes` for a dataset without opening its data files.

    `per` is a DDL string of partition columns to group by, such as `order_date DATE`.
    """
    with limit_listing_parallelism(spark):
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    partition_columns = (
        [_parse_partition_value(field) for field in StructType.fromDDL(per)]
        if per
        else []
    )
    return files.groupBy(*partition_columns).agg(
        count("*").alias("files_cnt"), zeroifnull(F.sum("length")).alias("size_bytes")
    )


def _parse_partition_value(field: StructField) -> Column:
    encoded_value = regexp_extract("path", f"/{re.escape(field.name)}=([^/]*)/", 1)
    value = nullif(percent_decode(encoded_value), lit(_NULL_PARTITION))
    return value.cast(field.dataType).alias(field.name)


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
    max_files: int | None = None,
) -> DataFrame:
    """Copy a Parquet dataset into fewer, larger files and return the compacted copy.

    By default adaptive query execution sizes the files, so their count scales with the data.
    `max_files` caps it for an unpartitioned dataset. The source is left intact for active readers.
    """
    if PurePosixPath(source).is_relative_to(target) or PurePosixPath(
        target
    ).is_relative_to(source):
        raise ValueError("The compacted copy must lie apart from its source")
    if partition_by and max_files:
        raise ValueError("max_files applies to unpartitioned datasets only")
    df = read_parquet(spark, source, schema)
    if not partition_by:
        df = df.coalesce(max_files) if max_files else df.hint("rebalance")
    compacted_df = store(df, target, partition_by)
    for path in (source, target):
        logger.info(
            "%s has %d files of %d bytes in all",
            path,
            *get_file_stats(spark, path).first(),
        )
    return compacted_df


def write_bucketed(
    df: DataFrame, table_name: str, key: str, num_buckets: int, path: str | None = None
) -> DataFrame:
    """Write `df` as a catalog table bucketed by `key`, overwriting any existing table.

    Each task writes its own file per bucket, so a hot key is not shuffled into one task. Returns
    the rows with a `bucket` column, read directly from the files because a bucketed table scan
    may be limited to one task per bucket.
    """
    spark = df.sparkSession
    path = resolve_output_path(spark, path)
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", "overwrite", path=path
    )
    return read_parquet(spark, path, df.schema).withColumn(
        "bucket", expr(_BUCKET_ID_SQL)
    )


def read_bucket_by_key(
    bucketed_df: DataFrame, key: str, value: int | str, num_buckets: int
) -> DataFrame:
    """Look up a key in the output of `write_bucketed`, scanning only its bucket's files."""
    key_value = lit(value).cast(bucketed_df.schema[key].dataType)
    in_bucket = col("bucket") == pmod(F.hash(key_value), num_buckets)
    return bucketed_df.filter(in_bucket & (col(key) == key_value))


def write_clustered(
    df: DataFrame,
    keys: Sequence[str],
    path: str | None = None,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Write `df` sorted by `keys`, so lookups can skip most row groups using min/max statistics.

    The `tiebreakers` columns spread rows with the same key across files and are not written.
    """
    sorted_df = (
        df.repartitionByRange(*keys, *tiebreakers)
        .drop(*tiebreakers)
        .sortWithinPartitions(*keys)
    )
    return store(sorted_df, path)
