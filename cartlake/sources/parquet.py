"""Read and write Parquet datasets, with optional partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.filesystem import limit_listing_parallelism
from cartlake.sources.workspace import resolve_output_path


def rebalance_for_write(
    table: DataFrame, partition_by: Sequence[str], is_mart: bool = False
) -> DataFrame:
    """Shuffle rows by output partition so that each is written as a few well-sized files.

    The rebalance hint lets adaptive query execution split a skewed partition across many tasks.
    Marts have the opposite problem: their partitions are so small that they would be coalesced
    into one task and written sequentially, so they are repartitioned across all cores instead.
    """
    if is_mart and partition_by:
        return table.repartition(
            table.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return table.hint("rebalance", *partition_by) if is_mart or partition_by else table


def write_parquet(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    is_mart: bool = False,
) -> None:
    """Write a Parquet dataset, overwriting all existing data by default.

    Set `is_mart` for aggregate tables to keep the file count low; see `rebalance_for_write`.
    """
    writer = rebalance_for_write(table, partition_by, is_mart).write.partitionBy(
        *partition_by
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, mode)


def replace_partitions(
    table: DataFrame, path: str, partition_by: Sequence[str], is_mart: bool = False
) -> None:
    """Overwrite only the partitions present in `table` (dynamic partition overwrite).

    Spark stages the new files and swaps in each partition after all tasks succeed, so a failed
    run leaves no partially written partitions.
    """
    writer = rebalance_for_write(table, partition_by, is_mart).write.partitionBy(
        *partition_by
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, "overwrite")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet dataset with an explicit schema, returning columns in schema order.

    An explicit schema preserves partition values such as `007` as strings and allows an empty
    partitioned dataset to be read.
    """
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with limit_listing_parallelism(spark):
        return spark.read.schema(read_schema).parquet(path).select(*read_schema.names)


def store(
    table: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    is_mart: bool = False,
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    If no path is given, the data is written to a new workspace.
    """
    spark = table.sparkSession
    path = resolve_output_path(spark, path)
    write_parquet(table, path, partition_by, is_mart=is_mart)
    return read_parquet(spark, path, table.schema)


def write_batch(table: DataFrame, path: str, batch_name: str) -> None:
    """Add or overwrite one named batch of a dataset. Batches may have different columns."""
    write_parquet(table, f"{path}/batch={batch_name}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all batches with a merged schema and a `batch` column. Missing columns are null."""
    merged_schema = (
        spark.read.option("mergeSchema", True).parquet(path).drop("batch").schema
    )
    return read_parquet(spark, path, merged_schema.add("batch", "string"))
