"""JSON Lines I/O. Structs become nested objects, and nulls stay distinct from empty strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.compression import COMPRESSED_TEXT_OPTIONS
from cartlake.sources.parquet import rebalance_for_write


def write_json_lines(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    compressed: bool = False,
) -> None:
    """Write JSON Lines files, optionally compressed, overwriting existing output by default."""
    writer = rebalance_for_write(table, partition_by).write.options(
        partitionOverwriteMode="static",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    if compressed:
        writer = writer.options(**COMPRESSED_TEXT_OPTIONS)
    writer.partitionBy(*partition_by).json(path, mode=mode)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema; a malformed record fails the scan."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
