"""Read and write RFC 4180 CSV with a header row. A path may be a file or a directory of part files.

By default each record is one line. Lines may end in LF or CRLF, blank lines are skipped, and files
are splittable. With `multi_line`, quoted fields may contain line breaks, records must end in LF,
and each file is read by a single task. Use that mode for `write_csv` output to round-trip commas,
quotes, leading and trailing whitespace, line breaks and microsecond precision.
"""

import uuid
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StructField, StructType

from cartlake.functions.text import parse_bigint
from cartlake.sources.compression import COMPRESSED_TEXT_OPTIONS
from cartlake.sources.filesystem import exists
from cartlake.sources.parquet import rebalance_for_write

_DIALECT_OPTIONS = {"header": True, "escape": '"'}
_MULTI_LINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
# With a null sentinel absent from the data, an empty field is null but `""` stays an empty string.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": uuid.uuid4().hex}


def write_csv(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write a directory of CSV part files, optionally compressed, overwriting existing output."""
    writer = rebalance_for_write(table, partition_by).write.options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        compression="none",
        lineSep=_MULTI_LINE_OPTIONS["lineSep"],
        **_DIALECT_OPTIONS,
    )
    if compressed:
        writer = writer.options(**COMPRESSED_TEXT_OPTIONS)
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a strict schema; a mismatched header or malformed value fails the scan."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = _build_reader(spark, paths, multi_line).options(
        mode="FAILFAST", **_KEEP_EMPTY_STRING_OPTIONS
    )
    return reader.schema(schema).csv(paths)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv` losslessly."""
    return read_csv(spark, path, schema, multi_line=True)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with schema inference, treating empty strings as null and dropping repeated headers.

    `text_columns` are exempt from inference, which would turn a name such as `007` into 7.
    """
    inferred_schema = (
        _build_reader(spark, [path], multi_line).csv(path, inferSchema=True).schema
    )
    raw_df = _drop_repeated_headers(_build_reader(spark, [path], multi_line).csv(path))
    typed_columns = {
        field.name: raw_df[index].try_cast(field.dataType)
        for index, field in enumerate(inferred_schema)
        if field.name not in text_columns
    }
    return raw_df.withColumns(typed_columns)


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: str,
    optional: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a dirty export from another system and conform it to a schema.

    Columns are matched by name, repeated headers are dropped, values that cannot be cast become
    null, and integers may be formatted as `123.0`. Missing `optional` columns are filled with
    nulls.
    """
    reader = _build_reader(spark, [path], multi_line).options(
        **_KEEP_EMPTY_STRING_OPTIONS
    )
    raw_df = _drop_repeated_headers(reader.csv(path))
    target_schema = StructType.fromDDL(schema)
    missing_columns = set(target_schema.names) - set(raw_df.columns)
    if missing_required := sorted(missing_columns - set(optional)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing_required)}")
    raw_df = raw_df.withColumns(
        {name: lit(None).cast("string") for name in missing_columns}
    )
    return raw_df.select(*map(_cast_to_field_type, target_schema))


def _cast_to_field_type(field: StructField) -> Column:
    is_integer = isinstance(field.dataType, IntegralType)
    value = parse_bigint(field.name) if is_integer else col(field.name)
    return value.try_cast(field.dataType).alias(field.name)


def _drop_repeated_headers(raw_df: DataFrame) -> DataFrame:
    """Drop repeated header rows left by concatenating CSV files."""
    header_matches = (
        raw_df[index].eqNullSafe(name) for index, name in enumerate(raw_df.columns)
    )
    return raw_df.filter(~reduce(and_, header_matches, lit(True)))


def _build_reader(
    spark: SparkSession, paths: list[str], multi_line: bool
) -> DataFrameReader:
    if missing := [path for path in paths if not exists(spark, path)]:
        raise FileNotFoundError(f"Input file not found: {', '.join(missing)}")
    return spark.read.options(
        enforceSchema=False,
        **_DIALECT_OPTIONS,
        **_MULTI_LINE_OPTIONS if multi_line else {},
    )
