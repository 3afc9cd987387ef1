"""Read and write raw text files as DataFrames of `file_name` and `line`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from cartlake.functions.text import percent_decode
from cartlake.sources.parquet import rebalance_for_write


def write_raw_lines(lines: DataFrame, path: str) -> None:
    """Write a DataFrame of `file_name`, `line_no` and `line` as text files.

    Each file becomes a `file_name=<name>` partition so that large files can be written in
    parallel. Lines are sorted within each part file. A line starting with U+FEFF is prefixed with
    a newline, since readers would strip it as a byte order mark at the start of a part file.
    """
    sorted_lines = rebalance_for_write(lines, ["file_name"]).sortWithinPartitions(
        "file_name", "line_no"
    )
    line = col("line")
    bom_safe_line = when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(
        line
    )
    sorted_lines.select("file_name", bom_safe_line.alias("line")).write.partitionBy(
        "file_name"
    ).text(path)


def read_raw_lines(
    spark: SparkSession, path: str, line_break: str | None = None
) -> DataFrame:
    """Read a directory of plain text files or the output of `write_raw_lines`.

    Lines are split on LF, CR or CRLF unless `line_break` specifies a separator.
    """
    lines = spark.read.text(path, lineSep=line_break)
    if "file_name" not in lines.columns:
        file_name = percent_decode("_metadata.file_name")
        return lines.select(file_name, "value").toDF("file_name", "line")
    partitioned_df = spark.read.schema("line STRING, file_name STRING").text(
        path, lineSep=line_break
    )
    return partitioned_df.select("file_name", "line")
