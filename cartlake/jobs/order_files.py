"""Ingest raw order export files into bronze unchanged and parse their lines into typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from cartlake.functions.evaluation import prevent_filter_pushdown
from cartlake.functions.text import split_csv_fields, unquote, parse_bigint
from cartlake.functions.times import parse_local_time
from cartlake.plans.shop import ORDER_COLUMNS
from cartlake.sources.lineage import with_lineage
from cartlake.sources.parquet import read_parquet, replace_partitions
from cartlake.sources.raw_lines import read_raw_lines, write_raw_lines
from cartlake.sources.tables import read_table
from cartlake.sources.workspace import Workspace

FIELDS = ("order_id", "user_id", "order_ts", "status", "payment_method")

_USER_ID_PATTERN = r"\A\d{1,18}(?:\.0+)?\z"


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and header lines."""
    return lines_df.filter(~col("line").isin("", ",".join(FIELDS)))


def land_order_files(
    spark: SparkSession, raw_dir: str, bronze_dir: str, line_break: str | None = None
) -> DataFrame:
    """Write all data lines in `raw_dir` to bronze with lineage columns and return the bronze table.

    Bronze is partitioned by source file, so reloading a file overwrites only its own partition.
    """
    lines_df = filter_data_lines(read_raw_lines(spark, raw_dir, line_break))
    bronze_df = with_lineage(lines_df, source="file_name").selectExpr(
        "source_file", "line AS raw_line", "ingested_at", "load_date"
    )
    replace_partitions(bronze_df, bronze_dir, ["source_file"])
    return read_parquet(spark, bronze_dir, bronze_df.schema)


def bronze_csv_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `land_order_files` on the archived export files and return the bronze table."""
    workspace = Workspace(spark)
    write_raw_lines(
        read_table(spark, data_dir, "order_csv_lines"), workspace.path("raw")
    )
    return land_order_files(
        spark, workspace.path("raw"), workspace.path("bronze"), line_break="\n"
    )


DATA_LINES_SQL = """
SELECT file_name AS source_file, line AS raw_line FROM order_csv_lines
WHERE line NOT IN ('', 'order_id,user_id,order_ts,status,payment_method')
"""


def with_order_fields(lines_df: DataFrame, line_column: str) -> DataFrame:
    """Add the five typed order fields and `text`, a struct of their strings (null if malformed).

    Values that cannot be parsed become null. `order_date` is derived from `order_ts`.
    """
    split_df = lines_df.withColumn(
        "text", prevent_filter_pushdown(split_csv_fields(line_column, len(FIELDS)))
    )
    raw_fields = col("text")
    fields_struct = struct(
        *(unquote(raw_fields[index]).alias(name) for index, name in enumerate(FIELDS))
    )
    fields_df = split_df.withColumn(
        "text", when(raw_fields.isNotNull(), fields_struct)
    ).select("*", "text.*")
    user_id = when(col("user_id").rlike(_USER_ID_PATTERN), parse_bigint("user_id"))
    parsed_df = fields_df.withColumns(
        {"user_id": user_id, "order_ts": parse_local_time("order_ts")}
    )
    return parsed_df.withColumn("order_date", col("order_ts").cast("date"))


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse rows of `file_name` and `line` into typed orders. Bad records never fail the job.

    Lines without exactly five fields have `error` set to `malformed` and all fields null.
    Unparseable values become null, with error `bad_user_id` (checked first) or `bad_order_ts`.
    """
    return with_order_fields(filter_data_lines(lines_df), "line").selectExpr(
        "file_name AS source_file",
        *ORDER_COLUMNS,
        """CASE WHEN text IS NULL THEN 'malformed'
                WHEN text.user_id IS NOT NULL AND user_id IS NULL THEN 'bad_user_id'
                WHEN text.order_ts IS NOT NULL AND order_ts IS NULL THEN 'bad_order_ts'
           END AS error""",
    )


def conform_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived export files with `parse_order_lines`."""
    return parse_order_lines(read_table(spark, data_dir, "order_csv_lines"))


TYPED_ORDER_LINES_SQL = r"""
WITH split AS (
    SELECT file_name AS source_file, line AS raw_line, '("(?:[^"]|"")*"|[^,"][^,]*|)' AS field,
           '^' || field || repeat(',' || field, 4) || '$' AS record,
           regexp_matches(line, record) AS is_sound,
           [regexp_extract(line, record, 1), regexp_extract(line, record, 2),
            regexp_extract(line, record, 3), regexp_extract(line, record, 4),
            regexp_extract(line, record, 5)] AS quoted
    FROM order_csv_lines
    WHERE line NOT IN ('', 'order_id,user_id,order_ts,status,payment_method')
),
texts AS (
    SELECT *, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN quoted] AS f
    FROM split
),
typed AS (
    SELECT *, f[1] AS order_id,
           try_cast(regexp_extract(f[2], '^(\d{1,18})(\.0+)?$', 1) AS BIGINT) AS user_id,
           CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS order_ts,
           order_ts::DATE AS order_date, f[4] AS status, f[5] AS payment_method
    FROM texts
)"""

PARSED_ORDER_LINES_SQL = f"""{TYPED_ORDER_LINES_SQL}
SELECT source_file, order_id, user_id, order_ts, order_date, status, payment_method,
       CASE WHEN NOT is_sound THEN 'malformed'
            WHEN f[2] IS NOT NULL AND user_id IS NULL THEN 'bad_user_id'
            WHEN f[3] IS NOT NULL AND order_ts IS NULL THEN 'bad_order_ts' END AS error
FROM typed
"""
