"""Incremental load of daily transaction files from the raw layer to the processed layer.

Raw data for a date is either a `transactions_<day>.csv` file or a `file_date=<day>` directory of
part files. Dates are independent, so they can be reloaded, backfilled, or loaded in any order.
"""

import logging
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    lit,
    regexp_extract,
    zeroifnull,
)

from cartlake.functions.text import parse_bigint
from cartlake.operators import quality
from cartlake.operators.dedup import get_earliest_records
from cartlake.session import cached
from cartlake.sources.csv_files import read_csv, write_csv
from cartlake.sources.filesystem import list_child_names, exists
from cartlake.sources.parquet import read_parquet, replace_partitions, store
from cartlake.sources.tables import literal_table, read_table
from cartlake.sources.workspace import Workspace

logger = logging.getLogger(__name__)

RAW_RETENTION_DAYS = 14

# Read user_id as a string: files with missing user ids format the remaining ones as `123.0`.
_FILE_SCHEMA = (
    "transaction_id STRING, user_id STRING, amount DOUBLE, currency STRING, "
    "event_time TIMESTAMP_NTZ"
)
_PROCESSED_SCHEMA = (
    "file_date DATE, transaction_id STRING, user_id BIGINT, amount DOUBLE, currency STRING, "
    "event_time TIMESTAMP_NTZ"
)
_FILE_DATE_PATTERN = r"(?:transactions_|file_date=)(\d{4}-\d\d-\d\d)(?:\.csv)?"
_IS_VALID = "transaction_id IS NOT NULL AND (amount IS NULL OR amount >= 0)"


@dataclass
class LoadReport:
    """The load outcome for each requested date."""

    loaded: list[date] = field(default_factory=list)
    missing: list[date] = field(default_factory=list)
    rejected: dict[date, list[str]] = field(default_factory=dict)
    failed: dict[date, str] = field(default_factory=dict)
    expired: list[date] = field(default_factory=list)


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def list_raw_files(spark: SparkSession, raw_dir: str) -> dict[date, str]:
    """Return a mapping from each file date to its raw data path."""
    matches = (
        re.fullmatch(_FILE_DATE_PATTERN, name)
        for name in list_child_names(spark, raw_dir)
    )
    return {
        date.fromisoformat(match[1]): f"{raw_dir}/{match[0]}"
        for match in matches
        if match
    }


def write_raw(transactions: DataFrame, raw_dir: str) -> None:
    """Write transactions to the raw layer as CSV, partitioned by `file_date`."""
    write_csv(transactions, raw_dir, ["file_date"])


def read_raw(
    spark: SparkSession, files: Mapping[date, str], multi_line: bool = False
) -> DataFrame:
    """Read the given files from `list_raw_files`, deriving `file_date` from each path.

    Malformed values fail the scan. Nulls are valid here, so coercing to null would hide bad data.
    """
    file_date = regexp_extract(
        "_metadata.file_path", f".*/{_FILE_DATE_PATTERN}", 1
    ).cast("date")
    raise_if_not_null = expr(
        "IF(user_id IS NULL, NULL, raise_error('Not a user id: ' || user_id))"
    )
    raw_df = read_csv(spark, list(files.values()), _FILE_SCHEMA, multi_line)
    dated_df = raw_df.select(file_date.alias("file_date"), "*")
    return dated_df.withColumn(
        "user_id", coalesce(parse_bigint("user_id"), raise_if_not_null)
    )


def read_processed(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the processed layer, or return an empty DataFrame if nothing has been published."""
    if not exists(spark, processed_dir):
        return literal_table(spark, [], _PROCESSED_SCHEMA)
    return read_parquet(spark, processed_dir, _PROCESSED_SCHEMA)


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null id or negative amount, then deduplicate by file date and id.

    Duplicates can differ, so invalid rows are dropped first and all value columns break ties.
    """
    keys = ["file_date", "transaction_id"]
    return get_earliest_records(
        raw_df.filter(_IS_VALID), keys, ["event_time", "user_id", "amount", "currency"]
    )


def check_days(transactions: DataFrame) -> DataFrame:
    """Evaluate the four transaction quality checks for each `file_date` that has rows."""
    checks = [
        quality.not_null("id_not_null", ["transaction_id"]),
        quality.unique("id_unique", ["transaction_id"]),
        quality.not_negative("amount_not_negative", "amount"),
        quality.not_empty("output_not_empty", counting=expr(_IS_VALID)),
    ]
    return quality.evaluate(transactions, checks, per=["file_date"])


def load_days(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    days: Iterable[date],
    max_retries: int = 2,
    multi_line: bool = False,
) -> LoadReport:
    """Clean, validate and publish the given dates, overwriting only their partitions.

    All dates load in one Spark job. If it fails, each is retried separately up to `max_retries`
    times, so one unreadable file does not block the rest. Dates without a file are skipped.
    """
    available_files, days = list_raw_files(spark, raw_dir), sorted(set(days))
    files = {day: available_files[day] for day in days if day in available_files}
    report = LoadReport(missing=[day for day in days if day not in files])

    def try_load_batch(batch: Mapping[date, str]) -> None:
        try:
            report.rejected |= _publish_valid_days(
                read_raw(spark, batch, multi_line), batch, processed_dir
            )
        except (PySparkException, Py4JJavaError) as error:
            logger.warning("Loading %d days failed", len(batch), exc_info=error)
            report.failed |= dict.fromkeys(batch, str(error))
        else:
            report.failed = {
                day: reason for day, reason in report.failed.items() if day not in batch
            }

    if files:
        try_load_batch(files)
    for _ in range(max_retries):
        for day in list(report.failed):
            try_load_batch({day: files[day]})

    report.loaded = sorted(files.keys() - report.rejected.keys() - report.failed.keys())
    for day, failed_checks in report.rejected.items():
        logger.error(
            "%s was not published; it failed %s", day, ", ".join(failed_checks)
        )
    for day in report.failed:
        logger.error("%s could not be loaded after %d retries", day, max_retries)
    return report


def _publish_valid_days(
    raw_df: DataFrame, days: Collection[date], processed_dir: str
) -> dict[date, list[str]]:
    """Write the partitions that pass validation and return failed check names by rejected date."""
    cleaned_df = clean_transactions(raw_df)
    with cached(cleaned_df):
        failed_checks = collect_list(expr("IF(violations > 0, check_name, NULL)"))
        failures_by_day = dict(
            check_days(cleaned_df).groupBy("file_date").agg(failed_checks).collect()
        )
        failures_by_day = {
            day: failures_by_day.get(day, ["output_not_empty"]) for day in days
        }
        is_valid_day = col("file_date").isin(
            [day for day in days if not failures_by_day[day]]
        )
        replace_partitions(
            cleaned_df.filter(is_valid_day), processed_dir, ["file_date"]
        )
    return {
        day: sorted(failures) for day, failures in failures_by_day.items() if failures
    }


def expire_raw(
    files: Mapping[date, str],
    as_of: date,
    remove: Callable[[str], None] | None = None,
    retention_days: int = RAW_RETENTION_DAYS,
) -> list[date]:
    """Return the dates in `files` that are more than `retention_days` before `as_of`.

    Each expired path is passed to `remove`. Raw files are owned by the upstream producer, so the
    owner must supply the delete callback. Without it, expired dates are only reported.
    """
    expired_days = sorted(day for day in files if (as_of - day).days > retention_days)
    for day in expired_days:
        logger.info("Raw data of %s has expired: %s", day, files[day])
        if remove:
            remove(files[day])
    return expired_days


def run_daily_load(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    days: Iterable[date],
    remove: Callable[[str], None] | None = None,
    multi_line: bool = False,
) -> LoadReport:
    """Run `load_days`, then `expire_raw` as of the latest date, retaining files that failed to load."""
    days = list(days)
    report = load_days(spark, raw_dir, processed_dir, days, multi_line=multi_line)
    if days:
        files = list_raw_files(spark, raw_dir)
        expiry_candidates = {
            day: path for day, path in files.items() if day not in report.failed
        }
        report.expired = expire_raw(expiry_candidates, max(days), remove)
    return report


def _land_raw_copy(spark: SparkSession, data_dir: str) -> tuple[Workspace, str]:
    """Copy the source transactions to a workspace raw layer, where files are safe to delete."""
    workspace = Workspace(spark)
    raw_dir = workspace.path("raw")
    write_raw(read_table(spark, data_dir, "daily_transactions"), raw_dir)
    return workspace, raw_dir


def daily_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for all source transaction dates and return the processed layer."""
    workspace, raw_dir = _land_raw_copy(spark, data_dir)
    processed_dir = workspace.path("processed")
    if files := list_raw_files(spark, raw_dir):
        days = days_between(min(files), max(files))
        run_daily_load(
            spark, raw_dir, processed_dir, days, workspace.remove, multi_line=True
        )
    return read_processed(spark, processed_dir)


PROCESSED_TRANSACTIONS_SQL = """
SELECT file_date, * EXCLUDE (file_date) FROM daily_transactions
WHERE transaction_id IS NOT NULL AND coalesce(amount, 0) >= 0
QUALIFY row_number() OVER (
    PARTITION BY file_date, transaction_id
    ORDER BY event_time, user_id NULLS LAST, amount NULLS LAST, currency
) = 1
"""


def transaction_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `check_days` on the raw transactions to report quality violations per input file."""
    return check_days(read_table(spark, data_dir, "daily_transactions"))


TRANSACTION_FILE_CHECKS_SQL = """
WITH checks AS (
    SELECT file_date,
           unnest(['id_not_null', 'id_unique', 'amount_not_negative', 'output_not_empty'])
               AS check_name,
           unnest([count(*) - count(transaction_id),
                   count(transaction_id) - count(DISTINCT transaction_id),
                   count(*) FILTER (amount < 0),
                   bool_and(transaction_id IS NULL OR coalesce(amount < 0, false))::BIGINT])
               AS violations
    FROM daily_transactions GROUP BY file_date
)
SELECT *, if(violations = 0, 'OK', 'FAILED') AS status FROM checks
"""


def raw_retention(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Run `expire_raw` on a copy of the transactions and return daily row counts before and after.

    `as_of` defaults to the latest file date.
    """
    workspace, raw_dir = _land_raw_copy(spark, data_dir)
    files = list_raw_files(spark, raw_dir)
    as_of = as_of or max(files, default=date.today())

    def count_rows_by_date(count_column: str) -> DataFrame:
        raw_df = read_raw(spark, list_raw_files(spark, raw_dir), multi_line=True)
        return raw_df.groupBy("file_date").agg(count("*").alias(count_column))

    counts_before_df = store(
        count_rows_by_date("rows_before"), workspace.path("rows_before")
    )
    expired_days = expire_raw(files, as_of, workspace.remove)
    return counts_before_df.join(
        count_rows_by_date("rows_after"), "file_date", "left"
    ).select(
        "file_date",
        datediff(lit(as_of), "file_date").alias("age_days"),
        col("file_date").isin(expired_days).alias("expired"),
        "rows_before",
        zeroifnull("rows_after").alias("rows_after"),
    )


RAW_RETENTION_SQL = """
SELECT file_date, (max(file_date) OVER () - file_date)::INT AS age_days, age_days > 14 AS expired,
       count(*) AS rows_before, if(expired, 0, rows_before) AS rows_after
FROM daily_transactions GROUP BY file_date
"""
