"""Data quality checks and a quality gate that blocks publishing when they fail.

A check is a named aggregate that counts violations, so all checks on a table share one scan.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    zeroifnull,
)


class Check(NamedTuple):
    """A named aggregate expression that counts violations."""

    name: str
    violations: Column


class QualityError(RuntimeError):
    """Raised when quality checks fail. `failures` maps check names to violation counts."""

    def __init__(self, failures: dict[str, int]) -> None:
        details = ", ".join(
            f"{name} ({count})" for name, count in sorted(failures.items())
        )
        super().__init__(f"Quality checks failed: {details}")
        self.failures = failures


def never(name: str, condition: Column) -> Check:
    """Check that no row matches the condition."""
    return Check(name, count_if(condition))


def not_null(name: str, columns: Sequence[str]) -> Check:
    """Check that none of the columns contain nulls."""
    return never(name, reduce(or_, map(isnull, columns)))


def not_negative(name: str, column: str) -> Check:
    """Check that no value is negative; zeros and nulls pass."""
    return never(name, col(column) < 0)


def unique(name: str, keys: Sequence[str]) -> Check:
    """Check that keys are unique. As in a SQL UNIQUE constraint, keys with a null are ignored."""
    return Check(name, call_function("count", *keys) - count_distinct(*keys))


def not_empty(name: str, counting: Column | None = None) -> Check:
    """Check that at least one row exists, or that at least one matches `counting` if given."""
    row_count = F.count("*") if counting is None else count_if(counting)
    return Check(name, (row_count == 0).cast("bigint"))


def no_orphans(name: str) -> Check:
    """Check that `joins.find_orphan_keys` found nothing; each orphaned fact row is a violation."""
    return Check(name, zeroifnull(F.sum("rows_cnt")))


def count_violations(
    df: DataFrame, checks: Sequence[Check], per: Sequence[str] = ()
) -> DataFrame:
    """Return one row (`check_name`, `violations`) per check, optionally grouped by `per`."""
    counts = df.groupBy(*per).agg(
        *(check.violations.alias(check.name) for check in checks)
    )
    return counts.unpivot(
        list(per), [check.name for check in checks], "check_name", "violations"
    )


def with_status(counts: DataFrame) -> DataFrame:
    """Add a `status` column: `OK` if `violations` is 0, otherwise `FAILED`."""
    return counts.withColumn("status", expr("IF(violations = 0, 'OK', 'FAILED')"))


def evaluate(
    df: DataFrame, checks: Sequence[Check], per: Sequence[str] = ()
) -> DataFrame:
    """Build a quality report with the violation count and status of each check."""
    return with_status(count_violations(df, checks, per))


def failures(report: DataFrame) -> dict[str, int]:
    """Collect a report with one row per check and return the violation counts of failed checks."""
    return {
        row.check_name: row.violations for row in report.collect() if row.violations
    }


def enforce_checks(report: DataFrame) -> None:
    """Collect a report and raise `QualityError` if any check fails."""
    if failed_checks := failures(report):
        raise QualityError(failed_checks)


def compare_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return a summary row with each table's total row count and unmatched row count.

    All columns are compared with null-safe equality, and duplicates are counted individually.
    """
    row = struct(*first.columns).alias("row")
    tagged = first.select(row, lit(True).alias("is_first")).unionByName(
        second.select(row, lit(False).alias("is_first"))
    )
    row_counts = tagged.groupBy("row").agg(
        expr("count_if(is_first) AS in_first"),
        expr("count_if(NOT is_first) AS in_second"),
    )
    return row_counts.selectExpr(
        "sum(in_first) AS rows_first",
        "sum(in_second) AS rows_second",
        "sum(greatest(in_first - in_second, 0)) AS only_first",
        "sum(greatest(in_second - in_first, 0)) AS only_second",
    ).fillna(0)
