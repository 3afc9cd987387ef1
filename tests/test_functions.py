import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, transform

from cartlake.functions import labels, money, text, times
from tests.support import collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, configure, table):
    """Return a helper that evaluates an expression on column `x` and maps inputs to results."""

    def run(expression, inputs, dtype="STRING"):
        results = collect_rows(
            table([(value,) for value in inputs], f"x {dtype}").select(expression)
        )
        return {value: result for value, (result,) in zip(inputs, results)}

    configure({"spark.sql.ansi.enabled": request.param})
    return run


def test_parse_instant_requires_timezone_and_valid_timestamp(evaluate):
    ten_am_utc = datetime(2026, 5, 4, 10)
    expected = {
        "2026-05-04T10:00:00Z": ten_am_utc,
        "2026-05-04T13:00:00+03:00": ten_am_utc,
        "2026-05-04T05:00:00-0500": ten_am_utc,
        "2026-05-04T12:00+02": ten_am_utc,
        "2026-05-04T10:00:00.1234569Z": ten_am_utc.replace(microsecond=123456),
        "2026-05-04T10:00:00": None,
        "2026-05-04 10:00:00Z": None,
        "2026-05-04T10:00:00Z\n": None,
        "2026-02-30T10:00:00Z": None,
        "2026-05-04": None,
        "": None,
        None: None,
    }
    assert evaluate(times.parse_instant("x"), expected) == expected


def test_parse_local_time_requires_exact_format_and_ignores_dst(evaluate):
    expected = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00": None,
        "2026-03-08 24:00:00": None,
        "2026-03-08 02:30:00.5": None,
        "0000-01-01 00:00:00": None,
    }
    assert evaluate(times.parse_local_time("x"), expected) == expected


def test_utc_day_returns_date_in_utc(evaluate):
    expected = {
        "2026-02-01T01:00:00Z": date(2026, 2, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert evaluate(times.utc_day(times.parse_instant("x")), expected) == expected


def test_weeks_start_on_monday_and_may_span_two_years(evaluate):
    week = struct(
        times.week_start("x").alias("start"), times.iso_weekday("x").alias("day")
    )
    expected = {
        date(2026, 1, 4): {"start": date(2025, 12, 29), "day": 7},
        date(2026, 1, 5): {"start": date(2026, 1, 5), "day": 1},
    }
    assert evaluate(week, expected, "DATE") == expected


def test_parse_bigint_accepts_zero_fractional_part(evaluate):
    expected = {"123": 123, "123.00": 123, "-4.0": -4, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        ["123.5", "1.0.0", ".0", "1e3", "guest", "", str(2**63), None]
    )
    assert evaluate(text.parse_bigint("x"), expected) == expected


def test_split_csv_fields_matches_csv_module(evaluate):
    expected = {"a,b": None, "a,b,c,d": None, 'a,"b,c': None, 'a,"b"b,c': None}
    expected['a,b"b,gift "x" card'] = ["a", 'b"b', 'gift "x" card']
    for fields in (
        ["a", " b ", "c"],
        ["", "", ""],
        [",", '"', '"",'],
        ["x", 'y,"' * 50_000, ""],
    ):
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow(fields)
        expected[line.getvalue()] = [field or None for field in fields]
    assert (
        evaluate(transform(text.split_csv_fields("x", 3), text.unquote), expected)
        == expected
    )


def test_bucketize_upper_bounds_are_exclusive(evaluate):
    size_bucket = labels.bucketize("x", {"small": 100, "medium": 500}, rest="large")
    expected = {99.99: "small", 100.0: "medium", 500.0: "large", None: "large"}
    assert evaluate(size_bucket, expected, "DOUBLE") == expected


@pytest.mark.parametrize(
    ("rows", "odd_rows", "sign", "mean"),
    [
        (2, 1, 1, "1.01"),
        (2, 1, -1, "-1.01"),
        (200_001, 100_000, 1, "1.00"),
        (0, 0, 1, None),
    ],
)
def test_mean_is_rounded_once_half_away_from_zero(spark, rows, odd_rows, sign, mean):
    amounts = spark.range(rows).selectExpr(
        f"{sign} * IF(id < {odd_rows}, 1.01D, 1D) AS x"
    )
    (actual,) = amounts.select(money.mean_rounded_to_cents(money.to_money("x"))).first()
    assert actual == (mean and Decimal(mean))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_amounts_are_exact_or_raise_on_overflow(table, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    amounts = table([(1e17,), (5.0,), (None,)], "x DOUBLE")
    amount = money.to_money("x")
    actual = amounts.select(F.sum(amount), money.mean_rounded_to_cents(amount)).first()
    assert tuple(actual) == (10**17 + 5, Decimal(10**17 + 5) / 2)
    overflow_dfs = [
        amounts.select(F.sum(money.exact_product(amount, amount, scale=4))),
        table([(1e26,), (5.0,)], "x DOUBLE").select(F.sum(amount)),
    ]
    for df in overflow_dfs:
        with pytest.raises(SparkRuntimeException, match="does not fit"):
            df.collect()
