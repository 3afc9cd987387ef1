"""Exact arithmetic on money.

Amounts arrive as doubles, whose sums depend on the order of addition. They are turned into
decimals first and back into doubles last, so totals, ranks and thresholds repeat to the cent.
A value of more than `DIGITS` digits is an error in any ANSI mode, never a null that sums skip.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    raise_error,
    try_multiply,
    when,
)

# Of the 38 digits that a decimal can have, this leaves ten for sums.
DECIMAL_PRECISION = 28


def to_money(name: str) -> Column:
    """A column with at most two decimals, as an exact decimal."""
    return _cast_decimal_checked(col(name), 2, isnotnull(name))


def exact_product(left: Column, right: Column, scale: int = 2) -> Column:
    """The product of two integer or decimal columns that have `scale` decimals between them."""
    return _cast_decimal_checked(
        try_multiply(left, right), scale, left.isNotNull() & right.isNotNull()
    )


def exact_mean(amount: Column | str) -> Column:
    """Aggregate: the unrounded mean of decimal amounts, as a double."""
    return F.sum(amount).cast("double") / F.count(amount)


def mean_rounded_to_cents(amount: Column | str) -> Column:
    """Aggregate: the mean of decimal amounts to the cent, halves away from zero."""
    return divide_rounded_to_cents(F.sum(amount), F.count(amount))


def divide_rounded_to_cents(total: Column, count: Column) -> Column:
    """A decimal total divided by a count, to the cent, halves away from zero.

    `round(total / count, 2)` would round twice and turn 1.00499996 into 1.01. Cutting the
    quotient off after its third decimal keeps it on the right side of the half.
    """
    return F.round((total - total % (count * Decimal("0.001"))) / count, 2)


def cast_decimals_to_double(table: DataFrame) -> DataFrame:
    """Turn every decimal column into a double, the type in which marts publish money."""
    decimals = [name for name, dtype in table.dtypes if dtype.startswith("decimal")]
    return table.withColumns({name: col(name).cast("double") for name in decimals})


def _cast_decimal_checked(value: Column, scale: int, is_given: Column) -> Column:
    too_large = when(
        is_given, raise_error(f"An amount does not fit into {DECIMAL_PRECISION} digits")
    )
    return coalesce(value.try_cast(f"decimal({DECIMAL_PRECISION},{scale})"), too_large)
