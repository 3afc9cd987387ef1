"""Helpers for parsing raw strings and applying Python functions to string columns."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    concat,
    length,
    lit,
    nullif,
    pandas_udf,
    regexp_extract_all,
    replace,
    substring_index,
    upper,
    url_decode,
    when,
)

# Matches one CSV field. Quotes are literal unless the field starts with one. Possessive
# quantifiers prevent a stack overflow in the regex engine on very long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def parse_bigint(col_name: str) -> Column:
    """Parse a string as a bigint; return null if fractional, non-numeric or out of range.

    `123.0` is accepted because tools without nullable integers export keys that way, and a
    plain cast would reject all of them.
    """
    text = col(col_name)
    is_integral = ~text.contains(".") | text.rlike(r"\A[^.]*\.0+\z")
    return when(is_integral, substring_index(text, ".", 1)).try_cast("bigint")


def split_csv_fields(col_name: str, num_fields: int) -> Column:
    """Split a CSV line into fields, preserving quotes.

    Returns null unless the line has exactly `num_fields` well-formed fields.
    """
    line = col(col_name)
    is_well_formed = line.rlike(
        rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z"
    )
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD})"))
    return when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_csv_fields`; return null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def percent_decode(column: Column | str) -> Column:
    """Decode a percent-encoded file or directory name, preserving literal plus signs."""
    return url_decode(replace(column, lit("+"), lit("%2B")))


def to_upper_case(col_name: str) -> Column:
    """Uppercase a string with full Unicode case mapping; collation makes it locale-independent."""
    return collate(upper(collate(col_name, "UNICODE")), "UTF8_BINARY")


def map_text(col_name: str, transform: Callable[[pd.Series], pd.Series]) -> Column:
    """Apply `transform` to a string column as a Series-to-Series pandas UDF, in Arrow batches."""

    @pandas_udf("string")
    def apply(batch: pd.Series) -> pd.Series:
        return transform(batch)

    return apply(col_name)
