"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(column: Column | str) -> Column:
    """Block filter pushdown through an expensive column without changing its value.

    Spark pushes a filter below a projection by inlining the expressions it references, so a parser
    would run once per predicate and again for the output. A generator blocks this pushdown.
    """
    return explode(array(column))
