"""Column expressions for assigning categorical labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, pmod, when

UNKNOWN = "unknown"


def fill_unknown(col_name: str) -> Column:
    """Replace nulls with `unknown` so mart keys are non-null and no sales are dropped."""
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)


def bucketize(col_name: str, upper_bounds: Mapping[str, float], rest: str) -> Column:
    """Return the first label whose bound exceeds the value, or `rest` if null or out of range."""
    value = col(col_name)
    candidates = [when(value < bound, label) for label, bound in upper_bounds.items()]
    return coalesce(*candidates, lit(rest))


def cyclic_label(labels: Sequence[str], index: Column | str) -> Column:
    """Return the label at the zero-based `index`, modulo the number of labels."""
    return get(lit(list(labels)), pmod(index, len(labels)).cast("int"))
