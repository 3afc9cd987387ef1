"""Exact window functions for skewed groups that are too large for one task.

A standard window processes each group in a single task, and one user, city or stuck order can
account for much of a table. This module range-partitions the table into similarly sized slices:

1. The window function runs within each group and slice. This is the only shuffle of the full data.
2. Only groups that contain a slice boundary can span slices. For those groups, one aggregation
   computes each slice's carry (state from other slices, such as their row count) for all columns.
3. The carry table has fewer than two rows per slice, so it is broadcast and combined with the
   slice-local results.

Slice boundaries are sample quantiles. They affect load balancing only, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

MIN_SLICES, MAX_SLICES = 2**5, 2**15
MIN_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_ADD_CARRY_SQL = "zeroifnull({carry}) + zeroifnull({local})"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class _WindowColumn(NamedTuple):
    """A window function decomposed into slice-local and cross-slice parts.

    `summary` aggregates a slice. `carry` derives each slice's carry from those summaries.
    `combined` is a SQL template over `{local}`, the slice-local value, and `{carry}`.
    """

    name: str
    local: Column
    summary: Column
    carry: Callable[[Column], Column]
    combined: str


@dataclass(frozen=True)
class SlicedWindow:
    """Builder that adds window columns to a grouped and ordered DataFrame.

    Example:
        SlicedWindow.over(payments, ["user_id"], ["paid_at", "payment_id"])
            .with_previous("previous_amount", "amount")
            .result()
    """

    rows: DataFrame
    spanning_rows: DataFrame
    groups: Sequence[str]
    order: Sequence[Column | str]
    columns: tuple[_WindowColumn, ...] = ()

    @classmethod
    def over(
        cls, df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Split `df` into slices. It is evaluated several times, so it must be deterministic.

        `order` is ascending with nulls last; negate a numeric column to sort descending. Tied rows
        share a slice, so end `order` with a tiebreaker column. Null keys form their own group.
        """
        keyed_df = df.withColumn("_key", _sort_key([*groups, *order]))
        boundaries = _compute_slice_boundaries(keyed_df.select("_key"))
        rows = _with_slice(keyed_df, boundaries).drop("_key")
        if not groups:
            return cls(rows, rows, groups, order)
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        boundary_df = single_row_df.select(
            explode(_build_boundary_array(keyed_df, boundaries)).alias("_cut")
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_cut.value{i}")) for i, name in enumerate(groups)
        ]
        return cls(
            rows,
            rows.join(broadcast(boundary_df), join_condition, "left_semi"),
            groups,
            order,
        )

    def with_row_number(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        local = row_number().over(self._within_slice)
        return self._with(name, local, count("*"), self._sum_of_earlier, _ADD_CARRY_SQL)

    def with_previous(self, name: str, value: Column | str) -> Self:
        """Add `value` from the group's previous row (`lag`); null for the first row."""
        window = self._within_slice
        last_value = max_by(value, _sort_key(self.order))
        local = struct(
            row_number().over(window).alias("place"),
            lag(value).over(window).alias("previous"),
        )
        combined = "IF({local}.place = 1, {carry}, {local}.previous)"
        return self._with(name, local, last_value, self._of_previous, combined)

    def with_max_before(self, name: str, value: Column | str) -> Self:
        """Add the running max of `value` over the group's preceding rows; null if none exist."""

        def max_over_preceding_slices(summary: Column) -> Column:
            return F.max(summary).over(_before(self._across_slices))

        local = F.max(value).over(_before(self._within_slice))
        return self._with(
            name,
            local,
            F.max(value),
            max_over_preceding_slices,
            "greatest({carry}, {local})",
        )

    def with_sum_before(self, name: str, value: Column | str) -> Self:
        """Add the running sum of `value` over the group's preceding rows; 0 if none exist."""
        local = F.sum(value).over(_before(self._within_slice))
        return self._with(
            name, local, F.sum(value), self._sum_of_earlier, _ADD_CARRY_SQL
        )

    def with_group_totals(self, name: str, **aggregates: Column) -> Self:
        """Add a struct of additive aggregates, such as sums and counts, over the whole group."""

        def build_struct(field_expr: Callable[[str], Column]) -> Column:
            return struct(*(field_expr(field).alias(field) for field in aggregates))

        def sum_over_all_slices(summary: Column) -> Column:
            return build_struct(
                lambda field: F.sum(summary[field]).over(
                    Window.partitionBy(*self.groups)
                )
            )

        local = build_struct(lambda field: aggregates[field].over(self._whole_slice))
        combined = "coalesce({carry}, {local})"
        return self._with(
            name, local, build_struct(aggregates.get), sum_over_all_slices, combined
        )

    def result(self) -> DataFrame:
        """Return the DataFrame with all window columns added.

        Carries are joined after the shuffle, so they neither block it nor add to its size.
        """
        keys = [*self.groups, "_slice"]
        indexed_cols = list(enumerate(self.columns))
        summary_exprs = (column.summary.alias(f"_own{i}") for i, column in indexed_cols)
        carry_exprs = (
            column.carry(col(f"_own{i}")).alias(f"_carry{i}")
            for i, column in indexed_cols
        )
        summary_df = self.spanning_rows.groupBy(*keys).agg(*summary_exprs)
        carry_df = summary_df.select(struct(*keys).alias("_heir"), *carry_exprs)
        local_df = self.rows.withColumns(
            {f"_local{i}": column.local for i, column in indexed_cols}
        )
        join_condition = [col(key).eqNullSafe(col("_heir")[key]) for key in keys]
        window_cols = {
            column.name: expr(
                column.combined.format(local=f"_local{i}", carry=f"_carry{i}")
            )
            for i, column in indexed_cols
        }
        joined = local_df.join(broadcast(carry_df), join_condition, "left").withColumns(
            window_cols
        )
        return joined.select(*self.rows.drop("_slice").columns, *window_cols)

    @property
    def _whole_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.groups, "_slice")

    @property
    def _within_slice(self) -> WindowSpec:
        return self._whole_slice.orderBy(*map(asc_nulls_last, self.order))

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy("_slice")

    def _of_previous(self, summary: Column) -> Column:
        return lag(summary).over(self._across_slices)

    def _sum_of_earlier(self, summary: Column) -> Column:
        return F.sum(summary).over(_before(self._across_slices))

    def _with(self, *definition) -> Self:
        return replace(self, columns=(*self.columns, _WindowColumn(*definition)))


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_key(columns: Sequence[Column | str]) -> Column:
    """Build a struct sort key that orders by each column in turn, ascending with nulls last."""
    fields = []
    for i, column in enumerate(columns):
        value = col(column) if isinstance(column, str) else column
        fields += [value.isNull().alias(f"missing{i}"), value.alias(f"value{i}")]
    return struct(*fields)


def _choose_slice_count(rows: int, num_partitions: int) -> int:
    """Choose a power-of-two slice count. Several slices per shuffle partition reduce hash skew."""
    target_slices = min(
        num_partitions * _SLICES_PER_PARTITION, rows // MIN_SLICE_ROWS, MAX_SLICES
    )
    return 2 ** (max(target_slices, MIN_SLICES) - 1).bit_length()


def _compute_slice_boundaries(keys: DataFrame) -> list[str]:
    """Return sample quantiles of `_key` as JSON, in ascending order; empty if there are no rows."""
    row_count = keys.count()
    num_slices = _choose_slice_count(
        row_count, int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    fraction = sample_size / max(row_count, sample_size)
    sample = (
        keys.sample(fraction=fraction, seed=0).orderBy("_key").limit(2 * sample_size)
    )
    json_keys = [
        key
        for (key,) in sample.select(to_json("_key", _JSON_TIMESTAMP_OPTIONS)).collect()
    ]
    return (
        [json_keys[len(json_keys) * i // num_slices] for i in range(1, num_slices)]
        if json_keys
        else []
    )


def _build_boundary_array(keyed_df: DataFrame, boundaries: Sequence[str]) -> Column:
    """Parse JSON slice boundaries into a constant array whose element type matches `_key`."""
    array_type = ArrayType(keyed_df.schema["_key"].dataType)
    return from_json(
        lit(f"[{','.join(boundaries)}]"), array_type, _JSON_TIMESTAMP_OPTIONS
    )


def _with_slice(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add `_slice`, the number of boundaries less than or equal to `_key`.

    Uses an unrolled binary search. Plain column expressions support code generation, making
    them several times faster than a higher-order function over the array.
    """
    rows = keyed_df.withColumn("_slice", lit(0))
    width = len(boundaries) + 1
    while width > 1:
        medians = _build_boundary_array(keyed_df, boundaries[width // 2 - 1 :: width])
        upper_half_bit = when(col("_key") >= get(medians, "_slice"), 1).otherwise(0)
        rows = rows.withColumn("_slice", 2 * col("_slice") + upper_half_bit)
        width //= 2
    return rows
