"""Tests for SlicedWindow: correctness against a brute-force reference, and skew handling."""

from itertools import groupby

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartlake.operators import windows
from cartlake.operators.windows import SlicedWindow
from cartlake.session import overridden
from tests.support import assert_rows, get_final_plan

nullable_small_ints = st.none() | st.integers(-3, 3)
table_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "a", None]),
        nullable_small_ints,
        nullable_small_ints,
    ),
    min_size=80,
)


def brute_force_windows(rows):
    def nulls_last_key(row):
        return [(value is None, value or 0) for value in row[1:]]

    for _, group in groupby(
        sorted(rows, key=lambda row: repr(row[0])), key=lambda row: row[0]
    ):
        sorted_rows = sorted(group, key=nulls_last_key)
        for index, row in enumerate(sorted_rows):
            preceding_values = [
                value for *_, value in sorted_rows[:index] if value is not None
            ]
            yield (
                *row,
                index + 1,
                sorted_rows[index - 1][3] if index else None,
                max(preceding_values, default=None),
                sum(preceding_values),
                {"filled": sum(value is not None for *_, value in sorted_rows)},
            )


@given(table_strategy)
@example([])
@example([(None, None, None)])
@example(
    [("hot", 1, None), ("hot", 1, 2)] * 60 + [(f"g{n}", n % 2, n) for n in range(200)]
)
@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
def test_all_window_functions_match_brute_force(table, values):
    rows = [
        (group, rank, row_id, value)
        for row_id, (group, rank, value) in enumerate(values)
    ]
    window = (
        SlicedWindow.over(
            table(rows, "g STRING, r INT, n INT, v INT"), ["g"], ["r", "n"]
        )
        .with_row_number("row_number")
        .with_previous("previous", "v")
        .with_max_before("max_before", "v")
        .with_sum_before("sum_before", "v")
        .with_group_totals("totals", filled=count("v"))
    )
    assert_rows(window.result(), brute_force_windows(rows))


@pytest.mark.parametrize("partitions", [1, 2000])
def test_global_row_numbers_are_contiguous_for_any_partition_count(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(windows, "MIN_SLICE_ROWS", 1)
    with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
        window = SlicedWindow.over(
            spark.range(20_000), [], [-col("id")]
        ).with_row_number("n")
    assert window.result().filter("n + id = 20000").count() == 20_000


def test_skewed_duplicates_are_distributed_across_slices(spark):
    df = spark.range(40_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "0 AS time", "id AS copy"
    )
    slice_sizes_df = (
        SlicedWindow.over(df, ["key"], ["time", "copy"]).rows.groupBy("_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4_000


def test_multiple_window_columns_share_one_shuffle(spark):
    df = spark.range(1_000).selectExpr("id % 3 AS key", "id AS time", "id AS payload")
    window = SlicedWindow.over(df, ["key"], ["time"])
    plan = get_final_plan(
        window.with_row_number("n").with_previous("before", "time").result()
    )
    main_branch = plan.split("BroadcastQueryStage")[0]
    assert main_branch.count("Exchange hashpartitioning") == 1
