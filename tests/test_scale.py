"""Physical plan checks for query scalability on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, struct

from cartlake.jobs import city_orders, storage
from cartlake.ml import statistics
from cartlake.operators.dedup import get_earliest_records
from cartlake.operators.joins import join_dimension
from cartlake.plans import (
    buyer_reports,
    change_feeds,
    city_sales,
    defects,
    lake,
    payments,
    sales_reports,
    shop,
)
from cartlake.sources.parquet import store, write_parquet
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    get_final_plan,
    get_scan_metric,
)

# Lower the thresholds so that Spark plans small test tables as if they were large.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.maxMetadataStringLength": 1_000,
}


@pytest.fixture(autouse=True)
def as_if_huge(configure):
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture
def half_on_one_key(spark):
    return spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 5000) AS key", "xxhash64(id) AS payload"
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, half_on_one_key, how
):
    dim_df = (
        spark.range(10_000).selectExpr("id % 5000 AS key", "id").dropDuplicates(["key"])
    )
    joined_df = join_dimension(half_on_one_key, dim_df, "key", how)
    agg_df = joined_df.groupBy("key").agg(expr("count(*) AS rows"), F.max(struct("*")))
    assert "skew=true" in get_final_plan(agg_df)
    assert sum(row.rows for row in agg_df.collect()) == 100_000


def test_skewed_partition_is_written_by_multiple_tasks(half_on_one_key, tmp_path):
    write_parquet(half_on_one_key.filter("key < 8"), str(tmp_path), ["key"])
    assert len(get_data_file_mtimes(tmp_path / "key=0")) > 2
    # A small partition gets one file, unless it hashes to the same reducer as the skewed one.
    assert (
        min(len(get_data_file_mtimes(tmp_path / f"key={key}")) for key in (1, 3, 5, 7))
        == 1
    )


def test_duplicates_are_dropped_before_shuffle(half_on_one_key):
    plan = get_physical_plan(
        get_earliest_records(half_on_one_key, ["key"], ["payload"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        lake.fact_sales,
        sales_reports.sales_by_country,
        payments.transactions_with_users,
        buyer_reports.user_names_upper,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, shop_dir, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_physical_plan(query(spark, shop_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        payments.transactions_sorted,
        payments.transaction_amount_change,
        change_feeds.cdc_late_events,
        change_feeds.status_transitions,
    ],
    ids=lambda query: query.__name__,
)
def test_windows_over_raw_rows_are_partitioned_by_slice(spark, shop_dir, query):
    main_branch = get_physical_plan(query(spark, shop_dir)).split("BroadcastExchange")[
        0
    ]
    window_specs = re.findall(r"windowspecdefinition\(([^)]*)", main_branch)
    assert window_specs and all("_slice" in spec for spec in window_specs)
    assert "SinglePartition" not in main_branch


def test_city_ranks_use_three_scans_and_no_window_over_orders(spark, shop_dir):
    plan = get_final_plan(city_sales.order_city_ranks(spark, shop_dir))
    plan_above_orders_scan, *scans = plan.split("FileScan")
    assert len(scans) == 3
    assert "Window" not in plan_above_orders_scan and "SinglePartition" not in plan


def test_cross_slice_window_aggregates_share_one_scan(spark, shop_dir):
    assert (
        get_physical_plan(payments.transaction_amount_change(spark, shop_dir)).count(
            "FileScan"
        )
        == 2
    )


def test_order_items_are_aggregated_before_product_join(spark, shop_dir):
    plan = get_physical_plan(defects.quality_error_ranking(spark, shop_dir))
    plan_below_join = plan.split("shop_order_items.parquet")[0].rsplit("Join", 1)[1]
    assert "partial_count" in plan_below_join


def test_sparse_feature_ranking_skips_zero_entries(table):
    rows = [(1, [1, 2], [-3.0, 0.0]), (2, [1], [0.0]), (3, [], [])]
    rows += [(4, [1], [7.0]), (5, [1], [7.0])]
    samples_df = table(rows, "id INT, indices ARRAY<INT>, feature_values ARRAY<DOUBLE>")
    assert_rows(
        statistics.rank_sparse_features(samples_df, "id"),
        [([1], [-1.5]), ([1], [0.0]), ([], []), ([1], [2.0]), ([1], [2.0])],
    )


def test_left_join_distributes_null_keys_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    fact_df = spark.range(8_000, numPartitions=16).selectExpr(
        "IF(id = 0, id, NULL) AS key"
    )
    joined_df = join_dimension(
        fact_df, fact_df.distinct().withColumn("found", lit(True)), "key", "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 3_000


def test_report_scans_each_table_once_with_column_pruning(spark, shop_dir):
    plan = get_physical_plan(sales_reports.weekly_revenue(spark, shop_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,product_id:bigint,quantity:int",
        "order_id:string,user_id:bigint,order_ts:timestamp_ntz,status:string",
        "product_id:bigint,price:double",
        "user_id:bigint",
    ]
    assert "GreaterThan(quantity,0), IsNotNull(product_id)" in plan


def test_top_n_query_avoids_global_sort(spark, shop_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        buyer_reports.top_users(spark, shop_dir)
    )


def test_filters_are_pushed_down_to_converted_parquet(spark, awkward_dir):
    plan = get_physical_plan(storage.parquet_filtered_read(spark, awkward_dir))
    assert "EqualTo(order_date,2026-04-19), EqualTo(status,paid)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:date,status:string>" in plan


def test_day_and_city_reads_prune_partitions(spark, awkward_dir):
    day_df = storage.day_partition_read(spark, awkward_dir)
    assert day_df.collect() and get_scan_metric(day_df, "numPartitions") == 1
    city_plan = get_physical_plan(city_orders.city_partition_read(spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[[^]]*= Ost Merrowick", city_plan)


@pytest.mark.parametrize(
    "query",
    [
        payments.transactions_sorted,
        city_sales.top_orders_per_city,
        defects.read_rejected_rows,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_deterministic_after_shuffle_output_loss(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(result_df.collect(), expected)


def test_order_items_are_shuffled_once_before_aggregation(table):
    items_df = table(
        [("a", "Hum", 1, 2), ("a", "Hum", 3, 2), ("a", None, 1, 5), ("b", "Hum", 1, 2)],
        "order_id STRING, brand STRING, quantity INT, price INT",
    )
    orders_df = table(
        [("a", "paid"), ("b", "returned")], "order_id STRING, status STRING"
    )
    sales_df = shop.build_order_sales(
        shop.Shop(None, None, orders_df, items_df), ["brand"]
    )
    plan = get_physical_plan(sales_df)
    assert plan.count("Exchange") == 2
    assert plan.rindex("Aggregate") < plan.index("Exchange")
    assert_rows(sales_df, [("a", "Hum", 2, 4, 8, "paid"), ("a", None, 1, 1, 5, "paid")])


def test_order_totals_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shop, "_LINE_BYTES_PER_TASK", 4_000)
    num_cores = spark.sparkContext.defaultParallelism

    def get_max_partition_rows(items_per_core):
        items_df = spark.range(items_per_core * num_cores, numPartitions=2).selectExpr(
            "xxhash64(id) AS order_id", "1 AS quantity", "2 AS price"
        )
        totals_df = shop.aggregate_order_totals(
            store(items_df, str(tmp_path / f"50% + {items_per_core}"))
        )
        return max(
            size
            for _, size in totals_df.groupBy(spark_partition_id()).count().collect()
        )

    assert get_max_partition_rows(5_000) < 1.5 * get_max_partition_rows(1_000)
