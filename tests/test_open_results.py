"""Tests for query results with no exact SQL reference: estimates, hashes, sizes and load times."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime

from cartlake.jobs import order_files, order_versions, storage
from cartlake.plans import buyer_reports, city_sales, sales_reports
from cartlake.streaming import bronze
from tests.support import assert_matches_sql, assert_rows, collect_rows, run_sql


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def test_bronze_lines_are_unchanged_and_share_ingestion_timestamp(spark, any_dir):
    started_at = utc_now()
    ingested = order_files.bronze_csv_with_lineage(spark, any_dir)
    assert_matches_sql(
        ingested.select("source_file", "raw_line"), order_files.DATA_LINES_SQL, any_dir
    )
    load_times = set(collect_rows(ingested.select("ingested_at", "load_date")))
    assert len(load_times) <= 1
    assert all(
        started_at <= ts <= utc_now() and ts.date() == day for ts, day in load_times
    )


def test_bronze_stream_ingests_all_source_rows(spark, any_dir):
    ingested = bronze.stream_events_to_bronze(spark, any_dir).dropna(
        subset="bronze_loaded_at"
    )
    assert_matches_sql(
        ingested.drop("bronze_loaded_at"), bronze.PARSED_EVENTS_SQL, any_dir
    )


def test_snapshot_history_records_row_count_per_version(spark, any_dir):
    history = order_versions.snapshot_history(spark, any_dir).dropna()
    row_counts = history.select("version", "operation", "rows_cnt")
    assert_matches_sql(row_counts, order_versions.VERSION_SIZES_SQL, any_dir)


def test_csv_and_parquet_outputs_contain_all_rows(spark, any_dir):
    stats = {
        row.file_format: row
        for row in storage.storage_format_stats(spark, any_dir).collect()
    }
    assert stats.keys() == {"csv", "parquet"}
    for row in stats.values():
        assert row.rows_cnt == run_sql("FROM lake_orders", any_dir).num_rows
        assert row.files_cnt > 0 and row.size_bytes > 0


def test_each_user_maps_to_one_bucket_and_buckets_are_balanced(spark, shop_dir):
    users = storage.transactions_hash_buckets(spark, shop_dir).collect()
    counts = Counter(
        run_sql("FROM daily_transactions", shop_dir)["user_id"].to_pylist()
    )
    assert_rows([(user.user_id, user.rows_cnt) for user in users], counts.items())
    for bucket in range(4):
        members = [user for user in users if user.bucket == bucket]
        assert 0.2 < len(members) / len(users) < 0.3
        assert {user.bucket_rows for user in members} == {
            sum(user.rows_cnt for user in members)
        }


def test_approx_buyer_counts_are_close_to_exact_counts(spark, any_dir):
    estimated = sorted(collect_rows(buyer_reports.approx_period_buyers(spark, any_dir)))
    exact = sorted(
        collect_rows(run_sql(buyer_reports.EXACT_PERIOD_BUYERS_SQL, any_dir))
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(approx[2] - ref[2]) <= 0.05 * ref[2]
        for approx, ref in zip(estimated, exact)
    )


def test_approx_buyer_counts_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    sales = spark.range(300_000).selectExpr(
        "id AS user_id", "DATE '2026-03-02' + int(id % 3) AS order_date"
    )
    estimates = sorted(collect_rows(buyer_reports.estimate_period_buyers(sales)))
    for period, _, buyer_count in estimates:
        assert abs(buyer_count / (100_000 if period == "day" else 300_000) - 1) < 0.03
    assert_rows(
        buyer_reports.estimate_period_buyers(sales.union(sales).repartition(3)),
        estimates,
    )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, any_dir):
    totals_by_country = dict(
        collect_rows(run_sql(sales_reports.SORTED_ORDER_TOTALS_SQL, any_dir))
    )
    estimates = collect_rows(sales_reports.approx_order_value_quantiles(spark, any_dir))
    expected = [
        (key, p, len(totals))
        for key, totals in totals_by_country.items()
        for p in (50, 90, 99)
    ]
    assert_rows([row[:3] for row in estimates], expected)
    for country, percentile, count, value in estimates:
        totals = totals_by_country[country]
        ranks = range(bisect_left(totals, value) + 1, bisect_right(totals, value) + 1)
        assert any(
            abs(rank - count * percentile / 100) <= count / 1000 + 1 for rank in ranks
        )


def test_sampled_orders_match_source_rows(spark, shop_dir):
    sample = city_sales.orders_seeded_sample(spark, shop_dir)
    orders = set(
        collect_rows(run_sql("FROM flat_orders", shop_dir).select(sample.columns[:-1]))
    )
    sampled_rows = collect_rows(sample)
    assert all(row[:-1] in orders and 0 <= row[-1] < 0.02 for row in sampled_rows)
    assert abs(len(sampled_rows) - 0.02 * len(orders)) < 0.7 * len(orders) ** 0.5


def test_user_names_upper_uses_full_unicode_case_mapping(spark, any_dir):
    users = set(collect_rows(run_sql("SELECT user_id, name FROM shop_users", any_dir)))
    expected = [(user_id, name, name and name.upper()) for user_id, name in users]
    assert_rows(buyer_reports.user_names_upper(spark, any_dir), expected)
