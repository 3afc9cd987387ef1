"""Upsert orders one delivery at a time and refresh daily revenue for the affected dates.

Each stored order tracks the version that inserted it (`first_version`) and the version that last
wrote it (`last_version`). This identifies a delivery's changes without diffing full snapshots.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when, zeroifnull

from cartlake.operators import quality
from cartlake.operators.joins import union_by_name
from cartlake.plans import lake
from cartlake.plans.shop import DIMENSIONS_SQL, Shop
from cartlake.sources.filesystem import list_child_names, touch
from cartlake.sources.parquet import read_parquet, replace_partitions, store
from cartlake.sources.snapshots import SnapshotTable
from cartlake.sources.tables import literal_table
from cartlake.sources.workspace import resolve_output_path

_REFRESH_MARKER_PREFIX = "_refreshed_to_"


@dataclass(frozen=True)
class IncrementalOrderStore:
    """Maintains `<path>/silver/order_versions` and the derived `<path>/gold/daily_revenue` mart."""

    spark: SparkSession
    path: str

    @property
    def versions(self) -> SnapshotTable:
        """The versioned orders table, with one snapshot per delivery."""
        return SnapshotTable(self.spark, f"{self.path}/silver/order_versions")

    def daily_revenue(self) -> DataFrame:
        """Read the net `revenue` for every `order_date` that has or previously had orders."""
        return read_parquet(
            self.spark, self._mart_path, "order_date DATE, revenue DOUBLE"
        )

    def deliver(self, name: str, raw: Shop) -> int:
        """Upsert the orders in `raw`, refresh the mart, and return the delivery's version.

        The first delivery creates the table, and even an empty delivery commits a version.
        Replaying a `name` commits nothing, but completes a previously failed refresh. The other
        tables in `raw` are used to compute revenue and must be full snapshots.
        """
        cleaned = lake.clean_lake(raw)
        comment = f"Delivery {name}"
        versions_by_comment = dict(
            self.versions.history().select("comment", "version").collect()
        )
        if comment not in versions_by_comment:
            version = versions_by_comment[comment] = len(versions_by_comment)
            self._commit(cleaned.orders, version, comment)
        self._refresh(cleaned, len(versions_by_comment) - 1)
        return versions_by_comment[comment]

    @property
    def _mart_path(self) -> str:
        return f"{self.path}/gold/daily_revenue"

    def _commit(self, orders: DataFrame, version: int, comment: str) -> None:
        updates_df = orders.withColumns(
            {"first_version": lit(version), "last_version": lit(version)}
        )
        snapshot_df = (
            _upsert(self.versions.read(), updates_df) if version else updates_df
        )
        unique_id_check = quality.unique("orders_keys_unique", ["order_id"])
        self.versions.commit(
            snapshot_df, "MERGE" if version else "CREATE", comment, [unique_id_check]
        )

    def _refresh(self, cleaned: Shop, version: int) -> None:
        """Recompute the old and new date partitions of orders changed since the last refresh."""
        marker_versions = (
            name.partition(_REFRESH_MARKER_PREFIX)[2]
            for name in list_child_names(self.spark, self._mart_path)
        )
        refreshed_version = max(map(int, filter(None, marker_versions)), default=-1)
        if refreshed_version == version:
            return
        orders = self.versions.read(version)
        changed_df = orders.filter(col("last_version") > refreshed_version)
        if refreshed_version >= 0:
            previous_df = self.versions.read(refreshed_version).join(
                changed_df, "order_id", "left_semi"
            )
            changed_df = changed_df.unionByName(previous_df)
        affected_dates = changed_df.select("order_date").distinct().collect()
        affected_orders_df = orders.filter(
            col("order_date").isin([day for (day,) in affected_dates])
        )
        sales_fact_df = lake.build_sales_fact(
            cleaned._replace(orders=affected_orders_df)
        )
        # Include every affected date so that dates with no sales get zero revenue.
        date_spine_df = literal_table(self.spark, affected_dates, "order_date DATE")
        revenue = (
            zeroifnull(F.round(F.sum("net_revenue"), 2)).cast("double").alias("revenue")
        )
        mart_df = (
            union_by_name([sales_fact_df, date_spine_df])
            .groupBy("order_date")
            .agg(revenue)
        )
        replace_partitions(mart_df, self._mart_path, ["order_date"], is_mart=True)
        touch(self.spark, f"{self._mart_path}/{_REFRESH_MARKER_PREFIX}{version}")


def _upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest record per order, preserving `first_version`. Ties keep the target row."""
    ordering_key = struct(*lake.VERSION_ORDER_COLUMNS, -col("last_version"))
    value_columns = target_df.drop("order_id", "first_version").columns
    grouped = target_df.unionByName(updates_df).groupBy("order_id")
    return grouped.agg(
        max_by(struct(*value_columns), ordering_key).alias("newest"),
        F.min("first_version").alias("first_version"),
    ).select("order_id", "newest.*", "first_version")


def correction_deliveries_job(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 3, 1)
) -> DataFrame:
    """Return daily order, insert and update counts and revenue after each of three deliveries.

    The deliveries are the initial load, corrections before `cutoff_date`, and all other corrections.
    """
    raw = lake.read_raw_lake(spark, data_dir)
    is_before_cutoff = col("updated_at") < lit(cutoff_date).cast("timestamp_ntz")
    delivery_id_expr = (
        when(col("load_no") == 0, 0).when(is_before_cutoff, 1).otherwise(2)
    )
    order_store = IncrementalOrderStore(spark, resolve_output_path(spark, None))
    summaries = []
    for delivery_id in range(3):
        delivery = raw._replace(
            orders=raw.orders.filter(delivery_id_expr == delivery_id)
        )
        version = order_store.deliver(str(delivery_id), delivery)
        orders_by_date = order_store.versions.read(version).groupBy(
            lit(version).alias("version"), "order_date"
        )
        counts_df = orders_by_date.agg(
            expr("count(*) AS stored_cnt"),
            expr(f"count_if(first_version = {version}) AS inserted_cnt"),
            expr(
                f"count_if(first_version < {version} AND last_version = {version}) updated_cnt"
            ),
        )
        summaries.append(
            counts_df.join(store(order_store.daily_revenue()), "order_date")
        )
    return union_by_name(summaries).select(*counts_df.columns, "revenue")


DAYS_BY_DELIVERY_SQL = f"""
WITH {DIMENSIONS_SQL},
delivered AS (
    SELECT *, CASE WHEN load_no = 0 THEN 0 WHEN updated_at < '2026-03-01' THEN 1 ELSE 2 END
               AS delivery, min(delivery) OVER (PARTITION BY order_id) AS first_delivery
    FROM lake_orders WHERE user_id IS NOT NULL
),
stored AS (
    SELECT * FROM delivered JOIN (VALUES (0), (1), (2)) AS versions(version) ON delivery <= version
    QUALIFY row_number() OVER (
        PARTITION BY version, order_id ORDER BY updated_at DESC, load_no DESC) = 1
),
totals AS (
    SELECT order_id,
           sum(quantity * price::DECIMAL(20, 2) * (1 - discount_pct::DECIMAL(6, 2))) AS net
    FROM lake_order_items JOIN products USING (product_id) WHERE quantity > 0 GROUP BY ALL
)
SELECT version, order_date, count(*) AS stored_cnt,
       count(*) FILTER (first_delivery = version) AS inserted_cnt,
       count(*) FILTER (first_delivery < version AND delivery = version) AS updated_cnt,
       round(coalesce(sum(net) FILTER (
           status NOT IN ('cancelled', 'refunded') AND user_id IN (SELECT user_id FROM users)
       ), 0), 2)::DOUBLE AS revenue
FROM stored LEFT JOIN totals USING (order_id) GROUP BY version, order_date
"""
