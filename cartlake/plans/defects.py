"""Data quality reports on defects in the raw tables and the rows dropped during cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    lit,
    posexplode,
    signum,
    struct,
    when,
    zeroifnull,
)

from cartlake.operators import quality
from cartlake.operators.joins import join_dimension, union_by_name, with_match_flag
from cartlake.operators.quality import Check
from cartlake.operators.ranking import rank_by
from cartlake.plans.shop import read_raw_shop
from cartlake.sources.tables import ROW_ID, read_table

# Conditions under which cleaning rejects a row. `_read_with_foreign_key_flags` adds `is_known`.
ORDER_RULES = {
    "null_user": "user_id IS NULL",
    "unknown_user": "user_id IS NOT NULL AND NOT is_known",
}
LINE_RULES = {
    "bad_quantity": "quantity <= 0",
    "null_product": "product_id IS NULL",
    "unknown_product": "product_id IS NOT NULL AND NOT is_known",
}


def _read_with_foreign_key_flags(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read raw orders and order lines, with `is_known` set if their user or product exists."""
    raw = read_raw_shop(spark, data_dir)
    orders = read_table(spark, data_dir, "shop_orders", with_row_id=True)
    return (
        with_match_flag(orders, raw.users, "user_id", "is_known"),
        with_match_flag(raw.order_items, raw.products, "product_id", "is_known"),
    )


_FOREIGN_KEY_FLAGS_SQL = """
WITH raw_orders AS (
    SELECT *, user_id IS NOT NULL AND user_id IN (SELECT user_id FROM shop_users) AS known
    FROM shop_orders
),
raw_lines AS (
    SELECT *,
           product_id IS NOT NULL AND product_id IN (SELECT product_id FROM shop_products) AS known
    FROM shop_order_items
)"""


def _count_table_violations(
    table_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    counts = quality.count_violations(df, checks)
    return counts.select(lit(table_name).alias("table_name"), "*")


def _rules_to_checks(rules: Mapping[str, str], weight: str = "1") -> list[Check]:
    return [
        Check(name, F.expr(f"zeroifnull(sum({weight}) FILTER (WHERE {condition}))"))
        for name, condition in rules.items()
    ]


def raw_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicate keys, nulls and invalid quantities in a single scan per raw table."""
    checks_by_table = {
        "shop_users": [],
        "shop_products": [quality.not_null("null_category", ["category"])],
        "shop_orders": [
            quality.unique("duplicate_order_id", ["order_id"]),
            quality.not_null("null_user_id", ["user_id"]),
        ],
        "shop_order_items": [
            quality.not_null("null_product_id", ["product_id"]),
            quality.never("bad_quantity", F.expr(LINE_RULES["bad_quantity"])),
        ],
        "order_envelopes": [quality.unique("duplicate_event_id", ["event_id"])],
    }
    row_count_check = Check("rows", count("*"))
    return union_by_name(
        _count_table_violations(
            name, read_table(spark, data_dir, name), [row_count_check, *checks]
        )
        for name, checks in checks_by_table.items()
    ).toDF("table_name", "metric", "rows_cnt")


RAW_DEFECT_PROFILE_SQL = """
SELECT 'shop_users' AS table_name, 'rows' AS metric, count(*) AS rows_cnt FROM shop_users
UNION ALL SELECT 'shop_products', unnest(['rows', 'null_category']),
    unnest([count(*), count(*) - count(category)]) FROM shop_products
UNION ALL SELECT 'shop_orders', unnest(['rows', 'duplicate_order_id', 'null_user_id']),
    unnest([count(*), count(*) - count(DISTINCT order_id), count(*) - count(user_id)])
    FROM shop_orders
UNION ALL SELECT 'shop_order_items', unnest(['rows', 'null_product_id', 'bad_quantity']),
    unnest([count(*), count(*) - count(product_id), count(*) FILTER (quantity <= 0)])
    FROM shop_order_items
UNION ALL SELECT 'order_envelopes', unnest(['rows', 'duplicate_event_id']),
    unnest([count(*), count(*) - count(DISTINCT event_id)]) FROM order_envelopes
"""


def quality_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cleaning rules by the number of raw rows that violate them, highest first.

    Order lines are pre-aggregated by product and quantity sign, so only those counts are joined.
    """
    orders, _ = _read_with_foreign_key_flags(spark, data_dir)
    raw = read_raw_shop(spark, data_dir)
    line_counts = raw.order_items.groupBy(
        "product_id", signum("quantity").alias("quantity")
    ).count()
    flagged_line_counts = with_match_flag(
        line_counts, raw.products, "product_id", "is_known"
    )
    orders = orders.withColumn("valid_order_id", F.expr("IF(is_known, order_id, NULL)"))
    envelopes = read_table(spark, data_dir, "order_envelopes")
    order_checks = [
        *_rules_to_checks(ORDER_RULES),
        quality.unique("duplicate_order", ["valid_order_id"]),
    ]
    counts = [
        _count_table_violations("shop_orders", orders, order_checks),
        _count_table_violations(
            "shop_order_items",
            flagged_line_counts,
            _rules_to_checks(LINE_RULES, weight="count"),
        ),
        _count_table_violations(
            "order_envelopes",
            envelopes,
            [quality.unique("duplicate_event", ["event_id"])],
        ),
    ]
    violations_by_rule = union_by_name(counts).withColumnRenamed("check_name", "rule")
    return violations_by_rule.withColumn("error_rank", rank_by("violations"))


QUALITY_ERROR_RANKING_SQL = f"""{_FOREIGN_KEY_FLAGS_SQL},
rules(table_name, rule, violations) AS (
    SELECT 'shop_orders', unnest(['null_user', 'unknown_user', 'duplicate_order']),
        unnest([count(*) - count(user_id), count(user_id) FILTER (NOT known),
                count(*) FILTER (known) - count(DISTINCT order_id) FILTER (known)])
    FROM raw_orders
    UNION ALL
    SELECT 'shop_order_items', unnest(['null_product', 'unknown_product', 'bad_quantity']),
        unnest([count(*) - count(product_id), count(product_id) FILTER (NOT known),
                count(*) FILTER (quantity <= 0)])
    FROM raw_lines
    UNION ALL
    SELECT 'order_envelopes', 'duplicate_event', count(*) - count(DISTINCT event_id)
    FROM order_envelopes
)
SELECT *, dense_rank() OVER (ORDER BY violations DESC)::INT AS error_rank FROM rules
"""


def read_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders and order lines rejected by cleaning, with all rejection `reasons`."""
    orders, lines = _read_with_foreign_key_flags(spark, data_dir)
    # Use an aggregate to pick the row to keep; `row_number` would shuffle all of an order's
    # duplicates to a single task.
    first_occurrences = (
        orders.filter("is_known")
        .groupBy("order_id")
        .agg(
            count("*").alias("copies"),
            F.min(struct("order_ts", ROW_ID)).alias("survivor"),
        )
        .filter("copies > 1")
    )
    order_rules = {
        **ORDER_RULES,
        "duplicate_order": f"is_known AND {ROW_ID} != survivor.{ROW_ID}",
    }
    rejected = [
        _find_rejected_rows(
            "shop_orders",
            join_dimension(orders, first_occurrences, "order_id", "left"),
            order_rules,
        ),
        _find_rejected_rows("shop_order_items", lines, LINE_RULES),
    ]
    return union_by_name(rejected).select(
        *("table_name", "order_id", "user_id", "order_ts", "status", "payment_method"),
        *("product_id", "quantity", "reasons"),
    )


def _find_rejected_rows(
    table_name: str, df: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    violated_rules = [when(F.expr(rules[name]), name) for name in sorted(rules)]
    rejected = df.withColumn("reasons", concat_ws(",", *violated_rules)).filter(
        "reasons != ''"
    )
    return rejected.withColumn("table_name", lit(table_name))


REJECTED_ROWS_SQL = f"""{_FOREIGN_KEY_FLAGS_SQL},
explained AS (
    SELECT 'shop_orders' AS table_name, * EXCLUDE (known), NULL::BIGINT AS product_id,
           NULL::INT AS quantity,
           CASE WHEN user_id IS NULL THEN 'null_user'
                WHEN NOT known THEN 'unknown_user'
                WHEN row_number() OVER (PARTITION BY order_id, known ORDER BY order_ts) > 1
                THEN 'duplicate_order' ELSE '' END AS reasons
    FROM raw_orders
    UNION ALL BY NAME
    SELECT 'shop_order_items' AS table_name, * EXCLUDE (known),
           concat_ws(',', CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
                     CASE WHEN product_id IS NULL THEN 'null_product'
                          WHEN NOT known THEN 'unknown_product' END) AS reasons
    FROM raw_lines
)
SELECT * FROM explained WHERE reasons != ''
"""


def orders_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by first submission date, and how many have no row matching a known user.

    Most rejected rows are only duplicates, but these unmatched orders are missing from every mart.
    """
    orders, _ = _read_with_foreign_key_flags(spark, data_dir)
    return (
        orders.groupBy("order_id")
        .agg(
            F.expr("CAST(min(order_ts) AS DATE) AS order_date"),
            F.expr("any(is_known) AS kept"),
        )
        .groupBy("order_date")
        .agg(F.expr("count(*) AS orders_cnt"), F.expr("count_if(NOT kept) AS lost_cnt"))
    )


ORDERS_LOST_IN_CLEANING_SQL = f"""{_FOREIGN_KEY_FLAGS_SQL},
submitted AS (SELECT order_id, min(order_ts)::DATE AS order_date FROM raw_orders GROUP BY order_id)
SELECT order_date, count(*) AS orders_cnt,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders WHERE known)) AS lost_cnt
FROM submitted GROUP BY order_date
"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, output and dropped row counts for each cleaning stage.

    Counts come from conditional aggregates rather than running the stages in sequence, so the
    order lines are read only once.
    """
    orders, lines = _read_with_foreign_key_flags(spark, data_dir)
    lines_per_order = lines.groupBy("order_id").agg(
        F.expr("count(*) AS raw"),
        F.expr("count(product_id) AS filled"),
        F.expr("count_if(product_id IS NOT NULL AND quantity > 0) AS positive"),
        F.expr("count_if(is_known AND quantity > 0) AS known"),
    )
    lines_per_order = with_match_flag(
        lines_per_order, orders.filter("is_known"), "order_id", "kept"
    )
    order_stages = {
        "user_filled": "count(user_id)",
        "user_known": "count_if(is_known)",
        "deduplicated": "count(DISTINCT IF(is_known, order_id, NULL))",
    }
    line_stages = {
        "product_filled": "sum(filled)",
        "quantity_positive": "sum(positive)",
        "product_known": "sum(known)",
        "order_kept": "sum(IF(kept, known, 0))",
    }
    envelopes = read_table(spark, data_dir, "order_envelopes")
    envelope_stages = {"deduplicated": "count(DISTINCT event_id)"}
    return union_by_name(
        [
            _count_rows_by_stage("shop_orders", orders, "count(*)", order_stages),
            _count_rows_by_stage(
                "shop_order_items", lines_per_order, "sum(raw)", line_stages
            ),
            _count_rows_by_stage(
                "order_envelopes", envelopes, "count(*)", envelope_stages
            ),
        ]
    )


def _count_rows_by_stage(
    table_name: str, df: DataFrame, raw_count_expr: str, stages: Mapping[str, str]
) -> DataFrame:
    """Return one row per stage, given SQL aggregates for the raw and stage output row counts."""
    row_counts = array(
        *(zeroifnull(F.expr(expr)) for expr in (raw_count_expr, *stages.values()))
    )
    return (
        df.agg(row_counts.alias("sizes"), lit(table_name).alias("table_name"))
        .select("*", posexplode(lit(list(stages))).alias("place", "stage"))
        .selectExpr(
            "table_name",
            "place + 1 AS stage_no",
            "stage",
            "sizes[place] AS rows_in",
            "sizes[place + 1] AS rows_out",
            "sizes[place] - sizes[place + 1] AS rows_lost",
        )
    )


STAGE_ROW_COUNTS_SQL = f"""{_FOREIGN_KEY_FLAGS_SQL},
user_filled AS (FROM raw_orders WHERE user_id IS NOT NULL),
user_known AS (FROM user_filled WHERE known),
product_filled AS (FROM raw_lines WHERE product_id IS NOT NULL),
quantity_positive AS (FROM product_filled WHERE quantity > 0),
product_known AS (FROM quantity_positive WHERE known),
order_kept AS (FROM product_known SEMI JOIN user_known USING (order_id)),
sizes(table_name, stage_no, stage, rows_out) AS (
    SELECT 'shop_orders', 0, 'raw', count(*) FROM raw_orders
    UNION ALL SELECT 'shop_orders', 1, 'user_filled', count(*) FROM user_filled
    UNION ALL SELECT 'shop_orders', 2, 'user_known', count(*) FROM user_known
    UNION ALL SELECT 'shop_orders', 3, 'deduplicated', count(DISTINCT order_id) FROM user_known
    UNION ALL SELECT 'shop_order_items', 0, 'raw', count(*) FROM raw_lines
    UNION ALL SELECT 'shop_order_items', 1, 'product_filled', count(*) FROM product_filled
    UNION ALL SELECT 'shop_order_items', 2, 'quantity_positive', count(*) FROM quantity_positive
    UNION ALL SELECT 'shop_order_items', 3, 'product_known', count(*) FROM product_known
    UNION ALL SELECT 'shop_order_items', 4, 'order_kept', count(*) FROM order_kept
    UNION ALL SELECT 'order_envelopes', 0, 'raw', count(*) FROM order_envelopes
    UNION ALL SELECT 'order_envelopes', 1, 'deduplicated', count(DISTINCT event_id)
    FROM order_envelopes
)
SELECT table_name, stage_no, stage,
       lag(rows_out) OVER (PARTITION BY table_name ORDER BY stage_no) AS rows_in,
       rows_out, rows_in - rows_out AS rows_lost
FROM sizes QUALIFY stage_no > 0
"""
