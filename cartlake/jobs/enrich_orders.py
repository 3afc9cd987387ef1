"""Enrich an orders file with details from a users file and write the result as CSV."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from cartlake.functions.times import parse_local_time
from cartlake.operators.counters import RowCounter
from cartlake.operators.joins import join_dimension
from cartlake.session import run_concurrently
from cartlake.sources.csv_files import read_csv_inferred, read_written_csv, write_csv
from cartlake.sources.tables import read_table
from cartlake.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Columns read as strings even when schema inference would detect a number or a date.
TEXT_COLUMNS = frozenset(
    {
        "city",
        "channel",
        "status",
        "created_at",
        "name",
        "country",
        "segment",
        "marketing_channel",
    }
)


def with_user_details(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Parse `created_at` and left join the user columns onto the orders.

    User columns whose names collide with order columns are prefixed with `user_`. Orders with no
    matching user are retained, with nulls in all added columns.
    """
    conflicting_columns = (set(users.columns) & set(orders.columns)) - {"user_id"}
    user_details_df = users.withColumnsRenamed(
        {name: f"user_{name}" for name in conflicting_columns}
    )
    parsed_orders_df = orders.withColumn("created_at", parse_local_time("created_at"))
    return join_dimension(
        parsed_orders_df, user_details_df.dropDuplicates(["user_id"]), "user_id", "left"
    )


def run_enrich_orders(
    spark: SparkSession,
    orders_path: str,
    users_path: str,
    out_path: str,
    multi_line: bool = False,
) -> DataFrame:
    """Add user details to orders with a non-null amount, write them, and read the output back.

    Input schemas are inferred. Raises `FileNotFoundError` if an input is missing.
    """
    read = partial(
        read_csv_inferred, spark, text_columns=TEXT_COLUMNS, multi_line=multi_line
    )
    inputs = run_concurrently(
        spark, partial(read, orders_path), partial(read, users_path)
    )
    orders_counter, users_counter = map(RowCounter, inputs)
    flagged_users_df = users_counter.rows.withColumn("_is_known", lit(True))
    enriched_df = with_user_details(
        orders_counter.rows.dropna(subset="amount"), flagged_users_df
    )
    output_counter = RowCounter(enriched_df, unmatched=isnull("_is_known"))
    output_df = output_counter.rows.drop("_is_known")
    write_csv(output_df, out_path)
    logger.info(
        "Loaded %d orders and %d users", orders_counter["all"], users_counter["all"]
    )
    logger.info("%d orders are left after cleaning", output_counter["all"])
    if output_counter["unmatched"]:
        logger.warning("%d orders have no known user", output_counter["unmatched"])
    return read_written_csv(spark, out_path, output_df.schema)


def enrich_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich CSV exports of the source tables and cast the result back to the source types."""
    orders = read_table(spark, data_dir, "flat_orders")
    users = read_table(spark, data_dir, "shop_users")
    workspace = Workspace(spark)
    orders_path = workspace.path("orders.csv")
    users_path = workspace.path("users.csv")
    run_concurrently(
        spark,
        partial(write_csv, orders, orders_path),
        partial(write_csv, users, users_path),
    )
    out_path = workspace.path("enriched")
    output_df = run_enrich_orders(
        spark, orders_path, users_path, out_path, multi_line=True
    )
    target_types = dict(with_user_details(orders, users).dtypes)
    return output_df.selectExpr(
        *(f"CAST({name} AS {target_types[name]})" for name in output_df.columns)
    )


ENRICHED_ORDERS_SQL = r"""
SELECT order_id, user_id, product_id, nullif(o.city, '') AS city, nullif(channel, '') AS channel,
       nullif(status, '') AS status, amount, discount,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_at,
       order_date, nullif(name, '') AS name, nullif(country, '') AS country,
       nullif(u.city, '') AS user_city, nullif(segment, '') AS segment,
       nullif(marketing_channel, '') AS marketing_channel, signup_date
FROM flat_orders AS o LEFT JOIN (SELECT DISTINCT * FROM shop_users) AS u USING (user_id)
WHERE amount IS NOT NULL
"""
