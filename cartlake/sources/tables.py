"""Schemas and readers for the shop's raw tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.sources.filesystem import exists

ROW_ID = "row_id"

_ORDER_IMAGE_TYPE = (
    "STRUCT<order_id STRING, user_id BIGINT, status STRING, payment_method STRING>"
)

SCHEMAS = {
    "shop_users": (
        "user_id BIGINT, name STRING, country STRING, city STRING, segment STRING, "
        "marketing_channel STRING, signup_date DATE"
    ),
    "shop_products": (
        "product_id BIGINT, product_name STRING, category STRING, brand STRING, price DOUBLE, "
        "is_active BOOLEAN"
    ),
    "shop_orders": (
        "order_id STRING, user_id BIGINT, order_ts TIMESTAMP_NTZ, status STRING, "
        "payment_method STRING"
    ),
    "shop_order_items": "order_id STRING, product_id BIGINT, quantity INT",
    "order_envelopes": (
        "event_id STRING, entity STRING, entity_id STRING, op STRING, event_ts STRING, "
        f"ingest_ts STRING, before {_ORDER_IMAGE_TYPE}, after {_ORDER_IMAGE_TYPE}"
    ),
    "order_events": (
        "event_id STRING, order_id BIGINT, user_id BIGINT, op STRING, status STRING, "
        "amount DOUBLE, city STRING, event_ts STRING, ingest_ts STRING"
    ),
    "lake_orders": (
        "order_id BIGINT, user_id BIGINT, order_ts TIMESTAMP_NTZ, order_date DATE, "
        "status STRING, channel STRING, updated_at TIMESTAMP_NTZ, load_no INT"
    ),
    "lake_order_items": (
        "item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, discount_pct DOUBLE"
    ),
    "daily_transactions": (
        "transaction_id STRING, user_id BIGINT, amount DOUBLE, currency STRING, "
        "event_time TIMESTAMP_NTZ, file_date DATE"
    ),
    "flat_orders": (
        "order_id BIGINT, user_id BIGINT, product_id BIGINT, city STRING, channel STRING, "
        "status STRING, amount DOUBLE, discount DOUBLE, created_at STRING, order_date DATE"
    ),
    "order_csv_lines": "file_name STRING, line_no BIGINT, line STRING",
    "feature_lines": "line_id BIGINT, line STRING",
    "documents": "doc_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, with_row_id: bool = False
) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema.

    `with_row_id` adds `ROW_ID`, a hash of the file path and row index. It distinguishes duplicate
    rows and, unlike a generated ID, is deterministic across scans and task retries.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if with_row_id:
        return df.selectExpr(
            "*", f"xxhash64(_metadata.file_path, _metadata.row_index) AS {ROW_ID}"
        )
    return df


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each known table in `data_dir` as a temporary view of the same name."""
    for name in SCHEMAS:
        if exists(spark, f"{data_dir}/{name}.parquet"):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, such as a lookup table or model coefficients.

    Passing the data as Arrow embeds it in the query plan, so Spark knows its size and needs no
    Python workers to read it.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
