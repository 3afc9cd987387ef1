"""Read and write a layer's four shop tables and its order CDC tables."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from cartlake.operators.changes import apply_changes
from cartlake.operators.counters import RowCounter
from cartlake.plans.change_feeds import ORDER_FIELDS
from cartlake.plans.shop import REQUIRED_COLUMNS, Shop, clean_shop
from cartlake.session import run_concurrently
from cartlake.sources.csv_files import write_csv
from cartlake.sources.parquet import store

logger = logging.getLogger(__name__)


class CdcTables(NamedTuple):
    """The silver CDC tables: deduplicated events and the current orders after applying them."""

    order_events: DataFrame
    current_orders: DataFrame


def csv_paths(layer_dir: str) -> list[str]:
    """`users.csv`, `products.csv`, `orders.csv` and `order_items.csv` in a folder."""
    return [f"{layer_dir}/{name}.csv" for name in Shop._fields]


def write_csv_layer(shop: Shop, layer_dir: str, compressed: bool = False) -> None:
    """Write each table as CSV to its path from `csv_paths`."""
    write = partial(write_csv, compressed=compressed)
    write_tasks = (
        partial(write, df, path) for df, path in zip(shop, csv_paths(layer_dir))
    )
    run_concurrently(shop.orders.sparkSession, *write_tasks)


def write_layer(shop: Shop, layer_dir: str) -> Shop:
    """Write each table as Parquet to `<layer_dir>/<name>` and return the stored tables."""
    return Shop(*_write_tables(shop, layer_dir))


def read_layer(spark: SparkSession, layer_dir: str) -> Shop:
    """Read the tables written by `write_layer`."""
    return Shop(*(spark.read.parquet(f"{layer_dir}/{name}") for name in Shop._fields))


def write_silver(raw: Shop, layer_dir: str) -> Shop:
    """Clean and write the tables, warning for each required key or timestamp column with nulls."""
    counters = {
        name: RowCounter(
            getattr(raw, name), **{column: isnull(column) for column in columns}
        )
        for name, columns in REQUIRED_COLUMNS.items()
    }
    instrumented = raw._replace(
        **{name: counter.rows for name, counter in counters.items()}
    )
    silver = write_layer(clean_shop(instrumented), layer_dir)
    for name, columns in REQUIRED_COLUMNS.items():
        for column in columns:
            if null_count := counters[name][column]:
                logger.warning(
                    "Dropped %d rows of %s without a usable %s",
                    null_count,
                    name,
                    column,
                )
    return silver


def write_cdc_tables(
    silver: Shop, events: DataFrame, layer_dir: str, latest: DataFrame | None = None
) -> CdcTables:
    """Write the flattened CDC events and the current orders with their last applied `event_id`.

    Pass the latest event per order as `latest` if a streaming job already maintains that state.
    """
    base_orders_df = silver.orders.selectExpr(
        "order_id", "order_ts", *ORDER_FIELDS, "NULL AS event_id"
    )
    changes_df = events if latest is None else latest
    tables = CdcTables(
        order_events=events.distinct(),
        current_orders=apply_changes(
            base_orders_df, changes_df, "order_id", [*ORDER_FIELDS, "event_id"]
        ),
    )
    return CdcTables(*_write_tables(tables, layer_dir))


def read_cdc_tables(spark: SparkSession, layer_dir: str) -> CdcTables:
    """Read the tables written by `write_cdc_tables`."""
    return CdcTables(
        *(spark.read.parquet(f"{layer_dir}/{name}") for name in CdcTables._fields)
    )


def _write_tables(tables: Shop | CdcTables, layer_dir: str) -> list[DataFrame]:
    write_tasks = (
        partial(store, df, f"{layer_dir}/{name}")
        for name, df in tables._asdict().items()
    )
    return run_concurrently(tables[0].sparkSession, *write_tasks)
