"""End-to-end pipeline: batch layers, the order CDC feed, and data quality checks on both."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from cartlake.jobs.batch_marts import Mart, core_marts, publish_marts, read_exports
from cartlake.jobs.layers import (
    write_cdc_tables,
    write_layer,
    write_silver,
    write_csv_layer,
)
from cartlake.jobs.load_checks import check_load
from cartlake.operators import quality
from cartlake.plans.change_feeds import flatten_order_envelopes
from cartlake.plans.current_orders import aggregate_by_status_and_payment
from cartlake.plans.shop import Shop, aggregate_order_totals, read_raw_shop
from cartlake.session import cached, run_concurrently
from cartlake.sources.json_lines import write_json_lines
from cartlake.sources.lineage import LINEAGE_COLUMNS, with_lineage
from cartlake.sources.parquet import store
from cartlake.sources.tables import ROW_ID, SCHEMAS, read_table
from cartlake.sources.workspace import Workspace
from cartlake.streaming.bronze import (
    LOAD_TIME_COLUMN,
    read_bronze_stream,
    ingest_events,
)
from cartlake.streaming.files import filter_well_formed
from cartlake.streaming.state import update_state

logger = logging.getLogger(__name__)

FEED_FOLDER = "cdc_orders"


class PipelineResult(NamedTuple):
    """Pipeline outputs. If there are `failures` (keyed by check name), no `marts` are published."""

    marts: dict[str, DataFrame]
    failures: dict[str, int]
    report: DataFrame
    bronze: list[DataFrame]
    silver: list[DataFrame]


def run_batch_and_cdc(
    spark: SparkSession, raw_dir: str, out_dir: str, multi_line: bool = False
) -> PipelineResult:
    """Build `bronze`, `silver`, `quality_report` and `gold` under `out_dir`.

    `raw_dir` contains the four CSV exports and a `cdc_orders` directory of JSON Lines envelopes.
    Batch layers are overwritten and the CDC feed resumes from its checkpoint, so reruns do not
    create duplicates. Gold is overwritten only if every check in `check_load` passes.
    """
    (bronze, silver), (envelopes, state) = run_concurrently(
        spark,
        partial(_load_exports, spark, raw_dir, out_dir, multi_line),
        partial(load_feed, spark, raw_dir, out_dir),
    )
    events = flatten_order_envelopes(
        filter_well_formed(envelopes).drop(LOAD_TIME_COLUMN)
    )
    cdc_tables = write_cdc_tables(silver, events, f"{out_dir}/silver", latest=state)
    order_totals = aggregate_order_totals(silver.order_items)
    status_sales = aggregate_by_status_and_payment(
        cdc_tables.current_orders, order_totals
    )
    # The core marts depend on the same order totals, so Spark reuses the cached result.
    with cached(order_totals), core_marts(silver) as batch_marts:
        marts = [
            *batch_marts,
            Mart("current", status_sales, ["status", "payment_method"]),
        ]
        mart_dfs = {mart.name: mart.rows for mart in marts}
        with cached(*mart_dfs.values()):
            report = store(
                check_load(silver, cdc_tables, marts), f"{out_dir}/quality_report"
            )
            if failures := quality.failures(report):
                logger.error(
                    "Gold was not published. %s", quality.QualityError(failures)
                )
            else:
                mart_dfs = publish_marts(spark, marts, f"{out_dir}/gold")
    return PipelineResult(
        mart_dfs, failures, report, [*bronze, envelopes], [*silver, state, *cdc_tables]
    )


def load_feed(
    spark: SparkSession, raw_dir: str, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Incrementally ingest CDC envelopes. Safe to call repeatedly between full pipeline runs.

    Returns the bronze table, including malformed records, and the latest flattened event per order.
    """
    input_dir = f"{raw_dir}/{FEED_FOLDER}"
    bronze_dir = f"{out_dir}/bronze/order_envelopes"
    bronze = ingest_events(spark, input_dir, bronze_dir, SCHEMAS["order_envelopes"])
    new_events = flatten_order_envelopes(read_bronze_stream(bronze, bronze_dir))
    return (
        bronze,
        update_state(new_events, f"{out_dir}/silver/order_state", "order_id").read(),
    )


def _load_exports(
    spark: SparkSession, raw_dir: str, out_dir: str, multi_line: bool
) -> tuple[Shop, Shop]:
    """Load the CSV exports into bronze and silver, and return both layers."""
    exports = Shop(*map(with_lineage, read_exports(spark, raw_dir, multi_line)))
    bronze = write_layer(exports, f"{out_dir}/bronze")
    without_lineage = Shop(*(df.drop(*LINEAGE_COLUMNS) for df in bronze))
    return bronze, write_silver(without_lineage, f"{out_dir}/silver")


def batch_and_cdc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_batch_and_cdc` on stored tables; return current orders by status and payment method.

    The CDC feed is written in two batches. The streaming queries stop after the first batch, and
    the full pipeline run resumes them from their checkpoints.
    """
    workspace = Workspace(spark)
    raw_dir = workspace.path("raw")
    out_dir = workspace.path("output")
    envelopes = read_table(spark, data_dir, "order_envelopes", with_row_id=True)

    def write_batch(batch_index: int) -> None:
        batch_df = envelopes.filter(pmod(ROW_ID, 2) == batch_index).drop(ROW_ID)
        write_json_lines(
            batch_df, f"{raw_dir}/{FEED_FOLDER}", mode="append", compressed=True
        )

    def prepare_cdc_feed() -> None:
        write_batch(0)
        load_feed(spark, raw_dir, out_dir)
        write_batch(1)

    exports = read_raw_shop(spark, data_dir)
    run_concurrently(
        spark,
        prepare_cdc_feed,
        partial(write_csv_layer, exports, raw_dir, compressed=True),
    )
    return run_batch_and_cdc(spark, raw_dir, out_dir, multi_line=True).marts["current"]
