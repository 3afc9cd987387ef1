"""Run a job or a report. The exit status is 1 if a check failed or a day was not loaded."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs.acceptance import run_acceptance
from cartlake.jobs.batch_and_cdc import run_batch_and_cdc
from cartlake.jobs.batch_marts import run_batch_marts
from cartlake.jobs.chosen_marts import REPORTS, publish_report
from cartlake.jobs.daily_transactions import days_between, run_daily_load
from cartlake.jobs.deliveries import IncrementalOrderStore
from cartlake.jobs.enrich_orders import run_enrich_orders
from cartlake.jobs.lakehouse import run_lakehouse
from cartlake.jobs.order_intake import run_order_intake
from cartlake.operators.quality import QualityError, failures
from cartlake.plans.lake import read_raw_lake
from cartlake.session import build_session
from cartlake.sources.parquet import write_parquet
from cartlake.sources.tables import read_table, register_tables
from cartlake.streaming.orders import run_order_stream, track_flat_orders

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], bool]


def enrich_orders(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Add user details to an order CSV file."""
    run_enrich_orders(
        spark, args.orders_csv, args.users_csv, args.out_dir, args.multi_line
    )
    return True


def daily_transactions(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load one day of transaction files, or backfill a range of days."""
    days = days_between(args.day, args.until or args.day)
    outcome = run_daily_load(
        spark, args.raw_dir, args.processed_dir, days, multi_line=args.multi_line
    )
    return not (outcome.failed or outcome.rejected)


def batch_marts(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Turn the four shop CSV exports into a silver layer and three marts."""
    run_batch_marts(spark, args.raw_dir, args.out_dir, args.multi_line)
    return True


def batch_and_cdc(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build all batch layers and apply the order change feed."""
    return not run_batch_and_cdc(
        spark, args.raw_dir, args.out_dir, args.multi_line
    ).failures


def acceptance(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the batch and change-feed load twice, and report all checks of it."""
    return not failures(
        run_acceptance(spark, args.raw_dir, args.out_dir, args.multi_line)
    )


def publish_mart(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish a sales, product or buyer report from the stored silver layer."""
    return not publish_report(spark, args.lake_dir, args.name, args.orders).failures


def order_intake(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Take dirty order files to silver, and quarantine the lines that cannot be used."""
    users = read_table(spark, args.data_dir, "shop_users")
    run_order_intake(spark, args.raw_dir, users, args.out_dir)
    return True


def deliver_orders(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Upsert one named delivery of order versions, and refresh the days that it changes."""
    IncrementalOrderStore(spark, args.out_dir).deliver(
        args.name, read_raw_lake(spark, args.data_dir)
    )
    return True


def lakehouse(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Take versioned orders to gold marts of net revenue."""
    return run_lakehouse(read_raw_lake(spark, args.data_dir), args.out_dir).published


def order_stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Drain new change-event files and refresh the current orders."""
    run_order_stream(spark, args.inbox, args.out_dir)
    return True


def track_orders(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Apply new change-event files to the current orders, and quarantine broken lines."""
    track_flat_orders(spark, args.inbox, args.out_dir)
    return True


def report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a report by its place in the library, such as plans.sales_reports.weekly_revenue."""
    _output_result(
        pkgutil.resolve_name(f"cartlake.{args.name}")(spark, args.data_dir), args
    )
    return True


def sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL over the tables of a folder."""
    register_tables(spark, args.data_dir)
    _output_result(spark.sql(args.statement), args)
    return True


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        result.explain("formatted")
    elif args.out_dir:
        write_parquet(result, args.out_dir)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, *arguments: str) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        command.set_defaults(run=run)
        for argument in arguments:
            command.add_argument(argument)
        return command

    def add_csv_job(run: Command, *arguments: str) -> argparse.ArgumentParser:
        command = add(run, *arguments)
        explanation = (
            "quoted fields may hold line breaks; each file is then read by one task"
        )
        command.add_argument("--multi-line", action="store_true", help=explanation)
        return command

    add_csv_job(enrich_orders, "orders_csv", "users_csv", "out_dir")
    daily = add_csv_job(daily_transactions, "raw_dir", "processed_dir")
    daily.add_argument("day", type=date.fromisoformat)
    daily.add_argument(
        "--until", type=date.fromisoformat, help="the last day of a backfill"
    )
    add_csv_job(batch_marts, "raw_dir", "out_dir")
    add_csv_job(batch_and_cdc, "raw_dir", "out_dir")
    add_csv_job(acceptance, "raw_dir", "out_dir")
    mart = add(publish_mart, "lake_dir")
    mart.add_argument("name", choices=REPORTS)
    mart.add_argument("--orders", choices=["batch", "current"], default="current")
    add(order_intake, "raw_dir", "data_dir", "out_dir")
    add(deliver_orders, "name", "data_dir", "out_dir")
    add(lakehouse, "data_dir", "out_dir")
    add(order_stream, "inbox", "out_dir")
    add(track_orders, "inbox", "out_dir")
    for command in (add(report, "name", "data_dir"), add(sql, "statement", "data_dir")):
        output = command.add_mutually_exclusive_group()
        output.add_argument(
            "--out-dir", help="write Parquet instead of showing the first rows"
        )
        output.add_argument(
            "--explain", action="store_true", help="show the plan of the result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command that `argv` names and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        return 0 if args.run(build_session(), args) else 1
    except (QualityError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
