"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.etl.cleaning import DEFAULT_RULES, CleaningRules
from starmart.named_queries import load_named_queries
from starmart.plans import incremental, publish, refresh
from starmart.quality.exports import (
    ExportsRefusedError,
    infer_schema,
    filter_invalid_files,
    validate_files,
)
from starmart.reports.headline import DEFAULT_LIMIT
from starmart.schemas import PRIMARY_KEYS, RAW_SALES
from starmart.session import build_session
from starmart.sources import csv_exports
from starmart.sources.jdbc import Database
from starmart.sources.published import ForeignFolderError, superseded_folders
from starmart.sources.scratch import materialise
from starmart.sources.store import LoadRefusedError, StarStore
from starmart.sources.table_set import ConcurrentWriteError, MissingTableError, TableSet
from starmart.streaming import ingest, runner

JDBC_URL_VARIABLE = "STARMART_JDBC_URL"

# Faults of the input rather than of the program: a message serves better than a traceback.
_USER_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    ExportsRefusedError,
    ForeignFolderError,
    LoadRefusedError,
    MissingTableError,
)
_SHOW_OPTIONS = {"n": 50, "truncate": 60}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        return options.run(build_session(options.master), options) or 0
    except _USER_ERRORS as refusal:
        print(refusal, file=sys.stderr)
        return 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a store from CSV exports."""
    reading = (_build_cleaning_rules(options), options.strict, options.multi_line)
    refresh.full_refresh(spark, options.exports, options.store, *reading).show()


def _ensure(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a store's headline figures, building it from CSV exports first if it is not ready."""
    read = partial(_records, spark, options)
    refresh.refresh_if_not_ready(
        spark, read, options.store, _build_cleaning_rules(options)
    ).show()


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show what CSV exports would turn into, storing nothing."""
    star = refresh.run_etl(
        spark,
        options.exports,
        _build_cleaning_rules(options),
        multi_line=options.multi_line,
    )
    star.orders.show()


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the CSV exports that a strict refresh would refuse; fail if there are any."""
    files = csv_exports.list_files(spark, options.exports)
    lines = csv_exports.read_lines(spark, options.exports, options.multi_line)
    refused = materialise(
        filter_invalid_files(
            validate_files(files, lines, _build_cleaning_rules(options))
        )
    )
    refused.orderBy("file_name").show(**_SHOW_OPTIONS)
    return 0 if refused.isEmpty() else 1


def _infer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the column types and date format of each CSV export, inferred from its values."""
    columns = infer_schema(
        csv_exports.read_lines(spark, options.exports, options.multi_line)
    )
    columns.orderBy("file_name", "position").show(**_SHOW_OPTIONS)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the unseen orders of CSV exports to a store."""
    store = StarStore(spark, options.store)
    incremental.incremental_load(
        _records(spark, options), store, _build_cleaning_rules(options)
    )


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet batch of staged orders into a store, and show the months that it changes."""
    staged = spark.read.parquet(options.batch)
    months = incremental.restate_months(staged, StarStore(spark, options.store))
    months.filter("changed").orderBy("month").show(**_SHOW_OPTIONS)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extend a store from the Parquet files of raw records that arrive in a folder."""
    feed = runner.read_feed(spark, options.feed, RAW_SALES)
    store = StarStore(spark, options.store)
    ingest.start_star_load(
        feed, store, _build_cleaning_rules(options), options.interval
    ).awaitTermination()


def _status(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show a store's headline figures; fail if it is not ready."""
    store = StarStore(spark, options.store)
    if not store.is_ready():
        print(f"{store.folder} is not ready", file=sys.stderr)
        return 1
    refresh.store_summary(store).show()
    return 0


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a store's tables into few files, sorted by primary key."""
    store = StarStore(spark, options.store)
    for name, key in PRIMARY_KEYS.items():
        store.compact(name, sort_by=key)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that a store, or a folder of published results, no longer needs."""
    unused = TableSet(spark, options.store).unused_folders()
    for folder in unused + superseded_folders(spark, options.store):
        print(folder)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the seven headline reports of a store, and show them."""
    reports = publish.publish_reports(
        spark, options.store, options.output, options.limit
    )
    for name, report in reports.items():
        print(name)
        report.show(**_SHOW_OPTIONS)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a store's orders as one wide table in monthly folders, and print where it lies."""
    star = StarStore(spark, options.store).star()
    publish.export_flat_orders(star, options.output)
    print(f"{options.output}/{publish.FLAT_ORDERS}")


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the star tables of a relational database with those of a store."""
    Database(spark, options.url).publish(StarStore(spark, options.store).star()).show()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = load_named_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(**_SHOW_OPTIONS)


def _records(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tokens = _build_cleaning_rules(options).missing_tokens
    return csv_exports.read_exports(spark, options.exports, tokens, options.multi_line)


def _build_cleaning_rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        missing_tokens=options.missing_token or DEFAULT_RULES.missing_tokens,
        date_formats=options.date_format or DEFAULT_RULES.date_formats,
        missing_region=options.missing_region,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Sales ETL and reports on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    cleaning = argparse.ArgumentParser(add_help=False)
    cleaning.add_argument(
        "--date-format", action="append", help="accepted format; repeatable"
    )
    cleaning.add_argument(
        "--missing-token", action="append", help="text for null; repeatable"
    )
    cleaning.add_argument("--missing-region", help="region for records that have none")

    def command(
        run: Callable, *folders: str, cleans: bool = False
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(run)
        subparser = commands.add_parser(
            run.__name__.removeprefix("_"),
            help=purpose,
            description=purpose,
            parents=[cleaning] if cleans else [],
        )
        for folder in folders:
            subparser.add_argument(folder)
        if "exports" in folders:
            subparser.add_argument(
                "--multi-line",
                action="store_true",
                help="quoted fields may hold line breaks",
            )
        subparser.set_defaults(run=run)
        return subparser

    command(_validate, "exports", cleans=True)
    command(_infer, "exports")
    command(_preview, "exports", cleans=True)
    command(_refresh, "exports", "store", cleans=True).add_argument(
        "--strict",
        action="store_true",
        help="refuse the load if any file fails validation",
    )
    command(_ensure, "exports", "store", cleans=True)
    command(_load, "exports", "store", cleans=True)
    command(_upsert, "batch", "store")
    command(_follow, "feed", "store", cleans=True).add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop once the folder is worked off',
    )
    command(_status, "store")
    command(_compact, "store")
    command(_unused, "store")
    command(_report, "store", "output").add_argument(
        "--limit",
        type=int,
        default=DEFAULT_LIMIT,
        help="rows of the top lists; negative for all",
    )
    command(_export, "store", "output")
    url = os.environ.get(JDBC_URL_VARIABLE)
    command(_publish, "store").add_argument(
        "--url",
        default=url,
        required=not url,
        help=f"JDBC URL; by default ${JDBC_URL_VARIABLE}",
    )
    query = command(_query)
    query.add_argument(
        "name", choices=sorted(load_named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("tables")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser
