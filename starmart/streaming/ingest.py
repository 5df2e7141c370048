"""Streaming ingestion jobs that clean and store incoming orders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.etl.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_sales,
    get_valid_sales,
)
from starmart.etl.star import keyed_members, get_new_dimension_rows, build_order_fact
from starmart.functions.nulls import not_null
from starmart.operators.joins import union_all
from starmart.operators.keys import filter_new_rows
from starmart.quality.raw_feed import invalid_reason
from starmart.schemas import CLEAN_SALES, SALES_COLUMNS, STAR_SCHEMAS
from starmart.sources import csv_exports, files
from starmart.sources.export_listing import hidden_exports, copy_hidden_exports
from starmart.sources.store import StarStore
from starmart.sources.table_set import Changes, Snapshot, Table, TableSet
from starmart.streaming import runner

_EXPORT_RECORDS = ", ".join(
    [
        "file_name string",
        "record_no bigint",
        *(f"{name} string" for name in SALES_COLUMNS),
    ]
)


def start_clean_sales(
    feed: DataFrame,
    output: TableSet,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean and deduplicate orders from a raw feed and append them to ``clean_sales``.

    Duplicates can arrive arbitrarily late, so every ID must be retained. The target table serves as
    that state; each batch reads only its ID column, pruned to IDs near those in the batch.
    """
    name = "clean_sales"

    def build_changes(records: DataFrame, snapshot: Snapshot) -> Changes:
        return Changes(
            append={name: _filter_new_sales(records, snapshot.read(name), rules)}
        )

    return runner.start(
        name, feed, output, {name: CLEAN_SALES}, build_changes, interval=interval
    )


def start_star_load(
    feed: DataFrame,
    store: StarStore,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally load a star schema from a raw feed, committing facts and dimensions atomically.

    Surrogate keys match a full refresh if later batches contain only higher ``source_seq`` values.
    """

    def build_changes(records: DataFrame, snapshot: Snapshot) -> Changes:
        existing = store.star(snapshot)
        sales = _filter_new_sales(records, existing.orders, rules)
        members = keyed_members(sales, existing)
        return Changes(
            append={
                **get_new_dimension_rows(members),
                "orders": build_order_fact(sales, **members),
            }
        )

    return runner.start(
        "star_load", feed, store, STAR_SCHEMAS, build_changes, interval=interval
    )


def start_csv_ingest(
    folder: str,
    output: TableSet,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest CSV exports as they arrive in ``folder``, parsing each file with its own header.

    Valid records go to ``landed``, typed and cleaned; invalid ones go to ``rejected`` with a reason.
    Files must arrive atomically, for example by a rename into the directory. Spark ignores file
    names that start with ``_`` or a dot, so those are discovered separately at startup and in each
    batch.
    """
    spark = output.spark
    hidden_copy_dir = f"{output.folder}/hidden_exports"

    def split_by_validity(records: DataFrame) -> dict[str, DataFrame]:
        validated = records.withColumn("reason", invalid_reason(rules))
        return {
            "landed": get_valid_sales(records, rules),
            "rejected": validated.filter(not_null("reason")),
        }

    def build_changes(lines: DataFrame, _: Snapshot) -> Changes:
        copy_hidden_exports(spark, hidden_exports(spark, folder), hidden_copy_dir)
        records = csv_exports.sales_records(
            csv_exports.numbered_lines(lines), rules.missing_tokens
        )
        return Changes(append=split_by_validity(records.drop("source_seq")))

    empty_df = Table(StructType.fromDDL(_EXPORT_RECORDS)).read(spark)
    schemas = {name: df.schema for name, df in split_by_validity(empty_df).items()}
    files.make_folder(spark, hidden_copy_dir)
    copy_hidden_exports(spark, hidden_exports(spark, folder), hidden_copy_dir)
    text_streams = (
        runner.file_reader(spark).text(path) for path in (folder, hidden_copy_dir)
    )
    lines = union_all(map(csv_exports.with_origin, text_streams))
    return runner.start(
        "csv_ingest", lines, output, schemas, build_changes, interval=interval
    )


def _filter_new_sales(
    records: DataFrame, existing: DataFrame, rules: CleaningRules
) -> DataFrame:
    return filter_new_rows(
        clean_sales(records, rules, reused=True), existing, "order_id"
    )
