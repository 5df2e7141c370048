"""Full refresh: rebuild the star schema store from source data."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.etl.cleaning import (
    CLEAN_COLUMNS,
    DEFAULT_RULES,
    CleaningRules,
    clean_sales,
)
from starmart.etl.star import flatten, normalise
from starmart.quality.exports import require_valid_files, validate_files
from starmart.reports import headline, totals
from starmart.schemas import Star
from starmart.session import run_in_parallel
from starmart.sources import csv_exports
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import StarStore

log = logging.getLogger(__name__)


def run_etl(
    spark: SparkSession,
    input_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
    multi_line: bool = False,
) -> Star:
    """Build the three star schema tables from CSV exports and log row counts, without saving.

    With ``strict``, the job fails if a file is invalid or has an unclosed quote; otherwise only the
    bad records are dropped. With ``multi_line``, quoted fields may contain line breaks.
    """
    star = _build_star_from_exports(spark, input_folder, rules, strict, multi_line)
    row_counts = run_in_parallel(spark, lambda table: table.count(), star)
    log.info("%d customers, %d products, %d orders", *row_counts)
    return star


def full_refresh(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite a store's tables from CSV exports and return the :func:`store_summary`.

    The input is read and cleaned before writing to the store, so missing or rejected input leaves
    the store unchanged.
    """
    store = StarStore(spark, store_folder)
    with scratch_scope(spark):
        _replace(
            store,
            _build_star_from_exports(spark, input_folder, rules, strict, multi_line),
        )
    return store_summary(store)


def refresh_from_records(
    raw: DataFrame, store: StarStore, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Overwrite a store's tables from raw records, which must have a unique ``source_seq``."""
    with scratch_scope(store.spark):
        _replace(store, _build_star_from_records(raw, rules))


def refresh_if_not_ready(
    spark: SparkSession,
    read_input: Callable[[], DataFrame],
    store_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the store if it is not ready, and return its overview metrics and a ``was_ready`` flag.

    ``read_input`` returns the raw records and is called only if a refresh is needed.
    """
    store = StarStore(spark, store_folder)
    was_ready = store.is_ready()
    if not was_ready:
        refresh_from_records(read_input(), store, rules)
    metrics = headline.overview_metrics(totals.by_customer(store.read("orders")))
    return metrics.select(F.lit(was_ready).alias("was_ready"), "*")


def change_log(
    raw: DataFrame, store: StarStore, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the orders a refresh from ``raw`` would have ``added``, ``removed`` or ``changed``.

    Orders are compared by attributes because a refresh reassigns surrogate keys. The store is not
    modified.
    """
    columns = [name for name in CLEAN_COLUMNS if name != "order_id"]
    old, new = (
        orders.select("order_id", F.struct(*columns).alias(side))
        for side, orders in (
            ("old", flatten(store.star())),
            ("new", clean_sales(raw, rules)),
        )
    )
    changed_cols = (
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns
    )
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        old.join(new, "order_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "order_id",
            change.alias("change"),
            F.when(change == "changed", F.concat_ws(",", *changed_cols)).alias(
                "differing"
            ),
            F.col("old.revenue").alias("old_revenue"),
            F.col("new.revenue").alias("new_revenue"),
        )
    )


def store_summary(store: StarStore) -> DataFrame:
    """Return a single row with a store's dimension row counts and overview metrics."""
    star = store.star()
    return headline.overview_metrics(totals.by_customer(star.orders)).select(
        star.customers.select(F.count("*")).scalar().alias("customer_rows"),
        star.products.select(F.count("*")).scalar().alias("product_rows"),
        "*",
    )


def _build_star_from_exports(
    spark: SparkSession,
    folder: str,
    rules: CleaningRules,
    strict: bool,
    multi_line: bool,
) -> Star:
    lines = csv_exports.read_lines(spark, folder, multi_line)
    if strict:
        require_valid_files(
            validate_files(csv_exports.list_files(spark, folder), lines, rules)
        )
    return _build_star_from_records(
        csv_exports.sales_records(lines, rules.missing_tokens), rules
    )


def _build_star_from_records(raw: DataFrame, rules: CleaningRules) -> Star:
    return normalise(clean_sales(raw, rules, reused=True), is_materialised=True)


def _replace(store: StarStore, star: Star) -> None:
    for name, audit in store.replace(star).items():
        log.info("Loaded %d %s into %s", audit.offered_rows, name, store.folder)
