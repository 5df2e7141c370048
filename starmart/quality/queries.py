"""Named data quality queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.etl.cleaning import nullify_missing_values
from starmart.operators.sketches import heavy_hitters
from starmart.quality import integrity, raw_feed
from starmart.sources.scratch import scratch_folder
from starmart.sources.table_set import TableSet
from starmart.sources.tables import Tables


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every record rejected by cleaning with its reason, read back from a quarantine table."""
    output = TableSet(spark, scratch_folder(spark))
    rejects = raw_feed.quarantine(Tables(spark, folder).raw_sales, output).read(
        "quarantine"
    )
    raw_columns = ("order_id", "order_date", "unit_price")
    return rejects.select("source_seq", *raw_columns, "reason", "kept_seq")


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with duplicate records and the columns in which those records differ."""
    return raw_feed.duplicate_conflicts(Tables(spark, folder).raw_sales)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column: missing, invalid and distinct counts, and the most frequent value."""
    return raw_feed.column_profile(Tables(spark, folder).raw_sales)


def region_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw region spelling to its normalised region, with row counts."""
    return raw_feed.region_spellings(Tables(spark, folder).raw_sales)


def repair_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count and revenue affected by each repair type."""
    return raw_feed.repair_impact(Tables(spark, folder).raw_sales)


def arrival_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative share of each month's orders received, by arrival delay in months."""
    return raw_feed.arrival_completeness(Tables(spark, folder).raw_sales)


def approx_hot_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 20 most frequent customer names in the raw feed using a sketch."""
    return heavy_hitters(
        nullify_missing_values(Tables(spark, folder).raw_sales),
        "customer_name",
        limit=20,
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged primary keys that are null, duplicated or already stored."""
    tables = Tables(spark, folder)
    return integrity.primary_key_problems(tables.staged, tables.star)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored orders whose customer or product key is null or missing from its dimension."""
    return integrity.foreign_key_problems(Tables(spark, folder).star)


def audit_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored customers and products that are incomplete, unused or duplicated."""
    return integrity.dimension_problems(Tables(spark, folder).star)


def audit_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored orders whose revenue does not equal unit price times quantity."""
    tables = Tables(spark, folder)
    return integrity.revenue_mismatches(tables.orders, tables.products)


def order_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of order IDs missing from the store."""
    return integrity.order_id_gaps(Tables(spark, folder).orders)


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the covered and missing order counts and revenue for each report."""
    return integrity.reconcile_reports(Tables(spark, folder).star)
