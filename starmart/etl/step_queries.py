"""Standalone queries for each ETL step, for tracing an unexpected order to its source record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.etl import cleaning, star
from starmart.operators.joins import union_all
from starmart.schemas import PRIMARY_KEYS, SALES_COLUMNS
from starmart.sources.scratch import materialise
from starmart.sources.tables import Tables


def clean_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw region and its trimmed, title-cased value."""
    return _select_raw_and_cleaned(spark, data_dir, "region")


def clean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw quantity and its integer value, which defaults to 1."""
    return _select_raw_and_cleaned(spark, data_dir, "quantity")


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw price and its decimal value (null if not numeric)."""
    return _select_raw_and_cleaned(spark, data_dir, "unit_price")


def clean_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw date and its parsed value (null if invalid)."""
    return _select_raw_and_cleaned(spark, data_dir, "order_date")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a valid id, price and date, including duplicates."""
    valid_sales = cleaning.get_valid_sales(Tables(spark, data_dir).raw_sales)
    return valid_sales.select("source_seq", *SALES_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by order id, keeping the first valid record."""
    return cleaning.get_first_valid_records(
        Tables(spark, data_dir).raw_sales, columns=()
    )


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's unit price, quantity and derived revenue."""
    raw = Tables(spark, data_dir).raw_sales
    return cleaning.with_revenue(
        cleaning.get_first_valid_records(raw, ("unit_price", "quantity"))
    )


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer name and region with their surrogate key."""
    return _lookup_surrogate_key(spark, data_dir, star.CUSTOMER)


def lookup_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's product name, category and price with their surrogate key."""
    return _lookup_surrogate_key(spark, data_dir, star.PRODUCT)


def normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and key range of each star schema table built from the feed."""
    tables = star.normalise(cleaning.clean_sales(Tables(spark, data_dir).raw_sales))
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("table_rows"),
            F.min(PRIMARY_KEYS[name]).alias("first_key"),
            F.max(PRIMARY_KEYS[name]).alias("last_key"),
        )
        for name, df in tables.by_name().items()
    )


def _select_raw_and_cleaned(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    cleaned_value = cleaning.DEFAULT_RULES.repaired_values[column]
    raw = Tables(spark, data_dir).raw_sales
    return raw.select(
        "source_seq", F.col(column).alias("raw_text"), cleaned_value.alias(column)
    )


def _lookup_surrogate_key(
    spark: SparkSession, data_dir: str, dimension: star.Dimension
) -> DataFrame:
    raw = Tables(spark, data_dir).raw_sales
    sales = materialise(cleaning.get_first_valid_records(raw, dimension.attributes))
    return dimension.add_key(sales, dimension.from_sales(sales))
