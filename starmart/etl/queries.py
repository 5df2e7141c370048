"""ETL steps exposed as named queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.etl import cleaning, recovery, star
from starmart.sources import multiline_csv
from starmart.sources.scratch import scratch_folder
from starmart.sources.tables import Tables


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first valid record per order, cleaned, typed and with revenue."""
    return cleaning.clean_sales(Tables(spark, folder).raw_sales)


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension, with surrogate keys from 1 in first-seen order."""
    return star.CUSTOMER.from_raw(Tables(spark, folder).raw_sales)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension, with one row per product and price.

    Surrogate keys are assigned from 1 in first-seen order.
    """
    return star.PRODUCT.from_raw(Tables(spark, folder).raw_sales)


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's orders, with surrogate keys in place of customer and product attributes."""
    return star.normalise(clean_sales(spark, folder)).orders


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record's order date using any of the supported formats."""
    return recovery.parse_mixed_dates(Tables(spark, folder).raw_sales)


def fill_prices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the product's latest price as of the order date for records missing only a price."""
    return recovery.fill_prices_as_of(Tables(spark, folder).raw_sales)


def csv_multiline_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw sales to multiline CSV files and read them back."""
    csv_path = f"{scratch_folder(spark)}/records"
    multiline_csv.write_records(Tables(spark, folder).raw_sales, csv_path)
    return multiline_csv.read_records(spark, csv_path)
