"""Named product analysis queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.products import affinity, prices
from starmart.sources.tables import Tables


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's prices with their effective date ranges."""
    tables = Tables(spark, folder)
    return prices.price_history(tables.orders, tables.products)


def category_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's monthly revenue change into price and volume effects."""
    tables = Tables(spark, folder)
    return prices.category_price_index(tables.orders, tables.products)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    tables = Tables(spark, folder)
    return prices.price_elasticity(tables.orders, tables.products)


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs bought by the same customer on the same day, with their lift."""
    tables = Tables(spark, folder)
    return affinity.product_pairs(tables.orders, tables.products)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets in customer purchase histories as candidates for bundles."""
    tables = Tables(spark, folder)
    return affinity.frequent_product_sets(tables.orders, tables.products)


def product_journey_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score products by how often purchase sequences lead to them."""
    tables = Tables(spark, folder)
    return affinity.journey_rank(tables.orders, tables.products)
