"""Enrich orders with customer or product attributes for analyses at a finer grain than the totals."""

from pyspark.sql import DataFrame

from starmart.operators.joins import lookup_join


def with_region(
    orders: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the customer's ``region``. By default, orders with no matching customer are dropped."""
    return lookup_join(
        orders, customers.select("customer_id", "region"), ["customer_id"], how
    )


def with_product(
    orders: DataFrame, products: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add product ``attributes``. By default, orders with no matching product are dropped."""
    return lookup_join(
        orders, products.select("product_id", *attributes), ["product_id"], how
    )
