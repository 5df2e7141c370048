"""Exact aggregates that the reports are built from.

The fact table is pre-aggregated to one row per join key before it is joined to a dimension. This
keeps the join small and avoids skew, even if one customer accounts for a third of all orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, format_month_index


def by_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by ``month``. Undated orders are grouped under a null month."""
    monthly = orders.groupBy(month_index("order_date").alias("month")).agg(
        *orders_and_revenue()
    )
    return monthly.withColumn("month", format_month_index(F.col("month")))


def by_customer(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by customer; ``valued_orders`` counts non-null revenues."""
    valued_orders = F.count("revenue").alias("valued_orders")
    return orders.groupBy("customer_id").agg(*orders_and_revenue(), valued_orders)


def by_product(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and ``units_sold`` by ``product_id``."""
    units_sold = F.sum("quantity").alias("units_sold")
    return orders.groupBy("product_id").agg(*orders_and_revenue(), units_sold)


def by_region(customer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by ``region``, excluding orders with no matching customer."""
    joined = customer_totals.join(customers, "customer_id")
    return joined.groupBy("region").agg(*sums("orders", "revenue"))


def by_category(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by ``category``, excluding orders with no matching product."""
    joined = product_totals.join(products, "product_id")
    return joined.groupBy("category").agg(*sums("orders", "revenue"))


def spend_by_name(customer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate ``total_spend`` by name and region, merging customer IDs that share both."""
    joined = customer_totals.join(customers, "customer_id")
    return joined.groupBy("customer_name", "region").agg(
        F.sum("revenue").alias("total_spend")
    )


def orders_and_revenue() -> tuple[Column, Column]:
    """Return order count and revenue aggregates. Relies on ``order_id`` being the primary key."""
    return F.count("*").alias("orders"), F.sum("revenue").alias("revenue")


def sums(*column_names: str) -> list[Column]:
    """Return sum expressions that roll up finer-grained totals, preserving the column names."""
    return [F.sum(name).alias(name) for name in column_names]
