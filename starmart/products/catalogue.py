"""Product name lookup. A name has one ``product_id`` per price; the smallest is its ``item`` id.

Large shuffles use the item id, and the name is joined back at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialise


class Catalogue:
    """Lookup table of the product dimension rows that have a non-null name."""

    def __init__(self, products: DataFrame):
        items = products.groupBy("product_name").agg(F.min("product_id").alias("item"))
        self.products = materialise(lookup_join(products, items, ["product_name"]))

    def with_item(self, orders: DataFrame, *attributes: str) -> DataFrame:
        """Add ``item`` and any ``attributes``, dropping orders for unknown or unnamed products."""
        products = self.products.select("product_id", "item", *attributes)
        return lookup_join(orders, products, ["product_id"])

    def with_name(self, df: DataFrame, key: str = "item") -> DataFrame:
        """Add ``product_name`` by joining on the item id in column ``key``."""
        names = self.products.filter(F.col("product_id") == F.col("item"))
        return lookup_join(
            df, names.select(F.col("item").alias(key), "product_name"), [key]
        )
