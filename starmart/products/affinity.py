"""Product affinity: market basket and purchase sequence analysis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.nulls import not_null
from starmart.operators.cooccurrence import frequent_pairs
from starmart.operators.itemsets import frequent_itemsets
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import scan_in_order
from starmart.operators.pagerank import pagerank
from starmart.products.catalogue import Catalogue
from starmart.sources.scratch import materialise

_BASKET_KEYS = ("customer_id", "order_date")


def product_pairs(
    orders: DataFrame, products: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A basket is one customer's purchases on one day. Returns are excluded.
    """
    catalogue = Catalogue(products)
    basket_items = _distinct_purchases(orders, catalogue, *_BASKET_KEYS)
    basket_count = basket_items.select(*_BASKET_KEYS).distinct().count()
    item_counts = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    product = F.struct("product_name", "count").alias("product")
    items = materialise(catalogue.with_name(item_counts).select("item", product))
    pruned = materialise(
        lookup_join(basket_items, items.select("item"), ["item"], "left_semi")
    )
    pairs = frequent_pairs(pruned, _BASKET_KEYS, min_baskets)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, items.toDF(side, f"item_{side}"), [side])
    first = F.least("item_a", "item_b")
    second = F.greatest("item_a", "item_b")
    lift_denominator = first["count"].cast("double") * second["count"]
    return pairs.select(
        first["product_name"].alias("product_a"),
        second["product_name"].alias("product_b"),
        "baskets",
        first["count"].alias("baskets_a"),
        second["count"].alias("baskets_b"),
        (F.col("baskets").cast("double") * basket_count / lift_denominator).alias(
            "lift"
        ),
    )


def frequent_product_sets(
    orders: DataFrame, products: DataFrame, min_customers: int = 10, one_in: int = 100
) -> DataFrame:
    """Return frequent itemsets of any size, treating each customer's purchases as one basket.

    The minimum support is ``1 / one_in`` of all customers, and at least ``min_customers``.
    """
    catalogue = Catalogue(products)
    purchases = _distinct_purchases(orders, catalogue, "customer_id")
    total = purchases.select("customer_id").distinct().count()
    sets = frequent_itemsets(
        purchases, "customer_id", max(min_customers, math.ceil(total / one_in))
    )
    named_sets = (
        catalogue.with_name(sets.withColumn("item", F.explode("items")))
        .groupBy("items", "baskets")
        .agg(F.collect_list("product_name").alias("names"))
    )
    return named_sets.select(
        F.sort_array("names").alias("products"),
        F.size("names").cast("long").alias("set_size"),
        F.col("baskets").alias("customers"),
        (F.col("baskets") / total).alias("support"),
    )


def journey_rank(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the transition graph of customers' consecutive orders."""
    catalogue = Catalogue(products)
    valid_orders = orders.filter(not_null(*_BASKET_KEYS))
    purchases = catalogue.with_item(valid_orders).select(
        *_BASKET_KEYS, "order_id", "item"
    )
    transitions = scan_in_order(
        purchases,
        ["order_date", "order_id"],
        group=["customer_id"],
        previous={"source": "item"},
    )
    edges = transitions.groupBy("source", "item").count()
    edges = materialise(edges.toDF("source", "target", "weight"))
    nodes = edges.select(F.col("target").alias("node")).distinct()
    scores = pagerank(nodes, edges.filter(F.col("source") != F.col("target")))
    return catalogue.with_name(scores, "node").select("product_name", "score")


def _distinct_purchases(
    orders: DataFrame, catalogue: Catalogue, *basket_keys: str
) -> DataFrame:
    purchases = catalogue.with_item(
        orders.filter((F.col("quantity") > 0) & not_null(*basket_keys))
    )
    return materialise(purchases.select(*basket_keys, "item").distinct())
