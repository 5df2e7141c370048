"""Frequent itemset mining with the Apriori algorithm (Agrawal and Srikant, VLDB 1994).

Spark's FP-growth builds one in-memory tree per task and recurses as deep as the longest basket, so
a single customer who has bought most of the catalogue causes a stack overflow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cooccurrence import frequent_pairs
from starmart.operators.joins import lookup_join, union_all
from starmart.sources.scratch import materialise


def frequent_itemsets(
    basket_items: DataFrame, basket_col: str, min_baskets: int
) -> DataFrame:
    """Return all itemsets whose support count, ``baskets``, is at least ``min_baskets``.

    Each ``items`` array is sorted ascending. ``basket_items`` has one row per basket and integer
    ``item``, without nulls, and is read twice. Infrequent items are pruned first, so basket size is
    bounded by the row count divided by ``min_baskets``.
    """
    is_frequent = F.col("baskets") >= min_baskets
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = materialise(item_counts.filter(is_frequent))
    basket_items = materialise(
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
    )
    pairs = frequent_pairs(basket_items, [basket_col], min_baskets)
    levels = [
        frequent_items.select(F.array("item").alias("items"), "baskets"),
        materialise(pairs.select(F.array("a", "b").alias("items"), "baskets")),
    ]
    baskets = materialise(
        basket_items.groupBy(basket_col).agg(F.collect_list("item").alias("held"))
    )
    while not levels[-1].isEmpty():
        size = len(levels) + 1
        support_counts = _count_support(
            _generate_candidates(levels[-1], size), baskets, size
        )
        levels.append(materialise(support_counts.filter(is_frequent)))
    return union_all(levels)


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of ``size`` whose prefix and suffix of length ``size - 1`` are frequent."""
    prefixes = itemsets.select(F.get("items", 0), F.slice("items", 2, size - 2)).toDF(
        "item", "middle"
    )
    suffixes = itemsets.select(F.slice("items", 1, size - 2), "items").toDF(
        "middle", "others"
    )
    return lookup_join(prefixes, suffixes, ["middle"]).drop("middle")


def _count_support(candidates: DataFrame, baskets: DataFrame, size: int) -> DataFrame:
    """Count each candidate's support, checking only the baskets that contain its first item."""
    exploded_baskets = baskets.filter(F.size("held") >= size).withColumn(
        "item", F.explode("held")
    )
    return (
        lookup_join(exploded_baskets, candidates, ["item"])
        .filter(F.forall("others", lambda item: F.array_contains("held", item)))
        .groupBy(F.array_prepend("others", F.col("item")).alias("items"))
        .agg(F.count("*").alias("baskets"))
    )
