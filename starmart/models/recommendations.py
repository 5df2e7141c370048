"""Product recommendations based on category affinity and popularity within each category.

A score is the probability that the customer's next new product comes from a category, times the
product's share of that category's buyers. Affinity is smoothed toward the global distribution with
a prior weight of ``_PRIOR_PURCHASES``, so the customer's history counts more as they buy more.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.nulls import not_null
from starmart.operators.joins import join_on, lookup_join
from starmart.operators.ordered import number_rows, scan_in_order
from starmart.operators.sizing import shuffle_partition_count
from starmart.products.catalogue import Catalogue
from starmart.sources.scratch import materialise

_PRIOR_PURCHASES = 2.0
_PLACES_PER_RUN = 10_000


def recommend_products(
    orders: DataFrame, products: DataFrame, cutoff_date: date, limit: int = 10
) -> DataFrame:
    """Return each customer's top ``limit`` unpurchased products, using orders before the cutoff."""
    catalogue = Catalogue(products)
    past_orders = orders.filter(F.col("order_date") < cutoff_date).filter(
        not_null("customer_id")
    )
    purchases = catalogue.with_item(past_orders, "category")
    purchased = materialise(purchases.select("customer_id", "item").distinct())
    ranked_items = _rank_items(purchases, purchased)
    category_counts = materialise(
        lookup_join(purchased, ranked_items.select("item", "category"), ["item"])
        .groupBy("customer_id", "category")
        .agg(F.count("*").alias("in_category"))
        .withColumn(
            "in_all", F.sum("in_category").over(Window.partitionBy("customer_id"))
        )
    )

    affinity = F.col("in_category") / F.col("category_buyers")
    prior = _PRIOR_PURCHASES / max(purchased.count(), 1)
    score = F.col("buyers") * (affinity + prior) / (F.col("in_all") + _PRIOR_PURCHASES)
    # An item in both candidate sets keeps the score that includes the customer's category affinity.
    candidates = _generate_candidates(category_counts, ranked_items, limit).groupBy(
        "customer_id", "item"
    )
    unpurchased = join_on(
        candidates.agg(F.max(score).alias("score")),
        purchased,
        purchased.columns,
        "left_anti",
    )
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    position = F.row_number().over(rank_window)
    top_items = unpurchased.withColumn("position", position).filter(
        F.col("position") <= limit
    )
    return catalogue.with_name(top_items).select(
        "customer_id", F.col("position").cast("long"), "product_name", "score"
    )


def _rank_items(purchases: DataFrame, customer_items: DataFrame) -> DataFrame:
    """Return each item's most frequent category, buyer count, and overall and category ranks."""
    category_mode = F.max(F.struct("count", "category"))["category"]
    categories = (
        purchases.groupBy("item", "category").count().groupBy("item").agg(category_mode)
    )
    buyer_counts = customer_items.groupBy("item").agg(F.count("*").alias("buyers"))
    popularity_order = [F.desc("buyers"), "item"]
    items = number_rows(
        buyer_counts.join(categories.toDF("item", "category"), "item"),
        popularity_order,
        "overall_place",
    )
    category_totals = items.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    ranked = scan_in_order(
        items, popularity_order, group=["category"], totals={"place": F.lit(1)}
    )
    return materialise(
        lookup_join(ranked, category_totals, ["category"], nulls_match=True)
    )


def _generate_candidates(
    category_counts: DataFrame, ranked_items: DataFrame, limit: int
) -> DataFrame:
    """Generate candidates that include each customer's exact top items, avoiding a cross join.

    Scores increase with buyer count within a category, and across the categories that a customer
    has never bought from. Each popularity ranking can therefore be truncated at ``limit`` plus the
    number of its items that the customer has already purchased.
    """
    category_ranks = _explode_ranks(
        category_counts, F.col("in_category") + limit, "place"
    )
    customers = category_counts.select(
        "customer_id", "in_all", F.lit(0).alias("in_category")
    ).distinct()
    overall_ranks = _explode_ranks(customers, F.col("in_all") + limit, "overall_place")
    return lookup_join(
        category_ranks, ranked_items, ["category", "place"], nulls_match=True
    ).unionByName(lookup_join(overall_ranks, ranked_items, ["overall_place"]))


def _explode_ranks(df: DataFrame, max_rank: Column, rank_col: str) -> DataFrame:
    """Explode each row into ranks 1 to ``max_rank``, splitting long ranges across tasks."""
    chunk_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(_PLACES_PER_RUN)))
    chunks = df.withColumn(rank_col, chunk_starts).repartition(
        shuffle_partition_count(df), "customer_id", rank_col
    )
    chunk_end = F.least(F.col(rank_col) + _PLACES_PER_RUN - 1, max_rank)
    return chunks.withColumn(rank_col, F.explode(F.sequence(rank_col, chunk_end)))
