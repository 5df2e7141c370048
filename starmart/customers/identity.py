"""Entity resolution for customers whose names differ only by case, padding or a typo.

Rows are first deduplicated by normalised name and region, so the cost of fuzzy matching and
clustering does not depend on how often a name is repeated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import sum_or_zero
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.near_duplicates import one_edit_pairs
from starmart.operators.sizing import shuffle_partition_count
from starmart.reports import totals
from starmart.sources.scratch import materialise

_NAME_KEY_COLUMNS = ("region", "folded_name")
_ROWS_PER_TILE = 1_000


def find_similar_names(
    customers: DataFrame, rows_per_tile: int = _ROWS_PER_TILE
) -> DataFrame:
    """Return customer pairs in the same region whose normalised names are within edit distance 1.

    Frequent names generate many pairs. To limit skew, their rows are hashed into tiles so that
    each task expands roughly one pair of tiles at a time.
    """
    distinct_names = _spellings(customers)
    num_tiles = F.ceil(F.col("copies") / rows_per_tile)
    ids_by_tile = materialise(
        lookup_join(_with_normalised_name(customers), distinct_names, _NAME_KEY_COLUMNS)
        .groupBy("spelling", F.pmod(F.xxhash64("customer_id"), num_tiles).alias("tile"))
        .agg(F.collect_list("customer_id").alias("ids"))
    )
    exact_matches = (
        distinct_names.filter(F.col("copies") > 1)
        .select("spelling", "spelling")
        .toDF("a", "b")
    )
    matches = _build_similarity_edges(distinct_names).unionByName(exact_matches)
    for side in ("a", "b"):
        matches = lookup_join(
            matches, ids_by_tile.drop("ids").toDF(side, f"tile_{side}"), [side]
        )
    for side in ("a", "b"):
        join_keys = [side, f"tile_{side}"]
        matches = lookup_join(
            matches, ids_by_tile.toDF(*join_keys, f"ids_{side}"), join_keys
        )
    is_fuzzy_match = F.col("a") != F.col("b")
    # These rows are small until they are exploded, so AQE must not coalesce the partitions.
    return (
        matches.repartition(
            shuffle_partition_count(matches), "a", "b", "tile_a", "tile_b"
        )
        .withColumn("id_a", F.explode("ids_a"))
        .withColumn("id_b", F.explode("ids_b"))
        .filter(is_fuzzy_match | (F.col("id_a") < F.col("id_b")))
        .select(
            F.least("id_a", "id_b").alias("customer_id_a"),
            F.greatest("id_a", "id_b").alias("customer_id_b"),
            is_fuzzy_match.cast("long").alias("distance"),
        )
    )


def build_identity_clusters(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cluster customers into connected components of similar names.

    Return each customer with its cluster's id (the minimum customer id), size and total spend.
    """
    distinct_names = _spellings(customers)
    components = connected_components(_build_similarity_edges(distinct_names)).toDF(
        "spelling", "component"
    )
    labels = materialise(distinct_names.join(components, "spelling", "left"))
    labelled_customers = materialise(
        lookup_join(_with_normalised_name(customers), labels, _NAME_KEY_COLUMNS, "left")
        .join(totals.by_customer(orders), "customer_id", "left")
        .withColumn("label", F.coalesce("component", "spelling", "customer_id"))
        .select("customer_id", "label", "revenue")
    )
    clusters = labelled_customers.groupBy("label").agg(
        F.min("customer_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        sum_or_zero("revenue").cast("double").alias("cluster_spend"),
    )
    return lookup_join(labelled_customers, clusters, ["label"]).drop("label", "revenue")


def _with_normalised_name(customers: DataFrame) -> DataFrame:
    return customers.withColumn("folded_name", F.lower(F.trim("customer_name")))


def _spellings(customers: DataFrame) -> DataFrame:
    """Return the distinct non-empty normalised names per region, keyed by minimum customer id."""
    valid_customers = _with_normalised_name(customers).filter(
        F.col("region").isNotNull() & (F.col("folded_name") != "")
    )
    return materialise(
        valid_customers.groupBy(*_NAME_KEY_COLUMNS).agg(
            F.min("customer_id").alias("spelling"), F.count("*").alias("copies")
        )
    )


def _build_similarity_edges(distinct_names: DataFrame) -> DataFrame:
    return one_edit_pairs(distinct_names, "spelling", "folded_name", group=["region"])
