"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Enumerating a basket's pairs is quadratic in its size and runs in a single task, so the strategy
depends on basket size:

* Small baskets are exploded into pairs, at a bounded cost per row.
* Large baskets are encoded as bitmaps, with one word per item for every 64 baskets. A single AND
  then counts a pair across 64 baskets, and the items are split into tiles processed in parallel.
* The largest baskets generate no candidate pairs. There are too few of them to reach the minimum
  support alone, so they only add to the counts of pairs found in other baskets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.ordered import number_rows
from starmart.operators.sizing import shuffle_partition_count
from starmart.sources.scratch import materialise

SMALL_BASKET_THRESHOLD = 32
_WORD_BITS = 64
_ITEMS_PER_TILE = 256


def frequent_pairs(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    min_baskets: int,
    small_basket: int = SMALL_BASKET_THRESHOLD,
) -> DataFrame:
    """Return item pairs ``a < b`` whose support count, ``baskets``, is at least ``min_baskets``.

    ``basket_items`` has one row per basket and integer ``item``, without nulls. It is read three
    times.
    """
    large_baskets = (
        basket_items.groupBy(*basket_cols).count().filter(F.col("count") > small_basket)
    )
    # The largest baskets get negative slots, which all map to word -1.
    num_lookup_only = min(max(min_baskets - 1, 0), _WORD_BITS)
    slots = number_rows(
        large_baskets, [F.desc("count"), *basket_cols], "slot", start=-num_lookup_only
    ).drop("count")
    mask = F.expr(f"shiftleft(1L, pmod(slot, {_WORD_BITS}))")
    bitmaps = materialise(
        lookup_join(basket_items, slots, basket_cols)
        .groupBy(F.floor(F.col("slot") / _WORD_BITS).alias("word"), "item")
        .agg(F.bit_or(mask).alias("bits"))
    )
    pairs = (
        _explode_basket_pairs(
            lookup_join(basket_items, slots, basket_cols, "left_anti"), basket_cols
        )
        .unionByName(_count_pairs_by_tile(bitmaps.filter(F.col("word") >= 0)))
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    lookup_bitmaps = bitmaps.filter(F.col("word") < 0).select("item", "bits")
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, lookup_bitmaps.toDF(side, f"bits_{side}"), [side], "left"
        )
    support = F.col("baskets") + F.coalesce(
        _count_shared_bits("bits_a", "bits_b"), F.lit(0)
    )
    return pairs.select("a", "b", support.alias("baskets")).filter(
        F.col("baskets") >= min_baskets
    )


def _explode_basket_pairs(
    basket_items: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    baskets = basket_items.groupBy(*basket_cols).agg(
        F.collect_list("item").alias("items")
    )
    return (
        baskets.withColumn("a", F.explode("items"))
        .withColumn("b", F.explode("items"))
        .filter(F.col("a") < F.col("b"))
        .select("a", "b", F.lit(1).alias("baskets"))
    )


def _count_pairs_by_tile(bitmaps: DataFrame) -> DataFrame:
    """Count pairs by hashing each word's items into tiles and running a triangular self-join."""
    tile_counts = bitmaps.groupBy("word").agg(
        F.ceil(F.count("*") / _ITEMS_PER_TILE).alias("tiles")
    )
    # The cost comes from exploding the rows, so AQE must not coalesce these partitions.
    num_partitions = shuffle_partition_count(bitmaps)
    tiles = (
        lookup_join(bitmaps, tile_counts, ["word"])
        .withColumn("tile", F.pmod(F.xxhash64("item"), F.col("tiles")))
        .repartition(num_partitions, "word", "tile")
        .groupBy("word", "tile")
        .agg(F.collect_list(F.struct("item", "bits")).alias("items"))
    )
    replicated_tiles = (
        tiles.toDF("word", "home", "visiting_items")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), "home")))
        .repartition(num_partitions, "word", "tile")
    )
    is_unique_pair = (F.col("tile") != F.col("home")) | (F.col("a") < F.col("b"))
    return (
        replicated_tiles.join(tiles.hint("shuffle_hash"), ["word", "tile"])
        .select("*", F.inline("items").alias("a", "bits_a"))
        .select("*", F.inline("visiting_items").alias("b", "bits_b"))
        .withColumn("baskets", _count_shared_bits("bits_a", "bits_b"))
        .filter((F.col("baskets") > 0) & is_unique_pair)
        .select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "baskets"
        )
    )


def _count_shared_bits(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseAND(F.col(right_col)))
