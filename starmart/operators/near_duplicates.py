"""Find all pairs of strings at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.sizing import repartition_if_small
from starmart.sources.scratch import materialise

_BLOCK_SIZE = 64


def one_edit_pairs(
    df: DataFrame, key: str, text_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Return key pairs ``a < b`` in one ``group`` whose strings differ by exactly one code point.

    Strings must be distinct within their group; ``df`` is read several times.

    Each string yields patterns with one wildcard, either substituted for a character or inserted.
    Two strings share a pattern exactly when a substitution or insertion turns one into the other,
    so the join finds every matching pair without comparing the rest. Patterns are shuffled as
    64-bit hashes, and a final check on the strings removes hash collisions.
    """
    substitutions, insertions = (
        _wildcard_hashes(repartition_if_small(df), key, text_col, group, wildcard_len)
        for wildcard_len in (1, 0)
    )
    # Spark's size estimate ignores the explode, so without the hint it might broadcast the patterns.
    probes = substitutions.toDF("other", "pattern").hint("merge")
    matches = (
        substitutions.join(probes, "pattern")
        .filter(F.col("key") < F.col("other"))
        .unionByName(insertions.join(probes, "pattern"))
    )
    pair_cols = (
        F.least("key", "other").alias("a"),
        F.greatest("key", "other").alias("b"),
    )
    candidate_pairs = materialise(matches.select(*pair_cols).distinct())
    text_lookup = df.select(key, text_col, F.struct(F.lit(0), *group))
    with_text_a = lookup_join(
        candidate_pairs, text_lookup.toDF("a", "text_a", "group_a"), ["a"]
    )
    return materialise(
        lookup_join(with_text_a, text_lookup.toDF("b", "text_b", "group_b"), ["b"])
        .filter(
            (F.col("group_a") == F.col("group_b"))
            & (F.levenshtein("text_a", "text_b", 1) == 1)
        )
        .select("a", "b")
    )


def _wildcard_hashes(
    df: DataFrame, key: str, text_col: str, group: Sequence[str], wildcard_len: int
) -> DataFrame:
    """Return a hash for each position of a wildcard replacing ``wildcard_len`` (1 or 0) characters.

    The text outside the wildcard's block is hashed once per block, which limits the cost of very
    long strings.
    """
    width = _BLOCK_SIZE - 1 + wildcard_len
    start, offset = F.col("start"), F.col("place")
    block_starts = F.sequence(
        F.lit(0), F.length(text_col) - wildcard_len, F.lit(_BLOCK_SIZE)
    )
    context_hash = F.xxhash64(
        *group, F.left(text_col, start), F.substr(text_col, start + width + 1)
    )
    blocks = (
        df.filter(F.length(text_col) >= wildcard_len)
        .withColumn("start", F.explode(block_starts))
        .select(
            key,
            context_hash.alias("outside"),
            F.substring(text_col, start + 1, width).alias("block"),
        )
    )
    offsets = F.sequence(F.lit(0), F.length("block") - wildcard_len)
    pattern_hash = F.xxhash64(
        "outside", F.left("block", offset), F.substr("block", offset + wildcard_len + 1)
    )
    return (
        blocks.withColumn("place", F.explode(offsets))
        .select(key, pattern_hash)
        .toDF("key", "pattern")
    )
