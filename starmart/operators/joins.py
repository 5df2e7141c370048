"""Skew-resistant many-to-one joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sizing import fits_broadcast, shuffle_partition_count

# A key is hot if it exceeds a quarter of an average partition and meets the minimum row count. Only
# the hottest keys are salted; any other key then accounts for less than 0.1% of all rows.
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1_000
_SALTS_PER_TASK = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise a shuffle join
    is used, with hot keys salted and their lookup rows replicated for every salt value.
    Hot keys are detected by sampling, which affects only partitioning, never the result. Sampling
    evaluates ``df`` an extra time, so materialise it first if it is expensive to compute.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return join_on(df, F.broadcast(lookup_df), keys, how, nulls_match=nulls_match)
    salt_counts = (
        {} if fits_broadcast(df) else _salt_counts_by_key_hash(df, keys, min_hot_rows)
    )
    if not salt_counts:
        return join_on(df, lookup_df, keys, how, nulls_match=nulls_match)

    key_hash = F.xxhash64(*keys)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(
        1
    )
    # Salting by partition ID spreads even identical rows and is deterministic across task retries.
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(
        salted, replicated, [*keys, "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an optionally null-safe equi-join, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _salt_counts_by_key_hash(
    df: DataFrame, keys: Sequence[str], min_hot_rows: int
) -> dict[int, int]:
    """Return the number of salt buckets for each hot key's hash, most frequent first."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    sample = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"))
    )
    frequent_keys = (
        sample.rollup("key_hash")
        .count()
        .filter(F.col("count") >= min_hot_rows * fraction)
    )
    counts = dict(frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    rows_per_salt = counts.pop(None, 0) / (
        _SALTS_PER_TASK * shuffle_partition_count(df)
    )
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in counts.items()
        if count > rows_per_salt
    }
