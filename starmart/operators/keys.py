"""Match a batch against a much larger target table by its integer primary key."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.nulls import not_null
from starmart.operators import bloom
from starmart.operators.joins import join_on
from starmart.operators.sizing import fits_broadcast
from starmart.sources.scratch import materialise


def validate_keys(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each ``key_value`` in ``batch`` with its ``staged_rows`` count and any ``problem``.

    Violations take precedence in the order ``null_key``, ``already_stored``, ``repeated``.
    """
    counts = batch.groupBy(key).agg(F.count("*").alias("staged_rows"))
    target_keys = prune_to_batch_keys(target.select(key), batch, key).withColumn(
        "is_stored", F.lit(True)
    )
    violation = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("is_stored"), "already_stored")
        .when(F.col("staged_rows") > 1, "repeated")
    )
    return join_on(counts, target_keys, [key], "left").select(
        F.col(key).alias("key_value"), "staged_rows", violation.alias("problem")
    )


def filter_new_rows(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``target``.

    ``key`` must be unique on both sides. If both are large, the key columns are joined first and
    only the rows that may already exist are shuffled. ``batch`` is read several times. Re-reading
    the result does not repeat any shuffle.
    """
    target_keys = prune_to_batch_keys(target.select(key), batch, key)
    if fits_broadcast(target_keys):
        return join_on(batch, F.broadcast(target_keys), [key], "left_anti")
    if fits_broadcast(batch):
        return materialise(join_on(batch, target_keys, [key], "left_anti"))
    matched_keys = intersect_keys(batch, target_keys, key)
    new_rows, possible_matches = bloom.split_by_membership(
        batch, F.col(key), matched_keys, reused=True
    )
    return new_rows.unionByName(
        materialise(join_on(possible_matches, matched_keys, [key], "left_anti"))
    )


def intersect_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Materialise the distinct non-null values of ``key`` that occur in both DataFrames."""
    distinct_keys = (df.select(key).distinct() for df in (left, right))
    return materialise(join_on(*distinct_keys, [key]))


def prune_to_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune ``target`` rows that can be ruled out at scan time as matches for ``batch``.

    An outer or anti-join cannot broadcast its preserved side, so without pruning it would scan
    and shuffle the entire target table for a single batch. ``batch`` is read several times.
    """
    if fits_broadcast(target):
        return target
    batch_keys = batch.select(key).filter(not_null(key))
    pruned = target.filter(_key_range_predicate(batch_keys, key))
    if fits_broadcast(batch_keys):
        return join_on(pruned, F.broadcast(batch_keys), [key], "left_semi")
    return pruned


def _key_range_predicate(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate of at most 65 ranges covering ``keys_df``, for Parquet row group skipping.

    Keys increase over time, so a batch is dense near its maximum key and sparse below it. Range
    widths double accordingly, so a single outlier does not force a scan of all keys in between.
    """
    max_key = keys_df.agg(F.max(key)).first()[0]
    bucket = F.floor(F.log2(F.lit(max_key).cast("double") - F.col(key) + 1))
    ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(
        or_, (F.col(key).between(low, high) for _, low, high in ranges), F.lit(False)
    )
