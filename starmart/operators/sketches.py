"""Bounded-size sketches, built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.nulls import not_null

# The count error is at most about 3.5 / TRACKED_VALUES of the total row count, well below 0.1%.
TRACKED_VALUES = 20_000
_TASKS_PER_MERGE = 1_000


def partial_sketches(
    df: DataFrame, keys: Sequence[str], *sketches: Column
) -> DataFrame:
    """Partially aggregate by ``keys`` in groups of 1,000 tasks; the caller does the final merge.

    In a single-stage aggregation, one task would have to fetch and merge a group's sketch from
    every scan task, which amounts to hundreds of gigabytes for a large table.
    """
    merge_group = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    return df.withColumn("_merge", merge_group).groupBy(*keys, "_merge").agg(*sketches)


def heavy_hitters(
    df: DataFrame, column: str, limit: int, tracked_values: int = TRACKED_VALUES
) -> DataFrame:
    """Return the ``limit`` most frequent non-null values, with ``position`` and ``approx_rows``.

    Values are hashed into ``2 * limit`` buckets in one pass, with one sketch per bucket. A sketch
    below capacity reports all its values. A saturated sketch reports only those above its error
    bound, so each bucket also emits its minimum value as a fallback, with a count of 1 unless the
    sketch reports it. If any sketch is saturated, every bucket should have such a fallback.
    """
    num_buckets = 2 * limit
    capacity = F.lit(max(tracked_values // num_buckets, limit))
    values = df.filter(not_null(column)).withColumn(
        "_lane", F.pmod(F.xxhash64(column), num_buckets)
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), capacity).alias(
        "sketch"
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), capacity)
    top_k = F.call_function("approx_top_k_estimate", merged, F.lit(limit))
    fallback = F.struct(
        F.min("least").alias("item"), F.lit(1).cast("long").alias("count")
    )
    counts = (
        partial_sketches(values, ["_lane"], sketch, F.min(column).alias("least"))
        .groupBy("_lane")
        .agg(F.concat(top_k, F.array(fallback)).alias("offers"))
        .select(F.inline("offers"))
        .groupBy(F.col("item").alias(column))
        .agg(F.max("count").alias("approx_rows"))
    )
    sort_order = (F.desc("approx_rows"), F.asc(column))
    position = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return (
        counts.orderBy(*sort_order).limit(limit).select(position.alias("position"), "*")
    )
