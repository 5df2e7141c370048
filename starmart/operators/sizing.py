"""Broadcast and partitioning helpers based on Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame

# Spark's minimum file split size, regardless of how expensive the rows are to process.
_SMALLEST_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 512 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the input file size, or an upper bound after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use all cores. Large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(tasks)
        if tasks > 2 * max(size_bytes // _SMALLEST_SPLIT_BYTES, 1)
        else df
    )
