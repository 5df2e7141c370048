"""Deduplicate by key using a sequence column. ``dropDuplicates`` would keep an arbitrary row.

Rows are selected by aggregation, so duplicates of a hot key are combined map-side before the
shuffle. Rows with a null sequence are ignored; a key with only such rows gets null values.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import bloom
from starmart.operators.sizing import fits_broadcast
from starmart.sources.scratch import materialise


def keep_first(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the row with the lowest ``sequence_col`` for each ``key``."""
    return _deduplicate(F.min_by, df, key, sequence_col)


def keep_last(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each ``key``."""
    return _deduplicate(F.max_by, df, key, sequence_col)


def materialise_deduplicated(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Apply :func:`keep_first` to rows with a non-null sequence and materialise the result.

    For large tables, only the keys and the potential duplicate rows are shuffled.
    """
    has_sequence = F.isnotnull(sequence_col)
    if fits_broadcast(df):
        return materialise(keep_first(df, key, sequence_col).filter(has_sequence))
    unique_rows, possible_duplicates = split_by_duplicate_key(
        materialise(df, compression="zstd").filter(has_sequence), key
    )
    return unique_rows.unionByName(
        materialise(keep_first(possible_duplicates, key, sequence_col))
    )


def split_by_duplicate_key(df: DataFrame, key: str) -> bloom.MembershipSplit:
    """Split ``df`` into rows with a definitely unique ``key`` and possible duplicates.

    ``df`` is read three times.
    """
    duplicate_keys = materialise(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    return bloom.split_by_membership(df, F.col(key), duplicate_keys, reused=True)


def _deduplicate(
    agg_func: Callable, df: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name != key))
    deduplicated = df.groupBy(key).agg(agg_func(payload, sequence_col).alias("_row"))
    return deduplicated.select(
        *(name if name == key else f"_row.{name}" for name in df.columns)
    )
