"""A split-block Bloom filter that avoids shuffling most rows of a large table.

Each key sets one bit in each word of one block (Putze, Sanders and Singler, 2007). The filter is a
table of blocks, built by an aggregation and probed by a broadcast join, so it needs no Python UDFs.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import materialise

MAX_FILTER_BYTES = 64 << 20
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
# Sixteen bits per key give a false positive rate of about 1 in 300.
_KEYS_PER_BLOCK = 16


class MembershipSplit(NamedTuple):
    """Rows whose key is definitely ``absent`` from a set, and rows that are ``possible`` matches."""

    absent: DataFrame
    possible: DataFrame


def split_by_membership(
    df: DataFrame,
    key: Column,
    keys_df: DataFrame,
    max_bytes: int = MAX_FILTER_BYTES,
    *,
    reused: bool = False,
) -> MembershipSplit:
    """Split ``df`` by whether ``key`` may be in ``keys_df``, without shuffling ``df``.

    ``keys_df`` has one column of the same type as ``key`` and is read twice. Null is treated as a
    regular key. The filter is sized by key count and capped at ``max_bytes``. Beyond the cap, the
    false positive rate rises, but there are never false negatives. Set ``reused`` if several jobs
    read the result, so that the filter is built once and materialised to scratch storage.
    """
    target_blocks = 1 << (keys_df.count() // _KEYS_PER_BLOCK).bit_length()
    max_blocks = 1 << max(max_bytes // _BLOCK_BYTES, 1).bit_length() - 1
    key_hash = F.col("key_hash")
    block_id = key_hash.bitwiseAND(min(target_blocks, max_blocks) - 1)
    # Only the lowest six bits of a shift amount are used, so each word gets six bits of the hash.
    bit_offsets = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    )
    masks = {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
        for word, offset in zip(_WORD_COLUMNS, bit_offsets)
    }
    blocks = (
        keys_df.select(F.xxhash64(keys_df[0]).alias("key_hash"))
        .groupBy(block_id.alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    if reused:
        blocks = materialise(blocks)
    hashed = df.select(F.struct("*").alias("row"), F.xxhash64(key).alias("key_hash"))
    probed = hashed.join(F.broadcast(blocks), block_id == F.col("block"), "left")
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    might_contain = F.coalesce(all_bits_set, F.lit(False))
    return MembershipSplit(
        probed.filter(~might_contain).select("row.*"),
        probed.filter(might_contain).select("row.*"),
    )
