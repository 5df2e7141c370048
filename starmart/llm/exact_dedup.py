"""Two-pass exact deduplication that shuffles only potential duplicates.

The first pass inserts every text's hash into a Bloom filter, ``seen``. This filter grows with the
corpus, so it is sharded and stays on the executors. It sets one bit per hash to minimise network
traffic (Sanders, Schlag and Müller, 2013): a task sends four bytes per text. Bits set more than
once go into a second, much smaller filter, which is broadcast. In the second pass, rows that miss
that filter are unique and pass straight through. The rest are grouped by SHA-256 digest, so false
positives cost time but do not affect the result.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null is treated as empty. Exactly one row per group is kept, even if entire rows are
duplicated: the one with the smallest ``doc_id``, or one with a null id if all ids are null.

Texts are never truncated before hashing, and an empty corpus produces an empty result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import Ragged, lists_to_ragged
from starmart.llm.corpus import sha256_digest, deduplicate_by_key, doc_id_sort_key
from starmart.llm.workers import Batches, map_batches, map_groups
from starmart.operators import bloom
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import shuffle_partition_count
from starmart.sources.scratch import materialise

# Matches runs of whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"
# At 512 bits per text, about 1 in 500 unique texts collides with another.
_SHARD_BITS = 1 << 28
_TEXTS_PER_SHARD = _SHARD_BITS // 512


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_FILTER_BYTES
) -> DataFrame:
    """Report the duplicate group of each row of ``docs``, ignoring any extra input columns.

    The output columns are ``doc_id``, the ``keep_id`` of the group's retained row, the
    ``group_size``, whether this row is ``kept``, and the ``digest`` of its normalised text.
    """
    row_id = F.monotonically_increasing_id().alias("place")
    hashed = materialise(
        docs.select("doc_id", _normalised_text_digest().alias("digest"), row_id)
    )
    unique, candidates = _split_duplicate_candidates(
        hashed, F.col("digest"), max_filter_bytes
    )
    candidates = materialise(candidates)
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.min_by("place", F.struct(doc_id_sort_key(), "place")).alias("keep_place"),
    )
    singletons = unique.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1),
            "keep_place": F.col("place"),
        }
    )
    annotated = lookup_join(candidates, materialise(groups), ["digest"]).unionByName(
        singletons
    )
    is_kept = F.col("place") == F.col("keep_place")
    return annotated.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate ``docs`` by normalised text, preserving all columns."""
    unique, candidates = _split_duplicate_candidates(
        docs, _normalised_text_digest(), max_filter_bytes
    )
    return unique.union(deduplicate_by_key(candidates, _normalised_text_digest()))


def _normalised_text_digest() -> Column:
    return sha256_digest(F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " "))


def _split_duplicate_candidates(
    df: DataFrame, digest: Column, max_filter_bytes: int
) -> bloom.MembershipSplit:
    """Split ``df`` into rows with a definitely unique ``digest`` and potential duplicates."""
    num_shards = max(
        math.ceil(df.count() / _TEXTS_PER_SHARD), shuffle_partition_count(df)
    )
    bit = F.pmod(F.xxhash64(digest), F.lit(num_shards * _SHARD_BITS))
    partial_filters = map_batches(
        df.select(bit.alias("bit")),
        _build_partial_filters,
        "shard long, seen array<int>, again array<int>",
    )
    duplicate_bits = materialise(
        map_groups(partial_filters, "shard", _merge_duplicate_bits, "bit long")
    )
    return bloom.split_by_membership(df, bit, duplicate_bits, max_filter_bytes)


def _build_partial_filters(batches: Batches) -> Batches:
    """Yield, per batch and shard, all set bits (``seen``) and those set repeatedly (``again``)."""
    for batch in batches:
        seen, counts = np.unique(batch["bit"].to_numpy(), return_counts=True)
        shards = np.unique(seen // _SHARD_BITS)
        columns = {
            "seen": _group_bits_by_shard(seen, shards),
            "again": _group_bits_by_shard(seen[counts > 1], shards),
        }
        yield pa.record_batch({"shard": shards, **columns})


def _group_bits_by_shard(sorted_bits: np.ndarray, shards: np.ndarray) -> pa.Array:
    offsets = np.append(
        np.searchsorted(sorted_bits, shards * _SHARD_BITS), len(sorted_bits)
    )
    return Ragged((sorted_bits % _SHARD_BITS).astype(np.int32), offsets).as_lists()


def _merge_duplicate_bits(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge all partial filters of each shard, returning bits repeated within or across them."""

    def get_global_bits(col_name: str) -> np.ndarray:
        local_bits = lists_to_ragged(batch[col_name])
        return (
            np.repeat(batch["shard"].to_numpy(), local_bits.lengths) * _SHARD_BITS
            + local_bits.values
        )

    seen = np.sort(get_global_bits("seen"))
    return pa.record_batch(
        {"bit": np.union1d(get_global_bits("again"), seen[1:][seen[1:] == seen[:-1]])}
    )
