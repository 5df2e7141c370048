"""Generate similarity candidates with the chosen-path join (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as ``SKETCH_SIZE`` MinHash values (tokens). Two sets match on each token with
a probability equal to their Jaccard similarity. A run buckets all sets by one token. Large buckets
are split recursively on another token, chosen by hashing the bucket's path, so similar sets tend
to stay together. Small buckets are compared by brute force, using one byte per token. The number
of runs is chosen to meet the target recall, and all runs share the same Spark jobs.

Spark splits buckets until they fit in one task, which performs the remaining splits locally.
Splitting cannot shrink a bucket of near-duplicates, so sets in an oversized bucket are also
compared with a pivot. If nearly all match it, the rest are compared by brute force in tiles. If a
bucket is still oversized at the maximum depth, all of its sets become candidates. The output is a
forest connecting the candidates, so runtime and output size stay linear even if all sets match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    binary_to_ragged,
    mix64,
    concat_ranges,
)
from starmart.llm.components import label_nodes
from starmart.llm.tiles import (
    BLOCK_COLUMNS,
    CORE,
    FRINGE,
    ZONES,
    deal_to_tiles,
    is_in_zone,
)
from starmart.llm.workers import Batches, map_batches, map_groups, find_run_offsets
from starmart.operators import bloom
from starmart.operators.joins import lookup_join, union_all
from starmart.sources.scratch import materialise

SKETCH_SIZE = 128
SKETCH_SCHEMA = "roots array<long>, sketch binary"
_MULTIPLIERS = mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
# Share of the false-negative budget allotted to sketch comparison; path splitting gets the rest.
_SKETCH_FALSE_NEGATIVE_SHARE = 0.01


@dataclass(frozen=True)
class ChosenPath:
    """Connects each pair with similarity >= ``threshold`` with probability >= ``recall``.

    The bound covers the worst case: a pair exactly at the threshold that must survive all ``depth``
    splits. Nearly all pairs are compared after one or two splits and are missed far less often.
    """

    threshold: float = 0.8
    recall: float = 0.999
    depth: int = 5
    brute_force_sets: int = 32
    task_sets: int = 1_024

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def min_matches(self) -> int:
        """Minimum number of matching tokens for two sketches to be a candidate pair."""
        max_miss_rate = _SKETCH_FALSE_NEGATIVE_SHARE * (1 - self.recall)
        return int(
            np.searchsorted(np.cumsum(self._match_distribution()), max_miss_rate)
        )

    @property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        miss_rate_per_run = 1 - (np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE) ** self.depth
        miss_rate_per_run[: self.min_matches] = 1
        for runs in range(1, SKETCH_SIZE + 1):
            if self._match_distribution() @ miss_rate_per_run**runs <= 1 - self.recall:
                return runs
        raise ValueError(
            "This recall is out of reach at this threshold; lower the depth"
        )

    def candidate_forest(self, sets: DataFrame) -> DataFrame:
        """Return candidate edges ``(a, b)`` from rows of ``node`` and ``SKETCH_SCHEMA`` columns."""
        rows = sets.select(F.explode("roots").alias("bucket"), "node", "sketch")
        task_inputs, pivot_edges = [], []
        for depth in range(1, self.depth + 1):
            sizes = rows.groupBy("bucket").agg(F.count("*"), F.min("node"))
            shared_buckets = materialise(
                sizes.toDF("bucket", "sets", "pivot").filter("sets > 1")
            )
            # Most sets are in singleton buckets; drop them before shuffling their sketches.
            rows = bloom.split_by_membership(
                rows, F.col("bucket"), shared_buckets.select("bucket")
            ).possible
            oversized = shared_buckets.filter(F.col("sets") > self.task_sets).drop(
                "sets"
            )
            if oversized.isEmpty():
                task_inputs.append(_select_bucket_rows(rows, "bucket", depth))
                break

            zoned = materialise(
                self._against_pivots(rows, materialise(oversized), sets)
            )
            task_inputs.append(
                _select_bucket_rows(zoned.filter("pivot IS NULL"), "bucket", depth)
            )
            non_pivot_rows = zoned.filter("node != pivot")
            if depth == self.depth:
                pivot_edges.append(non_pivot_rows.select("node", "pivot"))
                break

            pivot_edges.append(
                non_pivot_rows.filter(is_in_zone(CORE)).select("node", "pivot")
            )
            oversized_rows = self._with_blocks(zoned.filter("pivot IS NOT NULL"))
            has_small_fringe = F.col("fringe_blocks") <= 1
            tiled = deal_to_tiles(oversized_rows.filter(has_small_fringe), "bucket")
            task_inputs.append(_select_bucket_rows(tiled, "tile", self.depth))
            token = F.substring(
                "sketch", (F.pmod("bucket", F.lit(SKETCH_SIZE)) + 1).cast("int"), 1
            )
            child_bucket = F.xxhash64("bucket", token).alias("bucket")
            rows = oversized_rows.filter(~has_small_fringe).select(
                child_bucket, "node", "sketch"
            )

        search = partial(self._search_buckets, self.min_matches)
        bucket_edges = map_groups(
            union_all(task_inputs), "bucket", search, "a long, b long"
        )
        return union_all(
            edges.toDF("a", "b") for edges in (bucket_edges, *pivot_edges)
        ).distinct()

    def _against_pivots(
        self, rows: DataFrame, oversized: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Add each oversized bucket's ``pivot`` and a ``zone``; rows that match it are core."""
        sketches = sets.select(
            F.col("node").alias("pivot"), F.col("sketch").alias("model")
        )
        joined = lookup_join(
            rows, materialise(oversized.join(sketches, "pivot")), ["bucket"], "left"
        )
        pivot_sketch = F.coalesce("model", "sketch").alias("model")
        compared = map_batches(
            joined.select("bucket", "node", "sketch", "pivot", pivot_sketch),
            _count_matches,
            "bucket long, node long, sketch binary, pivot long, matches int",
        )
        zone = F.when(F.col("matches") >= self.min_matches, CORE).otherwise(FRINGE)
        return compared.withColumn("zone", zone).drop("matches")

    def _with_blocks(self, rows: DataFrame) -> DataFrame:
        """Add each bucket's block count per zone, with blocks sized at half of ``task_sets``."""
        block_counts = (
            F.ceil(2 * F.count_if(is_in_zone(zone)) / self.task_sets).alias(name)
            for zone, name in zip(ZONES, BLOCK_COLUMNS)
        )
        return lookup_join(
            rows, materialise(rows.groupBy("bucket").agg(*block_counts)), ["bucket"]
        )

    def _search_buckets(
        self, min_matches: int, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Run the remaining splits breadth-first on complete buckets and return candidate edges."""
        sketches = _as_matrix(batch["sketch"])
        nodes = batch["node"].to_numpy()
        depths = batch["depth"].to_numpy()
        members = np.arange(len(batch))
        paths = batch["bucket"].to_numpy().view(np.uint64)
        edges = [(members[:0], members[:0])]
        for level in range(self.depth):
            offsets = find_run_offsets(paths)
            starts, sizes = offsets[:-1], np.diff(offsets)
            is_small = sizes <= self.brute_force_sets
            is_leaf = depths[members[starts]] + level >= self.depth
            for a, b in _iter_bucket_pairs(starts[is_small], sizes[is_small]):
                is_match = (
                    _count_equal_tokens(sketches[members[a]], sketches[members[b]])
                    >= min_matches
                )
                edges.append((members[a[is_match]], members[b[is_match]]))
            for bucket in np.flatnonzero(is_leaf & ~is_small):
                edges += _flood_fill(
                    sketches,
                    members[offsets[bucket] : offsets[bucket + 1]],
                    min_matches,
                )

            needs_split = np.repeat(~is_small & ~is_leaf, sizes)
            members = members[needs_split]
            paths = paths[needs_split]
            paths = mix64(paths * GOLDEN_GAMMA + sketches[members, paths % SKETCH_SIZE])
            order = np.argsort(paths)
            members, paths = members[order], paths[order]

        node, root = label_nodes(
            *(nodes[np.concatenate(endpoints)] for endpoints in zip(*edges))
        )
        return pa.record_batch({"a": node[node != root], "b": root[node != root]})

    def _match_distribution(self) -> np.ndarray:
        """Return the binomial PMF of the matching-token count for a pair at the threshold."""
        p, n = self.threshold, SKETCH_SIZE
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def sketch(sets: Ragged, runs: int) -> dict[str, pa.Array]:
    """Compute the ``SKETCH_SCHEMA`` columns: each set's root bucket per run and one byte per token.

    Empty sets are not assigned to any bucket.
    """
    is_nonempty = sets.lengths > 0
    starts = sets.bounds[:-1][is_nonempty]
    min_hashes = np.zeros((SKETCH_SIZE, len(is_nonempty)), np.uint64)
    permuted = np.empty_like(sets.values)
    for row, multiplier in zip(min_hashes, _MULTIPLIERS):
        row[is_nonempty] = np.minimum.reduceat(
            np.multiply(sets.values, multiplier, permuted), starts
        )
    tokens = mix64(min_hashes.T)
    roots = tokens[is_nonempty, :runs].ravel().view(np.int64)
    low_bytes = Ragged(
        tokens.astype(np.uint8).ravel(), SKETCH_SIZE * np.arange(len(tokens) + 1)
    )
    return {
        "roots": Ragged(roots, runs * np.append(0, np.cumsum(is_nonempty))).as_lists(),
        "sketch": low_bytes.as_binary().cast(pa.binary()),
    }


def _select_bucket_rows(rows: DataFrame, bucket_col: str, depth: int) -> DataFrame:
    return rows.select(
        F.col(bucket_col).alias("bucket"), "node", "sketch", F.lit(depth).alias("depth")
    )


def _as_matrix(sketches: pa.Array) -> np.ndarray:
    return binary_to_ragged(sketches).values.reshape(-1, SKETCH_SIZE)


def _count_matches(batches: Batches) -> Batches:
    """Replace ``model`` (the pivot's sketch) with the number of tokens that match ``sketch``."""
    for batch in filter(len, batches):
        matches = _count_equal_tokens(
            _as_matrix(batch["sketch"]), _as_matrix(batch["model"])
        )
        yield batch.drop_columns("model").append_column(
            "matches", pa.array(matches, pa.int32())
        )


def _count_equal_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).sum(axis=1, dtype=np.uint8)


def _iter_bucket_pairs(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays for all pairs within small buckets, by increasing index distance."""
    indices = concat_ranges(starts, sizes)
    ends = np.repeat(starts + sizes, sizes)
    for gap in range(1, sizes.max(initial=0)):
        in_bounds = indices + gap < ends
        indices = indices[in_bounds]
        ends = ends[in_bounds]
        yield indices, indices + gap


def _flood_fill(
    sketches: np.ndarray, members: np.ndarray, min_matches: int
) -> list[tuple]:
    """Find edges by brute force, skipping visited sets so that a dense bucket takes one pass."""
    edges = []
    frontier = []
    unvisited = sketches[members]
    while len(members):
        if not frontier:
            frontier = [members[0]]
            members = members[1:]
            unvisited = unvisited[1:]
        member = frontier.pop()
        is_match = _count_equal_tokens(unvisited, sketches[member]) >= min_matches
        if is_match.any():
            edges.append((members[is_match], np.full(is_match.sum(), member)))
            frontier.extend(members[is_match])
            members = members[~is_match]
            unvisited = unvisited[~is_match]
    return edges
