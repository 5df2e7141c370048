"""Count exact Jaccard matches within each candidate group without emitting individual pairs.

A small group is compared in one task by multiplying its set-membership matrix by its transpose.

A large group is first assigned a centre: the shingles present in most of a sample of its texts.
Jaccard distance is a metric, so any two texts within half the maximum distance of the centre are
similar. Links within this core are simply counted, so a million near-duplicates take linear time.

If only one text differs from the centre on a shingle, it also differs from every other text on it.
Two texts with enough such shingles cannot be similar. These texts form the rim and are not compared
with each other, so a million pages that only share a template also take linear time.

The remaining pairs are compared in tiles of bounded size. Each text is shuffled to its tiles as its
symmetric difference from the centre (its delta), which is small and preserves distances. The choice
of centre affects performance but never the result.

Some groups are chains with no centre, such as page revisions that each resemble the next. When it
is cheaper, such a group is tiled within the root buckets of the chosen-path runs, and each pair is
counted in the first bucket it shares. Chains therefore take linear time as well. Every pair that a
run could find shares a root bucket, so the recall bound still holds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import Ragged, lengths_to_offsets, lists_to_ragged
from starmart.llm.components import find_component_roots
from starmart.llm.shingles import build_shingle_sets
from starmart.llm.tiles import (
    BLOCK_COLUMNS,
    CORE,
    FRINGE,
    RIM,
    ZONES,
    deal_to_tiles,
    is_in_zone,
    count_tiled_rows,
)
from starmart.llm.workers import (
    Batches,
    map_batches,
    map_groups,
    find_run_offsets,
    iter_text_slices,
)
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import shuffle_partition_count
from starmart.sources.scratch import materialise

BLOCK_TEXTS = 512
_BLOCK_SHINGLES = 500_000
_CENTRE_TEXTS = 32
_COLUMNS_AT_ONCE = 4_096
# Groups averaging at most this many tiles per text are not worth splitting into buckets.
_FEW_TILES = 16
# Prevents rounding error from accepting or pruning a pair that is exactly at the threshold.
_MARGIN = 1e-9
_FINDINGS = "node long, peer long, links long"


@dataclass(frozen=True)
class ExactJaccardMatcher:
    """Links texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int
    threshold: float
    block_texts: int = BLOCK_TEXTS

    def blocks_needed(self, texts: Column, shingles: Column) -> Column:
        """Return the number of task-sized blocks needed for the given text and shingle counts."""
        return F.ceil(F.greatest(texts / self.block_texts, shingles / _BLOCK_SHINGLES))

    def find(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Find similar texts within each candidate group.

        ``members`` is materialised and has the columns ``group``, ``blocks`` (per group), ``node``,
        ``copies`` and ``text``. ``roots`` maps each ``node`` to its root bucket in each run.

        Each output row has a ``node``, a partial count of its ``links`` weighted by ``copies``, and
        a ``peer`` in the same connected component. The node-peer edges span the components.
        """
        small_groups = members.filter("blocks = 1").select(
            "group", "node", "copies", "text"
        )
        matches = map_groups(small_groups, "group", self._compare_groups, _FINDINGS)
        large_groups = members.filter("blocks > 1")
        return (
            matches
            if large_groups.isEmpty()
            else matches.union(self._find_in_tiles(large_groups, roots))
        )

    def _compare_groups(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        def compare(rows: slice) -> np.ndarray:
            sets = build_shingle_sets(batch["text"][rows], self.width)
            return self._similar(sets, np.array(list(map(len, sets))))

        return _summarise_matches(batch, "group", compare)

    def _find_in_tiles(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        with_centre = lookup_join(
            members, materialise(self._centres(members)), ["group"], "left"
        )
        schema = "group long, node long, copies long, size long, is_core boolean, delta array<long>"
        deltas = materialise(map_batches(with_centre, self._differences, schema))
        zoned = materialise(self._with_zones(deltas))

        delta_sizes = zoned.select(
            "group", "node", "zone", F.size("delta").alias("length")
        )
        cells = self._cells(delta_sizes, roots).repartition(
            shuffle_partition_count(zoned), "node"
        )
        payloads = zoned.select("node", "copies", "size", "delta")
        tile_assignments = deal_to_tiles(
            cells.join(payloads.hint("merge"), "node"), "cell"
        )
        tiled = tile_assignments.select(
            "tile", "block", "other", "earlier", *payloads.columns
        )
        return map_groups(tiled, "tile", self._compare_tiles, _FINDINGS).union(
            _find_core_links(zoned)
        )

    def _cells(self, texts: DataFrame, roots: DataFrame) -> DataFrame:
        """Set ``cell`` to each text's group or root buckets, whichever yields fewer tiled rows.

        Each row also carries the cell's block counts and the text's buckets from ``earlier`` runs.
        """
        by_group = texts.withColumns({"cell": F.col("group"), "earlier": F.array()})
        group_layouts = materialise(self._layouts(by_group))
        costly_groups = group_layouts.filter(
            F.col("dealt") > _FEW_TILES * F.col("texts")
        ).select("group", "dealt")
        if costly_groups.isEmpty():
            return _with_layouts(by_group, group_layouts)

        by_bucket = (
            materialise(
                lookup_join(texts, costly_groups.select("group"), ["group"]).join(
                    roots, "node"
                )
            )
            .select("*", F.posexplode("roots").alias("run", "root"))
            .withColumn("cell", F.xxhash64("group", "run", "root"))
            .withColumn("earlier", F.slice("roots", 1, F.col("run")))
        )
        bucket_layouts = materialise(self._layouts(by_bucket).filter("texts > 1"))
        costs = bucket_layouts.groupBy("group").agg(F.sum("dealt").alias("by_bucket"))
        split_groups = materialise(
            costly_groups.join(costs, "group")
            .filter("by_bucket < dealt")
            .select("group")
        )
        unsplit = _with_layouts(
            by_group, group_layouts.join(split_groups, "group", "left_anti")
        )
        return unsplit.union(
            _with_layouts(
                by_bucket, lookup_join(bucket_layouts, split_groups, ["group"])
            )
        )

    def _layouts(self, texts: DataFrame) -> DataFrame:
        """Count each cell's ``texts``, blocks per zone, and rows after tiling (``dealt``)."""
        text_counts = [F.count_if(is_in_zone(zone)) for zone in ZONES]
        block_counts = [
            self.blocks_needed(count, F.sum(F.when(is_in_zone(zone), F.col("length"))))
            for zone, count in zip(ZONES, text_counts)
        ]
        return texts.groupBy("group", "cell").agg(
            F.count("*").alias("texts"),
            *(count.alias(name) for count, name in zip(block_counts, BLOCK_COLUMNS)),
            count_tiled_rows(text_counts, block_counts).alias("dealt"),
        )

    def _with_zones(self, deltas: DataFrame) -> DataFrame:
        """Assign each text a ``zone`` and prune texts that cannot match any other.

        A shingle in only one text's ``delta`` distinguishes that text from all others. At threshold
        t, the symmetric difference of two similar texts is at most (1 - t) / (1 + t) of their
        combined size, and at most (1 - t) / t of the size of either.
        """
        unique_counts = (
            deltas.select("group", "node", F.explode("delta").alias("shingle"))
            .groupBy("group", "shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("peculiar"))
        )
        unique_ratio = F.coalesce("peculiar", F.lit(0)) / F.col("size") - _MARGIN
        max_distance = 1 - self.threshold
        is_rim = unique_ratio > max_distance / (1 + self.threshold)
        can_match = unique_ratio <= max_distance / self.threshold
        zone = (
            F.when(F.col("is_core"), CORE)
            .when(is_rim, RIM)
            .otherwise(FRINGE)
            .alias("zone")
        )
        with_counts = deltas.join(unique_counts, "node", "left")
        return with_counts.filter(can_match).select(
            "group", "node", "copies", "size", "delta", zone
        )

    def _centres(self, members: DataFrame) -> DataFrame:
        """Estimate each group's centre from a sample expected to be much smaller than one block."""
        stride = F.ceil(F.col("blocks") * self.block_texts / _CENTRE_TEXTS)
        sample = members.filter(F.pmod(F.xxhash64("node"), stride) == 0).select(
            "group", "text"
        )
        return map_groups(
            sample, "group", self._majorities, "group long, centre array<long>"
        )

    def _majorities(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = find_run_offsets(batch["group"].to_numpy())
        centres = []
        for start, end in zip(offsets, offsets[1:]):
            sets = build_shingle_sets(batch["text"][start:end], self.width)
            shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
            centres.append(shingles[2 * doc_freqs > len(sets)])
        groups = batch["group"].take(offsets[:-1])
        return pa.record_batch({"group": groups, "centre": _sets_to_arrow(centres)})

    def _differences(self, batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                sets, centres = build_shingle_sets(texts, self.width), lists_to_ragged(
                    batch["centre"][rows]
                )
                deltas = [
                    np.setxor1d(shingles, centre.view(np.uint64), assume_unique=True)
                    for shingles, centre in zip(sets, centres.rows())
                ]
                sizes, delta_sizes = (
                    np.array(list(map(len, arrays))) for arrays in (sets, deltas)
                )
                distances = 2 * delta_sizes / (sizes + centres.lengths + delta_sizes)
                is_core = distances < (1 - self.threshold) / 2 - _MARGIN
                passthrough_cols = {
                    name: batch[name][rows] for name in ("group", "node", "copies")
                }
                derived_cols = {
                    "size": sizes,
                    "is_core": is_core,
                    "delta": _sets_to_arrow(deltas),
                }
                yield pa.record_batch(passthrough_cols | derived_cols)

    def _compare_tiles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, blocks, other_blocks = (
            batch[name].to_numpy() for name in ("size", "block", "other")
        )

        def compare(rows: slice) -> np.ndarray:
            is_match = self._similar(
                lists_to_ragged(batch["delta"][rows]).rows(), sizes[rows]
            )
            for buckets in np.stack(
                lists_to_ragged(batch["earlier"][rows]).rows(), axis=1
            ):
                is_match &= buckets[:, None] != buckets
            return is_match & (other_blocks[rows, None] == blocks[rows])

        return _summarise_matches(batch, "tile", compare)

    def _similar(self, deltas: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Return a mask of pairs that meet the threshold, given deltas from any one common set."""
        lengths = np.array(list(map(len, deltas)))
        diff_sizes = (
            lengths[:, None] + lengths - 2 * _count_intersections(deltas, lengths)
        )
        size_sums = sizes[:, None] + sizes
        is_match = (size_sums - diff_sizes) / (size_sums + diff_sizes) >= self.threshold
        np.fill_diagonal(is_match, False)
        return is_match


def _with_layouts(texts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join texts to their cell's block counts, dropping those whose cell has no layout."""
    joined = lookup_join(texts, layouts.select("cell", *BLOCK_COLUMNS), ["cell"])
    return joined.select(
        "cell", "node", "zone", F.col("earlier").cast("array<long>"), *BLOCK_COLUMNS
    )


def _find_core_links(zoned: DataFrame) -> DataFrame:
    """Count the links within each group's core, where every text matches all the others."""
    core = zoned.filter(is_in_zone(CORE)).select("group", "node", "copies")
    totals = core.groupBy("group").agg(
        F.min("node").alias("peer"), F.sum("copies").alias("total")
    )
    return lookup_join(core, totals, ["group"]).selectExpr(
        "node", "peer", "total - copies"
    )


def _count_intersections(sets: Sequence[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """Return intersection sizes between different sets, skipping elements found in only one."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    frequencies = np.diff(find_run_offsets(elements[order]))
    is_shared = frequencies > 1
    rows = np.repeat(np.arange(len(sets)), lengths)[order][
        np.repeat(is_shared, frequencies)
    ]
    num_columns = int(is_shared.sum())
    columns = np.repeat(np.arange(num_columns), frequencies[is_shared])

    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, num_columns, _COLUMNS_AT_ONCE):
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        membership = np.zeros(
            (len(sets), min(_COLUMNS_AT_ONCE, num_columns - start)), np.float32
        )
        membership[rows[entries], columns[entries] - start] = 1
        overlaps += membership @ membership.T
    return overlaps


def _summarise_matches(
    batch: pa.RecordBatch, key: str, compare: Callable[[slice], np.ndarray]
) -> pa.RecordBatch:
    """Run ``compare`` per ``key`` group and reduce its match matrix to one row per linked text."""
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    peers, links = nodes.copy(), np.zeros_like(copies)
    offsets = find_run_offsets(batch[key].to_numpy()).tolist()
    for rows in map(slice, offsets, offsets[1:]):
        is_match = compare(rows)
        links[rows] = is_match @ copies[rows]
        peers[rows] = nodes[rows][
            find_component_roots(len(is_match), *np.nonzero(is_match))
        ]
    return pa.record_batch({"node": nodes, "peer": peers, "links": links}).filter(
        links > 0
    )


def _sets_to_arrow(sets: Sequence[np.ndarray]) -> pa.Array:
    return Ragged(
        np.concatenate(sets).view(np.int64), lengths_to_offsets(list(map(len, sets)))
    ).as_lists()
