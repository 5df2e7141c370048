"""Distribute a large group's pairwise comparisons across tasks, pruning unnecessary pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Within a group, core-core pairs are known to be similar and rim-rim pairs to be dissimilar.
ZONES = CORE, FRINGE, RIM = "core", "fringe", "rim"
BLOCK_COLUMNS = tuple(f"{zone}_blocks" for zone in ZONES)


def deal_to_tiles(members: DataFrame, group_col: str) -> DataFrame:
    """Replicate each ``node`` to one ``tile`` per ``other`` block paired with its ``block``.

    The members of each ``group_col`` group are hashed into ``core_blocks``, ``fringe_blocks`` or
    ``rim_blocks`` blocks according to their ``zone``. Each pair is assigned to exactly one tile,
    except for core-core and rim-rim pairs, which are skipped.
    """
    core, fringe, rim = map(F.col, BLOCK_COLUMNS)
    bucket = F.pmod(F.xxhash64("node", group_col), _select_by_zone(core, fringe, rim))
    first_other = _select_by_zone(core, 0, 0)
    last_other = core + fringe + _select_by_zone(rim, rim, 0) - 1
    tile = F.xxhash64(
        group_col, F.least("block", "other"), F.greatest("block", "other")
    )
    return (
        members.filter(first_other <= last_other)
        .withColumn("block", _select_by_zone(0, core, core + fringe) + bucket)
        .withColumn("other", F.explode(F.sequence(first_other, last_other)))
        .withColumn("tile", tile)
    )


def count_tiled_rows(
    member_counts: Sequence[Column], block_counts: Sequence[Column]
) -> Column:
    """Count the rows :func:`deal_to_tiles` emits for a group, given its per-zone counts."""
    core, fringe, rim = block_counts
    replication_factors = (fringe + rim, core + fringe + rim, core + fringe)
    return sum(
        count * factor for count, factor in zip(member_counts, replication_factors)
    )


def is_in_zone(zone: str) -> Column:
    """Return whether a member belongs to ``zone``."""
    return F.col("zone") == zone


def _select_by_zone(
    core: Column | int, fringe: Column | int, rim: Column | int
) -> Column:
    return (
        F.when(is_in_zone(CORE), core).when(is_in_zone(FRINGE), fringe).otherwise(rim)
    )
