"""Shard a corpus by Hilbert curve clustering on its metadata columns, using only Spark SQL.

Sorting by one column enables data skipping on that column only. A Hilbert curve preserves locality
across several columns: each contiguous range has a small bounding box, so a filter on any of the
columns prunes most shards.

Other columns, including texts of any length, are passed through. Empty input produces no shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordered import number_rows, scan_in_order
from starmart.session import run_in_parallel

BITS_PER_DIMENSION = 8


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tiebreakers: Sequence[str] = ("doc_id",),
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add ``curve_index`` and the zero-based ``shard`` and ``slot`` (position within the shard).

    Each dimension, of any sortable type, is quantised into ``2 ** bits`` bins by exact quantiles,
    nulls first. Rows are sorted by curve index, then by ``tiebreakers``, and split into shards whose
    row counts differ by at most one. A boundary may fall inside a bin, so skewed values can span
    multiple shards and tasks. Duplicate rows get distinct slots, some shards are empty if there are
    fewer rows than shards, and existing columns with any of the three new names are replaced.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Sharding needs at least one shard, and a curve index of 1 to 63 bits"
        )
    n_rows = df.count()
    edges = run_in_parallel(
        df.sparkSession, lambda d: _compute_bin_edges(df, d, n_rows, bits), dimensions
    )
    axes = [f"axis_{n}" for n in range(len(dimensions))]
    tiebreaker_names = [f"tie_{n}" for n in range(len(tiebreakers) + 1)]
    # Including the partition id lets the sort split even identical rows across tasks.
    tiebreaker_values = [*map(F.col, tiebreakers), F.spark_partition_id()]
    binned = df.select(
        F.struct("*").alias("row"),
        *(
            _find_bin(F.col(d), e).alias(axis)
            for d, e, axis in zip(dimensions, edges, axes)
        ),
        *(
            value.alias(name)
            for value, name in zip(tiebreaker_values, tiebreaker_names)
        ),
    )
    indexed = binned.withColumn("curve_index", hilbert_index(axes, bits)).drop(*axes)
    numbered = number_rows(
        indexed, ["curve_index", *tiebreaker_names], "position", start=0
    )

    shard = _integer_divide(F.col("position") * n_shards, max(n_rows, 1))
    slot = F.col("position") - _integer_divide(shard * n_rows + n_shards - 1, n_shards)
    new_columns = {
        "curve_index": F.col("curve_index"),
        "shard": shard.cast("int"),
        "slot": slot,
    }
    passthrough = {
        name: F.col("row")[name]
        for name in df.columns
        if name.lower() not in new_columns
    }
    return numbered.select(
        *(value.alias(name) for name, value in (passthrough | new_columns).items())
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by ``shard``.

    Rows are already in curve order, so there is no shuffle and each file covers a contiguous range.
    """
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each shard's row count and per-dimension ``min`` and ``max`` for shard pruning."""
    bounds = (
        F.struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    )
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(axes: Sequence[str], bits: int) -> Column:
    """Compute the Hilbert index of the grid coordinates in the ``axes`` columns.

    Applies Skilling's transform (2004) to the interleaved bits of the axes: starting at the most
    significant level, invert or swap the lower bits, then decode the result as a Gray code.
    """
    n_axes = len(axes)
    interleaved = sum(
        F.shiftleft(F.getbit(axis, F.lit(level)).cast("long"), level * n_axes + offset)
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    first_axis_masks = [1 << (level + 1) * n_axes - 1 for level in range(bits)]
    steps = [
        [first_axis_masks[level] >> axis, sum(first_axis_masks[:level]), axis]
        for level in reversed(range(bits))
        for axis in range(n_axes)
    ]

    def invert_or_swap(index: Column, step: Column) -> Column:
        bit_mask = step[0]
        lower_mask = step[1]
        axis = step[2].cast("int")
        diff_bits = _xor_shifted(index, "shiftleft", axis).bitwiseAND(lower_mask)
        swap_mask = _xor_shifted(diff_bits, "shiftright", axis)
        return index.bitwiseXOR(
            F.when(index.bitwiseAND(bit_mask) != 0, lower_mask).otherwise(swap_mask)
        )

    gray_code = F.aggregate(F.lit(steps), interleaved, invert_or_swap)
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts, gray_code, lambda acc, shift: _xor_shifted(acc, "shiftright", shift)
    )


def _xor_shifted(value: Column, shift_function: str, n_bits: Column) -> Column:
    return value.bitwiseXOR(F.call_function(shift_function, value, n_bits))


def _compute_bin_edges(
    df: DataFrame, dimension: str, n_rows: int, bits: int
) -> list[tuple]:
    """Return (bin index, minimum value) for each non-empty bin, up to ``2 ** bits`` bins.

    Values are binned by their midpoint rank, so that a few frequent values split the axis evenly.
    """
    counts = df.groupBy(F.col(dimension).alias("value")).count()
    cumulative = scan_in_order(counts, ["value"], totals={"reached": F.col("count")})
    bin_index = _integer_divide(
        (2 * F.col("reached") - F.col("count")) * (1 << bits - 1), max(n_rows, 1)
    )
    bins = (
        cumulative.filter(F.isnotnull("value"))
        .groupBy(bin_index.alias("cell"))
        .agg(F.min("value"))
    )
    return sorted(map(tuple, bins.collect()))


def _find_bin(value: Column, edges: Sequence[tuple]) -> Column:
    """Find a value's bin by binary search over the bin edges. Null maps to bin 0."""

    def search(bins: Sequence[tuple]) -> Column:
        if len(bins) == 1:
            return F.lit(bins[0][0])
        mid = len(bins) // 2
        return F.when(value >= bins[mid][1], search(bins[mid:])).otherwise(
            search(bins[:mid])
        )

    return search([(0, None), *edges]).cast("long")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
