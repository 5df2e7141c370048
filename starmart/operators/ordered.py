"""Row numbers, running totals, lag values and ranks over groups of any size.

A window function processes each group, or the whole table, in one task. These operators instead
range-partition the rows into slices of roughly equal size, splitting large groups if necessary.
Each slice is processed independently, and one summary row per slice carries state to the next.

The slices are materialised to scratch storage. Their boundaries come from sampling, so recomputing
them could produce different boundaries that no longer match the summaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dedup import keep_last
from starmart.operators.joins import join_on, lookup_join
from starmart.sources.scratch import materialise

Order = Sequence[Column | str]


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order_by`` must have no ties."""
    sliced = _slice(df, order_by)
    slice_stats = sliced.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    offsets = [0] * (1 + max((row[0] for row in slice_stats), default=0))
    for slice_id, first_row_id, row_count in sorted(slice_stats):
        offsets[slice_id] = start - first_row_id
        start += row_count
    row_number = F.col("_place") + F.get(F.lit(offsets), "_slice")
    return sliced.select(*df.columns, row_number.alias(output_col))


def scan_in_order(
    df: DataFrame,
    order_by: Order,
    *,
    group: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lag columns within each ``group``. ``order_by`` must have no ties.

    ``totals`` maps an output column to a non-null amount, summed up to and including the current
    row; summing ``lit(1)`` gives the row number. ``previous`` maps an output column to a source
    column, whose value is taken from the preceding row and is null on a group's first row.
    """
    totals, previous = totals or {}, previous or {}
    sliced = _slice(df, [*group, *order_by])
    slice_window = Window.partitionBy("_slice", *group).orderBy("_place")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Use one partition per slice. Hash partitioning would distribute the slices unevenly.
    num_partitions = len(sliced.inputFiles()) + 1
    partial_results = sliced.repartitionById(num_partitions, "_slice").select(
        "*",
        (F.row_number().over(slice_window) == 1).alias("_opens_piece"),
        *(
            F.sum(amount).over(running_window).alias(name)
            for name, amount in totals.items()
        ),
        *(
            F.lag(source).over(slice_window).alias(name)
            for name, source in previous.items()
        ),
    )
    carry_over = F.broadcast(_slice_carry_over(sliced, group, totals, previous))
    return join_on(
        partial_results, carry_over, ["_slice", *group], "left", nulls_match=True
    ).select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))).alias(name)
            for name in totals
        ),
        *(
            F.when(F.col("_opens_piece"), F.col(f"_carried.{name}"))
            .otherwise(F.col(name))
            .alias(name)
            for name in previous
        ),
    )


def value_ranks(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    *,
    group: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Return each distinct value per ``group`` with its rank (1, 1, 3) and row count, ``ties``.

    Nulls rank last. Equal values are aggregated before sorting.
    """
    counts = df.groupBy(*group, value_col).agg(F.count("*").alias("ties"))
    order_by = (
        F.desc_nulls_last(value_col) if descending else F.asc_nulls_last(value_col)
    )
    ranked = scan_in_order(
        counts, [order_by], group=group, totals={rank_col: F.col("ties")}
    )
    return ranked.withColumn(rank_col, F.col(rank_col) - F.col("ties") + 1)


def with_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    *,
    group: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add the rank from :func:`value_ranks` to every row. ``df`` is read more than once."""
    ranks = value_ranks(df, value_col, rank_col, group=group, descending=descending)
    return lookup_join(df, ranks.drop("ties"), [*group, value_col], nulls_match=True)


def _slice(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition, sort and materialise ``df``, adding ``_slice`` and ``_place``.

    ``_slice`` is the partition ID. ``_place`` increases in sort order and has no gaps in a slice.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialise(sorted_df.withColumns(id_cols))


def _slice_carry_over(
    sliced: DataFrame,
    group: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return each slice's incoming state, for the one group that may continue from prior slices."""
    summaries = sliced.groupBy("_slice", *group).agg(
        F.max("_place").alias("_end"),
        *(F.sum(amount).alias(name) for name, amount in totals.items()),
        *(F.max_by(source, "_place").alias(name) for name, source in previous.items()),
    )
    running_window = Window.partitionBy(*group).orderBy("_slice")
    state = F.struct(
        *(F.sum(name).over(running_window).alias(name) for name in totals), *previous
    )
    return (
        keep_last(summaries, "_slice", "_end")
        .withColumn("_next", F.lead("_slice").over(Window.orderBy("_slice")))
        .withColumn("_carried", state)
        .select(F.col("_next").alias("_slice"), *group, "_carried")
    )
