"""Exact percentiles. Spark's ``percentile`` holds all distinct values of a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.nulls import not_null
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import scan_in_order
from starmart.sources.scratch import materialise


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return the non-null count, ``values``, and one percentile per fraction for each ``group``.

    With the n sorted values indexed from 0, a percentile lies at ``fraction * (n - 1)``,
    interpolated linearly between the two adjacent values.
    """
    counts = materialise(
        df.filter(not_null(value_col))
        .groupBy(*group, value_col)
        .agg(F.count("*").alias("ties"))
    )
    group_sizes = counts.groupBy(*group).agg(F.sum("ties").alias("values"))
    cumulative_counts = scan_in_order(
        counts, [value_col], group=group, totals={"end": F.col("ties")}
    )

    def get_value_at(index: Column) -> Column:
        contains_index = index.between(F.col("end") - F.col("ties"), F.col("end") - 1)
        return F.max(F.when(contains_index, F.col(value_col).cast("double")))

    def compute_percentile(fraction: float) -> Column:
        index = (F.col("values") - 1) * fraction
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * (index - F.floor(index))

    return (
        lookup_join(cumulative_counts, group_sizes, group, nulls_match=True)
        .groupBy(*group, "values")
        .agg(
            *(
                compute_percentile(fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )
