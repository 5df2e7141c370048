"""Daily or monthly time series. The calendar bounds their size, so window functions are safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    time_col: str,
    *,
    group: Sequence[str] = (),
    through: Column | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing period in ``time_col`` (a date or an integer).

    Each series ends at its last row, or extends to ``through`` (inclusive) if given.
    """
    measures = [name for name in df.columns if name != time_col and name not in group]
    next_period = F.lead(time_col).over(Window.partitionBy(*group).orderBy(time_col))
    end = F.col(time_col) if through is None else through
    ranges = df.withColumn("_until", F.coalesce(next_period - 1, end))
    exploded = ranges.withColumn("_step", F.explode(F.sequence(time_col, "_until")))
    is_original = F.col("_step") == F.col(time_col)
    return exploded.select(
        *group,
        F.col("_step").alias(time_col),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
