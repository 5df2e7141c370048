"""Exact-size stratified sampling. ``sampleBy`` is approximate and depends on row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.ordered import scan_in_order
from starmart.sources.scratch import materialise

_BAND_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``drawn_rows = ceil(stratum_rows / one_in)`` rows from each stratum.

    Selects the rows with the lowest seeded hashes of their unique ``key``. A 1,024-bucket histogram
    of the hashes gives each stratum's cutoff bucket, so only slightly more rows than the sample
    need sorting. ``df`` is read twice.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), key)).withColumn(
        "_band", F.shiftright("_lot", 64 - _BAND_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    cutoffs = materialise(
        hashed.groupBy(*strata, "_band")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("drawn_rows", F.ceil(F.col("stratum_rows") / one_in))
        .withColumn("reached", F.sum("count").over(stratum_window.orderBy("_band")))
        .filter(F.col("reached") >= F.col("drawn_rows"))
        .groupBy(*strata, "stratum_rows", "drawn_rows")
        .agg(F.min("_band").alias("_last_band"))
    )
    candidates = lookup_join(hashed, cutoffs, strata, nulls_match=True).filter(
        "_band <= _last_band"
    )
    ranked = scan_in_order(
        candidates, ["_lot", key], group=strata, totals={"_draw": F.lit(1)}
    )
    return ranked.filter("_draw <= drawn_rows").select(
        *df.columns, "stratum_rows", "drawn_rows"
    )
