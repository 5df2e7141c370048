"""Publish results to stable paths, where external tools can read them as plain Parquet folders.

Each result is staged and then renamed into place, so a folder never mixes rows from two runs.
The previous folder is deleted if this application wrote it. If an earlier application wrote it,
it is moved to ``_superseded`` and left to the owner's retention policy.
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_in_parallel
from starmart.sources import files

_MARK = "_published_by_"
_THIS_RUN = f"{_MARK}{uuid4().hex}"


class ForeignFolderError(FileExistsError):
    """Raised when a result would overwrite a path that this library did not publish."""


def replace_folders(
    spark: SparkSession,
    output: str,
    results: Mapping[str, DataFrame],
    partition_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Stage all results first, then move each to ``output/NAME`` and read it back."""
    for name in results:
        target = f"{output}/{name}"
        if files.exists(spark, target) and not files.glob(spark, f"{target}/{_MARK}*"):
            raise ForeignFolderError(
                f"{target} is in the way, and is no published result"
            )

    staging_dir = f"{output}/drafts-{uuid4().hex}"

    def stage_result(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{staging_dir}/{name}", partitionBy=list(partition_by))
        files.create_text(spark, f"{staging_dir}/{name}/{_THIS_RUN}", "")

    try:
        run_in_parallel(spark, stage_result, results, results.values())
        for name in results:
            target = f"{output}/{name}"
            if files.exists(spark, f"{target}/{_THIS_RUN}"):
                files.remove(spark, target)
            elif files.exists(spark, target):
                files.rename(
                    spark, target, f"{output}/_superseded/{name}-{uuid4().hex}"
                )
            files.rename(spark, f"{staging_dir}/{name}", target)
    finally:
        files.remove(spark, staging_dir)
    return {
        name: spark.read.schema(df.schema).parquet(f"{output}/{name}")
        for name, df in results.items()
    }


def superseded_folders(spark: SparkSession, output: str) -> list[str]:
    """List the results from earlier applications that were moved to ``_superseded``."""
    return files.glob(spark, f"{output}/_superseded/*")
