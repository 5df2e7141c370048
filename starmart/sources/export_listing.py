"""Discover export files, including hidden ones that Spark skips (names starting with _ or a dot).

A hidden export is copied to shared storage under a prefixed name and read from there.
"""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.sources import files
from starmart.sources.scratch import scratch_folder

# Non-data files left by writers and file managers: markers, checksums and partial uploads.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_.*|_(common_)?metadata|\.DS_Store|\._.*|\.git\w*"
    r"|.*\.(crc|part|swp|tmp|_COPYING_)"
)
_COPY_PREFIX = "starmart-unhidden-"


def export_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return Spark-readable paths for a folder of exports or a single file, copying hidden ones."""
    hidden_paths = hidden_exports(spark, folder)
    if not hidden_paths:
        return [folder]
    copy_dir = scratch_folder(spark)
    copy_hidden_exports(spark, hidden_paths, copy_dir)
    return (
        [copy_dir]
        if hidden_paths == [files.qualify(spark, folder)]
        else [folder, copy_dir]
    )


def hidden_exports(spark: SparkSession, folder: str) -> list[str]:
    """List the exports that Spark would skip in ``folder``, which may also be a single file."""
    candidates = [files.qualify(spark, folder), *files.glob(spark, f"{folder}/[_.]*")]
    return [
        path
        for path in candidates
        if _name(path).startswith(("_", "."))
        and not _IGNORED_FILE_PATTERN.fullmatch(_name(path))
        and files.is_file(spark, path)
    ]


def copy_hidden_exports(
    spark: SparkSession, hidden_paths: list[str], copy_dir: str
) -> None:
    """Copy ``hidden_paths`` into ``copy_dir``, skipping files that were already copied."""
    for path in hidden_paths:
        if not files.is_file(
            spark, target := f"{copy_dir}/{_COPY_PREFIX}{_name(path)}"
        ):
            files.copy(spark, path, target)


def file_name(uri: Column) -> Column:
    """Extract an export's original file name from the URI of the file or its copy."""
    # Escape literal plus signs, which url_decode would otherwise turn into spaces.
    encoded = F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(F.substring_index(encoded, _COPY_PREFIX, -1))


def _name(path: str) -> str:
    return path.rpartition("/")[2]
