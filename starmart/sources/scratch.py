"""Scratch space for intermediate results, kept on shared storage to survive executor loss.

Only folders that this module has named and created are ever deleted.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the application or the :func:`scratch_scope` exits."""
    scope_folder = _enclosing_folder.get()
    folder = f"{scope_folder or shared_folder(spark)}/starmart-{uuid4().hex}"
    fs, jpath = hadoop_path(spark, folder)
    fs.mkdirs(jpath)
    if not scope_folder:
        fs.deleteOnExit(jpath)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch data created in the block. Results must be saved before then."""
    folder = scratch_folder(spark)
    token = _enclosing_folder.set(folder)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        fs, jpath = hadoop_path(spark, folder)
        fs.delete(jpath, True)
        fs.cancelDeleteOnExit(jpath)


def materialise(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage like ``checkpoint``. Downstream steps also get column pruning and
    accurate size statistics for join planning. The table is read with ``spark``, which defaults to
    the session of ``df``. ``compression`` overrides the session's Parquet codec.
    """
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
