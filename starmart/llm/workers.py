"""Run NumPy and Arrow code on the executors, processing text in size-bounded slices."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import starmart
from starmart.llm.arrays import Ragged, lengths_to_offsets, lists_to_ragged
from starmart.llm.corpus import sanitise_text
from starmart.sources.files import hadoop_path
from starmart.sources.scratch import shared_folder

# Arrays built from a slice of this size take a few megabytes and fit in the CPU cache.
SLICE_BYTES = 512 << 10
_BYTES_PER_ROW = 64
_CELLS_PER_BLOCK = 1 << 12
_TASKS_PER_REDUCE_GROUP = 1_000

type Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow``, shipping this library first so executors need not have it installed."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by a non-null integer ``key``.

    ``applyInArrow`` would make one call per group, which is slow for millions of tiny groups. The
    caller must bound the size of a group.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        sorted_df, lambda batches: map(func, _rebatch_by_group(batches, key)), schema
    )


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the integer arrays of a fixed ``shape`` that ``func`` computes for each partition.

    The arrays are shuffled in blocks and summed in a two-level tree reduction, so even with many
    tasks, none receives more than a few thousand blocks and the driver collects a single array.
    """
    schema = "key long, cells array<long>"
    n_cells = math.prod(shape)
    n_blocks = max(math.ceil(n_cells / _CELLS_PER_BLOCK), 1)

    def compute_partial_sums(batches: Batches) -> Batches:
        partial_sums = func(batches).ravel()
        reduce_group = TaskContext.get().partitionId() // _TASKS_PER_REDUCE_GROUP
        for block in range(n_blocks):
            cells = partial_sums[
                block * _CELLS_PER_BLOCK : (block + 1) * _CELLS_PER_BLOCK
            ]
            if cells.any():
                yield _block_to_record_batch(
                    reduce_group * n_blocks + block, cells.astype(np.int64)
                )

    def merge_partial_sums(batches: Batches) -> Batches:
        for key, blocks in groupby(_blocks(batches), itemgetter(0)):
            yield _block_to_record_batch(
                key % n_blocks, sum(cells for _, cells in blocks)
            )

    sums = map_batches(df, compute_partial_sums, schema)
    for _ in range(2):
        sums = map_batches(
            sums.repartition("key").sortWithinPartitions("key"),
            merge_partial_sums,
            schema,
        )
    total = np.zeros(n_cells, np.int64)
    for block, cells in _blocks(sums.toArrow().to_batches()):
        total[block * _CELLS_PER_BLOCK :][: len(cells)] = cells
    return total.reshape(shape)


def apply_text_model[Model](
    text: Column | str,
    model: Model,
    func: Callable[[Model, pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Evaluate ``func(model, texts)`` as an Arrow UDF, treating null texts as empty.

    The model is broadcast, so each worker loads it once and reuses it across tasks.
    """
    spark = SparkSession.active()
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def evaluate(texts: pa.Array) -> pa.Array:
        results = [
            func(broadcast_model.value, chunk)
            for _, chunk in iter_text_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(evaluate, result_type)(sanitise_text(text))


def iter_text_slices(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row range, texts)`` slices of about ``size`` bytes of complete, non-null texts."""
    return (
        (rows, texts[rows])
        for rows in iter_row_slices(pc.binary_length(texts).to_numpy(), size)
    )


def iter_row_slices(lengths: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose total length, excluding the last row, is at most ``size``."""
    row_sizes = lengths.astype(np.int64) + _BYTES_PER_ROW
    bounds = find_run_offsets((np.cumsum(row_sizes) - row_sizes) // size).tolist()
    return map(slice, bounds, bounds[1:])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by ``len(keys)``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this library to the shared folder and distribute it to executors, like ``--py-files``."""
    package_dir = Path(starmart.__file__).parent
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, zip_path = hadoop_path(
        spark, f"{shared_folder(spark)}/starmart-{uuid4().hex}.zip"
    )
    stream = fs.create(zip_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(zip_path)
    spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toUri().toString())


def _block_to_record_batch(key: int, cells: np.ndarray) -> pa.RecordBatch:
    row = Ragged(cells, lengths_to_offsets([len(cells)]))
    return pa.record_batch({"key": [key], "cells": row.as_lists()})


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        yield from zip(batch["key"].to_pylist(), lists_to_ragged(batch["cells"]).rows())


def _rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch sorted input so that no group spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(find_run_offsets(keys)[-2])
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
