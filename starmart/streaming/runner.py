"""Shared streaming utilities: a file source and an idempotent ``foreachBatch`` sink."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from starmart.reports.totals import sums
from starmart.session import default_settings
from starmart.sources.scratch import materialise, scratch_scope
from starmart.sources.table_set import Changes, Snapshot, Table, TableSet

# State keyed by order or customer outgrows the heap, so default to RocksDB unless the session
# configures its own state store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age, at the cost of tracking every file name.

    By default Spark silently skips files more than a week older than the newest one it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories, oldest first."""
    reader = file_reader(spark).schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    name: str,
    stream: DataFrame,
    output: TableSet,
    schemas: Mapping[str, StructType],
    build_changes: Callable[[DataFrame, Snapshot], Changes],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the result of ``build_changes`` to ``output`` for each batch.

    Missing tables are created empty from ``schemas``. The batch ID is committed with the data, so a
    batch that Spark replays after a failure is detected and skipped. The checkpoint is stored in
    ``output`` and must stay with its tables. Appended directories are compacted as they accumulate.
    Data superseded by a batch remains readable until the next batch completes.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Without one it processes
    all available data and stops.
    """
    spark = output.spark
    base = output.snapshot()
    if missing := {
        n: Table(s.toNullable()) for n, s in schemas.items() if n not in base.tables
    }:
        output.commit(base, missing)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            if output_mode != "append":
                # Evaluating an aggregation commits its state, so do it once, even on a replay.
                batch = materialise(batch, spark)
            snapshot = output.snapshot()
            if batch_id > snapshot.marks.get(name, -1):
                changes = build_changes(batch, snapshot)
                latest = committed = output.save(
                    changes, snapshot, marks={name: batch_id}
                )
                for table in changes.append:
                    latest = output.merge_appends(latest, table)
                output.reclaim(snapshot, committed)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # The query copies the session configuration when it starts.
    with default_settings(spark, _STATE_STORE_DEFAULTS):
        return writer.start(checkpointLocation=f"{output.folder}/_checkpoints/{name}")


def accumulate(
    existing: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a batch's ``deltas`` to the existing totals, summing every non-key column."""
    measures = [name for name in deltas.columns if name not in keys]
    combined = existing.select(*deltas.columns).unionByName(deltas)
    return combined.groupBy(*keys).agg(*sums(*measures))
